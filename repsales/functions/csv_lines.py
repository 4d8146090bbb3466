"""Splitting and validating raw CSV text lines with Spark's own functions.

A line holds comma-separated fields.  A field in double quotes may contain
commas, and a doubled quote inside it stands for one quote; a field written
as nothing is null and a quoted empty field is an empty string.  The
patterns use possessive quantifiers, so a long or broken line is rejected
without backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'"(?:[^"]|"")*+"|[^,"]*+'
LINE_PATTERN = rf"^(?:{_FIELD})(?:,(?:{_FIELD}))*+$"
FIELD_PATTERN = rf'(?:^|,)({_FIELD})'


def well_formed(line: Column) -> Column:
    """True when every quote of the line is closed and fields are properly separated."""
    return F.coalesce(line.rlike(LINE_PATTERN), F.lit(False))


def raw_fields(line: Column) -> Column:
    """The fields of a well-formed line as written (quotes still on)."""
    return F.regexp_extract_all(line, F.lit(FIELD_PATTERN), 1)


def field_value(raw: Column) -> Column:
    """A written field's value: unquoted, doubled quotes undone, nothing -> null."""
    quoted = raw.startswith('"')
    unquoted = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), "\"\"", "\"")
    return F.when(quoted, unquoted).when(raw == "", F.lit(None).cast("string")).otherwise(raw)


def split_line(line: Column) -> Column:
    """Field values of a line (empty array for a malformed line)."""
    return F.when(well_formed(line), F.transform(raw_fields(line), field_value)).otherwise(
        F.array().cast("array<string>")
    )


def is_integer_text(c: Column) -> Column:
    """Base-10 integer text that fits a long."""
    return c.rlike(r"^-?[0-9]+$") & c.try_cast("long").isNotNull()


def is_real_date_text(c: Column) -> Column:
    """Text whose part before the first space is a real calendar date yyyy-MM-dd."""
    head = F.substring_index(c, " ", 1)
    return head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(head, "yyyy-MM-dd").isNotNull()
