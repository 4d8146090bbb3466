"""Reading flat HTML tables out of page text with Spark's regular expressions.

Pages are not well-formed XML (unclosed ``<br>`` and ``<p>`` are common), so
the first ``<table>`` element is cut out by pattern, split into rows and
cells, and each cell's text is cleaned: tags removed, character references
decoded and surrounding white space trimmed.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# Named character references decoded in cell text, all of HTML 4 and the
# apostrophe; numeric references (&#NNN; and &#xHH;) are decoded for any code point.
NAMED_ENTITIES = {f"&{name};": chr(code) for name, code in name2codepoint.items()} | {"&apos;": "'"}

_TOKEN = r"(&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&[A-Za-z][A-Za-z0-9]*;|[^&]+|&)"


def first_table(html: str | Column) -> Column:
    """Text of the first ``<table>`` element, or null when the page has none."""
    h = F.col(html) if isinstance(html, str) else html
    t = F.regexp_extract(h, r"(?is)(<table\b.*?</table\s*>)", 1)
    return F.when(t != "", t)


def table_rows(table: str | Column) -> Column:
    """The inner text of each ``<tr>`` of a table, in order."""
    t = F.col(table) if isinstance(table, str) else table
    return F.regexp_extract_all(t, F.lit(r"(?is)<tr\b[^>]*>(.*?)(?=<tr\b|</table\s*>)"), 1)


def row_cells(row: Column) -> Column:
    """The raw content of each ``<th>``/``<td>`` cell of a row, in order."""
    return F.regexp_extract_all(
        row, F.lit(r"(?is)<t[hd]\b[^>]*>(.*?)(?=<t[hd]\b|</tr\s*>|$)"), 1
    )


def decode_entities(text: Column) -> Column:
    """Decode character references in one pass (so '&amp;lt;' gives '&lt;')."""
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN), 1)
    named = F.map_from_arrays(F.array(*map(F.lit, NAMED_ENTITIES)), F.array(*map(F.lit, NAMED_ENTITIES.values())))

    def one(t: Column) -> Column:
        body = F.regexp_extract(t, r"^&#([xX]?)([0-9a-fA-F]+);$", 2)
        is_hex = F.regexp_extract(t, r"^&#([xX]?)([0-9a-fA-F]+);$", 1) != ""
        code = F.when(is_hex, F.conv(body, 16, 10)).otherwise(body).cast("long")
        as_char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        expr = F.when(t.rlike(r"^&#([0-9]{1,7}|[xX][0-9a-fA-F]{1,6});$") & (code <= 0x10FFFF), as_char)
        return expr.otherwise(F.when(t.startswith("&"), F.coalesce(F.try_element_at(named, t), t)).otherwise(t))

    return F.array_join(F.transform(tokens, one), "")


def clean_cell(cell: Column) -> Column:
    """Cell text: tags removed, references decoded, surrounding white space trimmed."""
    no_tags = F.regexp_replace(cell, r"(?s)<[^>]*>", "")
    decoded = decode_entities(no_tags)
    return F.regexp_replace(decoded, "^[\\s\u00a0]+|[\\s\u00a0]+$", "")
