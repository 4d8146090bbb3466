"""Monthly change files: parsing, auditing and merging them into the sale history.

A change file restates whole sales: status A adds a sale, C changes one and D
deletes one.  Files can arrive late or twice; per sale id the change of the
latest file period (then the latest delivery) decides.  All merging is done
with grouped aggregates (``max_by``) that combine map-side, and one join of
the base history with the latest change per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repsales.functions import columns as C
from repsales.functions import csv_lines as L
from repsales.operators.discount import join_dimension
from repsales.operators.sales import deduplicate_sales

# Record statuses of a change line.
ADDED, CHANGED, DELETED = "A", "C", "D"

CHANGE_COLUMNS = ["line_id", "file_name", "landed_at", *C.SALE_COLUMNS]


def parse_update_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields, ``valid`` and, for a malformed line, ``reason``."""
    fields = L.split_line(F.col("line"))
    f = lambda i: F.try_element_at(F.col("__f"), F.lit(i + 1))
    df = lines.withColumn("__f", fields)
    typed = {name: f(i) for i, name in enumerate(C.SALE_COLUMNS)}
    df = df.withColumns(typed)
    status = F.upper(F.col("record_status"))
    reason = (
        F.when(~L.well_formed(F.col("line")), F.lit("unclosed quote or bad field"))
        .when(F.size("__f") != 16, F.concat(F.lit("fields: "), F.size("__f").cast("string")))
        .when(F.coalesce(F.col("transaction_id"), F.lit("")) == "", F.lit("empty id"))
        .when(F.col("price").isNotNull() & ~L.is_integer_text(F.col("price")), F.lit("price not an integer"))
        .when(
            F.col("transfer_date").isNotNull() & ~L.is_real_date_text(F.col("transfer_date")),
            F.lit("transfer date not a date"),
        )
        .when(~F.coalesce(status.isin(ADDED, CHANGED, DELETED), F.lit(False)), F.lit("unknown record status"))
    )
    df = df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    return df.withColumn(
        "price", F.when(F.col("valid"), F.col("price").try_cast("long")).otherwise(F.lit(None).cast("long"))
    ).drop("__f")


def valid_changes(parsed: DataFrame) -> DataFrame:
    """Typed change records of the valid lines."""
    return parsed.where("valid").select(*CHANGE_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    """Malformed lines with their id, file, delivery, text and reason."""
    return parsed.where(~F.col("valid")).select("line_id", "file_name", "landed_at", "line", "reason")


def latest_change_per_id(changes: DataFrame) -> DataFrame:
    """Per cleaned id, the change of the greatest file name, then the latest delivery."""
    keyed = changes.withColumn("transaction_id", C.strip_id_braces("transaction_id"))
    others = [c for c in C.SALE_COLUMNS if c != "transaction_id"]
    order = F.struct("file_name", "landed_at", "line_id")
    return keyed.groupBy("transaction_id").agg(
        F.max_by(F.struct(*others), order).alias("c")
    ).select("transaction_id", *[F.col(f"c.{c}").alias(c) for c in others])


def apply_latest(base: DataFrame, latest: DataFrame) -> DataFrame:
    """The base history (one row per cleaned id) with the deciding change of every changed id applied.

    Additions and changes replace the base row of their id (or add one),
    deletions remove the id.
    """
    others = [c for c in C.SALE_COLUMNS if c != "transaction_id"]
    news = latest.select("transaction_id", *[F.col(c).alias(f"__n_{c}") for c in others])
    joined = deduplicate_sales(base).join(news, "transaction_id", "full_outer")
    has_change = F.col("__n_record_status").isNotNull()
    deleted = F.upper(F.col("__n_record_status")) == DELETED
    return joined.where(~(has_change & deleted)).select(
        "transaction_id",
        *[F.when(has_change, F.col(f"__n_{c}")).otherwise(F.col(c)).alias(c) for c in others],
    )


def replace_changed(base: DataFrame, latest: DataFrame) -> DataFrame:
    """As :func:`apply_latest`, for a ``base`` without copies: it only moves when ``latest`` is too large to broadcast."""
    unchanged = join_dimension(base, latest.select("transaction_id"), "transaction_id", "left_anti")
    remaining = latest.where(F.upper("record_status") != DELETED)
    return unchanged.select(*C.SALE_COLUMNS).unionByName(remaining.select(*C.SALE_COLUMNS))


def merge_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """The current history: base rows with the latest changes applied."""
    return apply_latest(base, latest_change_per_id(changes))


def change_versions(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every sale with the period it was current.

    Version 0 is the base row (status 'base'); the lines of one id and file
    form one later version, valid from their earliest delivery.  ``valid_to``
    is the next version's ``valid_from``.  An id has at most one version per
    file, so the per-id window is bounded by the number of files.
    """
    keyed = base.withColumn("transaction_id", C.strip_id_braces("transaction_id"))
    others = [c for c in C.SALE_COLUMNS if c != "transaction_id"]
    v0 = keyed.groupBy("transaction_id").agg(*[F.any_value(c).alias(c) for c in others]).select(
        "transaction_id",
        F.lit("base").alias("status"),
        F.lit(None).cast("timestamp").alias("valid_from"),
        F.lit("").alias("__file"),
        *others,
    )
    ch = changes.withColumn("transaction_id", C.strip_id_braces("transaction_id"))
    per_file = ch.groupBy("transaction_id", "file_name").agg(
        F.min("landed_at").alias("valid_from"),
        F.min_by(F.struct(*others), F.struct("landed_at", "line_id")).alias("c"),
    )
    vn = per_file.select(
        "transaction_id",
        F.upper(F.col("c.record_status")).alias("status"),
        "valid_from",
        F.col("file_name").alias("__file"),
        *[F.col(f"c.{c}").alias(c) for c in others],
    )
    allv = v0.unionByName(vn)
    w = Window.partitionBy("transaction_id").orderBy(F.col("__file"))
    has_base = F.max(F.when(F.col("status") == "base", 1).otherwise(0)).over(Window.partitionBy("transaction_id"))
    out = allv.withColumns(
        {
            "version": (F.row_number().over(w) - has_base).cast("long"),
            "valid_to": F.lead("valid_from").over(w),
        }
    )
    return out.select("transaction_id", "version", "status", "valid_from", "valid_to", *others)


def file_period(file_name: str | Column) -> Column:
    """First day of the month named in 'pp-monthly-update-YYYY-MM.csv'."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.to_date(F.regexp_extract(c, r"(\d{4}-\d{2})\.csv$", 1), "yyyy-MM")


def delivery_audit(parsed: DataFrame) -> DataFrame:
    """Per delivery (file, landing time): line counts by status, malformed lines, redelivery flag."""
    status = F.upper(F.col("record_status"))
    per = parsed.groupBy("file_name", "landed_at").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("valid") & (status == ADDED)).alias("added"),
        F.count_if(F.col("valid") & (status == CHANGED)).alias("changed"),
        F.count_if(F.col("valid") & (status == DELETED)).alias("deleted"),
        F.count_if(~F.col("valid")).alias("malformed"),
    )
    w = Window.partitionBy("file_name").orderBy("landed_at")
    return per.withColumn("redelivery", F.row_number().over(w) > 1)


def registration_lags(changes: DataFrame) -> DataFrame:
    """Additions per file period by whole calendar months between transfer and period.

    Each cleaned id counts once, at its earliest delivery.
    """
    adds = changes.where((F.upper("record_status") == ADDED) & F.col("transfer_date").isNotNull())
    adds = adds.withColumn("transaction_id", C.strip_id_braces("transaction_id"))
    first = adds.groupBy("transaction_id").agg(
        F.min_by(F.struct("file_name", "transfer_date"), F.struct("landed_at", "file_name", "line_id")).alias("f")
    )
    dated = first.select(
        file_period(F.col("f.file_name")).alias("period"),
        C.parse_transfer_date(F.col("f.transfer_date")).alias("td"),
    )
    return dated.groupBy("period", C.calendar_months_between("td", "period").alias("lag_months")).agg(
        F.count(F.lit(1)).alias("sales")
    )
