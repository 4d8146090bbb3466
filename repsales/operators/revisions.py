"""The sale history as it was known at the end of every month, without one merge per month.

Each sale has versions that hold from one month to another.  An address's
history only changes in the months in which one of its versions begins or ends,
so it is put in order once per such period, and untouched addresses once in all.
Sales that never come directly before an additional-category sale are left out first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repsales.functions import columns as C
from repsales.operators.sales import deduplicate_sales
from repsales.operators.sequence import with_neighbours
from repsales.operators.updates import DELETED
from repsales.session import materialize

_OTHERS = [c for c in C.SALE_COLUMNS if c != "transaction_id"]


def monthly_versions(base: DataFrame, changes: DataFrame, month_of: Column, months: int) -> DataFrame:
    """Raw sale rows with the months ``since`` to ``until`` (exclusive) at whose end they were current.

    ``month_of`` numbers a change's landing month from 0 to ``months - 1``.  At
    the end of a month the change with the greatest file name, then the latest
    delivery, of those landed by then decides, as in the merged history.  A
    sale has at most one version per month.
    """
    deciding = F.struct("file_name", "landed_at", "line_id", *_OTHERS)
    landed = changes.withColumn("transaction_id", C.strip_id_braces("transaction_id")).groupBy(
        "transaction_id", month_of.cast("int").alias("since")
    ).agg(F.max(deciding).alias("c"))
    in_order = Window.partitionBy("transaction_id").orderBy("since")
    known = landed.select(
        "transaction_id", "since", F.coalesce(F.lead("since").over(in_order), F.lit(months)).alias("until"), F.max("c").over(in_order).alias("c")
    )
    changed = known.where(F.upper("c.record_status") != DELETED).select("transaction_id", *[f"c.{c}" for c in _OTHERS], "since", "until")
    first = landed.groupBy("transaction_id").agg(F.min("since").alias("until"))
    unchanged = (
        deduplicate_sales(base).drop("copies").join(first, "transaction_id", "left")
        .select(*C.SALE_COLUMNS, F.lit(0).alias("since"), F.coalesce("until", F.lit(months)).alias("until"))
        .where("since < until")
    )
    return unchanged.unionByName(changed)


def beside_additional_sales(cleaned: DataFrame, months: int) -> DataFrame:
    """The versions that can belong to a pair in some month: additional-category sales and those before them.

    Another sale is left out if no version follows it at its address, or if the next
    one is of another category too and holds in every month: that one then always
    stands between it and any later sale.
    """
    following = {"__category": "ppd_category", "__since": "since", "__until": "until"}
    ordered = with_neighbours(
        materialize(cleaned), "full_address", "transfer_date", "transaction_id", leads=following
    )
    always = (F.col("__since") == 0) & (F.col("__until") == months)
    apart = F.col("__since").isNull() | (always & (F.col("__category") != "b"))
    return ordered.where((F.col("ppd_category") == "b") | ~apart).drop(*following)


def address_periods(cleaned: DataFrame, months: int) -> DataFrame:
    """Each sale that can belong to a pair, once per period in which no such sale at its address changed.

    ``full_address`` becomes 'since|until|address', so that every period of an
    address is a history of its own; :func:`period` reads it back.
    """
    located = materialize(beside_additional_sales(cleaned.where(F.col("full_address").isNotNull()), months))
    cuts = (
        located.select("full_address", F.explode(F.array("since", "until")).alias("at"))
        .where((F.col("at") > 0) & (F.col("at") < months))
        .groupBy("full_address").agg(F.sort_array(F.collect_set("at")).alias("cuts"))
    )
    inside = F.filter(F.coalesce("cuts", F.array().cast("array<int>")), lambda at: (at > F.col("since")) & (at < F.col("until")))
    periods = F.arrays_zip(
        F.concat(F.array("since"), inside).alias("since"), F.concat(inside, F.array("until")).alias("until")
    )
    return (
        located.join(cuts, "full_address", "left").withColumn("period", F.explode(periods))
        .withColumn("full_address", F.concat_ws("|", "period.since", "period.until", "full_address"))
        .drop("since", "until", "cuts", "period")
    )


def period(address: str = "full_address") -> tuple[Column, Column]:
    """First month of an address's period, and the month after its last."""
    parts = F.split(address, r"\|", 3)
    return parts[0].cast("int"), parts[1].cast("int")
