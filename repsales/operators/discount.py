"""Joining candidates to their region and index, and computing the discounts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repsales.functions import columns as C
from repsales.operators.sequence import hot_entities, with_neighbours
from repsales.session import materialize

# A dimension with at most this many rows is broadcast to every task; a
# larger one is joined with a shuffle instead.
BROADCAST_ROW_LIMIT = 1_000_000

DETAIL_COLUMNS = [
    "transaction_id",
    "full_address",
    "region",
    "property_type",
    "new_build",
    "transfer_date",
    "transfer_date_lag",
    "months_since_last_sale",
    "price",
    "price_lag",
    "hpi",
    "hpi_lag",
    "hpi_ratio",
    "fsd",
    "fsd_conservative",
]


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "left", limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only when its size is checked small."""
    small = dim.limit(limit + 1).count() <= limit
    return fact.join(F.broadcast(dim) if small else dim, on, how)


@dataclass(frozen=True)
class DiscountRules:
    """How regions are found and how the discounts are computed.

    ``letter_areas`` matches the leading letters of the postcode instead of
    its first two characters; ``reduced_benchmark`` computes the conservative
    discount against an expected price lowered by ``margin`` instead of
    adding the margin to the discount.
    """

    margin: float = 0.05
    letter_areas: bool = False
    reduced_benchmark: bool = False


def add_region(sales: DataFrame, lookup: DataFrame, letter_areas: bool = False) -> DataFrame:
    """Attach ``region``: the lookup country of the sale's postcode area, else 'unknown'."""
    keyed = sales.withColumn("__area", C.postcode_area("postcode", letters_only=letter_areas))
    dim = lookup.select(F.col("postcode_area").alias("__area"), F.col("country").alias("__country"))
    joined = join_dimension(keyed, dim, "__area", "left")
    return joined.withColumn("region", F.coalesce(F.col("__country"), F.lit("unknown"))).drop(
        "__area", "__country"
    )


def add_index_levels(sales: DataFrame, index: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the six index levels of the sale's region and calendar month."""
    keyed = sales.withColumn("__month", F.trunc("transfer_date", "month"))
    dim = index.select(
        F.col("region"), F.trunc("date", "month").alias("__month"), *[F.col(s) for s in C.INDEX_SERIES]
    )
    return join_dimension(keyed, dim, ["region", "__month"], how).drop("__month")


def duplicate_dimension_keys(lookup: DataFrame, index: DataFrame) -> DataFrame:
    """Keys held by two or more rows on the 'one' side of the region and index joins."""
    area = (
        lookup.groupBy("postcode_area")
        .count()
        .where("count > 1")
        .select(F.lit("lookup").alias("side"), F.col("postcode_area").alias("key"), F.col("count").alias("rows"))
    )
    month = (
        index.groupBy("region", "date")
        .count()
        .where("count > 1")
        .select(
            F.lit("index").alias("side"),
            F.concat_ws("|", F.col("region"), F.date_format("date", "yyyy-MM-dd")).alias("key"),
            F.col("count").alias("rows"),
        )
    )
    return area.unionByName(month)


def assert_unique_dimension_keys(lookup: DataFrame, index: DataFrame) -> None:
    """Fail when a lookup area or an index (region, month) occurs twice."""
    dupes = duplicate_dimension_keys(lookup, index).limit(20).collect()
    if dupes:
        listed = ", ".join(f"{r.side}:{r.key} x{r.rows}" for r in dupes)
        raise ValueError(f"join keys repeat on the 'one' side: {listed}")


def pair_detail(
    candidates: DataFrame,
    index: DataFrame,
    lookup: DataFrame,
    rules: DiscountRules = DiscountRules(),
    keep_previous_ids: bool = False,
    hot: list | None | str = "detect",
) -> DataFrame:
    """One row per standard-then-additional pair with index levels and both discounts.

    Candidates take a region and the index row of their region and month
    (candidates without one drop out).  Each row's level comes from its own
    series; ``hpi_lag`` is the level of the previous *kept* row of the address,
    so the earlier price and the earlier level may come from different sales
    when an earlier leg was excluded.  The earlier price is carried forward by
    the level ratio and compared with the later price.
    """
    located = add_region(candidates, lookup, rules.letter_areas)
    priced = add_index_levels(located, index, "inner")
    priced = priced.withColumn("hpi", C.pick_index_series("new_build", "property_type")).drop(
        *[s for s in C.INDEX_SERIES if s != "hpi"]
    )
    extra = ["postcode", "ppd_category_lag", "tenure"]
    lags = {"hpi_lag": "hpi"}
    if keep_previous_ids:
        extra.append("transaction_id_lag")
        lags["__kept_prev_id"] = "transaction_id"
    priced = priced.select("ppd_category", *[c for c in DETAIL_COLUMNS if c in priced.columns], *extra)
    if isinstance(hot, str):
        hot = hot_entities(priced, "full_address")
    if hot or hot is None:
        # Large addresses are ordered apart from the others.  The candidates, a small part of all
        # sales, are stored first, so that the whole history is not put in order for each of the two.
        priced = materialize(priced)
    seq = with_neighbours(priced, "full_address", "transfer_date", "transaction_id", lags=lags, hot=hot)
    seq = seq.withColumn("hpi_ratio", F.try_divide(F.col("hpi"), F.col("hpi_lag")))
    seq = seq.where(F.col("hpi_ratio").isNotNull())
    pairs = seq.where((F.col("ppd_category") == "b") & (F.col("ppd_category_lag") == "a"))
    pairs = pairs.withColumn("price_lag", F.col("price_lag") * F.col("hpi_ratio"))
    conservative = (
        C.reduced_benchmark_discount("price_lag", "price", rules.margin)
        if rules.reduced_benchmark
        else C.conservative_discount("price_lag", "price", rules.margin)
    )
    pairs = pairs.withColumns(
        {"fsd": C.forced_sale_discount("price_lag", "price"), "fsd_conservative": conservative}
    )
    return pairs.select(*DETAIL_COLUMNS, *extra, *[c for c in lags if c != "hpi_lag"])


def mean_discount_by_region(detail: DataFrame, inclusive: bool = False) -> DataFrame:
    """Unweighted means of both discounts per region over positive (or, inclusive, non-negative) pairs."""
    keep = F.col("fsd") >= 0 if inclusive else F.col("fsd") > 0
    return (
        detail.where(keep)
        .groupBy("region")
        .agg(F.avg("fsd").alias("fsd"), F.avg("fsd_conservative").alias("fsd_conservative"))
    )
