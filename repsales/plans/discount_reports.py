"""Reports on the forced-sale pairs behind the benchmark.

All start from the pair detail of ``repsales.plans.benchmark`` and group it
by report keys; regions are few and large, so per-region work is done with
mergeable aggregates (means, counts, sketches) or with the two-level
positions of ``repsales.operators.ranking``, never with a window over a
whole region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repsales.functions import columns as C
from repsales.operators import discount as X
from repsales.operators import ranking as R
from repsales.operators import sales as S
from repsales.plans.benchmark import prepared_index, prepared_lookup, run_benchmark
from repsales.sources import tables as T

# Edges of the indexed-price bands (pounds) and their labels.
PRICE_BANDS = [
    (100_000, "under 100k"),
    (250_000, "100k-250k"),
    (500_000, "250k-500k"),
    (1_000_000, "500k-1m"),
]
TOP_BAND = "1m and over"


def _detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_benchmark(spark, data_dir).detail


def _positive(spark: SparkSession, data_dir: str) -> DataFrame:
    return _detail(spark, data_dir).where(F.col("fsd") > 0)


def _means(*extra) -> list:
    return [
        F.count(F.lit(1)).alias("pairs"),
        F.avg("fsd").alias("fsd"),
        *extra,
    ]


def discount_summary_with_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: pairs, positive, zero and negative counts, and means with and without the positive rule."""
    d = _detail(spark, data_dir)
    pos = F.col("fsd") > 0
    return d.groupBy("region").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.count_if(pos).alias("positive"),
        F.count_if(F.col("fsd") == 0).alias("zero"),
        F.count_if(F.col("fsd") < 0).alias("negative"),
        F.avg(F.when(pos, F.col("fsd"))).alias("fsd_positive"),
        F.avg(F.when(pos, F.col("fsd_conservative"))).alias("fsd_conservative_positive"),
        F.avg("fsd").alias("fsd_all"),
    )


def discount_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean positive discount per region and year of the forced sale."""
    return _positive(spark, data_dir).groupBy("region", F.year("transfer_date").cast("long").alias("year")).agg(
        *_means(F.avg("fsd_conservative").alias("fsd_conservative"))
    )


def discount_benchmark_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean positive discount per region and tenure of the forced sale, to compare leasehold with freehold."""
    return _positive(spark, data_dir).groupBy("region", F.lower("tenure").alias("tenure")).agg(
        *_means(F.avg("fsd_conservative").alias("fsd_conservative"))
    )


def discount_by_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean positive discount per region, property type and new-build flag."""
    return _positive(spark, data_dir).groupBy("region", "property_type", "new_build").agg(
        *_means(F.avg("fsd_conservative").alias("fsd_conservative"))
    )


def discount_by_holding_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean positive discount per region and whole years held."""
    held = F.floor(F.col("months_since_last_sale") / 12).cast("long").alias("held_years")
    return _positive(spark, data_dir).groupBy("region", held).agg(*_means())


def discount_histogram_by_region(spark: SparkSession, data_dir: str, width: float = 0.05) -> DataFrame:
    """Pairs per region and discount bucket of ``width`` (bucket k holds [k*width, (k+1)*width))."""
    d = _detail(spark, data_dir).where(F.col("fsd").isNotNull())
    bucket = F.floor(F.col("fsd") / F.lit(width)).cast("long").alias("bucket")
    return d.groupBy("region", bucket).agg(F.count(F.lit(1)).alias("pairs"))


def discount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the positive discount per region, exact pair count."""
    q = _positive(spark, data_dir).groupBy("region").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.percentile_approx("fsd", [0.25, 0.5, 0.75], 10000).alias("q"),
    )
    return q.select(
        "region", "pairs", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def discount_rolling_12m_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing twelve-month mean positive discount per region, for months with pairs.

    Pairs are first summed per region and month, so the window runs over at
    most one row per month of a region.
    """
    monthly = (
        _positive(spark, data_dir)
        .groupBy("region", C.first_of_month("transfer_date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("fsd").alias("s"))
        .withColumn("__m", F.year("month") * 12 + F.month("month"))
    )
    w = Window.partitionBy("region").orderBy("__m").rangeBetween(-11, 0)
    return monthly.select(
        "region",
        "month",
        F.sum("n").over(w).cast("long").alias("pairs"),
        (F.sum("s").over(w) / F.sum("n").over(w)).alias("fsd"),
    )


def _band(c: F.Column) -> F.Column:
    expr = None
    for edge, label in PRICE_BANDS:
        expr = F.when(c < edge, F.lit(label)) if expr is None else expr.when(c < edge, F.lit(label))
    return expr.otherwise(F.lit(TOP_BAND))


def discount_by_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean positive discount per region and band of the indexed earlier price."""
    return _positive(spark, data_dir).groupBy("region", _band(F.col("price_lag")).alias("band")).agg(*_means())


def discount_by_postcode_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean positive discounts per region and postcode area."""
    return _positive(spark, data_dir).groupBy("region", C.postcode_area("postcode").alias("area")).agg(
        *_means(F.avg("fsd_conservative").alias("fsd_conservative"))
    )


def excluded_discount_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs left out of the benchmark: zero, negative or uncomputable discount."""
    d = _detail(spark, data_dir).where(~(F.col("fsd") > 0) | F.col("fsd").isNull())
    reason = (
        F.when(F.col("fsd").isNull(), F.lit("null"))
        .when(F.col("fsd") == 0, F.lit("zero"))
        .otherwise(F.lit("negative"))
    )
    return d.select("transaction_id", "region", "price", "price_lag", "fsd", reason.alias("reason"))


def unmatched_candidate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat-sale candidates with no index row for their region and month, with the reason."""
    cands = S.repeat_sale_candidates(S.address_sale_history(T.sales(spark, data_dir)))
    located = X.add_region(cands, prepared_lookup(spark, data_dir))
    months = prepared_index(spark, data_dir).select("region", F.trunc("date", "month").alias("__month")).distinct()
    keyed = located.withColumn("__month", F.trunc("transfer_date", "month"))
    missing = X.join_dimension(keyed, months, ["region", "__month"], "left_anti")
    reason = F.when(F.col("region") == "unknown", F.lit("unknown_region")).otherwise(F.lit("no_index_month"))
    return missing.select(
        "transaction_id", "full_address", "postcode", "transfer_date", "region", reason.alias("reason")
    )


def discount_rank_within_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair ranked by discount within its region (ties share a rank) with a percentile position."""
    d = _detail(spark, data_dir).select("transaction_id", "region", "fsd")
    ranked = R.descending_rank(d, ["region"], "fsd")
    return ranked.select("transaction_id", "region", "fsd", F.col("rank").cast("long"), "pct_rank")
