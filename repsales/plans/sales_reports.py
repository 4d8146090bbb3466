"""Reports on the registered sale history: quality, volumes, prices and address histories.

Each ``name(spark, data_dir)`` returns a DataFrame over the raw tables under
``data_dir``.  Aggregations group on their report keys so Spark combines
rows map-side before the shuffle; nothing gathers a whole group in a task
except where a bounded number of rows per group is left (distinct streets
of a town, distinct prices of a group).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repsales.functions import columns as C
from repsales.operators import discount as X
from repsales.operators import ranking as R
from repsales.operators import sales as S
from repsales.operators.properties import link_properties
from repsales.plans.benchmark import prepared_lookup
from repsales.sources import tables as T


def _regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated, cleaned sales with their region."""
    return X.add_region(S.distinct_sales(T.sales(spark, data_dir)), prepared_lookup(spark, data_dir))


def _addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales that have an address (one row per raw row)."""
    return S.clean_sales(T.sales(spark, data_dir)).where(F.col("full_address").isNotNull())


def deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cleaned sale id with the number of copies seen."""
    return S.deduplicate_sales(T.sales(spark, data_dir))


def duplicate_sale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sale ids (as stored) held by two or more rows."""
    return (
        T.sales(spark, data_dir)
        .groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def sales_data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: rows, nulls, empty strings and distinct non-null values."""
    raw = T.sales(spark, data_dir)
    cols = C.SALE_COLUMNS
    long = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in cols])
        ).alias("p")
    ).select("p.column", "p.value")
    # One pass: (column, value) pairs are combined map-side, then summed per column.
    per_value = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    out = per_value.groupBy("column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("empty"),
        F.count("value").alias("distinct"),
    )
    empty = F.when(F.col("column") == "price", F.lit(0)).otherwise(F.col("empty"))
    return out.select(
        "column",
        F.col("rows").cast("long"),
        F.col("nulls").cast("long"),
        empty.cast("long").alias("empty"),
        F.col("distinct").cast("long"),
    )


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale after an address's first, with the previous sale and the log price change."""
    hist = S.address_sale_history(T.sales(spark, data_dir))
    return _pairs_of(hist)


def _pairs_of(hist: DataFrame) -> DataFrame:
    pairs = hist.where(F.col("ppd_category_lag").isNotNull())
    ok = (F.col("price") > 0) & (F.col("price_lag") > 0)
    return pairs.select(
        "transaction_id",
        "full_address",
        "transfer_date_lag",
        "transfer_date",
        "ppd_category_lag",
        "ppd_category",
        "price_lag",
        "price",
        "months_since_last_sale",
        F.when(ok, F.log(F.col("price") / F.col("price_lag"))).alias("log_return"),
    )


def holding_period_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive-sale holding periods in whole years per region."""
    hist = S.address_sale_history(T.sales(spark, data_dir)).where(F.col("months_since_last_sale").isNotNull())
    located = X.add_region(hist, prepared_lookup(spark, data_dir))
    return (
        located.withColumn("held_years", F.floor(F.col("months_since_last_sale") / 12).cast("long"))
        .groupBy("region", "held_years")
        .agg(F.count(F.lit(1)).alias("pairs"))
    )


def times_sold_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of addresses sold once, twice, and so on (repeated rows count as sales)."""
    per_address = _addresses(spark, data_dir).groupBy("full_address").agg(F.count(F.lit(1)).alias("times_sold"))
    return per_address.groupBy("times_sold").agg(F.count(F.lit(1)).alias("addresses"))


def _history_order() -> F.Column:
    # (has a date, date, id): the last row in (date nulls first, id) order is the greatest.
    return F.struct(F.col("transfer_date").isNotNull(), F.col("transfer_date"), F.col("transaction_id"))


def address_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address: sales, additional-category sales, first and last dates, last price."""
    return _addresses(spark, data_dir).groupBy("full_address").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col("ppd_category") == "b").alias("b_sales"),
        F.min("transfer_date").alias("first_date"),
        F.max("transfer_date").alias("last_date"),
        F.max_by("price", _history_order()).alias("last_price"),
    )


def same_day_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address-days with two or more different sale ids."""
    rows = _addresses(spark, data_dir).where(F.col("transfer_date").isNotNull())
    per_id = rows.groupBy("full_address", "transfer_date", "transaction_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_id.groupBy("full_address", "transfer_date")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("n").alias("rows"))
        .where(F.col("sales") >= 2)
        .select("full_address", "transfer_date", F.col("sales").cast("long"), F.col("rows").cast("long"))
    )


def address_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Address keys that differ only in white space."""
    rows = _addresses(spark, data_dir).withColumn(
        "variant_key", F.regexp_replace(F.regexp_replace(F.col("full_address"), r"\s+", " "), r"^ | $", "")
    )
    per_key = rows.groupBy("variant_key", "full_address").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_key.groupBy("variant_key")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("sales"))
        .where(F.col("variants") >= 2)
        .select("variant_key", F.col("variants").cast("long"), F.col("sales").cast("long"))
    )


def property_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses whose sales record more than one property type."""
    rows = _addresses(spark, data_dir).where(F.col("property_type").isNotNull())
    per = rows.groupBy("full_address").agg(F.array_sort(F.collect_set("property_type")).alias("type_list"))
    return per.where(F.size("type_list") >= 2).select(
        "full_address", F.size("type_list").cast("long").alias("types"), "type_list"
    )


def monthly_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales count and value per region, month and category."""
    rows = _regional_sales(spark, data_dir).where(F.col("transfer_date").isNotNull())
    return rows.groupBy(
        "region", C.first_of_month("transfer_date").alias("month"), F.lower("ppd_category").alias("ppd_category")
    ).agg(F.count(F.lit(1)).alias("sales"), F.sum("price").cast("long").alias("total_price"))


def category_b_share_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of additional-category sales per region and month."""
    rows = _regional_sales(spark, data_dir).where(F.col("transfer_date").isNotNull())
    out = rows.groupBy("region", C.first_of_month("transfer_date").alias("month")).agg(
        F.count(F.lit(1)).alias("sales"), F.count_if(F.lower("ppd_category") == "b").alias("b_sales")
    )
    return out.withColumn("b_share", F.col("b_sales") / F.col("sales"))


def new_build_share_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of new-build sales per region and year."""
    rows = _regional_sales(spark, data_dir).where(F.col("transfer_date").isNotNull())
    out = rows.groupBy("region", F.year("transfer_date").cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"), F.count_if(F.col("new_build")).alias("new_builds")
    )
    return out.withColumn("share", F.col("new_builds") / F.col("sales"))


def lookup_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale counts per postcode area and the area's country, null when the lookup lacks it."""
    rows = S.distinct_sales(T.sales(spark, data_dir)).where(F.col("postcode").isNotNull())
    per_area = rows.groupBy(C.postcode_area("postcode").alias("area")).agg(F.count(F.lit(1)).alias("sales"))
    lookup = prepared_lookup(spark, data_dir).select(F.col("postcode_area").alias("area"), "country")
    return X.join_dimension(per_area, lookup, "area", "left").select("area", "sales", "country")


def median_price_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median price per region, year and property type.

    Prices are collapsed to (group, price, count) and positioned in two
    levels (see ``repsales.operators.ranking``), so no task holds a whole group.
    """
    rows = _regional_sales(spark, data_dir).where(
        F.col("price").isNotNull() & F.col("transfer_date").isNotNull()
    ).withColumn("year", F.year("transfer_date").cast("long"))
    med = R.exact_median(rows, ["region", "year", "property_type"], "price")
    return med.select(
        "region", "year", "property_type", F.col("count").alias("sales"), F.col("median").alias("median_price")
    )


def price_quantiles_by_region_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """10th, 50th and 90th percentile prices per region and year from mergeable sketches."""
    rows = _regional_sales(spark, data_dir).where(
        F.col("price").isNotNull() & F.col("transfer_date").isNotNull()
    )
    out = rows.groupBy("region", F.year("transfer_date").cast("long").alias("year")).agg(
        F.count(F.lit(1)).alias("sales"),
        F.percentile_approx("price", [0.1, 0.5, 0.9], 10000).alias("q"),
    )
    return out.select(
        "region",
        "year",
        "sales",
        F.col("q")[0].cast("long").alias("p10"),
        F.col("q")[1].cast("long").alias("p50"),
        F.col("q")[2].cast("long").alias("p90"),
    )


def distinct_addresses_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct addresses (HyperLogLog++) and exact sales per region."""
    located = X.add_region(_addresses(spark, data_dir), prepared_lookup(spark, data_dir))
    return located.groupBy("region").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("full_address", rsd=0.005).cast("long").alias("addresses"),
    )


def top_streets_by_town(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The streets with the most sales in each town (ties by street name)."""
    rows = S.distinct_sales(T.sales(spark, data_dir)).where(
        F.col("street").isNull() | (F.col("street") != "")
    )
    per_street = rows.groupBy(F.upper("town_city").alias("town"), "street").agg(F.count(F.lit(1)).alias("sales"))
    w = Window.partitionBy("town").orderBy(F.col("sales").desc(), F.col("street").asc_nulls_first())
    ranked = per_street.withColumn("rank", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank") <= top).select("town", "street", "rank", "sales")


def link_property_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The property every sale belongs to, although its address is written differently or incompletely."""
    return link_properties(T.sales(spark, data_dir))
