"""How forced sale prices compare with other ways of valuing the same homes.

The benchmark prices a forced sale by the home's own earlier sale.  The jobs
here put that discount beside recent sales nearby, beside ordinary resales
under the same rule, and beside what the discounts of earlier years would have
predicted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repsales.functions import columns as C
from repsales.operators import discount as X
from repsales.operators import ranking as R
from repsales.operators import sales as S
from repsales.plans.benchmark import prepared_index, prepared_lookup, run_benchmark
from repsales.session import materialize
from repsales.sources import tables as T

MIN_PRICE = 10000
FORCED_SINCE = "2013-10-01"
COMPARABLE_MONTHS = 12


def _priceable(price: str = "price", property_type: str = "property_type") -> Column:
    """A real home at a real price: above the minimum, and of a known type other than 'other'."""
    return (F.col(price) > MIN_PRICE) & (F.col(property_type) != "other")


def forced_sales(sales: DataFrame) -> DataFrame:
    """Additional-category sales of homes since they are recorded."""
    return sales.where(
        _priceable() & (F.col("ppd_category") == "b") & (F.col("transfer_date") >= F.lit(FORCED_SINCE).cast("date"))
    )


def comparable_medians(sales: DataFrame, wanted: DataFrame, months: int = COMPARABLE_MONTHS) -> DataFrame:
    """Number and median price of the standard sales in the ``months`` before each wanted month.

    ``wanted`` has the columns ``property_type``, ``district``, ``county`` and
    ``month``.  Prices are counted per month first, and each count is then
    handed to the wanted months it is recent for, so the work grows with the
    different prices of an area and month and no task holds a whole area.  The
    wanted months are numbered, so that prices travel with a number instead of
    the names of their area, and are sent to every task unless they are many.
    """
    area = ["property_type", "district", "county"]
    counted = (
        sales.where(_priceable() & (F.col("ppd_category") == "a") & F.col("transfer_date").isNotNull())
        .groupBy(*area, F.trunc("transfer_date", "month").alias("sold"), "price")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    later = F.transform(F.sequence(F.lit(1), F.lit(months)), lambda i: F.add_months("sold", i))
    numbered = materialize(wanted.distinct().withColumn("number", F.monotonically_increasing_id()))
    recent = X.join_dimension(counted.withColumn("month", F.explode(later)), numbered, [*area, "month"], "inner")
    medians = R.exact_median(recent.select("number", "price", "n"), ["number"], "price", weight=F.col("n"))
    return numbered.join(medians, "number").drop("number")


def comparable_sales_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every forced sale beside the standard sales of its type in its district over the year before.

    Gives a discount even for homes without an earlier sale.  Forced sales
    without comparables stay, with no median and no discount.
    """
    sales = materialize(S.distinct_sales(T.sales(spark, data_dir)).select(
        "transaction_id", "transfer_date", "price", "property_type", "district", "county", "ppd_category"
    ))
    # An area without a name compares with nothing.
    named = sales.where("district <> '' AND county <> ''")
    area = ["property_type", "district", "county", "month"]
    subjects = forced_sales(sales).withColumn("month", F.trunc("transfer_date", "month"))
    wanted = forced_sales(named).withColumn("month", F.trunc("transfer_date", "month")).select(*area)
    medians = comparable_medians(named, wanted)
    return subjects.join(medians, area, "left").select(
        "transaction_id", "transfer_date", "price",
        F.coalesce("count", F.lit(0)).cast("long").alias("comparables"),
        F.col("median").alias("median_price"),
        ((F.col("median") - F.col("price")) / F.col("median")).alias("discount"),
    )


def indexed_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes bought in a standard sale and sold again after over a year, with the index discount of the later sale.

    Unlike the benchmark's pairs, these need no forced sale: ``ppd_category``
    tells which kind the later sale was.
    """
    history = S.sequence_sales(
        S.clean_sales(T.sales(spark, data_dir)),
        extra_lags={"new_build_lag": "new_build", "property_type_lag": "property_type"},
    )
    pairs = history.where(
        (F.col("ppd_category_lag") == "a") & F.col("ppd_category").isin("a", "b")
        & (F.col("months_since_last_sale") > 12)
        & (F.col("transfer_date") >= F.lit(FORCED_SINCE).cast("date"))
        & _priceable() & _priceable("price_lag", "property_type_lag")
    )
    located = X.add_region(pairs, prepared_lookup(spark, data_dir))
    index = prepared_index(spark, data_dir)
    later = X.add_index_levels(located, index).withColumn("level", C.pick_index_series("new_build", "property_type"))
    later = later.drop(*C.INDEX_SERIES).withColumnsRenamed({"transfer_date": "sold", "transfer_date_lag": "transfer_date"})
    both = X.add_index_levels(later, index).withColumn("level_lag", C.pick_index_series("new_build_lag", "property_type_lag"))
    expected = F.col("price_lag") * (F.col("level") / F.col("level_lag"))
    return (
        both.where("level <> 0 AND level_lag <> 0")
        .withColumn("expected", expected)
        .select("transaction_id", "full_address", "postcode", "region", "ppd_category", F.col("sold").alias("transfer_date"),
                "price", "expected", C.forced_sale_discount("expected", "price").alias("discount"))
    )


def discount_against_standard_resales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region: the mean positive discount of forced sales, that of ordinary resales, and what is left between them."""
    forced, cheap = F.col("ppd_category") == "b", F.col("discount") > 0
    return (
        indexed_resales(spark, data_dir)
        .groupBy("region")
        .agg(
            F.count_if(forced).alias("forced_pairs"),
            F.count_if(~forced).alias("standard_pairs"),
            F.avg(F.when(forced & cheap, F.col("discount"))).alias("forced_discount"),
            F.avg(F.when(~forced & cheap, F.col("discount"))).alias("standard_discount"),
        )
        .withColumn("excess", F.col("forced_discount") - F.col("standard_discount"))
    )


def forced_sale_price_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and year: how far off forced sale prices predicted from earlier years' discounts would have been.

    A year's rate is the mean discount of all pairs of earlier years, so later
    sales never change it.
    """
    pairs = materialize(
        run_benchmark(spark, data_dir).detail.where("fsd > 0")
        .select("region", F.year("transfer_date").cast("long").alias("year"), "price", "price_lag", "fsd")
    )
    earlier = Window.partitionBy("region").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    rates = (
        pairs.groupBy("region", "year").agg(F.sum("fsd").alias("total"), F.count(F.lit(1)).alias("n"))
        .select("region", "year", (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias("rate"))
        .where("rate IS NOT NULL")
    )
    group = ["region", "year", "rate"]
    errors = materialize(
        X.join_dimension(pairs, rates, ["region", "year"], "inner")
        .select(*group, ((F.col("price_lag") * (1 - F.col("rate")) - F.col("price")) / F.col("price")).alias("error"))
        .withColumn("size", F.abs("error"))
    )
    signed = R.exact_median(errors, group, "error")
    absolute = R.exact_median(errors, group, "size")
    return signed.join(absolute.select("region", "year", F.col("median").alias("median_absolute_error")), ["region", "year"]).select(
        "region", "year", F.col("count").alias("pairs"), "rate", F.col("median").alias("median_error"), "median_absolute_error"
    )
