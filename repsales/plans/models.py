"""Price models: repeat-sales indexes and a hedonic regression.

The repeat-sales indexes estimate regional price levels from the sale
pairs themselves, an alternative to the published index; the hedonic model
predicts a sale's expected price from its attributes, an alternative
benchmark for the forced-sale leg.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsales.operators import discount as X
from repsales.operators import regression as RG
from repsales.operators import sales as S
from repsales.plans.benchmark import prepared_lookup, repeat_sale_candidates
from repsales.session import materialize
from repsales.sources import tables as T

# Regions with a repeat-sales index and the minimum price of either sale.
INDEX_REGIONS = ["england", "wales", "scotland"]
MIN_PRICE = 10000

# Attributes of a sale that explain its log price in the hedonic model.
HEDONIC_FEATURES = ["property_type", "new_build", "tenure", "region", "month"]


def repeat_sale_pairs_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive sale pairs with both prices above the minimum, with their region."""
    hist = S.address_sale_history(T.sales(spark, data_dir))
    pairs = hist.where(
        F.col("ppd_category_lag").isNotNull() & (F.col("price") > MIN_PRICE) & (F.col("price_lag") > MIN_PRICE)
    )
    located = X.add_region(pairs, prepared_lookup(spark, data_dir))
    return located.where(F.col("region").isin(INDEX_REGIONS))


def repeat_sales_index_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly repeat-sales index per region by least squares (1995Q1 = 100)."""
    return RG.repeat_sales_index(repeat_sale_pairs_by_region(spark, data_dir))


def repeat_sales_index_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-stage weighted repeat-sales index per region (1995Q1 = 100)."""
    return RG.weighted_repeat_sales_index(repeat_sale_pairs_by_region(spark, data_dir))


def _with_attributes(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "month": F.date_format("transfer_date", "yyyy-MM"),
            "new_build": F.coalesce(F.col("new_build").cast("string"), F.lit("unknown")),
            "property_type": F.coalesce(F.col("property_type"), F.lit("unknown")),
            "tenure": F.coalesce(F.col("tenure"), F.lit("unknown")),
        }
    )


def hedonic_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated standard sales with a price above the minimum, a date and their attributes."""
    sales = X.add_region(S.distinct_sales(T.sales(spark, data_dir)), prepared_lookup(spark, data_dir))
    return _with_attributes(
        sales.where((F.col("ppd_category") == "a") & (F.col("price") > MIN_PRICE) & F.col("transfer_date").isNotNull())
    ).withColumn("log_price", F.log(F.col("price").cast("double")))


def hedonic_pipeline() -> Pipeline:
    """One-hot attributes and a least-squares fit of log price (normal equations)."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in HEDONIC_FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in HEDONIC_FEATURES],
        outputCols=[f"{c}_oh" for c in HEDONIC_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in HEDONIC_FEATURES], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="log_price", solver="normal", regParam=1e-4)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def hedonic_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected price of each forced-sale leg from a hedonic model fitted on standard sales.

    Returns one row per forced sale among the repeat-sale candidates, whatever
    its region and year, with the observed price, the model's expected price
    and the discount against it.
    """
    # Fitting reads the training rows once per stage, so they are stored first.
    training = materialize(hedonic_training_rows(spark, data_dir).select("log_price", *HEDONIC_FEATURES))
    model = hedonic_pipeline().fit(training)
    forced = repeat_sale_candidates(spark, data_dir).where(F.col("ppd_category") == "b")
    scored = model.transform(_with_attributes(X.add_region(forced, prepared_lookup(spark, data_dir))))
    return scored.select(
        "transaction_id",
        "region",
        "transfer_date",
        "price",
        F.exp("prediction").alias("expected_price"),
        (F.lit(1.0) - F.col("price") / F.exp("prediction")).alias("hedonic_discount"),
    )
