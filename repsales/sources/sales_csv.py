"""Reading the sale history from a headerless 16-field CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from repsales.functions.columns import SALE_COLUMNS

# Declared schema of a sale file: price a long, every other field text.
SALES_SCHEMA = StructType(
    [StructField(c, LongType() if c == "price" else StringType(), True) for c in SALE_COLUMNS]
)

# A marker no field holds: only a field written as nothing is read as null,
# so a quoted empty field stays an empty string.
_NULL_MARKER = "\u0000\\N\u0000"


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """Sales from headerless CSV text with the declared schema.

    Quoted fields may hold commas and doubled quotes; a quoted empty field
    is an empty string and a field written as nothing is null.  A value that
    does not fit its type (a non-numeric price) fails the job.
    """
    return (
        spark.read.schema(SALES_SCHEMA)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NULL_MARKER)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("multiLine", "false")
        .csv(path)
    )
