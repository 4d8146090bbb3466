"""Reading the raw input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from repsales.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table stored as Parquet under ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registered sale history (16 columns, price a long, the rest text)."""
    return read_table(spark, data_dir, "ppd_transactions")


def update_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of the monthly change files."""
    return read_table(spark, data_dir, "ppd_update_lines")


def index_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored house price index payloads (JSON text)."""
    return read_table(spark, data_dir, "hpi_payloads")


def lookup_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored reference web pages (HTML text)."""
    return read_table(spark, data_dir, "lookup_pages")
