"""Reading tables, storing intermediate tables and splitting rows into training and held-out rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repsales.session import shared_dir, table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as compressed Parquet to the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor reads the stored rows again instead of
    repeating the work above them.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/llm-tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unused_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of the table has it."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_ids(docs: DataFrame, name: str = "row_id") -> DataFrame:
    """``docs`` with ``row_id`` (or ``name``), a long that no two rows share and that follows the order of ``doc_id``.

    It is ``doc_id`` itself where every row has one of its own.  Otherwise rows
    are numbered in the order of ``doc_id`` and text, those without an id last.
    """
    counted = docs.groupBy("doc_id").count()
    if counted.where("doc_id is null or count > 1").isEmpty():
        return docs.withColumn(name, F.col("doc_id").cast("long"))
    # The random number lets a row that occurs very often be sorted by several tasks.
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), "text", F.rand(3))
    return stored(ordered.withColumn(name, F.monotonically_increasing_id()))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, by a checksum of the id, from which nothing is learned."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
