"""Structured Streaming versions of the change-file jobs.

Change-file lines are read as a file stream.  Every micro-batch is applied
in ``foreachBatch`` and written to a new folder whose name starts with the
batch id; a batch that Spark replays after a failure writes a second folder
for the same id, and readers take only the first finished folder of each id,
so every line is applied exactly once.  The streaming checkpoint below the
session's shared folder lets a stopped job resume where it left off.

The merge rule (per sale id the change of the greatest file name, then the
latest delivery) is order-free, so batch boundaries, restarts, repeated
deliveries and late files do not change the final state.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from repsales.functions import columns as C
from repsales.operators import discount as X
from repsales.operators import updates as U
from repsales.operators.sales import deduplicate_sales
from repsales.plans.benchmark import BenchmarkOptions, benchmark_from_sales
from repsales.session import materialize
from repsales.sources import store
from repsales.streaming.merged import MergedHistory

LINES_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("line", StringType()),
    ]
)


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job: its checkpoint and its output tables."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def _write_batch(df: DataFrame, location: str, batch_id: int) -> None:
    store.write_table(df, f"{location}/batch-{batch_id:012d}-{uuid.uuid4().hex}")


def read_batches(spark: SparkSession, location: str, schema) -> DataFrame:
    """All applied batches of a streamed table (each batch id once)."""
    paths = store.first_per_batch(spark, location)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def latest_version(spark: SparkSession, location: str, schema, before: int | None = None) -> DataFrame:
    """The newest applied version of a table rewritten after each batch (of batches ``before`` that id)."""
    paths = store.first_per_batch(spark, location, before)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(paths[-1])


def line_stream(
    spark: SparkSession, source: str, files_per_batch: int = 1, file_glob: str | None = None
) -> DataFrame:
    """Change-file lines as a stream over a folder of Parquet line files.

    Files below sub-folders of ``source`` are found too (a landing folder may
    hold one sub-folder per delivery); ``file_glob`` restricts the file names
    that are read (for instance one table stored beside others).
    """
    reader = (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
    )
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(source)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


_CHANGE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        *[StructField(c, LongType() if c == "price" else StringType()) for c in C.SALE_COLUMNS],
    ]
)
_QUARANTINE_SCHEMA = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
    ]
)
_LATEST_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("__order", StructType([
            StructField("file_name", StringType()),
            StructField("landed_at", TimestampType()),
            StructField("line_id", LongType()),
        ])),
        *[StructField(c, LongType() if c == "price" else StringType()) for c in C.SALE_COLUMNS if c != "transaction_id"],
    ]
)


def _latest_of(changes: DataFrame) -> DataFrame:
    """Per cleaned id the deciding change, keeping its order key so later batches can merge."""
    keyed = changes.withColumn("transaction_id", C.strip_id_braces("transaction_id"))
    others = [c for c in C.SALE_COLUMNS if c != "transaction_id"]
    order = F.struct("file_name", "landed_at", "line_id")
    return keyed.groupBy("transaction_id").agg(
        F.max_by(F.struct(order.alias("__order"), *others), order).alias("c")
    ).select("transaction_id", "c.*")


def _merge_latest(previous: DataFrame, fresh: DataFrame) -> DataFrame:
    others = [c for c in C.SALE_COLUMNS if c != "transaction_id"]
    both = previous.unionByName(fresh)
    return both.groupBy("transaction_id").agg(
        F.max_by(F.struct("__order", *others), F.col("__order")).alias("c")
    ).select("transaction_id", "c.*")


def run_update_ingest(
    spark: SparkSession, source: str, history: MergedHistory, paths: StreamPaths, files_per_batch: int = 1, file_glob: str | None = None
) -> None:
    """Stream change lines into the change and quarantine tables, and keep the merged history current after each batch."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(U.parse_update_lines(batch))
        changes = U.valid_changes(parsed)
        _write_batch(changes, paths.table("changes"), batch_id)
        _write_batch(U.quarantined_lines(parsed), paths.table("quarantine"), batch_id)
        history.apply(changes, batch_id)

    _run(line_stream(spark, source, files_per_batch, file_glob).writeStream.foreachBatch(apply), paths.checkpoint)


def _with_address(rows: DataFrame) -> DataFrame:
    """Raw 16-field rows with clean ids, and their address key (``__addr``)."""
    return rows.select(*C.SALE_COLUMNS, C.raw_address_key().alias("__addr"))


def touched_addresses(base: DataFrame, previous: DataFrame, fresh: DataFrame) -> DataFrame:
    """Addresses whose history a batch can change: old and new addresses of every changed id."""
    ids = fresh.select("transaction_id")
    old = [X.join_dimension(rows, ids, "transaction_id", "left_semi").select("__addr") for rows in (base, _with_address(previous))]
    both = old[0].unionByName(old[1]).unionByName(_with_address(fresh).select("__addr"))
    return both.where(F.col("__addr").isNotNull()).distinct()


def history_at(base: DataFrame, latest: DataFrame, addresses: DataFrame) -> DataFrame:
    """Merged history rows (raw 16 fields) of the given addresses only.

    A sale is there if its deciding change says so or, without a change, its base row.
    """
    there = materialize(X.join_dimension(base, addresses, "__addr", "left_semi"))
    unchanged = there.join(latest.select("transaction_id"), "transaction_id", "left_anti")
    changed = _with_address(latest.where(F.upper("record_status") != U.DELETED))
    return unchanged.select(*C.SALE_COLUMNS).unionByName(
        X.join_dimension(changed, addresses, "__addr", "left_semi").select(*C.SALE_COLUMNS)
    )


_DETAIL_SCHEMA = (
    "transaction_id string, full_address string, region string, property_type string, new_build boolean, "
    "transfer_date date, transfer_date_lag date, months_since_last_sale bigint, price bigint, price_lag double, "
    "hpi double, hpi_lag double, hpi_ratio double, fsd double, fsd_conservative double"
)


def run_discount_benchmark(
    spark: SparkSession,
    source: str,
    base: DataFrame,
    index: DataFrame,
    lookup: DataFrame,
    paths: StreamPaths,
    files_per_batch: int = 1,
    file_glob: str | None = None,
) -> None:
    """Stream change lines and keep the pair detail and regional benchmark current.

    The first batch computes the detail of the whole merged history; every
    later batch recomputes only the addresses whose history the batch can
    change (a pair depends on its own address's sales alone) and replaces
    their pairs in the stored detail.  The benchmark is averaged from the
    detail after each batch.  The base history is stored once, without copies
    and with its address keys, so that no batch has to prepare it again.
    """
    located = store.materialize_once(
        spark, "located", "base", lambda: _with_address(deduplicate_sales(base)), paths.table("base")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize(U.parse_update_lines(batch))
        changes = U.valid_changes(parsed)
        _write_batch(U.quarantined_lines(parsed), paths.table("quarantine"), batch_id)
        # A batch that stopped half way runs again; what it wrote then is not its previous state.
        previous = latest_version(spark, paths.table("latest"), _LATEST_SCHEMA, before=batch_id)
        fresh = materialize(_latest_of(changes))
        merged = _merge_latest(previous, fresh)
        _write_batch(merged, paths.table("latest"), batch_id)
        latest = latest_version(spark, paths.table("latest"), _LATEST_SCHEMA)
        if not store.first_per_batch(spark, paths.table("detail"), before=batch_id):
            history = materialize(U.replace_changed(located, latest))
            detail = benchmark_from_sales(history, index, lookup, BenchmarkOptions()).detail
        else:
            old = latest_version(spark, paths.table("detail"), _DETAIL_SCHEMA, before=batch_id)
            touched = materialize(touched_addresses(located, previous, fresh))
            history = materialize(history_at(located, latest, touched))
            redone = benchmark_from_sales(history, index, lookup, BenchmarkOptions()).detail
            kept = X.join_dimension(old, touched.withColumnRenamed("__addr", "full_address"), "full_address", "left_anti")
            detail = kept.unionByName(redone.select(*X.DETAIL_COLUMNS))
        _write_batch(detail.select(*X.DETAIL_COLUMNS), paths.table("detail"), batch_id)
        stored = latest_version(spark, paths.table("detail"), _DETAIL_SCHEMA)
        _write_batch(X.mean_discount_by_region(stored), paths.table("benchmark"), batch_id)

    _run(line_stream(spark, source, files_per_batch, file_glob).writeStream.foreachBatch(apply), paths.checkpoint)


_BENCHMARK_SCHEMA = "region string, fsd double, fsd_conservative double"


def current_benchmark(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    paths_ = store.first_per_batch(spark, paths.table("benchmark"))
    if not paths_:
        return spark.createDataFrame([], _BENCHMARK_SCHEMA)
    return spark.read.schema(_BENCHMARK_SCHEMA).parquet(paths_[-1])


def registration_rows(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Valid additions with a transfer date: cleaned id, month, region and price."""
    parsed = U.parse_update_lines(lines)
    adds = U.valid_changes(parsed).where(
        (F.upper("record_status") == U.ADDED) & F.col("transfer_date").isNotNull()
    )
    adds = adds.select(
        C.strip_id_braces("transaction_id").alias("transaction_id"),
        C.parse_transfer_date("transfer_date").alias("transfer_date"),
        "postcode",
        "price",
        "landed_at",
    )
    return X.add_region(adds, lookup)


def run_monthly_registrations(
    spark: SparkSession,
    source: str,
    lookup: DataFrame,
    paths: StreamPaths,
    files_per_batch: int = 1,
    file_glob: str | None = None,
) -> None:
    """Distinct new sales and their value per transfer month and region, late lines included.

    Ids are deduplicated in streaming state, so a repeated delivery counts
    once; the per-month counts are kept in state and the complete table is
    rewritten after each batch (its size is months x regions).
    """
    rows = registration_rows(line_stream(spark, source, files_per_batch, file_glob), lookup)
    rows = rows.withColumn("month", F.trunc("transfer_date", "month"))
    distinct = rows.dropDuplicates(["transaction_id", "month", "region"])
    counts = distinct.groupBy("month", "region").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("total_price")
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, paths.table("registrations"), batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(apply), paths.checkpoint)


def run_watermarked_registrations(
    spark: SparkSession,
    source: str,
    lookup: DataFrame,
    paths: StreamPaths,
    lateness: str = "90 days",
    files_per_batch: int = 1,
    file_glob: str | None = None,
) -> None:
    """New sales per transfer week (from Monday) and region with bounded state.

    The event time is the transfer date; a line whose transfer date is older
    than the latest transfer date seen minus ``lateness`` is dropped, and a
    week's count is final (emitted once) when the watermark passes its end.
    """
    rows = registration_rows(line_stream(spark, source, files_per_batch, file_glob), lookup)
    rows = rows.withColumn("event_time", F.col("transfer_date").cast("timestamp")).withWatermark(
        "event_time", lateness
    )
    distinct = rows.dropDuplicatesWithinWatermark(["transaction_id"])
    weekly = distinct.groupBy(F.window("event_time", "7 days", startTime="4 days").alias("w"), "region").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("total_price")
    )
    out = weekly.select(F.col("w.start").cast("date").alias("week_start"), "region", "sales", "total_price")

    def apply(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, paths.table("weekly"), batch_id)

    _run(out.writeStream.outputMode("append").foreachBatch(apply), paths.checkpoint)
