"""Streaming jobs over a landing folder.

Each reads a folder in which change-file lines land as a stream (every new
file is picked up by the next run), applies everything that has landed, stops,
and returns the current result table.  State and outputs live below the session's shared
folder, keyed by the source, so running a job again resumes from its
checkpoint and applies only lines it has not seen.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from repsales.plans.benchmark import prepared_index, prepared_lookup
from repsales.session import state_dir
from repsales.sources import tables as T
from repsales.streaming import updates as SU
from repsales.streaming.merged import MergedHistory


def stream_paths(spark: SparkSession, job: str, source: str) -> SU.StreamPaths:
    src = source if "://" in source else os.path.abspath(source)
    return SU.StreamPaths(f"{state_dir(spark)}/streams/{job}-{hashlib.sha1(src.encode()).hexdigest()[:16]}")


def stream_update_ingest_from(
    spark: SparkSession, data_dir: str, landing_dir: str, files_per_batch: int = 8
) -> DataFrame:
    """Merged history kept current from line files landing in ``landing_dir``."""
    paths = stream_paths(spark, "update_ingest", landing_dir)
    history = MergedHistory(spark, paths.table("merged"), T.sales(spark, data_dir))
    SU.run_update_ingest(spark, landing_dir, history, paths, files_per_batch, file_glob="*.parquet")
    return history.current()


def stream_discount_benchmark_from(
    spark: SparkSession, data_dir: str, landing_dir: str, files_per_batch: int = 8
) -> DataFrame:
    """Regional benchmark kept current from line files landing in ``landing_dir``."""
    paths = stream_paths(spark, "discount_benchmark", landing_dir)
    SU.run_discount_benchmark(
        spark,
        landing_dir,
        T.sales(spark, data_dir),
        prepared_index(spark, data_dir),
        prepared_lookup(spark, data_dir),
        paths,
        files_per_batch,
        file_glob="*.parquet",
    )
    return SU.current_benchmark(spark, paths)


def stream_monthly_registrations_from(
    spark: SparkSession, data_dir: str, landing_dir: str, files_per_batch: int = 8
) -> DataFrame:
    """Monthly registrations from line files landing in ``landing_dir``."""
    paths = stream_paths(spark, "monthly_registrations", landing_dir)
    SU.run_monthly_registrations(
        spark, landing_dir, prepared_lookup(spark, data_dir), paths, files_per_batch, file_glob="*.parquet"
    )
    return SU.latest_version(
        spark, paths.table("registrations"), "month date, region string, sales bigint, total_price bigint"
    )


def stream_registrations_watermarked_from(
    spark: SparkSession, data_dir: str, landing_dir: str, files_per_batch: int = 8
) -> DataFrame:
    """Watermarked weekly registrations from line files landing in ``landing_dir``."""
    paths = stream_paths(spark, "registrations_watermarked", landing_dir)
    SU.run_watermarked_registrations(
        spark, landing_dir, prepared_lookup(spark, data_dir), paths, files_per_batch=files_per_batch,
        file_glob="*.parquet",
    )
    return SU.read_batches(
        spark, paths.table("weekly"), "week_start date, region string, sales bigint, total_price bigint"
    )
