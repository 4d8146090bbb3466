"""Storing prepared tables once and reusing them on later runs.

A prepared table is written to a fresh attempt folder below a stable
location; Spark's ``_SUCCESS`` marker shows that the write finished.  A rerun
reuses the first finished attempt and never refreshes it; an attempt that
stopped half way has no marker, is ignored and left alone, and a new attempt
is written beside it.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from repsales.session import state_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def finished_attempt(spark: SparkSession, location: str) -> str | None:
    """The first attempt folder under ``location`` holding a ``_SUCCESS`` marker."""
    fs, hpath = _fs(spark, location)
    if not fs.exists(hpath):
        return None
    names = sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())
    for name in names:
        candidate = f"{location}/{name}"
        if path_exists(spark, f"{candidate}/_SUCCESS"):
            return candidate
    return None


def content_key(spark: SparkSession, path: str) -> str:
    """Names, lengths and modification times of a table's files: another key once the table changes."""
    fs, hpath = _fs(spark, path)
    files = sorted((str(s.getPath().getName()), s.getLen(), s.getModificationTime()) for s in fs.listStatus(hpath))
    return ";".join(f"{name}:{size}:{changed}" for name, size, changed in files)


def write_table(df: DataFrame, path: str) -> None:
    """Write a table as Parquet to a new folder."""
    df.write.mode("errorifexists").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def prepared_location(spark: SparkSession, name: str, fingerprint: str, root: str | None = None) -> str:
    """Stable folder of a prepared table, keyed by what it was built from."""
    digest = hashlib.sha1(fingerprint.encode()).hexdigest()[:16]
    base = (root or f"{state_dir(spark)}/prepared").rstrip("/")
    return f"{base}/{name}-{digest}"


def materialize_once(
    spark: SparkSession,
    name: str,
    fingerprint: str,
    build: Callable[[], DataFrame],
    root: str | None = None,
) -> DataFrame:
    """Reuse a finished prepared table, else build, store and read it back."""
    location = prepared_location(spark, name, fingerprint, root)
    done = finished_attempt(spark, location)
    if done is None:
        done = f"{location}/attempt-{uuid.uuid4().hex}"
        write_table(build(), done)
    return read_table(spark, done)


def finished_batches(spark: SparkSession, location: str) -> list[str]:
    """All batch folders under ``location`` whose write finished, in name order."""
    fs, hpath = _fs(spark, location)
    if not fs.exists(hpath):
        return []
    names = sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())
    return [f"{location}/{n}" for n in names if path_exists(spark, f"{location}/{n}/_SUCCESS")]


def first_per_batch(spark: SparkSession, location: str, before: int | None = None) -> list[str]:
    """One finished folder for each numbered batch, in order: a batch that ran twice counts once.

    ``before`` leaves out that batch id and later ones.
    """
    chosen: dict[str, str] = {}
    for path in finished_batches(spark, location):
        name = path.rsplit("/", 1)[-1]
        bid = name.split("-")[1] if name.startswith("batch-") else name
        if before is None or int(bid) < before:
            chosen.setdefault(bid, path)
    return [chosen[k] for k in sorted(chosen)]


def subfolders(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    return [str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory()]


def read_batches(spark: SparkSession, location: str, schema) -> DataFrame:
    """Union of the finished batches (an empty table of ``schema`` when there are none)."""
    paths = finished_batches(spark, location)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def append_new_rows(spark: SparkSession, location: str, df: DataFrame, key: str) -> DataFrame:
    """Append rows whose ``key`` is not stored yet as a new batch; return the whole stored table.

    Running it again over the same rows writes nothing, so each row is
    stored once however often the job runs.  A batch whose write stopped half
    way is ignored and its rows are written again in a new batch.
    """
    stored = read_batches(spark, location, df.schema)
    fresh = df.join(stored.select(key), key, "left_anti") if finished_batches(spark, location) else df
    if fresh.limit(1).count() > 0:
        write_table(fresh, f"{location}/batch-{uuid.uuid4().hex}")
    return read_batches(spark, location, df.schema)
