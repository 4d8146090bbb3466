"""Jobs over the monthly change files: ingest, audit, merge, versions and refreshed benchmark.

Stored results (typed changes, quarantine, merged history, versions) live
below the session's shared folder, keyed by the input location, and every
write is idempotent: running a job again over the same lines adds nothing.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsales.functions import columns as C
from repsales.operators import revisions
from repsales.operators import updates as U
from repsales.operators.sales import clean_sales
from repsales.plans.benchmark import (
    BenchmarkOptions, benchmark_from_cleaned, benchmark_from_sales, prepared_index, prepared_lookup,
)
from repsales.session import materialize, state_dir, table_path
from repsales.sources import store
from repsales.sources import tables as T

# Moment at which the history is reconstructed by ``transactions_as_of``.
AS_OF = "2022-06-30 23:59:59"


def _root(spark: SparkSession, data_dir: str) -> str:
    src = table_path(data_dir, "ppd_update_lines")
    src = src if "://" in src else os.path.abspath(src)
    return f"{state_dir(spark)}/updates/{hashlib.sha1(src.encode()).hexdigest()[:16]}"


def ingested(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store valid change lines and quarantined lines once each; return both stored tables."""
    parsed = U.parse_update_lines(T.update_lines(spark, data_dir))
    root = _root(spark, data_dir)
    changes = store.append_new_rows(spark, f"{root}/changes", U.valid_changes(parsed), "line_id")
    quarantine = store.append_new_rows(spark, f"{root}/quarantine", U.quarantined_lines(parsed), "line_id")
    return changes, quarantine


def ingest_update_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed change records of the valid lines (malformed lines go to the quarantine table)."""
    changes, _ = ingested(spark, data_dir)
    return changes


def update_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery: lines by status, malformed lines and whether it repeats an earlier delivery."""
    return U.delivery_audit(U.parse_update_lines(T.update_lines(spark, data_dir)))


def _batches_key(spark: SparkSession, data_dir: str) -> str:
    root = _root(spark, data_dir)
    names = [p.rsplit("/", 1)[-1] for p in store.finished_batches(spark, f"{root}/changes")]
    base = table_path(data_dir, "ppd_transactions")
    return "|".join([base, store.content_key(spark, base), *names])


def merged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The base history with every stored change applied, written once per base table and set of changes."""
    changes, _ = ingested(spark, data_dir)
    return store.materialize_once(
        spark,
        "merged_history",
        _batches_key(spark, data_dir),
        lambda: U.merge_changes(T.sales(spark, data_dir), changes),
        f"{_root(spark, data_dir)}/merged",
    )


def apply_monthly_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current sale history after all change files: one row per remaining cleaned id."""
    return merged_history(spark, data_dir)


def transactions_as_of(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """The history as it stood at ``as_of``: only change lines landed by then apply."""
    parsed = U.parse_update_lines(T.update_lines(spark, data_dir))
    changes = U.valid_changes(parsed).where(F.col("landed_at") <= F.lit(as_of).cast("timestamp"))
    return U.merge_changes(T.sales(spark, data_dir), changes)


def sale_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every sale with its validity period, written once per set of changes."""
    changes, _ = ingested(spark, data_dir)
    return store.materialize_once(
        spark,
        "versions",
        _batches_key(spark, data_dir),
        lambda: U.change_versions(T.sales(spark, data_dir), changes),
        f"{_root(spark, data_dir)}/versions",
    )


def registration_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additions per file period by calendar months between transfer and period."""
    parsed = U.parse_update_lines(T.update_lines(spark, data_dir))
    return U.registration_lags(U.valid_changes(parsed))


def refresh_benchmark_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional benchmark recomputed on the merged history (written first)."""
    merged = merged_history(spark, data_dir)
    return benchmark_from_sales(
        merged, prepared_index(spark, data_dir), prepared_lookup(spark, data_dir), BenchmarkOptions()
    ).summary


def benchmark_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regional benchmark as it was known at the end of every month since the first delivery.

    Shows how late registrations, changes and deletions revised it.  A pair
    counts in every month from ``since`` up to ``until``; discounts are summed
    per region and period before they are handed to the months.
    """
    lines = T.update_lines(spark, data_dir)
    first, last = lines.agg(F.trunc(F.min("landed_at"), "month"), F.trunc(F.max("landed_at"), "month")).first()
    months = 0 if first is None else (last.year - first.year) * 12 + last.month - first.month + 1
    start = F.lit(first).cast("date")
    changes = materialize(U.valid_changes(U.parse_update_lines(lines)))
    versions = revisions.monthly_versions(
        T.sales(spark, data_dir), changes, C.calendar_months_between(start, "landed_at"), months
    )
    cleaned = clean_sales(versions, strip_ids=False, keep=("since", "until"))
    detail = benchmark_from_cleaned(
        revisions.address_periods(cleaned, months), prepared_index(spark, data_dir), prepared_lookup(spark, data_dir)
    ).detail
    since, until = revisions.period()
    sums = detail.where("fsd > 0").groupBy("region", since.alias("since"), until.alias("until")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("fsd").alias("fsd"), F.sum("fsd_conservative").alias("fsd_conservative")
    )
    monthly = sums.withColumn("at", F.explode(F.sequence("since", F.col("until") - 1)))
    return monthly.groupBy(F.add_months(start, F.col("at")).alias("month"), "region").agg(
        F.sum("pairs").alias("pairs"), (F.sum("fsd") / F.sum("pairs")).alias("fsd"),
        (F.sum("fsd_conservative") / F.sum("pairs")).alias("fsd_conservative"),
    )
