"""Streaming jobs against their batch counterparts, with batch boundaries, restarts and late files."""

import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from repsales.operators import updates as U
from repsales.session import shared_dir
from repsales.sources import store
from repsales.sources import tables as T
from repsales.streaming import updates as SU
from repsales.streaming.merged import MergedHistory


def _land(spark, data_dir, folder, deliveries, start=0):
    """Write each (file_name, landed_at) delivery of the line table as its own Parquet file."""
    lines = T.update_lines(spark, data_dir).toPandas()
    for i, (name, landed) in enumerate(deliveries):
        part = lines[(lines.file_name == name) & (lines.landed_at == landed)].copy()
        part["landed_at"] = part["landed_at"].dt.tz_localize("UTC")
        table = pa.Table.from_pandas(part, preserve_index=False)
        pq.write_table(
            table,
            os.path.join(folder, f"part-{start + i:04d}.parquet"),
            coerce_timestamps="us",
            allow_truncated_timestamps=True,
        )


def _deliveries(spark, data_dir):
    rows = T.update_lines(spark, data_dir).select("file_name", "landed_at").distinct().orderBy("landed_at").collect()
    return [(r.file_name, r.landed_at) for r in rows]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_streamed_history_equals_batch_merge(spark, odd, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    deliveries = _deliveries(spark, odd)
    # Late arrival: the first delivery lands again after everything else.
    first_half, second_half = deliveries[: len(deliveries) // 2], deliveries[len(deliveries) // 2 :]
    paths = SU.StreamPaths(f"{shared_dir(spark)}/test-streams/{uuid.uuid4().hex}")
    history = lambda: MergedHistory(spark, paths.table("merged"), T.sales(spark, odd), part_rows=100)
    _land(spark, odd, str(landing), first_half)
    SU.run_update_ingest(spark, str(landing), history(), paths, files_per_batch=13)
    # Restart after a stop with more files landed, one of them a repeat of an old delivery.
    _land(spark, odd, str(landing), second_half + first_half[:1], start=len(first_half))
    SU.run_update_ingest(spark, str(landing), history(), paths, files_per_batch=13)
    SU.run_update_ingest(spark, str(landing), history(), paths, files_per_batch=13)
    streamed = history().current()
    batch = U.merge_changes(T.sales(spark, odd), U.valid_changes(U.parse_update_lines(T.update_lines(spark, odd))))
    assert _rows(streamed) == _rows(batch)
    quarantined = SU.read_batches(spark, paths.table("quarantine"), SU._QUARANTINE_SCHEMA)
    expected = U.quarantined_lines(U.parse_update_lines(T.update_lines(spark, odd)))
    assert quarantined.select("line_id").distinct().count() == expected.count()


def test_each_batch_leaves_the_merged_history_and_rewrites_only_its_parts(spark, odd):
    base = T.sales(spark, odd)
    changes = U.valid_changes(U.parse_update_lines(T.update_lines(spark, odd))).cache()
    location = f"{shared_dir(spark)}/test-streams/{uuid.uuid4().hex}"
    history = MergedHistory(spark, location, base, part_rows=40)
    assert history.parts > 30 and _rows(history.current()) == _rows(U.merge_changes(base, changes.limit(0)))
    ids = [r.line_id for r in changes.select("line_id").orderBy(F.desc("landed_at"), "line_id").limit(6).collect()]
    applied = []
    # The newest lines first: what lands later must not undo them.  The second batch runs twice.
    for batch_id, lines in ((0, ids[:3]), (1, ids[3:]), (1, ids[3:])):
        applied += lines
        history.apply(changes.where(F.col("line_id").isin(lines)), batch_id)
        assert _rows(history.current()) == _rows(U.merge_changes(base, changes.where(F.col("line_id").isin(applied))))
    written = [store.subfolders(spark, p) for p in store.finished_batches(spark, f"{location}/changed")]
    assert len(written) == 3 and all(len(parts) <= 3 for parts in written)
    history.apply(changes, 2)
    assert _rows(history.current()) == _rows(U.merge_changes(base, changes))


def test_a_batch_stores_only_the_sales_it_changes(spark, odd):
    base = T.sales(spark, odd)
    change = U.valid_changes(U.parse_update_lines(T.update_lines(spark, odd))).orderBy("line_id").limit(1).cache()
    location = f"{shared_dir(spark)}/test-streams/{uuid.uuid4().hex}"
    history = MergedHistory(spark, location, base)
    history.apply(change, 0)
    assert spark.read.parquet(*store.finished_batches(spark, f"{location}/changed")).count() == 1
    assert _rows(history.current()) == _rows(U.merge_changes(base, change))


def test_streamed_registrations_count_each_id_once(spark, odd, tmp_path):
    from repsales.plans.benchmark import prepared_lookup

    landing = tmp_path / "landing"
    landing.mkdir()
    deliveries = _deliveries(spark, odd)
    _land(spark, odd, str(landing), deliveries + deliveries[:2])
    paths = SU.StreamPaths(f"{shared_dir(spark)}/test-streams/{uuid.uuid4().hex}")
    lookup = prepared_lookup(spark, odd)
    SU.run_monthly_registrations(spark, str(landing), lookup, paths, files_per_batch=4)
    streamed = SU.latest_version(
        spark, paths.table("registrations"), "month date, region string, sales bigint, total_price bigint"
    )
    rows = SU.registration_rows(T.update_lines(spark, odd), lookup).withColumn(
        "month", F.trunc("transfer_date", "month")
    )
    batch = (
        rows.dropDuplicates(["transaction_id", "month", "region"])
        .groupBy("month", "region")
        .agg(F.count(F.lit(1)).alias("sales"), F.sum("price").alias("total_price"))
    )
    assert _rows(streamed.select("month", "region", "sales", "total_price")) == _rows(batch)


def test_streamed_benchmark_equals_batch_refresh(spark, odd, tmp_path, monkeypatch):
    from repsales.plans.benchmark import benchmark_from_sales, prepared_index, prepared_lookup

    landing = tmp_path / "landing"
    landing.mkdir()
    deliveries = _deliveries(spark, odd)
    index, lookup = prepared_index(spark, odd), prepared_lookup(spark, odd)
    paths = SU.StreamPaths(f"{shared_dir(spark)}/test-streams/{uuid.uuid4().hex}")
    cut = len(deliveries) // 3
    _land(spark, odd, str(landing), deliveries[:cut])
    SU.run_discount_benchmark(spark, str(landing), T.sales(spark, odd), index, lookup, paths, files_per_batch=12)
    _land(spark, odd, str(landing), deliveries[cut:] + deliveries[:1], start=cut)
    # The next batch stops once before its pairs are stored, and runs again.
    write, stopped = SU._write_batch, []

    def stop_at_detail(df, location, batch_id):
        if location.endswith("/detail"):
            stopped.append(batch_id)
            raise RuntimeError("stopped")
        write(df, location, batch_id)

    with monkeypatch.context() as patch:
        patch.setattr(SU, "_write_batch", stop_at_detail)
        with pytest.raises(StreamingQueryException):
            SU.run_discount_benchmark(spark, str(landing), T.sales(spark, odd), index, lookup, paths, files_per_batch=20)
    assert stopped
    SU.run_discount_benchmark(spark, str(landing), T.sales(spark, odd), index, lookup, paths, files_per_batch=20)
    streamed = SU.current_benchmark(spark, paths)
    merged = U.merge_changes(T.sales(spark, odd), U.valid_changes(U.parse_update_lines(T.update_lines(spark, odd))))
    batch = benchmark_from_sales(merged, index, lookup).summary
    got = {r.region: (round(r.fsd, 9), round(r.fsd_conservative, 9)) for r in streamed.collect()}
    want = {r.region: (round(r.fsd, 9), round(r.fsd_conservative, 9)) for r in batch.collect()}
    assert got == want
    detail = SU.latest_version(spark, paths.table("detail"), SU._DETAIL_SCHEMA)
    assert _rows(detail) == _rows(benchmark_from_sales(merged, index, lookup).detail.select(*detail.columns))


def test_watermarked_weekly_counts_emit_closed_weeks(spark, odd, tmp_path):
    from repsales.plans.benchmark import prepared_lookup

    landing = tmp_path / "landing"
    landing.mkdir()
    _land(spark, odd, str(landing), _deliveries(spark, odd))
    paths = SU.StreamPaths(f"{shared_dir(spark)}/test-streams/{uuid.uuid4().hex}")
    lookup = prepared_lookup(spark, odd)
    # One batch holds every line, so nothing is late; once the watermark
    # reaches the latest transfer date, every week that ended by then is final.
    SU.run_watermarked_registrations(spark, str(landing), lookup, paths, lateness="0 days", files_per_batch=1000)
    streamed = SU.read_batches(
        spark, paths.table("weekly"), "week_start date, region string, sales bigint, total_price bigint"
    )
    rows = SU.registration_rows(T.update_lines(spark, odd), lookup).dropDuplicates(["transaction_id"])
    latest = rows.agg(F.max(F.col("transfer_date").cast("timestamp"))).first()[0]
    weekly = rows.groupBy(F.struct(F.date_trunc("week", "transfer_date").alias("start"), (F.date_trunc("week", "transfer_date") + F.expr("interval 7 days")).alias("end")).alias("w"), "region").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("price").alias("total_price")
    )
    batch = weekly.where(F.col("w.end") <= F.lit(latest)).select(
        F.col("w.start").cast("date").alias("week_start"), "region", "sales", "total_price"
    )
    assert _rows(streamed) == _rows(batch)
    assert streamed.count() > 0


def test_state_before_a_batch_leaves_out_what_that_batch_wrote(spark):
    location = f"{shared_dir(spark)}/test-streams/{uuid.uuid4().hex}/latest"
    for batch_id in (0, 1, 2):
        SU._write_batch(spark.createDataFrame([(batch_id,)], "written int"), location, batch_id)
    newest = lambda **k: [r.written for r in SU.latest_version(spark, location, "written int", **k).collect()]
    assert (newest(), newest(before=2), newest(before=0)) == ([2], [1], [])


def test_streamed_benchmark_prepares_the_base_history_once(spark, odd, tmp_path):
    from repsales.plans.benchmark import benchmark_from_sales, prepared_index, prepared_lookup

    landing = tmp_path / "landing"
    landing.mkdir()
    deliveries = _deliveries(spark, odd)[:2]
    index, lookup = prepared_index(spark, odd), prepared_lookup(spark, odd)
    paths = SU.StreamPaths(f"{shared_dir(spark)}/test-streams/{uuid.uuid4().hex}")
    base = T.sales(spark, odd)
    # The second run gets no base rows: it must use those that the first one stored.
    for i, history in enumerate((base, base.limit(0))):
        _land(spark, odd, str(landing), deliveries[i : i + 1], start=i)
        SU.run_discount_benchmark(spark, str(landing), history, index, lookup, paths)
    landed = T.update_lines(spark, odd).where(F.col("landed_at") <= F.lit(deliveries[1][1]))
    merged = U.merge_changes(base, U.valid_changes(U.parse_update_lines(landed)))
    tidy = lambda df: sorted((r.region, round(r.fsd, 9), round(r.fsd_conservative, 9)) for r in df.collect())
    assert tidy(SU.current_benchmark(spark, paths)) == tidy(benchmark_from_sales(merged, index, lookup).summary)
