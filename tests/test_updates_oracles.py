"""Change-file jobs against plain SQL statements, on the sf0.01 and odd tables."""

import pytest

from compare import assert_same_rows
from repsales.plans import updates, updates_sql

CASES = {
    "ingest_update_files": (updates.ingest_update_files, updates_sql.INGEST_UPDATE_FILES_SQL),
    "update_file_audit": (updates.update_file_audit, updates_sql.UPDATE_FILE_AUDIT_SQL),
    "apply_monthly_updates": (updates.apply_monthly_updates, updates_sql.APPLY_MONTHLY_UPDATES_SQL),
    "transactions_as_of": (updates.transactions_as_of, updates_sql.TRANSACTIONS_AS_OF_SQL),
    "registration_lag_report": (updates.registration_lag_report, updates_sql.REGISTRATION_LAG_REPORT_SQL),
    "sale_change_history": (updates.sale_change_history, updates_sql.SALE_CHANGE_HISTORY_SQL),
    "refresh_benchmark_after_updates": (
        updates.refresh_benchmark_after_updates,
        updates_sql.REFRESH_BENCHMARK_AFTER_UPDATES_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", ["ingest_update_files", "update_file_audit", "apply_monthly_updates", "sale_change_history"])
def test_matches_sql_odd(spark, odd, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), sql, odd)


def test_ingest_twice_adds_nothing(spark, sf001):
    first = updates.ingest_update_files(spark, sf001).count()
    again = updates.ingest_update_files(spark, sf001).count()
    assert first == again
