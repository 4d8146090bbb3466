"""Each job against a plain SQL statement of what it returns, on the sf0.01 and odd tables."""

import pytest
from repsales.plans import benchmark, benchmark_sql


def test_sort_order_matches_sql(spark, sf001):
    import pandas as pd

    from compare import duckdb_rows, spark_rows

    def keys(df):
        out = []
        for addr, date, tid in df[["full_address", "transfer_date", "transaction_id"]].itertuples(index=False):
            out.append(tuple(None if pd.isna(x) else str(x)[:10] if x is date else str(x) for x in (addr, date, tid)))
        return out

    got = keys(spark_rows(benchmark.sort_sale_history(spark, sf001)))
    want = keys(duckdb_rows(benchmark_sql.SORT_SALE_HISTORY_SQL, sf001))
    assert got == want
