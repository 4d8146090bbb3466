"""Approximate jobs within their stated error, checked against exact values computed here."""

import math

from pyspark.sql import functions as F

from repsales.operators import discount as X
from repsales.operators import sales as S
from repsales.plans import discount_reports, sales_reports
from repsales.plans.benchmark import prepared_lookup, run_benchmark
from repsales.sources import tables as T


def _rank_ok(sorted_values, value, p, tolerance):
    n = len(sorted_values)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(pos - p * n) <= tolerance * n + 1 for pos in positions)


def test_discount_quartiles_within_rank_error(spark, sf001):
    got = {r.region: r for r in discount_reports.discount_quantiles_approx(spark, sf001).collect()}
    detail = run_benchmark(spark, sf001).detail.where(F.col("fsd") > 0)
    for region, row in got.items():
        values = sorted(r.fsd for r in detail.where(F.col("region") == region).select("fsd").collect())
        assert row.pairs == len(values)
        for p, q in [(0.25, row.q25), (0.5, row.q50), (0.75, row.q75)]:
            assert _rank_ok(values, q, p, 0.01)


def test_price_percentiles_within_rank_error(spark, sf001):
    rows = sales_reports.price_quantiles_by_region_approx(spark, sf001).collect()
    sales = X.add_region(S.distinct_sales(T.sales(spark, sf001)), prepared_lookup(spark, sf001)).where(
        F.col("price").isNotNull() & F.col("transfer_date").isNotNull()
    )
    groups = {}
    for r in sales.select("region", F.year("transfer_date").alias("year"), "price").collect():
        groups.setdefault((r.region, r.year), []).append(r.price)
    for row in rows:
        values = sorted(groups[(row.region, row.year)])
        assert row.sales == len(values)
        for p, q in [(0.1, row.p10), (0.5, row.p50), (0.9, row.p90)]:
            assert _rank_ok(values, q, p, 0.01)


def test_distinct_addresses_within_two_percent(spark, sf001):
    got = {r.region: r for r in sales_reports.distinct_addresses_approx(spark, sf001).collect()}
    hist = X.add_region(
        S.clean_sales(T.sales(spark, sf001)).where(F.col("full_address").isNotNull()), prepared_lookup(spark, sf001)
    )
    exact = {r.region: (r.sales, r.addresses) for r in hist.groupBy("region").agg(
        F.count(F.lit(1)).alias("sales"), F.countDistinct("full_address").alias("addresses")).collect()}
    assert set(got) == set(exact)
    for region, (sales, addresses) in exact.items():
        assert got[region].sales == sales
        assert math.isclose(got[region].addresses, addresses, rel_tol=0.02)
