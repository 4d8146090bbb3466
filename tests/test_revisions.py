"""The benchmark at every month's end against one merge and one benchmark per month."""

import datetime as dt

from pyspark.sql import functions as F

from repsales.operators import revisions
from repsales.plans import benchmark, updates
from repsales.sources import tables as T


def test_months_match_the_benchmark_of_the_history_at_their_end(spark, sf001):
    found = updates.benchmark_revision_history(spark, sf001).collect()
    landed = T.update_lines(spark, sf001).agg(F.min("landed_at"), F.max("landed_at")).first()
    months = sorted({r.month for r in found})
    assert months[0] == landed[0].date().replace(day=1) and months[-1] == landed[1].date().replace(day=1)
    assert len(months) == (months[-1].year - months[0].year) * 12 + months[-1].month - months[0].month + 1
    for month in (months[0], months[len(months) // 2], months[-1]):
        last_day = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        history = updates.transactions_as_of(spark, sf001, f"{last_day} 23:59:59.999999")
        expected = benchmark.benchmark_from_sales(
            history, benchmark.prepared_index(spark, sf001), benchmark.prepared_lookup(spark, sf001)
        ).detail.where("fsd > 0").groupBy("region").agg(F.count("*").alias("pairs"), F.avg("fsd").alias("a"), F.avg("fsd_conservative").alias("b"))
        tidy = lambda rows: sorted((region, n, round(a, 9), round(b, 9)) for region, n, a, b in rows)
        assert tidy(r[1:] for r in found if r.month == month) == tidy(map(tuple, expected.collect()))


def test_standard_resales_are_not_repeated_for_every_month(spark):
    # Made-up sales of one address: 60 standard ones, an additional one after the 30th, and one change a month.
    sales = [(f"{i:03}", "b" if i == 30 else "a", dt.date(2000, 1, 1) + dt.timedelta(days=90 * i), 0, 12) for i in range(61)]
    changed = [(f"c{m:02}", "a", dt.date(2014, 12, 1) + dt.timedelta(days=m), m, 12) for m in range(1, 12)]
    cleaned = spark.createDataFrame(
        [(*s, "1, mill road") for s in sales + changed],
        "transaction_id string, ppd_category string, transfer_date date, since int, until int, full_address string",
    )
    periods = revisions.address_periods(cleaned, 12)
    kept = {r[0] for r in periods.select("transaction_id").distinct().collect()}
    assert {"029", "030"} <= kept and not kept & {s[0] for s in sales[:29]}
    assert periods.count() < 12 * 20
