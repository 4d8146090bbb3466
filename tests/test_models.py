"""Repeat-sales indexes against exact and brute-force solutions; hedonic model on held-out sales."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from repsales.operators import regression as RG
from repsales.plans import models
from repsales.plans.benchmark import discount_benchmark, repeat_sale_candidates
from repsales.plans.discount_reports import discount_benchmark_by_tenure


def _q(n):
    return RG.quarter_start(n)


def test_index_recovers_exact_levels(spark):
    # Made-up, noise-free pairs: log price change equals the level difference.
    truth = {0: 0.0, 1: 0.1, 2: 0.25, 3: 0.15}
    pairs = [(0, 1), (1, 2), (0, 3), (2, 3), (0, 2)]
    rows = []
    for a, b in pairs:
        price_lag = 100000
        price = int(round(price_lag * math.exp(truth[b] - truth[a])))
        rows.append(("england", _q(a), _q(b), price_lag, price))
    # A region whose quarters are not linked to the base quarter has no unique solution.
    rows.append(("wales", _q(2), _q(3), 100000, 120000))
    df = spark.createDataFrame(rows, "region string, transfer_date_lag date, transfer_date date, price_lag bigint, price bigint")
    got = {(r.region, r.quarter): r["index"] for r in RG.repeat_sales_index(df).collect()}
    assert {k[0] for k in got} == {"england"}
    for q, b in truth.items():
        assert got[("england", _q(q))] == pytest.approx(100 * math.exp(b), rel=1e-4)


def test_index_matches_brute_force_least_squares(spark, sf001):
    pairs = models.repeat_sale_pairs_by_region(spark, sf001)
    got = {(r.region, r.quarter): r["index"] for r in RG.repeat_sales_index(pairs).collect()}
    rows = RG.pair_quarters(pairs).where(F.col("region") == "wales").collect()
    quarters = sorted({r.q1 for r in rows} | {r.q2 for r in rows} | {0})
    pos = {q: k for k, q in enumerate(quarters)}
    x = np.zeros((len(rows), len(quarters)))
    y = np.zeros(len(rows))
    for k, r in enumerate(rows):
        x[k, pos[r.q2]] += 1
        x[k, pos[r.q1]] -= 1
        y[k] = r.y
    b, *_ = np.linalg.lstsq(x[:, 1:], y, rcond=None)
    for q, coef in zip(quarters[1:], b):
        assert got[("wales", _q(q))] == pytest.approx(100 * math.exp(coef), rel=1e-6)


def test_weighted_index_is_exact_without_noise(spark):
    truth = {0: 0.0, 1: 0.05, 2: 0.12}
    rows = []
    for a, b in [(0, 1), (1, 2), (0, 2), (0, 1)]:
        rows.append(("scotland", _q(a), _q(b), 200000, int(round(200000 * math.exp(truth[b] - truth[a])))))
    df = spark.createDataFrame(rows, "region string, transfer_date_lag date, transfer_date date, price_lag bigint, price bigint")
    got = {r.quarter: r["index"] for r in RG.weighted_repeat_sales_index(df).collect()}
    for q, b in truth.items():
        assert got[_q(q)] == pytest.approx(100 * math.exp(b), rel=1e-4)


def test_hedonic_model_beats_the_mean_on_held_out_sales(spark, sf001):
    rows = models.hedonic_training_rows(spark, sf001)
    train, test = rows.randomSplit([0.8, 0.2], seed=7)
    fitted = models.hedonic_pipeline().fit(train)
    mean = train.agg(F.avg("log_price")).first()[0]
    scored = fitted.transform(test)
    err = scored.agg(
        F.avg(F.pow(F.col("prediction") - F.col("log_price"), 2)).alias("model"),
        F.avg(F.pow(F.lit(mean) - F.col("log_price"), 2)).alias("mean"),
    ).first()
    assert err.model < err.mean


def test_forced_sales_are_priced_from_standard_sales_only(spark, sf001):
    priced = models.hedonic_price_model(spark, sf001)
    forced = repeat_sale_candidates(spark, sf001).where("ppd_category = 'b'")
    trained = models.hedonic_training_rows(spark, sf001)
    assert priced.count() == forced.count() > 0
    assert priced.where("expected_price is null or expected_price <= 0").count() == 0
    assert priced.join(trained, "transaction_id", "left_semi").count() == 0


def test_discounts_by_tenure_average_to_the_benchmark(spark, sf001):
    sums = {}
    for r in discount_benchmark_by_tenure(spark, sf001).collect():
        pairs, total = sums.get(r.region, (0, 0.0))
        sums[r.region] = (pairs + r.pairs, total + r.pairs * r.fsd)
    want = {r.region: r.fsd for r in discount_benchmark(spark, sf001).collect()}
    assert {k: total / pairs for k, (pairs, total) in sums.items()} == pytest.approx(want)
