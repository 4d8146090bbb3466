"""Repeat-sales price indexes from consecutive sale pairs.

Each pair says: log(price / earlier price) = b(later quarter) - b(earlier
quarter) + error.  The least-squares ``b`` solve the normal equations
``X'X b = X'y``; X'X and X'y are sums over pairs, so Spark aggregates them
(map-side combined) into at most (quarters x quarters) cells per region and
only those sufficient statistics reach the driver, where a small dense
system is solved.  The three-stage weighted variant fits the squared
residuals against the holding period and solves again with weights.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repsales.session import materialize

# Quarters are numbered from the first quarter of this year.
FIRST_YEAR = 1995
LAST_YEAR = 2024


def quarter_number(date_col: str) -> F.Column:
    return (F.year(date_col) - FIRST_YEAR) * 4 + F.quarter(date_col) - 1


def quarter_start(n: int) -> dt.date:
    return dt.date(FIRST_YEAR + n // 4, 3 * (n % 4) + 1, 1)


def pair_quarters(pairs: DataFrame) -> DataFrame:
    """(group, q1, q2, y, gap) for pairs in different quarters inside the period."""
    last = (LAST_YEAR - FIRST_YEAR + 1) * 4 - 1
    q = pairs.select(
        "region",
        quarter_number("transfer_date_lag").alias("q1"),
        quarter_number("transfer_date").alias("q2"),
        F.log(F.col("price") / F.col("price_lag")).alias("y"),
    )
    q = q.where(
        (F.col("q1") >= 0) & (F.col("q2") >= 0) & (F.col("q1") <= last) & (F.col("q2") <= last)
        & (F.col("q1") != F.col("q2"))
    )
    return q.withColumn("gap", F.abs(F.col("q2") - F.col("q1")).cast("double"))


def _normal_equation_cells(q: DataFrame, weight: F.Column) -> DataFrame:
    """Sums of X'X (i, j) and X'y (i, -1) cells per region; quarter 0 is the fixed base."""
    w = weight
    cells = F.array(
        F.struct(F.col("q2").alias("i"), F.col("q2").alias("j"), w.alias("v")),
        F.struct(F.col("q1").alias("i"), F.col("q1").alias("j"), w.alias("v")),
        F.struct(F.col("q1").alias("i"), F.col("q2").alias("j"), (-w).alias("v")),
        F.struct(F.col("q2").alias("i"), F.col("q1").alias("j"), (-w).alias("v")),
        F.struct(F.col("q2").alias("i"), F.lit(-1).alias("j"), (w * F.col("y")).alias("v")),
        F.struct(F.col("q1").alias("i"), F.lit(-1).alias("j"), (-w * F.col("y")).alias("v")),
    )
    exploded = q.select("region", F.explode(cells).alias("c")).select("region", "c.i", "c.j", "c.v")
    return exploded.where((F.col("i") != 0) & (F.col("j") != 0)).groupBy("region", "i", "j").agg(
        F.sum("v").alias("v")
    )


def _solve(cells: DataFrame) -> dict[str, dict[int, float]]:
    """Solve each region's normal equations; regions with a singular system are left out."""
    by_region: dict[str, list] = {}
    for r in cells.collect():
        by_region.setdefault(r.region, []).append((r.i, r.j, r.v))
    out: dict[str, dict[int, float]] = {}
    for region, entries in by_region.items():
        quarters = sorted({i for i, j, _ in entries} | {j for _, j, _ in entries if j >= 0})
        pos = {q: k for k, q in enumerate(quarters)}
        n = len(quarters)
        a = np.zeros((n, n))
        rhs = np.zeros(n)
        for i, j, v in entries:
            if j == -1:
                rhs[pos[i]] += v
            else:
                a[pos[i], pos[j]] += v
        if n and np.linalg.matrix_rank(a) < n:
            continue
        b = np.linalg.solve(a, rhs) if n else np.zeros(0)
        out[region] = {0: 0.0, **{q: float(b[pos[q]]) for q in quarters}}
    return out


def _as_index(spark, solution: dict[str, dict[int, float]]) -> DataFrame:
    rows = [
        (region, quarter_start(q), float(100.0 * np.exp(b)))
        for region, coeffs in solution.items()
        for q, b in sorted(coeffs.items())
    ]
    return spark.createDataFrame(rows, "region string, quarter date, index double")


def repeat_sales_index(pairs: DataFrame) -> DataFrame:
    """Quarterly index per region by ordinary least squares (base quarter = 100)."""
    q = pair_quarters(pairs)
    return _as_index(pairs.sparkSession, _solve(_normal_equation_cells(q, F.lit(1.0))))


def weighted_repeat_sales_index(pairs: DataFrame, min_variance: float = 1e-6) -> DataFrame:
    """Three-stage weighted repeat-sales index per region.

    Stage one is the ordinary fit; stage two regresses squared residuals on
    the holding period (quarters between the sales); stage three refits with
    weights 1 / fitted variance, so long holding periods count less.
    """
    spark = pairs.sparkSession
    # The pairs are read by all three stages, so they are stored once.
    q = materialize(pair_quarters(pairs))
    first = _solve(_normal_equation_cells(q, F.lit(1.0)))
    coeff_rows = [(reg, qq, b) for reg, cs in first.items() for qq, b in cs.items()]
    coeffs = spark.createDataFrame(coeff_rows, "region string, q int, b double")
    c1 = coeffs.select("region", F.col("q").alias("q1"), F.col("b").alias("b1"))
    c2 = coeffs.select("region", F.col("q").alias("q2"), F.col("b").alias("b2"))
    # The coefficients hold at most one row per region and quarter (120 per
    # region), built on the driver from the solved systems.
    fitted = q.join(F.broadcast(c1), ["region", "q1"]).join(F.broadcast(c2), ["region", "q2"])
    resid = fitted.withColumn("e2", F.pow(F.col("y") - (F.col("b2") - F.col("b1")), 2))
    moments = resid.groupBy("region").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("gap").alias("sg"),
        F.sum(F.col("gap") * F.col("gap")).alias("sgg"),
        F.sum("e2").alias("se"),
        F.sum(F.col("gap") * F.col("e2")).alias("sge"),
    ).collect()
    params = []
    for m in moments:
        det = m.n * m.sgg - m.sg * m.sg
        if det == 0:
            alpha, beta = (m.se / m.n if m.n else 1.0), 0.0
        else:
            beta = (m.n * m.sge - m.sg * m.se) / det
            alpha = (m.se - beta * m.sg) / m.n
        params.append((m.region, float(alpha), float(beta)))
    var = spark.createDataFrame(params, "region string, alpha double, beta double")
    # One variance line per region.
    weighted = q.join(F.broadcast(var), "region").withColumn(
        "w", F.lit(1.0) / F.greatest(F.col("alpha") + F.col("beta") * F.col("gap"), F.lit(min_variance))
    )
    return _as_index(spark, _solve(_normal_equation_cells(weighted, F.col("w"))))
