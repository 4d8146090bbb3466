"""Exact positions of values within groups without one task per group.

Ranking a value inside a group needs the number of the group's rows below
it.  A window over the whole group would put a large group (a region holds a
third of all pairs) into one task.  Instead values are first collapsed to
(group, value, count), then counted in two levels: per monotone value bucket
(a bounded number per group) and per value within its bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repsales.functions.columns import descending_bucket
from repsales.session import materialize


def _join_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Inner join on ``cols`` where null keys match each other (a null group is a group)."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        cond = term if cond is None else cond & term
    return left.join(r, cond).drop(*[f"__r_{c}" for c in cols])


def value_positions(
    df: DataFrame, group_cols: list[str], value_col: str, bucket: Column | None = None, weight: Column | None = None
) -> DataFrame:
    """Per group and distinct non-null value: ``n`` rows holding it, ``below`` rows smaller, ``total``.

    ``bucket`` must be a monotone non-decreasing function of the value; the
    default splits doubles into a bounded number of log-scaled buckets.
    ``weight`` counts a row that many times (default: once).
    """
    # The distinct values are read twice below (bucket totals, then values
    # within buckets), so they are stored once.
    counts = materialize(
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg((F.count(F.lit(1)) if weight is None else F.sum(weight)).alias("n"))
        .withColumn("__b", bucket if bucket is not None else descending_bucket(value_col))
    )
    per_bucket = counts.groupBy(*group_cols, "__b").agg(F.sum("n").alias("__bn"))
    w_b = Window.partitionBy(*group_cols).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumns(
        {
            "__below_b": F.coalesce(F.sum("__bn").over(w_b), F.lit(0)),
            "total": F.sum("__bn").over(Window.partitionBy(*group_cols)),
        }
    ).drop("__bn")
    w_v = Window.partitionBy(*group_cols, "__b").orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("__below_v", F.coalesce(F.sum("n").over(w_v), F.lit(0)))
    out = _join_null_safe(counts, per_bucket, [*group_cols, "__b"])
    return out.select(
        *group_cols,
        value_col,
        F.col("n").cast("long"),
        (F.col("__below_b") + F.col("__below_v")).cast("long").alias("below"),
        F.col("total").cast("long"),
    )


def exact_median(
    df: DataFrame, group_cols: list[str], value_col: str, bucket: Column | None = None, weight: Column | None = None
) -> DataFrame:
    """Per group: ``count`` and the middle value (mean of the two middle values for an even count)."""
    pos = value_positions(df, group_cols, value_col, bucket, weight)
    lo = F.floor((F.col("total") + 1) / 2)
    hi = F.floor(F.col("total") / 2) + 1
    covers = lambda p: (F.col("below") < p) & (p <= F.col("below") + F.col("n"))
    picked = pos.where(covers(lo) | covers(hi))
    return picked.groupBy(*group_cols).agg(
        F.max("total").alias("count"),
        (
            (F.max(F.when(covers(lo), F.col(value_col))) + F.max(F.when(covers(hi), F.col(value_col))))
            / F.lit(2.0)
        ).alias("median"),
    )


def descending_rank(df: DataFrame, group_cols: list[str], value_col: str, bucket: Column | None = None) -> DataFrame:
    """Attach ``rank`` (1 + rows of the group with a strictly larger value), ``n_group`` and ``pct_rank``.

    Rows with a null value are dropped.  Equal values share a rank.  The rows
    are read twice (to count values, then to attach ranks), so they are
    stored once first.
    """
    df = materialize(df)
    pos = value_positions(df, group_cols, value_col, bucket)
    ranks = pos.select(
        *group_cols,
        value_col,
        (F.col("total") - F.col("below") - F.col("n") + 1).alias("rank"),
        F.col("total").alias("n_group"),
    )
    out = _join_null_safe(df.where(F.col(value_col).isNotNull()), ranks, [*group_cols, value_col])
    return out.withColumn(
        "pct_rank",
        F.when(F.col("n_group") == 1, F.lit(0.0)).otherwise(
            (F.col("rank") - 1).cast("double") / (F.col("n_group") - 1)
        ),
    )
