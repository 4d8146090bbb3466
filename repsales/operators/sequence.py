"""Previous and next rows within an ordered entity history, robust to hot entities.

A plain ``Window.partitionBy(entity).orderBy(...)`` sends every row of an
entity to one task.  The sale history has entities (a land plot, a block of
flats) that hold a large share of all rows, so that task would hold a large
share of the data.  This module computes the same lag, lead and count values
in two levels instead:

Entities are first sorted into normal and hot ones from a small sample of
rows.  Normal entities use one plain window (one shuffle).  Hot entities are
sequenced in two levels:

1. Rows are split into *chunks*: (entity, day, first characters of the id).
   A chunk is a contiguous run of the entity's order ``(day nulls first, id)``,
   so lag and lead inside a chunk are the true neighbours except at its ends.
2. One row per chunk (its first and last rows and its size) is sequenced per
   entity.  An entity has at most (distinct days x id prefixes) chunks, a
   bound that does not grow with the data.  The last row of the previous
   chunk and the first row of the next chunk fill in the ends.

The hot rows are stored once with their chunk key; the in-chunk window and
the chunk summary (combined map-side) read the stored rows, and the chunk
table is joined back on the chunk key the window already partitioned by.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repsales.session import materialize

# An entity with at least this many rows is sequenced in chunks; smaller
# ones with one plain window (one task holds at most this many rows).
HOT_ENTITY_ROWS = 1_000_000
# Share of rows sampled to find hot entities, and the most hot entities
# tracked by name (beyond it every entity is sequenced in chunks).
HOT_SAMPLE_FRACTION = 0.001
MAX_HOT_ENTITIES = 10_000

# Smallest int: the chunk day of a row without a date, so those rows sort first.
_NULL_DAY = -2147483648


def _chunked_neighbours(
    df: DataFrame,
    entity: str,
    date_col: str,
    id_col: str,
    lags: Mapping[str, str] | None = None,
    leads: Mapping[str, str] | None = None,
    count_name: str | None = None,
    id_prefix: int = 1,
) -> DataFrame:
    """Neighbour values computed in chunks; safe for entities of any size."""
    lags = dict(lags or {})
    leads = dict(leads or {})
    chunk = [entity, "__cd", "__cp"]

    # The hot rows are read twice (in-chunk window, chunk summary), so they
    # are stored once with their chunk key; this also cuts the lineage, so a
    # lost executor re-reads stored rows instead of recomputing them.
    rows = materialize(
        df.withColumns(
            {
                "__cd": F.coalesce(F.unix_date(F.col(date_col)), F.lit(_NULL_DAY)),
                "__cp": F.coalesce(F.substring(F.col(id_col), 1, id_prefix), F.lit("")),
            }
        )
    )
    w_in = Window.partitionBy(*chunk).orderBy(
        F.col(date_col).asc_nulls_first(), F.col(id_col).asc_nulls_first()
    )
    inner: dict[str, Column] = {
        "__first": F.lag(F.lit(1)).over(w_in).isNull(),
        "__last": F.lead(F.lit(1)).over(w_in).isNull(),
    }
    for out, src in lags.items():
        inner[f"__il_{out}"] = F.lag(F.col(src)).over(w_in)
    for out, src in leads.items():
        inner[f"__id_{out}"] = F.lead(F.col(src)).over(w_in)
    sequenced = rows.withColumns(inner)

    # Inside a chunk every row has the same day, so the id orders it.
    summary = [F.count(F.lit(1)).alias("__size")]
    if leads:
        summary.append(
            F.min_by(F.struct(*[F.col(src).alias(out) for out, src in leads.items()]), F.col(id_col)).alias("__h")
        )
    if lags:
        summary.append(
            F.max_by(F.struct(*[F.col(src).alias(out) for out, src in lags.items()]), F.col(id_col)).alias("__t")
        )
    chunks = rows.groupBy(*chunk).agg(*summary)
    w_chunk = Window.partitionBy(entity).orderBy("__cd", "__cp")
    chunk_cols: dict[str, Column] = {}
    for out in lags:
        chunk_cols[f"__pl_{out}"] = F.lag(F.col("__t")[out]).over(w_chunk)
    for out in leads:
        chunk_cols[f"__nl_{out}"] = F.lead(F.col("__h")[out]).over(w_chunk)
    if count_name:
        chunk_cols["__total"] = F.sum("__size").over(Window.partitionBy(entity))
    chunks = chunks.withColumns(chunk_cols).select(*chunk, *chunk_cols.keys())

    out = sequenced.join(chunks, chunk)
    final: dict[str, Column] = {}
    for name in lags:
        final[name] = F.when(F.col("__first"), F.col(f"__pl_{name}")).otherwise(F.col(f"__il_{name}"))
    for name in leads:
        final[name] = F.when(F.col("__last"), F.col(f"__nl_{name}")).otherwise(F.col(f"__id_{name}"))
    if count_name:
        final[count_name] = F.col("__total").cast("long")
    out = out.withColumns(final)
    return out.select(*[c for c in df.columns if c not in final], *final.keys())


def hot_entities(
    df: DataFrame,
    entity: str,
    threshold: int | None = None,
    fraction: float | None = None,
    key: Column | None = None,
) -> list | None:
    """Entities estimated, from a row sample, to hold ``threshold`` rows or more.

    Returns None when there are more than ``MAX_HOT_ENTITIES`` of them (the
    list would not be small enough to broadcast).  Defaults come from
    ``HOT_ENTITY_ROWS`` and ``HOT_SAMPLE_FRACTION``.  ``key`` computes the
    entity, for sampled rows only; without it ``entity`` is a column of ``df``.
    """
    threshold = HOT_ENTITY_ROWS if threshold is None else threshold
    fraction = HOT_SAMPLE_FRACTION if fraction is None else fraction
    sampled = df if key is not None else df.select(entity).where(F.col(entity).isNotNull())
    if fraction < 1.0:
        sampled = sampled.sample(fraction=fraction, seed=17)
    if key is not None:
        sampled = sampled.select(key.alias(entity)).where(F.col(entity).isNotNull())
    cutoff = max(1.0, threshold * fraction / 2)
    found = (
        sampled.groupBy(entity)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= cutoff)
        .limit(MAX_HOT_ENTITIES + 1)
        .collect()
    )
    if len(found) > MAX_HOT_ENTITIES:
        return None
    return [r[0] for r in found]


def _plain_neighbours(df, entity, date_col, id_col, lags, leads, count_name) -> DataFrame:
    w = Window.partitionBy(entity).orderBy(F.col(date_col).asc_nulls_first(), F.col(id_col).asc_nulls_first())
    cols: dict[str, Column] = {}
    for out, src in lags.items():
        cols[out] = F.lag(F.col(src)).over(w)
    for out, src in leads.items():
        cols[out] = F.lead(F.col(src)).over(w)
    if count_name:
        cols[count_name] = F.count(F.lit(1)).over(Window.partitionBy(entity)).cast("long")
    out = df.withColumns(cols)
    return out.select(*[c for c in df.columns if c not in cols], *cols.keys())


def with_neighbours(
    df: DataFrame,
    entity: str,
    date_col: str,
    id_col: str,
    lags: Mapping[str, str] | None = None,
    leads: Mapping[str, str] | None = None,
    count_name: str | None = None,
    hot: list | None | str = "detect",
) -> DataFrame:
    """Add neighbour values along each entity's history.

    ``lags`` maps output column -> source column of the previous row, and
    ``leads`` output -> source of the next row, in the order ``date_col``
    ascending (nulls first) then ``id_col`` ascending.  ``count_name`` adds the
    number of rows of the entity.  Rows with a null entity form one entity of
    their own, so callers drop them first when they mean "no entity".

    ``hot`` lists the entities to sequence in chunks: "detect" samples the
    rows (:func:`hot_entities`), None chunks every entity, and a list (for
    instance one found on a superset of these rows) is used as given.
    """
    lags, leads = dict(lags or {}), dict(leads or {})
    if isinstance(hot, str):
        hot = hot_entities(df, entity)
    if hot is None:
        return _chunked_neighbours(df, entity, date_col, id_col, lags, leads, count_name)
    if not hot:
        return _plain_neighbours(df, entity, date_col, id_col, lags, leads, count_name)
    spark = df.sparkSession
    field = df.schema[entity]
    hot_df = F.broadcast(spark.createDataFrame([(k,) for k in hot], f"`{entity}` {field.dataType.simpleString()}"))
    normal = _plain_neighbours(
        df.join(hot_df, entity, "left_anti"), entity, date_col, id_col, lags, leads, count_name
    )
    heavy = _chunked_neighbours(
        df.join(hot_df, entity, "left_semi"), entity, date_col, id_col, lags, leads, count_name
    )
    return normal.unionByName(heavy)
