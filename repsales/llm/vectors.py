"""Near-duplicate vectors by cosine, screened with binary codes of rotated vectors.

Each vector is turned by a random rotation and kept as one sign bit per
dimension, with a correction factor that makes inner products estimated from
the bits unbiased.  The estimate and its confidence bound decide which pairs
are worth an exact cosine.  Pairs are looked for among vectors that share one
of their nearest pivots, which are a sample of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from repsales.llm.components import components, star_links
from repsales.llm.tables import read, stored

COSINE = 0.9
PER_PIVOT = 64  # vectors per pivot, up to MAX_PIVOTS of them
MAX_PIVOTS = 16_384
NEAREST = 6  # pivots of each vector
CELL = 4096  # vectors of one pivot compared in one task; larger cells are dealt out in pairs of parts
CONFIDENCE = 4.0  # standard errors of an estimate beyond which a pair is left out
BLOCK = 1024
HELD = 1 << 20  # links of a cell held before they are folded into its groups


def rotation(dimensions: int) -> np.ndarray:
    """The same random rotation for every task."""
    q, r = np.linalg.qr(np.random.default_rng(11).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows of length one, in double precision; scaled first, as squares of tiny or huge values would be lost."""
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def apart(pivots: np.ndarray, cosine: float) -> np.ndarray:
    """The unit vectors of which no two reach this cosine; of those that do, the first stays."""
    kept = np.zeros((0, pivots.shape[1]), pivots.dtype)
    for at in range(0, len(pivots), BLOCK):
        block = pivots[at : at + BLOCK]
        if len(kept):
            block = block[(block @ kept.T).max(1) < cosine]
        near, free = block @ block.T >= cosine, np.ones(len(block), bool)
        for i in range(len(block)):
            if free[i]:
                free[i + 1 :] &= ~near[i, i + 1 :]
        kept = np.concatenate([kept, block[free]])
    return kept


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of the rotated unit vectors, and each vector's inner product with what its bits stand for."""
    turned = unit(vectors) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(vectors.shape[1])


def close_vectors(vectors: np.ndarray, codes: np.ndarray, factors: np.ndarray, left: np.ndarray, right: np.ndarray, cosine: float):
    """Pairs (i from ``left``, j from ``right``, i before j if they are the same) with at least this cosine."""
    size = vectors.shape[1]
    exact = unit(vectors)
    turned = (exact @ rotation(size)).astype(np.float32)
    signs = (np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1) / np.float32(np.sqrt(size))
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factors**2, 0)) / factors / np.sqrt(max(size - 1, 1))
    same = left is right
    for a in range(0, len(left), BLOCK):
        i = left[a : a + BLOCK]
        for b in range(a if same else 0, len(right), BLOCK):
            j = right[b : b + BLOCK]
            estimate = signs[i] @ turned[j].T / factors[i, None].astype(np.float32)
            x, y = np.nonzero(estimate + error[i, None] >= cosine)
            x, y = i[x], j[y]
            if same:
                x, y = x[x < y], y[x < y]
            for at in range(0, len(x), 1 << 16):
                p, q = x[at : at + (1 << 16)], y[at : at + (1 << 16)]
                near = np.einsum("ij,ij->i", exact[p], exact[q]) >= cosine
                yield p[near], q[near]


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.array(values.flatten()).reshape(len(values), -1)


def _link_length(usable: DataFrame, total: int, cosine: float) -> DataFrame:
    """Distinct ``embedding`` of ``total`` usable vectors of one length, with ``copies``, ``links`` to others and ``component``."""
    spark = usable.sparkSession
    classes = stored(usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    wanted = min(MAX_PIVOTS, max(NEAREST, total // PER_PIVOT))
    sample = classes.orderBy(F.xxhash64("id"), "id").limit(wanted).select("embedding").toArrow()["embedding"]
    # Twice the squared distance that linked vectors may have.
    pivots = spark.sparkContext.broadcast(apart(unit(_matrix(sample)).astype(np.float32), 2 * cosine - 1) if len(sample) else None)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                x = _matrix(part.column(0))
                codes, factors = encode(x)
                scores = unit(x).astype(np.float32) @ pivots.value.T
                near = min(NEAREST, scores.shape[1])
                cells = np.sort(np.argpartition(-scores, near - 1, axis=1)[:, :near], axis=1).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * near, pa.array(cells.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(factors), lists],
                    ["embedding", "id", "copies", "code", "factor", "cells"],
                )

    kind = "embedding array<float>, id long, copies long, code binary, factor double, cells array<int>"
    indexed = stored(classes.select(F.col("embedding").cast("array<float>"), "id", "copies").mapInArrow(assign, kind))
    sizes = indexed.select(F.explode("cells").alias("cell")).groupBy("cell").count().where(F.col("count") > CELL)
    parts = F.coalesce(F.ceil(F.col("count") / CELL), F.lit(1)).cast("int")
    placed = (
        indexed.select("*", F.explode("cells").alias("cell")).join(F.broadcast(sizes), "cell", "left")
        .withColumn("part", F.pmod(F.xxhash64("id"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("cell", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part",
                "id", "copies", "embedding", "code", "factor", "cells")
    )

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        cell, low, high = (k.as_py() for k in key)
        rows = rows.combine_chunks()
        ids, copies, part = (rows[c].to_numpy() for c in ("id", "copies", "part"))
        cells = _matrix(rows["cells"])
        codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        left = np.flatnonzero(part == low)
        right = left if low == high else np.flatnonzero(part == high)
        links, root, ends, held = np.zeros(len(ids), np.int64), np.arange(len(ids)), [], 0

        def folded() -> np.ndarray:
            a, b = (np.concatenate(x) for x in zip((np.arange(len(ids)), root), *ends, strict=True))
            return star_links(a, b, len(ids))

        for i, j in close_vectors(_matrix(rows["embedding"]), codes, rows["factor"].to_numpy(), left, right, cosine):
            # A pair that shares several pivots counts at the first of them.
            shared = np.where((cells[i][:, :, None] == cells[j][:, None, :]).any(2), cells[i], np.iinfo(np.int32).max).min(1)
            i, j = i[shared == cell], j[shared == cell]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            ends.append((i, j))
            held += len(i)
            if held >= HELD:
                root, ends, held = folded(), [], 0
        root = folded()
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "root": ids[root][some]})

    found = stored(placed.groupBy("cell", "low", "high").applyInArrow(compare, "id long, links long, root long"))
    groups = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    others = found.groupBy("id").agg(F.sum("links").alias("links"))
    return (
        classes.join(others, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
        .select("embedding", "id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))
    )


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links`` (other vectors with at least this cosine) and ``component_id``.

    Equal vectors are searched for once.  Vectors of different lengths are
    never compared; each length that occurs is searched on its own.  Null and
    zero vectors and those with null or non-finite components link with nothing.
    """
    good = F.expr("forall(embedding, x -> x is not null and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)")
    usable = vectors.select("vec_id", "embedding").where(good)
    lengths = usable.groupBy(F.size("embedding").alias("n")).count().orderBy("n").collect()
    described = vectors.sparkSession.createDataFrame([], T.StructType([
        vectors.schema["embedding"], *(T.StructField(c, T.LongType()) for c in ("id", "copies", "links", "component"))
    ]))
    for row in lengths:
        described = described.union(_link_length(usable.where(F.size("embedding") == row["n"]), row["count"], cosine))
    return vectors.select("vec_id", "embedding").join(described, "embedding", "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.col("links"), F.lit(0)).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every vector; the vector with the smallest id of a group is kept."""
    return link_vectors(read(spark, data_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
