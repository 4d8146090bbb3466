"""Connected components of a large graph of links."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repsales.session import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def components(links: DataFrame, store: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """``node`` and ``component`` (its smallest connected node) for every node in links ``a``, ``b``.

    Alternates two steps until every component is a star around its smallest
    node: first each node's larger neighbours are tied to its smallest
    neighbour, then its smaller ones.  Nothing is gathered on the driver but
    two numbers per round.  Nodes without a link to another node are absent.
    ``store`` writes a table to the shared folder and reads it back.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = store(links.where("a <> b").select(larger, smaller).distinct())
    before = None
    while True:
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == before or state[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        far = both.where("b > a").join(_lowest(both), "a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")
        ).distinct()
        near = far.join(_lowest(far), "a")
        edges = store(
            near.select(F.explode(F.array(
                F.struct(F.col("a"), F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b"))
            )).alias("e")).select("e.*").where("a <> b").distinct()
        )
