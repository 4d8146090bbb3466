"""Near-duplicate documents by SimHash fingerprints, found by meeting in the middle.

Two fingerprints within ``distance`` bits differ in at most half of that in
one of their two halves.  Each distinct fingerprint therefore emits, for each
half, all variants of that half within half of what may differ there; two
close fingerprints share a variant, and fingerprints that share one are
compared over all 64 bits.  The search is exact for every distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from repsales.llm.components import components
from repsales.llm.tables import read, shuffle_partitions, stored
from repsales.llm.words import mix, text_chunks

SHINGLE_WORDS = 4
DISTANCE = 4
SMALL_GROUP = 32
BLOCK = 1 << 16  # shingles hashed at a time

_hash = partial(xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the shingles' hashes; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, BLOCK):
        shingles = (b" ".join(words[i : i + shingle_words]) for i in range(at, min(at + BLOCK, count)))
        hashes = np.fromiter(map(_hash, shingles), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint ``print`` (as a signed long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            found = pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), found], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, print long")


def half_masks(distance: int) -> np.ndarray:
    """Bit masks over 64 bits: all flips of one half within half of what may differ there; high half first."""
    reach = (distance // 2 + 1) // 2
    flips = [sum(1 << i for i in bits) for k in range(reach + 1) for bits in combinations(range(32), k)]
    return np.array([f << 32 for f in flips] + flips, np.uint64)


def close_pairs(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all close fingerprints with equal keys; in large groups, a spanning tree's."""
    order = np.argsort(keys, kind="stable")
    keys, prints = keys[order], prints[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
    sizes = np.diff(np.append(starts, len(keys)))
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    left, right = [], []
    for step in range(1, SMALL_GROUP):
        at = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(at):
            break
        at = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        left.append(prints[at])
        right.append(prints[at + step])
    for start, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP], strict=True):
        rest = prints[start : start + size]
        while len(rest):
            frontier, rest = [rest[0]], rest[1:]
            while frontier and len(rest):
                centre = frontier.pop()
                near = np.bitwise_count(rest ^ centre) <= distance
                if near.any():
                    found, rest = rest[near], rest[~near]
                    left.append(np.full(len(found), centre))
                    right.append(found)
                    frontier.extend(found)
    none = [np.zeros(0, np.uint64)]
    return np.concatenate(left or none), np.concatenate(right or none)


def close_fingerprints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect all within ``distance`` bits.

    Variants travel in packed blocks, one row per block and target partition:
    the fingerprint and the number of the variant, from which the receiver
    derives the variant again.
    """
    partitions = shuffle_partitions(prints.sparkSession)
    masks = half_masks(distance)
    half = len(masks) // 2
    kept = np.repeat(np.array([0xFFFFFFFF00000000, 0xFFFFFFFF], np.uint64), half)

    def variants(values: np.ndarray, number: np.ndarray) -> np.ndarray:
        return mix(((values ^ masks[number]) & kept[number]) + (number >= half).astype(np.uint64) * np.uint64(1 << 63 | 1 << 40))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.repeat(np.array(batch.column(0)).view(np.uint64), len(masks))
            number = np.tile(np.arange(len(masks), dtype=np.uint16), batch.num_rows)
            target = variants(values, number) % np.uint64(partitions)
            order = np.argsort(target, kind="stable")
            cuts = np.searchsorted(target[order], np.arange(partitions + 1, dtype=np.uint64))
            values, number = values[order], number[order]
            rows = [(i, a, b) for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b]
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _, _ in rows], pa.int32()),
                pa.array([values[a:b].tobytes() for _, a, b in rows], pa.binary()),
                pa.array([number[a:b].tobytes() for _, a, b in rows], pa.binary()),
            ], ["target", "values", "numbers"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, numbers = [], []
        for batch in batches:
            values += [np.frombuffer(x, np.uint64) for x in batch.column(1).to_pylist()]
            numbers += [np.frombuffer(x, np.uint16) for x in batch.column(2).to_pylist()]
        if values:
            value = np.concatenate(values)
            a, b = close_pairs(variants(value, np.concatenate(numbers)), value, distance)
            pairs = np.unique(np.column_stack([a, b]).view(np.int64), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return (
        prints.select("print").distinct()
        .mapInArrow(emit, "target int, values binary, numbers binary")
        .repartition(partitions, "target")
        .mapInArrow(match, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``: the smallest id reachable over close fingerprints.

    Null and empty texts have the fingerprint 0 and are linked like others.
    Documents with the same fingerprint are searched for once.
    """
    prints = stored(fingerprints(docs, shingle_words))
    groups = components(close_fingerprints(prints, distance))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    labelled = first.join(groups, first["print"] == groups["node"], "left").select(
        "print", "first", F.coalesce("component", "print").alias("component")
    )
    lowest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    members = stored(labelled.join(lowest, "component").select("print", "component_id"))
    return prints.join(members, "print").select("doc_id", "print", "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    return near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )
