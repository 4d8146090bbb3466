"""Exact copies of documents, found with an extendible hash index in shared files.

Every different text is an entry under a 64-bit key.  A directory over the
leading bits of the keys gives each entry its bucket: where a bucket would hold
too much it splits, and the directory doubles when it has no bit left to tell
the halves apart.  One task owns each bucket, that is, one range of keys: it
chains the different texts of a key and compares bytes before it calls two
texts copies.  Entries and decisions lie in the shared checkpoint folder, so a
lost executor repeats only its own buckets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repsales.llm.tables import read, stored
from repsales.llm.words import text_chunks

BUCKET_BYTES = 64 << 20
FLUSH_BYTES = 32 << 20
OUTPUT_BYTES = 8 << 20
ID_BYTES = 40  # memory of one document id in a list
MAX_DEPTH = 20

ENTRY = pa.schema([
    ("entry_id", pa.int64()), ("key", pa.int64()), ("text", pa.binary()), ("text_sha256", pa.string()),
    ("doc_ids", pa.list_(pa.int64())), ("first_at", pa.int32()),
])
ENTRY_COLUMNS = "entry_id long, key long, text binary, text_sha256 string, doc_ids array<long>, first_at int"


def normalised(text: bytes) -> bytes:
    """The text with one space for every run of spaces and of the control characters tab to carriage return."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def _place(doc_id: int | None) -> tuple[bool, int]:
    """Sorts ids in ascending order, missing ones last."""
    return doc_id is None, doc_id or 0


def entries(docs: DataFrame, key_bits: int = 64) -> DataFrame:
    """One entry for each different text of some 32 MB of input, with the ids of the documents that have it.

    ``first_at`` is the place of the smallest id.  Copies that one task reads
    travel as one entry from here on, so a text that a third of all documents
    share is compared once for each 32 MB.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        seen, size = {}, 0

        def flushed() -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            rows, bytes_held = [], 0
            for text, ids in seen.items():
                digest = hashlib.sha256(text)
                key = int.from_bytes(digest.digest()[:8], "big", signed=True) >> (64 - key_bits) << (64 - key_bits)
                rows.append((next_id, key, text, digest.hexdigest(), ids, min(range(len(ids)), key=lambda i: _place(ids[i]))))
                next_id += 1
                bytes_held += len(text)
                if bytes_held > OUTPUT_BYTES:
                    yield _batch(rows, ENTRY)
                    rows, bytes_held = [], 0
            if rows:
                yield _batch(rows, ENTRY)

        for part, texts in text_chunks(batches):
            for doc_id, text in zip(part.column("doc_id").to_pylist(), map(normalised, texts), strict=True):
                if text not in seen:
                    seen[text] = []
                    size += len(text)
                seen[text].append(doc_id)
                size += ID_BYTES
            if size > FLUSH_BYTES:
                yield from flushed()
                seen, size = {}, 0
        yield from flushed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ENTRY_COLUMNS)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def directory(loads: np.ndarray, capacity: int) -> np.ndarray:
    """The bucket of every key prefix, as short a directory as tells all buckets apart.

    ``loads`` has the bytes under every prefix of the greatest depth.  A bucket
    above ``capacity`` splits until it fits or holds one such prefix.
    """
    deepest = len(loads).bit_length() - 1
    before = np.concatenate([[0], np.cumsum(loads)])
    depth, depths, unchecked = 0, [], [(0, 0)]
    while unchecked:
        first, own = unchecked.pop()
        width = 1 << (deepest - own)
        if own == deepest or before[first + width] - before[first] <= capacity:
            depths.append(own)
        else:
            if own == depth:
                depth += 1  # the directory doubles
            unchecked += [(first + width // 2, own + 1), (first, own + 1)]
    return np.repeat(np.arange(len(depths)), [1 << (depth - own) for own in depths])


def _prefix(key: Column, bits: int) -> Column:
    return F.shiftrightunsigned(key, 64 - bits).cast("int") if bits else F.lit(0)


def with_buckets(found: DataFrame, capacity: int = BUCKET_BYTES) -> tuple[DataFrame, int]:
    """Entries with their ``bucket``, and the number of buckets.

    The driver sees one sum for each prefix, at most a million, and as many go
    to the executors.
    """
    total = found.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    deepest = min(MAX_DEPTH, (total // capacity).bit_length() + 5)
    loads = np.zeros(1 << deepest, np.int64)
    for prefix, size in found.groupBy(_prefix(F.col("key"), deepest)).agg(F.sum(F.octet_length("text"))).collect():
        loads[prefix] = size
    slots = directory(loads, capacity)
    table = found.sparkSession.createDataFrame(list(enumerate(slots.tolist())), "prefix int, bucket int")
    depth = len(slots).bit_length() - 1
    placed = found.withColumn("prefix", _prefix(F.col("key"), depth)).join(F.broadcast(table), "prefix")
    return placed, int(slots[-1]) + 1


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide on all entries of a bucket, sorted by key: each key has a chain of different texts."""
    schema = pa.schema([("entry_id", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("keeper", pa.bool_())])
    current, chain = None, []

    def decided() -> list[tuple]:
        rows = []
        for _, held in chain:
            keeper, keep_id, _ = min(held, key=lambda e: (_place(e[1]), e[0]))
            size = sum(n for _, _, n in held)
            rows += [(entry, keep_id, size, entry == keeper) for entry, _, _ in held]
        return rows

    for batch in batches:
        done = []
        for entry, key, text, least, count in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if key != current:
                done += decided()
                current, chain = key, []
            for other, held in chain:
                if other == text:
                    held.append((entry, least, count))
                    break
            else:
                chain.append((text, [(entry, least, count)]))
        if done:
            yield _batch(done, schema)
    if chain:
        yield _batch(decided(), schema)


def exact_copies(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES, key_bits: int = 64) -> DataFrame:
    """Which documents stay when every text is kept once.

    Takes ``doc_id`` and ``text`` and ignores other columns.  Returns one row
    per input row: ``doc_id``, ``keep_id`` (smallest id with the same text),
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).
    Texts are the same if they differ only in the length and kind of white
    space between and around words; null counts as empty.  Rows without an id
    come last in their group, and of rows that repeat an id one is kept.  An
    empty table gives no rows.  Long texts are held whole, a few of them at a
    time.  ``key_bits`` below 64 makes different texts share a key, which
    changes nothing but the length of the chains.
    """
    found = stored(entries(docs, key_bits))
    placed, buckets = with_buckets(found, bucket_bytes)
    decisions = (
        placed.select("bucket", "key", "entry_id", "text", F.get("doc_ids", "first_at").alias("least"), F.size("doc_ids").alias("count"))
        .repartitionById(buckets, "bucket").sortWithinPartitions("key", "entry_id")
        .select("entry_id", "key", "text", "least", "count")
        .mapInArrow(_compare, "entry_id long, keep_id long, group_size long, keeper boolean")
    )
    members = found.select("entry_id", "text_sha256", "first_at", F.posexplode("doc_ids").alias("at", "doc_id"))
    return members.join(decisions, "entry_id").select(
        "doc_id", "keep_id", "group_size", (F.col("keeper") & (F.col("at") == F.col("first_at"))).alias("kept"), "text_sha256"
    )


def documents_kept_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table with the decision for every row."""
    return exact_copies(read(spark, data_dir, "documents"))
