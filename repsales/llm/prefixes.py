"""The tree of conversation beginnings: which opening turns are shared, and what keeping them saves.

Every beginning of a conversation is a node, known by a digest.  A count-min
sketch of all digests is built first.  Its estimates are never too low, so an
estimate of one proves that no other conversation begins like that: the rest of
the conversation is a branch of its own, whose nodes are written down without
looking at other conversations.  Only beginnings that may be shared, and the
first turn of each branch, are shuffled and grouped exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from repsales.llm.tables import stored

PIECE_TURNS = 4096
MAX_CELLS = 1 << 24
CELLS_PER_TURN = 8
BLOCK_CELLS = 1 << 16
ROOT = bytes(16)
EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _batch(names: str, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names.split())


def turn_digests(turns: DataFrame) -> DataFrame:
    """Digests of all beginnings of every conversation, in pieces of up to 4,096 turns.

    ``depth`` is that of the piece's first turn; ``digests`` and ``sizes`` pack
    16 bytes and one long for each turn; ``last`` marks a conversation's last
    piece.  Turns stream through in order, so that a conversation of any length
    takes the memory of one piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, depth, digest, digests, sizes = None, 1, ROOT, [], []
        piece = lambda last: (conv, depth, b"".join(digests), np.array(sizes, np.int64).tobytes(), last)
        for batch in batches:
            done = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if sizes and (conv_id != conv or len(sizes) == PIECE_TURNS):
                    done.append(piece(conv_id != conv))
                    depth, digests, sizes = depth + len(sizes), [], []
                if conv_id != conv:
                    conv, depth, digest = conv_id, 1, ROOT
                role, text = role.encode(), text.encode()
                digest = hashlib.blake2b(b"%s%d %s%s" % (digest, len(role), role, text), digest_size=16).digest()
                digests.append(digest)
                sizes.append(len(text))
            if done:
                yield _batch("conv_id depth digests sizes last", done)
        if sizes:
            yield _batch("conv_id depth digests sizes last", [piece(True)])

    return (
        turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")
        .mapInArrow(run, "conv_id long, depth long, digests binary, sizes binary, last boolean")
    )


def _cells(digests: bytes, cells: int) -> np.ndarray:
    """The cell of each digest in either row of a sketch: the digest's two halves are independent hashes."""
    return (np.frombuffer(digests, np.uint64).reshape(-1, 2) & np.uint64(cells - 1)).astype(np.int64).T


def count_min_sketch(pieces: DataFrame, cells: int) -> np.ndarray:
    """Two rows of ``cells`` counters over all digests; counting stops at two.

    Partial sketches are summed in blocks by the executors.  The driver gets
    the sum, two bytes for each cell and so at most 32 MB.
    """
    block_cells = min(BLOCK_CELLS, cells)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((2, cells), np.uint8)
        for batch in batches:
            for row, found in zip(sketch, _cells(b"".join(batch.column(0).to_pylist()), cells), strict=True):
                found, times = np.unique(found, return_counts=True)
                row[found] = np.minimum(row[found] + times, 2)
        for block, counts in enumerate(sketch.reshape(-1, block_cells)):
            if counts.any():
                yield _batch("block counts", [(block, counts.tobytes())])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts = np.frombuffer(counts, np.uint8)
                sums[block] = np.minimum(sums[block] + counts, 2) if block in sums else counts
        for block, counts in sums.items():
            yield _batch("block counts", [(block, counts.tobytes())])

    counted = pieces.select("digests").mapInArrow(count, "block long, counts binary")
    sketch = np.zeros((2 * cells // block_cells, block_cells), np.uint8)
    for block, counts in counted.repartition("block").mapInArrow(merge, "block long, counts binary").collect():
        sketch[block] = np.frombuffer(counts, np.uint8)
    return sketch.reshape(2, cells)


def screened(pieces: DataFrame, sketch: np.ndarray) -> DataFrame:
    """Beginnings that may be shared, and the first one of each branch.

    A row stands for the beginnings from ``depth`` to ``branch_end``: only the
    first turn of a branch stands for more than one.  ``ends``: the
    conversation ends there.
    """
    cells = sketch.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, depth, digests, sizes, last in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sizes = np.frombuffer(sizes, np.int64).tolist()
                first, second = _cells(digests, cells)
                alone = np.flatnonzero(np.minimum(sketch[0, first], sketch[1, second]) == 1)
                stop = int(alone[0]) if len(alone) else len(sizes) - 1
                for i in range(stop + 1):
                    end = len(sizes) - 1 if i == stop else i
                    rows.append((conv, depth + i, depth + end, digests[16 * i : 16 * i + 16], sizes[i], last and end == len(sizes) - 1))
            if rows:
                yield _batch("conv_id depth branch_end digest size ends", rows)

    return pieces.mapInArrow(run, "conv_id long, depth long, branch_end long, digest binary, size long, ends boolean")


def id_list_digests(members: DataFrame) -> DataFrame:
    """SHA-256 of each ``digest``'s ``conv_id`` values, in ascending order and joined by commas.

    Ids are sorted and joined over ranges first, so a group that holds a third
    of all conversations is spread over many tasks, and the one that hashes it
    reads long strings, not rows.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            starts = [i for i in range(len(ids)) if not i or group[i] != group[i - 1]]
            rows = [(group[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
            if rows:
                yield _batch("digest first joined", rows)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, state = None, None
        for batch in batches:
            done = []
            for key, joined in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if key == group:
                    state.update(b"," + joined.encode())
                    continue
                if state:
                    done.append((group, state.hexdigest()))
                group, state = key, hashlib.sha256(joined.encode())
            if done:
                yield _batch("digest ends_sha256", done)
        if state:
            yield _batch("digest ends_sha256", [(group, state.hexdigest())])

    joined = (
        members.select("digest", "conv_id").repartitionByRange("digest", "conv_id").sortWithinPartitions("digest", "conv_id")
        .mapInArrow(join, "digest binary, first long, joined string")
    )
    return (
        joined.repartition("digest").sortWithinPartitions("digest", "first").select("digest", "joined")
        .mapInArrow(digest, "digest binary, ends_sha256 string")
    )


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, max_cells: int = MAX_CELLS) -> DataFrame:
    """One row for every different beginning of the conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  ``conversations`` may list further ``conv_id``, which have no
    turns.  A node is a sequence of ``depth`` turns, down from the empty root:

    * ``conv_id``: the smallest conversation that begins with it, and
      ``parent_conv_id`` that of its parent (root: null)
    * ``n_convs``, ``n_children``, ``n_leaves``: conversations that begin with
      it, nodes one turn longer, and nodes without children from here down
    * ``saved_tokens``: bytes of text that need not be processed again from
      here down if every node's last turn is kept after its first use
    * ``ends_sha256``: digest of the ids of the conversations that end here

    Turns are ordered by ``turn`` (null first), then by role and text; repeated
    rows are turns of their own.  Null roles and texts count as empty.  Rows
    without a ``conv_id`` belong to no conversation and are left out.  An empty
    table has no nodes.  One turn's text is held whole.
    """
    turns = turns.select(
        F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    ).where("conv_id is not null")
    pieces = stored(turn_digests(turns))
    total = pieces.agg(F.sum(F.octet_length("digests") / 16)).first()[0] or 0
    cells = min(max_cells, 1 << int(CELLS_PER_TURN * total).bit_length())
    seen = stored(screened(pieces, count_min_sketch(pieces, cells)))
    turnless = (
        seen.select("conv_id").limit(0) if conversations is None
        else conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        .join(seen.where("depth = 1"), "conv_id", "left_anti")
    )
    everyone = seen.where("depth = 1").select("conv_id").union(turnless)
    first_conv = everyone.agg(F.min("conv_id")).first()[0]

    ends_here = F.col("ends") & (F.col("branch_end") == F.col("depth"))
    groups = stored(seen.groupBy("digest").agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("first_conv"), F.count_if(ends_here).alias("n_ends")
    ))
    grouped = seen.join(groups, "digest")
    down = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    is_first, branches = F.col("first_conv") == F.col("conv_id"), F.col("branch_end") > F.col("depth")
    # Each node is counted once, on the path of the first conversation that has it.
    paths = grouped.select(
        "digest", "depth", "n_convs", "first_conv", F.lead("first_conv").over(down).alias("parent"),
        F.when(branches, True).otherwise(F.coalesce(F.lag(is_first).over(down), F.lit(False))).alias("child"),
        F.first(branches | (is_first & (F.col("n_convs") == F.col("n_ends")))).over(down).alias("leaf"),
        F.sum(F.when(is_first, (F.col("n_convs") - 1) * F.col("size")).otherwise(0)).over(down).alias("saved"),
    )
    nodes = stored(paths.groupBy("digest").agg(
        F.min("first_conv").alias("conv_id"), F.min("depth").alias("depth"), F.coalesce(F.min("parent"), F.lit(first_conv)).alias("parent_conv_id"),
        F.min("n_convs").alias("n_convs"), F.count_if("child").alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"),
    ))
    root = (
        everyone.select("conv_id", F.lit(1).alias("conv"), F.lit(0).alias("child"), F.lit(0).alias("leaves"), F.lit(0).alias("saved"))
        .union(nodes.where("depth = 1").select(F.lit(None), F.lit(0), F.lit(1), "n_leaves", "saved_tokens"))
        .agg(F.min("conv_id").alias("conv_id"), F.sum("conv").alias("n_convs"), F.sum("child").alias("n_children"),
             F.greatest(F.sum("leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
        .where("n_convs > 0")
        .select(F.lit(ROOT).alias("digest"), "conv_id", F.lit(0).alias("depth"), F.lit(None).alias("parent_conv_id"),
                "n_convs", "n_children", "n_leaves", "saved_tokens")
    )
    ends = id_list_digests(
        seen.where(ends_here).select("digest", "conv_id").union(turnless.select(F.lit(ROOT), "conv_id"))
    )
    shared = nodes.union(root).join(ends, "digest", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(EMPTY_SHA256)))
    branch_ends = F.col("ends") & (F.col("node_depth") == F.col("branch_end"))
    branch_nodes = seen.where(branches).withColumn("node_depth", F.explode(F.sequence(F.col("depth") + 1, "branch_end"))).select(
        "conv_id", F.col("node_depth").alias("depth"), F.col("conv_id").alias("parent_conv_id"), F.lit(1).alias("n_convs"),
        F.when(branch_ends, 0).otherwise(1).alias("n_children"), F.lit(1).alias("n_leaves"), F.lit(0).alias("saved_tokens"),
        F.when(branch_ends, F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(EMPTY_SHA256).alias("ends_sha256"),
    )
    return shared.select(*COLUMNS).union(branch_nodes)
