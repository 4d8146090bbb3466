"""Finding benchmark items inside documents by edit distance.

Documents are read through windows of an item's size.  A window is laid
wherever a short run of the item's bytes stands unchanged anywhere in a text,
so that it lines up with the item; even at a fifth of edits nearly every copy
keeps such a run.  The CGK random walk then turns edit distance into Hamming
distance: it copies a text character by character and repeats some of them, as
random bits say, which are the same for equal characters at the same step.  Few
sampled places of that copy make a hash; of enough such hashes, a window within
the allowed distance shares a few with its item.  Windows that do are compared
with the item exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsales.llm.tables import read
from repsales.llm.words import byte_runs, text_chunks

SIMILARITY = 0.8  # one minus edits over the item's length
# Bytes of an unchanged run, by the least size of the item: short items must make do with shorter ones.
RUNS = ((160, 12), (110, 11), (80, 10), (40, 7), (0, 4))
WALKS, SAMPLES, PLACES = 5, 64, 2  # random walks, hashes per walk, sampled places per hash
SHARED = 13  # hashes that a window must share with its item
STRETCH = 2  # steps of a walk over the item's length
PERIOD = 4096  # steps after which a walk's random bits repeat
ITEM_BYTES = 1 << 20  # item text searched for in one pass over the documents
WINDOW_BYTES = 1 << 20  # window text hashed at a time
SEEN_BITS = 22
RESULT = "doc_id long, item_id long, edits int, similarity double"

_PLAIN = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def edits_within(item: str, text: str, most: float = float("inf")) -> int:
    """Fewest edits that turn the item into some part of the text (bit-parallel dynamic programming).

    Stops as soon as the count can't come down to ``most`` any more; the result is then above it.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    at: dict[str, int] = {}
    for i, c in enumerate(item):
        at[c] = at.get(c, 0) | 1 << i
    up, down, now = full, 0, size
    best, bar = now, most + len(text)
    for c in text:
        match = at.get(c, 0)
        across = (((match & up) + up) ^ up) | match | down
        more, less = down | ~(across | up) & full, up & across
        now += bool(more & top) - bool(less & top)
        if now < best:
            best = now
        bar -= 1
        if now > bar:
            break
        more, less = more << 1, less << 1
        up, down = (less | ~(across | more)) & full, more & across
    return best


class ItemIndex:
    """Runs of bytes and sampled hashes of a block of benchmark items."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.texts = np.array(ids, np.int64), texts
        raw = [t.encode() for t in texts]
        self.size = np.array([len(t) for t in raw], np.int64)
        kinds: dict[int, list[int]] = {}
        for i, size in enumerate(self.size.tolist()):
            kinds.setdefault(min(size, next(run for least, run in RUNS if size >= least)), []).append(i)
        self.runs = {length: self._runs(raw, np.array(items), length) for length, items in kinds.items()}
        rng = np.random.default_rng(5)
        self.advance = rng.integers(0, 2, (WALKS, PERIOD, 256), np.uint8)
        self.advance[:, :, 0] = 0  # the walk waits at the end of the text
        self.places = rng.random((WALKS, SAMPLES, PLACES))
        self.hashes = np.zeros((len(raw), WALKS, SAMPLES), np.int64)
        for i, text in enumerate(raw):
            self.hashes[i] = self.sampled([np.frombuffer(text, np.uint8)], np.array([i]))[0]

    @staticmethod
    def _runs(raw: list[bytes], items: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Sorted hashes of all runs of these items, with item and offset, and which leading bits occur at all."""
        hashes = [byte_runs(raw[i], [length])[0] for i in items]
        counts = [len(h) for h in hashes]
        joined = np.concatenate(hashes)
        order = np.argsort(joined, kind="stable")
        seen = np.zeros(1 << SEEN_BITS, bool)
        seen[joined >> np.uint64(64 - SEEN_BITS)] = True
        offsets = np.concatenate([np.arange(n) for n in counts])
        return joined[order], np.repeat(items, counts)[order], offsets[order], seen

    def sampled(self, windows: list[np.ndarray], item: np.ndarray) -> np.ndarray:
        """Sampled places of the walks over each window (window, walk, hash), packed into one number per hash."""
        size = self.size[item]
        text = np.zeros((len(windows), int(size.max()) + 1), np.uint8)
        for row, window in zip(text, windows, strict=True):
            row[: len(window)] = window
        text, rows = text.ravel(), np.arange(len(windows))
        begin = rows * (len(text) // max(len(windows), 1))
        out = np.zeros((len(windows), WALKS, SAMPLES), np.int64)
        copy = np.zeros((STRETCH * int(size.max()), len(windows)), np.uint8)
        for walk, places in enumerate(self.places):
            at, advance = begin.copy(), self.advance[walk]
            for step, seen in enumerate(copy):
                text.take(at, out=seen, mode="clip")
                at += advance[step % PERIOD].take(seen)
            for place in range(PLACES):
                step = (places[:, place] * (STRETCH * size[:, None])).astype(np.int64)
                out[:, walk] = out[:, walk] << 8 | copy[step, rows[:, None]]
        return out

    def close(self, windows: list[np.ndarray], item: np.ndarray) -> np.ndarray:
        """Whether each window shares enough hashes with its item; windows of like size are hashed together."""
        found, scale = np.zeros(len(windows), bool), np.frexp(self.size[item])[1]
        for s in np.unique(scale):
            rows = np.flatnonzero(scale == s)
            found[rows] = (self.sampled([windows[i] for i in rows], item[rows]) == self.hashes[item[rows]]).sum((1, 2)) >= SHARED
        return found

    def windows(self, joined: bytes, begins: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, item and first byte of the windows that the items' runs lay over joined texts."""
        laid = [np.zeros((0, 3), np.int64)]
        for here, (hashes, items, offsets, seen) in zip(byte_runs(joined, list(self.runs)), self.runs.values(), strict=True):
            found = np.flatnonzero(seen[here >> np.uint64(64 - SEEN_BITS)])
            low = np.searchsorted(hashes, here[found])
            many = np.searchsorted(hashes, here[found], "right") - low
            at = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            found = np.repeat(found, many)
            laid.append(np.column_stack([np.searchsorted(begins, found, "right") - 1, items[at], found - offsets[at]]))
        return tuple(np.unique(np.concatenate(laid), axis=0).T)


def _plain(text: F.Column) -> F.Column:
    return F.lower(text)


def _search(docs: DataFrame, index: ItemIndex, similarity: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value

        def compared(held: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
            best: dict[tuple[int, int], int] = {}
            item = np.array([h[1] for h in held])
            own = [np.frombuffer(text, np.uint8)[lead : lead + index.size[i]] for _, i, text, lead in held]
            for k in np.flatnonzero(index.close(own, item)):
                doc, i, text, _ = held[k]
                most = (1 - similarity) * len(index.texts[i]) + 1e-9
                edits = edits_within(index.texts[i], text.decode(errors="ignore"), most)
                if edits <= most:
                    best[doc, i] = min(edits, best.get((doc, i), edits))
            rows = [(doc, int(index.ids[i]), e, 1 - e / len(index.texts[i])) for (doc, i), e in best.items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.float64())
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], ["doc_id", "item_id", "edits", "similarity"]
            )

        held, size = [], 0
        for part, texts in text_chunks(batches):
            joined = b"\n".join(t.translate(_PLAIN) for t in texts)
            begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
            ids = part.column(0).to_pylist()
            for text, item, start in zip(*(x.tolist() for x in index.windows(joined, begins)), strict=True):
                slack = int(index.size[item] * (1 - similarity)) + 1
                low = max(start, int(begins[text]))
                first = max(low - slack, int(begins[text]))
                end = min(start + int(index.size[item]) + slack, int(begins[text + 1]) - 1)
                held.append((ids[text], item, joined[first:end], low - first))
                size += int(index.size[item])
                if size >= WINDOW_BYTES:
                    yield compared(held)
                    held, size = [], 0
        if held:
            yield compared(held)

    return docs.select("doc_id", _plain(F.col("text")).alias("text")).mapInArrow(run, RESULT)


def contaminated(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id``, ``item_id``, ``edits`` and ``similarity`` of every benchmark item found in a document.

    Letter case and the kind of white space don't count.  Null and empty items
    and texts match nothing; an item given twice is reported once per
    ``item_id``.  Documents without an id are reported without one.  Texts of
    any length are read whole, a few at a time.  Items are searched for in
    blocks of about a megabyte, each in one pass over the documents.
    """
    items = items.select("item_id", F.trim(F.translate(_plain(F.col("text")), "\t\n\x0b\x0c\r", "     ")).alias("text"))
    items = items.where("item_id is not null and text <> ''").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEM_BYTES))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        part = _search(docs, ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows]), similarity)
        found = part if found is None else found.union(part)
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"), F.max("similarity").alias("similarity"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains, up to a fifth of edits."""
    return contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
