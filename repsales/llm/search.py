"""Ranked search for a set of query items by scanning the documents themselves.

No index over documents is kept.  All terms of the items go into one
Aho-Corasick automaton, each guarded by a space on both sides, and every text
runs through it once per pass: the first pass counts how many documents hold
each term, the second scores the documents.  Counts go straight from the
automaton's outputs to the items that ask for the term.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repsales.llm.tables import read
from repsales.llm.words import text_chunks

# Bytes of term characters stay (A-Z in lower case, everything beyond ASCII as it is), all others part terms.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
PIECE_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20
SCORE_CELLS = 1 << 22
DOCUMENTS, TERMS = -1, -2  # keys of the two totals among the counts per term


def folded_pieces(text: bytes) -> Iterator[bytes]:
    """The text with one or more spaces around every term, in pieces that share the space they are cut at."""
    folded, start = b" " + text.translate(FOLD) + b" ", 0
    while len(folded) - start > PIECE_BYTES:
        end = folded.find(b" ", start + PIECE_BYTES)
        yield folded[start : end + 1]
        start = end
    yield folded[start:]


class TermScanner:
    """Counts the given terms in texts."""

    def __init__(self, terms: list[bytes]):
        self.automaton = ahocorasick.Automaton()
        for i, term in enumerate(terms):
            self.automaton.add_word(f" {term.decode('latin-1')} ", i)
        self.automaton.make_automaton()

    def count(self, text: bytes) -> tuple[int, Counter]:
        """How many terms of any kind the text has, and how often each given one occurs."""
        length, found = 0, Counter()
        for piece in folded_pieces(text):
            gap = np.frombuffer(piece, np.uint8) == 32
            length += int(np.count_nonzero(gap[:-1] & ~gap[1:]))
            found.update(map(itemgetter(1), self.automaton.iter(piece.decode("latin-1"))))
        return length, found


def item_terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class ItemBlock:
    """Items that are searched for in one scan: their terms, and for every term the items that hold it."""

    def __init__(self, items: list[tuple[int | None, list[str]]]):
        self.ids = [item for item, _ in items]
        counts = [Counter(term for text in texts for term in item_terms(text)) for _, texts in items]
        self.terms = sorted({term for c in counts for term in c})
        number = {term: i for i, term in enumerate(self.terms)}
        holders = sorted((number[term], item, n) for item, c in enumerate(counts) for term, n in c.items())
        self.holders, self.repeats = (np.array([h[i] for h in holders], np.int64) for i in (1, 2))
        self.first = np.searchsorted([h[0] for h in holders], np.arange(len(self.terms) + 1))

    def scores(self, counted: list[tuple[int, Counter]], weights: np.ndarray, documents: int, terms: int) -> np.ndarray:
        """Score of every item for each of the counted texts."""
        scores = np.zeros((len(counted), len(self.ids)), np.int64)
        sizes = [len(found) for _, found in counted]
        if not sum(sizes):
            return scores
        doc = np.repeat(np.arange(len(counted)), sizes)
        term = np.fromiter((t for _, found in counted for t in found), np.int64, len(doc))
        tf = np.fromiter((n for _, found in counted for n in found.values()), np.int64, len(doc))
        norm = np.array([25 + 75 * n * documents // terms for n, _ in counted], np.int64)[doc]
        gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * norm))
        wanted = self.first[term + 1] - self.first[term]
        entry = np.repeat(self.first[term] - np.cumsum(wanted) + wanted, wanted) + np.arange(wanted.sum())
        np.add.at(scores, (np.repeat(doc, wanted), self.holders[entry]), np.repeat(gain, wanted) * self.repeats[entry])
        return scores


def _count_terms(terms: list[bytes]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Documents per term, documents with a term and all terms, summed over a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, totals = TermScanner(terms), Counter()
        for _, texts in text_chunks(batches):
            for text in texts:
                length, found = scanner.count(text)
                totals.update(found.keys())
                totals[DOCUMENTS] += length > 0
                totals[TERMS] += length
        yield pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.int64()), pa.array(totals.values(), pa.int64())], ["term", "n"])

    return run


def _best(rows: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` first rows (item, -score, without id, doc_id) of every item."""
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.arange(len(rows)) - np.searchsorted(rows[:, 0], rows[:, 0]) < k]


def _score_documents(
    block: ItemBlock, weights: np.ndarray, documents: int, terms: int, k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of a partition for every item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, best = TermScanner(block.terms), np.zeros((0, 4), np.int64)
        lowest = np.ones(len(block.ids), np.int64)  # a score below this can't be among the best
        step = max(1, SCORE_CELLS // len(block.ids))
        for part, texts in text_chunks(batches):
            ids = part.column("doc_id")
            known = np.array(ids.is_valid()).astype(bool)
            ids = ids.fill_null(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(texts), step):
                scores = block.scores([scanner.count(t) for t in texts[start : start + step]], weights, documents, terms)
                doc, item = np.nonzero(scores >= lowest)
                found = np.stack([item, -scores[doc, item], ~known[start + doc], ids[start + doc]], axis=1)
                best = _best(np.concatenate([best, found]), k)
                items, first, count = np.unique(best[:, 0], return_index=True, return_counts=True)
                full = count == k
                lowest[items[full]] = -best[first[full] + k - 1, 1]
        yield pa.RecordBatch.from_arrays([
            pa.array([block.ids[i] for i in best[:, 0]], pa.int64()),
            pa.array(best[:, 3], mask=best[:, 2].astype(bool)), pa.array(-best[:, 1]),
        ], ["item_id", "doc_id", "score"])

    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best documents for every item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  A document scores for each term it
    shares with an item, more for rare terms and with falling gains for
    repeats, less the longer it is (integers throughout, so that every run
    ranks alike).  Equal scores rank by ``doc_id``, documents without an id
    last.  Documents that share no term are not listed, so null and empty texts
    and empty tables give no rows.  Rows of one ``item_id`` are one item with
    all their different texts; of repeated documents each row ranks.  Texts of
    any length are scanned in pieces of about a megabyte.

    Items are searched for in blocks of about ``block_bytes`` of text, each
    with two scans over all documents, so what goes to the executors and comes
    back to the driver stays within that bound; only a single item larger than
    that exceeds it.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    grouped = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.collect_set("text").alias("texts"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes)
    result = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for b in range(blocks):
        rows = grouped.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()
        block = ItemBlock([(r["item_id"], r["texts"]) for r in rows])
        counted = texts.select("text").mapInArrow(_count_terms(block.terms), "term long, n long")
        totals = {r["term"]: r["n"] for r in counted.groupBy("term").agg(F.sum("n").alias("n")).collect()}
        documents, terms = totals.get(DOCUMENTS, 0), totals.get(TERMS, 0)
        if not block.terms or not documents:
            continue
        weights = np.array([
            math.floor(1000 * math.log((2 * documents + 2) / (2 * totals.get(i, 0) + 1))) for i in range(len(block.terms))
        ], np.int64)
        result = result.union(texts.mapInArrow(_score_documents(block, weights, documents, terms, k), "item_id long, doc_id long, score long"))
    # Every partition sends its own best documents; a first round by document keeps an item's share per task small.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    share = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    near = result.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "share").orderBy(*order)))
    ranked = near.where(F.col("rank") <= k).withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
