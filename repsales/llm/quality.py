"""Document quality by a generalised additive model with pairwise interactions.

Every text is described by a few cheap statistics.  Training cuts each
statistic into quantile bins and boosts shallow trees cyclically, one feature
after the other, on the logistic loss; the trees of a feature add up to one
lookup table, and the feature pairs that explain most of what is left get
two-dimensional tables.  A score is a sum of table entries, read for a whole
batch of documents at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsales.llm.tables import held_out, read, stored
from repsales.llm.words import Words, text_chunks

FEATURES = (
    "log_words", "word_length", "distinct_words", "upper", "digits", "marks", "other_marks", "line_words",
    "sentence_words", "repeated_neighbours", "top_word", "bars", "capital_words", "wide_bytes",
)
MAX_TRAINING_ROWS = 40_000
KEEP_SCORE = 0.7

_CLASS = np.zeros(256, np.int64)  # of bytes: 0 lower-case and space, else as below
_CLASS[65:91], _CLASS[48:58] = 1, 2
_CLASS[[33, 34, 39, 40, 41, 44, 45, 58, 59, 63]] = 3
_CLASS[[i for i in range(33, 127) if not chr(i).isalnum() and _CLASS[i] == 0]] = 4
_CLASS[46], _CLASS[124], _CLASS[10], _CLASS[128:] = 5, 6, 7, 8


def text_features(texts: list[bytes]) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text gives zeros."""
    words = Words(texts)
    n = len(texts)
    count = np.diff(words.first)
    safe = np.maximum(count, 1)
    size = np.maximum([len(t) for t in texts], 1)
    data = np.frombuffer(words.joined, np.uint8)
    owner = np.repeat(np.arange(n), [len(t) + 1 for t in texts])[: len(data)]
    kinds = np.bincount(owner * 9 + _CLASS[data], minlength=9 * n).reshape(n, 9)
    kinds[: n - 1, 7] -= 1  # the line feeds that join the texts
    order = np.lexsort((words.hash, words.doc))
    doc, value = words.doc[order], words.hash[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (value[1:] != value[:-1])
    runs = np.diff(np.append(np.flatnonzero(new), len(doc)))
    most = np.zeros(n)
    np.maximum.at(most, doc[new], runs)
    same = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
    capital = _CLASS[data[words.start]] == 1
    per_text = lambda of: np.bincount(of, minlength=n)
    return np.column_stack([
        np.log1p(count),
        np.bincount(words.doc, words.end - words.start, n) / safe,
        per_text(doc[new]) / safe,
        kinds[:, 1] / size, kinds[:, 2] / size, kinds[:, 3] / size, kinds[:, 4] / size,
        np.log1p(count / (kinds[:, 7] + 1)), np.log1p(count / (kinds[:, 5] + 1)),
        per_text(words.doc[1:][same]) / safe, most / safe, kinds[:, 6] / size,
        per_text(words.doc[capital]) / safe, kinds[:, 8] / size,
    ])


@dataclass
class AdditiveModel:
    """Bin edges per feature, one lookup table per feature and one per chosen pair of features."""

    intercept: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.intercept)
        for f, edges in enumerate(self.edges):
            total += self.tables[f, np.searchsorted(edges, x[:, f], "right")]
        coarse = [np.searchsorted(e, x[:, f], "right") for f, e in enumerate(self.pair_edges)]
        for (f, g), table in self.pairs.items():
            total += table[coarse[f], coarse[g]]
        return 1 / (1 + np.exp(-total))


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, leaves: int, ridge: float) -> np.ndarray:
    """Values per bin of a tree that splits the ordered bins where the loss falls most."""
    g, w = np.append(0, np.cumsum(gradient)), np.append(0, np.cumsum(weight))
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + ridge)
    cuts = [0, len(gradient)]
    for _ in range(leaves - 1):
        best = (1e-9, None)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = gain(a, at) + gain(at, b) - gain(a, b)
                best = max(best, (gains.max(), int(at[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    return np.repeat([(g[b] - g[a]) / (w[b] - w[a] + ridge) for a, b in zip(cuts[:-1], cuts[1:], strict=True)], np.diff(cuts))


def fit(
    x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 64, pair_bins: int = 8,
    pairs: int = 6, leaves: int = 3, ridge: float = 5.0,
) -> AdditiveModel:
    """Boost one shallow tree per feature and round, then tables of the pairs with the largest gain."""
    if not len(x):
        none = [np.zeros(0)] * len(FEATURES)
        return AdditiveModel(0.0, none, np.zeros((len(FEATURES), 1)), none, {})
    cut = lambda f, n: np.unique(np.quantile(x[:, f], np.linspace(0, 1, n + 1)[1:-1]))
    edges = [cut(f, bins) for f in range(x.shape[1])]
    binned = [np.searchsorted(e, x[:, f], "right") for f, e in enumerate(edges)]
    tables = np.zeros((x.shape[1], bins + 1))
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    intercept = float(np.log(share / (1 - share)))
    total = np.full(len(x), intercept)
    for _ in range(rounds):
        for f, b in enumerate(binned):
            p = 1 / (1 + np.exp(-total))
            n = len(edges[f]) + 1
            step = rate * _shallow_tree(np.bincount(b, y - p, n), np.bincount(b, p * (1 - p), n), leaves, ridge)
            tables[f, :n] += step
            total += step[b]
    pair_edges = [cut(f, pair_bins) for f in range(x.shape[1])]
    coarse = [np.searchsorted(e, x[:, f], "right") for f, e in enumerate(pair_edges)]

    def cells(f: int, g: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        p, at = 1 / (1 + np.exp(-total)), coarse[f] * pair_bins + coarse[g]
        return at, np.bincount(at, y - p, pair_bins**2), np.bincount(at, p * (1 - p), pair_bins**2)

    def gain(pair: tuple[int, int]) -> float:
        _, gradient, weight = cells(*pair)
        return float((gradient**2 / (weight + ridge)).sum())

    chosen = sorted(combinations(range(x.shape[1]), 2), key=gain, reverse=True)[:pairs]
    found = {pair: np.zeros(pair_bins**2) for pair in chosen}
    for _ in range(rounds // 3):
        for pair in chosen:
            at, gradient, weight = cells(*pair)
            step = rate * gradient / (weight + ridge)
            found[pair] += step
            total += step[at]
    return AdditiveModel(intercept, edges, tables, pair_edges, {k: v.reshape(pair_bins, pair_bins) for k, v in found.items()})


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the array ``features`` of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_chunks(batches):
            x = text_features(texts)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, features array<double>")


def training_labels(labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``doc_id`` and ``quality`` of at most ``max_rows`` labelled documents, picked by a hash of their id.

    Labels are 0 or 1; documents without a label, with another one or from the
    held-out quarter teach nothing.
    """
    usable = labels.where("quality in (0, 1)").where(~held_out(F.col("doc_id")))
    return usable.select("doc_id", "quality").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)


def train(features: DataFrame, labels: DataFrame) -> AdditiveModel:
    """Fit on the described documents that ``labels`` (see ``training_labels``) has."""
    rows = features.join(labels, "doc_id").orderBy("doc_id").toArrow()
    x = np.array(rows["features"].combine_chunks().flatten()).reshape(-1, len(FEATURES))
    return fit(x, np.array(rows["quality"], float))


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the document is a good one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).flatten()).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], ["doc_id", "score"])

    return features.select("doc_id", "features").mapInArrow(run, "doc_id long, score double")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """The documents with a score of ``least`` or more, after learning from ``labels`` and their texts."""
    picked = stored(training_labels(labels))
    model = train(describe(docs.join(picked.select("doc_id"), "doc_id", "left_semi")), picked)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        found = [
            model.score(text_features(chunk))
            for _, chunk in text_chunks(iter([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])]))
        ]
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return docs.where(score("text") >= least)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents is held out from training.

    Returns doc_id, held_out, score (0 to 1) and predicted (1 from a score of
    0.7 on).  Null and empty texts get the score of an empty text, and without
    any labelled document every score is 0.5.
    """
    features = stored(describe(read(spark, data_dir, "documents")))
    model = train(features, training_labels(read(spark, data_dir, "labels")))
    return score_quality(features, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
