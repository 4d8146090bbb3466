"""Language of a text by cross-parsing entropy.

A suffix automaton per language is built from labelled text.  A new text is
cut greedily into the longest phrases that occur in a language's sample; a
text in that language needs few phrases.  The language with the fewest phrases
per character wins.  Automata are small tables, and a whole batch of texts
walks through them in step, one byte at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsales.llm.tables import held_out, read
from repsales.llm.words import text_chunks

SAMPLE_BYTES = 24_000  # learned text per language
SAMPLE_PIECE = 300  # characters taken of one training document
SEGMENT = 256  # bytes parsed in step; a phrase never crosses a segment's end


def suffix_automaton(symbols: np.ndarray, width: int) -> np.ndarray:
    """Transition table (state, symbol) of all substrings of the sequence; -1 where none. State 0 is the start."""
    after, link, length = [{}], [-1], [0]
    last = 0
    for c in symbols.tolist():
        new, p = len(after), last
        after.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in after[p]:
            after[p][c] = new
            p = link[p]
        if p >= 0:
            q = after[p][c]
            if length[q] != length[p] + 1:
                copy = len(after)
                after.append(dict(after[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and after[p].get(c) == q:
                    after[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    table = np.full((len(after), width), -1, np.int32)
    for state, row in enumerate(after):
        for c, target in row.items():
            table[state, c] = target
    return table


@dataclass
class LanguageModel:
    """``symbol`` maps bytes to symbols (0: not in any sample); one automaton per language."""

    languages: list[str]
    symbol: np.ndarray
    automata: list[np.ndarray]

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """Phrases that each text needs per language, over the text's length."""
        pieces = [-(-len(t) // SEGMENT) for t in texts]
        owner = np.repeat(np.arange(len(texts)), pieces)
        padded = b"".join(t.ljust(n * SEGMENT, b"\0") for t, n in zip(texts, pieces, strict=True))
        steps = np.ascontiguousarray(self.symbol[np.frombuffer(padded, np.uint8)].reshape(-1, SEGMENT).T)
        out = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.automata):
            flat, start = table.ravel(), table[0]
            state, count = np.zeros(len(owner), np.int32), np.zeros(len(owner), np.int32)
            for symbols in steps:
                state = flat[state * table.shape[1] + symbols]
                ended = np.flatnonzero(state < 0)
                count[ended] += 1
                state[ended] = np.maximum(start[symbols[ended]], 0)
            out[:, k] = np.bincount(owner, count + (state > 0), len(texts))
        return out / np.maximum([len(t) for t in texts], 1)[:, None]


def learn_languages(docs: DataFrame, sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """One automaton per ``lang`` from pieces of labelled texts, at most ``sample_bytes`` per language.

    The pieces come from documents picked by a hash of their id, each piece
    from a place in the text given by the same hash.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_PIECE, F.lit(1))).cast("int") + 1
    piece = F.lower(F.substring(F.col("text"), place, F.lit(SAMPLE_PIECE)))
    picked = docs.where("lang is not null and length(trim(text)) > 0").select(
        "lang", F.struct(F.xxhash64("doc_id", F.lit(1)).alias("rank"), piece.alias("piece")).alias("pick")
    )
    salted = picked.groupBy("lang", F.pmod(F.col("pick.rank"), F.lit(4096)).alias("salt")).agg(F.min("pick").alias("pick"))
    need = 4 * sample_bytes // SAMPLE_PIECE
    rows = (
        salted.groupBy("lang").agg(F.slice(F.array_sort(F.collect_list("pick")), 1, need).alias("picks"))
        .select("lang", "picks.piece").orderBy("lang").collect()
    )
    samples = [b"\n".join(p.encode() for p in r["piece"])[:sample_bytes] for r in rows]
    used = np.bincount(np.frombuffer(b"".join(samples), np.uint8), minlength=256)
    symbol = np.zeros(256, np.int32)
    symbol[used > 0] = np.arange(1, np.count_nonzero(used) + 1)
    automata = []
    for sample in samples:
        table = suffix_automaton(symbol[np.frombuffer(sample, np.uint8)], int(symbol.max()) + 1)
        table[:, 0] = -1
        automata.append(table)
    return LanguageModel([r["lang"] for r in rows], symbol, automata)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score``: the share of the winner among the inverse phrase rates.

    Texts that are null or hold no letter, and all texts if no language was
    learned, get ``und`` and the score 0.  On a tie the first language by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, "und"], object)
        for part, _ in text_chunks(batches):
            lower = pc.fill_null(pc.utf8_lower(part.column(1)), "")
            lettered = np.array(pc.match_substring_regex(lower, r"\p{L}")) & bool(model.languages)
            best, score = np.full(len(lower), len(names) - 1), np.zeros(len(lower))
            if lettered.any():
                rates = model.phrases(lower.filter(pa.array(lettered)).cast(pa.binary()).to_pylist())
                best[lettered] = rates.argmin(1)
                score[lettered] = (1 / rates).max(1) / (1 / rates).sum(1)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(names[best], pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs = read(spark, data_dir, "documents")
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
