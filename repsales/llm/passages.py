"""Removing passages that occurred before, by parsing documents relative to all earlier text.

Every document is parsed greedily against a reference made of all texts: a
factor starts where 20 consecutive words occur earlier and goes on as long as
the next 20 do, so factors are checked at their boundaries as well, and their
words are the duplicate spans.

The reference is held in blocks, one per shuffle partition, and indexes phrases
of 20 words.  Only phrases that can repeat are indexed: of the 8-word sequences
in a phrase the one with the lowest hash is its anchor, equal phrases have equal
anchors, so phrases whose anchor occurs once are left out.  Both indexes travel
as packed arrays, in which a task has merged its own repetitions before: a
passage that a third of all documents share reaches its block once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repsales.llm.tables import read, shuffle_partitions, with_row_ids
from repsales.llm.words import IS_SPACE, Words, mix, running, text_chunks

PHRASE_WORDS = 20
ANCHOR_WORDS = 8
FLUSH = 1 << 19  # entries that a task merges before it sends them

PACKED = "target int, settled boolean, hashes binary, docs binary, starts binary, lengths binary"
RUNS = "doc_id long, starts array<int>, lengths array<int>"


def _anchors(words: Words, phrase: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the anchor candidate at each word, anchor of the phrase at each word, and which phrases are whole."""
    n, grams = len(words.hash), phrase - ANCHOR_WORDS + 1
    sequences = words.sequences(ANCHOR_WORDS)
    if n < phrase:
        return sequences, np.zeros(n, np.uint64), np.zeros(n, bool)
    whole = np.zeros(n, bool)
    whole[: n - phrase + 1] = words.doc[phrase - 1 :] == words.doc[: n - phrase + 1]
    lowest = np.zeros(n, np.uint64)
    lowest[: n - grams + 1] = running(sequences, grams, np.minimum)
    return sequences, np.where(whole, lowest, np.uint64(0)), whole


def _runs(docs: np.ndarray, starts: np.ndarray, targets: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of consecutive positions in one document (and of one target) begin, and their lengths."""
    if not len(docs):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = (docs[1:] != docs[:-1]) | (starts[1:] != starts[:-1] + 1)
    if targets is not None:
        new |= targets[1:] != targets[:-1]
    new = np.append(0, np.flatnonzero(new) + 1)
    return new, np.diff(np.append(new, len(docs)))


def _pack(
    targets: np.ndarray, docs: np.ndarray, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray | None = None
) -> pa.RecordBatch:
    """One row per target with its runs; without ``hashes`` (one per position) the runs are settled."""
    order = np.argsort(targets, kind="stable")
    if hashes is not None:
        hashes = hashes[np.argsort(np.repeat(targets, lengths), kind="stable")]
    targets, docs, starts, lengths = targets[order], docs[order], starts[order], lengths[order]
    cuts = np.append(np.flatnonzero(np.append(True, targets[1:] != targets[:-1])), len(targets)) if len(targets) else np.zeros(1, int)
    places = np.append(0, np.cumsum(lengths))
    rows = [(
        int(targets[a]), hashes is None, b"" if hashes is None else hashes[places[a] : places[b]].tobytes(),
        docs[a:b].tobytes(), starts[a:b].astype(np.int32).tobytes(), lengths[a:b].astype(np.int32).tobytes(),
    ) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    kinds = (pa.int32(), pa.bool_(), *[pa.binary()] * 4)
    columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays(columns, ["target", "settled", "hashes", "docs", "starts", "lengths"])


def _unpack(batches: Iterator[pa.RecordBatch]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Hashes, documents and positions to compare; documents, starts and lengths of settled runs."""
    asked, settled = [[np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]], [[np.zeros(0, np.int64)] * 3]
    for batch in batches:
        for row in batch.to_pylist():
            docs = np.frombuffer(row["docs"], np.int64)
            starts, lengths = (np.frombuffer(row[k], np.int32).astype(np.int64) for k in ("starts", "lengths"))
            if row["settled"]:
                settled.append([docs, starts, lengths])
            else:
                within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                asked.append([np.frombuffer(row["hashes"], np.uint64), np.repeat(docs, lengths), np.repeat(starts, lengths) + within])
    return tuple([np.concatenate(c) for c in zip(*part, strict=True)] for part in (asked, settled))


def _lists(docs: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.RecordBatch:
    """One row per document with its runs."""
    order = np.argsort(docs, kind="stable")
    docs, starts, lengths = docs[order], starts[order], lengths[order]
    new = np.flatnonzero(np.append(True, docs[1:] != docs[:-1])) if len(docs) else np.zeros(0, int)
    cuts = np.append(new, len(docs)).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [pa.array(docs[new]), *(pa.ListArray.from_arrays(cuts, pa.array(x.astype(np.int32))) for x in (starts, lengths))],
        ["doc_id", "starts", "lengths"],
    )


def _exchange(packed: DataFrame, all_members: bool, partitions: int) -> DataFrame:
    """Bring equal hashes together; runs of the positions whose hash occurs in several tasks or documents.

    With ``all_members`` the first occurrence belongs to the result, else only later ones.
    """

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (hashes, docs, starts), settled = _unpack(batches)
        found = _repeated(hashes, docs, starts, all_members)
        docs, starts = docs[found], starts[found]
        order = np.lexsort((starts, docs))
        docs, starts = docs[order], starts[order]
        new, lengths = _runs(docs, starts)
        docs, starts, lengths = (np.concatenate(x) for x in zip(settled, (docs[new], starts[new], lengths), strict=True))
        yield _pack(_home(docs, partitions), docs, starts, lengths)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _lists(*_unpack(batches)[1])

    dealt = lambda rows: rows.repartition(partitions, "target")
    return dealt(dealt(packed).mapInArrow(match, PACKED)).mapInArrow(gather, RUNS)


def _home(docs: np.ndarray, partitions: int) -> np.ndarray:
    """The target that gathers the runs of a document."""
    return (mix(docs.view(np.uint64)) % np.uint64(partitions)).astype(np.int64)


def _repeated(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray, all_members: bool) -> np.ndarray:
    """Which entries share their hash with another one; without ``all_members`` only those after the first."""
    order = np.lexsort((starts, docs, hashes))
    same = hashes[order][1:] == hashes[order][:-1]
    out = np.zeros(len(hashes), bool)
    out[order[1:]] = same
    if all_members:
        out[order[:-1]] |= same
    return out


def _merged(entries: list[list[np.ndarray]], all_members: bool, partitions: int) -> Iterator[pa.RecordBatch]:
    """Settle what repeats within a task; send one entry of each hash on.

    Entries hold the hash to compare, the hash that picks the target, document and position.
    """
    hashes, targets, docs, starts = (np.concatenate(x) for x in zip(*entries, strict=True))
    targets = (mix(targets) % np.uint64(partitions)).astype(np.int64)
    later = _repeated(hashes, docs, starts, False)
    settled = _repeated(hashes, docs, starts, True) if all_members else later
    order = np.flatnonzero(~later)[np.argsort(targets[~later], kind="stable")]
    new, lengths = _runs(docs[order], starts[order], targets[order])
    first = order[new]
    yield _pack(targets[first], docs[first], starts[first], lengths, hashes[order])
    if settled.any():
        # Settled positions only pass through, on their way to where their document's runs are gathered.
        order = np.lexsort((starts[settled], docs[settled]))
        docs, starts = docs[settled][order], starts[settled][order]
        new, lengths = _runs(docs, starts)
        yield _pack(_home(docs[new], partitions), docs[new], starts[new], lengths)


def _send(entries: Iterator[list[np.ndarray]], all_members: bool, partitions: int) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for entry in entries:
        held.append(entry)
        size += len(entry[0])
        if size >= FLUSH:
            yield from _merged(held, all_members, partitions)
            held, size = [], 0
    if held:
        yield from _merged(held, all_members, partitions)


def repeated_phrases(docs: DataFrame, phrase: int = PHRASE_WORDS) -> DataFrame:
    """``doc_id`` with ``starts`` and ``lengths`` of the runs of word positions whose phrase starts earlier.

    Earlier is a smaller ``doc_id``, or a position before in the same document.
    Every row needs a ``doc_id`` of its own.
    """
    partitions = shuffle_partitions(docs.sparkSession)
    texts = docs.select("doc_id", "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries() -> Iterator[list[np.ndarray]]:
            for part, chunk in text_chunks(batches):
                words = Words(chunk)
                sequences, anchor, _ = _anchors(words, phrase)
                reach = np.zeros(phrase - ANCHOR_WORDS, np.uint64)
                at = np.flatnonzero(sequences == running(np.append(reach, anchor), phrase - ANCHOR_WORDS + 1, np.maximum))
                ids = np.array(part.column(0))[words.doc[at]]
                yield [sequences[at], sequences[at], ids, at - words.first[words.doc[at]]]

        return _send(entries(), True, partitions)

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries() -> Iterator[list[np.ndarray]]:
            for part, chunk in text_chunks(batches):
                words = Words(chunk)
                sequences, anchor, whole = _anchors(words, phrase)
                marks = _marked(words, part.column(2), part.column(3), 0)
                at = np.flatnonzero(whole & np.isin(anchor, np.unique(sequences[marks])))
                ids = np.array(part.column(0))[words.doc[at]]
                yield [words.sequences(phrase)[at], anchor[at], ids, at - words.first[words.doc[at]]]

        return _send(entries(), False, partitions)

    shared = _exchange(texts.mapInArrow(anchors, PACKED), True, partitions)
    return _exchange(_with_runs(texts, shared).mapInArrow(phrases, PACKED), False, partitions)


def _with_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    return texts.join(runs.hint("shuffle_hash"), "doc_id", "left")


def _marked(words: Words, starts: pa.Array, lengths: pa.Array, more: int) -> np.ndarray:
    """Which words lie in the runs of their document, each run made ``more`` words longer."""
    depth = np.zeros(len(words.hash) + 1, np.int64)
    owner = np.repeat(np.arange(len(starts)), np.array(starts.value_lengths().fill_null(0)))
    begin = words.first[owner] + np.array(starts.flatten())
    np.add.at(depth, begin, 1)
    np.add.at(depth, begin + np.array(lengths.flatten()) + more, -1)
    return np.cumsum(depth[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, phrase: int = PHRASE_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``: the words left, joined by one space.

    A word goes if it lies in a run of ``phrase`` words that also starts
    earlier.  Null and empty texts have no words.  Rows with the same id follow
    each other in the order of their texts, so of a row that occurs twice one
    copy stays.  Rows without an id have no place in the order: they keep all
    words, and nothing is removed because of them.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, chunk in text_chunks(batches):
            words = Words(chunk)
            gone = _marked(words, part.column(2), part.column(3), phrase - 1)
            count, removed = np.diff(words.first), np.bincount(words.doc[gone], minlength=len(chunk))
            data = np.frombuffer(words.joined, np.uint8)
            keep = np.zeros(len(data) + 1, np.int8)
            keep[words.start[~gone]] += 1
            keep[words.end[~gone]] -= 1
            # A kept word takes the byte after it along, as the space before the next one.
            inside = np.cumsum(keep[:-1], dtype=np.int8) > 0
            inside[words.end[~gone][words.end[~gone] < len(data)]] = True
            spaced = np.where(IS_SPACE[data], np.uint8(32), data)[inside].tobytes()
            size = np.bincount(words.doc[~gone], (words.end - words.start + 1)[~gone], len(chunk)).astype(np.int64)
            ends = np.cumsum(size)
            kept = [spaced[e - n : max(e - 1, e - n)].decode() for e, n in zip(ends, size, strict=True)]
            if len(kept) and ends[-1] > len(spaced):  # the very last word has no byte after it
                last = int(np.flatnonzero(size)[-1])
                kept[last] = spaced[ends[last] - size[last] :].decode()
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(count, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"],
            )

    texts = docs.select("doc_id", "text")
    rows = with_row_ids(texts.where("doc_id is not null"))
    runs = repeated_phrases(rows.select(F.col("row_id").alias("doc_id"), "text"), phrase).withColumnRenamed("doc_id", "row_id")
    found = rows.join(runs.hint("shuffle_hash"), "row_id", "left").select("doc_id", "text", "starts", "lengths")
    nothing = F.lit(None).cast("array<int>")
    unordered = texts.where("doc_id is null").select("doc_id", "text", nothing.alias("starts"), nothing.alias("lengths"))
    return found.union(unordered).mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string"
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier passages, and a digest of the words that stay."""
    return remove_repeated_passages(read(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
