"""Formatting conversations of any layout as training text with a loss mask.

A table's layout is recognised by a fingerprint, a hash over its nested field
paths, which selects a declared mapping to canonical turns.  A turn becomes one
piece of text; the pieces of a conversation, in order, are its training text:

    ### user: Hello </turn>
    ### assistant: Hi </turn>

Control strings inside texts are escaped with backslashes, so that the text
can be read back.  What an assistant says is under the loss mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TURN_COLUMNS = ("conv_id", "turn", "role", "text")


def field_paths(kind: T.DataType, path: str = "") -> set[str]:
    """Paths of all leaf fields; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, path + "[]")
    if isinstance(kind, T.StructType):
        return {p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}".lstrip("."))}
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _turn(turn: int, role: str, text: Column) -> Column:
    return F.struct(F.lit(turn).cast("long").alias("turn"), F.lit(role).alias("role"), text.alias("text"))


def _listed(field: str, role: str, text: str) -> Column:
    """Turns from an array of messages; names for the speakers used elsewhere become the canonical ones."""
    speaker = lambda m: F.when(m[role].isin("human", "prompter"), "user").when(m[role].isin("gpt", "bot", "model"), "assistant").otherwise(m[role])
    return F.transform(field, lambda m, i: F.struct(i.cast("long").alias("turn"), speaker(m).alias("role"), m[text].alias("text")))


def _asked(question: Column, answer: str) -> Column:
    return F.array(_turn(0, "user", question), _turn(1, "assistant", F.col(answer)))


# Fields of each known layout, and its turns as an array (None: the table has one row per turn already).
LAYOUTS: list[tuple[set[str], Callable[[], Column] | None]] = [
    ({"conv_id", "turn", "role", "text"}, None),
    ({"conv_id", "messages[].role", "messages[].content"}, lambda: _listed("messages", "role", "content")),
    ({"conv_id", "conversations[].from", "conversations[].value"}, lambda: _listed("conversations", "from", "value")),
    ({"conv_id", "instruction", "input", "output"}, lambda: _asked(
        F.concat_ws("\n\n", "instruction", F.when(F.col("input") != "", F.col("input"))), "output")),
    ({"conv_id", "instruction", "output"}, lambda: _asked(F.col("instruction"), "output")),
    ({"conv_id", "prompt", "completion"}, lambda: _asked(F.col("prompt"), "completion")),
    ({"conv_id", "prompt", "response"}, lambda: _asked(F.col("prompt"), "response")),
    ({"conv_id", "question", "answer"}, lambda: _asked(F.col("question"), "answer")),
]
MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS}


def canonical_turns(table: DataFrame) -> DataFrame:
    """``conv_id``, ``turn``, ``role`` and ``text`` from a table in any known layout.

    Fields that no layout names are ignored; of several layouts that fit, the
    one with the most fields is taken.  A table that fits none is an error.
    """
    have = field_paths(table.schema)
    known = sorted((paths for paths, _ in LAYOUTS if paths <= have), key=len, reverse=True)
    if not known:
        raise ValueError(f"no mapping for a table with the fields {sorted(have)}")
    turns = MAPPINGS[fingerprint(have & known[0])]
    if turns is None:
        return table.select(*TURN_COLUMNS)
    return table.select("conv_id", F.explode(turns()).alias("t")).select("conv_id", "t.*")


def escape(text: Column) -> Column:
    """Break up ``###`` and ``</turn>`` with backslashes, and double backslashes."""
    return F.regexp_replace(text, r"\\|(?<=#)#(?=#)|(?<=<)/(?=turn>)", r"\\$0")


def format_turns(table: DataFrame) -> DataFrame:
    """One piece of training text per turn, with the part under the loss mask.

    Returns ``conv_id``, ``turn``, ``piece``, ``loss_start`` and ``loss_end``
    (code points within the piece; equal where nothing is learned).  Null roles
    and texts count as empty.  A conversation's text is its pieces ordered by
    ``turn`` (null first), then by piece; repeated rows stay.
    """
    turns = canonical_turns(table)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("### "), F.regexp_replace(escape(role), ":", r"\\:"), F.lit(": "))
    start, body = F.length(head), escape(text)
    return turns.select(
        "conv_id", "turn", F.concat(head, body, F.lit(" </turn>\n")).alias("piece"), start.alias("loss_start"),
        F.when(role == "assistant", start + F.length(body)).otherwise(start).alias("loss_end"),
    )


_PIECE = re.compile(r"### ((?:[^\\:]|\\.)*): (.*) </turn>\n", re.S)


def read_piece(piece: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = _PIECE.fullmatch(piece).groups()
    return unescape(role), unescape(text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """Length and digests of every formatted conversation, read back from its pieces.

    Pieces stream through in order, so a conversation of any length takes the
    memory of one batch.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, turns, loss, counts = None, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
        row = lambda: (conv, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2])
        pack = lambda rows: pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows])
        started = False
        for batch in batches:
            done = []
            for conv_id, piece, start, end in zip(*(batch.column(c).to_pylist() for c in range(4)), strict=True):
                if started and conv_id != conv:
                    done.append(row())
                    turns, loss, counts = hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                conv, started = conv_id, True
                role, text = read_piece(piece)
                learned = unescape(piece[start:end])
                turns.update(f"{role}\n{text}\n".encode())
                loss.update(learned.encode())
                counts = [counts[0] + 1, counts[1] + len(learned), counts[2] + len(piece)]
            if done:
                yield pack(done)
        if started:
            yield pack([row()])

    return (
        pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "piece")
        .select("conv_id", "piece", "loss_start", "loss_end")
        .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    )
