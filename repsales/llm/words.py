"""Words of many texts at once, as numpy arrays of 64-bit hashes.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return.  Hashes come from prefix sums of a polynomial over the
bytes, so any number of texts is hashed without a Python loop over words, and
so are sequences of consecutive words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_RNG = np.random.default_rng(20)
_BYTE_VALUES = _RNG.integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_BASE = 0x9E3779B97F4A7C17
_WORD_BASE = 0xD1342543DE82EF97
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}
HIGHEST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse, modulo 2**64."""
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        have = (np.multiply.accumulate(up), np.multiply.accumulate(down))
        if size <= 2 * CHUNK_BYTES:
            _POWERS[base] = have
    return have[0][:n], have[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_chunks(
    batches: Iterator[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut batches with a ``text`` column into slices of about ``max_bytes`` of text (null: empty)."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index("text"))
        sizes = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + max_bytes, "right")))
            part = batch.slice(start, end - start)
            texts = column.slice(start, end - start).cast(pa.binary()).to_pylist()
            yield part, [t or b"" for t in texts]
            start = end


def byte_runs(data: bytes, lengths: list[int]) -> list[np.ndarray]:
    """For each length, hashes of so many bytes from each place on, as far as there are so many; leading bits are the best mixed."""
    values = np.frombuffer(data, np.uint8)
    up, down = _powers(_BYTE_BASE, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[values] * up[:-1], out=sums[1:])
    counts = [max(len(values) - length + 1, 0) for length in lengths]
    return [(sums[length : length + n] - sums[:n]) * down[:n] for length, n in zip(lengths, counts, strict=True)]


class Words:
    """All words of a list of texts: ``doc`` (index of the text), byte bounds in ``joined`` and ``hash``."""

    def __init__(self, texts: list[bytes]):
        self.joined = b"\n".join(texts)
        data = np.frombuffer(self.joined, np.uint8)
        gap = np.ones(len(data) + 2, bool)
        gap[1:-1] = IS_SPACE[data]
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        self.start, self.end = edges[::2], edges[1::2]
        text_ends = np.cumsum([len(t) + 1 for t in texts]) if texts else np.zeros(0, np.int64)
        self.doc = np.searchsorted(text_ends, self.start, "right")
        self.first = np.searchsorted(self.doc, np.arange(len(texts) + 1))  # word range of each text
        up, down = _powers(_BYTE_BASE, len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
        self.hash = mix((sums[self.end] - sums[self.start]) * down[self.start])

    def sequences(self, k: int) -> np.ndarray:
        """Hash of the ``k`` words from each word on; the highest value where the text ends before."""
        n = len(self.hash)
        out = np.full(n, HIGHEST)
        if n >= k:
            up, down = _powers(_WORD_BASE, n + 1)
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(self.hash * up[:-1], out=sums[1:])
            whole = self.doc[k - 1 :] == self.doc[: n - k + 1]
            out[: n - k + 1] = np.where(whole, mix((sums[k:] - sums[: n - k + 1]) * down[: n - k + 1]), HIGHEST)
        return out


def running(values: np.ndarray, width: int, function: np.ufunc) -> np.ndarray:
    """``function`` (minimum or maximum) of each ``width`` consecutive values; shorter by ``width - 1``."""
    span = 1
    while 2 * span <= width:
        values = function(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return function(values[: len(values) - rest], values[rest:]) if rest else values
