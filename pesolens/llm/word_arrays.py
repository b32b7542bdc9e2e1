"""Words and word n-grams of Arrow text columns as flat numpy arrays.

The helpers work on the UTF-8 buffer of a whole column slice at once, so splitting
and hashing a text costs no Python object per word.  Every word gets a 64-bit hash
that depends only on its bytes (with A-Z lower-cased); equal hashes are taken as
equal words, which errs once in about 2**64 pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes that separate words: space and the control characters tab to carriage return.
SPACES = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
# Everything but ASCII letters, digits and the bytes of non-ASCII characters.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
_CHAIN = np.uint64(0xD6E8FEB86659FD93)
# Bytes hashed at a time: few enough for the arrays of a step to stay in the processor's cache.
_WINDOW = 1 << 15
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, at least ``n`` of each."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, _WINDOW + 4096)
        both = []
        for base in (_MULTIPLIER, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        if n > 8 * _WINDOW:
            return both[0], both[1]
        _powers = (both[0], both[1])
    return _powers


@dataclass
class Words:
    """Words of the rows of one text column.

    ``rows`` has one more entry than the column: the words of row ``i`` are those from
    ``rows[i]`` to ``rows[i + 1]``.  ``starts`` and ``ends`` are byte offsets in ``data``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def hashes(self) -> np.ndarray:
        out = np.empty(len(self.starts), np.uint64)
        i = 0
        while i < len(out):
            j = max(i + 1, int(np.searchsorted(self.starts, self.starts[i] + _WINDOW)))
            first, last = int(self.starts[i]), int(self.ends[j - 1])
            up, down = _power_tables(last - first + 1)
            sums = np.zeros(last - first + 1, np.uint64)
            np.cumsum(_CODES.take(self.data[first:last], mode="wrap") * up[: last - first], out=sums[1:])
            a, b = self.starts[i:j] - first, self.ends[i:j] - first
            out[i:j] = (sums[b] - sums[a]) * down[a]
            i = j
        return mix(out)

    def row_numbers(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, separators: np.ndarray = SPACES) -> Words:
    """Find the maximal runs of non-separator bytes in each row."""
    data, offsets = text_buffer(column)
    inside = (~separators).take(data, mode="wrap")
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    lengths = np.diff(offsets)
    begins = offsets[:-1][lengths > 0]
    first[begins] = inside[begins]
    finals = offsets[1:][lengths > 0] - 1
    last[finals] = inside[finals]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets))


def ngrams(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``n`` consecutive words from each position, and those positions; none crosses a row."""
    count = max(0, len(hashes) - n + 1)
    if not count:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    left = np.repeat(rows[1:], np.diff(rows))[:count] - np.arange(count)
    at = np.flatnonzero(left >= n)
    out = hashes[at].copy()
    for k in range(1, n):
        out *= _CHAIN
        out += hashes[at + k]
    return mix(out + np.uint64(n)), at


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_buffer(batch.column(batch.schema.get_field_index(column)))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
