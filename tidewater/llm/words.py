"""Words and word shingles of whole texts as numpy hashes, straight from Arrow string columns.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; ASCII letters count in lower case. Texts are
never turned into Python strings: word hashes come from one running
polynomial sum over the bytes of a slice of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The word definition for Spark's and Python's regular expressions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Rows are worked through in slices of about this many bytes, so that a task's arrays stay small.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
#: Separators of bare words: white space and ASCII punctuation.
_PUNCTUATION = _SPACE.copy()
_PUNCTUATION[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_VALUE = np.random.default_rng(11).integers(1, 2**63, 256).astype(np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least ``n`` of them."""
    if len(_POWERS[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS[0], _POWERS[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows in them; a null row is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive runs of rows whose texts add up to about ``most`` bytes (one long text stays whole)."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def hash_words(column: pa.Array, bare: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, where each row's words begin (and the total), and each word's first byte and end.

    ``bare`` words end at ASCII punctuation too, and accented Latin capitals count in lower case.
    """
    data, offsets = text_bytes(column)
    if bare and len(data):
        # In UTF-8 the letters from U+00C0 to U+00DE are C3 and 80 to 9E; their lower case lies 20 higher.
        capital = np.flatnonzero(data[:-1] == 0xC3) + 1
        capital = capital[(data[capital] <= 0x9E) & (data[capital] != 0x97)]
        if len(capital):
            data = data.copy()
            data[capital] += 0x20
    return hash_runs(data, offsets, _PUNCTUATION if bare else _SPACE)


def hash_runs(data: np.ndarray, offsets: np.ndarray, border: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What ``hash_words`` returns, for words that end at the bytes that are true in ``border``; A-Z count in lower case."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), np.zeros(len(offsets), np.int64), none, none
    inside = ~border[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    rows = offsets[:-1][offsets[:-1] < len(data)]
    first[rows] = inside[rows]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = rows[rows > 0] - 1
    last[ends] = inside[ends]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, inverse = _powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUE[data] * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts]), np.searchsorted(starts, offsets), starts, ends


def shingles(words: np.ndarray, begin: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every run of ``n`` words within a row; a shorter row that has words gives one shingle of all of them.

    Runs come in the order of the text. Their hash depends on the order of their words.
    """
    count = np.diff(begin)
    rows = np.repeat(np.arange(len(count)), count)
    if not len(words):
        return words, rows
    total = np.zeros(len(words), np.uint64)
    for k in range(n):
        part = words[k:] * np.uint64((0x8CB92BA72F3D8DD7 * (2 * k + 3) | 1) % 2**64)
        total[:len(part)] += part
    place = np.arange(len(words)) - begin[:-1][rows]
    keep = place <= (count - n)[rows]
    short = np.flatnonzero((count > 0) & (count < n))
    for row in short:
        own = words[begin[row]:begin[row + 1]]
        total[begin[row]] = np.bitwise_xor.reduce(mix(own + np.arange(1, len(own) + 1).astype(np.uint64))) + np.uint64(len(own))
    keep[begin[short]] = True
    return mix(total[keep]), rows[keep]
