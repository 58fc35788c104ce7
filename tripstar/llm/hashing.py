"""Vectorised hashing of words, word shingles and lines over whole Arrow batches of texts.

A batch of texts is one run of bytes with row bounds, so a few numpy passes hash every word of every
text without creating a Python string. Words are runs of characters other than space, tab, line feed,
vertical tab, form feed and carriage return; A-Z hash like a-z. Hashes are 64 bits wide and the same
on every machine.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, and long texts in pieces of ``PIECE_BYTES``.
SLICE_BYTES = 1 << 20
PIECE_BYTES = 1 << 16

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.Generator(np.random.PCG64(20230101))
_BYTE = _random.integers(1, 2**64, 256, dtype=np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_PLACE = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C13  # 3 modulo 8: neighbouring powers differ in all but the last bit
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base % 2**64, np.uint64)
    found[:1] = 1
    return np.multiply.accumulate(found)


_UP, _DOWN = _powers(_BASE, PIECE_BYTES), _powers(_BASE_INVERSE, PIECE_BYTES)


def release_memory() -> None:
    """Hand freed memory back to the system: Python workers live on between tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, row bounds); a NULL text counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop
    release_memory()


def sums_before(data: np.ndarray, value: Callable[[np.ndarray, int], np.ndarray], *places: np.ndarray) -> list[np.ndarray]:
    """For each list of ascending places, the sum of the values of all bytes before each place.

    ``value`` gives the values of one piece of the data and takes the piece's number.
    """
    kind = value(data[:0], 0).dtype
    found, total = [np.empty(len(at), kind) for at in places], np.zeros(1, kind)
    for k in range(len(data) // PIECE_BYTES + 1):
        low = k * PIECE_BYTES
        sums = np.concatenate([total, value(data[low : low + PIECE_BYTES], k)])
        np.cumsum(sums, out=sums)
        for at, out in zip(places, found, strict=True):
            i, j = np.searchsorted(at, (low, low + PIECE_BYTES))
            out[i:j] = sums[at[i:j] - low]
        total = sums[-1:]
    return found


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the bytes of each span [start, end); starts and ends ascend."""
    up = _powers(pow(_BASE, PIECE_BYTES, 2**64), len(data) // PIECE_BYTES + 1)
    down = _powers(pow(_BASE_INVERSE, PIECE_BYTES, 2**64), len(data) // PIECE_BYTES + 1)
    before, through = sums_before(data, lambda piece, k: _BYTE[piece] * (_UP[: len(piece)] * up[k] if k else _UP[: len(piece)]), starts, ends)
    return mix((through - before) * _DOWN[starts % PIECE_BYTES] * down[starts // PIECE_BYTES])


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all words; a word never crosses a row bound."""
    starts, ends, inside = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], False
    for low in range(0, len(data) + 1, PIECE_BYTES):
        word = ~WHITE_SPACE[data[low : low + PIECE_BYTES]]
        if low + PIECE_BYTES > len(data):
            word = np.append(word, False)  # the last word ends with the data
        before = np.concatenate([[inside], word[:-1]])
        first, past = word & ~before, before & ~word
        i, j = np.searchsorted(bounds, (max(low, 1), low + PIECE_BYTES))
        edges = bounds[i:j] - low
        edges = edges[word[edges] & before[edges]]  # words that touch across a row bound
        first[edges] = past[edges] = True
        starts.append(np.flatnonzero(first) + low)
        ends.append(np.flatnonzero(past) + low)
        inside = word[-1]
    return np.concatenate(starts), np.concatenate(ends)


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, hashes of the words in order, word bounds of each row)."""
    for row, data, bounds in text_slices(texts):
        starts, ends = word_spans(data, bounds)
        yield row, span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def line_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines, and the line bounds of each row; an empty row is one empty line."""
    breaks = np.flatnonzero(data == 0x0A)
    per_row = np.diff(np.searchsorted(breaks, bounds)) + 1
    first = np.concatenate([[0], np.cumsum(per_row)])
    opens = np.zeros(first[-1], bool)
    opens[first[:-1]] = True
    starts, ends = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    starts[opens], starts[~opens] = bounds[:-1], breaks + 1
    closes = np.roll(opens, -1)
    ends[closes], ends[~closes] = bounds[1:], breaks
    return starts, ends, first


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words make one shingle, no words none."""
    n = len(words)
    if n < size:
        return mix((words * _PLACE[:n]).sum(keepdims=True) + np.uint64(n)) if n else words
    total = words[: n - size + 1] * _PLACE[0]
    for k in range(1, size):
        total += words[k : n - size + 1 + k] * _PLACE[k]
    return mix(total + np.uint64(size))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that all rows of one ``key`` value arrive in the same table."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1]))
        if held and (cut or held[-1][key][-1].as_py() != keys[-1]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
        held.clear()
    release_memory()
