"""Fill-in-the-middle examples from texts stored as seekable compressed frames.

A text is stored as independent zstandard frames, each with the number of units (words with the white
space before them) and characters up to its end. A cut after any unit then opens one frame; all frames
between cuts go into the example as they are. Digests read the frames one after another, so a long text
is never unpacked as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tripstar.llm.hashing import WHITE_SPACE, release_memory, text_slices, word_spans

#: A frame ends at the last unit within this many bytes; only a longer unit makes a longer frame.
FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Order of the parts of an example, by form.
LAYOUTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_FRAMES = pa.struct({"data": pa.binary(), "units": pa.int64(), "chars": pa.int64()})
_pack = zstandard.ZstdCompressor(level=1).compress
_unpack = zstandard.ZstdDecompressor().decompress


def _chars(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def _frames(data: np.ndarray, ends: np.ndarray) -> Iterator[tuple[bytes, int, int]]:
    """Frames of one text whose units end at ``ends``, as (data, units and characters up to its end)."""
    start = done = chars = 0
    while done < len(ends):
        done = max(done + 1, int(np.searchsorted(ends, start + FRAME_BYTES, "right")))
        piece = data[start : ends[done - 1]]
        chars += _chars(piece)
        yield _pack(piece.tobytes()), done, chars
        start = ends[done - 1]


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, bounds in text_slices(batch["text"]):
            found, counts, marked = [], [0], []
            _, ends = word_spans(data, bounds)
            for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                text, units = data[lo:hi], ends[slice(*np.searchsorted(ends, (lo, hi), "right"))] - lo
                if len(text) and WHITE_SPACE[text[-1]]:
                    units = np.append(units, len(text))
                found += _frames(text, units)
                counts.append(len(found))
                raw = text.tobytes()
                marked.append(any(m in raw for m in (PREFIX, SUFFIX, MIDDLE)))
            columns = [pa.array([f[i] for f in found], kind.type) for i, kind in enumerate(_FRAMES)]
            frames = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(_FRAMES)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(marked)), pa.array(marked), frames], ["doc_id", "marked", "frames"])


def pack_texts(docs: DataFrame) -> DataFrame:
    """Store texts as frames: (doc_id, marked, frames), where ``marked`` tells that a text holds a marker.

    ``docs`` needs a whole number doc_id and text; other columns are ignored. NULL and empty texts have
    no frames.
    """
    return docs.selectExpr("cast(doc_id as long) as doc_id", "text").mapInArrow(
        _packed, "doc_id long, marked boolean, frames array<struct<data binary, units long, chars long>>"
    )


class _Text:
    """One stored text, of which only the frames that hold a cut are opened."""

    def __init__(self, frames: list[dict]):
        self.data = [f["data"] for f in frames]
        self.units, self.chars = ([0, *(f[k] for f in frames)] for k in ("units", "chars"))

    def cut(self, unit: int) -> tuple[int, bytes, bytes, int]:
        """Where ``unit`` units are over: (frame, its bytes before, its bytes after, characters before)."""
        if not unit:
            return 0, b"", _unpack(self.data[0]), 0
        k = int(np.searchsorted(self.units, unit)) - 1
        data, unit = _unpack(self.data[k]), unit - self.units[k]
        view = np.frombuffer(data, np.uint8)
        _, ends = word_spans(view, np.array([0, len(view)]))
        at = int(ends[unit - 1]) if unit <= len(ends) else len(data)
        return k, data[:at], data[at:], self.chars[k] + _chars(view[:at])


def _parts(text: _Text, first: int, second: int) -> tuple[dict[bytes, list[bytes]], int, int]:
    """Frames of the prefix, middle and suffix, and the characters before both cuts."""
    (i, head, after, low), (j, before, tail, high) = text.cut(first), text.cut(second)
    pack = lambda piece: [_pack(piece)] if piece else []
    parts = {
        PREFIX: text.data[:i] + pack(head),
        MIDDLE: pack(before[len(head) :]) if i == j else pack(after) + text.data[i + 1 : j] + pack(before),
        SUFFIX: pack(tail) + text.data[j + 1 :],
    }
    return parts, low, high


def digest(frames: Iterable[bytes]) -> str:
    """SHA-256 of the text in the frames, which are unpacked one at a time."""
    found = hashlib.sha256()
    for frame in frames:
        found.update(_unpack(frame))
    return found.hexdigest()


def restored(frames: list[bytes], form: str) -> list[bytes]:
    """Frames of the original text, in order, from those of an example."""
    if form == "plain":
        return frames
    longest = max(len(_pack(m)) for m in (PREFIX, SUFFIX, MIDDLE))
    parts: dict[bytes, list[bytes]] = {}
    for frame in frames:
        if len(frame) <= longest and (mark := _unpack(frame)) in (PREFIX, SUFFIX, MIDDLE):
            part = parts[mark] = []
        else:
            part.append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def _example(doc_id: int | None, marked: bool, frames: list[dict], seed: int, rate: int, spm_rate: int) -> tuple:
    text = _Text(frames)
    n = text.units[-1]
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, chosen, order = (int(key[i : i + 8], 16) for i in range(0, 32, 8))
    if not n or marked or chosen % 100 >= rate:
        return n, "plain", None, None, text.data
    form = "spm" if order % 100 < spm_rate else "psm"
    parts, low, high = _parts(text, *sorted((first % (n + 1), second % (n + 1))))
    return n, form, low, high - low, [frame for mark in LAYOUTS[form] for frame in (_pack(mark), *parts[mark])]


def _examples(batches: Iterable[pa.RecordBatch], seed: int, rate: int, spm_rate: int) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "frames", "output_sha256", "restored_sha256"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.string(), pa.string()]
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            found = []
            for row in batch.slice(at, 256).to_pylist():
                example = _example(row["doc_id"], row["marked"], row["frames"], seed, rate, spm_rate)
                form, frames = example[1], example[-1]
                output = digest(frames)
                found.append((row["doc_id"], *example, output, output if form == "plain" else digest(restored(frames, form))))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)
    release_memory()


def fill_middle(packed: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """Turn ``rate`` percent of the stored texts into fill-in-the-middle examples.

    ``packed`` comes from ``pack_texts`` and can be stored once for many seeds. A hash of seed and doc_id
    draws two cuts between units and the form: ``spm`` (suffix, prefix, middle) for ``spm_rate`` percent of
    the examples, else ``psm``. Empty texts, texts that hold a marker and those not drawn stay ``plain``.

    Returns (doc_id, n, form, prefix_chars, middle_chars, frames, output_sha256, restored_sha256): n units,
    lengths in code points (NULL if plain), the example as frames whose texts follow each other, its digest,
    and the digest of the text put together again from the example. Rows that repeat a doc_id are cut alike
    as far as their lengths agree; a missing doc_id is drawn like an empty one.
    """
    return packed.select("doc_id", "marked", "frames").mapInArrow(
        lambda batches: _examples(batches, seed, rate, spm_rate),
        "doc_id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>, output_sha256 string, restored_sha256 string",
    )
