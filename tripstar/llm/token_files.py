"""Token files: documents as token ids in one array per file, with Elias-Fano coded boundaries.

A file holds the ids of its documents one after another (two bytes an id where the vocabulary allows),
then the coded document ids and boundaries, then a footer with the sizes of these parts. Files follow
each other in ascending doc_id order; ``write_tokens`` returns the list of files that belong to the
result, so a file left by a lost or repeated task is never read. The target folder must be one that
pyarrow opens from every executor (a shared mount, S3, GCS or HDFS).
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripstar.llm.elias_fano import EliasFano, encode
from tripstar.llm.hashing import release_memory

_FOOTER = struct.Struct("<qqqqB4s")
_MAGIC = b"TOK1"
_CLOSING_MARKS = re.compile(rb"(?<=[a-zA-Z])([.,;:!?]+)(?=[\x20\x09-\x0D]|$)")
#: Words that a worker remembers during a task, about 200 bytes each, before it starts anew.
_KNOWN_WORDS = 200_000


class _Letters(dict):
    """How the tokenizer spells a letter for its model, by code point."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = spelling = self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
        return spelling


class _WordIds(dict):
    """Ids of each word as bytes. Words repeat, so most texts are put together from known words."""

    def __init__(self, tokenizer: Tokenizer, kind: str):
        super().__init__()
        self.tokenizer, self.letters = tokenizer, _Letters(tokenizer)
        self.pack = lambda ids: struct.pack(f"<{len(ids)}{'H' if kind == '<u2' else 'I'}", *ids)

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        folded = word.lower() if word.isascii() and b"<" not in word else word
        self[word] = ids = self[folded] if folded != word else self.pack(self._encode(word.decode()))
        return ids

    def _encode(self, word: str) -> list[int]:
        if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            # nothing to normalise or split: the model alone gives the same ids in a quarter of the time
            return [token.id for token in self.tokenizer.model.tokenize(word.translate(self.letters))]
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def of_text(self, text: str) -> bytes:
        """Ids of a whole text.

        The tokenizers served here fold case and split at white space and between letters and marks, so
        capitals and closing marks are taken off first, unless the text may hold a special token. Words
        beyond ASCII keep their capitals: the tokenizer composes letters and accents before it folds case.
        """
        data = text.encode()
        if b"<" not in data:
            data = _CLOSING_MARKS.sub(rb" \1", data.lower() if data.isascii() else data)
        return b"".join(map(self.__getitem__, data.split()))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str, kind: str) -> _WordIds:
    return _WordIds(Tokenizer.from_str(tokenizer_json), kind)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _write(batches, tokenizer_json: str, kind: str, end_id: int, folder: str):
    words, end = _word_ids(tokenizer_json, kind), np.array([end_id], kind).tobytes()
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    part = TaskContext.get().partitionId()
    name = f"part-{part:06d}-{uuid.uuid4().hex}.tokens"
    doc_ids, lengths, missing = [], [], 0
    with store.open_output_stream(f"{root}/{name}") as out:
        for batch in batches:
            missing += batch["doc_id"].null_count
            doc_ids.append(batch["doc_id"].drop_null().to_numpy())
            for text in batch["text"]:
                ids = words.of_text(text.as_py() or "") + end
                lengths.append(len(ids))
                out.write(ids)
        bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64) // np.dtype(kind).itemsize
        words.clear()
        release_memory()
        coded = [encode(np.concatenate([np.zeros(0, np.int64), *doc_ids])), encode(bounds)]
        out.write(b"".join(coded) + _FOOTER.pack(len(coded[0]), len(coded[1]), missing, int(bounds[-1]), np.dtype(kind).itemsize, _MAGIC))
    if lengths:
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "n_docs": len(lengths), "n_tokens": int(bounds[-1])}])


class TokenFile:
    """One token file: documents by position, with their ids and boundaries."""

    def __init__(self, path: str):
        store, name = _open(path)
        self.file = store.open_input_file(name)
        size = self.file.size()
        doc_ids, bounds, self.missing, self.n_tokens, width, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, _FOOTER.size))
        if magic != _MAGIC:
            raise ValueError(f"{path} is no token file")
        self.kind = f"<u{width}"
        self.doc_ids = EliasFano(self._read(size - _FOOTER.size - bounds - doc_ids, doc_ids))
        self.bounds = EliasFano(self._read(size - _FOOTER.size - bounds, bounds))

    def _read(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def doc_id(self, i: int) -> int | None:
        """The id of the i-th document; documents without one come first."""
        return self.doc_ids[i - self.missing] if i >= self.missing else None

    def tokens(self, i: int) -> np.ndarray:
        """The token ids of the i-th document, read by its boundaries alone."""
        start, stop, width = self.bounds[i], self.bounds[i + 1], np.dtype(self.kind).itemsize
        return np.frombuffer(self._read(start * width, (stop - start) * width), self.kind)

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """All documents in order, as (doc_id, start, token ids)."""
        stop, width = 0, np.dtype(self.kind).itemsize
        self.file.seek(0)
        for i in range(len(self)):
            start, stop = stop, self.bounds[i + 1]
            yield self.doc_id(i), start, np.frombuffer(self.file.read((stop - start) * width), self.kind)


def write_tokens(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int, vocabulary: int) -> DataFrame:
    """Write every text of ``docs`` as token ids into files under ``folder``; returns their list.

    ``docs`` needs doc_id and text; other columns are ignored. Documents go in ascending doc_id order,
    each followed by ``end_id``; a NULL or empty text is the end id alone. Documents without doc_id
    come first, and rows that repeat a doc_id follow each other in the order of their texts. The
    tokenizer (its JSON text) must split at white space and fold case. The list has one row per file:
    (part, file, n_docs, n_tokens), in the order of ``part``.
    """
    kind = "<u2" if vocabulary <= 1 << 16 else "<u4"
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(
        lambda batches: _write(batches, tokenizer_json, kind, end_id, folder), "part long, file string, n_docs long, n_tokens long"
    )


def _read_back(batches, folder: str):
    for batch in batches:
        for row in batch.to_pylist():
            found = [
                (doc_id, row["start"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                for doc_id, start, ids in TokenFile(f"{folder}/{row['file']}").documents()
            ]
            columns = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_index(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """Read token files back: (doc_id, start, n_tokens, ids_crc32) for every document.

    ``start`` counts the ids of all documents before, over all files; the checksum is over the ids as
    little-endian unsigned 32-bit numbers.
    """
    rows, start = [], 0
    for row in sorted(files.collect(), key=lambda r: r["part"]):  # one row per file
        rows.append((row["file"], start))
        start += row["n_tokens"]
    listed = spark.createDataFrame(rows, "file string, start long")
    return listed.repartition(max(1, len(rows)), "file").mapInArrow(
        lambda batches: _read_back(batches, folder), "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
