"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. The three letters of a trigram are bound into one vector by
multiplying their vectors, each permuted by its place; a text's vector is the sum over the trigrams of its
words, and a language's prototype the sum over its texts. A text has the language whose prototype points in
the most similar direction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.hashing import release_memory

#: Length of the vectors. Unrelated ones have a cosine of about 1 / sqrt(DIMENSIONS).
DIMENSIONS = 1024
#: Rows of the letter table. Latin and Greek letters have rows of their own, others share them.
_ROWS = 1021
#: Texts are read in groups of so many texts or characters, and long ones in pieces of as many characters.
_TEXTS, _CHARS = 256, 1 << 18

_VECTORS = np.random.Generator(np.random.PCG64(13)).integers(0, 2, (_ROWS, DIMENSIONS), np.int8) * np.int8(2) - np.int8(1)
_PLACED = [np.roll(_VECTORS, place, axis=1) for place in (2, 1, 0)]
#: Row of every character by code point, letters as small letters; 0 for all that is no letter,
#: such as the last one, which stands for all beyond.
_LETTER = np.array([ord(c.lower()[0]) % _ROWS or 1 if c.isalpha() else 0 for c in map(chr, range(0x40000))], np.int16)


def _trigrams(text: str, low: int) -> tuple[np.ndarray, np.ndarray]:
    """Trigrams around the letters of one piece of a text, as numbers, and the letters' places."""
    piece = text[low - 1 : low + _CHARS + 1]
    row = _LETTER.take(np.frombuffer(piece.encode("utf-32-le"), np.int32), mode="clip").astype(np.int64)
    at = np.flatnonzero(row[1:-1])
    return (row[at] * _ROWS + row[at + 1]) * _ROWS + row[at + 2], at + low


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """Vector of each text, whole numbers; zeros for texts without letters."""
    found = np.zeros((len(texts), DIMENSIONS))
    joined = "\n" + "\n".join(t or "" for t in texts) + "\n"
    starts = np.cumsum([1, *(len(t or "") + 1 for t in texts)])
    for low in range(1, len(joined) - 1, _CHARS):
        trigrams, at = _trigrams(joined, low)
        of = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(at, starts)))
        pairs, counts = np.unique(of * _ROWS**3 + trigrams, return_counts=True)
        known, column = np.unique(pairs % _ROWS**3, return_inverse=True)
        first = of[0] if len(of) else 0
        row = pairs // _ROWS**3 - first
        for k in range(0, len(known), 1024):
            letters = known[k : k + 1024]
            a, b, c = letters // _ROWS**2, letters // _ROWS % _ROWS, letters % _ROWS
            bound = _PLACED[0][a] * _PLACED[1][b] * _PLACED[2][c]
            here = (column >= k) & (column < k + 1024)
            times = np.zeros((row[-1] + 1, len(letters)), np.float32)
            times[row[here], column[here] - k] = counts[here]
            found[first : first + len(times)] += times @ bound.astype(np.float32)
    return found


def _groups(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Cut a column into (first row, texts)."""
    row, size, held = 0, 0, []
    for text in texts:
        text = text.as_py()
        if held and (len(held) == _TEXTS or size + len(text or "") > _CHARS):
            yield row, held
            row, size, held = row + len(held), 0, []
        held.append(text)
        size += len(text or "")
    if held:
        yield row, held


def _bundled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for row, texts in _groups(batch["text"]):
            langs, vectors = np.array(batch["lang"].slice(row, len(texts)).to_pylist()), text_vectors(texts)
            for lang in np.unique(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(0)
    release_memory()
    for lang, vector in sums.items():
        yield pa.RecordBatch.from_pydict({"lang": [str(lang)] * DIMENSIONS, "place": np.arange(DIMENSIONS, dtype=np.int32), "value": vector})


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """Prototype of every language: the sum of the vectors of all its texts.

    ``docs`` needs lang and text; rows without lang are left out, other columns are ignored. Each task sums
    the vectors of its own texts, so only one vector a task and language is shuffled and one a language
    returned.
    """
    sums = docs.where("lang is not null").select("lang", "text").mapInArrow(_bundled, "lang string, place int, value double")
    sums = sums.groupBy("lang", "place").agg(F.sum("value").alias("value"))
    rows = sums.groupBy("lang").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "value"))), lambda x: x["value"]).alias("vector"))
    return {row.lang: np.array(row.vector) for row in sorted(rows.collect()) if any(row.vector)}


def predicted_language(text: Column, languages: dict[str, np.ndarray]) -> Column:
    """The most similar language and the cosine with its prototype, as a struct (lang, score).

    NULL and texts without letters are ``und`` with score 0, and so are all texts if no language was
    learned. Of equally similar languages the first by name wins.
    """
    names = np.array([*languages, "und"])
    unit = np.array([v / np.linalg.norm(v) for v in languages.values()]).reshape(len(languages), DIMENSIONS)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, group in _groups(texts):
            vectors = text_vectors(group)
            length = np.linalg.norm(vectors, axis=1)
            cosine = np.hstack([vectors @ unit.T / np.maximum(length, 1)[:, None], np.full((len(group), 1), -2.0)])
            cosine[length == 0, -1] = 2
            best.append(cosine.argmax(1))
            score.append(np.where(length > 0, cosine.max(1), 0))
        found = [pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.clip(np.concatenate(score), 0, 1))]
        return pa.StructArray.from_arrays(found, ["lang", "score"])

    return predict(text)
