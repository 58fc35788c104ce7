"""Text vectors against a plain version, and held-out accuracy on made-up languages."""

import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripstar.llm import language_id as li


def _plain_vector(text):
    letters = [li._LETTER[min(ord(c), len(li._LETTER) - 1)] for c in f" {text} "]
    total = np.zeros(li.DIMENSIONS)
    for a, b, c in zip(letters, letters[1:], letters[2:], strict=False):
        if b:
            total += np.roll(li._VECTORS[a], 2).astype(int) * np.roll(li._VECTORS[b], 1) * li._VECTORS[c]
    return total


@settings(deadline=None, max_examples=50)
@given(st.lists(st.none() | st.text(st.sampled_from("abcÄß .\n日𝒳🎈"), max_size=30), min_size=1, max_size=6))
def test_vectors(texts):
    assert (li.text_vectors(texts) == [_plain_vector(t or "") for t in texts]).all()


def test_long_texts_are_read_in_pieces(monkeypatch):
    texts = ["ab cde " * 9, None, "", "x", "yes no " * 5]
    whole = li.text_vectors(texts)
    monkeypatch.setattr(li, "_CHARS", 7)
    assert (li.text_vectors(texts) == whole).all()
    assert [t for _, g in li._groups(pa.array(texts)) for t in g] == texts


def _text(r, syllables):
    return " ".join("".join(r.choices(syllables, k=r.randrange(1, 4))) for _ in range(r.randrange(8, 40)))


def test_languages_of_held_out_texts(spark):
    r = random.Random(4)
    kinds = {n: ["".join(r.choices("bcdfgklmnprst", k=1) + r.choices("aeiou", k=1)) for _ in range(12)] for n in ("xa", "xb", "xc")}
    rows = [(i, _text(r, kinds[n]), n, 1.0) for i, n in enumerate(list(kinds) * 200)]
    docs = spark.createDataFrame([*rows, (None, "zz", None, 1.0), (1, None, "xa", None), (2, "", "xz", None)], "doc_id long, text string, lang string, score double")
    languages = li.learn_languages(docs.where("doc_id % 2 = 0 or doc_id is null"))
    assert list(languages) == ["xa", "xb", "xc"]
    assert (languages["xb"] == li.text_vectors([t for i, t, n, _ in rows if n == "xb" and i % 2 == 0]).sum(0)).all()
    found = docs.where("doc_id % 2 = 1 and text is not null").select("lang", li.predicted_language(F.col("text"), languages).alias("p")).collect()
    assert len(found) == 300 and sum(x.lang == x.p.lang for x in found) >= 297
    assert all(0 < x.p.score <= 1 for x in found)


def test_texts_without_letters(spark):
    docs = spark.createDataFrame([(None,), ("",), ("12 !",), ("a",)], "text string")
    for learned, last in (({}, "und"), ({"xx": li.text_vectors(["a"])[0]}, "xx")):
        found = [x.p.lang for x in docs.select(li.predicted_language(F.col("text"), learned).alias("p")).collect()]
        assert found == ["und", "und", "und", last]
    assert li.learn_languages(spark.createDataFrame([], "lang string, text string")) == {}
