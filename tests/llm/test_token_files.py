"""Elias-Fano codes and token files by exact round trips."""

import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripstar.llm.elias_fano import EliasFano, encode
from tripstar.llm.token_files import TokenFile, _word_ids, read_token_index, write_tokens

SCHEMA = "doc_id long, text string, start int, part string"


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(-(2**40), 2**40) | st.integers(0, 50), max_size=900))
def test_elias_fano_round_trip(values):
    values = np.array(sorted(values), np.int64)
    coded = EliasFano(encode(values))
    assert coded.decode().tolist() == values.tolist()
    assert [coded[i] for i in range(len(coded))] == values.tolist()


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


def test_files_hold_what_the_tokenizer_gives(spark, work_dir, tokenizer_json):
    texts = [
        "Plain words, and MORE words.", "", None, " \n\t ", "a b c \x1cd", "don't. It's 1,234.5!!", "<|endoftext|> <|ENDOFTEXT|>. x<|startoftext|>,",
        "Été... İ ΑΣ. é ?! ... -- .a. 日本語。", "long " * 30000, "..." , "'s. 'S, a'", "x̸. ≠.",
    ]
    rows = [(40 - i, t, 1, "x") for i, t in enumerate(texts)] + [(7, "same id", 1, "x"), (7, "same id", 1, "x"), (None, "no id", 1, "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    files = write_tokens(docs, work_dir, tokenizer_json, end_id=1, vocabulary=49408)
    listed = spark.createDataFrame(files.collect(), files.schema)
    found = sorted((tuple(r) for r in read_token_index(spark, work_dir, listed).collect()), key=lambda r: r[1])

    tokenizer, start, wanted = Tokenizer.from_str(tokenizer_json), 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        wanted.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == wanted

    for row in listed.collect():
        file = TokenFile(f"{work_dir}/{row.file}")
        assert [(file.doc_id(i), file.tokens(i).tolist()) for i in range(len(file))] == [(d, t.tolist()) for d, _, t in file.documents()]


_PARTS = st.sampled_from(["H\u0331", "T\u0308", "J\u030c", "a\u0323\u0307", "K", "abc", "İ", "ß", "Σ", ".", " ", "<", "|"]) | st.characters(exclude_categories=["Cs"])


@settings(deadline=None, max_examples=2000)
@given(st.lists(_PARTS, max_size=12).map("".join))
def test_any_text_gets_the_ids_of_the_tokenizer(tokenizer_json, text):
    words = _word_ids(tokenizer_json, "<u4")
    assert np.frombuffer(words.of_text(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, work_dir, tokenizer_json):
    files = write_tokens(spark.createDataFrame([], SCHEMA), work_dir, tokenizer_json, end_id=1, vocabulary=49408)
    assert read_token_index(spark, work_dir, files).collect() == []
