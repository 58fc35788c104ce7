"""Word bigram model by deleted interpolation, and the likelihood of texts under it.

A word's probability mixes its share after the word before, its share of all words and a uniform floor.
The mixture weights depend on how often the word before was seen, and come from
expectation-maximisation on counts that leave out each text's own words.

Counts go by request and answer. Documents are dealt into blocks of some megabytes; a block sends each of
its distinct n-grams once, sorted, to the bucket that owns it, and gets the corpus counts back in
the same order. So no table of counts has to fit anywhere, and frequent n-grams cost one entry a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.components import stored
from tripstar.llm.hashing import mix, word_hashes

BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20
_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers by byte place: sorted or small ones then compress well on their way."""
    return numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view("<u8").ravel()


class _Tokens:
    """All tokens of a block's texts, with the distinct words and word pairs among them."""

    def __init__(self, texts: pa.ChunkedArray):
        parts, lengths = [], []
        for chunk in texts.chunks:
            for _, words, bounds in word_hashes(chunk):
                parts.append(np.insert(words, bounds[1:], _END))
                lengths.append(np.diff(bounds) + 1)
        self.words, self.lengths = np.concatenate(parts), np.concatenate(lengths)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        before = np.roll(self.words, 1)
        before[self.starts] = _START
        pairs = mix(before * np.uint64(0xD6E8FEB86659FD93) + self.words * np.uint64(0xA0761D6478BD642F))
        self.distinct = [np.unique(keys, return_inverse=True) for keys in (self.words, pairs)]

    def after_start(self, counts: np.ndarray, texts) -> np.ndarray:
        """Counts of the word before each token; before the first stand as many starts as texts."""
        counts = np.roll(counts, 1)
        counts[self.starts] = texts
        return counts

    def own(self, order: int) -> np.ndarray:
        """How often each token's n-gram occurs in the token's own text."""
        keys, of = self.distinct[order]
        text = np.repeat(np.arange(len(self.lengths)), self.lengths)
        _, back, counts = np.unique(text * len(keys) + of, return_inverse=True, return_counts=True)
        return counts[back]


def _requests(block: pa.Table, bits: int) -> pa.Table:
    tokens = _Tokens(block["text"])
    train = np.repeat(block["train"].to_numpy(), tokens.lengths)
    rows = []
    for order, (keys, of) in enumerate(tokens.distinct):
        counts = np.bincount(of[train], minlength=len(keys))
        owner = (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)
        cuts = np.searchsorted(owner, np.arange((1 << bits) + 1))
        rows += [
            {"block": block["block"][0].as_py(), "bucket": (order << bits) + k, "keys": _pack(keys[a:b]), "counts": _pack(counts[a:b])}
            for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b
        ]
    return pa.Table.from_pylist(rows, pa.schema([("block", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())]))


def _answers(bucket: pa.Table) -> pa.Table:
    keys = [_unpack(k) for k in bucket["keys"].to_pylist()]
    counts = np.concatenate([_unpack(c) for c in bucket["counts"].to_pylist()])
    distinct, of = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(of, counts, len(distinct)).astype(np.int64)  # exact up to 2**53
    ends = np.cumsum([len(k) for k in keys])
    answers = [_pack(totals[x]) for x in np.split(of, ends[:-1])]
    once = [1] + [0] * (len(keys) - 1)
    kinds, seen = np.array(once) * int(np.count_nonzero(totals)), np.array(once) * int(totals.sum())
    return pa.table({"block": bucket["block"], "bucket": bucket["bucket"], "totals": pa.array(answers, pa.binary()), "kinds": kinds, "seen": seen})


def _corpus_counts(tokens: _Tokens, answers: pa.Table, bits: int) -> list[np.ndarray]:
    """Corpus counts of each token's word and pair."""
    found = sorted(zip(answers["bucket"].to_pylist(), answers["totals"].to_pylist(), strict=True))
    return [np.concatenate([_unpack(t) for b, t in found if b >> bits == order]).astype(np.int64)[of] for order, (_, of) in enumerate(tokens.distinct)]


def _bucket_of(context: np.ndarray) -> np.ndarray:
    return np.frexp(context.astype(float))[1]


def _shares(words, pairs, context, n_tokens, n_words) -> np.ndarray:
    return np.stack([pairs / np.maximum(context, 1), words / np.maximum(n_tokens, 1), np.full(len(words), 1 / (n_words + 1))], 1)


def _tuning_cells(block: pa.Table, answers: pa.Table, bits: int, n_tokens: int) -> pa.Table:
    """Left-out shares of all training tokens, counted in cells of a quarter of a power of two."""
    tokens = _Tokens(block["text"])
    words, pairs = _corpus_counts(tokens, answers, bits)
    texts = words[tokens.starts[0] + tokens.lengths[0] - 1]
    words, pairs = words - tokens.own(0), pairs - tokens.own(1)
    context = tokens.after_start(words, texts - 1)
    train = np.repeat(block["train"].to_numpy(), tokens.lengths)
    shares = _shares(words, pairs, context, n_tokens - np.repeat(tokens.lengths, tokens.lengths), 0)[train, :2]
    cells = np.where(shares > 0, np.round(4 * np.log2(np.maximum(shares, 1e-300))), 1).astype(np.int64)
    cells, n = np.unique(np.column_stack([_bucket_of(context[train]), cells]), axis=0, return_counts=True)
    return pa.table({"context": cells[:, 0], "pair": cells[:, 1], "word": cells[:, 2], "n": n})


def learn_weights(cells: np.ndarray, n_words: int, rounds: int = 100) -> np.ndarray:
    """Mixture weights (pair, word, uniform) by context frequency, from (context, pair, word, n) rows."""
    context, n = cells[:, 0], cells[:, 3].astype(float)
    shares = np.where(cells[:, 1:3] <= 0, 2.0 ** (cells[:, 1:3] / 4), 0.0)
    shares = np.column_stack([shares, np.full(len(cells), 1 / (n_words + 1))])
    weights = np.full((64, 3), 1 / 3)
    for _ in range(rounds):
        parts = weights[context] * shares
        parts *= (n / parts.sum(1))[:, None]
        by_context = np.zeros((64, 3))
        np.add.at(by_context, context, parts)
        # rare contexts lean on all together, and a corpus without words on the uniform share
        overall = by_context.sum(0) + np.array([0, 0, 1e-9])
        by_context += 10 * overall / overall.sum()
        weights = by_context / by_context.sum(1, keepdims=True)
    return weights


def _likelihoods(block: pa.Table, answers: pa.Table, bits: int, n_tokens: int, n_words: int, weights: np.ndarray) -> pa.Table:
    tokens = _Tokens(block["text"])
    words, pairs = _corpus_counts(tokens, answers, bits)
    context = tokens.after_start(words, words[tokens.lengths[0] - 1])
    model = (weights[_bucket_of(context)] * _shares(words, pairs, context, n_tokens, n_words)).sum(1)
    base = (words + 0.5) / (n_tokens + 0.5 * (n_words + 1))
    total = lambda x: np.add.reduceat(x, tokens.starts)
    return pa.table(
        {"doc_id": block["doc_id"], "train": block["train"], "n_tokens": tokens.lengths, "n_known": total((words > 0).astype(np.int64))}
        | {"base_score": total(np.log10(base)), "score": total(np.log10(model))}
    )


def text_likelihoods(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Learn from the rows of ``docs`` with a true ``train`` and score all: log10 probabilities of texts.

    ``docs`` needs doc_id, text and train; other columns are ignored and a NULL train is false. Words
    are compared with A-Z as a-z, and every text ends with one end token, which is all there is of a NULL
    or wordless text. Returns (doc_id, train, n_tokens, n_known, base_score, score, train_tokens): known
    tokens occur in training, ``base_score`` is the smoothed unigram model and ``score`` this one. Repeated
    rows are scored and counted one by one. Without training rows only the uniform share is left.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce("train", F.lit(False)).alias("train"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, bits = 1 + size // BLOCK_BYTES, (size // BUCKET_BYTES).bit_length()
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    requests = dealt.groupBy("block").applyInArrow(lambda t: _requests(t, bits), "block long, bucket long, keys binary, counts binary")
    answers = requests.groupBy("bucket").applyInArrow(_answers, "block long, bucket long, totals binary, kinds long, seen long")
    answers = stored(spark, answers, "ngram-counts")
    n_words, n_tokens = (x or 0 for x in answers.where(F.col("bucket") < 1 << bits).agg(F.sum("kinds"), F.sum("seen")).first())

    cells = dealt.groupBy("block").cogroup(answers.groupBy("block"))
    cells = cells.applyInArrow(lambda t, a: _tuning_cells(t, a, bits, n_tokens), "context long, pair long, word long, n long")
    cells = cells.groupBy("context", "pair", "word").agg(F.sum("n")).collect()  # bounded by the number of cells
    weights = learn_weights(np.array(sorted(map(tuple, cells)), np.int64).reshape(-1, 4), n_words)

    scored = dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda t, a: _likelihoods(t, a, bits, n_tokens, n_words, weights),
        "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double",
    )
    return scored.withColumn("train_tokens", F.lit(n_tokens).cast("long"))
