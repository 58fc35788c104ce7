"""Document quality from a linear-chain conditional random field over lines.

Every line is labelled good or bad from what it and its neighbours look like; the chain lets a label
lean on the labels around it. A document's quality is the mean probability of its lines being good,
weighted by their lengths. The field is fitted on a bounded sample of labelled documents, whose lines
take the document's label.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstar.llm.hashing import line_spans, span_hashes, sums_before, text_slices, word_spans


def _bytes(test) -> np.ndarray:
    return np.array([test(chr(i)) for i in range(128)] + [False] * 128)


_MARKS = ".,;:?-'\""
_TESTS = (str.isupper, str.islower, str.isdigit, lambda c: c in _MARKS, lambda c: "!" <= c <= "~" and not c.isalnum() and c not in _MARKS)
_KINDS = np.stack([_bytes(test) for test in _TESTS])
N_FEATURES = 3 * (len(_KINDS) + 4) + 1


def line_features(texts: pa.Array):
    """Yield (first row, line bounds of the rows, features, line lengths) of batches of whole texts."""
    for row, data, bounds in text_slices(texts):
        starts, ends, lines = line_spans(data, bounds)
        word_starts, word_ends = word_spans(data, bounds)
        first, stop = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
        total = lambda flags: np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        length = total(word_ends - word_starts)
        length = length[stop] - length[first]
        words, one = stop - first, np.maximum(length, 1)
        hashes = span_hashes(data, word_starts, word_ends)
        again = total(np.concatenate([[False], hashes[1:] == hashes[:-1]])[: len(hashes)])
        kinds = [sums_before(data, lambda piece, _, kind=kind: kind[piece].astype(np.int64), starts, ends) for kind in _KINDS]
        own = [(through - before) / one for before, through in kinds]
        own += [words == 0, np.log1p(words) / 4, length / np.maximum(words, 1) / 10, (again[stop] - again[first]) / np.maximum(words, 1)]
        own = np.stack(own, 1).astype(np.float64)
        before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
        before[lines[:-1]] = after[lines[1:] - 1] = 0
        yield row, lines, np.hstack([own, before, after, np.ones((len(own), 1))]), length


def marginals(good: np.ndarray, moves: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``good`` is each line's score for the label good (bad scores 0), ``moves`` the 2 x 2 scores of
    neighbouring labels. Returns each line's probability of being good and the expected move counts.
    """
    score = np.stack([np.zeros(len(good)), good], 1)
    score = np.exp(score - score.max(1, keepdims=True))
    step, length = np.exp(moves - moves.max()), np.diff(lines)
    order = np.argsort(-length, kind="stable")
    first, alive = lines[:-1][order], np.searchsorted(-length[order], -np.arange(length.max(initial=0)), "left")
    ahead, back = score.copy(), np.ones_like(score)
    for t, n in enumerate(alive):
        at = first[:n] + t
        if t:
            ahead[at] *= ahead[at - 1] @ step
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    for t in range(len(alive) - 2, -1, -1):
        at = first[: alive[t + 1]] + t
        back[at] = (back[at + 1] * score[at + 1]) @ step.T
        back[at] /= back[at].sum(1, keepdims=True)
    both = ahead * back
    inner = np.setdiff1d(np.arange(len(good)), lines[:-1])
    pairs = ahead[inner - 1][:, :, None] * step * (score[inner] * back[inner])[:, None, :]
    return both[:, 1] / both.sum(1), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


def fit_field(features: np.ndarray, lines: np.ndarray, labels: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Maximise the labels' likelihood by gradient steps; returns feature weights, then moves."""
    weights = np.zeros(features.shape[1] + 4)
    if not len(features):
        return weights
    inner = np.setdiff1d(np.arange(len(labels)), lines[:-1])
    seen = np.bincount(2 * labels[inner - 1] + labels[inner], minlength=4).astype(float)
    speed, power = np.zeros_like(weights), np.zeros_like(weights)
    for k in range(1, rounds + 1):
        p, moves = marginals(features @ weights[:-4], weights[-4:].reshape(2, 2), lines)
        slope = np.concatenate([features.T @ (labels - p), seen - moves.ravel()]) / len(labels) - 1e-4 * weights
        speed, power = 0.9 * speed + 0.1 * slope, 0.99 * power + 0.01 * slope**2
        weights += 0.1 * (speed / (1 - 0.9**k)) / (np.sqrt(power / (1 - 0.99**k)) + 1e-9)
    return weights


def _sampled_lines(batches):
    for batch in batches:
        for row, lines, features, _ in line_features(batch["text"]):
            docs = [features[a:b].astype(np.float32).tobytes() for a, b in zip(lines[:-1], lines[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["good"].slice(row, len(docs)), pa.array(docs, pa.binary())], ["good", "features"])


def train_quality(docs: DataFrame, labels: DataFrame, max_docs: int = 3000) -> np.ndarray:
    """Fit the field on ``max_docs`` labelled documents at most, drawn evenly by a hash of their ids.

    ``docs`` needs doc_id and text, ``labels`` doc_id and quality (1 good, 0 bad; other values are
    ignored). Without labelled documents every score is one half.
    """
    drawn = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("good"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("good", "text")
    rows = sorted(rows.mapInArrow(_sampled_lines, "good int, features binary").collect())
    parts = [np.frombuffer(r.features, np.float32).reshape(-1, N_FEATURES) for r in rows]
    sizes = np.array([len(p) for p in parts], np.int64)
    features = np.concatenate([np.zeros((0, N_FEATURES)), *parts])
    return fit_field(features, np.concatenate([[0], np.cumsum(sizes)]), np.repeat(np.array([r.good for r in rows], np.int64), sizes))


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Quality of a text from 0 to 1; a NULL text counts as empty, which is one empty line."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = []
        for _, lines, features, length in line_features(texts):
            p, _ = marginals(features @ weights[:-4], weights[-4:].reshape(2, 2), lines)
            share = length + 1e-6
            found.append(np.add.reduceat(p * share, lines[:-1]) / np.add.reduceat(share, lines[:-1]))
        return pa.array(np.clip(np.concatenate([np.zeros(0), *found]), 0, 1))

    return score(text)
