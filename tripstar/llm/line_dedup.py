"""Remove lines that many documents share, keeping each in one document.

The first pass sends only line hashes through the shuffle; texts meet the hashes that they must lose
in one join at the end, where the remaining lines are put together in their old order. Line hashes
are 64 bits wide. They are stored once, and so are the shared lines: few enough to be broadcast as a rule,
else a join of two stored tables, in which Spark can split a line that very many documents hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstar.llm.components import stored
from tripstar.llm.hashing import line_spans, span_hashes, sums_before, text_slices, word_spans
from tripstar.operators.joins import broadcast_if_small


def _line_keys(texts: pa.Array):
    """Yield (first row, line bounds of the rows, key hash, key length in code points)."""
    for row, data, bounds in text_slices(texts):
        starts, ends, lines = line_spans(data, bounds)
        word_starts, word_ends = word_spans(data, bounds)
        first, stop = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
        filled = np.flatnonzero(stop > first)
        low, high = word_starts[first[filled]], word_ends[stop[filled] - 1]
        before, through = sums_before(data, lambda piece, _: ((piece & 0xC0) != 0x80).astype(np.int64), low, high)
        hashes, length = np.zeros(len(starts), np.uint64), np.zeros(len(starts), np.int64)
        hashes[filled], length[filled] = span_hashes(data, low, high), through - before
        yield row, lines, hashes.view(np.int64), length


def _long_lines(batches, min_chars: int):
    for batch in batches:
        for row, lines, hashes, length in _line_keys(batch["text"]):
            of = np.repeat(np.arange(len(lines) - 1), np.diff(lines))
            long = length >= min_chars
            ids = batch["doc_id"].take(pa.array(row + of[long]))
            yield pa.RecordBatch.from_arrays([ids, pa.array(hashes[long])], ["doc_id", "line"])


def _without(batches, min_chars: int):
    for batch in batches:
        texts, n_lines, n_dropped = batch["text"].fill_null("").to_pylist(), [], []
        for row, lines, hashes, length in _line_keys(batch["text"]):
            for k, (lo, hi) in enumerate(zip(lines[:-1], lines[1:], strict=True), row):
                drop = batch["drop"][k].values
                gone = np.isin(hashes[lo:hi], drop.to_numpy()) & (length[lo:hi] >= min_chars) if drop is not None else np.zeros(hi - lo, bool)
                if gone.any():
                    texts[k] = "\n".join(t for t, g in zip(texts[k].split("\n"), gone, strict=True) if not g)
                n_lines.append(hi - lo)
                n_dropped.append(int(gone.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())],
            ["doc_id", "text", "n_lines", "n_dropped"],
        )


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, min_chars: int = 20) -> DataFrame:
    """Drop every line found in ``min_docs`` documents or more, except in the largest doc_id with it.

    Lines are compared without white space at their ends and with A-Z as a-z; lines shorter than
    ``min_chars`` code points always stay. ``docs`` needs doc_id and text, other columns are ignored.
    Returns (doc_id, text, n_lines, n_dropped), n_lines counted before dropping. A NULL text counts as
    empty, which is one empty line; a text that loses all its lines becomes empty. Rows that repeat a
    doc_id count as one document; rows without doc_id count for none and keep their lines.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = texts.where("doc_id is not null").mapInArrow(lambda b: _long_lines(b, min_chars), "doc_id long, line long").distinct()
    lines = stored(docs.sparkSession, lines, "lines")
    shared = lines.groupBy("line").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper")).where(F.col("n") >= min_docs)
    shared = broadcast_if_small(stored(docs.sparkSession, shared, "shared-lines"))
    drop = lines.join(shared, "line").where("doc_id < keeper").groupBy("doc_id").agg(F.collect_list("line").alias("drop"))
    return texts.join(drop, "doc_id", "left").mapInArrow(
        lambda b: _without(b, min_chars), "doc_id long, text string, n_lines long, n_dropped long"
    )
