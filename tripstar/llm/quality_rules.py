"""Quality rules as a short-circuit cascade of column expressions.

Rules run in order of rejections per cost, both estimated on a sample, and a document that one rule
rejects meets no later one. The order changes the cost only, never which documents stay.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstar.llm.components import stored

WORD = r"[^\x20\x09-\x0D]+"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, although ``use`` names it many times."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column, size: int) -> Column:
    """Words covered by windows of ``size`` words that occur more than once in the array."""

    def covered(windows: Column) -> Column:
        def marked(ordered: Column) -> Column:
            equal = lambda w, k: F.coalesce(w["h"] == F.get(ordered, k)["h"], F.lit(False))
            twice = F.filter(ordered, lambda w, k: equal(w, k - 1) | equal(w, k + 1))
            # every window covers its words beyond the end of the one before
            start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
            add = lambda sum_, at: F.struct((at + size).alias("end"), (sum_["n"] + at + size - F.greatest(at, sum_["end"])).alias("n"))
            return F.aggregate(F.array_sort(F.transform(twice, lambda w: w["at"])), start, add, lambda sum_: sum_["n"])

        numbered = F.array_sort(F.transform(windows, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_with(numbered, marked))

    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    return _with(F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size)))), covered)


def text_measures(text: Column, window: int = 5) -> Column:
    """Counts that the rules need, as one struct; a NULL text counts as empty.

    n_words; word_chars (code points in words); n_symbols (characters of #*$%&|<>); n_dup_lines (lines
    with a word that equal an earlier line); n_repeat_words (words in windows of ``window`` words that
    the text holds twice or more).
    """
    text = F.coalesce(text, F.lit(""))

    def measure(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _with(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words, window).cast("long").alias("n_repeat_words"),
        )

    return _with(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), measure)


def base_failed(m: Column) -> Column:
    """Texts of under ten words, or with over a fifth of their words in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def default_rules(text: Column, m: Column) -> dict[str, Column]:
    """Rejecting conditions by name, over a text and its measures."""
    text, share = F.coalesce(text, F.lit("")), lambda pattern: F.regexp_count(text, F.lit(pattern))
    return {
        "symbols": 10 * m["n_symbols"] > m["n_words"],
        "repeated lines": 10 * m["n_dup_lines"] > 3 * F.size(F.split(text, "\n")),
        "word length": ~m["word_chars"].between(2 * m["n_words"], 20 * m["n_words"]),
        "capitals": 10 * share(r"\p{Lu}") > 4 * m["word_chars"],
        "digits": 10 * share(r"\p{Nd}") > 3 * m["word_chars"],
        "no letters": 2 * share(r"\p{L}") < m["word_chars"],
        "exclamations": 4 * share("!") > m["n_words"],
    }


def rule_order(spark: SparkSession, sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Names of the rules, the one with the most rejections per second on ``sample`` first."""
    sample = stored(spark, sample, "rule-sample")
    value = {}
    for name, rejects in rules.items():
        began = time.monotonic()
        rejected = sample.agg(F.count_if(rejects)).first()[0]
        value[name] = rejected / (time.monotonic() - began)
    return sorted(rules, key=lambda name: (-value[name], name))


def first_rejection(rules: dict[str, Column], order: list[str]) -> Column:
    """Name of the first rule that rejects a row, NULL for none; later rules are not computed."""
    cascade = F.when(F.coalesce(rules[order[0]], F.lit(False)), F.lit(order[0]))
    for name in order[1:]:
        cascade = cascade.when(F.coalesce(rules[name], F.lit(False)), F.lit(name))
    return cascade


def judge(spark: SparkSession, docs: DataFrame, sample_rows: int = 2000) -> DataFrame:
    """Measure and judge every text of ``docs``: (doc_id, measures..., base_failed, kept).

    Other columns than doc_id and text are ignored. The order of the rules is estimated on about
    ``sample_rows`` rows drawn from the whole table. NULL and wordless texts fail the base rule. Repeated
    rows are judged one by one.
    """
    docs, m = docs.select("doc_id", "text"), F.col("m")
    measured = lambda rows: rows.withColumn("m", text_measures(F.col("text")))
    rules = default_rules(F.col("text"), m)
    share = min(1.0, sample_rows / max(1, docs.count()))
    order = rule_order(spark, measured(docs.sample(share, seed=0)), rules)
    kept = F.when(base_failed(m), False).otherwise(first_rejection(rules, order).isNull())
    judged = measured(docs).select("doc_id", "m", base_failed(m).alias("base_failed"), kept.alias("kept"))
    return judged.select("doc_id", "m.*", "base_failed", "kept")
