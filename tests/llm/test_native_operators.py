"""Rule cascade, source mixing and chat perspectives against plain Python over made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

from conftest import data_dir
from pyspark.sql import functions as F

from tripstar.llm import queries
from tripstar.llm.chat_format import rotate_perspectives
from tripstar.llm.mixing import MOST_COPIES, mix_sources, source_targets
from tripstar.llm.quality_rules import first_rejection, judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_match_plain_python(spark):
    r = random.Random(5)
    texts = [None, "", " \n ", "a b c d e", "a a a a a a", "x\n\nx\n x\ny\x0by", "é|<>#é\t*$%&", "word " * 20000]
    texts += [" ".join(r.choices(["a", "b", "ß", "\n", "D\n", "#"], k=r.randrange(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1, "z") for i, t in enumerate(texts)], "doc_id long, text string, kept int, m string")
    found = {x.doc_id: x for x in judge(spark, docs).collect()}
    for i, t in enumerate(texts):
        want = plain_measures(t)
        assert tuple(found[i])[1:6] == want, t
        assert found[i].base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (found[i].kept and found[i].base_failed)
    assert judge(spark, docs.limit(0)).collect() == []


def test_kept_documents_agree_with_labels(spark):
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    judged = queries.rule_verdicts(spark, data_dir("sf0.1")).where("n_words >= 10").join(labels, "doc_id")
    good, bad = (judged.where(F.col("quality") == q).agg(F.avg(F.col("kept").cast("int"))).first()[0] for q in (1, 0))
    assert good > 0.97 and bad < 0.03


def test_cascade_reports_the_first_rule_of_the_order(spark):
    rules = {"small": F.col("id") < 3, "even": F.col("id") % 2 == 0, "unknown": F.lit(None).cast("boolean")}
    rows = spark.range(5).select("id", first_rejection(rules, ["unknown", "even", "small"]).alias("by")).collect()
    assert [x.by for x in rows] == ["even", "small", "even", None, "even"]


def plain_targets(sizes):
    """Share by weight, fix what exceeds its cap, share the rest again until nothing does."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_targets_match_repeated_sharing(spark):
    r = random.Random(6)
    for n in (1, 2, 5, 23):
        sizes = {None if i == 1 else f"s{i}": r.choice([0, 1, 10, 500, 10**6]) for i in range(n)}
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        want = plain_targets(sizes)
        assert all(math.isclose(x.target, want[x.source], rel_tol=1e-9, abs_tol=1e-6) for x in rows) and len(rows) == n


def test_equal_sources_share_the_whole_total(spark):
    sizes = spark.createDataFrame([(s, 1000) for s in "abcdef"], "source string, source_size long")
    assert {x.source: round(x.target, 6) for x in source_targets(sizes).collect()} == dict(zip("abcdef", [500, 1000, 1500] * 2, strict=True))


def test_mix_comes_near_its_targets(spark):
    r = random.Random(7)
    rows = [(i, r.choice(["a", "b", "b", "b", "c", None]), r.choice([0, 3, 50, 50, 400]), "x") for i in range(6000)]
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, source string, size long, target string").repartition(7)
    mixed = mix_sources(spark, docs, seed=1).collect()
    assert len(mixed) == len(rows) + 5 and all(0 <= x.copies <= MOST_COPIES for x in mixed)
    taken, target = defaultdict(int), {}
    for x in mixed:
        taken[x.source] += x.copies * x.size
        target[x.source] = x.target
    assert all(abs(taken[s] - target[s]) <= MOST_COPIES * 400 for s in target)
    assert sorted(map(str, mixed)) == sorted(map(str, mix_sources(spark, docs.repartition(3), seed=1).collect()))
    assert mix_sources(spark, docs.limit(0)).collect() == []


def plain_dialogues(rows):
    """Each conversation's text and trained words per speaker, rendered turn by turn."""
    found = {}
    clean = lambda x: x.replace("<|", "< |")
    rows = [(conv, turn, who or "unknown", text or "") for conv, turn, who, text, *_ in rows if conv is not None]
    for conv, speaker in {(r[0], r[2]) for r in rows if r[2] != "system"}:
        whole, trained = "", []
        for _, turn, who, text in sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is None, r[1] or 0, r[2])):
            role = "assistant" if who == speaker else "system" if who == "system" else "user name=" + clean(who).replace("\n", " ")
            whole += f"<|im_start|>{role}\n{clean(text)}<|im_end|>\n"
            trained += [clean(text) + "<|im_end|>"] if who == speaker else []
        found[conv, speaker] = whole, trained
    return found


def check_dialogues(spark, rows, turns_per_row):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, speaker string, place int")
    found = defaultdict(lambda: ("", []))
    parts = rotate_perspectives(turns, turns_per_row=turns_per_row).orderBy("conv_id", "speaker", "part").collect()
    for x in parts:
        text, trained = found[x.conv_id, x.speaker]
        found[x.conv_id, x.speaker] = text + x.text, trained + [x.text[t.start : t.end] for t in x.trained]
    assert dict(found) == plain_dialogues(rows)
    assert all(x.n_turns <= turns_per_row for x in parts)
    return parts


def test_dialogues_match_plain_python(spark):
    # made-up chat turns: missing speakers and texts, markup in texts and names, system turns only, turns of one number
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (2, 0, None, "alone"), (3, 0, "system", "x")]
    rows += [(None, 0, "ann", "y"), (4, 1, "Ann\nB.", "é😀"), (4, 1, "<|x", "same turn"), (4, None, "bob", "last"), (5, 1, "ann", "twice"), (5, 1, "ann", "twice")]
    r = random.Random(8)
    rows += [(6 + i % 3, i, r.choice(["ann", "bob", "cy", "system"]), "word " * r.randrange(4)) for i in range(150)]
    rows = [(*x, "z", 1) for x in rows]
    assert len(check_dialogues(spark, rows, 256)) == len(plain_dialogues(rows))
    assert max(x.part for x in check_dialogues(spark, rows, 20)) == 2


def test_no_turns_give_no_dialogues(spark):
    turns = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert rotate_perspectives(turns).collect() == []
