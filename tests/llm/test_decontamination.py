"""Benchmark leaks against a sliding comparison of every window, over made-up texts."""

import random

from tripstar.llm.decontamination import contaminated


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def brute_force(docs, items):
    sets = {i: shingles(w.lower().split()) for i, w in items.items()}
    held = {}
    for s in {frozenset(s) for s in sets.values()}:
        for x in s:
            held[x] = held.get(x, 0) + 1
    found = {}
    for d, text in docs.items():
        words = (text or "").lower().split()
        for i, item in sets.items():
            n = len(items[i].split())
            for a in range(max(1, len(words) - n + 1)):
                window = shingles(words[a : a + n]) if words else set()
                both = sum(1 / held[x] for x in item & window)
                score = max(len(item & window) / len(item | window), both / (sum(1 / held[x] for x in item) + len(window - item)))
                if score >= 0.8 and (len(words) >= 5 or len(words) == n):
                    found[d, i] = max(found.get((d, i), 0), round(score, 9))
    return found


def test_near_copy_of_an_item_that_shares_its_shingles(spark):
    words = [f"w{i}" for i in range(50)]
    items = [(1, " ".join(words)), (2, " ".join([*words, "variant"])), (3, " ".join(["another", *words]))]
    copy = " ".join([*words[:25], "changed", *words[26:]])
    found = contaminated(spark.createDataFrame([(1, copy)], "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert [(x.item_id, round(x.similarity, 9)) for x in found.collect()] == [(1, round(41 / 51, 9))]


def test_matches_sliding_comparison(spark):
    r = random.Random(9)
    word = lambda: "".join(r.choices("abcdefgh", k=3))
    text = lambda n: [word() for _ in range(n)]
    items = {i: text(n) for i, n in enumerate([15, 18, 35, 35, 60, 120, 5])}
    items[7] = items[2][:20] + text(15)
    items[8] = items[3]
    docs = {}
    for d in range(160):
        passage = list(items[d % 9])
        for _ in range(d % 4):
            k = r.choice([0, 1, len(passage) - 1, r.randrange(len(passage))])
            passage[k : k + 1] = r.choice([[], [word()], [word(), passage[k]]])
        docs[d] = " ".join(text(r.choice([0, 3, 40])) + passage + text(r.choice([0, 2, 30])))
    docs |= {200 + d: " ".join(text(80)) for d in range(20)} | {300: None, 301: "", 302: " ".join(items[4]).upper(), 303: " ".join(items[5] * 300)}
    items = {i: " ".join(w) for i, w in items.items()}
    table = spark.createDataFrame([(d, t, 1) for d, t in docs.items()] + [(302, docs[302], 1), (None, items[0], 1)], "doc_id long, text string, n int")
    bench = spark.createDataFrame([*items.items(), (50, None), (51, " ")], "item_id long, text string")
    docs.pop(303)
    rows = [r for r in contaminated(table, bench).collect()]
    assert (303, 5) in {(x.doc_id, x.item_id) for x in rows}
    assert {(x.doc_id, x.item_id): round(x.similarity, 9) for x in rows if x.doc_id != 303} == brute_force(docs, items)
    assert contaminated(table.limit(0), bench).collect() == [] and contaminated(table, bench.limit(0)).collect() == []
