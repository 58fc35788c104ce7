"""Line removal against a brute-force version over made-up texts."""

import random
import string
from collections import defaultdict

from tripstar.llm.line_dedup import drop_shared_lines

SCHEMA = "doc_id long, text string, line int, keeper string"
SPACES = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, min_docs=3, min_chars=20):
    holders = defaultdict(set)
    key = lambda line: line.strip(SPACES).translate(LOWER)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_chars:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders[key(x)]) < min_docs or max(holders[key(x)]) == i]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


def test_matches_brute_force(spark):
    r = random.Random(2)
    pool = ["", " ", "short line", "x" * 19, "é" * 20, "É" * 20, "a line of more than twenty letters", "  A LINE of more than twenty letters\r", "inner  space   counts in a line"]
    pool += [" ".join(r.choices(["un", "deux", "trois", "ß"], k=9)) for _ in range(30)]
    rows = [(i, "\n".join(r.choices(pool, k=r.randrange(0, 9)))) for i in range(150)]
    rows += [(200, None), (201, ""), (202, "\n"), (203, "\n\nzeile\n"), (204, ("a line of more than twenty letters\n" * 5000))]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in rows], SCHEMA)
    assert sorted(tuple(x) for x in drop_shared_lines(docs).collect()) == brute_force(rows)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).count() == 0
    line = "made-up footer that repeats everywhere"
    docs = spark.createDataFrame([(i, line, None, None) for i in (1, 1, 2, None)], SCHEMA)
    assert {(x.doc_id, x.n_dropped) for x in drop_shared_lines(docs).collect()} == {(1, 0), (2, 0), (None, 0)}
    assert {(x.doc_id, x.text) for x in drop_shared_lines(docs, min_docs=2).collect()} == {(1, ""), (2, line), (None, line)}
