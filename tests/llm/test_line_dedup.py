"""Repeated lines against a brute-force comparison with every earlier line."""

import random

from spark_support import spark

from pricelake.llm.line_dedup import remove_repeated_lines

SCHEMA = "doc_id bigint, text string, n_chars bigint, lines string"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(rows, edits, least, exact):
    seen, out = [], {}
    for key, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            near = edits if len(line) >= least else 0
            if len(line) < exact or all(abs(len(line) - len(o)) > near or distance(line, o) > near for o in seen
                                        if o == line or len(o) >= least):
                kept.append(line)
            seen.append(line)
        out[key] = "\n".join(kept)
    return out


def test_lines_equal_brute_force(spark):
    rng = random.Random(6)
    pool = ["".join(rng.choice("abcdefgh é") for _ in range(rng.choice([8, 20, 21, 30, 31]))) for _ in range(25)]

    def line():
        text = list(rng.choice(pool))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = rng.choice(["", "x", "y"])
        return "".join(text)

    rows = [(key, "\n".join(line() for _ in range(rng.randrange(1, 6)))) for key in range(60)]
    for edits in (1, 2):
        documents = spark.createDataFrame([(k, t, len(t), None) for k, t in rows], SCHEMA).repartition(4)
        found = remove_repeated_lines(documents, max_edits=edits, min_chars=15, exact_chars=8).collect()
        assert {r.doc_id: r.text for r in found} == brute_force(rows, edits, 15, 8)
        assert all(r.n_chars == len(r.text) for r in found)


def test_odd_rows(spark):
    long = "a line that is long enough to count here"
    rows = [(None, long, 40, "x"), (1, long, 40, "x"), (1, long, 40, "x"), (2, None, None, None), (3, "", 0, ""), (4, long + "\nshort", 46, "")]
    found = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == ["doc_id", "text", "n_chars", "lines"]
    assert sorted(map(str, [(r.doc_id, r.text) for r in found.collect()])) == sorted(map(str, [
        (None, long), (1, ""), (1, ""), (2, None), (3, ""), (4, "short")]))
    left = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA), keep_emptied=False).collect()
    assert sorted(map(str, [(r.doc_id, r.text) for r in left])) == sorted(map(str, [(None, long), (2, None), (3, ""), (4, "short")]))
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []
