"""Toxicity, quality and licences: held-out accuracy, odd rows and exact matches."""

import random
import re

import pytest

from spark_support import data_dir, spark

from pricelake.llm.licenses import BSD_CONDITIONS, BSD_DISCLAIMER, BSD_ENDORSEMENT, NOTICES, find_licenses, full_texts
from pricelake.llm.quality import score_quality
from pricelake.llm.toxicity import remove_toxic, score_toxicity

LABELS = "doc_id bigint, toxic int, quality int"


def held_out_accuracy(scored, labels, column):
    rows = scored.where("held_out").join(labels.where(f"{column} is not null"), "doc_id").collect()
    return sum(r.predicted == r[column] for r in rows) / len(rows), len(rows)


def test_scores_on_held_out_documents(spark):
    documents = spark.read.parquet(data_dir("sf0.1") + "/documents.parquet")
    labels = spark.read.parquet(data_dir("sf0.1") + "/labels.parquet")
    for score, column, least in ((score_toxicity, "toxic", 0.97), (score_quality, "quality", 0.97)):
        scored = score(documents, labels)
        assert scored.count() == documents.count() and scored.where("score between 0 and 1").count() == documents.count()
        accuracy, rows = held_out_accuracy(scored, labels, column)
        assert rows > 500 and accuracy >= least


def test_scores_of_odd_tables(spark):
    documents = spark.createDataFrame([(1, "some text", "x"), (1, "some text", "x"), (2, None, None), (None, "", "y")],
                                      "doc_id bigint, text string, score string")
    empty = spark.createDataFrame([], LABELS)
    few = spark.createDataFrame([(k, k % 2, k % 2) for k in range(1, 12)] + [(None, 1, 1), (3, None, None)], LABELS)
    for labels in (empty, few):
        for score in (score_toxicity, score_quality):
            assert sorted(str(r.doc_id) for r in score(documents, labels).collect()) == ["1", "1", "2", "None"]
            assert score(documents.limit(0), labels).collect() == []
    assert remove_toxic(documents, empty).columns == documents.columns


def test_equal_texts_score_alike_whatever_their_label(spark):
    rng = random.Random(4)
    rare = ["".join(rng.choices("abcdefghijklm", k=9)) for _ in range(80)]  # made up; each is in two toxic texts and a clean one
    texts = [" ".join([*rng.choices(["the", "cat", "sat", "there"], k=12), word]) for word in [*rare, *rare, *rare, *["mat"] * 360]]
    documents = spark.createDataFrame([(k + 1000 * copy, t) for k, t in enumerate(texts) for copy in range(2)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k < 160), 0) for k in range(len(texts))], LABELS)
    scores = {r.doc_id: r.score for r in score_toxicity(documents, labels).collect()}
    assert len(scores) == 2 * len(texts) and len(set(scores.values())) > 1
    assert all(scores[k] == scores[k + 1000] for k in range(len(texts)))


def test_finds_each_notice_in_long_and_short_texts(spark):
    rng = random.Random(9)
    words = ["lorem", "ipsum", "dolor", "licensed", "under", "the", "general", "work"]
    rows = []
    for key, (_, notice) in enumerate(NOTICES):
        before, after = (" ".join(rng.choice(words) for _ in range(rng.choice([0, 3, 500]))) for _ in range(2))
        rows.append((key, f"{before} {notice.upper()}!\n{after}", "x"))
    rows += [(100, "nothing to see here", "x"), (101, None, "x"), (102, "", "x"), (None, NOTICES[2][1], "x")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string, license string").repartition(3)).collect()
    for key, (name, _) in enumerate(NOTICES):
        assert name in {r.license for r in found if r.doc_id == key}
    assert {r.doc_id for r in found} == {None, *range(len(NOTICES))}


def test_names_the_version_and_family_of_a_licence(spark):
    gnu = ("This {what} is free software{stop} you can redistribute it and/or modify\nit under the terms of the GNU {kind}General Public "
           "License as published by\nthe Free Software Foundation{sep} either version {version} of the License, or\n(at your option) any later version.")
    texts = {
        "GPL-2.0": gnu.format(what="program", stop=";", kind="", sep=";", version="2"),
        "GPL-3.0": gnu.format(what="program", stop=":", kind="", sep=",", version="3"),
        "LGPL-2.1": gnu.format(what="library", stop=";", kind="Lesser ", sep=";", version="2.1"),
        "LGPL-3.0": gnu.format(what="program", stop=":", kind="Lesser ", sep=",", version="3"),
        "AGPL-3.0": gnu.format(what="program", stop=":", kind="Affero ", sep=",", version="3"),
        "BSD-2-Clause": f"Copyright (c) A\n{BSD_CONDITIONS}\n\n{BSD_DISCLAIMER}, INCLUDING",
        "BSD-3-Clause": f"Copyright (c) A\n{BSD_CONDITIONS}\n{BSD_ENDORSEMENT}\n\n{BSD_DISCLAIMER}, INCLUDING",
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
               "provided that the above\ncopyright notice and this permission notice appear in all copies.",
    }
    before = "some made-up words stand around the notice " * 30
    rows = [(k, f"{before}\n{text}\n{before}") for k, text in enumerate(texts.values())]
    found = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))


def test_names_whole_licence_texts(spark):
    """A long licence, whole or without its last tenth, gets the name of the text that a plain count finds most fully in it."""
    texts = full_texts()
    before = "some made-up words stand around the licence " * 40
    rows = [(2 * k + cut, f"{before}\n{text[:len(text) * (10 - cut) // 10]}\n{before}") for k, (_, text) in enumerate(texts) for cut in (0, 1)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    found, named = find_licenses(documents, texts).collect(), find_licenses(documents).collect()

    def shingles(text):
        words = re.findall(r"[a-z0-9]+", text.lower())
        return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}

    wholes = {name: shingles(text) for name, text in texts}
    for key, text in rows:
        shares = {name: len(shingles(text) & whole) / len(whole) for name, whole in wholes.items()}
        best = max((r for r in found if r.doc_id == key), key=lambda r: r.words)
        assert best.license == max(shares, key=shares.get)
        if key % 2 == 0:
            assert {r.license for r in named if r.doc_id == key} == {texts[key // 2][0]} == {best.license}
        assert best.containment == pytest.approx(shares[best.license], abs=0.01)
