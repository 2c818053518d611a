"""Near-duplicate groups against a brute-force comparison of every two documents."""

import random
import re

from spark_support import spark

from pricelake.llm.ngram_join import keep_one_per_group, shingle_groups

WORD = re.compile("[^\x20\x09-\x0D]+")


def brute_force(rows, words, num, den):
    sets = {}
    for key, text in rows:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = ({tuple(found[i:i + words]) for i in range(len(found) - words + 1)}
                     or ({tuple(found)} if found else set()))
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sets[a] and den * len(sets[a] & sets[b]) >= num * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {k: (len(sets[k]), find(k)) for k in sets}


def made_up_documents(seed):
    """Invented texts: random ones, edited copies of some, a hot group and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(4000)]
    texts = ["", None, "one", "One", "one two", "a b c", "A B\tC", " a  b c ", "\x0b", "ünï cödé \xa0 x", "x" * 50_000]
    for _ in range(60):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([4, 9, 12, 30, 80, 300, 900]))]
        for _ in range(rng.choice([1, 2, 3, 6])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 1, 2, len(copy) // 40, len(copy) // 15])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    hot = [rng.choice(vocabulary) for _ in range(120)]
    for _ in range(150):
        copy = list(hot)
        for _ in range(rng.randrange(5)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append(" ".join(copy))
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("pricelake.llm.ngram_join.BLOCK_DOCUMENTS", 64)
    rows = made_up_documents(1)
    documents = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(5)
    for words, num, den in ((3, 90, 100), (5, 4, 5)):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_groups(documents, words, num, den).collect()}
        assert found == brute_force(rows, words, num, den)


def test_odd_tables(spark):
    schema = "doc_id bigint, text string, n bigint, component string"
    empty = spark.createDataFrame([], schema)
    assert shingle_groups(empty).collect() == []
    rows = [(1, "a b c", None, "x"), (1, "a b c", None, "x"), (2, None, 3, None), (None, "a b c", 1, "y"), (5, "a B c", 1, "z")]
    documents = spark.createDataFrame(rows, schema)
    assert {tuple(r) for r in shingle_groups(documents).collect()} == {(1, 1, 1), (2, 0, 2), (None, 1, None), (5, 1, 1)}
    kept = keep_one_per_group(documents)
    assert kept.columns == documents.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "1", "2", "None"]
