"""Vector near-duplicates and nearest neighbours against brute force."""

import numpy as np
import pytest

from spark_support import spark

from pricelake.llm.vector_dedup import near_duplicate_vectors
from pricelake.llm.vector_search import BITS, Forest, nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, component_id string"


def made_up_vectors():
    """Random vectors, near copies of some, exact copies, and odd rows."""
    random = np.random.default_rng(2)
    base = random.normal(size=(150, 24))
    near = base[random.integers(0, 40, 200)] + random.normal(size=(200, 24)) * random.choice([0.1, 0.25, 0.35], (200, 1))
    rows = np.concatenate([base, near, base[:15], 3 * base[:5]]).astype(np.float32)
    table = [(i, row.tolist(), int(i % 2) if i % 11 else None, "x") for i, row in enumerate(rows)]
    odd = [None, [0.0] * 24, [float("nan")] * 24, [float("inf")] + [1.0] * 23, [None] + [1.0] * 23, [], [1.0, 2.0], [1.0, 2.0]]
    return table + [(1000 + i, row, 1, None) for i, row in enumerate(odd)]


def usable(row):
    return bool(row) and all(x is not None and np.isfinite(x) for x in row) and any(row)


@pytest.mark.parametrize("tile", [8_192, 70, 10])
def test_links_equal_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr("pricelake.llm.vector_dedup.TILE_ROWS", tile)
    rows = made_up_vectors()
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in
             near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()}
    links = {r[0]: set() for r in rows}
    good = [(k, np.array(v, np.float64), label) for k, v, label, _ in rows if usable(v) and label is not None]
    for k, a, x in good:
        for m, b, y in good:
            if k < m and x == y and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93:
                links[k].add(m)
                links[m].add(k)
    assert sum(map(len, links.values())) > 100
    for key in links:
        reached, edge = {key}, [key]
        while edge:
            edge = [m for k in edge for m in links[k] - reached]
            reached.update(edge)
        assert found[key] == (len(links[key]), min(reached), min(reached) == key)


def test_nearest_vectors(spark):
    rows = made_up_vectors()
    found = nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3), "vec_id % 5 = 0", nearest=7).collect()
    good = {k: np.array(v, np.float64) for k, v, _, _ in rows if usable(v)}
    hits = total = 0
    for query in [k for k in good if k % 5 == 0]:
        mine = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        exact = sorted((-float(good[query] @ v), k) for k, v in good.items() if k != query and len(v) == len(good[query]))[:7]
        assert [r[0] for r in mine] == list(range(1, len(exact) + 1))
        assert mine == sorted(mine, key=lambda r: (-r[2], r[1]))
        assert all(abs(score - good[query] @ good[k]) < 1e-9 for _, k, score in mine)
        hits, total = hits + len({k for _, k in exact} & {r[1] for r in mine}), total + len(exact)
    assert hits >= 0.95 * total


@pytest.mark.parametrize("wanted", [1, 300, 5_000, 10**6])
def test_candidates_share_the_longest_prefixes_that_give_enough(monkeypatch, wanted):
    searches, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda *a: searches.append(a) or search(*a))
    vectors = np.random.default_rng(6).normal(size=(200, 8))
    forest = Forest(vectors, np.linalg.norm(vectors, axis=1).max())
    found = list(forest.candidates(vectors[:9], wanted))
    assert len(searches) <= 2 * len(forest.order) * 7  # not one for each bit
    codes = forest._codes(np.c_[vectors[:9], np.zeros(9)])
    for q in range(9):
        for dropped in range(BITS + 1):
            hits = forest.sorted >> dropped == codes[:, q, None] >> dropped
            if hits.sum() >= wanted:
                break
        assert found[q].tolist() == sorted(set(forest.order[hits]))


def test_copies_rank_by_id(spark):
    copied = np.random.default_rng(4).normal(size=(6, 64))
    vectors = [(i, copied[i % 6].tolist(), None, None) for i in range(600)]
    found = nearest_vectors(spark.createDataFrame(vectors, SCHEMA.replace("float", "double")), "vec_id < 6", nearest=20).collect()
    for query in range(6):
        nearest = [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        assert nearest == [query + 6 * k for k in range(1, 21)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(empty).collect() == []
    assert nearest_vectors(empty, "vec_id % 5 = 0").collect() == []
