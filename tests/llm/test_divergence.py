"""The source audit against a plain computation with Python's whole numbers."""

import random
import re
from collections import Counter, defaultdict

from spark_support import data_dir, spark

from pricelake.llm import divergence
from pricelake.llm.divergence import audit_sources

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def plain_audit(rows, least=3, top=200):
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = TERM.findall((text or "").translate(SMALL))
        uses[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    result = []
    for lang, held in holders.items():
        kept = [t for t, n in held.items() if n >= least]
        groups = {source: found for (l, source), found in uses.items() if l == lang}
        groups[None] = sum(groups.values(), Counter())

        def share(found):
            total = sum(found[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (found[t] + 1) // total for t in kept}

        shares = {source: share(found) for source, found in groups.items()}
        for source, p in shares.items():
            if source is None:
                continue
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other.encode(), other)
                     for other, q in shares.items() if other not in (None, source)]
            q = shares[None]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t.encode(), t) for t in kept if groups[source][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result += [(lang, source, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(result)


def check(documents, **settings):
    rows = [(r.text, r.lang, r.source) for r in documents.select("text", "lang", "source").collect()]
    found = [tuple(r) for r in audit_sources(documents, **settings).collect()]
    assert sorted(found) == plain_audit(rows, *settings.values())
    return found


def test_audit_of_documents(spark):
    documents = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    assert len(check(documents)) > 1000


def test_audit_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 7)
    monkeypatch.setattr(divergence, "HELD_TERMS", 20)
    rng = random.Random(3)
    terms = ["Über", "straße", "THE", "the", "cat9dog", "x_y", "é", "字", "İ", "a", "b-c", "\x80", "''"]
    rows = [(" ".join(rng.choices(terms, k=rng.randrange(30))), rng.choice(["en", "de", None]), rng.choice(["hot", "hot", "hot", "a", "B", "é", None]), "x")
            for _ in range(400)]
    rows += [("only here", "xx", "one", "x"), (None, "xx", "two", "x"), (None, None, None, "x"), ("long text " * 90_000, "en", "a", "x")]
    documents = spark.createDataFrame(rows, "text string, lang string, source string, term string").repartition(5)
    check(documents)
    check(documents, least_documents=1, top_terms=2)
    assert audit_sources(documents.limit(0)).collect() == []
