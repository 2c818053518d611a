"""How far the sources of each language differ in their use of words.

Terms are counted once over all documents. Every pair of a language's sources
is then a task of its own that merges the two sources' sorted term counts and
prices the difference in both directions. Large vocabularies are cut into
blocks, so a task holds a bounded part of them.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelake.llm.batches import text_slices
from pricelake.session import stage

#: A share of 1 in the whole numbers that all shares are stated in.
UNIT = 1_000_000_000
#: Bytes of terms in lower case: ASCII letters and everything beyond ASCII; other bytes become spaces.
TERM_BYTES = bytes(b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
HELD_TERMS = 500_000
BLOCK_TERMS = 500_000


def count_terms(documents: DataFrame) -> DataFrame:
    """Occurrences of each term in each group, and the number of the group's documents that hold it.

    Tasks add up their own documents first, so a large group sends few rows. A
    row with a null term stands for each group, with or without terms.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple, Counter[bytes]] = defaultdict(Counter)
        holders: dict[tuple, Counter[bytes]] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in uses.items():
                texts = [None, *(term.decode() for term in terms)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(texts), pa.string()), pa.array([source] * len(texts), pa.string()), pa.array(texts, pa.string()),
                     pa.array([0, *terms.values()], pa.int64()), pa.array([0, *map(holders[lang, source].__getitem__, terms)], pa.int64())],
                    ["lang", "source", "term", "uses", "documents"])
            uses.clear()
            holders.clear()

        for batch in text_slices(batches, "text"):
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                terms = text.encode().translate(TERM_BYTES).split()
                uses[lang, source].update(terms)
                holders[lang, source].update(set(terms))
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield from counted()
        yield from counted()

    texts = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    return (texts.mapInArrow(gather, "lang string, source string, term string, uses bigint, documents bigint")
            .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")))


def share_of(uses: Column | str, total: Column | str) -> Column:
    """1 + floor(UNIT * (uses + 1) / total), in whole numbers of any size."""
    return F.expr(f"1 + cast({UNIT} as decimal(18, 0)) * ({uses} + 1) div {total}")


def shares(uses: np.ndarray, total: int) -> np.ndarray:
    """The same for an array; long division by thousands keeps within 64 bits for totals below 9e15."""
    rest, quotient = uses + 1, np.zeros(len(uses), np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digits
    return quotient + 1


def excess(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """floor((p - q)**2 / q) of each term, where p and q are shares."""
    return (p - q) ** 2 // q


def price_pair(left: pa.Table, right: pa.Table) -> tuple[int, int]:
    """The excess of the left source over the right one in a block of terms, and the other way round."""
    sides = []
    for side in (left, right):
        ids, uses = (side[name].combine_chunks().flatten().to_numpy(zero_copy_only=False) for name in ("ids", "uses"))
        sides.append((ids, shares(np.r_[uses, 0], side["total"][0].as_py()), side["block_terms"][0].as_py()))  # last, an absent term's
    (a, p, size), (b, q, _) = sides
    there = np.searchsorted(b, a)  # each of a's terms leaps to its place among b's
    both = np.zeros(len(a), dtype=bool)
    inside = there < len(b)
    both[inside] = b[there[inside]] == a[inside]
    only_b = np.ones(len(b), dtype=bool)
    only_b[there[both]] = False
    absent = size - len(a) - np.count_nonzero(only_b)
    mine = np.concatenate([p[:-1], np.full(np.count_nonzero(only_b), p[-1])])
    theirs = np.concatenate([np.where(both, q[np.where(both, there, -1)], q[-1]), q[:-1][only_b]])
    neither = [int(excess(*ends)[0]) * int(absent) for ends in ((p[-1:], q[-1:]), (q[-1:], p[-1:]))]
    return int(excess(mine, theirs).sum()) + neither[0], int(excess(theirs, mine).sum()) + neither[1]


def source_pairs(groups: DataFrame, found: DataFrame, sizes: DataFrame) -> DataFrame:
    """The excess of every source over each other one of its language.

    ``groups`` has ``lang, source, total``, ``found`` the groups' kept terms as
    ``lang, source, block, id, uses``, and ``sizes`` each language's blocks as
    ``lang, block, block_terms``.
    """
    arrays = found.groupBy("lang", "source", "block").agg(F.sort_array(F.collect_list(F.struct("id", "uses"))).alias("terms"))
    none = F.array().cast("array<bigint>")
    blocks = stage(groups.join(sizes, "lang").join(arrays, ["lang", "source", "block"], "left").select(
        "lang", "source", "block", "block_terms", "total", F.coalesce("terms.id", none).alias("ids"),
        F.coalesce("terms.uses", none).alias("uses")), "term-blocks")
    pairs = groups.select("lang", F.col("source").alias("a")).join(groups.select("lang", F.col("source").alias("b")), "lang").where("a < b")
    key = ["lang", "a", "b", "block"]

    def price(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.select(["lang", "a", "b"]).slice(0, 1)
        ahead, behind = price_pair(left, right)
        return row.append_column("ahead", pa.array([ahead], pa.int64())).append_column("behind", pa.array([behind], pa.int64()))

    left, right = (
        pairs.join(blocks.withColumnRenamed("source", side), ["lang", side])
        .select(*(F.col(name).alias(name) for name in (*key, "block_terms", "total", "ids", "uses"))) for side in ("a", "b"))
    priced = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(price, "lang string, a string, b string, ahead bigint, behind bigint")
    both = F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item"), F.col("ahead").alias("value")),
                             F.struct(F.col("b").alias("source"), F.col("a").alias("item"), F.col("behind").alias("value"))))
    priced = priced.select("lang", both.alias("side")).select("lang", "side.*").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return (pairs.select("lang", F.col("a").alias("source"), F.col("b").alias("item")).union(pairs.select("lang", "b", "a"))
            .join(priced, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0))))


def audit_sources(documents: DataFrame, least_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Report how each source's wording differs from its language and from the language's other sources.

    ``documents`` has ``text``, ``lang`` and ``source``; other columns are
    ignored and nulls are empty. Terms are runs of letters, with ASCII ones in
    lower case, that occur in at least ``least_documents`` rows of a language.
    A term's share of a source is its number of uses plus one over that of all
    terms, in billionths.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` compares
    the source with each other one (``item``): the sum of (p - q)**2 / q over
    all terms, for its own shares p and the other's q. Part ``term`` lists the
    ``top_terms`` terms that the source uses most beyond their share of the
    language. Ranks go by value, then by item; all figures are exact.
    """
    counts = stage(count_terms(documents), "term-counts")
    kept = (counts.where("term is not null").groupBy("lang", "term")
            .agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents")).where(F.col("documents") >= least_documents)
            .select("lang", "term", "lang_uses", F.monotonically_increasing_id().alias("id")))
    kept = stage(kept, "kept-terms")
    blocks = 1 + kept.count() // BLOCK_TERMS
    kept = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    sizes = kept.groupBy("lang", "block").agg(F.count("*").alias("block_terms"), F.sum("lang_uses").alias("block_uses"))
    langs = sizes.groupBy("lang").agg(F.sum("block_terms").alias("terms"), (F.sum("block_uses") + F.sum("block_terms")).alias("lang_total"))
    found = stage(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "block", "id", "uses", "lang_uses"), "found-terms")
    own = found.groupBy("lang", "source").agg(F.sum("uses").alias("own"))
    groups = stage(counts.select("lang", "source").distinct().join(own, ["lang", "source"], "left").join(langs, "lang", "left")
                   .select("lang", "source", (F.coalesce("own", F.lit(0)) + F.col("terms")).alias("total"), "lang_total"), "groups")
    pairs = source_pairs(groups.select("lang", "source", "total"), found, sizes.select("lang", "block", "block_terms"))
    terms = (found.join(groups, ["lang", "source"])
             .withColumn("p", share_of("uses", "total")).withColumn("q", share_of("lang_uses", "lang_total")).where("p > q")
             .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    parts = [part.withColumn("rank", F.row_number().over(order)).select("lang", "source", F.lit(name).alias("part"), "item", "value", "rank")
             for name, part in (("pair", pairs), ("term", terms))]
    return parts[0].union(parts[1].where(F.col("rank") <= top_terms))
