"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Shingles are ordered by their hash, and that global order is cut into
fragments. Two sets that are similar enough differ in fewer shingles than
there are fragments, so whole fragments of theirs agree: documents meet through
equal fragments. Those that meet are then compared exactly, counting the
overlap of each vertical slice of the order separately and summing per pair.

Only links that matter for the groups leave a task, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.batches import longs, neighbours, text_slices
from pricelake.llm.components import connected_components
from pricelake.llm.shingles import mix, shingle_sets
from pricelake.session import stage

CLASS_RATIO = 1.5
BLOCK_DOCUMENTS = 512
BLOCK_SHINGLES = 1 << 18
SLICE_SHINGLES = 2048


def fragment_signatures(shingles: np.ndarray, counts: np.ndarray, num: int, den: int):
    """A digest of every fragment of every set: signature, set, size class used, needed matches.

    Sets of n shingles that reach the similarity num/den differ in at most
    n * (den - num) / num shingles, n being the smaller size. The number of
    fragments exceeds that for all sizes of a class. A set also uses the
    fragments of the next class if larger partners can be there. With many
    fragments, differences that fall at random leave more than a third of them
    untouched; ``needed`` is seven deviations below that, 1 for small sets.
    """
    out = []
    size_class = np.floor(np.log(np.maximum(counts, 1)) / np.log(CLASS_RATIO) + 1e-9).astype(np.int64)
    can_differ = counts * (den - num) // num > 0
    for ahead in (0, 1):
        level = size_class + ahead
        largest = np.ceil(CLASS_RATIO ** (level + 1)).astype(np.int64)
        fragments = largest * (den - num) // num + 1
        use = can_differ & ((ahead == 0) | (counts * den >= num * np.floor(CLASS_RATIO**level)))
        owner = np.repeat(np.arange(len(counts)), counts)
        chosen = use[owner]
        owner, values = owner[chosen], shingles[chosen]
        if len(owner) == 0:
            continue
        part = ((values >> np.uint64(32)) * fragments[owner].astype(np.uint64)) >> np.uint64(32)
        begins = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])])
        owner, part = owner[begins], part[begins]
        digest = np.add.reduceat(mix(values, 1), begins)
        place = part + (level[owner].astype(np.uint64) << np.uint64(40))
        many = fragments[owner]
        needed = np.maximum(1, np.floor(many * np.exp(-1) - 7 * 0.312 * np.sqrt(many))).astype(np.int64)
        out.append((mix(digest ^ mix(place), 2), owner, np.full(len(owner), ahead), needed))
    if not out:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def overlaps(sets: list[np.ndarray], rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of sets[rows] with sets[cols], summed over slices of the order."""
    total = np.zeros((len(rows), len(cols)), np.float32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for start in range(0, int(shared.sum()), SLICE_SHINGLES):
        a, b = np.searchsorted(column, [start, start + SLICE_SHINGLES])
        has = np.zeros((len(sets), SLICE_SHINGLES), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        total += has[rows] @ has[cols].T
    return total


def linked_sets(table: pa.Table, num: int, den: int) -> pa.Table:
    """Links that join the similar sets of a block, or of two blocks, into their groups."""
    ids, side = table["doc_id"].to_numpy(), table["side"].to_numpy()
    sets = [np.frombuffer(x, np.uint64) for x in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    rows, cols = np.flatnonzero(side <= 1), np.flatnonzero(side != 1)
    both = overlaps(sets, rows, cols)
    linked = den * both >= num * (sizes[rows][:, None] + sizes[cols][None, :] - both)
    label = np.arange(len(ids))
    a, b = np.nonzero(linked)
    a, b = rows[a], cols[b]
    while True:  # the smallest position reachable
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        np.minimum.at(lower, b, label[a])
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    other = label != np.arange(len(ids))
    return pa.table({"a": longs(ids[label[other]]), "b": longs(ids[other])})


def _tiles(sets: DataFrame, groups: DataFrame, num: int, den: int) -> DataFrame:
    """Deal candidate groups out to tasks of bounded size.

    Small groups share a tile. A large one is cut into blocks of sets of like
    size, and every two blocks whose sizes can reach the similarity make a tile.
    """
    ratio = float(np.log(den / num))
    sized = stage(sets.select("doc_id", "n").join(groups, F.col("doc_id") == F.col("node"))
                  .select("doc_id", "n", "component", F.floor(F.log("n") / ratio).cast("int").alias("level")), "sized")
    total = sized.groupBy("component").agg(F.count("*").alias("docs"), F.sum("n").alias("shingles"))
    small = (F.col("docs") <= BLOCK_DOCUMENTS) & (F.col("shingles") <= BLOCK_SHINGLES)
    docs, shingles = total.where(small).agg(F.sum("docs"), F.sum("shingles")).first()
    bundles = 1 + int(max(2 * (docs or 0) / BLOCK_DOCUMENTS, 2 * (shingles or 0) / BLOCK_SHINGLES))
    together = (sized.join(total.where(small), "component")
                .select("doc_id", F.lit(0).alias("side"), F.lit(None).cast("bigint").alias("component"),
                        F.pmod(F.xxhash64("component"), F.lit(bundles)).alias("i"), F.lit(0).alias("li"),
                        F.lit(0).cast("bigint").alias("j"), F.lit(0).alias("lj")))
    large = sized.join(total.where(~small).select("component"), "component")
    levels = large.groupBy("component", "level").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_DOCUMENTS, F.sum("n") / BLOCK_SHINGLES)).alias("blocks"))
    dealt = large.join(levels, ["component", "level"]).select(
        "doc_id", "component", F.col("level").alias("l"),
        F.pmod(F.xxhash64("doc_id"), F.col("blocks")).alias("k"))
    blocks = levels.select("component", F.col("level").alias("l"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("k"))
    one = blocks.select("component", F.col("l").alias("li"), F.col("k").alias("i"))
    two = blocks.select("component", F.col("l").alias("lj"), F.col("k").alias("j"))
    pairs = one.join(two, "component").where(
        "lj = li + 1 or lj = li and j >= i")
    tile = ["component", "li", "i", "lj", "j"]
    first = dealt.join(pairs.select(*tile, F.col("li").alias("l"), F.col("i").alias("k")), ["component", "l", "k"])
    second = dealt.join(pairs.where("li <> lj or i <> j").select(*tile, F.col("lj").alias("l"), F.col("j").alias("k")),
                        ["component", "l", "k"])
    columns = ["doc_id", "side", "component", "i", "li", "j", "lj"]
    apart = (first.withColumn("side", F.when(F.expr("li = lj and i = j"), 0).otherwise(1)).select(*columns)
             .union(second.withColumn("side", F.lit(2)).select(*columns)))
    return together.select(*columns).union(apart)


def shingle_groups(documents: DataFrame, words: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least num/den.

    ``documents`` has ``doc_id`` (bigint) and ``text``; other columns are
    ignored. Words are runs of anything but white space, A to Z in lower case.
    A text of fewer than ``words`` words is one shingle; a null or empty text
    has none and links with nothing.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    doc_id reachable by links, itself included. Rows that share a doc_id count
    as one document that has the links of all of them and the largest of their
    sets' sizes; rows without an id give one row with a null component.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            shingles, counts = shingle_sets(batch["text"], words)
            begins = np.r_[0, np.cumsum(counts)]
            keys = []
            for seed in (3, 4):
                sums = np.r_[np.uint64(0), np.cumsum(mix(shingles, seed))]
                keys.append(longs(sums[begins[1:]] - sums[begins[:-1]]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], longs(counts), *keys], ["doc_id", "n", "key", "key2"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            signature, owner, ahead, needed = fragment_signatures(*shingle_sets(batch["text"], words), num, den)
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)[owner]
            order = np.argsort(signature, kind="stable")
            signature = signature[order]
            again = np.r_[False, signature[1:] == signature[:-1]]
            known = again | np.r_[again[1:], False]
            # a repeated fragment travels once a batch; its other owners need no further match
            signature = np.where(again, mix(signature + order.astype(np.uint64), 5), signature)
            tag = (needed * 4 + ahead * 2)[order] + known
            yield pa.RecordBatch.from_arrays([longs(signature), longs(ids[order]), pa.array(tag.astype(np.int32))],
                                             ["signature", "doc_id", "tag"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the row carried over between batches may count twice, which only widens the choice
        for table, again in neighbours(batches, "signature"):
            met = again | np.r_[again[1:], False] | (table["tag"].to_numpy() % 2 == 1)
            rows = np.stack([table["doc_id"].to_numpy()[met], table["tag"].to_numpy()[met] // 2])
            pairs, matches = np.unique(rows, axis=1, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1]), longs(matches)],
                                             ["doc_id", "size", "matches"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            shingles, counts = shingle_sets(batch["text"], words)
            cuts = np.cumsum(counts)[:-1]
            data = [x.tobytes() for x in np.split(shingles, cuts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], longs(counts), pa.array(data, pa.binary())],
                                             ["doc_id", "n", "shingles"])

    def sign_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "shingles"):
            data = np.frombuffer(b"".join(batch["shingles"].to_pylist()), np.uint64)
            signature, owner, _, _ = fragment_signatures(data, batch["n"].to_numpy(), num, den)
            yield pa.RecordBatch.from_arrays([longs(signature), longs(batch["doc_id"].to_numpy()[owner])],
                                             ["signature", "doc_id"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, again in neighbours(batches, "signature"):
            ids, met = table["doc_id"].to_numpy(), np.flatnonzero(again)
            pairs = np.unique(np.stack([ids[met - 1], ids[met]]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    described = stage(texts.mapInArrow(describe, "doc_id bigint, n bigint, key bigint, key2 bigint"), "shingle-sets")
    copies = described.where("n > 0 and doc_id is not null")
    firsts = stage(copies.groupBy("key", "key2", "n").agg(F.min("doc_id").alias("first")), "distinct-sets")

    named = texts.where("doc_id is not null")
    met = (named.mapInArrow(sign, "signature bigint, doc_id bigint, tag int")
           .repartition("signature").sortWithinPartitions("signature")
           .mapInArrow(meet, "doc_id bigint, size bigint, matches bigint"))
    candidates = (met.groupBy("doc_id", "size").agg(F.sum("matches").alias("matches"))
                  .where("matches >= floor(size / 2)").select("doc_id").distinct()
                  .join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id"))
    sets = stage(named.join(candidates, "doc_id", "left_semi")
                 .mapInArrow(pack, "doc_id bigint, n bigint, shingles binary"), "candidate-sets")

    near = (sets.mapInArrow(sign_sets, "signature bigint, doc_id bigint")
            .repartition("signature").sortWithinPartitions("signature").mapInArrow(chain, "a bigint, b bigint"))
    tile = ["component", "i", "li", "j", "lj"]
    similar = (_tiles(sets, connected_components(near), num, den).join(sets, "doc_id").groupBy(*tile)
               .applyInArrow(lambda table: linked_sets(table, num, den), "a bigint, b bigint"))
    equal = copies.join(firsts, ["key", "key2", "n"]).select(F.col("first").alias("a"), F.col("doc_id").alias("b"))
    groups = connected_components(similar.union(equal))
    return (described.groupBy("doc_id").agg(F.max("n").alias("n_shingles"))
            .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_per_group(documents: DataFrame, words: int = 5, num: int = 4, den: int = 5) -> DataFrame:
    """Drop near duplicates: of each group only the document with the smallest doc_id stays."""
    dropped = shingle_groups(documents, words, num, den).where("doc_id <> component_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
