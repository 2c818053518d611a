"""Order a corpus so that every stretch of it mixes the sources by target weights.

Each source is a queue of blocks of equal volume. Block k of a source with
weight w is released at slot k / w and due by slot (k + 1) / w; serving the
earliest deadline first keeps every source within one block of its share at
all times. Weights are whole numbers of slots in a period, so one period is
scheduled, and Spark repeats it over all blocks.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.dealing import running_total


def slot_shares(weights: Mapping[str | None, float], period: int) -> dict[str | None, int]:
    """Slots of a period for each source: nearest to its weight, at least one."""
    total = sum(weights.values())
    exact = {s: w / total * period for s, w in weights.items()}
    slots = {s: max(1, math.floor(x)) for s, x in exact.items()}
    by_rest = sorted(exact, key=lambda s: (slots[s] - exact[s], str(s)))
    for s in by_rest[: max(0, period - sum(slots.values()))]:
        slots[s] += 1
    return slots


def schedule(slots: Mapping[str | None, int]) -> list[tuple[str | None, int, int]]:
    """Earliest deadline first over one period: (source, its block, slot)."""
    period = sum(slots.values())
    waiting = [(0, i, s, 0) for i, s in enumerate(sorted(slots, key=str))]  # by release time
    ready: list[tuple] = []
    served = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, i, s, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * period // slots[s]), i, s, k))
        _, i, s, k = heapq.heappop(ready)
        served.append((s, k, slot))
        if k + 1 < slots[s]:
            heapq.heappush(waiting, ((k + 1) * period // slots[s], i, s, k + 1))
    return served


def mix_sources(documents: DataFrame, weights: Mapping[str | None, float] | None = None,
                block_chars: int = 100_000, period: int = 1000) -> DataFrame:
    """Give every document its slot in the mixed order.

    ``documents`` has ``doc_id``, ``text`` and ``source``. ``weights`` maps
    sources to positive weights; by default a source weighs the square root of
    its characters. Sources without a weight get the smallest given one, and a
    null source is a source of its own. A document belongs to the block in
    which it begins. All documents are used once: when a source ends, the
    others go on in their proportions.

    Returns ``doc_id, source, slot, start, chars``: read by slot, then start.
    The sources' names and totals, one row each, pass through the driver.
    """
    rows = documents.select("doc_id", F.col("source").cast("string").alias("source"),
                            F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint").alias("chars"),
                            F.xxhash64("text").alias("version"))
    rows = running_total(rows, "source", ["doc_id", "version"], F.col("chars"), "start")
    sizes = {r["source"]: r["chars"] for r in rows.groupBy("source").agg(F.sum("chars").alias("chars")).collect()}
    if not sizes:
        return rows.select("doc_id", "source", F.lit(0).cast("bigint").alias("slot"), "start", "chars")
    if weights is None:
        weights = {s: math.sqrt(n + 1) for s, n in sizes.items()}
    least = min(weights.values())
    slots = slot_shares({s: weights.get(s, least) for s in sizes}, max(period, 4 * len(sizes)))
    length = sum(slots.values())
    table = rows.sparkSession.createDataFrame(
        [(s, k, slot, slots[s]) for s, k, slot in schedule(slots)], "of string, turn bigint, at bigint, turns bigint")
    turns = rows.sparkSession.createDataFrame(list(slots.items()), "name string, share bigint")
    block = F.floor(F.col("start") / block_chars)
    return (rows.join(turns, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("block", block)
            .join(table, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") % F.col("share") == F.col("turn")))
            .select("doc_id", "source", (F.floor(F.col("block") / F.col("share")) * length + F.col("at")).alias("slot"),
                    "start", "chars"))


def in_mixed_order(documents: DataFrame, slot: str | None = None, **options) -> DataFrame:
    """The documents themselves, written out in the order of :func:`mix_sources`; ``slot`` names a column to add, or to replace, for it."""
    order = (mix_sources(documents, **options).groupBy(F.col("doc_id").alias("_doc"))
             .agg(F.min(F.struct("slot", "start")).alias("_order")))
    added = [F.col("_order.slot").alias(slot)] if slot else []
    return (documents.join(order, F.col("doc_id").eqNullSafe(F.col("_doc")))
            .repartitionByRange("_order").sortWithinPartitions("_order").select(*[F.col(c) for c in documents.columns if c != slot], *added))
