"""Packing: exact round trip and tight fill. Mixing: shares of every stretch."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from spark_support import data_dir, spark

from pricelake.llm.mixing import in_mixed_order, mix_sources, schedule, slot_shares
from pricelake.llm.packing import WordEncoder, best_fit, improve, pack_documents, plan

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_words_encode_as_whole_texts(spark):
    texts = [r.text for r in spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").limit(300).collect()]
    texts += ["", " ", "it's WE'LL don't,", "x <|endoftext|> y<|ENDOFTEXT|>", "é ́ ≮=", "A\tB\r\n\x1c C", "ΟΔΟΣ x². a|b |"]
    encoder = WordEncoder(TOKENIZER)
    whole = encoder.model.encode_batch(texts, add_special_tokens=False)
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [x.ids for x in whole]


def test_packing_is_a_gapless_round_trip(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(rng.choice(["the", "cat", "sat", "unbelievable,"]) for _ in range(rng.choice([1, 20, 200, 900]))), "x") for k in range(400)]
    rows += [(1000, None, "y"), (1001, "", "y"), (1002, "word " * 7000, "y"), (None, "no id", "y"), (5, "again", "y")]
    placed = pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string, length string"), TOKENIZER).collect()
    model = WordEncoder(TOKENIZER).model
    sums = Counter()
    for key, text, _ in rows:
        ids = [*model.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, at in enumerate(range(0, len(ids), 2048)):
            part = ids[at:at + 2048]
            sums[(key, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in placed) == sums
    sequences = defaultdict(list)
    for r in placed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 2048
    halves = sum(r.length > 1024 for r in placed)  # no two of these fit together
    assert len(sequences) <= max(halves, -(-sum(r.length for r in placed) // 2048)) + 1
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), TOKENIZER).collect() == []


def test_local_search_empties_bins():
    assert improve(Counter([(6, 3), (5, 5), (4, 4), (3,)]), 11).total() == 3
    assert sorted(map(sorted, improve(Counter([(7, 2), (6, 2), (3,)]), 10).elements())) == [[2, 2, 6], [3, 7]]
    counts = {1100: 3, 700: 5, 500: 4, 450: 2, 300: 3}
    packed = plan(counts, 2048)
    held = Counter()
    for lengths, times in packed.items():
        assert sum(lengths) <= 2048
        for length in lengths:
            held[length] += times
    assert held == counts and sum(packed.values()) <= sum(best_fit(counts, 2048).values())


def test_local_search_covers_any_number_of_sequences():
    for n in (1, 3, 50, 5_000, 1_000_000):  # 819 + 614 + 614 ids fill a sequence
        packed = plan({819: 2 * n, 614: 4 * n}, 2048)
        assert packed.total() == 2 * n
        assert sum(held.count(819) * times for held, times in packed.items()) == 2 * n
        assert sum(held.count(614) * times for held, times in packed.items()) == 4 * n


def test_sequences_follow_the_mixed_order(spark):
    rng = random.Random(8)
    rows = [(k, "cat " * rng.randrange(20, 1000), "large" if k % 4 else "small") for k in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string").repartition(4)
    plain = pack_documents(documents, TOKENIZER).select("sequence_id").distinct().count()
    for weights in ({"large": 1, "small": 1}, {"large": 20, "small": 1}):
        mixed = in_mixed_order(documents, slot="at", weights=weights, block_chars=5000).cache()
        slot = {r.doc_id: r["at"] for r in mixed.select("doc_id", "at").collect()}
        placed = sorted(pack_documents(mixed, TOKENIZER, slot="at").collect(), key=lambda r: r.sequence_id)
        assert len({r.sequence_id for r in placed}) <= 1.01 * plain
        order = np.argsort(np.argsort([slot[r.doc_id] for r in placed], kind="stable")) / len(placed)
        apart = np.abs(order - np.arange(len(placed)) / len(placed))
        assert apart.mean() < 0.1


def test_every_prefix_is_within_one_block_of_its_share():
    for weights in ({"a": 5, "b": 3, "c": 1.7, None: 0.3}, {"a": 1}, {str(i): i + 1 for i in range(30)}):
        slots = slot_shares(weights, 1000)
        served, period = Counter(), sum(slots.values())
        for source, block, slot in schedule(slots):
            assert block == served[source]
            served[source] += 1
            assert all(abs(served[s] - slots[s] * (slot + 1) / period) < 1 for s in slots)
        assert served == slots


def test_mixing_uses_every_document_once(spark):
    rows = [(k, "x" * (k % 700), "hot" if k % 3 else None if k % 2 else f"s{k % 5}", 1) for k in range(3000)] + [(7000, None, "hot", 2)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string, slot int").repartition(5)
    mixed = mix_sources(documents, block_chars=5000).collect()
    assert sorted(r.doc_id for r in mixed) == sorted(r[0] for r in rows)
    by_slot = defaultdict(set)
    for r in mixed:
        by_slot[r.slot].add(r.source)
    assert max(map(len, by_slot.values())) == 1
    ordered = in_mixed_order(documents, block_chars=5000)
    assert ordered.columns == documents.columns and ordered.count() == len(rows)
    empty = spark.createDataFrame([], "doc_id bigint, text string, source string")
    assert mix_sources(empty).collect() == [] and in_mixed_order(empty).collect() == []
