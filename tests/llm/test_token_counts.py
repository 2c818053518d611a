"""Token counts equal the tokenizer's own on whole texts."""

import os
import random

from spark_support import data_dir, spark
from tokenizers import Tokenizer

from pricelake.llm import token_counts
from pricelake.llm.token_counts import TokenCounter, count_tokens

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def own_counts(texts):
    model = Tokenizer.from_file(TOKENIZER)
    return [len(e.ids) for e in model.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_equal_the_tokenizers(spark):
    documents = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    texts = {r.doc_id: r.text for r in documents.collect()}
    rows = {r.doc_id: r for r in count_tokens(documents).collect()}
    assert rows.keys() == texts.keys()
    for (key, text), tokens in zip(texts.items(), own_counts(texts.values()), strict=True):
        assert (rows[key].n_bytes, rows[key].n_tokens, rows[key].over_limit) == (len((text or "").encode()), tokens, tokens > 1024)


def test_counts_of_odd_texts():
    rng = random.Random(6)
    signs = ["'s", "'LL", "'", " ", "  ", "\n", "\t ", "\x1c", "\x85", "　", "a", "É", "ß", "字", "½", "٣", "😀", "́",
             "࢏", "\U000187f8", "...", "<|endoftext|>", "<|endof", "x" * 40, "\x00", "-1"]  # two are too new for some Unicode tables
    texts = ["", " ", *signs, *("".join(rng.choices(signs, k=rng.randrange(2, 12))) for _ in range(3000))]
    counter = TokenCounter(TOKENIZER)
    assert [counter.count(t) for t in texts] == own_counts(texts)


def test_long_texts_are_cut_between_pretokens(monkeypatch):
    monkeypatch.setattr(token_counts, "STRETCH_CHARS", 7)
    rng = random.Random(2)
    texts = ["".join(rng.choices(["ab", " ", "  ", "\n", "don't", "9", ","], k=60)) for _ in range(500)] + ["x" * 5000, " " * 300]
    counter = TokenCounter(TOKENIZER)
    assert [counter.count(t) for t in texts] == own_counts(texts)


def test_empty_tables_nulls_repeats_and_clashing_columns(spark):
    rows = [(1, "some text", 5), (1, "some text", 5), (2, None, None), (None, "", 1), (3, "word " * 2000, 0)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens int")
    counted = count_tokens(documents)
    assert counted.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    expected = [(1, 9, 2, False), (1, 9, 2, False), (2, 0, 0, False), (3, 10_000, own_counts(["word " * 2000])[0], True), (None, 0, 0, False)]
    assert sorted(map(tuple, counted.collect()), key=str) == sorted(expected, key=str)
    assert count_tokens(documents.limit(0)).collect() == []
