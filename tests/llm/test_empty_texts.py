"""Text operators on tables of empty texts, and features that don't look into other texts."""

import os

import numpy as np
import pyarrow as pa

from spark_support import spark

from pricelake.llm import shingles
from pricelake.llm.licenses import find_licenses
from pricelake.llm.line_dedup import remove_repeated_lines
from pricelake.llm.ngram_join import shingle_groups
from pricelake.llm.packing import WordEncoder, pack_documents
from pricelake.llm.quality import _words, score_quality
from pricelake.llm.toxicity import score_toxicity, text_features

TEXTS = ["you fool fool", "fool of you", None, "", "one more! fool you", "fool fool", "fool"]


def test_first_batch_of_a_worker_without_characters(monkeypatch):
    monkeypatch.setattr(shingles, "_POWERS", {})
    sets, counts = shingles.shingle_sets(pa.array([None, "", ""]), 3)
    assert len(sets) == 0 and counts.tolist() == [0, 0, 0]


def test_tables_of_empty_texts(spark):
    documents = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "", None)], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([(k, k % 2, k % 2) for k in range(9)], "doc_id bigint, toxic int, quality int")
    assert {r.doc_id: r.component_id for r in shingle_groups(documents, words=3, num=90, den=100).collect()} == {1: 1, 2: 2, 3: 3}
    assert {(r.doc_id, r.length) for r in pack_documents(documents).collect()} == {(1, 1), (2, 1), (3, 1)}
    assert find_licenses(documents).collect() == []
    assert remove_repeated_lines(documents).count() == 3
    for score in (score_toxicity, score_quality):
        assert score(documents, labels).where("score between 0 and 1").count() == 3


def test_features_depend_on_their_own_text_alone():
    term = shingles.Tokens(pa.array(["fool"]), shingles.ALPHANUMERIC).hashes().view(np.int64)
    lexicon = np.array([[term[0], 9, 10]])
    whole = text_features(pa.array(TEXTS), lexicon, 0.1)
    alone = np.concatenate([text_features(pa.array([t], pa.string()), lexicon, 0.1) for t in TEXTS])
    assert np.array_equal(whole, alone)
    words, counts = _words(pa.array(TEXTS))
    parts = [_words(pa.array([t], pa.string())) for t in TEXTS]
    assert words.tolist() == [w for found, _ in parts for w in found] and counts.tolist() == [n[0] for _, n in parts]


def test_punctuation_after_letters_that_lower_case_adds_marks_to():
    encoder = WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["İ!", "Aİ.", "TAKSİ, geldi", "É, ß! ŒUVRE."]
    assert [x.tolist() for x in encoder.encode(pa.array(texts))] == [e.ids for e in encoder.model.encode_batch(texts, add_special_tokens=False)]
