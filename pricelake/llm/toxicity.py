"""Toxicity scores: gradient-boosted trees over a few dense features of the text.

A lexicon of words and word beginnings that mark toxic text is learned from
labelled documents. The trees see how dense its terms are, how close they
stand to second-person words, and how the text uses capitals, punctuation and
disguised spelling. Isotonic regression turns their output into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.batches import longs, text_slices
from pricelake.llm.labels import Sample, held_out, training_sample
from pricelake.llm.shingles import ALPHANUMERIC, Tokens, mix
from pricelake.session import stage

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = ("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos "
                 "tú ti tuyo usted ustedes vosotros vuestro").split()
PREFIX_BYTES = 5
NEAR_WORDS = 5
FEATURES = ("strongest", "second", "lexicon_rate", "lexicon_weight", "prefix_rate", "prefix_strongest", "near_person",
            "person_rate", "capitals", "shouted", "punctuation", "exclamations", "disguised", "length")


def _terms(texts: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray]:
    tokens = Tokens(texts, ALPHANUMERIC)
    return tokens, tokens.hashes(), mix(tokens.hashes(PREFIX_BYTES), 9)


def learn_lexicon(documents: DataFrame, sample: Sample, limit: int) -> np.ndarray:
    """Terms found in at least two toxic documents and far more often there: hash, toxic, clean counts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows, place = sample.find(batch["doc_id"].to_numpy(zero_copy_only=False))
            if len(rows) == 0:
                continue
            tokens, words, starts = _terms(batch["text"].take(pa.array(rows)))
            owner = np.repeat(np.arange(len(rows)), tokens.counts)
            pairs = np.unique(np.stack([np.r_[words, starts], np.r_[owner, owner].astype(np.uint64)]), axis=1)
            terms, which = np.unique(pairs[0], return_inverse=True)
            toxic = np.bincount(which, weights=sample.labels[place][pairs[1].astype(np.int64)], minlength=len(terms))
            total = np.bincount(which, minlength=len(terms))
            yield pa.RecordBatch.from_arrays([longs(terms), longs(toxic.astype(np.int64)), longs(total)],
                                             ["term", "toxic", "total"])

    share = max(sample.labels.mean(), 1e-6) if len(sample.labels) else 0.5
    lift = F.col("toxic") / F.col("total") / share
    rows = (documents.mapInArrow(count, "term bigint, toxic bigint, total bigint")
            .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
            .where((F.col("toxic") >= 2) & (lift >= 2))
            .orderBy(F.desc(F.col("toxic") * F.log(lift)), "term").limit(limit).collect())
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
    order = np.argsort(table[:, 0].view(np.uint64))
    return table[order]


def text_features(texts: pa.Array, lexicon: np.ndarray, share: float, own: np.ndarray | None = None) -> np.ndarray:
    """The dense features of each text; ``own`` holds 1 or 0 for a text whose label the lexicon has counted, else -1.

    The label of a counted text is taken out of its own terms' counts, so a
    model fitted on such features sees texts as it will see new ones.
    """
    tokens, words, starts = _terms(texts)
    n = len(tokens.counts)
    owner = np.repeat(np.arange(n), tokens.counts)
    total = np.maximum(tokens.counts, 1)
    own = np.full(n, -1) if own is None else own
    keys = lexicon[:, 0].view(np.uint64)

    def strength(terms: np.ndarray) -> np.ndarray:
        if len(keys) == 0 or len(terms) == 0:
            return np.zeros(len(terms))
        place = np.minimum(np.searchsorted(keys, terms), len(keys) - 1)
        hit = np.flatnonzero(keys[place] == terms)
        mine = own[owner[hit]]
        toxic = lexicon[place[hit], 1] - (mine == 1)
        everyone = lexicon[place[hit], 2] - (mine >= 0)
        found = np.zeros(len(terms))
        found[hit] = np.log((toxic + 0.5 * share) / (everyone + 0.5) / share)
        return np.maximum(found, 0)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(owner, weights=values, minlength=n)

    def largest(values: np.ndarray) -> np.ndarray:
        out = np.zeros(n)
        np.maximum.at(out, owner[values > 0], values[values > 0])
        return out

    word, start = strength(words), strength(starts)
    both = np.maximum(word, start)
    top = largest(both)
    rest = np.where(both < top[owner], both, 0)
    person = np.isin(words, Tokens(pa.array(SECOND_PERSON), ALPHANUMERIC).hashes())
    seen = np.r_[0, np.cumsum(person)]
    at = np.arange(len(words))
    ends = np.cumsum(tokens.counts)
    begins = ends - tokens.counts
    close = seen[np.minimum(at + NEAR_WORDS + 1, ends[owner])] > seen[np.maximum(at - NEAR_WORDS, begins[owner])]

    data, first, last = tokens.data, tokens.first, tokens.last
    upper = (data >= 65) & (data <= 90)
    digit = (data >= 48) & (data <= 57)
    letter = upper | ((data >= 97) & (data <= 122))
    mark = (data > 32) & (data < 127) & ~letter & ~digit

    def inside(flags: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(flags)]
        return sums[last + 1] - sums[first]

    size = last - first + 1
    capital, digits = inside(upper), inside(digit)
    joined = np.zeros(len(words), dtype=bool)  # one mark between two words, as in id*ot
    if len(words) > 1:
        joined[:-1] = (first[1:] - last[:-1] == 2) & mark[np.minimum(last[:-1] + 1, len(data) - 1)] & (owner[1:] == owner[:-1])
    offsets = tokens.offsets

    def in_text(flags: np.ndarray) -> np.ndarray:
        sums = np.r_[0, np.cumsum(flags)]
        return sums[offsets[1:]] - sums[offsets[:-1]]

    length = np.maximum(offsets[1:] - offsets[:-1], 1)
    return np.stack([
        top, largest(rest), per_text(word > 1) / total, per_text(both) / total, per_text(start > 1) / total, largest(start),
        per_text((both > 1) & close) / total, per_text(person) / total, per_text(capital) / length,
        per_text((capital == size) & (size > 2)) / total, in_text(mark) / length, in_text(data == 33) / length,
        per_text(joined | ((digits > 0) & (digits < size))) / total, np.log1p(tokens.counts)], axis=1)


def score_toxicity(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
                   lexicon_terms: int = 20_000) -> DataFrame:
    """Score every document's whole text for toxicity.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic`` (0 or 1). The model is fitted on at most ``sample_rows`` labelled
    documents, and its lexicon holds the ``lexicon_terms`` terms that mark toxic
    ones of them best; one in five is held out and never used. A score depends on the
    text alone, not on the document's own label. Returns ``doc_id, held_out,
    score, predicted`` for every row; null and empty texts are scored too.
    Without labelled documents of both kinds every score is their share, or 0
    if there are none.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = training_sample(labels, "toxic", sample_rows)
    share = float(sample.labels.mean()) if len(sample.labels) else 0.0
    unfitted = texts.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.lit(share).alias("score"),
                            F.lit(int(share >= 0.5)).alias("predicted"))
    if share in (0.0, 1.0):
        return unfitted
    lexicon = learn_lexicon(texts, sample, lexicon_terms)

    def described_rows(ids: pa.Array, texts: pa.Array, own: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
        features = text_features(texts, lexicon, share, own)
        return pa.RecordBatch.from_arrays([ids, pa.array(own, pa.float64()), longs(part), *map(pa.array, features.T)],
                                          ["doc_id", "label", "part", *FEATURES])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row to score for every text, label -1, and a second row to learn from for each text of the sample."""
        for batch in text_slices(batches, "text"):
            unknown = np.full(batch.num_rows, -1)
            yield described_rows(batch["doc_id"], batch["text"], unknown, unknown)
            rows, place = sample.find(batch["doc_id"].to_numpy(zero_copy_only=False))
            if len(rows):
                known = batch.take(pa.array(rows))
                yield described_rows(known["doc_id"], known["text"], sample.labels[place], sample.folds[place] % 4)

    columns = ", ".join(f"{name} double" for name in FEATURES)
    described = stage(texts.mapInArrow(describe, f"doc_id bigint, label double, part bigint, {columns}"), "features")
    if described.where("part > 0").select("label").distinct().count() < 2:
        return unfitted
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(described)
    known, unlabelled = vectors.where("label >= 0"), vectors.where("label < 0")
    trees = GBTClassifier(labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2, seed=7).fit(known.where("part > 0"))

    def chance(rows: DataFrame) -> DataFrame:
        return trees.transform(rows).withColumn("chance", vector_to_array("probability")[1])

    calibration = chance(known.where("part = 0")).select("chance", "label")
    if calibration.select("label").distinct().count() == 2:
        steps = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score").fit(calibration)
        scored = steps.transform(chance(unlabelled).drop("prediction"))
    else:
        scored = chance(unlabelled).withColumn("score", F.col("chance"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents predicted to be toxic, with all rows of their doc_id; rows without an id stay."""
    toxic = score_toxicity(documents, labels).where("predicted = 1").select("doc_id").distinct()
    return documents.join(toxic, "doc_id", "left_anti").select(*documents.columns)
