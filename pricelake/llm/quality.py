"""Quality scores: word vectors by random indexing, pooled per document, and a small neural network.

Every word bucket has a fixed random index vector. A word's vector is the sum
of the index vectors around it in the whole corpus, so words used alike get
like vectors without any training. A document is the mean of its words'
vectors; a two-layer network maps that to a probability of good quality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.llm.batches import text_slices
from pricelake.llm.labels import held_out, training_sample
from pricelake.llm.shingles import SPLIT, Tokens
from pricelake.session import stage

BUCKETS = 8192
DIMENSIONS = 32
CHUNK = 512
SHARES = 32
WINDOW = 2


def index_vectors() -> np.ndarray:
    """A sparse vector of -1, 0 and 1 for each word bucket."""
    random = np.random.default_rng(11)
    return random.choice(np.array([-1, 0, 0, 0, 1], np.float32), (BUCKETS, DIMENSIONS))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and runs of punctuation, letter case kept, and their number in each text.

    A word that follows itself in one text counts as a mark of repetition, with a bucket of its own.
    """
    tokens = Tokens(texts, SPLIT, lower=False)
    words = tokens.hashes()
    text = np.repeat(np.arange(len(tokens.counts)), tokens.counts)
    again = np.zeros(len(words), dtype=bool)
    again[1:] = (words[1:] == words[:-1]) & (text[1:] == text[:-1])
    return np.where(again, 0, 1 + words % np.uint64(BUCKETS - 1)).astype(np.int64), tokens.counts


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Vectors of all word buckets, of length 1, from every document.

    Each task adds up a table of fixed size; the tables meet in pieces that are
    summed as they stream by.
    """
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, total = index_vectors(), np.zeros((DIMENSIONS, BUCKETS))
        for batch in text_slices(batches, "text"):
            words, counts = _words(batch["text"])
            text = np.repeat(np.arange(len(counts)), counts)
            own = index[words]
            around = np.zeros_like(own)
            for k in range(1, WINDOW + 1):
                same = (text[k:] == text[:-k])[:, None]
                around[k:] += own[:-k] * same
                around[:-k] += own[k:] * same
            for d in range(DIMENSIONS):
                total[d] += np.bincount(words, weights=around[:, d], minlength=BUCKETS)
        if total.any():
            parts = [np.ascontiguousarray(total[:, c:c + CHUNK], "<f4").tobytes() for c in range(0, BUCKETS, CHUNK)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())],
                                             ["chunk", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for *key, data in zip(*(batch[name].to_pylist() for name in ("chunk", "share", "sums")), strict=True):
                sums[tuple(key)] = sums.get(tuple(key), 0) + np.frombuffer(data, "<f4").astype(np.float64)
        chunks, shares = zip(*sums, strict=True) if sums else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(chunks, pa.int32()), pa.array(shares, pa.int32()),
                                          pa.array([x.astype("<f4").tobytes() for x in sums.values()], pa.binary())],
                                         ["chunk", "share", "sums"])

    # each task's table is added up within one of SHARES shares of the tasks first, then over the shares
    kind = "chunk int, share int, sums binary"
    rows = (documents.mapInArrow(gather, "chunk int, sums binary").withColumn("share", F.spark_partition_id() % SHARES)
            .repartition("chunk", "share").mapInArrow(add, kind)
            .repartition(BUCKETS // CHUNK, "chunk").withColumn("share", F.lit(0)).mapInArrow(add, kind)
            .select("chunk", "sums").collect())  # one table of fixed size
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    for chunk, data in rows:
        vectors[chunk * CHUNK:(chunk + 1) * CHUNK] = np.frombuffer(data, "<f4").reshape(DIMENSIONS, -1).T
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class Network:
    """A hidden layer, an output and a temperature that calibrates its probability."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, calibration: np.ndarray,
                 hidden: int = 32, epochs: int = 60, seed: int = 5):
        random = np.random.default_rng(seed)
        self.centre, self.scale = inputs.mean(0), inputs.std(0) + 1e-6
        shapes = ((inputs.shape[1], hidden), (hidden,), (hidden, 1), (1,))
        self.weights = [random.normal(0, 1 / np.sqrt(s[0]), s) if len(s) == 2 else np.zeros(s) for s in shapes]
        self.temperature = 1.0
        x, y = inputs[~calibration], labels[~calibration].astype(float)
        first, second, step = [0.0] * 4, [0.0] * 4, 0
        for _ in range(epochs):
            order = random.permutation(len(x))
            for rows in np.array_split(order, max(1, len(x) // 128)):
                step += 1
                for i, slope in enumerate(self._slopes(x[rows], y[rows])):
                    first[i] = 0.9 * first[i] + 0.1 * slope
                    second[i] = 0.999 * second[i] + 0.001 * slope**2
                    rate = 0.005 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                    self.weights[i] = self.weights[i] - rate * first[i] / (np.sqrt(second[i]) + 1e-8)
        if calibration.any():
            z, y = self.logits(inputs[calibration]), labels[calibration]
            choices = np.geomspace(0.25, 8, 60)
            losses = [np.mean(np.logaddexp(0, z / t) - y * z / t) for t in choices]
            self.temperature = float(choices[int(np.argmin(losses))])

    def _slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        a, _, b, _ = self.weights
        x = (x - self.centre) / self.scale
        h = np.tanh(x @ a + self.weights[1])
        out = (1 / (1 + np.exp(-(h @ b + self.weights[3]))) - y[:, None]) / len(y)
        back = (out @ b.T) * (1 - h**2)
        return [x.T @ back + 1e-4 * a, back.sum(0), h.T @ out + 1e-4 * b, out.sum(0)]

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        """The output before the temperature and the logistic function."""
        a, bias, b, shift = self.weights
        return np.clip(np.tanh(((inputs - self.centre) / self.scale) @ a + bias) @ b + shift, -60, 60)[:, 0]

    def chances(self, inputs: np.ndarray) -> np.ndarray:
        """Calibrated probabilities."""
        return 1 / (1 + np.exp(-self.logits(inputs) / self.temperature))


def score_quality(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, keep_from: float = 0.3) -> DataFrame:
    """Score every document's whole text for quality.

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1). Word vectors come from all documents; the network is
    fitted on at most ``sample_rows`` labelled ones, and one labelled document
    in five is held out and never used. Returns ``doc_id, held_out, score,
    predicted`` for every row; null and empty texts are scored as the mean of
    no words. Without labels of both kinds every score is their share, or 1 if
    there are none.
    """
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = training_sample(labels, "quality", sample_rows)
    vectors = word_vectors(texts)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, counts = _words(batch["text"])
            sums = np.zeros((len(counts) + 1, DIMENSIONS))
            ends = np.cumsum(counts)
            filled = np.flatnonzero(counts)
            if len(filled):
                sums[filled] = np.add.reduceat(vectors[words], ends[filled] - counts[filled], axis=0)
            means = (sums[:-1] / np.maximum(counts, 1)[:, None]).astype("<f4")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([m.tobytes() for m in means], pa.binary())],
                                             ["doc_id", "pooled"])

    def matrix(column: pa.Array) -> np.ndarray:
        return np.frombuffer(b"".join(column.to_pylist()), "<f4").reshape(-1, DIMENSIONS).astype(np.float64)

    pooled = stage(texts.mapInArrow(pool, "doc_id bigint, pooled binary"), "pooled")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pa.array(sample.find(batch["doc_id"].to_numpy(zero_copy_only=False))[0]))

    known = pooled.mapInArrow(choose, pooled.schema).dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow()
    _, place = sample.find(known["doc_id"].to_numpy())
    chosen = sample.labels[place]
    if len(set(chosen.tolist())) < 2:
        constant = float(chosen.mean()) if len(chosen) else 1.0
        return pooled.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.lit(constant).alias("score"),
                             F.lit(int(constant >= keep_from)).alias("predicted"))
    network = Network(matrix(known["pooled"]), chosen, sample.folds[place] % 5 == 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = network.chances(matrix(batch["pooled"]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chances)], ["doc_id", "score"])

    return pooled.mapInArrow(score, "doc_id bigint, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= keep_from).cast("int").alias("predicted"))
