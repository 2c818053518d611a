"""Exact token counts of whole texts with a byte-level BPE tokenizer.

A text is split into pre-tokens, and its count is the sum of their lengths in
tokens. Lengths are looked up in two tiers: a table of frequent pre-tokens that
every task gets, and a cache in each Python worker that encodes what the table
lacks. No pre-token of the corpus is ever shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pricelake.llm.batches import text_slices

#: How byte-level BPE splits texts: contractions, words, numbers and punctuation with a space before them, white space.
PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
WORD_END = regex.compile(r"\S(?=\s)")
STRETCH_CHARS = 1 << 20
#: Longer pre-tokens are encoded each time, so tables have a bounded size.
LONGEST = 32
FREQUENT = 50_000
CACHED = 1_000_000


class PretokenLengths(dict):
    """The number of tokens of each pre-token; those not in the table are encoded when asked for."""

    def __init__(self, model: Tokenizer):
        super().__init__()
        self.model = model

    def __missing__(self, pretoken: str) -> int:
        length = len(self.model.encode(pretoken, add_special_tokens=False).ids)
        if len(pretoken) <= LONGEST:
            self[pretoken] = length
        return length


class TokenCounter:
    """Counts the tokens of texts as the tokenizer file gives them."""

    def __init__(self, tokenizer: str):
        self.model = Tokenizer.from_file(tokenizer)
        self.model.no_truncation()
        self.model.no_padding()
        self.lengths = PretokenLengths(self.model)
        self.added = [token.content for token in self.model.get_added_tokens_decoder().values()]
        self.known: set[str] = set()
        self.splits = self.model.normalizer is None and self._agrees("a")

    def _agrees(self, character: str) -> bool:
        """Whether the tokenizer splits text around a character as PRETOKEN does; Unicode versions can differ."""
        probe = f"a{character}a 1{character}1 .{character}."
        return [span for _, span in self.model.pre_tokenizer.pre_tokenize_str(probe)] == [
            m.span() for m in PRETOKEN.finditer(probe)]

    def _splittable(self, text: str) -> bool:
        """Whether PRETOKEN gives the text's pre-tokens: it holds no added token and no character in dispute."""
        if not self.splits or any(token in text for token in self.added):
            return False
        if text.isascii():
            return True
        fresh = set(text) - self.known
        agreed = {c for c in fresh if self._agrees(c)}
        self.known |= agreed
        return fresh == agreed

    def pretokens(self, text: str) -> Iterator[list[str]]:
        """The text's pre-tokens, in lists of bounded size."""
        at = 0
        while at < len(text):
            cut = WORD_END.search(text, at + STRETCH_CHARS) if len(text) - at > STRETCH_CHARS else None
            end = cut.end() if cut else len(text)
            yield PRETOKEN.findall(text[at:end])
            at = end

    def count(self, text: str) -> int:
        """The number of tokens, without begin, end or padding tokens."""
        if not self._splittable(text):
            return len(self.model.encode(text, add_special_tokens=False).ids)
        return sum(sum(map(self.lengths.__getitem__, found)) for found in self.pretokens(text))

    def start(self, frequent: dict[str, int]) -> None:
        """Take over the table of frequent pre-tokens; forget the worker's own finds if they are too many."""
        if len(self.lengths) > CACHED:
            self.lengths.clear()
        self.lengths.update(frequent)


@lru_cache(maxsize=1)
def worker_counter(tokenizer: str) -> TokenCounter:
    """The worker's counter: its later tasks know the pre-tokens of earlier ones."""
    return TokenCounter(tokenizer)


def frequent_lengths(documents: DataFrame, tokenizer: str, sample_rows: int) -> dict[str, int]:
    """Lengths of the FREQUENT most common pre-tokens in about ``sample_rows`` documents."""
    share = min(1.0, sample_rows / max(documents.count(), 1))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(tokenizer)
        for batch in text_slices(batches, "text"):
            seen: Counter[str] = Counter()
            for text in batch["text"].drop_null().to_pylist():
                for found in counter.pretokens(text):
                    seen.update(found)
            often = [(p, n) for p, n in seen.items() if n > 1 and len(p) <= LONGEST]
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in often], pa.string()), pa.array([n for _, n in often], pa.int64())],
                                             ["pretoken", "uses"])

    common = (documents.sample(share, seed=5).mapInArrow(gather, "pretoken string, uses bigint")
              .groupBy("pretoken").agg(F.sum("uses").alias("uses"))
              .orderBy(F.desc("uses"), "pretoken").limit(FREQUENT).collect())
    counter = worker_counter(tokenizer)
    return {row.pretoken: counter.lengths[row.pretoken] for row in common}


def count_tokens(documents: DataFrame, tokenizer: str | None = None, limit: int = 1024,
                 sample_rows: int = 5_000) -> DataFrame:
    """Count the bytes and tokens of every document's whole text.

    ``documents`` has ``doc_id`` (bigint) and ``text``; other columns are
    ignored and a null text is empty. ``tokenizer`` is the path of a byte-level
    BPE file and defaults to ``byte_bpe_50k.json`` in the folder that
    TOKENIZER_DIR names. Returns ``doc_id, n_bytes, n_tokens, over_limit``, one
    row per row. Strings of added tokens inside a text count as these tokens.

    About ``sample_rows`` documents tell which pre-tokens are frequent. They
    affect the speed alone: every count is exact whatever they hold.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequent = documents.sparkSession.sparkContext.broadcast(frequent_lengths(texts, tokenizer, sample_rows))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = worker_counter(tokenizer)
        counter.start(frequent.value)
        for batch in text_slices(batches, "text"):
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            tokens = np.fromiter((counter.count(text or "") for text in batch["text"].to_pylist()), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    return (texts.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
            .withColumn("over_limit", F.col("n_tokens") > limit))
