"""One ready-to-run job per corpus task over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.llm import (divergence, licenses, line_dedup, mixing, ngram_join, packing, quality, token_counts, toxicity,
                           vector_dedup, vector_search, warc)
from pricelake.session import work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of same-label vectors linked by a cosine of 0.93 or more."""
    return vector_dedup.near_duplicate_vectors(read(spark, folder, "embeddings"), cosine=0.93)


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), end_id=0, capacity=2048)


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back from them."""
    archives = work_dir(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), archives)
    return warc.page_records(warc.read_archives(spark, archives))


def ngram_jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose 3-word shingle sets are at least 90% alike."""
    return ngram_join.shingle_groups(read(spark, folder, "documents"), words=3, num=90, den=100)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    return vector_search.nearest_vectors(read(spark, folder, "embeddings"), "vec_id % 20 = 0", nearest=20)


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each line kept only where it first occurs in the corpus."""
    return line_dedup.remove_repeated_lines(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity.score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's slot in an order that mixes the sources throughout."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.find_licenses(read(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return quality.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(read(spark, folder, "documents"), limit=1024)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's wording differs from its language and from the language's other sources."""
    return divergence.audit_sources(read(spark, folder, "documents"), least_documents=3, top_terms=200)
