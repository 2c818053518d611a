"""Prepare a document corpus for training: filter, deduplicate, mix and pack.

``run`` applies the stages in order; each works on all that the one before
kept, written as Parquet under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelake.llm.line_dedup import remove_repeated_lines
from pricelake.llm.mixing import in_mixed_order
from pricelake.llm.ngram_join import keep_one_per_group
from pricelake.llm.packing import pack_documents
from pricelake.llm.toxicity import remove_toxic
from pricelake.session import stage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return remove_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that occur earlier in the corpus; those that have no others go."""
    return remove_repeated_lines(docs, keep_emptied=False)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose 5-word shingle sets are at least 80% alike."""
    return keep_one_per_group(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their slots in an order that mixes their sources evenly throughout."""
    return in_mixed_order(docs, slot="mix_slot")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents' pieces in training sequences, which follow the mixed order."""
    return pack_documents(docs, slot="mix_slot")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("source mixing", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
