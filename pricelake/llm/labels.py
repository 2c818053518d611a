"""Labelled documents for fitting classifiers."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column) -> Column:
    """A stable number of each document, to split labelled rows by; null for a null id."""
    return F.crc32(doc_id.cast("string").cast("binary"))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from fitting, to measure accuracy: one in five."""
    return F.coalesce(fold(doc_id) % 5 == 0, F.lit(False))


@dataclass
class Sample:
    """Ids of labelled documents, ascending, with their labels and folds."""

    ids: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    def find(self, doc_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose document is in the sample, and their places in it."""
        if len(self.ids) == 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.ids, doc_ids), len(self.ids) - 1)
        rows = np.flatnonzero(self.ids[place] == doc_ids)
        return rows, place[rows]


def training_sample(labels: DataFrame, column: str, limit: int) -> Sample:
    """At most ``limit`` labelled documents that aren't held out, chosen by a hash of their ids.

    A document with several labels has the largest.
    """
    rows = (labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull() & ~held_out(F.col("doc_id")))
            .groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max(column).cast("int").alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
            .select("doc_id", "label", fold(F.col("doc_id")).alias("fold")).collect())
    rows.sort()
    table = np.array(rows, dtype=np.int64).reshape(-1, 3)
    return Sample(table[:, 0], (table[:, 1] > 0).astype(np.int64), table[:, 2] // 5)
