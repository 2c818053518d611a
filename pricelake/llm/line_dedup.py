"""Remove lines that repeat earlier lines of the corpus, up to a few edits.

Native Spark expressions only. Lines within ``max_edits`` of each other share
one of max_edits + 1 segments almost in place, so lines meet through hashes of
segments and of the substrings that could match them. Only lines that meet
bring their text along to be compared by banded edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelake.session import stage


def segment_hashes(text: Column, length: Column, max_edits: int) -> Column:
    """Hashes of a line's segments and of its substrings that may equal a segment of another line.

    A line is cut into max_edits + 1 segments of about equal length. For each
    length up to max_edits below its own it also gives the substrings that a
    line of that length could share as a segment, given how far edits can have
    moved it.
    """
    parts = max_edits + 1
    hashes = []
    for shorter in range(parts):
        size = length - shorter
        for i in range(parts):
            start = F.floor(size * i / parts)
            width = F.floor(size * (i + 1) / parts) - start
            for move in range(max(-i, shorter - (max_edits - i)), min(i, shorter + max_edits - i) + 1):
                piece = F.substring(text, (start + move + 1).cast("int"), width.cast("int"))
                hashes.append(F.xxhash64(size, F.lit(i), piece))
    return F.array_distinct(F.array(*hashes))


def _lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """Lines of at least ``min_chars`` characters with their place in the corpus."""
    return (documents.select(F.col("doc_id").cast("bigint").alias("doc"), F.xxhash64("text").alias("version"),
                             F.posexplode(F.split("text", "\n")).alias("line", "content"))
            .withColumn("chars", F.char_length("content")).where(F.col("chars") >= min_chars)
            .withColumn("place", F.struct("doc", "version", "line")))


def repeated_lines(documents: DataFrame, max_edits: int = 1, min_chars: int = 30, exact_chars: int = 20) -> DataFrame:
    """Places of the lines to remove, as lists of line numbers: ``doc, version, lines``."""
    key = [F.xxhash64("content").alias("key"), F.xxhash64(F.lit(1), "content").alias("key2")]
    segments = F.when(F.col("chars") >= min_chars, segment_hashes(F.col("content"), F.col("chars"), max_edits))
    lines = stage(_lines(documents, min(exact_chars, min_chars)).select("place", *key, segments.alias("segments")), "lines")

    segments = lines.select("key", F.explode("segments").alias("segment"))
    shared = (segments.groupBy("segment").agg(F.min("key").alias("low"), F.max("key").alias("high"))
              .where("low <> high").select("segment"))
    met = segments.join(shared, "segment", "left_semi").select("key").distinct()
    texts = stage(_lines(documents, min_chars).select("place", *key, "content", "chars").join(met, "key", "left_semi")
                  .groupBy("key", "key2").agg(F.min(F.struct("place", "content", "chars")).alias("first"))
                  .select("key", "key2", "first.*"), "met-lines")
    probes = texts.select("*", F.explode(segment_hashes(F.col("content"), F.col("chars"), max_edits)).alias("segment"))
    earlier = probes.select("segment", F.col("place").alias("at"), F.col("content").alias("other"))
    near = (probes.join(earlier, (probes.segment == earlier.segment) & (F.col("at") < F.col("place"))
                        & (F.levenshtein("content", "other", max_edits) >= 0), "left_semi")
            .select("key", "key2").distinct().withColumn("near", F.lit(True)))

    firsts = lines.groupBy("key", "key2").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    verdicts = firsts.join(near, ["key", "key2"], "left").where("near or first <> last").drop("last")
    return (lines.select("key", "key2", "place").join(verdicts, ["key", "key2"]).where("near or place <> first")
            .groupBy("place.doc", "place.version").agg(F.collect_set("place.line").alias("lines")))


def remove_repeated_lines(documents: DataFrame, max_edits: int = 1, min_chars: int = 30, exact_chars: int = 20,
                          keep_emptied: bool = True) -> DataFrame:
    """Each line stays only where it first occurs in the corpus.

    A line goes when an earlier one equals it or is within ``max_edits``
    inserted, deleted or replaced characters of it. Earlier means a smaller
    doc_id (null before all), or a smaller line number in the same document.
    Lines of fewer than ``min_chars`` characters go only if an earlier one equals
    them, since a few edits can join unrelated ones, and those of fewer than
    ``exact_chars`` always stay, since short lines repeat by chance. Documents
    that lose all their text to earlier ones stay with an empty text, unless
    ``keep_emptied`` is false; a null text stays null. Repeated rows of one
    document count as one.
    Returns the columns of ``documents``; ``n_chars``, if there, follows the text.
    """
    dropped = repeated_lines(documents, max_edits, min_chars, exact_chars).select(
        F.col("doc").alias("_doc"), F.col("version").alias("_version"), F.col("lines").alias("_lines"))
    joined = documents.join(dropped, F.col("doc_id").cast("bigint").eqNullSafe(F.col("_doc"))
                            & (F.xxhash64("text") == F.col("_version")), "left")
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_lines", i)), "\n")
    cleaned = joined.withColumn("text", F.when(F.col("_lines").isNull(), F.col("text")).otherwise(rest))
    if not keep_emptied:
        cleaned = cleaned.where(F.col("_lines").isNull() | F.col("text").rlike(r"\S"))
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned.select(*documents.columns)
