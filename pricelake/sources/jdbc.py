"""The raw price table kept in a SQL warehouse, read and appended over JDBC.

Reads are split into parallel range queries on ``ingest_seq`` when bounds
are given, so a large table is not pulled through one connection.  Filters
written on the returned DataFrame, such as the fact cutoff, are pushed into
the warehouse's WHERE clause by Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.schemas import RAW_COLUMNS, RAW_PRICES


def ingest_seq_bounds(spark: SparkSession, url: str, table: str,
                      properties: dict | None = None) -> tuple[int | None, int | None]:
    """Smallest and largest ``ingest_seq`` in the warehouse table.

    The aggregate is pushed into the warehouse, which returns one row; Spark
    writes the query in the warehouse's own dialect and quoting.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("pushDownAggregate", True))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    df = reader.load()
    seq = next(c for c in df.columns if c.lower() == "ingest_seq")
    row = df.agg(F.min(seq), F.max(seq)).first()
    lo, hi = row[0], row[1]
    return (None if lo is None else int(lo), None if hi is None else int(hi))


def read_raw_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                  lower_seq: int | None = None, upper_seq: int | None = None,
                  num_partitions: int | None = None) -> DataFrame:
    """Read the raw table over JDBC and cast it to the declared schema.

    With ``lower_seq``, ``upper_seq`` and ``num_partitions`` the read runs as
    ``num_partitions`` range queries on ``ingest_seq`` (rows outside the
    bounds, and rows with a null ``ingest_seq``, still land in the edge
    partitions).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", True)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if num_partitions and lower_seq is not None and upper_seq is not None:
        reader = (reader.option("partitionColumn", "ingest_seq")
                  .option("lowerBound", lower_seq).option("upperBound", upper_seq)
                  .option("numPartitions", num_partitions))
    df = reader.load()
    lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(lower[f.name]).cast(f.dataType).alias(f.name) for f in RAW_PRICES.fields])


def append_raw_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                    batch_size: int = 10_000, max_connections: int | None = None) -> None:
    """Append rows to the warehouse table in batched inserts, without dedup.

    ``max_connections`` caps how many tasks write at once by coalescing the
    rows first, which protects a warehouse with a small connection pool.
    """
    out = rows.select(*RAW_COLUMNS)
    if max_connections:
        out = out.coalesce(max_connections)
    writer = (out.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()
