"""Published snapshots: small tables replaced as a whole, atomically for readers.

Each publish writes a complete new folder, then repoints a catalog view at
it.  Readers of the view see either the previous snapshot or the new one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def publish_snapshot(spark: SparkSession, df: DataFrame, name: str, root: str) -> str:
    """Write ``df`` to a new folder under ``root`` and point view ``name`` at it."""
    path = f"{root.rstrip('/')}/s-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    cols = ", ".join(f"`{c}`" for c in df.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {cols} FROM parquet.`{path}`")
    return path
