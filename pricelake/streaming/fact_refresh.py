"""Keep the published fact table current while raw rows stream in.

No watermark is used: a late row on or after the cutoff must still change
its own day and up to 27 later days of its asset. The first micro-batch builds
the table and each later one is merged into it, which rewrites only the months
it changes. A new process finds the table by what is stored, in the order in
which batches were merged whatever the clock said, and a replayed batch finds
its rows stored and changes nothing.
Readers of the fact view switch from one complete state to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricelake.operators.series import FACT_CUTOFF, WINDOW_ROWS
from pricelake.plans.fact_build import build_fact_table
from pricelake.plans.merge import merge_into
from pricelake.sinks import fact_table
from pricelake.sinks.monthly import Parts


class FactRefresh:
    """The ``foreachBatch`` writer that refreshes the fact table."""

    def __init__(self, name: str, root: str, cutoff=FACT_CUTOFF, window_rows: int = WINDOW_ROWS, keep: str = "first"):
        self.name = name
        self.root = root
        self.rules = {"cutoff": cutoff, "window_rows": window_rows, "keep": keep}
        self.parts: Parts = {}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            build_fact_table(spark, batch, self.name, self.root, **self.rules)
            self.parts = fact_table.current_parts(spark, self.name)
        else:
            parts = self.parts or fact_table.stored_parts(spark, self.root)
            self.parts = merge_into(spark, self.name, self.root, parts, batch, **self.rules)


def start_fact_refresh(spark: SparkSession, raw_stream: DataFrame, name: str, root: str, checkpoint: str,
                       cutoff=FACT_CUTOFF, window_rows: int = WINDOW_ROWS, available_now: bool = True) -> StreamingQuery:
    """Refresh fact table ``name``, stored under ``root``, after every micro-batch of raw rows."""
    writer = (raw_stream.writeStream.foreachBatch(FactRefresh(name, root, cutoff, window_rows))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
