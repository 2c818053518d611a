"""Point-in-time replay of the fact table.

For run day D the visible raw rows are those loaded before the start of day
D+2 (``ingest_seq`` below that instant) plus rows without a load time.  The
replay answers: which fact row did each asset show for day D back then?

Under the keep-first rule the kept row of a key is its earliest loaded row,
so a key is visible at D exactly when that earliest row is; visibility never
changes which row a key keeps.  The replay therefore works on the
deduplicated series, each row tagged with its load time.  Different run days
see different subsets of an asset's rows, which a window frame cannot
express, so each asset's series -- at most one row per day -- is replayed
with ``applyInPandas``.  The grouping key is the asset, and deduplication on
the map side has already reduced a hot asset to its days.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.operators.series import FACT_CUTOFF, WINDOW_ROWS, kept_rows

REPLAY_SCHEMA = T.StructType([
    T.StructField("run_day", T.DateType()),
    T.StructField("asset", T.StringType()),
    T.StructField("usd", T.DoubleType()),
    T.StructField("mean_4week", T.DoubleType()),
    T.StructField("max_4week", T.DoubleType()),
    T.StructField("min_4week", T.DoubleType()),
])

MICROS_PER_DAY = 86_400_000_000


# Run days replayed at once for one asset; memory is O(chunk x rows).
TARGET_CHUNK = 256


def _replay_asset(start: dt.date, end: dt.date, window_rows: int):
    """The per-asset replay function.

    Everything it needs is defined inside it, so Spark ships it to the Python
    workers by value and they need not import this package.
    """
    epoch = np.datetime64("1970-01-01T00:00:00", "us")
    day_micros = MICROS_PER_DAY
    chunk_size = TARGET_CHUNK
    schema_names = [f.name for f in REPLAY_SCHEMA.fields]

    def frame_stats(micros, usd, seq_known, seq, targets, window_rows):
        """(shown, count, mean, max, min) for a chunk of target rows."""
        limit = micros[targets] + 2 * day_micros
        # visible[t, j]: row j was loaded before target t's limit and is not dated
        # after the target.
        idx = np.arange(micros.size)
        visible = ((~seq_known)[None, :] | (seq[None, :] < limit[:, None])) & (idx[None, :] <= targets[:, None])
        shown = visible[np.arange(targets.size), targets]
        # Keep each target's last ``window_rows`` visible rows.
        from_right = np.cumsum(visible[:, ::-1], axis=1)[:, ::-1]
        frame = visible & (from_right <= window_rows) & np.isfinite(usd)[None, :]
        count = frame.sum(axis=1)
        vals = np.where(frame, usd[None, :], 0.0)
        # Add the frame's prices from oldest to newest, as the fact build does,
        # so replayed means equal the fact table's to the last bit.
        total = np.zeros(targets.size)
        for j in range(vals.shape[1]):
            total += vals[:, j]
        with np.errstate(invalid="ignore", divide="ignore"):
            mean = total / np.maximum(count, 1)
        mx = np.where(frame, usd[None, :], -np.inf).max(axis=1)
        mn = np.where(frame, usd[None, :], np.inf).min(axis=1)
        return shown, count, mean, mx, mn

    lo = int((np.datetime64(start, "us") - epoch).astype(np.int64))
    hi = int((np.datetime64(end, "us") - epoch).astype(np.int64))

    def masked(values, missing):
        return pd.arrays.FloatingArray(np.asarray(values, dtype=np.float64), np.asarray(missing, dtype=bool))

    def replay(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date", kind="stable").reset_index(drop=True)
        micros = (pdf["date"].to_numpy(dtype="datetime64[us]") - epoch).astype(np.int64)
        usd = pdf["usd"].to_numpy(dtype=np.float64, na_value=np.nan)
        usd_null = pdf["usd_null"].to_numpy(dtype=bool)
        seq_known = pdf["ingest_seq"].notna().to_numpy()
        seq = pdf["ingest_seq"].fillna(0).to_numpy(dtype=np.int64)
        targets = np.nonzero((micros % day_micros == 0) & (micros >= lo) & (micros <= hi))[0]
        parts = []
        for first in range(0, targets.size, chunk_size):
            chunk = targets[first:first + chunk_size]
            shown, count, mean, mx, mn = frame_stats(micros, usd, seq_known, seq, chunk, window_rows)
            t = chunk[shown]
            none = count[shown] == 0
            days = (epoch + micros[t].astype("timedelta64[us]")).astype("datetime64[D]")
            parts.append(pd.DataFrame({
                "run_day": pd.Series(days, dtype="datetime64[s]").dt.date,
                "asset": pdf["asset"].iloc[0],
                "usd": masked(np.where(usd_null[t], 0.0, usd[t]), usd_null[t]),
                "mean_4week": masked(np.where(none, 0.0, mean[shown]), none),
                "max_4week": masked(np.where(none, 0.0, mx[shown]), none),
                "min_4week": masked(np.where(none, 0.0, mn[shown]), none),
            }))
        if not parts:
            return pd.DataFrame(columns=schema_names)
        return pd.concat(parts, ignore_index=True)

    return replay


def asof_fact_replay(raw: DataFrame, start, end, cutoff=FACT_CUTOFF,
                     window_rows: int = WINDOW_ROWS) -> DataFrame:
    """For each run day from start to end, each asset's fact row for that day as then visible."""
    s = dt.date.fromisoformat(str(start))
    e = dt.date.fromisoformat(str(end))
    kept = kept_rows(raw, cutoff).select(
        "asset", "date", "usd", F.col("usd").isNull().alias("usd_null"), "ingest_seq")
    return kept.groupBy("asset").applyInPandas(_replay_asset(s, e, window_rows), REPLAY_SCHEMA)
