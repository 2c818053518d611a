"""DuckDB SQL stating the exact result of the jobs whose output is determined.

Each ``<job>.sql`` file in this folder reads the stored tables as views
named after them (``raw_prices``, ``fetch_responses``, ``history_rows``,
``symbol_map``, ``watchlist``) and returns the rows the job of the same name
must return.  The test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def expected_result_sql() -> dict[str, str]:
    """All SQL statements by job name."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text()
    return dict(sorted(out.items()))
