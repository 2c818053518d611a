"""Column expressions: JSON price extraction, numeric parsing, dates, URLs.

Every function here returns a ``Column`` built from Spark's own functions, so
it runs inside whole-stage code generation on the executors.
"""

from pricelake.functions.dates import (
    day_of_micros,
    day_to_timestamp_ntz,
    format_request_date,
    parse_run_date,
    snapshot_instant,
    utc_day,
)
from pricelake.functions.prices import (
    decimal_number,
    finite_or_null,
    is_finite,
    parse_payload,
    price_number,
    round_price,
)
from pricelake.functions.urls import fill_template, percent_encode

__all__ = [
    "day_of_micros", "day_to_timestamp_ntz", "format_request_date", "parse_run_date",
    "snapshot_instant", "utc_day", "decimal_number", "finite_or_null", "is_finite",
    "parse_payload", "price_number", "round_price", "fill_template", "percent_encode",
]
