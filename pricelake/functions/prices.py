"""Price values: parsing response bodies, converting text, finiteness, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelake.schemas import QUOTE_PAYLOAD

POS_INF = float("inf")
NEG_INF = float("-inf")

# A plain decimal or scientific number with optional sign and surrounding
# white space: "12", "-0.5", ".5", "4.02e-06", " 7 ".
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_payload(body) -> Column:
    """An array of the JSON values in a quote response body; null if any of it is not JSON.

    The body is read as the elements of an array, so text after the first
    value is an error or an element of its own instead of being ignored.
    """
    wrapped = F.concat(F.lit("["), _col(body), F.lit("]"))
    return F.from_json(wrapped, T.ArrayType(QUOTE_PAYLOAD), {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})


def is_number_or_text(body, path: str) -> Column:
    """False where a body holds a boolean, an object or an array at a JSON path."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(_col(body)), path, "variant"))
    return ~F.coalesce(kind.rlike("^(BOOLEAN|OBJECT|ARRAY)"), F.lit(False))


def primary_price_text(payload) -> Column:
    """Text at ``market_data.current_price.usd`` of a primary payload."""
    return _col(payload)["market_data"]["current_price"]["usd"]


def fallback_price_text(payload) -> Column:
    """Text of ``last`` in the first element of ``symbols``; later quotes never count.

    ``get`` returns null for an empty or missing array instead of failing.
    """
    return F.get(_col(payload)["symbols"], 0)["last"]


# A JSON number token, and the two places a quote's price may sit as one:
# the ``usd`` member of ``current_price`` and the ``last`` member of the first
# element of ``symbols``.
JSON_NUMBER = r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
PRIMARY_LITERAL = r'"current_price"\s*:\s*\{[^{}]*?"usd"\s*:\s*' + JSON_NUMBER
FALLBACK_LITERAL = r'"symbols"\s*:\s*\[\s*\{[^{}]*?"last"\s*:\s*' + JSON_NUMBER


def as_written(body, parsed_text, literal_pattern: str) -> Column:
    """The price text as the body writes it.

    Spark's JSON reader re-renders bare numbers (``0.00048`` comes back as
    ``4.8E-4``).  When the body holds the price as a bare number, the token
    itself is taken from the body text, provided it names the same double as
    the parsed value; quoted prices keep their string content.
    """
    b = _col(body)
    parsed = _col(parsed_text)
    literal = F.regexp_extract(b, literal_pattern, 1)
    same = (literal != "") & (literal.try_cast("double") == parsed.try_cast("double"))
    return F.when(same, literal).otherwise(parsed)


def decimal_number(text) -> Column:
    """Double named by a decimal or scientific text, else null.

    Spark's own cast would also accept forms such as ``1.5d`` or hex floats;
    the pattern check keeps only real decimal numbers.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def price_number(text) -> Column:
    """Double named by a numeric text, also accepting NaN and Infinity spellings."""
    t = _col(text)
    word = F.lower(F.regexp_replace(t, r"^\s+|\s+$", ""))
    return (F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))
            .when(word.rlike(r"^[+-]?nan$"), F.lit(float("nan")))
            .when(word.rlike(r"^\+?infinity$"), F.lit(POS_INF))
            .when(word == "-infinity", F.lit(NEG_INF)))


def is_finite(c) -> Column:
    """True for finite doubles; false for NaN and infinities; null for null.

    Spark orders NaN above +Infinity, so the strict bounds exclude it.
    """
    x = _col(c)
    return (x > F.lit(NEG_INF)) & (x < F.lit(POS_INF))


def finite_or_null(c) -> Column:
    """The value when finite, otherwise null, so aggregates skip it."""
    return F.when(is_finite(c), _col(c))


def round_price(c, digits: int = 2) -> Column:
    """Round half to even, judged on the value's shortest decimal text.

    ``bround`` works on the decimal rendering of the double, so 2.675 gives
    2.68 and 0.125 gives 0.12; NaN and infinities pass through unchanged.
    """
    return F.bround(_col(c), digits)
