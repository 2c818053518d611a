"""Request addresses: percent-encoding and template filling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def percent_encode(c) -> Column:
    """Percent-encode UTF-8 text, keeping only letters, digits and ``-_.~``.

    ``url_encode`` follows form encoding, which writes a space as ``+``, leaves
    ``*`` alone and escapes ``~``.  Those three differences are fixed up so the
    value is safe in a URL path or query.
    """
    enc = F.url_encode(_col(c))
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def fill_template(template: str, **values) -> Column:
    """Fill ``{name}`` placeholders of a URL template with encoded column values.

    A null value makes the whole address null.
    """
    parts = []
    rest = template
    while rest:
        start = rest.find("{")
        if start < 0:
            parts.append(F.lit(rest))
            break
        end = rest.index("}", start)
        if start:
            parts.append(F.lit(rest[:start]))
        parts.append(percent_encode(values[rest[start + 1:end]]))
        rest = rest[end + 1:]
    return F.concat(*parts)
