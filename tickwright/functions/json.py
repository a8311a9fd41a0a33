"""Strict JSON checks on top of Spark's VARIANT parser.

``try_parse_json`` already rejects broken text, single quotes, repeated keys,
NaN and leading zeros, but it stops after the first value and ignores any
text behind it.  Wrapping the payload as ``[payload, <end marker>]`` and
requiring exactly those two elements catches trailing text with the same
single parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# End marker appended behind every payload; it decodes to this string.
END_MARKER = "\u0001end-of-message\u0001"
_WRAP_TAIL = ',"\\u0001end-of-message\\u0001"]'

# JSON allows space, tab, line feed and carriage return around values.
_STARTS_WITH_OBJECT = "^[ \\t\\r\\n]*[{]"

ROOT = "$[0]"


def parse_wrapped(payload: Column) -> Column:
    """VARIANT of ``[payload, marker]``; null when that text is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(_WRAP_TAIL)))


def is_single_object(payload: Column, wrapped: Column) -> Column:
    """True when the payload is exactly one JSON object and nothing else."""
    return F.coalesce(
        payload.rlike(_STARTS_WITH_OBJECT)
        & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARKER))
        & F.try_variant_get(wrapped, "$[2]", "variant").isNull(),
        F.lit(False),
    )


def json_type(wrapped: Column, path: str) -> Column:
    """JSON type name at ``path``: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    OBJECT<...>, ARRAY<...>, VOID for an explicit null, and SQL null when absent."""
    return F.schema_of_variant(F.try_variant_get(wrapped, path, "variant"))


def is_json_number(type_name: Column) -> Column:
    return F.coalesce(type_name.rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.lit(False))
