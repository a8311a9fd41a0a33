"""Render stored ticks back into the three wire formats, for replay and hand-off.

Numbers are written as plain decimal text with exactly eight fractional
digits (a decimal(20,8) cast to string), never in exponent form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.schema import DELIMITED, FLAT_JSON, NESTED_JSON

EXPORT_COLUMNS = ["exchange", "ticker", "price", "volume", "ts"]


def _number(c: str) -> Column:
    return F.col(c).cast("decimal(20,8)").cast("string")


def _json_string(c: Column) -> Column:
    """A JSON string literal (quoted and escaped) for ``c``."""
    return F.regexp_extract(F.to_json(F.struct(c.alias("v"))), '^[{]"v":(.*)[}]$', 1)


def flat_json_payload(ticker: Column | None = None) -> Column:
    """``{"s":S,"p":"P","q":"Q","T":M}``: symbol without '-', epoch ms rounded down."""
    ticker = F.col("ticker") if ticker is None else ticker
    return F.concat(
        F.lit('{"s":'), _json_string(F.replace(ticker, F.lit("-"), F.lit(""))),
        F.lit(',"p":"'), _number("price"),
        F.lit('","q":"'), _number("volume"),
        F.lit('","T":'), F.unix_millis("ts").cast("string"),
        F.lit("}"),
    )


def nested_json_payload(ticker: Column | None = None) -> Column:
    """``{"topic":"trade","data":{...}}`` with an ISO time in UTC, milliseconds rounded down."""
    ticker = F.col("ticker") if ticker is None else ticker
    millis = F.unix_millis("ts")
    iso = F.concat(
        F.date_format(F.timestamp_millis(millis), "yyyy-MM-dd'T'HH:mm:ss.SSS"), F.lit("Z")
    )
    return F.concat(
        F.lit('{"topic":"trade","data":{"symbol":'), _json_string(ticker),
        F.lit(',"price":'), _number("price"),
        F.lit(',"size":'), _number("volume"),
        F.lit(',"timestamp":"'), iso,
        F.lit('"}}'),
    )


def delimited_payload(ticker: Column | None = None) -> Column:
    """``S;P;Q;E``: '-' in the symbol becomes '/', epoch seconds rounded down."""
    ticker = F.col("ticker") if ticker is None else ticker
    return F.concat_ws(
        ";", F.translate(ticker, "-", "/"), _number("price"), _number("volume"), F.unix_seconds("ts").cast("string")
    )


def payload_for(fmt: Column) -> Column:
    return (
        F.when(fmt == FLAT_JSON, flat_json_payload())
        .when(fmt == NESTED_JSON, nested_json_payload())
        .when(fmt == DELIMITED, delimited_payload())
    )


def export_feed(ticks: DataFrame, fmt: str) -> DataFrame:
    """One row per tick with its rendered ``payload`` in wire format ``fmt``."""
    render = {FLAT_JSON: flat_json_payload, NESTED_JSON: nested_json_payload, DELIMITED: delimited_payload}[fmt]
    return ticks.select(*EXPORT_COLUMNS, render().alias("payload"))


def write_payload_lines(exported: DataFrame, path: str) -> None:
    """Write the payloads as a text feed, one line per tick."""
    exported.select("payload").write.text(path)
