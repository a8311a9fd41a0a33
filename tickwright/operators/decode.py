"""Decode landed feed messages into typed ticks, one narrow Spark stage.

Every message is decoded by the ``format`` it landed with:

* ``JsonSnake``: ``{"s": symbol, "p": "price", "q": "volume", "T": epoch ms}``,
  numbers as JSON strings; a missing ``T`` means 1970-01-01.
* ``JsonNested``: ``{"topic": ..., "data": {"symbol", "price", "size",
  "timestamp"}}``, numbers as JSON numbers, an ISO-8601 time; a missing
  ``size`` means 0.
* ``Csv``: ``symbol;price;volume;epoch seconds``, exactly four fields.

A bad message never raises: it gets a ``reject_reason`` of the form
``class:detail``, where class is one of ``null_or_empty``, ``unparsable``,
``missing_field``, ``bad_value`` and ``invalid_tick`` (the first that
applies, in that order).  All checks are built-in expressions, so decoding
runs unchanged on a stream.

Nearly all messages are written exactly as above, with plain numbers.  One
pattern recognises those and takes their fields out.  Only the others go
through the JSON parser and the checks of every field, which cost many times
as much; both ways give the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.json import (
    ROOT,
    is_json_number,
    is_single_object,
    json_type,
    parse_wrapped,
)
from tickwright.functions.text import is_blank, parse_decimal_text, parse_integer_text
from tickwright.schema import (
    DELIMITED,
    EXACT_DECIMAL,
    FLAT_JSON,
    KNOWN_FORMATS,
    NESTED_JSON,
    STORABLE_LIMIT,
)

# Valid epoch range of the service's time type (0001-01-01 .. 9999-12-31T23:59:59.999).
MIN_EPOCH_MS, MAX_EPOCH_MS = -62135596800000, 253402300799999
MIN_EPOCH_S, MAX_EPOCH_S = -62135596800, 253402300799

# ISO-8601 date-time with optional fraction and optional Z or +-hh:mm offset.
ISO_DATETIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\\z"
_HAS_ZONE = "(Z|[+-][0-9]{2}:[0-9]{2})\\z"

# Messages written just as their format describes: nothing escaped, padded, signed, left out or added, and
# numbers that fit the exact decimal.  Each pattern captures symbol, price, volume and time.
_SYMBOL = "([A-Za-z0-9/_-]+)"
_TEXT_NUMBER = "([0-9]{1,12}(?:[.][0-9]{1,18})?)"
_JSON_NUMBER = "((?:0|[1-9][0-9]{0,11})(?:[.][0-9]{1,18})?)"
PLAIN_FLAT = f'^[{{]"s":"{_SYMBOL}","p":"{_TEXT_NUMBER}","q":"{_TEXT_NUMBER}","T":(0|[1-9][0-9]{{0,12}})[}}]\\z'
PLAIN_NESTED = (
    f'^[{{]"topic":"[A-Za-z]*","data":[{{]"symbol":"{_SYMBOL}","price":{_JSON_NUMBER},"size":{_JSON_NUMBER},'
    '"timestamp":"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?Z)"[}][}]\\z'
)
PLAIN_DELIMITED = f"^{_SYMBOL};{_TEXT_NUMBER};{_TEXT_NUMBER};([0-9]{{1,11}})\\z"

RAW_COLUMNS = ["seq", "exchange", "format", "payload", "ingested_at"]
DECODED_COLUMNS = [
    "seq", "exchange", "format", "ingested_at", "ticker", "price", "volume", "ts", "accepted", "reject_reason",
]

# Reject classes, in the order in which they are tried.
REJECT_CLASSES = ["null_or_empty", "unparsable", "missing_field", "bad_value", "invalid_tick"]


def _missing(type_name: Column, text: Column | None = None) -> Column:
    """Absent, explicit null, or (for a string) blank."""
    m = type_name.isNull() | (type_name == "VOID")
    if text is not None:
        m = m | ((type_name == "STRING") & is_blank(text))
    return m


def _first(pairs: list[tuple[Column, str]]) -> Column:
    """Label of the first condition that holds, else null."""
    out = None
    for cond, label in pairs:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def _plain_fields(fmt: Column, payload: Column) -> Column:
    """Symbol, price, volume and time of a message written just as its format describes, else null."""
    line = F.when(fmt == FLAT_JSON, F.regexp_replace(payload, PLAIN_FLAT, "$1;$2;$3;$4")).when(
        fmt == NESTED_JSON, F.regexp_replace(payload, PLAIN_NESTED, "$1;$2;$3;$4")
    )
    # Text that the pattern does not match comes back unchanged.
    return F.when(fmt == DELIMITED, F.when(payload.rlike(PLAIN_DELIMITED), F.split(payload, ";", -1))).otherwise(
        F.split(F.nullif(line, payload), ";", -1)
    )


def _plain(c) -> dict[str, Column]:
    fmt, time = c("format"), F.get(c("_plain"), 3)
    ts = F.when(fmt == FLAT_JSON, F.timestamp_millis(time.try_cast("bigint"))).when(
        fmt == NESTED_JSON, time.try_cast("timestamp")
    ).otherwise(F.timestamp_seconds(time.try_cast("bigint")))
    never = F.lit(False)
    return {
        "ticker": F.get(c("_plain"), 0),
        "price": F.get(c("_plain"), 1).try_cast(EXACT_DECIMAL), "price_over": never, "price_neg": never,
        "volume": F.get(c("_plain"), 2).try_cast(EXACT_DECIMAL), "volume_over": never, "volume_neg": never,
        "ts": ts, "error": F.when(ts.isNull(), F.lit("bad_value:time")),
        "lenient": F.lit(None).cast("string"),
    }


def _fields(raw: DataFrame) -> DataFrame:
    """Parse once what is not plain, then pull out every field with its JSON type."""
    raw = raw.withColumn("_plain", _plain_fields(F.col("format"), F.col("payload")))
    fmt, payload = F.col("format"), F.when(F.col("_plain").isNull(), F.col("payload"))
    flat, nested, delimited = fmt == FLAT_JSON, fmt == NESTED_JSON, fmt == DELIMITED
    parsed = raw.withColumns(
        {
            "_v": F.when(flat | nested, parse_wrapped(payload)),
            "_parts": F.when(delimited, F.split(payload, ";", -1)),
        }
    )
    v, parts = F.col("_v"), F.col("_parts")

    def typ(cond: Column, path: str) -> Column:
        return F.when(cond, json_type(v, path))

    def get(cond: Column, path: str, t: str) -> Column:
        return F.when(cond, F.try_variant_get(v, path, t))

    d = f"{ROOT}.data"
    return parsed.withColumns(
        {
            "_one": F.when(flat | nested, is_single_object(payload, v)),
            "_s_t": typ(flat, f"{ROOT}.s"),
            "_s": get(flat, f"{ROOT}.s", "string"),
            "_p_t": typ(flat, f"{ROOT}.p"),
            "_p": get(flat, f"{ROOT}.p", "string"),
            "_q_t": typ(flat, f"{ROOT}.q"),
            "_q": get(flat, f"{ROOT}.q", "string"),
            "_T_t": typ(flat, f"{ROOT}.T"),
            "_T": get(flat, f"{ROOT}.T", "bigint"),
            "_d_t": typ(nested, d),
            "_sym_t": typ(nested, f"{d}.symbol"),
            "_sym": get(nested, f"{d}.symbol", "string"),
            "_pr_t": typ(nested, f"{d}.price"),
            "_pr": get(nested, f"{d}.price", "decimal(38,18)"),
            "_pr_d": get(nested, f"{d}.price", "double"),
            "_sz_t": typ(nested, f"{d}.size"),
            "_sz": get(nested, f"{d}.size", "decimal(38,18)"),
            "_sz_d": get(nested, f"{d}.size", "double"),
            "_tm_t": typ(nested, f"{d}.timestamp"),
            "_tm": get(nested, f"{d}.timestamp", "string"),
            "_n": F.when(delimited, F.size(parts)),
            "_f1": F.when(delimited, F.get(parts, 0)),
            "_f2": F.when(delimited, F.get(parts, 1)),
            "_f3": F.when(delimited, F.get(parts, 2)),
            "_f4": F.when(delimited, F.get(parts, 3)),
        }
    )


def _atoms(fields: DataFrame) -> DataFrame:
    """Parse every extracted text once, as top-level columns.

    Inputs are null for messages of other formats, so no format test is
    needed here; later stages only reference these columns, which keeps
    each generated method small.
    """
    c = F.col
    p_ok, p_val, p_neg = parse_decimal_text(c("_p"))
    q_ok, q_val, q_neg = parse_decimal_text(c("_q"))
    f2_ok, f2_val, f2_neg = parse_decimal_text(c("_f2"))
    f3_ok, f3_val, f3_neg = parse_decimal_text(c("_f3"))
    f4_ok, f4_val = parse_integer_text(c("_f4"))
    tm = c("_tm")
    iso = F.coalesce(tm.rlike(ISO_DATETIME), F.lit(False))
    return fields.withColumns(
        {
            "_blank_payload": c("_plain").isNull() & is_blank(c("payload")),
            "_p_ok": p_ok, "_p_val": p_val, "_p_neg": p_neg,
            "_q_ok": q_ok, "_q_val": q_val, "_q_neg": q_neg,
            "_T_good": F.coalesce((c("_T_t") == "BIGINT") & c("_T").between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.lit(False)),
            "_s_missing": _missing(c("_s_t"), c("_s")),
            "_p_missing": _missing(c("_p_t"), c("_p")),
            "_q_missing": _missing(c("_q_t"), c("_q")),
            "_d_object": F.coalesce(c("_d_t").startswith("OBJECT"), F.lit(False)),
            "_d_missing": _missing(c("_d_t")),
            "_sym_missing": _missing(c("_sym_t"), c("_sym")),
            "_tm_missing": _missing(c("_tm_t"), tm),
            "_pr_num": is_json_number(c("_pr_t")),
            "_sz_num": is_json_number(c("_sz_t")),
            "_tm_ts": F.when(
                iso, F.when(tm.rlike(_HAS_ZONE), tm).otherwise(F.concat(tm, F.lit("Z"))).try_cast("timestamp")
            ),
            "_f1_blank": is_blank(c("_f1")),
            "_f2_blank": is_blank(c("_f2")),
            "_f3_blank": is_blank(c("_f3")),
            "_f4_blank": is_blank(c("_f4")),
            "_f2_ok": f2_ok, "_f2_val": f2_val, "_f2_neg": f2_neg,
            "_f3_ok": f3_ok, "_f3_val": f3_val, "_f3_neg": f3_neg,
            "_f4_good": f4_ok & F.coalesce(f4_val.between(MIN_EPOCH_S, MAX_EPOCH_S), F.lit(False)),
            "_f4_val": f4_val,
        }
    )


def _flat(c) -> dict[str, Column]:
    error = _first(
        [
            (~c("_one"), "unparsable:json"),
            (c("_s_missing"), "missing_field:symbol"),
            (c("_p_missing"), "missing_field:price"),
            (c("_q_missing"), "missing_field:volume"),
            (c("_T_t") == "VOID", "missing_field:time"),  # null; a message without T is valid
            (c("_s_t") != "STRING", "bad_value:symbol"),
            ((c("_p_t") != "STRING") | ~c("_p_ok"), "bad_value:price"),
            ((c("_q_t") != "STRING") | ~c("_q_ok"), "bad_value:volume"),
            (c("_T_t").isNotNull() & ~c("_T_good"), "bad_value:time"),
        ]
    )
    ts = F.when(c("_T_t").isNull(), F.timestamp_seconds(F.lit(0))).when(c("_T_good"), F.timestamp_millis(c("_T")))
    return {
        "ticker": c("_s"),
        "price": c("_p_val"), "price_over": c("_p_ok") & c("_p_val").isNull(), "price_neg": c("_p_neg"),
        "volume": c("_q_val"), "volume_over": c("_q_ok") & c("_q_val").isNull(), "volume_neg": c("_q_neg"),
        "ts": ts, "error": error,
        "lenient": F.when(c("_T_t").isNull(), F.lit("no_time")),
    }


def _nested(c) -> dict[str, Column]:
    error = _first(
        [
            (~c("_one"), "unparsable:json"),
            (c("_d_missing"), "missing_field:data"),
            (~c("_d_object"), "bad_value:data"),
            (c("_sym_missing"), "missing_field:symbol"),
            (c("_pr_t").isNull(), "missing_field:price"),
            (c("_tm_missing"), "missing_field:timestamp"),
            (c("_sym_t") != "STRING", "bad_value:symbol"),
            (~c("_pr_num"), "bad_value:price"),
            (c("_sz_t").isNotNull() & ~c("_sz_num"), "bad_value:volume"),
            ((c("_tm_t") != "STRING") | c("_tm_ts").isNull(), "bad_value:time"),
        ]
    )
    size_absent = c("_sz_t").isNull()
    return {
        "ticker": c("_sym"),
        "price": c("_pr"), "price_over": c("_pr_num") & c("_pr").isNull(), "price_neg": c("_pr_d") < 0,
        "volume": F.when(size_absent, F.lit(0).cast(EXACT_DECIMAL)).otherwise(c("_sz")),
        "volume_over": c("_sz_num") & c("_sz").isNull(), "volume_neg": c("_sz_d") < 0,
        "ts": c("_tm_ts"), "error": error,
        "lenient": F.when(size_absent, F.lit("no_size")),
    }


def _delimited(c) -> dict[str, Column]:
    error = _first(
        [
            (c("_n") != 4, "unparsable:field_count"),
            (c("_f1_blank"), "missing_field:symbol"),
            (c("_f2_blank"), "missing_field:price"),
            (c("_f3_blank"), "missing_field:volume"),
            (c("_f4_blank"), "missing_field:time"),
            (~c("_f2_ok"), "bad_value:price"),
            (~c("_f3_ok"), "bad_value:volume"),
            (~c("_f4_good"), "bad_value:time"),
        ]
    )
    return {
        "ticker": c("_f1"),
        "price": c("_f2_val"), "price_over": c("_f2_ok") & c("_f2_val").isNull(), "price_neg": c("_f2_neg"),
        "volume": c("_f3_val"), "volume_over": c("_f3_ok") & c("_f3_val").isNull(), "volume_neg": c("_f3_neg"),
        "ts": F.when(c("_f4_good"), F.timestamp_seconds(c("_f4_val"))), "error": error,
        "lenient": F.lit(None).cast("string"),
    }


def parse_messages(raw: DataFrame) -> DataFrame:
    """Decode ``raw`` (seq, exchange, format, payload, ingested_at) with all verdicts.

    Adds ``ticker``, ``price``, ``volume``, ``ts`` (null for rejects),
    ``decode_reason`` (the decoder's verdict: structure, then price > 0 and
    volume >= 0), ``rule`` (the first broken tick invariant, see
    :func:`tickwright.operators.clean.tick_rule`), ``reject_reason`` (the
    ingest verdict: decode_reason or rule) and ``lenient`` (``no_time`` or
    ``no_size`` when a lenient default was used).  The payload is kept.
    """
    fields = _atoms(_fields(raw))
    c = F.col
    fmt = c("format")
    per_format = {FLAT_JSON: _flat(c), NESTED_JSON: _nested(c), DELIMITED: _delimited(c)}

    plain = _plain(c)

    def pick(name: str) -> Column:
        out = F.when(c("_plain").isNotNull(), plain[name])
        for f, cols in per_format.items():
            out = out.when(fmt == f, cols[name])
        return out

    structural = (
        F.when(c("_blank_payload"), F.lit("null_or_empty:payload"))
        .when(~fmt.isin(*KNOWN_FORMATS), F.lit("unparsable:unknown_format"))
        .otherwise(pick("error"))
    )
    staged = fields.select(
        *RAW_COLUMNS,
        pick("ticker").alias("_ticker"),
        pick("price").alias("_price"),
        pick("price_over").alias("_price_over"),
        pick("price_neg").alias("_price_neg"),
        pick("volume").alias("_volume"),
        pick("volume_over").alias("_volume_over"),
        pick("volume_neg").alias("_volume_neg"),
        pick("ts").alias("_ts"),
        structural.alias("_error"),
        pick("lenient").alias("_lenient"),
    )
    return _verdicts(staged)


def _verdicts(staged: DataFrame) -> DataFrame:
    from tickwright.operators.clean import rule_reason, tick_rule

    c = F.col
    ok = c("_error").isNull()
    price_not_positive = F.coalesce((c("_price") <= 0) | (c("_price_over") & c("_price_neg")), F.lit(False)) | (
        c("_price").isNull() & ~c("_price_over")
    )
    volume_negative = F.coalesce(c("_volume_neg"), F.lit(False)) | (
        c("_volume").isNull() & ~c("_volume_over")
    )
    too_large = c("_price_over") | c("_volume_over")
    decoder_tick = (
        F.when(price_not_positive, F.lit("invalid_tick:price_not_positive"))
        .when(volume_negative, F.lit("invalid_tick:volume_negative"))
        .when(too_large, F.lit("invalid_tick:out_of_range"))
    )
    rule = F.when(
        ok,
        tick_rule(c("exchange"), c("_ticker"), c("_price"), c("_volume"),
                  price_not_positive, volume_negative, too_large),
    )
    with_rule = staged.withColumns(
        {
            "decode_reason": F.when(~ok, c("_error")).otherwise(decoder_tick),
            "rule": rule,
        }
    )
    good = c("decode_reason").isNull()
    # The verdict columns leave through a one-row generator.  Spark does not
    # push filters on generated columns below a Generate, so a later filter
    # such as "accepted only" runs on the decoded rows instead of being
    # rewritten into (and repeating) the whole decoding expression.
    return _barrier(with_rule.select(
        *RAW_COLUMNS,
        F.when(good, c("_ticker")).alias("ticker"),
        F.when(good, c("_price")).alias("price"),
        F.when(good, c("_volume")).alias("volume"),
        F.when(good, c("_ts")).alias("ts"),
        "decode_reason",
        "rule",
        F.coalesce(c("_error"), rule_reason(c("rule"))).alias("reject_reason"),
        F.when(good, c("_lenient")).alias("lenient"),
        # values as decoded, before the tick rules: validation sees these
        F.when(ok, c("_ticker")).alias("decoded_ticker"),
        F.when(ok, c("_price")).alias("decoded_price"),
        F.when(ok, c("_volume")).alias("decoded_volume"),
    ))


def _barrier(df: DataFrame) -> DataFrame:
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def decoded_view(parsed: DataFrame) -> DataFrame:
    """Project a :func:`parse_messages` frame to the decoder's public columns."""
    return parsed.select(
        "seq", "exchange", "format", "ingested_at", "ticker", "price", "volume", "ts",
        F.col("decode_reason").isNull().alias("accepted"),
        F.col("decode_reason").alias("reject_reason"),
    )


def once_per_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``; rows that share a seq are landed copies of one message."""
    return df.dropDuplicates(["seq"])


def decode_feeds(raw: DataFrame) -> DataFrame:
    """Decode a mixed table, each message by its own format; one row per seq."""
    return once_per_seq(decoded_view(parse_messages(raw)))


def _decode_one_format(raw: DataFrame, fmt: str) -> DataFrame:
    only = raw.filter(F.col("format") == fmt)
    return once_per_seq(decoded_view(parse_messages(only))).drop("format")


def decode_flat_json(raw: DataFrame) -> DataFrame:
    """Decode the ``JsonSnake`` messages of ``raw``; other formats are skipped."""
    return _decode_one_format(raw, FLAT_JSON)


def decode_nested_json(raw: DataFrame) -> DataFrame:
    """Decode the ``JsonNested`` messages of ``raw``; other formats are skipped."""
    return _decode_one_format(raw, NESTED_JSON)


def decode_delimited(raw: DataFrame) -> DataFrame:
    """Decode the ``Csv`` messages of ``raw``; other formats are skipped."""
    return _decode_one_format(raw, DELIMITED)


def reject_class(reason: Column) -> Column:
    """The class part of a ``class:detail`` reject reason."""
    return F.substring_index(reason, ":", 1)


__all__ = [
    "REJECT_CLASSES", "STORABLE_LIMIT", "parse_messages", "decoded_view", "decode_feeds",
    "decode_flat_json", "decode_nested_json", "decode_delimited", "once_per_seq", "reject_class",
]
