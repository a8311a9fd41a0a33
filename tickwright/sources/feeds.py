"""Read the feed list and the landed messages, always with declared schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwright.functions.frames import broadcast_if_small
from tickwright.functions.text import is_blank
from tickwright.schema import KNOWN_FORMATS, MESSAGES_SCHEMA, TABLE_SCHEMAS

MESSAGE_COLUMNS = [f.name for f in MESSAGES_SCHEMA.fields]


class UnknownFormatError(ValueError):
    """A feed or a landed message names a wire format this library cannot decode."""


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    schema = schema or TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_messages_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed messages (any Parquet files with the message columns) as a stream."""
    return read_files_stream(spark, path, MESSAGES_SCHEMA, max_files_per_trigger).select(*MESSAGE_COLUMNS)


def read_files_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read Parquet files as a stream, whose micro-batches are spread over all cores.

    A task reads a whole file, so a few files per trigger would leave decoding to as few tasks.
    """
    reader = spark.readStream.schema(schema)
    if not max_files_per_trigger:
        return reader.parquet(path)
    stream = reader.option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    return stream.repartition(cores) if max_files_per_trigger < cores else stream


def feed_names(feeds: DataFrame) -> DataFrame:
    """Distinct configured feed names with their format (a repeated name counts once)."""
    return feeds.groupBy("name").agg(F.min("format").alias("format"))


def read_feeds(messages: DataFrame, feeds: DataFrame) -> DataFrame:
    """The landed messages of every configured feed, tagged with the feed's format.

    One pass over the messages: an equi-join with the feed list, which is a
    small configuration table and is broadcast after a size check.  Messages from exchanges that
    name no feed are left out; a repeated feed name does not repeat messages.
    Works on a batch or a streaming ``messages`` frame.
    """
    conf = feed_names(feeds).select(F.col("name").alias("_feed"), F.col("format").alias("_feed_format"))
    return messages.join(broadcast_if_small(conf), messages["exchange"] == conf["_feed"]).select(
        "seq", "exchange", F.col("_feed_format").alias("format"), "payload", "ingested_at"
    )


def read_feed(messages: DataFrame, feeds: DataFrame, feed: str) -> DataFrame:
    """The landed messages of one feed, tagged with its configured format.

    ``feed`` matches ``feeds.name`` and ``messages.exchange`` exactly; the
    filter on ``exchange`` reaches the Parquet scan.  The payload is passed
    through untouched.
    """
    return read_feeds(messages.filter(F.col("exchange") == feed), feeds.filter(F.col("name") == feed))


def union_feeds(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of per-feed frames; no order across feeds, nothing lost or added."""
    return reduce(DataFrame.unionByName, frames)


def check_feed_config(feeds: DataFrame) -> DataFrame:
    """One row per feed-list row with a problem: blank_name, blank_location,
    unknown_format (case-sensitive, untrimmed) or repeated_name (every row of a
    repeated name).  A clean list gives no rows."""
    # The feed list is a small configuration table; a window counts each name's rows.
    with_counts = feeds.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("name")))
    problem = (
        F.when(is_blank(F.col("name")), F.lit("blank_name"))
        .when(is_blank(F.col("location")), F.lit("blank_location"))
        .when(~F.coalesce(F.col("format").isin(*KNOWN_FORMATS), F.lit(False)), F.lit("unknown_format"))
        .when(F.col("_rows") > 1, F.lit("repeated_name"))
    )
    return with_counts.select("name", "format", problem.alias("problem")).filter(F.col("problem").isNotNull())


def require_known_formats(feeds: DataFrame, messages: DataFrame | None = None, extra: tuple[str, ...] = ()) -> None:
    """Fail, naming the format and the feed, if the feed list or any landed
    message uses a format this library cannot decode.

    Runs before any payload is read: the feed list is a small configuration
    table, and the message check scans only the ``exchange`` and ``format``
    columns and stops at the first offender.  ``extra`` names custom formats
    that are decoded alongside the built-in ones.
    """
    known = (*KNOWN_FORMATS, *extra)
    bad_feed = feeds.filter(~F.coalesce(F.col("format").isin(*known), F.lit(False))).select(
        "name", "format"
    ).limit(1).collect()
    if bad_feed:
        raise UnknownFormatError(f"unknown format {bad_feed[0]['format']!r} for feed {bad_feed[0]['name']!r}")
    if messages is not None and not messages.isStreaming:
        bad_msg = messages.filter(~F.coalesce(F.col("format").isin(*known), F.lit(False))).select(
            "exchange", "format"
        ).limit(1).collect()
        if bad_msg:
            raise UnknownFormatError(
                f"unknown format {bad_msg[0]['format']!r} for feed {bad_msg[0]['exchange']!r}"
            )
