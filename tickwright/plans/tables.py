"""Loading the input tables of a job from one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.frames import spread_small_input
from tickwright.session import keep_code_compilable, use_utc
from tickwright.sources.feeds import read_table


class Inputs:
    """The four tables of a tick deployment, read lazily from ``tables_dir``.

    ``tables_dir`` holds ``feeds.parquet``, ``feed_messages.parquet``,
    ``stored_ticks.parquet`` and ``batch_log.parquet``.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = keep_code_compilable(use_utc(spark))
        self.dir = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}.parquet"

    @property
    def feeds(self) -> DataFrame:
        return read_table(self.spark, self.dir, "feeds")

    @property
    def messages(self) -> DataFrame:
        return spread_small_input(read_table(self.spark, self.dir, "feed_messages"))

    def sampled_messages(self, fraction: float, seed: int = 11) -> DataFrame:
        """A Bernoulli sample of the messages, taken right at the scan."""
        return read_table(self.spark, self.dir, "feed_messages").sample(fraction=fraction, seed=seed)

    @property
    def stored(self) -> DataFrame:
        return read_table(self.spark, self.dir, "stored_ticks")

    @property
    def batch_log(self) -> DataFrame:
        return read_table(self.spark, self.dir, "batch_log")
