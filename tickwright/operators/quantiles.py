"""Exact percentiles per group without holding any group in one task.

Spark's ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which fails when one group holds a large share of the
rows.  Here the values are sorted once across the cluster (range
partitioning splits a large group over many tasks), each row gets its
position from ``monotonically_increasing_id`` (partition index in the high
bits, row index in the low bits), and the sorted frame is checkpointed so
those positions stay fixed.  Small per-partition counts then locate the
order statistics, which are fetched by position.  Interpolation is linear
between the two nearest order statistics at position ``(n - 1) * p``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.frames import broadcast_if_small
from tickwright.session import work_root


def exact_percentiles(
    df: DataFrame, groups: Sequence[str], value: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """One row per group with a column per named percentile of ``value`` (nulls ignored)."""
    spark = df.sparkSession
    work_root(spark)
    groups = list(groups)
    vals = df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ordered = vals.orderBy(*groups, "_v").withColumn("_id", F.monotonically_increasing_id())
    fixed = ordered.checkpoint(eager=True)

    seg = fixed.groupBy(*groups, F.shiftright("_id", 33).alias("_pid")).agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_cnt")
    )
    by_group = Window.partitionBy(*groups)
    before = by_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    seg = seg.withColumns(
        {"_start": F.coalesce(F.sum("_cnt").over(before), F.lit(0)), "_n": F.sum("_cnt").over(by_group)}
    )

    wanted = F.array(
        *[F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("p")) for name, p in percentiles.items()]
    )
    totals = seg.select(*groups, "_n").dropDuplicates(groups)
    targets = (
        totals.select(*groups, "_n", F.inline(wanted))
        .withColumn("_pos", (F.col("_n") - 1) * F.col("p"))
        .withColumns({"_lo": F.floor("_pos").cast("long"), "_hi": F.ceil("_pos").cast("long")})
    )
    ranks = targets.select(*groups, "name", "_pos", "_lo", F.explode(F.array("_lo", "_hi")).alias("_rank")).dropDuplicates(
        [*groups, "name", "_rank"]
    )
    located = ranks.join(seg.drop("_n"), groups).filter(
        (F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_cnt"))
    ).select(*groups, "name", "_pos", "_lo", "_rank", (F.col("_first_id") + F.col("_rank") - F.col("_start")).alias("_id"))
    picked = fixed.select("_id", "_v").join(broadcast_if_small(located), "_id")
    per_name = picked.groupBy(*groups, "name", "_pos", "_lo").agg(
        F.min(F.when(F.col("_rank") == F.col("_lo"), F.col("_v"))).alias("_at_lo"),
        F.max(F.when(F.col("_rank") != F.col("_lo"), F.col("_v"))).alias("_at_hi"),
    )
    interpolated = per_name.select(
        *groups,
        "name",
        (
            F.col("_at_lo")
            + (F.col("_pos") - F.col("_lo")) * (F.coalesce(F.col("_at_hi"), F.col("_at_lo")) - F.col("_at_lo"))
        ).alias("_q"),
    )
    return interpolated.groupBy(*groups).pivot("name", list(percentiles)).agg(F.first("_q"))
