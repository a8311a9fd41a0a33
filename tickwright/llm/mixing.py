"""Mixing sources to target weights with weighted sampling by exponential keys.

Every source gets a budget of words.  Budgets above a source's own size are
first met by complete passes over it; the rest is a sample: each document draws
an exponential key divided by its quality weight, and documents are taken in
ascending order of their keys until the words are used up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.functions.frames import broadcast_if_small
from tickwright.llm.frames import saved

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2
SEED = 20_017
KEY_BUCKETS = 4096


def prose_weight(text: Column, words: Column) -> Column:
    """Quality weight of a text: 1 where words are about as long as in prose, a quarter elsewhere."""
    return F.when((F.length(text) / words).between(4.5, 8.5), 1.0).otherwise(0.25)


def draws(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``__size`` in words, its ``__draw`` (a hash) and the exponential ``__key`` made from it."""
    text = F.coalesce("text", F.lit(""))
    sized = docs.withColumn("__size", F.regexp_count(text, F.lit(WORD)).cast("long")).withColumn(
        "__draw", F.xxhash64(F.lit(SEED), "doc_id", "text")
    )
    uniform = (F.shiftrightunsigned("__draw", 11) + 0.5) / float(1 << 53)
    return sized.withColumn("__key", -F.log(uniform) / prose_weight(text, F.greatest("__size", F.lit(1))))


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to ``sizes(source, source_size)``, one row per source.

    Sources ordered by name, null last, weigh ``weights`` in turn.  The budget is
    shared by weight, and what would exceed ``max_epochs`` passes over a source
    goes to the others.  Sources are visited in the order in which a rising share
    per weight fills them, so one pass finds where it stops.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), place))
    filled = weighed.withColumn("most", F.col("source_size") * float(max_epochs)).withColumn(
        "full_at", F.col("most") / F.col("weight")
    )
    rising = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, -1))
    left = F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing))
    budget = F.sum("source_size").over(every) * float(total_share)
    level = filled.withColumn("level", (budget - F.coalesce(before, F.lit(0.0))) / left)
    share = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(every)
    target = F.least(F.col("most"), F.coalesce(share * F.col("weight"), F.col("most")))
    return level.select("source", "source_size", target.alias("target"))


def with_source(df: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
    """Join by source, where null is a source too."""
    other = other.withColumnRenamed("source", "__source")
    return df.join(other, F.col("source").eqNullSafe(F.col("__source")), how).drop("__source")


def sample_cuts(keys: DataFrame, targets: DataFrame) -> DataFrame:
    """Where each source's sample ends: adds ``epochs`` and ``cut(key, draw)``, the last document, with ``cut_words`` of it.

    Repeated rows share a key: there are ``copies`` of the last document, which give ``cut_words`` together.
    Word counts per bucket of keys show which bucket the budget ends in, and only
    that bucket's documents are sorted.
    """
    words = F.round("target").cast("long")
    budgets = targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide(words, F.col("source_size"))), F.lit(0)).cast("long"))
    budgets = budgets.withColumn("rest", words - F.col("epochs") * F.col("source_size"))
    bucket = F.floor((1 - F.exp(-F.col("__key"))) * KEY_BUCKETS)
    keys = keys.filter("__size > 0").withColumn("bucket", bucket)
    by_bucket = Window.partitionBy("source").orderBy("bucket")
    sums = keys.groupBy("source", "bucket").agg(F.sum("__size").alias("words"))
    sums = sums.withColumn("before", F.sum("words").over(by_bucket) - F.col("words"))
    last = with_source(sums, budgets).filter("before < rest AND before + words >= rest")
    last = broadcast_if_small(last.select("source", F.col("bucket").alias("last"), "before", "rest"))
    inside = with_source(keys, last).filter("bucket = last")
    by_key = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.groupBy("source", F.struct("__key", "__draw").alias("key"), "before", "rest").agg(
        F.sum("__size").alias("words"), F.count("*").alias("copies")
    )
    inside = inside.withColumn("start", F.col("before") + F.coalesce(F.sum("words").over(by_key), F.lit(0)))
    cuts = inside.filter("start < rest AND start + words >= rest").select(
        "source", F.col("key").alias("cut"), (F.col("rest") - F.col("start")).alias("cut_words"), "copies"
    )
    return with_source(budgets, cuts, "left")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``taken``, the words the mix takes from each document.

    ``taken`` counts repeats.  The document at which a source's budget runs out
    gives only the words that are left, so each source meets its target to the
    word.  Sizes are words between white space; null and empty texts have none and
    give none, and neither does a source without any.  A null source is a source of its own.  Equal rows are drawn together;
    where the budget runs out among them, they give their words one after another.  A second run over the same rows takes the same words.  The new columns
    replace columns of the same name; an empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c not in ("size", "source_size", "target", "taken")]
    drawn = draws(docs.select(*columns))
    keys = saved(drawn.select("source", "__size", "__key", "__draw"), "mix-keys")
    sizes = keys.groupBy("source").agg(F.sum("__size").alias("source_size"))
    targets = saved(source_targets(sizes, weights, total_share, max_epochs), "mix-targets")
    cuts = saved(sample_cuts(keys, targets), "mix-cuts")
    own, mix = F.struct("__key", "__draw"), F.struct(*(c for c in cuts.columns if c != "source")).alias("__mix")
    placed = with_source(drawn, broadcast_if_small(cuts.select("source", mix))).withColumn("__before", F.lit(0).cast("long"))
    mix = F.col("__mix")
    if not cuts.filter("copies > 1").isEmpty():
        last = own.eqNullSafe(mix["cut"])
        earlier = Window.partitionBy("source").orderBy("__draw").rowsBetween(Window.unboundedPreceding, -1)
        copies = placed.filter(last).withColumn("__before", F.coalesce(F.sum("__size").over(earlier), F.lit(0)))
        placed = placed.filter(~last).unionByName(copies)
    left = F.greatest(mix["cut_words"] - F.col("__before"), F.lit(0))
    part = F.when(own < mix["cut"], F.col("__size")).when(own == mix["cut"], F.least("__size", left)).otherwise(0)
    taken = mix["epochs"] * F.col("__size") + part
    return placed.select(
        *columns, F.col("__size").alias("size"), mix["source_size"].alias("source_size"), mix["target"].alias("target"),
        taken.cast("long").alias("taken"),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix: repeated as often as they are taken, the last one of a source cut to its share."""
    others = [c for c in docs.columns if c != "text"]
    copies = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size")))
    mixed = mix_sources(docs.withColumn("__row", F.struct(*others))).filter("taken > 0").withColumn("__copy", F.explode(copies))
    words = F.col("taken") - (F.col("__copy") - 1) * F.col("size")
    parts = F.split("text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(words >= F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(parts, 1, words.cast("int")), ""))
    return mixed.select(text.alias("text"), *(F.col("__row")[c].alias(c) for c in others)).select(docs.columns)


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Size, source target and words taken for every document."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )
