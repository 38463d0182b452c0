"""Mixing of sources to target weights: entropy balancing of document rates, rounded into copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.storage import kept

WORD = r"[^\x20\x09-\x0D]+"
MOST_COPIES = 3
GROUP_DOCS = 20_000
TOLERANCE = 1e-9


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: int = MOST_COPIES) -> DataFrame:
    """`source`, `source_size` and `target` for every source of `sizes` (source, size).

    Sources in code-point order, null last, take the weights in turn and share the total size. A
    target stops at `most` times its source's size and the excess is shared again by weight, so
    the others stand at one common level per weight: the highest that leaves no excess. One row
    per source passes through a single task.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sources.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.col("place") % len(weights))
    weighed = ranked.withColumn("weight", weight).withColumn("ceiling", F.lit(most) * F.col("source_size"))
    by_level = Window.orderBy(F.col("ceiling") / F.col("weight"), "place")
    everything = Window.partitionBy()
    stopped = F.coalesce(F.sum("ceiling").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sharing = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = weighed.withColumn("level", (F.sum("source_size").over(everything) - stopped) / sharing)
    return level.select("source", "source_size", F.least(
        F.col("ceiling").cast("double"), F.col("weight") * F.max("level").over(everything)).alias("target"))


def balanced_rates(sizes: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """`source`, `prior` and `rate` with sum(rate * size) equal to each source's target.

    Of all rates up to `most` that meet the targets, these are the closest to the priors in relative
    entropy (weighed by size): rate = min(most, prior * exp(dual)), with one dual variable for each
    source. Newton steps on exp(dual) approach the solution from below, since the total is concave
    in it; each step is one aggregation over the sizes grouped by source and prior.
    """
    own = Window.partitionBy("source")
    groups = sizes.groupBy("source", "prior").agg(F.sum("size").alias("size"))
    state = groups.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).where("size > 0")
    state = kept(state.select("source", "prior", "size", "target", (
        F.col("target") / F.sum(F.col("prior") * F.col("size")).over(own)).alias("tilt")))
    rate = F.least(F.lit(float(most)), F.col("prior") * F.col("tilt"))
    while True:
        slope = F.sum(F.when(F.col("prior") * F.col("tilt") < most, F.col("prior") * F.col("size")).otherwise(0.0)).over(own)
        short = F.col("target") - F.sum(rate * F.col("size")).over(own)
        measured = state.withColumns({"slope": slope, "short": short})
        state = kept(measured.withColumn("tilt", F.when(
            (F.col("slope") > 0) & (F.col("short") > 0), F.col("tilt") + F.col("short") / F.col("slope")).otherwise(F.col("tilt"))))
        gap = state.where("slope > 0").agg(F.max(F.col("short") / F.col("target"))).first()[0]
        state = state.drop("slope", "short")
        if gap is None or gap < TOLERANCE:
            return state.select("source", "prior", rate.alias("rate"))


def mixed(docs: DataFrame, weights: tuple[float, ...], most: int = MOST_COPIES, key: str = "doc_id",
          source: str = "source", text: str = "text") -> DataFrame:
    """How much of each document the mix takes: `key`, `size`, `source_size`, `target`, `rate`, `taken`.

    A document's prior rate is one over the number of rows with its text, so copies share the rate
    of one. Rates become whole copies by cumulative rounding over documents in order of size; then
    the largest documents of a group take up what is left to the group's share, so at most a few
    documents of each source have a partial copy. `taken` counts words, repeats included, and never
    exceeds `most` times the size. Large sources are rounded in hashed groups, each on its own.
    Equal input gives equal output. Null and blank texts have size 0 and are not taken; null sources
    count as one source; repeated keys are separate rows; other columns are not read.
    """
    sized = kept(docs.select(
        F.col(key).alias("doc"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"),
        F.xxhash64(text).alias("content")))
    copies = sized.groupBy("content").agg((F.lit(1.0) / F.count("*")).alias("prior"))
    sizes = sized.join(copies, "content")
    targets = kept(source_targets(sized, weights, most))
    rates = balanced_rates(sizes, targets, most)
    counts = sized.groupBy("source").agg(F.ceil(F.count("*") / GROUP_DOCS).alias("parts"))
    by_source = targets.join(counts.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
    rated = sizes.alias("s").join(
        rates.alias("r"), F.col("s.source").eqNullSafe(F.col("r.source")) & (F.col("s.prior") == F.col("r.prior")), "left"
    ).select("s.*", F.coalesce("rate", F.lit(0.0)).alias("rate"))
    placed = rated.join(by_source.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "part", F.expr("pmod(xxhash64(doc, content), parts)"))

    part = Window.partitionBy("source", "part")
    in_size = part.orderBy("size", "doc", "content")
    largest = part.orderBy(F.col("size").desc(), "doc", "content")
    so_far = F.sum("rate").over(in_size.rowsBetween(Window.unboundedPreceding, 0))
    rounded = placed.withColumn("so_far", so_far).withColumn(
        "copies", F.least(F.lit(most), F.floor(F.col("so_far") + 0.5) - F.floor(F.col("so_far") - F.col("rate") + 0.5)))
    missing = F.round(F.sum(F.col("rate") * F.col("size")).over(part)) - F.sum(F.col("copies") * F.col("size")).over(part)
    room = F.when(F.col("missing") > 0, (most - F.col("copies")) * F.col("size")).otherwise(F.col("copies") * F.col("size"))
    settled = rounded.withColumn("missing", missing.cast("long")).withColumn("room", room)
    used = F.coalesce(F.sum("room").over(largest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    change = F.greatest(F.lit(0), F.least("room", F.abs("missing") - F.col("used")))
    return settled.withColumn("used", used).select(
        F.col("doc").alias(key), "size", "source_size", "target", "rate",
        (F.col("copies") * F.col("size") + F.signum("missing") * change).cast("long").alias("taken"))


def first_words(text: Column, count: Column) -> Column:
    """The beginning of a text up to and with its `count`-th word."""
    pieces = F.split(text, r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])", -1)
    blank = F.when(F.coalesce(pieces[0].rlike(WORD), F.lit(True)), 0).otherwise(1)
    return F.concat_ws("", F.slice(pieces, 1, (count + blank).cast("int")))
