"""Mixing of sources to target weights, by thresholds on document hashes that are found from histograms."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words: what ASCII white space separates.
WORD = r"[^\x20\x09-\x0D]+"
#: Bits of the hash that one histogram resolves, and number of histograms.
BITS, LEVELS = 12, 5
#: Sources up to which their thresholds, one short row each, are broadcast; more are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def word_count(text: str) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mixing_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3) -> DataFrame:
    """(source, source_size, target) for a table of (source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    the total by them.  A target stops at most_repeats times its source's size,
    and the excess is shared again by weight until none is above.

    With sources ordered by the share at which they reach their limit, those
    before some point get their limit and the others a common share per weight.
    """
    everywhere = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.array(*map(F.lit, weights))
    limits = sizes.withColumn("weight", F.get(turn, ((F.row_number().over(everywhere) - 1) % len(weights)))).withColumn(
        "limit", most_repeats * F.col("source_size")
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    before, onwards = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    share = (total - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(onwards)
    return (
        limits.withColumn("share", share).withColumn("open", F.col("limit") > F.col("share") * F.col("weight"))
        .withColumn("share", F.first(F.when(F.col("open"), F.col("share")), ignorenulls=True).over(by_limit.rowsBetween(Window.unboundedPreceding, 0)))
        .select("source", "source_size", F.coalesce(F.col("share") * F.col("weight"), "limit").cast("double").alias("target"))
    )


def mix(documents: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most_repeats: int = 3, seed: int = 17, key: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """The documents with size (in words), source_size, target (its source's) and repeats: how often the mix takes them.

    A source whose target is q times its size, and a bit, is taken q times in
    full, and once more those of its documents whose hash is below a threshold.
    The threshold is exact to one document: a histogram sums the words of every
    source by the leading bits of the hash, and only the bucket in which the
    budget ends is resolved by the bits that follow.  No document is sorted, and a
    larger budget keeps all that a smaller one takes.  Rows that agree in id and
    text share a hash, so they are taken or left together.

    Null sources form a source of their own, null texts have size 0, and null
    ids are hashed like any other.  A source without words has target 0, which
    all its documents fit into, so each is taken once.  Columns of the documents named like one of
    the four added are replaced.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key, text), 64 - BITS * LEVELS)
    rows = documents.select(F.col(source).alias("source"), word_count(text).alias("size"), hashed.alias("hash")).checkpoint()
    targets = mixing_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    edges = targets.withColumn("whole", whole.cast("int")).select(
        "*", (F.col("target") - F.col("whole") * F.col("source_size")).alias("left"), F.lit(0).cast("long").alias("threshold"), F.lit(0).cast("long").alias("at_edge")
    ).checkpoint()
    near = F.broadcast if edges.count() <= BROADCAST_SOURCES else lambda table: table
    for level in range(LEVELS):
        rest = BITS * (LEVELS - 1 - level)
        inside = F.expr(f"r.source <=> e.source and shiftright(r.hash, {rest + BITS}) = shiftright(e.threshold, {rest + BITS})")
        histogram = (
            rows.alias("r").join(near(edges.select("source", "threshold")).alias("e"), inside)
            .groupBy("r.source", F.shiftright("r.hash", rest).alias("bucket")).agg(F.sum("size").alias("words"))
        )
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        summed = histogram.withColumn("upto", upto).alias("h").join(near(edges.select("source", "left")).alias("e"), F.expr("h.source <=> e.source"))
        beyond = F.col("upto") > F.col("left")
        ends = summed.groupBy("h.source").agg(
            F.coalesce(F.min(F.when(beyond, F.col("bucket"))), F.max("bucket") + 1).alias("edge"),
            F.coalesce(F.max(F.when(~beyond, F.col("upto"))), F.lit(0)).alias("used"),
            F.min_by("words", F.when(beyond, F.col("bucket"))).alias("at_edge"),
        )
        edges = edges.alias("e").join(ends.alias("n"), F.expr("e.source <=> n.source"), "left").select(
            "e.source", "source_size", "target", "whole", (F.col("left") - F.coalesce("used", F.lit(0))).alias("left"), "n.at_edge",
            F.coalesce(F.shiftleft("edge", rest), "e.threshold").alias("threshold"),
        ).checkpoint()
    # The last bucket is one document: it is taken if that brings the source nearer to its target.
    edges = edges.withColumn("threshold", F.col("threshold") + F.coalesce(F.col("at_edge") < 2 * F.col("left"), F.lit(False)).cast("int"))
    joined = documents.drop("size", "source_size", "target", "repeats").withColumns({"size": word_count(text), "__hash": hashed}).alias("d").join(
        near(edges).alias("e"), F.expr(f"d.`{source}` <=> e.source"), "left"
    )
    repeats = F.least(F.col("e.whole") + (F.col("d.__hash") < F.col("e.threshold")).cast("int"), F.lit(most_repeats))
    return joined.select("d.*", "e.source_size", "e.target", repeats.alias("repeats")).drop("__hash")
