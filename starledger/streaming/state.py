"""Running totals per key of a stream, held in Spark's state store or added up when they are read.

Every micro-batch writes the keys it changes, with their new totals, to a
partition of its own.  A batch that is replayed after a stop writes the same rows
to the same partition, so nothing is lost or counted twice.  What a batch costs
depends on its lines, not on the history: the state store has the earlier totals.
The current table is the latest row of each key.  Reports, which count many values
for each key, store what each micro-batch contributes instead.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.operators.dimensions import count_values
from starledger.sources.sinks import write_replacing_partitions
from starledger.sources.tables import read_or_empty
from starledger.streaming.runner import run_available


def write_batch(rows: DataFrame, batch_id: int, target: str) -> None:
    """Store the rows of a micro-batch in its own partition of the target, in few files."""
    write_replacing_partitions(rows.hint("rebalance").withColumn("batch", F.lit(batch_id).cast("long")), os.path.join(target, "rows"), ["batch"])


def read_batches(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The rows of all micro-batches, each with its batch."""
    return read_or_empty(spark, os.path.join(target, "rows"), T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))


def latest(rows: DataFrame, key: str) -> DataFrame:
    """The row that the last batch to change a key has written, for each key."""
    others = [c for c in rows.columns if c not in (key, "batch")]
    return rows.groupBy(key).agg(F.max_by(F.struct(*others), "batch").alias("row")).select(key, "row.*")


def keep_totals(spark: SparkSession, lines: DataFrame, target: str, key: str, measures: Mapping[str, Column], distinct: Mapping[str, str] | None = None) -> DataFrame:
    """Bring the totals in ``target`` up to date with the streamed lines; returns one row per key.

    ``measures`` are aggregates by name, and ``distinct`` maps a name to the
    column whose different non-null values it counts.  These are counted by a
    stream of their own, whose state holds each value of a key once.
    """
    streams = {"totals": lines.groupBy(key).agg(*(measure.alias(name) for name, measure in measures.items()))}
    if distinct:
        values = F.array(*(F.struct(F.lit(name).alias("name"), F.col(column).cast("string").alias("value")) for name, column in distinct.items()))
        pairs = lines.select(key, F.explode(values).alias("seen")).select(key, "seen.name", "seen.value").where("value is not null")
        streams["distinct"] = pairs.dropDuplicates().groupBy(key).agg(*(F.count_if(F.col("name") == name).alias(name) for name in distinct))
    run_available({
        os.path.join(target, part): (stream, lambda rows, batch_id, part=part: write_batch(rows, batch_id, os.path.join(target, part)))
        for part, stream in streams.items()
    }, "update")
    found = {part: latest(read_batches(spark, os.path.join(target, part), stream.schema), key) for part, stream in streams.items()}
    if not distinct:
        return found["totals"]
    totals, counts = found["totals"].alias("t"), found["distinct"].alias("c")
    return totals.join(counts, F.col(f"t.{key}").eqNullSafe(F.col(f"c.{key}")), "left").select("t.*", *(F.coalesce(f"c.{name}", F.lit(0)).alias(name) for name in distinct))


def keep_contributions(
    spark: SparkSession, lines: DataFrame, target: str, key: str, measures: Mapping[str, tuple[Callable, str | Column]], distinct: Mapping[str, str]
) -> DataFrame:
    """Add what the streamed lines contribute to each key's totals to ``target``; returns the totals, one row per key.

    ``measures`` maps a name to an aggregate function that also merges its own
    results (sum, min or max) and its column.  ``distinct`` maps a name to the
    column whose different non-null values it counts.  A micro-batch stores one row
    for each key that it changes, and each of its values once.  Values seen before
    are recognised when the totals are read, in one pass over all of them: looking up
    each value in a state store as it arrives takes several times as long.
    """
    totals = lambda rows: rows.groupBy(key).agg(*(merge(column).alias(name) for name, (merge, column) in measures.items()))
    values = lambda rows, column: rows.select(key, column).where(F.col(column).isNotNull()).distinct()
    folder = lambda part: os.path.join(target, "contributions", part)

    def on_batch(rows: DataFrame, batch_id: int) -> None:
        write_batch(totals(rows), batch_id, folder("totals"))
        for name, column in distinct.items():
            write_batch(values(rows, column), batch_id, folder(name))

    run_available({folder("progress"): (lines, on_batch)})
    found = read_batches(spark, folder("totals"), totals(lines).schema).groupBy(key).agg(*(merge(name).alias(name) for name, (merge, _) in measures.items()))
    for name, column in distinct.items():
        counts = count_values(read_batches(spark, folder(name), values(lines, column).schema), key, column, "_count").withColumnRenamed(key, "_key")
        found = found.join(counts, found[key].eqNullSafe(counts["_key"]), "left").select(*found.columns, F.coalesce("_count", F.lit(0)).alias(name))
    return found
