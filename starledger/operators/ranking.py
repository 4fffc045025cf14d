"""Positions in a total order, without bringing all rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.session import shared_root


def with_position(rows: DataFrame, *order: str | Column) -> DataFrame:
    """The rows with a column position, counted from 1 in the given order.

    Each partition of a distributed sort numbers its own rows, and the sizes of
    the partitions before it are added.  The sorted rows are checkpointed, so
    both steps see the same partitions.
    """
    shared_root(rows.sparkSession)
    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = rows.orderBy(*order).select("*", F.spark_partition_id().alias("part"), in_part.alias("in_part")).checkpoint()
    # One row per partition.
    sizes = numbered.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    return numbered.join(F.broadcast(starts), "part").withColumn("position", F.col("start") + F.col("in_part") + 1).drop("part", "in_part", "start")
