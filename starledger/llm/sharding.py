"""Random shards of a corpus by a two-pass external shuffle."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text in one bucket, which a task holds in memory while it shuffles it.
BUCKET_BYTES = 16 << 20
#: Buckets up to which their row counts, two numbers each, are broadcast; more are joined by a shuffle.
BROADCAST_BUCKETS = 100_000


def shuffle_into_shards(documents: DataFrame, folder: str, shards: int = 16, seed: int = 23, text: str = "text") -> DataFrame:
    """All rows in random order, dealt to shards 0 to shards - 1 whose row counts differ by one at most.

    Adds shard and slot, the row's position in its shard, gapless from 0.
    folder, which must not exist, receives the shuffled rows.

    The first pass scatters the rows over buckets by a seeded hash of their
    place in the table.  So buckets are equal in size whatever the rows hold, and
    repeated rows and null ids spread like others.  The second pass puts a bucket
    into table order, applies a seeded Fisher-Yates shuffle and writes it.  The
    order of all rows is that of the buckets, one after the other, and the shards
    take turns in it.  The table should be stored, not computed: a task that runs
    again must see the same rows in the same places.

    Null and empty texts are rows like others; an empty table gives no rows.
    Columns named shard or slot are replaced.
    """
    rows = documents.drop("shard", "slot")
    total = rows.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    buckets = ceil(total / BUCKET_BYTES) or 1
    placed = rows.select(F.monotonically_increasing_id().alias("place"), F.struct("*").alias("row"))
    scattered = placed.withColumn("bucket", F.pmod(F.xxhash64(F.lit(seed), "place"), F.lit(buckets)))
    shuffled = scattered.groupBy("bucket").agg(F.shuffle(F.sort_array(F.collect_list(F.struct("place", "row"))), seed).alias("rows"))
    shuffled.select("bucket", F.posexplode("rows").alias("position", "taken")).select("bucket", "position", "taken.row").write.parquet(folder)

    written = documents.sparkSession.read.parquet(folder)
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = written.groupBy("bucket").count().select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    starts = F.broadcast(starts) if buckets <= BROADCAST_BUCKETS else starts
    turn = F.col("start") + F.col("position")
    return written.join(starts, "bucket").select("row.*", (turn % shards).cast("int").alias("shard"), F.floor(turn / shards).alias("slot"))
