"""Reading order lines as a stream and running streams to completion."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starledger.sources.schemas import FACT_SALES_SCHEMA


def read_fact_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Order lines arriving as Parquet files under ``path``, typed by the declared schema."""
    reader = spark.readStream.schema(FACT_SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


#: State is kept on local disk, with a bounded share of memory, so that its size isn't limited by the executors' heap.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Settings of the session for a while; afterwards it has its own again."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def run_available(streams: Mapping[str, tuple[DataFrame, Callable[[DataFrame, int], None]]], output_mode: str = "append") -> None:
    """Process everything available now, side by side, then stop.

    Maps each stream's folder to the stream and what to do with its
    micro-batches.  Progress is kept in a checkpoint in that folder, so the
    next run resumes after the last completed micro-batch.
    """
    spark = next(iter(streams.values()))[0].sparkSession
    with configured(spark, STATE_STORE):
        queries = [
            stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
            .option("checkpointLocation", os.path.join(folder, "_checkpoint")).trigger(availableNow=True).start()
            for folder, (stream, on_batch) in streams.items()
        ]
        for query in queries:
            query.awaitTermination()
