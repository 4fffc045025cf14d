"""Dropping repeated deliveries from the incoming stream of order lines.

Lines arrive in ``loaded_at`` order and a repeated delivery of a line arrives
within ``lookback`` of the first.  Each micro-batch keeps the earliest
delivery of each line it holds, removes lines that earlier batches have
written in that time, and writes the rest to a partition of its own, which a
replay replaces.  The comparison never looks at the order date, so a line is
never dropped for being late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.plans.warehouse import new_lines
from starledger.sources.schemas import FACT_COLUMNS, FACT_SALES_SCHEMA
from starledger.streaming.runner import run_available
from starledger.streaming.state import read_batches, write_batch

DEFAULT_LOOKBACK = dt.timedelta(days=10)


def stream_dedup_fact_sales(spark: SparkSession, lines: DataFrame, target: str, lookback: dt.timedelta = DEFAULT_LOOKBACK) -> DataFrame:
    """Write each distinct line once, with its earliest loaded_at, to ``target``; return all lines written."""

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        first = batch.agg(F.min("loaded_at")).first()[0]
        if first is not None:
            written = read_batches(spark, target, FACT_SALES_SCHEMA).where((F.col("batch") < batch_id) & (F.col("loaded_at") >= F.lit(first - lookback)))
            write_batch(new_lines(batch, written), batch_id, target)

    run_available({target: (lines, on_batch)})
    return read_batches(spark, target, FACT_SALES_SCHEMA).select(*FACT_COLUMNS)
