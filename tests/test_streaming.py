"""Streams over several micro-batches, with a stop and restart in the middle.

The tests split the order lines into files in ``loaded_at`` order, feed the
first half, stop, add the rest and restart; the final result must equal the
batch analysis over all lines.
"""

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starledger.plans import cumulative, quality, reports, trends
from starledger.sources.tables import load_star, table_path
from starledger.streaming import crossing, dedup, runner, state, totals
from starledger.streaming import reports as stream_reports

PIECES = 4


def landing_files(folder: str, pieces: int = PIECES) -> list[pa.Table]:
    table = pq.read_table(table_path(folder, "fact_sales")).sort_by("loaded_at")
    size = -(-table.num_rows // pieces)
    return [table.slice(i * size, size) for i in range(pieces)]


def feed(landing: str, chunks, start: int) -> None:
    for i, chunk in enumerate(chunks, start):
        pq.write_table(chunk, os.path.join(landing, f"fact_sales-{i:04d}.parquet"))


def run_in_two_halves(spark, folder, start_stream):
    chunks = landing_files(folder)
    landing = tempfile.mkdtemp(prefix="starledger-landing-")
    target = os.path.join(tempfile.mkdtemp(prefix="starledger-stream-"), "target")
    feed(landing, chunks[:2], 0)
    start_stream(runner.read_fact_stream(spark, landing, max_files_per_trigger=1), target)
    feed(landing, chunks[2:], 2)
    result = start_stream(runner.read_fact_stream(spark, landing, max_files_per_trigger=1), target)
    return result, target


def same_bag(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def star(spark, sf0001):
    return load_star(spark, sf0001)


def test_sales_by_month_stream(spark, sf0001, star):
    result, target = run_in_two_halves(spark, sf0001, lambda s, t: totals.stream_sales_by_month(spark, s, t))
    same_bag(result, trends.sales_by_month(star.sales))
    # Every micro-batch has left its own rows, and only of months that it changed.
    written = spark.read.parquet(f"{target}/totals/rows")
    assert written.select("batch").distinct().count() == PIECES and written.count() < PIECES * result.count()


def test_customer_totals_stream(spark, sf0001, star):
    result, _ = run_in_two_halves(spark, sf0001, lambda s, t: totals.stream_customer_totals(spark, s, t))
    want = star.sales.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_number").alias("total_orders"),
        F.sum("quantity").alias("total_quantity"),
        F.sum("sales_amount").alias("total_sales"),
        F.max("order_date").alias("last_order_date"),
    )
    same_bag(result, want)


def test_late_arrivals_stream(spark, sf0001, star):
    result, _ = run_in_two_halves(spark, sf0001, lambda s, t: totals.stream_late_arrivals(spark, s, t))
    dated = star.sales.where(F.col("order_date").isNotNull())
    assert result.count() == dated.select(trends.month_start("order_date")).distinct().count()
    assert result.agg(F.sum("lines")).first()[0] == dated.count()
    late = dated.where(quality.is_late()).count()
    assert result.agg(F.sum("late_lines")).first()[0] == late


def test_dedup_stream(spark, sf0001, star):
    result, _ = run_in_two_halves(spark, sf0001, lambda s, t: dedup.stream_dedup_fact_sales(spark, s, t))
    same_bag(result, quality.dedup_fact_sales(star.sales).select(*star.sales.columns))


def test_report_streams(spark, sf0001, star):
    # The stream is resumed on a later day: the report is that day's, for all customers.
    days = iter([dt.date(2014, 7, 1), dt.date(2016, 7, 1)])
    result, _ = run_in_two_halves(
        spark, sf0001, lambda s, t: stream_reports.stream_customer_report(spark, s, star.customers, t, as_of=next(days))
    )
    same_bag(result, reports.customer_report(star.sales, star.customers, dt.date(2016, 7, 1)))
    result, _ = run_in_two_halves(
        spark, sf0001, lambda s, t: stream_reports.stream_product_report(spark, s, star.products, t)
    )
    same_bag(result, reports.product_report(star.sales, star.products))


def test_threshold_crossing_stream(spark, sf0001, star):
    result, target = run_in_two_halves(
        spark, sf0001, lambda s, t: crossing.stream_customer_threshold_crossing(spark, s, t)
    )
    same_bag(result, cumulative.customer_threshold_date(star.sales))
    alerts = crossing.read_alerts(spark, target)
    assert alerts.where(F.col("alert") == "crossed").count() >= result.count()


def test_crossing_is_revised_by_late_lines(spark):
    schema = pa.schema([
        ("order_number", pa.string()), ("product_key", pa.int64()), ("customer_key", pa.int64()),
        ("order_date", pa.date32()), ("shipping_date", pa.date32()), ("due_date", pa.date32()),
        ("sales_amount", pa.decimal128(18, 2)), ("quantity", pa.int32()), ("price", pa.decimal128(18, 2)),
        ("loaded_at", pa.timestamp("us", tz="UTC")),
    ])

    def lines(*rows):
        # Order lines made up for the test: (order, date, amount, load day).
        cols = list(zip(*[
            (o, 1, 7, dt.date.fromisoformat(d), None, None, Decimal(a), 1, Decimal(a), dt.datetime(2020, 2, day, tzinfo=dt.timezone.utc))
            for o, d, a, day in rows
        ]))
        return pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)

    landing = tempfile.mkdtemp(prefix="starledger-landing-")
    target = os.path.join(tempfile.mkdtemp(prefix="starledger-cross-"), "t")
    feed(landing, [lines(("A", "2020-01-10", "6000.00", 1), ("B", "2020-01-20", "5000.00", 1))], 0)
    feed(landing, [lines(("C", "2020-01-05", "5000.00", 2))], 1)
    feed(landing, [lines(("D", "2020-01-01", "-3000.00", 3))], 2)
    out = crossing.stream_customer_threshold_crossing(spark, runner.read_fact_stream(spark, landing, 1), target)
    assert [tuple(r) for r in out.collect()] == [(7, dt.date(2020, 1, 20))]
    alerts = [(r["alert"], r["min_date"]) for r in crossing.read_alerts(spark, target).orderBy("batch").collect()]
    assert alerts == [("crossed", dt.date(2020, 1, 20)), ("revised", dt.date(2020, 1, 10)), ("revised", dt.date(2020, 1, 20))]


def test_undated_and_unnamed_spend_can_cross(spark, star):
    rows = star.sales.where("order_number = 'none'")
    line = lambda customer, day, amount: spark.createDataFrame([("A", 1, customer, day, None, None, Decimal(amount), 1, None, dt.datetime(2020, 1, 1))], star.sales.schema)
    landing, target = (os.path.join(tempfile.mkdtemp(prefix="starledger-odd-"), "t") for _ in range(2))
    for made in (line(None, dt.date(2020, 1, 1), "10000.00"), line(5, dt.date(2020, 1, 1), "9999.99"), line(5, None, "0.01")):
        rows = rows.union(made)
    rows.write.parquet(landing)
    out = crossing.stream_customer_threshold_crossing(spark, runner.read_fact_stream(spark, landing), target)
    assert {tuple(r) for r in out.collect()} == {(None, dt.date(2020, 1, 1)), (5, None)}


def test_replayed_batch_changes_nothing(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="starledger-replay-"), "t")
    table = lambda *rows: spark.createDataFrame(rows, "k string, n long")
    current = lambda: {tuple(r) for r in state.latest(state.read_batches(spark, target, table(("a", 1)).schema), "k").collect()}
    assert current() == set()
    state.write_batch(table(("a", 1), ("b", 1)), 0, target)
    for _ in range(2):
        state.write_batch(table(("b", 2), (None, 5)), 1, target)
        assert current() == {("a", 1), ("b", 2), (None, 5)}
        assert spark.read.parquet(f"{target}/rows").count() == 4
