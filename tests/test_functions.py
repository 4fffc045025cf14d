"""Column functions: calendar arithmetic, names, labels and exact rounding."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from starledger.functions import calendar, labels, names, ratios
from starledger.operators.history import compare_with_history
from starledger.operators.running import with_running_total
from starledger.sources.schemas import FACT_SALES_SCHEMA


def completed_months_by_stepping(start: dt.date, end: dt.date) -> int:
    """Brute force: step whole months from the earlier date while the later one is not passed."""
    sign = 1
    if end < start:
        start, end, sign = end, start, -1
    months = 0
    while True:
        y, mo = divmod(start.month - 1 + months + 1, 12)
        nxt = (start.year + y, mo + 1, start.day)
        if nxt > (end.year, end.month, end.day):
            return sign * months
        months += 1


def test_completed_months_cases(spark):
    df = spark.createDataFrame(
        [(dt.date(2013, 1, 31), dt.date(2013, 2, 28)), (dt.date(2012, 2, 29), dt.date(2013, 2, 28)),
         (dt.date(2013, 3, 15), dt.date(2013, 1, 20)), (dt.date(2011, 1, 1), dt.date(2011, 1, 1))],
        "a date, b date",
    )
    got = [r[0] for r in df.select(calendar.completed_months("a", "b")).collect()]
    assert got == [0, 11, -1, 0]


def test_completed_months_against_stepping(spark):
    rng = random.Random(11)
    base = dt.date(1990, 1, 1)
    pairs = [(base + dt.timedelta(rng.randrange(0, 12000)), base + dt.timedelta(rng.randrange(0, 12000)))
             for _ in range(3000)]
    pairs += [(dt.date(2012, 1, 31), dt.date(2012, 2, 29)), (dt.date(2012, 2, 29), dt.date(2016, 2, 29))]
    df = spark.createDataFrame(pairs, "a date, b date")
    got = df.select("a", "b", calendar.completed_months("a", "b").alias("m")).collect()
    for r in got:
        assert r["m"] == completed_months_by_stepping(r["a"], r["b"]), (r["a"], r["b"], r["m"])


def test_age_is_negative_before_birth_and_null_without_birthdate(spark):
    df = spark.createDataFrame([(dt.date(1964, 2, 29),), (dt.date(2020, 5, 1),), (None,)], "b date")
    got = [r[0] for r in df.select(calendar.age_years("b", dt.date(2014, 2, 28))).collect()]
    assert got == [49, -6, None]


def test_month_label_and_utc_date(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [(dt.date(2013, 1, 5), dt.datetime(2013, 1, 1, 1, 30, tzinfo=dt.timezone.utc))], "d date, t timestamp"
        )
        r = df.select(calendar.month_label("d"), calendar.utc_date("t")).first()
        assert r[0] == "2013-jan"
        assert r[1] == dt.date(2013, 1, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_full_name_keeps_the_space(spark):
    df = spark.createDataFrame([("A", None), (None, None), (" Bo", "Li "), ("", "X")], "f string, l string")
    got = [r[0] for r in df.select(names.full_name("f", "l")).collect()]
    assert got == ["A ", " ", " Bo Li ", " X"]


def test_labels_fall_through_on_null(spark):
    df = spark.createDataFrame([(None,), (Decimal("100.00"),), (Decimal("500.00"),), (Decimal("1000.00"),), (Decimal("99.99"),)], "c decimal(18,2)")
    got = [r[0] for r in df.select(labels.cost_range("c")).collect()]
    assert got == ["Above 1000", "100-500", "100-500", "500-1000", "below 100"]
    ages = spark.createDataFrame([(None,), (19,), (20,), (49,), (50,), (-3,)], "a int")
    assert [r[0] for r in ages.select(labels.age_group("a")).collect()] == [
        "50 and above", "Under 20", "20-29", "40-49", "50 and above", "Under 20"]


def test_round_half_away_is_exact(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"), Decimal("8.00")), (Decimal("-1.00"), Decimal("8.00")), (Decimal("1.00"), Decimal("3.00")),
         (Decimal("5.00"), Decimal("0.00")), (None, Decimal("1.00"))],
        "n decimal(18,2), d decimal(18,2)",
    )
    got = [r[0] for r in df.select(ratios.round_half_away_ratio("n", "d", 100, 2)).collect()]
    assert got == [12.5, -12.5, 33.33, None, None]


def test_running_total_orders_undated_last_and_shares_ties(spark):
    rows = [("O1", 1, 7, dt.date(2020, 1, 1), Decimal(1)), ("O2", 1, 7, dt.date(2020, 1, 1), Decimal(2)),
            ("O3", 1, 7, dt.date(2020, 1, 2), Decimal(4)), ("O4", 1, 7, None, Decimal(8)),
            ("O5", 1, None, None, None)]
    full = [(o, p, c, d, None, None, a, 1, a, dt.datetime(2020, 2, 1)) for o, p, c, d, a in rows]
    df = spark.createDataFrame(full, FACT_SALES_SCHEMA)
    got = {r["order_number"]: r["total"] for r in with_running_total(df).collect()}
    assert got == {"O1": 3, "O2": 3, "O3": 7, "O4": 15, "O5": None}


def test_lag_keeps_null_previous_values(spark):
    df = spark.createDataFrame([("s", 1, None), ("s", 2, Decimal(5)), ("s", 3, Decimal(6))], "s string, y int, v decimal(28,2)")
    got = [r["prev_sales"] for r in compare_with_history(df, "s", "y", "v").orderBy("y").collect()]
    assert got == [0, None, 5]
