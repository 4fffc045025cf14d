"""Baskets, recommendations, repurchase scores, margins, the cube and segment moves: hand-worked rows, brute force and held-out quality."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starledger.operators.ranking import with_position
from starledger.plans import baskets, cube, migration, profit, repurchase
from starledger.sources.tables import load_star
from tests.fixtures import edge_star
from tests.values import assert_rows, by_key, rows

CUTOFF = dt.date(2014, 4, 1)


@pytest.fixture(scope="module")
def star(spark):
    return edge_star(spark)


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return load_star(spark, sf001)


def test_profit(star):
    assert_rows(by_key(rows(profit.product_profitability(star.sales, star.products))), by_key([
        (10, "Frame", "Bikes", 2, 0, 50000, 13000, 37000, 74.0),
        (11, "Frame", "Bikes", 2, 0, 50001, 11011, 38990, 77.9784404311914),
        (12, "Pedal", None, 3, 0, 18000, 1800, 16200, 90.0),
        (13, "Cap", "Clothing", 2, 0, 1009, 2000, -991, -98.2160555004955),
        (14, "Lock", "Accessories", 1, 1, None, None, None, None),
        (98, None, None, 1, 1, None, None, None, None),
        (99, None, None, 1, 1, None, None, None, None),
    ]))


def test_cube_totals(star):
    cells = cube.sales_cube(star.sales, star.customers, star.products)
    assert_rows(rows(cells.where("month_total and category_total and country_total").drop("month_total", "category_total", "country_total")), [
        (None, None, None, 119110, 48, 11, 8),
    ])
    # One order holds a bicycle and a pedal, so it counts in two categories.
    assert by_key(rows(cells.where("order_month = '2012-01-01' and country_total"), "category", "total_orders")) == by_key([
        (None, 2), (None, 1), ("Bikes", 1), ("Clothing", 1),
    ])


def test_segment_moves(star):
    moves = {(str(r[0])[:7], r[1], r[2]): r[3] for r in migration.customer_segment_migration(star.sales).collect()}
    assert {k: n for k, n in moves.items() if k[0] in ("2011-01", "2011-02", "2012-01", "2013-01", "2014-01")} == {
        ("2011-01", None, "New"): 1,
        ("2011-02", "New", "New"): 1,
        ("2012-01", "New", "Regular"): 1,
        ("2012-01", None, "New"): 1,
        ("2013-01", "New", "VIP"): 1,
        ("2013-01", "New", "New"): 1,
        ("2013-01", "Regular", "Regular"): 1,
        ("2014-01", None, "New"): 1,
        ("2014-01", "New", "New"): 4,
        ("2014-01", "Regular", "Regular"): 1,
        ("2014-01", "VIP", "VIP"): 1,
    }


def test_pairs_in_one_order(star):
    repeated = star.sales.union(star.sales)
    assert_rows(rows(baskets.products_bought_together(repeated, star.products)), [(10, 12, "Frame", "Pedal", 1, 2, 3, 11 / 6)])


def test_positions_over_many_partitions(spark):
    placed = with_position(spark.range(1000).repartition(7), F.desc("id"))
    assert placed.where("position <> 1000 - id").count() == 0 and placed.count() == 1000


def test_recommendations_are_all_new_and_as_many_as_there_are(star):
    got = baskets.customer_product_recommendations(star.sales, star.products, k=3).collect()
    bought = {(r["customer_key"], r["product_key"]) for r in star.sales.collect()}
    offered = {10, 11, 12, 13, 14}
    for customer in {c for c, _ in bought}:
        mine = sorted((r["rank"], r["product_key"], r["score"]) for r in got if r["customer_key"] == customer)
        fresh = {p for p in offered if (customer, p) not in bought}
        assert [r[0] for r in mine] == list(range(1, min(3, len(fresh)) + 1))
        assert len({r[1] for r in mine}) == len(mine) and {r[1] for r in mine} <= fresh
        assert [r[2] for r in mine] == sorted((r[2] for r in mine), reverse=True)


def test_recommended_products_are_bought_more_often_than_others(stored):
    before, after = stored.sales.where(F.col("order_date") < CUTOFF), stored.sales.where(F.col("order_date") >= CUTOFF)
    later = after.select("customer_key", "product_key", F.lit(1).alias("hit")).distinct()
    share = lambda pairs: pairs.join(later, ["customer_key", "product_key"], "left").agg(F.avg(F.coalesce("hit", F.lit(0)))).first()[0]
    known = before.where("customer_key is not null").join(stored.products.select("product_key"), "product_key", "left_semi")
    every = known.select("customer_key").distinct().crossJoin(known.select("product_key").distinct()).join(known, ["customer_key", "product_key"], "left_anti")
    assert share(baskets.customer_product_recommendations(before, stored.products)) >= 1.2 * share(every)


def test_repurchase_scores_rank_at_least_as_well_as_the_number_of_orders(stored):
    before = stored.sales.where(F.col("order_date") < CUTOFF)
    orders = before.groupBy("customer_key").agg(F.count_distinct("order_number").alias("orders"))
    table = repurchase.customer_repurchase_scores(stored.sales).join(orders, "customer_key").toPandas()
    assert len(table) == orders.where("customer_key is not null").count() and table["score"].between(0, 1).all()

    def ordered_right(score):
        ranks, yes = table[score].rank(), table["ordered_after"]
        return (ranks[yes].sum() - yes.sum() * (yes.sum() + 1) / 2) / (yes.sum() * (~yes).sum())

    assert ordered_right("score") >= ordered_right("orders") - 0.03


def test_repurchase_scores_see_no_later_order(stored):
    before = stored.sales.where(F.col("order_date") < CUTOFF)
    full, cut = (repurchase.customer_repurchase_scores(s).select("customer_key", F.col("score").alias(n)) for s, n in ((stored.sales, "a"), (before, "b")))
    assert full.join(cut, "customer_key").where("abs(a - b) > 0.01").count() == 0 and full.count() == cut.count()


def test_repurchase_scores_without_anything_to_learn(star):
    assert repurchase.customer_repurchase_scores(star.sales.limit(0)).count() == 0
    few = repurchase.customer_repurchase_scores(star.sales, dt.date(2012, 2, 1), 30).collect()
    assert {r["customer_key"]: r["ordered_after"] for r in few} == {1: False, 2: False}
    assert all(0 <= r["score"] <= 1 for r in few)
