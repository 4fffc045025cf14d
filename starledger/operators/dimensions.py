"""Attaching dimension attributes to order lines.

Every join is a left outer equi-join from the fact side to one dimension on
its surrogate key.  The join names the dimension's key separately, so lines
whose key is null or missing from the dimension carry a null dimension key
and merge into one group when grouped by it.

No broadcast is forced: dimensions grow with the data, so the planner picks a
broadcast-hash join when the dimension is under
``spark.sql.autoBroadcastJoinThreshold`` (by file statistics, or by the exact
runtime size under adaptive execution) and a sort-merge join otherwise, where
adaptive skew handling splits the partitions of a hot key.  Analyses whose
measures can be merged aggregate the fact side by key first, so only one row
per key and map task crosses the network.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dimension_columns(dim: DataFrame, key: str, columns: Sequence[str], key_alias: str) -> DataFrame:
    """The dimension's key renamed to ``key_alias`` plus the wanted attribute columns."""
    return dim.select(F.col(key).alias(key_alias), *[F.col(c) for c in columns])


def attach(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    columns: Sequence[str] = (),
    key_alias: str | None = None,
) -> DataFrame:
    """Left-join ``dim`` on ``facts[key] == dim[key]``, adding its key and ``columns``.

    The dimension key is added as ``key_alias`` (``dim_<key>`` by default);
    it is null where the fact key is null or missing from the dimension.
    """
    alias = key_alias or f"dim_{key}"
    right = dimension_columns(dim, key, columns, alias)
    return facts.join(right, facts[key] == right[alias], "left")


def join_sales_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its product's key, name, category, subcategory and cost."""
    return attach(sales, products, "product_key", ["product_name", "category", "subcategory", "cost"])


def join_sales_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order line with its customer's key, number, names and birthdate.

    A task holds its share of the customers and lets the lines pass, where a
    sort-merge join would hold and sort the lines.
    """
    return attach(
        sales, customers.hint("shuffle_hash"), "customer_key", ["customer_number", "first_name", "last_name", "birthdate"]
    )


def regroup_by_dimension(per_key: DataFrame, dim: DataFrame, key: str, merges: dict) -> DataFrame:
    """Re-aggregate per-fact-key partial results by the dimension's key.

    ``per_key`` holds one row per fact key with mergeable partial aggregates;
    ``merges`` maps each output column to the aggregate that merges it (for
    example ``F.sum("spend")``).  Matched keys keep their single row; all
    null or unmatched keys merge into one row with a null ``dim_<key>``.
    """
    alias = f"dim_{key}"
    joined = attach(per_key, dim, key, (), alias)
    return joined.groupBy(alias).agg(*[expr.alias(name) for name, expr in merges.items()])


#: Tasks that count values, for each task that reads them.
COUNTING_TASKS = 4


def count_values(rows: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """How many different non-null values of ``column`` each ``key`` has, as ``name``.

    A task has to hold its values.  The number of tasks follows the size of the
    stored rows, so that a larger table means more tasks and not larger ones.
    """
    pairs = rows.select(key, column)
    tasks = COUNTING_TASKS * max(1, pairs.rdd.getNumPartitions())
    return pairs.repartition(tasks, key, column).groupBy(key).agg(F.count_distinct(column).alias(name))


def aggregate_by_dimension(lines: DataFrame, dim: DataFrame, key: str, measures: Sequence[Column], distinct: Mapping[str, str]) -> DataFrame:
    """``measures`` of the lines by the dimension's key, and exact distinct counts.

    ``distinct`` maps a name to the column whose different non-null values it
    counts.  Each count is an aggregation of its own: a task then holds the values
    alone, not one row of all measures for every value.

    Known keys are aggregated before they meet the dimension, as one row each.
    All null and unknown keys form one row with a null ``dim_<key>``; distinct
    counts don't merge, so the lines of these few keys are read once more.
    """
    alias, known = f"dim_{key}", dimension_columns(dim, key, (), "_known")
    counts = [F.count_distinct(column).alias(name) for name, column in distinct.items()]
    found = lines.groupBy(F.col(key).alias(alias)).agg(*measures)
    for name, column in distinct.items():
        found = found.join(count_values(lines, key, column, name).withColumnRenamed(key, alias), alias)
    found = found.join(known, found[alias] == known["_known"], "left_semi")
    keys = lines.select(F.col(key).alias("_lost")).distinct()
    lost = keys.join(known, keys["_lost"] == known["_known"], "left_anti")
    # The few lost keys are held in memory, and the lines pass unsorted.
    rest = lines.join(lost.hint("shuffle_hash"), lines[key].eqNullSafe(lost["_lost"]), "left_semi")
    return found.union(rest.groupBy(F.lit(None).cast(dim.schema[key].dataType).alias(alias)).agg(*measures, *counts))
