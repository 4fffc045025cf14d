"""The product dimension with its earlier versions.

Each export of the products is compared with the versions stored before it, and
only what it changes is written, to a partition of its own: a product's new
values, or no values where the export lacks it.  A version lasts until the
product's next change.  An export that is taken again, or after a stop midway,
is compared with the same earlier versions, so it writes the same partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.sources.schemas import DIM_PRODUCTS_SCHEMA
from starledger.sources.sinks import write_replacing_partitions
from starledger.sources.tables import read_or_empty

ATTRIBUTES = T.StructType([field for field in DIM_PRODUCTS_SCHEMA if field.name != "product_key"])
CHANGES = T.StructType([
    T.StructField("product_key", T.LongType()), T.StructField("product", ATTRIBUTES), T.StructField("export_date", T.DateType())
])


def take_export(products: DataFrame, export_date: dt.date, target: str) -> None:
    """Add what an export changes to the versions in ``target``; exports come in the order of their dates.

    Nulls are equal and text is compared exactly.  Of several rows with one key,
    the least counts.
    """
    earlier = read_or_empty(products.sparkSession, target, CHANGES).where(F.col("export_date") < F.lit(export_date))
    before = earlier.groupBy("product_key").agg(F.max_by("product", "export_date").alias("before"))
    now = products.groupBy("product_key").agg(F.min(F.struct(*ATTRIBUTES.names)).alias("product"))
    both = now.alias("n").join(before.alias("b"), F.col("n.product_key").eqNullSafe(F.col("b.product_key")), "full")
    changes = both.where(~F.col("product").eqNullSafe(F.col("before"))).select(
        F.coalesce("n.product_key", "b.product_key").alias("product_key"), "product", F.lit(export_date).alias("export_date")
    )
    write_replacing_partitions(changes.hint("rebalance"), target, ["export_date"])


def product_versions(spark: SparkSession, target: str) -> DataFrame:
    """One row per version of a product, with the dates of the exports that opened and closed it; ``valid_to`` is null while it is open."""
    next_change = F.lead("export_date").over(Window.partitionBy("product_key").orderBy("export_date"))
    changes = read_or_empty(spark, target, CHANGES).withColumn("valid_to", next_change)
    return changes.where("product is not null").select("product_key", "product.*", F.col("export_date").alias("valid_from"), "valid_to")
