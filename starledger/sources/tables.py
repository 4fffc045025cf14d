"""Typed readers of the star-schema tables.

Readers declare their schema and never infer it.  A Parquet column whose
physical type does not match the declared one fails the scan (Spark's
vectorized reader refuses the conversion), so a bad load never turns into
silent nulls.  Dimension readers also verify that the key is present and
unique; the check is a distributed aggregation that runs only when asked for.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.sources.schemas import (
    DIM_CUSTOMERS_SCHEMA,
    DIM_PRODUCTS_SCHEMA,
    FACT_SALES_SCHEMA,
)


class KeyCheckError(ValueError):
    """A dimension key is null or repeated."""


def table_path(folder: str, name: str) -> str:
    """Path of one table in a folder of Parquet tables (``name.parquet``)."""
    return os.path.join(folder, f"{name}.parquet")


class MissingColumnError(ValueError):
    """A stored table lacks declared columns."""


def read_declared(spark: SparkSession, path: str, schema: T.StructType, check_columns: bool) -> DataFrame:
    """A stored table typed by its declared schema.

    A column that the files lack reads as null; with ``check_columns`` it fails.
    The check reads the footer of one file.
    """
    if check_columns:
        missing = set(schema.names) - set(spark.read.parquet(path).columns)
        if missing:
            raise MissingColumnError(f"{path} lacks {', '.join(sorted(missing))}")
    return spark.read.schema(schema).parquet(path)


def read_fact_sales(spark: SparkSession, path: str, check_columns: bool = False) -> DataFrame:
    """All order lines exactly as stored; with ``check_columns`` fail on an absent column."""
    return read_declared(spark, path, FACT_SALES_SCHEMA, check_columns)


def _checked_key(df: DataFrame, key: str, check_key: bool) -> DataFrame:
    if check_key:
        assert_unique_key(df, key)
    return df


def read_dim_customers(spark: SparkSession, path: str, check_key: bool = False, check_columns: bool = False) -> DataFrame:
    """The customer dimension; with ``check_key`` fail on a null or repeated key, with ``check_columns`` on an absent column."""
    df = read_declared(spark, path, DIM_CUSTOMERS_SCHEMA, check_columns)
    return _checked_key(df, "customer_key", check_key)


def read_dim_products(spark: SparkSession, path: str, check_key: bool = False, check_columns: bool = False) -> DataFrame:
    """The product dimension; with ``check_key`` fail on a null or repeated key, with ``check_columns`` on an absent column."""
    df = read_declared(spark, path, DIM_PRODUCTS_SCHEMA, check_columns)
    return _checked_key(df, "product_key", check_key)


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """One row with the number of null keys and of keys occurring more than once.

    Partial aggregation keeps the shuffle at one row per distinct key and map
    task, so the check stays cheap on very large dimensions.
    """
    per_key = df.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.count(F.when(F.col("k").isNotNull() & (F.col("n") > 1), True)).alias("repeated_keys"),
    )


def assert_unique_key(df: DataFrame, key: str) -> None:
    """Raise ``KeyCheckError`` when ``key`` is null in a row or occurs twice."""
    row = key_violations(df, key).first()
    if row["null_keys"] or row["repeated_keys"]:
        raise KeyCheckError(
            f"{key}: {row['null_keys']} null and {row['repeated_keys']} repeated values"
        )


@dataclass(frozen=True)
class StarSchema:
    """The three tables every analysis reads."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame


@dataclass(frozen=True)
class StoredStar:
    """The same three tables in a folder, each read when an analysis first asks for it.

    A table that lacks a declared column fails with ``MissingColumnError``, so no
    analysis reports empty totals for it.
    """

    spark: SparkSession
    folder: str

    @cached_property
    def sales(self) -> DataFrame:
        return read_fact_sales(self.spark, table_path(self.folder, "fact_sales"), check_columns=True)

    @cached_property
    def customers(self) -> DataFrame:
        return read_dim_customers(self.spark, table_path(self.folder, "dim_customers"), check_columns=True)

    @cached_property
    def products(self) -> DataFrame:
        return read_dim_products(self.spark, table_path(self.folder, "dim_products"), check_columns=True)


def load_star(spark: SparkSession, folder: str) -> StoredStar:
    """``fact_sales``, ``dim_customers`` and ``dim_products`` of ``folder``."""
    return StoredStar(spark, folder)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet files under ``path`` with that schema; no rows before anything is written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
