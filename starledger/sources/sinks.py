"""Writers: partitioned tables, published tables with views, dated history.

Writers never delete folders themselves.  Publishing writes each version to
a new folder and then points the named table at it with one catalog update,
so readers see either the old or the new version whole; older version
folders stay until a retention job removes them.  Partitioned writes use
dynamic partition overwrite, so a rerun replaces exactly the partitions it
writes and leaves all others untouched.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


class ViewExistsError(ValueError):
    """A view of that name exists and replacing it was not asked for."""


def write_replacing_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it contains."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_new(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def register_view(spark: SparkSession, view: str, table: str, replace: bool = True) -> None:
    """A view over ``table`` in the catalog, so that other sessions see it; fails if ``view`` exists unless ``replace``."""
    refuse_existing_view(spark, view, replace)
    spark.sql(f"CREATE {'OR REPLACE ' if replace else ''}VIEW {_quoted(view)} AS SELECT * FROM {_quoted(table)}")


def refuse_existing_view(spark: SparkSession, view: str, replace: bool) -> None:
    """Raise ``ViewExistsError`` if ``view`` exists and may not be replaced."""
    if not replace and spark.catalog.tableExists(view):
        raise ViewExistsError(f"view {view} exists")


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    root: str,
    view: str | None = None,
    replace_view: bool = True,
) -> DataFrame:
    """Write ``df`` as a new version under ``root`` and make ``table`` (and ``view``) point to it.

    The version folder is written completely before the table's location is
    switched, so a failed write leaves the published version unchanged.  A view
    that exists and may not be replaced is refused before anything is written.
    """
    if view:
        refuse_existing_view(spark, view, replace_view)
    version = os.path.join(root, table, f"version={uuid.uuid4().hex}")
    write_new(df, version)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {_quoted(table)} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {_quoted(table)}")
    else:
        spark.catalog.createTable(table, path=version, source="parquet")
    if view:
        register_view(spark, view, table, replace_view)
    return spark.table(table)
