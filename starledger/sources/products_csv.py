"""The product dimension as a comma-separated export file.

The file has a header line naming the eleven columns in table order, one line
per product, CR LF line ends, dates as yyyy-MM-dd, cost with two decimals and
null as an empty field; fields holding a comma, a double quote or a line
break are enclosed in double quotes with inner quotes doubled.  Reading
declares the schema and fails on the first malformed line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.sources.schemas import DIM_PRODUCTS_SCHEMA

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed product rows from the export file at ``path``; an empty field reads as null."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(DIM_PRODUCTS_SCHEMA)
        .csv(path)
    )



PRODUCTS_CSV_SQL = "SELECT * FROM dim_products"
