"""The category catalog: one row per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from reviewlens.schemas import CATALOG_SCHEMA


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read the catalog table with its declared schema."""
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def catalog_entries(catalog: DataFrame) -> list[Row]:
    """The catalog rows on the driver, to decide which review inputs to read.

    The catalog is metadata, bounded by the number of categories, so it is the
    one table whose rows may be collected.
    """
    rows = catalog.select("category", "display_name", "feed_prefix", "review_table").collect()
    return sorted(rows, key=lambda r: r["category"])
