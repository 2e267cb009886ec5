"""Per-category review inputs, read with a declared schema and stacked into one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.schemas import REVIEW_FIELDS, REVIEW_TABLE_SCHEMA
from reviewlens.sources.catalog import catalog_entries, read_catalog

RAW_COLUMNS = ("category", "review_id") + REVIEW_FIELDS


def load_category_reviews(
    spark: SparkSession,
    tables_dir: str,
    catalog: DataFrame | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """All review lines of every catalog category, tagged with their category.

    Each category's table is ``<tables_dir>/<review_table>.<fmt>``, read with
    the declared review schema; rows are kept as delivered (repeats included,
    values untouched). The inputs are stacked with ``unionByName``, so a later
    filter or projection still reaches every scan.
    """
    if catalog is None:
        catalog = read_catalog(spark, f"{tables_dir}/category_catalog.parquet")
    parts = []
    for entry in catalog_entries(catalog):
        path = f"{tables_dir}/{entry['review_table']}.{fmt}"
        df = spark.read.schema(REVIEW_TABLE_SCHEMA).format(fmt).load(path)
        parts.append(df.select(F.lit(entry["category"]).alias("category"), *REVIEW_TABLE_SCHEMA.fieldNames()))
    if not parts:
        raise ValueError("the category catalog is empty")
    return reduce(lambda a, b: a.unionByName(b), parts)


def read_reviews_json(
    spark: SparkSession,
    path: str,
    category: str,
    mode: str = "FAILFAST",
    schema=None,
) -> DataFrame:
    """One category's review file of JSON lines, tagged with its category.

    The schema is declared: by default the review fields and ``review_id``
    (absent fields read as null), or the ``schema`` given. ``FAILFAST`` is the default because Spark's
    permissive mode turns a malformed line into a row of nulls, which would
    then be counted as a review.
    """
    if schema is None:
        schema = REVIEW_TABLE_SCHEMA
    df = spark.read.schema(schema).option("mode", mode).json(path)
    cols = [c for c in ("review_id",) + REVIEW_FIELDS if c in df.columns]
    return df.select(F.lit(category).alias("category"), *cols)

