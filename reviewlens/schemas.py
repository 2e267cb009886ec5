"""Declared schemas of the inputs, so no read ever has to infer one."""

from pyspark.sql import types as T

# The nine review fields carried by every review line, in delivery order.
REVIEW_FIELDS = (
    "reviewerID",
    "asin",
    "reviewerName",
    "helpful",
    "reviewText",
    "overall",
    "summary",
    "unixReviewTime",
    "reviewTime",
)

# Fields of a review whose JSON value must be a string (or null).
STRING_FIELDS = ("reviewerID", "asin", "reviewerName", "reviewText", "summary", "reviewTime")

REVIEW_FIELDS_SCHEMA = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.LongType())),
        T.StructField("reviewText", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
    ]
)

# One stored review table per category: a delivered line id plus the review fields.
REVIEW_TABLE_SCHEMA = T.StructType(
    [T.StructField("review_id", T.LongType())] + list(REVIEW_FIELDS_SCHEMA.fields)
)

# Raw lines of JSON review files delivered after the full load.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("feed_prefix", T.StringType()),
        T.StructField("review_table", T.StringType()),
    ]
)
