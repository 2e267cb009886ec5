"""Tell new reviews from delivered ones as feed files stream in.

The stream remembers the deliveries of each review id in keyed state, held by the
RocksDB store so that it may outgrow memory. The tables of stored reviews are a
second stream of files: each is read once, for its ids alone, and no batch looks
at it again.

Every batch stores how much it changes the counts of each feed file. What an id
counted for before the batch follows from the same state, so an id that proves to
have come earlier in another file, or to be stored already, is taken off the file that had it. The
counts therefore do not depend on how the files were cut into batches. A batch that is run again
starts from the state before it and replaces its own changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.functions.feedlines import WELLFORMED
from reviewlens.plans.feed_rows import classify_lines
from reviewlens.streaming.feed_ingest import feed_file_stream
from reviewlens.streaming.storage import read_or_empty

_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def deliveries(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """``review_id, delivery``: a struct of batch time, arrival, file (null for a stored review) and whether the line is well-formed."""
    batch = F.current_timestamp().alias("batch")  # one time for all rows of a batch, kept with the stream's progress
    lines = classify_lines(feed).select(
        "review_id", F.struct(batch, "arrival_ts", "source_file", (F.col("status") == WELLFORMED).alias("good")).alias("delivery")
    )
    nothing = [F.lit(None).cast(t).alias(c) for c, t in (("arrival_ts", "timestamp"), ("source_file", "string"))]
    return lines.unionByName(stored.select("review_id", F.struct(batch, *nothing, F.lit(True).alias("good")).alias("delivery")))


def _files(found: Column) -> Column:
    """Files with a well-formed line of the id."""
    return F.array_distinct(F.transform(F.filter(found, lambda d: d["good"] & d["source_file"].isNotNull()), lambda d: d["source_file"]))


def _new_in(found: Column) -> Column:
    """The file in which the id was new: that of the first well-formed delivery, none for stored reviews."""
    good = F.filter(found, lambda d: d["good"])
    first = F.array_min(F.transform(good, lambda d: F.struct(d["arrival_ts"], d["source_file"])))
    return F.when(~F.exists(good, lambda d: d["source_file"].isNull()), first["source_file"])


def count_changes(seen: DataFrame) -> DataFrame:
    """``source_file, n_reviews, n_new``: what a batch adds to each file's counts.

    ``seen`` has one row for each id of the batch, with all its ``deliveries`` up to now.
    Files without a well-formed line change by zero, so that they are known.
    """
    now = F.array_max(F.transform("deliveries", lambda d: d["batch"]))
    seen = seen.withColumn("before", F.filter("deliveries", lambda d: d["batch"] < now))

    def change(file: Column, reviews: int, new: int) -> Column:
        return F.struct(file.alias("source_file"), F.lit(reviews).alias("n_reviews"), F.lit(new).alias("n_new"))

    added = F.array_except(_files(F.col("deliveries")), _files(F.col("before")))
    changes = F.concat(
        F.transform("deliveries", lambda d: change(d["source_file"], 0, 0)),
        F.transform(added, lambda f: change(f, 1, 0)),
        F.array(change(_new_in(F.col("deliveries")), 0, 1), change(_new_in(F.col("before")), 0, -1)),
    )
    rows = seen.select(F.inline(changes)).where("source_file is not null")
    return rows.groupBy("source_file").agg(F.sum("n_reviews").alias("n_reviews"), F.sum("n_new").alias("n_new"))


def start_seen_ids(
    spark: SparkSession,
    landing: str,
    stored: DataFrame,
    out: str,
    max_files_per_trigger: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Count delivered and new reviews of landed feed files, resuming from the progress below ``out``.

    ``stored`` is a stream with the ``review_id`` of reviews that are not new. Without
    a ``processing_time`` the query ends when all landed files are counted.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        changes = count_changes(batch).withColumn("batch_id", F.lit(batch_id))
        changes.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/changes")

    seen = (
        deliveries(feed_file_stream(spark, landing, max_files_per_trigger), stored)
        .groupBy("review_id")
        .agg(F.collect_set("delivery").alias("deliveries"))
    )
    writer = seen.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    before = spark.conf.get(_STORE)
    spark.conf.set(_STORE, _ROCKSDB)
    try:
        return writer.start()  # takes the session's settings with it
    finally:
        spark.conf.set(_STORE, before)


def read_seen_ids(spark: SparkSession, out: str) -> DataFrame:
    """``source_file, n_reviews, n_new`` of every feed file counted so far."""
    changes = read_or_empty(spark, f"{out}/changes", "source_file string, n_reviews bigint, n_new bigint, batch_id bigint")
    return changes.groupBy("source_file").agg(F.sum("n_reviews").alias("n_reviews"), F.sum("n_new").alias("n_new"))
