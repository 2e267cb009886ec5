"""Dated URL lists applied to web captures as they stood at fetch time.

A list says on which day an entry was added to it or removed from it. These
events become validity intervals, and each capture is judged by the entries
that were valid when it was fetched, not by today's list. Everything runs in
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.session import shared_dir

#: Where an entry that was never removed ends.
OPEN_END = "9999-12-31"


def normal_host(url: Column) -> Column:
    """The lower-case host of a URL without user, port, a leading ``www.`` and a final dot; empty if it has none."""
    host = F.lower(F.regexp_extract(url, r"^(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    return F.regexp_replace(host, r"^www\.|\.$", "")


def normal_entry(entry: Column) -> Column:
    """A list entry as ``url_keys`` writes it: the host by the rule of ``normal_host``, the path as it stands, no bare slash."""
    start = r"^(?i:[a-z][a-z0-9+.-]*:)?//"
    url = F.when(entry.rlike(start), entry).otherwise(F.concat(F.lit("//"), entry))
    rest = F.regexp_extract(url, start + r"[^/?#]*((?s:.*))$", 1)
    return F.concat(normal_host(url), F.when(rest == "/", "").otherwise(rest))


def url_keys(url: Column) -> Column:
    """Entries that would cover a URL: its host, each parent domain, and host plus each leading part of the path.

    Path entries end with a slash or are the whole path, in the URL's own case; query and fragment do not matter.
    """
    host = normal_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    path = F.regexp_extract(url, r"^(?i:[a-z][a-z0-9+.-]*:)?//[^/?#]*(/[^?#]*)", 1)
    parts = F.split(path, "/")
    folders = F.transform(
        F.filter(F.sequence(F.lit(2), F.greatest(F.size(parts), F.lit(2))), lambda i: i < F.size(parts)),
        lambda i: F.concat(host, F.array_join(F.slice(parts, 1, i), "/"), F.lit("/")),
    )
    whole = F.when(F.length(path) > 1, F.array(F.concat(host, path))).otherwise(F.array().cast("array<string>"))
    return F.when(F.length(host) > 0, F.array_distinct(F.concat(domains, folders, whole))).otherwise(
        F.array().cast("array<string>")
    )


def validity_intervals(events: DataFrame) -> DataFrame:
    """``list_name, entry, verdict, valid_from, valid_to`` (exclusive) from dated events.

    ``events`` has ``list_name``, ``entry`` (a host, or host and path; it comes back as ``normal_entry`` writes it),
    ``verdict`` (``block`` or ``allow``), ``action`` (``add`` or ``remove``) and
    ``listed_on``. Of several events of an entry on one day a removal counts.
    Repeated additions go on with the interval that is open. Events with a null
    in these columns, or another action, are left out. An entry has one row per day at
    most when it is sorted, however often its events repeat.
    """
    key = ("list_name", "entry", "verdict")
    daily = (
        events.select(
            F.col("list_name").cast("string"), normal_entry(F.col("entry").cast("string")).alias("entry"), F.lower("verdict").alias("verdict"),
            F.col("listed_on").cast("date").alias("day"), F.lower("action").alias("action"),
        )
        .where("action in ('add', 'remove')")
        .dropna()
        .groupBy(*key, "day")
        .agg((F.max("action") == "add").alias("listed"))
    )
    order = Window.partitionBy(*key).orderBy("day")
    changes = daily.withColumn("was", F.coalesce(F.lag("listed").over(order), F.lit(False))).where("listed <> was")
    return (
        changes.withColumn("valid_to", F.coalesce(F.lead("day").over(order), F.lit(OPEN_END).cast("date")))
        .where("listed")
        .select(*key, F.col("day").alias("valid_from"), "valid_to")
    )


def judge_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Judge every row of ``captures`` (``page_id``, ``url``, ``fetched_on``) by the lists of its fetch day.

    Of the entries that cover the URL and were valid then, the longest decides;
    of equally long ones an ``allow`` wins over a ``block``. Returns
    ``page_id, url, fetched_on, allowed, entry, lists, listed_since``: the deciding entry, the
    lists that held it and the first day of those intervals. Without such an
    entry, a URL or a fetch day the capture is allowed and these are null. Each
    row comes back once, repeated ones too; other columns are not read.

    All intervals of one entry travel as one row, so a host with very many
    captures meets a single row. Entries and verdicts are stored before they are
    joined: only then can Spark split the captures of such a host, or of one URL and day, between tasks.
    """
    shared_dir(captures.sparkSession)
    rows = captures.select(
        F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.col("fetched_on").cast("date").alias("fetched_on"),
    )
    entries = (
        validity_intervals(events)
        .groupBy("entry")
        .agg(F.collect_list(F.struct("valid_from", "valid_to", "verdict", "list_name")).alias("intervals"))
        .checkpoint()
    )
    # Captures of one URL on one day are judged once.
    asked = rows.where("url is not null and fetched_on is not null").select("url", "fetched_on").distinct()
    active = F.filter("intervals", lambda v: (v["valid_from"] <= F.col("fetched_on")) & (F.col("fetched_on") < v["valid_to"]))
    hits = (
        asked.select("url", "fetched_on", F.explode(url_keys(F.col("url"))).alias("entry"))
        .join(entries, "entry")
        .select("url", "fetched_on", "entry", active.alias("active"))
        .where("size(active) > 0")
    )
    allows = F.filter("active", lambda v: v["verdict"] == "allow")
    deciding = F.when(F.size(allows) > 0, allows).otherwise(F.col("active"))
    best = hits.groupBy("url", "fetched_on").agg(
        F.max(
            F.struct(
                F.length("entry").alias("n"), (F.size(allows) > 0).alias("allowed"), "entry",
                F.array_join(F.array_sort(F.array_distinct(F.transform(deciding, lambda v: v["list_name"]))), ",").alias("lists"),
                F.array_min(F.transform(deciding, lambda v: v["valid_from"])).alias("listed_since"),
            )
        ).alias("best")
    ).checkpoint()
    return rows.join(best, ["url", "fetched_on"], "left").select(
        "page_id", "url", "fetched_on", F.coalesce("best.allowed", F.lit(True)).alias("allowed"),
        "best.entry", "best.lists", "best.listed_since",
    )
