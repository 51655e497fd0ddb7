"""Which captures a dated block list covers at the time they were fetched.

A list changes: entries are added and removed on certain days. Those dated entries
become intervals in which an entry is valid, and each capture is held against the
entries valid when it was fetched, so that filtering an old crawl again gives the same
result as filtering it then.

An entry is a domain, which covers its subdomains, or a host and the beginning of a
path. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.operators.iterate import write_and_read

_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"
_PATH = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(entry, category, valid_from, valid_until)`` from dated rows ``(entry, category, day, listed)``.

    ``listed`` says whether the entry joins the list or leaves it that day; if rows of one
    day disagree, it joins. ``valid_until`` is the day it leaves, null if it never does.
    Entries are compared in lower case; rows without entry, day or ``listed`` are ignored.
    """
    entry = F.lower(F.trim(F.regexp_replace("entry", "/+$", "")))
    days = (
        entries.where(F.col("entry").isNotNull() & F.col("day").isNotNull() & F.col("listed").isNotNull())
        .groupBy(entry.alias("entry"), "category", F.to_date("day").alias("day"))
        .agg(F.bool_or("listed").alias("listed"))
    )
    by_day = Window.partitionBy("entry", "category").orderBy("day")  # at most one row a day
    before = F.coalesce(F.lag("listed").over(by_day), F.lit(False))
    changes = days.withColumn("was_listed", before).where("was_listed != listed")
    spans = changes.withColumn("valid_until", F.lead("day").over(by_day))
    return spans.where("listed").select("entry", "category", F.col("day").alias("valid_from"), "valid_until")


def _keys(url: Column, most_segments: int) -> Column:
    """All domains and path beginnings that an entry covering the address could name."""
    host = F.lower(F.regexp_extract(url, _HOST, 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat_ws(".", F.slice(labels, i, F.size(labels))))
    segments = F.slice(F.filter(F.split(F.lower(F.regexp_extract(url, _PATH, 1)), "/"), lambda s: s != ""), 1, most_segments)
    paths = F.transform(
        F.when(F.size(segments) > 0, F.sequence(F.lit(1), F.size(segments))).otherwise(F.array().cast("array<int>")),
        lambda i: F.concat(host, F.lit("/"), F.concat_ws("/", F.slice(segments, 1, i))),
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, paths))).otherwise(F.array().cast("array<string>"))


def filter_captures(captures: DataFrame, entries: DataFrame, *, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked`` and the sorted ``categories`` of the entries that covered each when it was fetched.

    A capture without address or time, or whose address has no host, is not blocked. The
    day an entry joins the list counts as covered, the day it leaves does not (session time
    zone). Columns of ``captures`` named ``blocked`` or ``categories`` are replaced.
    """
    intervals = write_and_read(validity_intervals(entries))
    most = intervals.agg(F.max(F.size(F.split("entry", "/")))).first()[0]
    rows = write_and_read(captures.withColumn("_row", F.monotonically_increasing_id()))
    last = rows.agg(F.max(F.to_date(time_col))).first()[0]
    # Months make the join an equality; without them every capture of a busy host would meet the entry's whole history.
    month = lambda day: F.trunc(day, "month")
    until = F.coalesce(F.col("valid_until"), F.lit(last).cast("date"))
    valid = write_and_read(
        intervals.where(F.col("valid_from") <= until).select(
            "*", F.explode(F.sequence(month(F.col("valid_from")), month(until), F.expr("interval 1 month"))).alias("month")
        )
    )
    asked = rows.where(F.col(url_col).isNotNull() & F.col(time_col).isNotNull()).select(
        "_row", F.to_date(time_col).alias("day"), F.explode(_keys(F.col(url_col), max(0, (most or 1) - 1))).alias("entry")
    )
    hits = (
        asked.withColumn("month", month(F.col("day")))
        .join(valid, ["entry", "month"])
        .where((F.col("day") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("day") < F.col("valid_until"))))
        .groupBy("_row")
        .agg(F.array_sort(F.collect_set("category")).alias("categories"))
    )
    found = rows.drop("blocked", "categories").join(write_and_read(hits), "_row", "left")
    categories = F.coalesce("categories", F.array().cast("array<string>"))
    return found.withColumn("blocked", F.col("categories").isNotNull()).withColumn("categories", categories).drop("_row")
