"""Common orders of events: lists of items that many owners got one after the other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.operators.iterate import discard, write_and_read


def common_orders(first_times: DataFrame, least_owners: int) -> DataFrame:
    """``(items, owner_count)`` of every list of two or more items that ``least_owners`` owners follow.

    ``first_times`` has one row ``(owner, item, at)`` per owner and item. An owner follows a
    list if the times strictly rise along it. Lists grow by one item a round, and only those
    that are common go on: a list can't be more common than its beginning. A list grows only by
    pairs that are common themselves.
    """

    def common(steps: DataFrame, key: str) -> DataFrame:
        return steps.groupBy(key).agg(F.count(F.lit(1)).alias("owner_count")).where(F.col("owner_count") >= least_owners)

    times = write_and_read(first_times.join(common(first_times, "item"), "item", "left_semi"))
    later = times.select("owner", F.col("item").alias("next"), F.col("at").alias("next_at"))
    steps = write_and_read(times.join(later, "owner").where("at < next_at").select("owner", F.array("item", "next").alias("items")))
    found = [write_and_read(common(steps, "items"))]
    lists = write_and_read(steps.join(found[0], "items", "left_semi"))
    discard(times, steps)
    pairs = lists.select("owner", F.col("items")[0].alias("last"), F.col("items")[1].alias("next"))
    while not found[-1].isEmpty():
        ends = lists.withColumn("last", F.element_at("items", -1))
        longer = write_and_read(ends.join(pairs, ["owner", "last"]).select("owner", F.array_append("items", F.col("next")).alias("items")))
        found.append(write_and_read(common(longer, "items")))
        lists = write_and_read(longer.join(found[-1], "items", "left_semi"))
        discard(longer)
    return reduce(DataFrame.unionByName, found)
