"""Exact medians per group, with the values of a large group spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.operators.iterate import write_and_read


def exact_medians(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``(*keys, median)``: the middle value of each group, or the mean of the two middle ones.

    Equal values are counted first. The counts are sorted over ranges, so a group that
    holds most of the rows lies in several ranges, and only the number of values per
    range is summed up group by group. ``keys`` and ``value`` must not be null.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    ranges = write_and_read(counted.repartitionByRange(*keys, value).withColumn("range", F.spark_partition_id()))
    in_order = Window.partitionBy(*keys).orderBy("range")
    starts = write_and_read(
        ranges.groupBy(*keys, "range")
        .agg(F.sum("n").alias("held"))
        .select(
            *keys,
            "range",
            (F.sum("held").over(in_order) - F.col("held")).alias("start"),
            F.sum("held").over(Window.partitionBy(*keys)).alias("total"),
        )
    )
    upto = F.sum("n").over(Window.partitionBy(*keys, "range").orderBy(value))
    placed = ranges.withColumn("upto", upto).join(starts, [*keys, "range"])
    twice = 2 * (F.col("start") + F.col("upto"))
    lower = F.min(F.when(twice >= F.col("total"), F.col(value)))
    upper = F.min(F.when(twice > F.col("total"), F.col(value)))
    return placed.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))
