"""Positions of rows in a total order, for tables and groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edgewise.operators.iterate import discard, write_and_read


def numbered(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``df`` with the position (from 0, gapless) of each row in the given order.

    Rows are range-partitioned and sorted, written once, and shifted by the sizes of
    the partitions before theirs, so no task sees more than its share even if one
    group holds most rows. The order should end with a column that tells rows apart.
    """
    return _shifted(_sorted(df, order, name), name)


def numbered_table(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``numbered``, stored. What it took to find the positions is deleted."""
    placed = _sorted(df, order, name)
    stored = write_and_read(_shifted(placed, name))
    discard(placed)
    return stored


def _sorted(df: DataFrame, order: tuple[Column, ...], name: str) -> DataFrame:
    return write_and_read(df.orderBy(*order).withColumn(name, F.monotonically_increasing_id()))


def _shifted(placed: DataFrame, name: str) -> DataFrame:
    part = F.shiftright(F.col(name), 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    shifts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    shifted = placed.withColumn("_part", part).join(F.broadcast(shifts), "_part")
    return shifted.withColumn(name, F.col(name).bitwiseAND(F.lit((1 << 33) - 1)) + F.col("_shift")).drop("_part", "_shift")
