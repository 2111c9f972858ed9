"""Running totals within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 20_000


def running_total(rows: DataFrame, group: str, order: Column, value: Column, name: str, block_rows: int = ROWS_PER_BLOCK) -> DataFrame:
    """Add ``name``: the sum of ``value`` up to and including each row of its ``group``.

    ``order`` is a well-mixed long, such as a hash of the record's key. Its
    range is cut into equal blocks of at most about ``block_rows`` rows; the totals of
    earlier blocks are added to the running total inside a block, so a group
    that holds most of the rows still spreads over many tasks. Rows of equal
    ``order`` are put in a fixed order by their other columns. A NULL group is
    a group like any other.
    """
    bits = max(1, (rows.count() // block_rows).bit_length())
    columns = rows.columns
    placed = (rows.withColumn("_order", order).withColumn("_value", value.cast("long"))
              .withColumn("_block", F.shiftright("_order", 64 - bits)))
    sums = placed.groupBy(F.col(group).alias("_group"), F.col("_block").alias("_of")).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    inside = Window.partitionBy(group, "_block").orderBy("_order", *columns).rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumn("_inside", F.sum("_value").over(inside))
            .join(offsets, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of")))
            .select(*columns, (F.col("_inside") + F.col("_before")).alias(name)))
