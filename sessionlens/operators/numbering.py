"""Row numbering within groups that stays balanced when one group is huge.

``row_number() OVER (PARTITION BY g ORDER BY k)`` sends every row of a group
to one task, so a group holding a third of the data becomes a straggler. Here
the rows are range-partitioned on ``(g, k)`` and written with their partition's
number. A group then runs through partitions in order: each part of it is
numbered by itself and shifted by the rows of the group in earlier parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.context import fresh_dir


def number_within_groups(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
                         seq_name: str = "seq", num_partitions: int | None = None) -> DataFrame:
    """Add ``seq_name`` = 1, 2, ... per group in ``order``, without a per-group task.

    Range bounds are sampled, so a second exchange of the same rows may cut
    them elsewhere. Rows and counts therefore come from one written table.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = fresh_dir(spark, "numbered-parts")
    df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    parts = spark.read.parquet(path)

    # Only the first group of a partition can continue from earlier ones, so
    # at most n offsets remain, and they go to every task.
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy("_part", *group_cols).agg(F.count("*").alias("_rows"))
               .withColumn("_offset", F.sum("_rows").over(earlier)).where("_offset > 0")
               .select(F.col("_part").alias("_of"), *[F.col(c).alias(f"_of_{c}") for c in group_cols], "_offset"))
    own = parts.withColumn("_own", F.row_number().over(Window.partitionBy("_part", *group_cols).orderBy(*order)))
    same = F.col("_part") == F.col("_of")
    for c in group_cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    seq = (F.col("_own") + F.coalesce("_offset", F.lit(0))).cast("int")
    return own.join(F.broadcast(offsets), same, "left").select(*df.columns, seq.alias(seq_name))
