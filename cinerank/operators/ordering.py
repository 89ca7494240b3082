"""Numbering rows in order without sending a group, or all rows, to one task.

Rows are range-partitioned and sorted once and written with their partition and
their place in it.  Offsets come from that same table, so rows and offsets can
never disagree, however Spark plans the reads.  A group of any size spreads over
as many partitions as it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import materialize


def _sorted_once(df: DataFrame, order: list[Column]) -> DataFrame:
    return materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id()).withColumn("_idx", F.monotonically_increasing_id()),
        "sorted",
    )


def number_within_groups(df: DataFrame, key: str, order: list[Column], *, pos: str = "pos",
                         size: str = "group_size", pos_type: str = "int") -> DataFrame:
    """Add ``pos`` (1-based position in ``order`` within ``key``) and ``size``.

    ``order`` must be a total order within a key (end it with a unique column),
    so positions are deterministic and survive task retries.
    """
    rows = _sorted_once(df, [F.col(key), *order])
    spans = rows.groupBy("_part", key).agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select(
        "_part", key, (F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_cnt").over(Window.partitionBy(key)).alias(size),
    )
    return (
        rows.join(spans, ["_part", key])
        .withColumn(pos, (F.col("_idx") + 1 + F.col("_shift")).cast(pos_type))
        .drop("_part", "_idx", "_shift")
    )


def global_positions(df: DataFrame, order: list[Column], pos: str = "position") -> DataFrame:
    """Add a 1-based global position in ``order`` (a total order) to every row.

    The table of offsets has one row per partition, so its broadcast is bounded.
    """
    rows = _sorted_once(df, order)
    parts = rows.groupBy("_part").agg(F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_part", (F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (
        rows.join(F.broadcast(parts), "_part")
        .withColumn(pos, F.col("_idx") + 1 + F.col("_shift"))
        .drop("_part", "_idx", "_shift")
    )
