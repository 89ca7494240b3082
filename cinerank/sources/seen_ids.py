"""Looking up a batch's ids among all ids written before, without reading them all."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANGES = 32


def near_ids(written: DataFrame, batch: DataFrame, column: str = "event_id") -> DataFrame:
    """The rows of ``written`` that can share an id with ``batch``.

    The batch's ids are summed up as at most ``RANGES`` ranges, which Spark pushes
    down to the Parquet files.  Where ids rise with time, as those of an event log
    do, only files written about when the batch's events first arrived are
    read: recent ones, and those around the first copy of a late redelivery.  Ids in
    any other order give the same rows, with more reading.
    """
    low, high = batch.agg(F.min(column), F.max(column)).first()
    if low is None:
        return written.where(F.lit(False))
    width = (float(high) - float(low)) / RANGES + 1
    piece = F.floor((F.col(column).cast("double") - F.lit(float(low))) / F.lit(width))
    ranges = batch.where(F.col(column).isNotNull()).groupBy(piece).agg(F.min(column).alias("low"), F.max(column).alias("high"))
    return written.where(reduce(or_, [F.col(column).between(r.low, r.high) for r in ranges.collect()]))
