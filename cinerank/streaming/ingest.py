"""Exactly-once ingestion of the rating event log.

Each micro-batch collapses copies of an event to the first arrival, splits
valid events from rejects and drops event ids already written by earlier
batches.  A copy may arrive any time after the first one, so new ids are compared
with those of every earlier batch whose range of ids they fall into.  Only the id
column is read for that, and the join shuffles and spills, so memory does not grow
with the log.  Each batch writes into its own ``batch_id=`` folder, overwritten on replay, so restarts
from the checkpoint neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.validity import MAX_TS, is_valid_rating
from cinerank.session import path_exists
from cinerank.sources.seen_ids import near_ids
from cinerank.sources.tables import FIRST_ARRIVAL_ORDER

CLEAN_COLUMNS = ["event_id", "user_id", "item_id", "rating", "ts", "arrived_at"]
# Read back with their schemas: a folder whose batches had no rows holds no file to infer one from.
CLEAN_SCHEMA = ("event_id BIGINT, user_id BIGINT, item_id BIGINT, rating FLOAT, ts BIGINT, arrived_at TIMESTAMP, "
                "batch_id BIGINT, arrival_month DATE")
REJECT_SCHEMA = "event_id BIGINT, reason STRING, arrived_at TIMESTAMP, batch_id BIGINT, arrival_month DATE"


def _written(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def rating_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """The rating log as a stream of Parquet files (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def reject_reason():
    r = F.col("rating")
    return (
        F.when(F.col("user_id").isNull(), F.lit("null_user"))
        .when(F.col("item_id").isNull(), F.lit("null_item"))
        .when(r.isNull() | F.isnan(r), F.lit("null_rating"))
        .when(~is_valid_rating(r), F.lit("rating_out_of_range"))
        .when(F.col("ts").isNull() | (F.col("ts") < 0) | (F.col("ts") > MAX_TS), F.lit("bad_ts"))
    )


DAY_US = 86_400_000_000
# Tasks that write one month of a batch at most; small batches are merged into fewer.
WRITERS = 256


def arrival_month(ts):
    """First day of the UTC month of a timestamp, whatever the session time zone."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(DAY_US)).cast("int")), "month")


def seen_ids(spark: SparkSession, out: str, batch_id: int) -> DataFrame:
    """Ids of all events, valid or not, that earlier batches wrote."""
    clean, rejects = (_written(spark, f"{out}/{name}", schema).where(F.col("batch_id") < batch_id).select("event_id")
                      for name, schema in (("clean", CLEAN_SCHEMA), ("rejects", REJECT_SCHEMA)))
    return clean.unionAll(rejects)


def ingest_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str) -> None:
    if batch.isEmpty():
        return
    cols = ["user_id", "item_id", "rating", "ts", "arrived_at", "source"]
    firsts = batch.groupBy("event_id").agg(
        F.min_by(F.struct(*cols), F.struct(*FIRST_ARRIVAL_ORDER)).alias("_e")
    ).select("event_id", *[F.col("_e")[c].alias(c) for c in cols])
    if batch_id > 0:
        firsts = firsts.join(near_ids(seen_ids(spark, out, batch_id), batch), "event_id", "left_anti")
    tagged = firsts.withColumn("reason", reject_reason()).withColumn("arrival_month", arrival_month("arrived_at"))
    tagged = tagged.persist()
    clean = tagged.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS, "arrival_month")
    rejects = tagged.where(F.col("reason").isNotNull()).select("event_id", "reason", "arrived_at", "arrival_month")
    for name, rows in (("clean", clean), ("rejects", rejects)):
        # A live batch lies in one month; the hash spreads a large one over many tasks.
        rows.repartition("arrival_month", F.pmod(F.xxhash64("event_id"), F.lit(WRITERS))).write.mode("overwrite").partitionBy("arrival_month").parquet(
            f"{out}/{name}/batch_id={batch_id}")
    tagged.unpersist()


def start_ingest(spark: SparkSession, source: str, out: str, checkpoint: str, *,
                 max_files_per_trigger: int | None = None):
    """Start (or resume from ``checkpoint``) the ingestion of every file now
    in ``source``; returns the running query (it stops when caught up)."""
    schema = spark.read.parquet(source).schema
    stream = rating_stream(spark, source, schema, max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: ingest_batch(spark, df, bid, out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def clean_events(spark: SparkSession, out: str) -> DataFrame:
    """The clean-events table written by the ingestion stream."""
    return _written(spark, f"{out}/clean", CLEAN_SCHEMA).select(*CLEAN_COLUMNS)


def clean_batches(spark: SparkSession, out: str, last_batch: int) -> DataFrame:
    """Clean events up to a batch, with the ``batch_id`` that brought each."""
    return _written(spark, f"{out}/clean", CLEAN_SCHEMA).where(F.col("batch_id") <= last_batch).select(*CLEAN_COLUMNS, "batch_id")


def rejected_events(spark: SparkSession, out: str) -> DataFrame:
    return _written(spark, f"{out}/rejects", REJECT_SCHEMA).select("event_id", "reason")
