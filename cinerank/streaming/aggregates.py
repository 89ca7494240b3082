"""Running statistics from the rating stream.

Every micro-batch first goes through ingestion, which writes each valid event
once.  The groups that its new events touch are then computed afresh from that
table and replace their old rows in a current table.  No event is ever too
late, whatever times other events carry, no group's members sit in streaming
state, and a batch replayed after a failure gives the same version again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions.validity import valid_rating_condition
from cinerank.sources.current_tables import CurrentTable
from cinerank.streaming import ingest


def utc_day(ts: Column) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(ts / F.lit(86_400)).cast("int"))


@dataclass(frozen=True)
class RunningAggregate:
    """Groups by named key expressions, with the values kept for each."""

    keys: dict[str, Callable[[], Column]]
    values: Callable[[], list[Column]]
    schema: str

    def table(self, root: str) -> CurrentTable:
        """Where the stream keeps the aggregate under ``root``."""
        return CurrentTable(f"{root}/table", tuple(self.keys), self.schema)

    def compute(self, events: DataFrame, touched: DataFrame | None = None) -> DataFrame:
        """The aggregate over ``events``, or only for the groups of ``touched`` events."""
        keyed = events.withColumns({f"_{k}": e() for k, e in self.keys.items()})
        if touched is not None:
            groups = touched.select(*[e().alias(f"_{k}") for k, e in self.keys.items()]).distinct()
            keyed = keyed.join(groups, [f"_{k}" for k in self.keys], "left_semi")
        return keyed.groupBy(*[F.col(f"_{k}").alias(k) for k in self.keys]).agg(*self.values())


ITEM_HOURS = RunningAggregate(
    {"item_id": lambda: F.col("item_id"), "window_start": lambda: F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600)},
    lambda: [F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"), F.avg("rating").alias("avg_rating")],
    "item_id BIGINT, window_start TIMESTAMP, n_events BIGINT, n_users BIGINT, avg_rating DOUBLE",
)
ITEM_DAYS = RunningAggregate(
    {"day": lambda: utc_day(F.col("ts")), "item_id": lambda: F.col("item_id")},
    lambda: [F.count(F.lit(1)).alias("n_events")],
    "day DATE, item_id BIGINT, n_events BIGINT",
)
USERS = RunningAggregate(
    {"user_id": lambda: F.col("user_id")},
    lambda: [F.count(F.lit(1)).alias("n_events"), F.count_distinct("item_id").alias("n_items"),
             F.max("ts").alias("last_ts"), F.avg("rating").alias("mean_rating")],
    "user_id BIGINT, n_events BIGINT, n_items BIGINT, last_ts BIGINT, mean_rating DOUBLE",
)
ITEMS = RunningAggregate(
    {"item_id": lambda: F.col("item_id")},
    lambda: [F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")],
    "item_id BIGINT, n_ratings BIGINT, avg_rating DOUBLE",
)


def start_aggregate(spark: SparkSession, source: str, root: str, aggregate: RunningAggregate, *,
                    max_files_per_trigger: int | None = None):
    """Start (or resume) keeping ``aggregate`` up to date under ``root`` for the
    files now in ``source``; returns the running query, which stops when caught up."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        ingest.ingest_batch(spark, batch, batch_id, f"{root}/events")
        events = ingest.clean_batches(spark, f"{root}/events", batch_id)
        updates = aggregate.compute(events, events.where(F.col("batch_id") == batch_id))
        aggregate.table(root).merge(updates, batch_id + 1)

    schema = spark.read.parquet(source).schema
    stream = ingest.rating_stream(spark, source, schema, max_files_per_trigger).where(valid_rating_condition())
    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def current(spark: SparkSession, root: str, aggregate: RunningAggregate) -> DataFrame:
    return aggregate.table(root).read(spark)


def top_items_per_day(counts: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` movies per day by event count, ties by item id."""
    w = Window.partitionBy("day").orderBy(F.col("n_events").desc(), F.col("item_id").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n).select(
        "day", "rank", "item_id", "n_events"
    )
