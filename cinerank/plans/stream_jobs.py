"""Streaming jobs over the rating log, run to completion on the files present.

Each job streams the log from ``<data_dir>/user_ratings*.parquet`` into
tables under the shared folder, with its checkpoint beside them, and returns
the final table once the stream has caught up.  Started again with the same
folder, a job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.session import new_path
from cinerank.streaming import aggregates as agg
from cinerank.streaming import ingest


def rating_log_source(data_dir: str) -> str:
    """Stream source for the rating log files of a data folder."""
    return f"{data_dir.rstrip('/')}/user_ratings*.parquet"


def run_ingest(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Ingest everything available in ``source`` into ``out`` (resumable)."""
    ingest.start_ingest(spark, source, out, f"{out}/_checkpoint").awaitTermination()
    return ingest.clean_events(spark, out)


def ratings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, de-duplicated rating events appended by the ingestion stream."""
    return run_ingest(spark, rating_log_source(data_dir), new_path(spark, "stream-ingest"))


def run_aggregate(spark: SparkSession, source: str, root: str, aggregate: agg.RunningAggregate) -> DataFrame:
    agg.start_aggregate(spark, source, root, aggregate).awaitTermination()
    return agg.current(spark, root, aggregate)


def stream_item_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running hourly event counts, distinct users and mean rating per movie."""
    return run_aggregate(spark, rating_log_source(data_dir), new_path(spark, "stream-hourly"), agg.ITEM_HOURS)


def stream_top_items_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 movies per day by event count, from running per-day counts."""
    counts = run_aggregate(spark, rating_log_source(data_dir), new_path(spark, "stream-daily"), agg.ITEM_DAYS)
    return agg.top_items_per_day(counts, 10)


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-user event count, distinct movies, last time and mean."""
    return run_aggregate(spark, rating_log_source(data_dir), new_path(spark, "stream-users"), agg.USERS)


def stream_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-movie rating count and mean."""
    return run_aggregate(spark, rating_log_source(data_dir), new_path(spark, "stream-items"), agg.ITEMS)


_EVENTS_CTE = """E AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, ts NULLS FIRST, item_id NULLS FIRST,
                                 user_id NULLS FIRST, rating NULLS FIRST, source NULLS FIRST) AS _k
    FROM user_ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
      AND rating >= 1 AND rating <= 5 AND ts >= 0 AND ts <= 9999999999)
  WHERE _k = 1)"""

RATINGS_STREAM_INGEST_SQL = """WITH F AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, ts NULLS FIRST, item_id NULLS FIRST,
                               user_id NULLS FIRST, rating NULLS FIRST, source NULLS FIRST) AS _k
  FROM user_ratings)
SELECT event_id, user_id, item_id, rating, ts, arrived_at FROM F
WHERE _k = 1 AND user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  AND rating >= 1 AND rating <= 5 AND ts >= 0 AND ts <= 9999999999"""

STREAM_ITEM_COUNTS_HOURLY_SQL = f"""WITH {_EVENTS_CTE}
SELECT item_id, make_timestamp(CAST(floor(ts / 3600) * 3600 AS BIGINT) * 1000000) AS window_start,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM E GROUP BY 1, 2"""

STREAM_TOP_ITEMS_DAILY_SQL = f"""WITH {_EVENTS_CTE},
D AS (SELECT DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) AS day, item_id, count(*) AS n_events
      FROM E GROUP BY 1, 2),
R AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_events DESC, item_id) AS rank FROM D)
SELECT day, CAST(rank AS INTEGER) AS rank, item_id, n_events FROM R WHERE rank <= 10"""

STREAM_USER_ACTIVITY_SQL = f"""WITH {_EVENTS_CTE}
SELECT user_id, count(*) AS n_events, count(DISTINCT item_id) AS n_items, max(ts) AS last_ts,
       avg(rating) AS mean_rating FROM E GROUP BY user_id"""

STREAM_ITEM_STATS_SQL = f"""WITH {_EVENTS_CTE}
SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM E GROUP BY item_id"""
