"""Streaming jobs: final rows equal the batch definition, also after a stop
and a restart from the checkpoint with more files arriving."""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cinerank.plans import stream_jobs as sj
from cinerank.streaming import aggregates as agg
from cinerank.streaming import ingest
from tests.compare import assert_same
from tests.conftest import duck_for, sf_dir


@pytest.mark.parametrize("job,sql", [
    (sj.stream_item_counts_hourly, sj.STREAM_ITEM_COUNTS_HOURLY_SQL),
    (sj.stream_top_items_daily, sj.STREAM_TOP_ITEMS_DAILY_SQL),
    (sj.stream_user_activity, sj.STREAM_USER_ACTIVITY_SQL),
    (sj.stream_item_stats, sj.STREAM_ITEM_STATS_SQL),
    (sj.ratings_stream_ingest, sj.RATINGS_STREAM_INGEST_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_final_rows(spark, job, sql):
    d = sf_dir("sf0.01")
    assert_same(job(spark, d), duck_for(d).sql(sql))


def _arrival_ordered_files(folder, pieces):
    """Split the log into arrival-ordered files, written for the test from the given table."""
    table = pq.read_table(os.path.join(folder, "user_ratings.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("arrived_at", "ascending")]))
    step = -(-table.num_rows // pieces)
    return [table.slice(i * step, step) for i in range(pieces)]


AGGREGATES = [
    (agg.ITEM_HOURS, sj.STREAM_ITEM_COUNTS_HOURLY_SQL), (agg.USERS, sj.STREAM_USER_ACTIVITY_SQL),
    (agg.ITEMS, sj.STREAM_ITEM_STATS_SQL), (agg.ITEM_DAYS, sj.STREAM_TOP_ITEMS_DAILY_SQL),
]


def _run(spark, source, root):
    ingest.start_ingest(spark, source, f"{root}/ingest", f"{root}/ingest/_checkpoint", max_files_per_trigger=1).awaitTermination()
    for i, (aggregate, _) in enumerate(AGGREGATES):
        agg.start_aggregate(spark, source, f"{root}/{i}", aggregate, max_files_per_trigger=1).awaitTermination()


def _check(spark, duck, root):
    assert_same(ingest.clean_events(spark, f"{root}/ingest"), duck.sql(sj.RATINGS_STREAM_INGEST_SQL))
    for i, (aggregate, sql) in enumerate(AGGREGATES):
        rows = agg.current(spark, f"{root}/{i}", aggregate)
        assert_same(agg.top_items_per_day(rows) if aggregate is agg.ITEM_DAYS else rows, duck.sql(sql))


def test_restart_from_checkpoint(spark):
    """The log in arrival order, with a stop half-way: every table ends as the batch result."""
    parts = _arrival_ordered_files(sf_dir("sf0.001"), 3)
    src, root = tempfile.mkdtemp(prefix="cinerank-src-"), tempfile.mkdtemp(prefix="cinerank-out-")
    source = os.path.join(src, "*.parquet")
    for stop in (1, 3, 3):
        for i, p in enumerate(parts[:stop]):
            if not os.path.exists(os.path.join(src, f"part-{i}.parquet")):
                pq.write_table(p, os.path.join(src, f"part-{i}.parquet"))
        _run(spark, source, root)
    _check(spark, duck_for(sf_dir("sf0.001")), root)


@pytest.mark.parametrize("first", ["clean", "rejects"])
def test_one_sided_first_batch_and_future_event(spark, first):
    """A first batch of only valid or only invalid events, then one dated far
    ahead, then ordinary ones (all made up for the test)."""
    at = lambda s: datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=s)
    row = lambda e, rating, ts, s: {"event_id": e, "user_id": e % 3 + 1, "item_id": 5, "rating": rating, "ts": ts, "arrived_at": at(s), "source": "web"}
    batches = [[row(1, 4.0 if first == "clean" else 9.0, 1000, 0)], [row(2, 5.0, 9_000_000_000, 3600)],
               [row(3, 3.0, 2000, 7200), row(4, 0.0, 2000, 7201), row(5, 2.0, 2100, 7202)]]
    src, root = tempfile.mkdtemp(prefix="cinerank-src-"), tempfile.mkdtemp(prefix="cinerank-out-")
    schema = pq.read_schema(os.path.join(sf_dir("sf0.001"), "user_ratings.parquet"))
    schema = pa.schema([schema.field(n) for n in ("event_id", "user_id", "item_id", "rating", "ts", "arrived_at", "source")])
    for i, rows in enumerate(batches):
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(src, f"part-{i}.parquet"))
        _run(spark, os.path.join(src, "*.parquet"), root)
    duck = duckdb.connect()
    duck.execute("SET TimeZone = 'UTC'")
    duck.execute(f"CREATE VIEW user_ratings AS SELECT * FROM read_parquet('{src}/*.parquet')")
    _check(spark, duck, root)
    assert ingest.rejected_events(spark, f"{root}/ingest").count() == (1 if first == "clean" else 2)


def test_copies_that_arrive_days_later(spark):
    """Small files, each with a new event and later copies of the first valid
    and the first invalid one (all made up for the test)."""
    at = lambda days: datetime(2024, 1, 20, tzinfo=timezone.utc) + timedelta(days=days)
    row = lambda e, rating, days: {"event_id": e, "user_id": e, "item_id": 5, "rating": rating, "ts": 1000, "arrived_at": at(days), "source": "web"}
    src, root = tempfile.mkdtemp(prefix="cinerank-src-"), tempfile.mkdtemp(prefix="cinerank-out-")
    schema = pq.read_schema(os.path.join(sf_dir("sf0.001"), "user_ratings.parquet"))
    schema = pa.schema([schema.field(n) for n in ("event_id", "user_id", "item_id", "rating", "ts", "arrived_at", "source")])
    for i in range(4):
        rows = [row(1, 4.0, 10 * i), row(2, 9.0, 10 * i), row(10 + i, 3.0, 10 * i)]
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(src, f"part-{i}.parquet"))
    source = os.path.join(src, "*.parquet")
    ingest.start_ingest(spark, source, f"{root}/ingest", f"{root}/ingest/_checkpoint", max_files_per_trigger=1).awaitTermination()
    assert sorted(r.event_id for r in ingest.clean_events(spark, f"{root}/ingest").collect()) == [1, 10, 11, 12, 13]
    assert [r.event_id for r in ingest.rejected_events(spark, f"{root}/ingest").collect()] == [2]
    agg.start_aggregate(spark, source, f"{root}/items", agg.ITEMS, max_files_per_trigger=1).awaitTermination()
    assert [r.n_ratings for r in agg.current(spark, f"{root}/items", agg.ITEMS).collect()] == [5]
