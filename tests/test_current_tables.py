"""Current tables and id lookups: right rows after any merges, and only the needed files touched."""

import glob
import os
import random

import pytest
from pyspark.sql import functions as F
from cinerank.sources.current_tables import CurrentTable
from cinerank.sources.seen_ids import near_ids
from cinerank.sources.tables import read_table

SCHEMA = "k BIGINT, name STRING, v BIGINT"


def _files(table):
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table.root}/data/*/*/*.parquet")}


def _in_force(table, spark):
    return {f"{p.folder}/bucket={p.bucket}" for p in table.last_commit(spark).parts}


def test_merges_equal_a_dictionary(spark, tmp_path):
    """Random merges with null and repeated keys over time, checked after each one; the table outgrows its buckets."""
    table, expected, rng = CurrentTable(str(tmp_path / "t"), ("k", "name"), SCHEMA, bucket_rows=20), {}, random.Random(3)
    assert table.read(spark).count() == 0 and table.version(spark) == 0
    buckets = []
    for version, size in enumerate([0, 30, 5, 90, 1, 40], start=1):
        rows = {(rng.choice([None, *range(60)]), rng.choice([None, "", "a"])): rng.randrange(1000) for _ in range(size)}
        expected |= rows
        table.merge(spark.createDataFrame([(*k, v) for k, v in rows.items()], SCHEMA), version)
        found = table.read(spark).collect()
        assert len(found) == len(expected) and {(r.k, r.name): r.v for r in found} == expected
        buckets.append(table.last_commit(spark).buckets)
    assert buckets == sorted(buckets) and buckets[-1] > buckets[0]


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = CurrentTable(str(tmp_path / "t"), ("k",), "k BIGINT, v BIGINT", bucket_rows=100)
    table.merge(spark.range(1000).select(F.col("id").alias("k"), F.lit(0).cast("bigint").alias("v")), 1)
    files, before = _files(table), _in_force(table, spark)
    assert len(before) == 20
    table.merge(spark.createDataFrame([(7, 1)], "k BIGINT, v BIGINT"), 2)
    after = _in_force(table, spark)
    assert len(before - after) == len(after - before) == 1
    assert files.items() <= _files(table).items()
    assert table.read(spark).agg(F.count("*"), F.sum("v")).first() == (1000, 1)


def test_failed_and_repeated_merges_change_nothing(spark, tmp_path):
    table = CurrentTable(str(tmp_path / "t"), ("k",), "k BIGINT, v BIGINT")
    row = lambda v: spark.createDataFrame([(1, v)], "k BIGINT, v BIGINT")
    table.merge(row(1), 1)

    def fails(old, new):
        raise RuntimeError("stopped half-way")

    with pytest.raises(RuntimeError):
        table.merge(row(5), 2, fails)
    assert table.read(spark).first().v == 1 and table.version(spark) == 1
    add = lambda old, new: old.unionByName(new).groupBy("k").agg(F.sum("v").alias("v"))
    for _ in range(2):
        table.merge(row(5), 2, add)
    assert table.read(spark).first().v == 6


def test_id_lookups_read_only_files_with_near_ids(spark, tmp_path):
    """Ids rise from file to file; a batch of new ids and one old copy reads the old copy's file alone."""
    for i in range(10):
        spark.range(i * 1000, (i + 1) * 1000).withColumnRenamed("id", "event_id").coalesce(1).write.parquet(f"{tmp_path}/batch_id={i}")
    written = spark.read.parquet(str(tmp_path))
    batch = spark.createDataFrame([(2500,), (2500,), (None,), *[(i,) for i in range(10_000, 10_100)]], "event_id BIGINT")
    near = near_ids(written, batch)
    assert [r.event_id for r in near.collect()] == [2500]
    leaves = near._jdf.queryExecution().executedPlan().collectLeaves()
    assert leaves.apply(0).metrics().apply("numOutputRows").value() == 1000


@pytest.mark.parametrize("ids", [[], [5], [-2**63, 2**63 - 1, 0], list(range(-50, 50, 7))])
def test_id_lookups_lose_no_id(spark, ids):
    written = spark.createDataFrame([(i,) for i in [-2**63, -1, 0, 5, 6, 2**63 - 1, *range(-50, 50)]], "event_id BIGINT")
    batch = spark.createDataFrame([(i,) for i in ids], "event_id BIGINT")
    shared = lambda rows: sorted(r.event_id for r in rows.join(batch, "event_id", "left_semi").collect())
    assert shared(near_ids(written, batch)) == shared(written)
