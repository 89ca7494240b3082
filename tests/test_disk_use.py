"""Shuffle files must not outlive the work that needs them."""

import os
import time

from pyspark.sql import functions as F

from cinerank.operators import collaborative
from cinerank.plans.collaborative_jobs import ratings_and_split
from cinerank.session import SHUFFLE_CLEANUP, materialize
from cinerank.sources.tables import read_table, valid_ratings
from tests.conftest import sf_dir


def shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    return {f for folder in folders for _, _, files in os.walk(folder) for f in files if f.startswith("shuffle_")}


def left_after(spark, before: set[str]) -> set[str]:
    """New shuffle files; executors delete theirs a moment after the query."""
    for _ in range(50):
        if not (left := shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    return left


def test_materialize_leaves_no_shuffle_files(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP, None)
    counts = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    written = materialize(counts)
    assert not left_after(spark, before)
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert written.count() == 100
    assert counts.count() == 100  # the frame itself can still be used


def test_fitting_keeps_the_files_of_one_iteration(spark):
    ratings = spark.createDataFrame(
        [(u, i, float(1 + (u * i) % 5)) for u in range(1, 13) for i in range(1, 9) if (u + i) % 3], "user_id long, item_id long, rating double")
    before = shuffle_files(spark)
    model = collaborative.fit_als(ratings, rank=3, max_iter=6)
    for _ in range(20):
        spark.sparkContext._jvm.System.gc()
        if (kept := len({f.split("_")[1] for f in shuffle_files(spark) - before})) < 7:
            break
        time.sleep(0.3)
    assert kept < 7  # two iterations leave seven shuffles, one leaves five
    assert model.userFactors.count() == 12


def test_ratings_and_split_share_one_table(spark):
    ratings, split = ratings_and_split(spark, sf_dir("sf0.001"))
    assert set(ratings.inputFiles()) == set(split.inputFiles())
    want = valid_ratings(read_table(spark, sf_dir("sf0.001"), "user_ratings"))
    assert ratings.schema == want.schema and sorted(ratings.collect()) == sorted(want.collect())
