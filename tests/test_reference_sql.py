"""Each job with a reference SQL statement returns the same rows as that SQL
run by an embedded engine over the same tables."""

import pytest
from cinerank.plans import rating_reports as rr
from tests.conftest import duck_for, sf_dir


def test_split_of_very_active_users(spark):
    """Two users with 200,000 ratings each, over many partitions and with every column kept."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from cinerank.operators.prepare import temporal_split

    ratings = spark.range(0, 400_000, 1, 13).select(
        F.col("id").alias("event_id"), (F.col("id") % 2).alias("user_id"), (F.col("id") * 7919 % 10_007).alias("item_id"),
        (F.col("id") % 5 + 1).cast("float").alias("rating"), (F.col("id") * 31 % 1_000).alias("ts"))
    order = Window.partitionBy("user_id").orderBy(F.desc("ts"), "item_id", "event_id")
    want = ratings.withColumn("want", F.row_number().over(order))
    got = temporal_split(ratings)
    assert got.count() == 400_000
    both = got.join(want.select("event_id", "want"), "event_id")
    assert both.where((F.col("pos") != F.col("want")) | (F.col("n_user") != 200_000)
                      | ((F.col("split") == "train") != (F.col("want") <= 160_000))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_reports(spark, folder):
    """Item reach within 10 % (2 users for items of at most 100), and quantiles that are near the exact ones."""
    d = sf_dir(folder)
    duck = duck_for(d)
    valid = ("user_ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating BETWEEN 1 AND 5 "
             "AND NOT isnan(rating) AND ts BETWEEN 0 AND 9999999999")
    exact = dict(duck.sql(f"SELECT item_id, count(DISTINCT user_id) FROM {valid} GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in rr.approx_item_reach(spark, d).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[i] - n) <= (2 if n <= 100 else 0.1 * n) for i, n in exact.items())
    counts = sorted(r.n_ratings for r in rr.user_activity(spark, d).collect())
    for r in rr.approx_activity_quantiles(spark, d).collect():
        below, upto = sum(c < r.n_ratings for c in counts), sum(c <= r.n_ratings for c in counts)
        assert below / len(counts) - 0.01 <= r.q <= upto / len(counts) + 0.01
