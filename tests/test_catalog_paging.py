"""Catalog positions and pages across many partitions."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from cinerank.operators.catalog import catalog_pages
from cinerank.operators.ordering import global_positions


def test_global_positions_across_partitions(spark):
    ids = spark.range(0, 5000, 7).select((F.col("id") * 13 % 9973).alias("movie_id")).repartition(9)
    got = global_positions(ids, [F.col("movie_id")], "position")
    want = ids.withColumn("position", F.row_number().over(Window.orderBy("movie_id")).cast("long"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_large_catalog_keeps_every_movie(spark):
    movies = spark.range(0, 400_000, 1, 11).select(
        (F.col("id") * 7919 % 400_009).alias("movie_id"), F.concat(F.lit("movie "), F.col("id")).alias("title"))
    got = global_positions(movies, [F.col("movie_id")], "position")
    want = movies.withColumn("want", F.row_number().over(Window.orderBy("movie_id")))
    assert got.count() == 400_000
    assert got.join(want, "movie_id").where("position <> want").count() == 0


def test_pages_past_the_end_are_empty(spark):
    cat = spark.range(1, 46).select(
        F.col("id").alias("movie_id"), F.concat(F.lit("t"), F.col("id")).alias("title"),
        F.lit("").alias("genre_string")).repartition(5)
    req = spark.createDataFrame([(1, 1, 20), (2, 3, 20), (3, 4, 20), (4, 2, 45), (5, 50_000_000, 100)],
                                "request_id BIGINT, page INT, page_size INT")
    rows = catalog_pages(req, cat).collect()
    by_req = {}
    for r in rows:
        by_req.setdefault(r.request_id, []).append((r.position, r.movie_id))
    assert sorted(by_req[1]) == [(i, i) for i in range(1, 21)]
    assert sorted(by_req[2]) == [(i, 40 + i) for i in range(1, 6)]
    assert not {3, 4, 5} & set(by_req)
    assert {r.total for r in rows} == {45}
