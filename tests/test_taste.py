"""Movies liked together, reasons, hidden likes and audiences against brute force."""

import numpy as np
import pandas as pd
import pytest

from cinerank.operators import audience, content
from cinerank.sources.tables import catalog, read_table, valid_ratings
from tests.conftest import sf_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def world(spark, request):
    """Valid ratings, the content index and its matrix."""
    d = sf_dir(request.param)
    ratings = valid_ratings(read_table(spark, d, "user_ratings"))
    if request.param == "odd":
        ratings = ratings.where("user_id % 9 = 0")
    ratings = ratings.cache()
    index = content.fit_content_index(catalog(read_table(spark, d, "movies")), 512)
    ids = np.sort([r.movie_id for r in index.items.collect()])
    matrix = np.zeros((len(ids), 512))
    for r in index.vectors.collect():
        matrix[np.searchsorted(ids, r.movie_id), r.feature] = r.weight
    return ratings, index, ids, matrix


def _profile(rows, ids, matrix):
    liked = rows[(rows.rating >= 3.5) & rows.item_id.isin(ids)]
    total = (liked.rating.to_numpy(float)[:, None] * matrix[np.searchsorted(ids, liked.item_id)]).sum(axis=0)
    return liked, total / (np.linalg.norm(total) or 1)


def test_audience_skips_hopeless_blocks(spark):
    """2,000 users in 20 groups with a taste of their own each; blocks of 50 users."""
    rng = np.random.default_rng(1)
    taste = rng.random((2000, 60)) * (np.arange(60) // 3 == np.arange(2000)[:, None] % 20)
    taste += 0.01 * rng.random((2000, 60))
    films = rng.random((30, 60)) * (np.arange(60) // 3 == np.arange(30)[:, None] % 20)
    frame = lambda m: spark.createDataFrame([(k, list(range(60)), v.tolist()) for k, v in enumerate(m)], "id long, idx array<int>, val array<double>")
    seen = spark.createDataFrame([(m, u) for m in range(30) for u in range(m % 20, 400, 20)], "movie_id long, user_id long")
    best, scored = audience.best_users(frame(films), frame(taste), 5, dim=60, exclude=seen, user_block=50, movie_block=8)
    keys = np.round(films @ taste.T, 9)
    keys[tuple(zip(*seen.collect()))] = -1
    want = {m: np.lexsort((np.arange(2000), -keys[m]))[:5].tolist() for m in range(30)}
    got = best.orderBy("rank").toPandas().groupby("movie_id").user_id.apply(list).to_dict()
    assert got == want
    assert scored.count() < 30 * 40 / 4  # of 30 movies and 40 blocks, most pairs are skipped


def test_options_of_content_lists(spark):
    d = sf_dir("sf0.001")
    index = content.fit_content_index(catalog(read_table(spark, d, "movies")), 512)
    itself = content.similar_items(index, 400, exclude_self=False).where("seed_id = movie_id")
    assert itself.count() == index.items.count()
    ratings = valid_ratings(read_table(spark, d, "user_ratings")).where("user_id % 5 = 0").cache()
    nothing = ratings.select("user_id", "item_id").limit(0)
    usual, free = (content.content_recommend(ratings, index, 3, seen=seen).toPandas() for seen in (None, nothing))
    assert len(free) == 3 * free.user_id.nunique() == len(usual)
    one = free[free["rank"] == 1][["user_id", "movie_id"]]
    again = content.content_recommend(ratings, index, 2, seen=spark.createDataFrame(one.rename(columns={"movie_id": "item_id"}))).toPandas()
    want = free[free["rank"] > 1].sort_values(["user_id", "rank"]).movie_id.tolist()
    assert again.sort_values(["user_id", "rank"]).movie_id.tolist() == want
