"""Factor model, blend and hybrid lists: invariants, brute force and round trips."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from cinerank.operators import collaborative, content, prepare
from cinerank.plans import hybrid_jobs
from cinerank.sources.tables import catalog, read_table, valid_ratings
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def fitted(spark):
    d = sf_dir("sf0.001")
    ratings = valid_ratings(read_table(spark, d, "user_ratings")).cache()
    split = prepare.temporal_split(ratings).cache()
    train = split.where(F.col("split") == "train")
    model = collaborative.fit_als(train)
    index = content.fit_content_index(catalog(read_table(spark, d, "movies")), 512)
    return model, index, ratings, split, train


def test_recommend_all_is_exact_top10(fitted):
    model, _, ratings, _, _ = fitted
    users = collaborative.factors(model, "user").toPandas()
    items = collaborative.factors(model, "item").toPandas().sort_values("id")
    u = np.stack(users.features.to_numpy()).astype(np.float64)
    it = np.stack(items.features.to_numpy()).astype(np.float64)
    iid = items.id.to_numpy()
    got = collaborative.recommend(model, 10).toPandas()
    seen = ratings.select("user_id", "item_id").toPandas()
    unseen = collaborative.recommend(model, 10, exclude=ratings.select("user_id", "item_id")).toPandas()
    for row, uid in enumerate(users.id):
        s = it @ u[row]
        order = sorted(range(len(iid)), key=lambda j: (-round(s[j], 9), iid[j]))
        mine = got[got.user_id == uid].sort_values("rank")
        assert [int(x) for x in mine.item_id] == [int(iid[j]) for j in order[:10]]
        assert np.allclose(mine.als_score.to_numpy(), [s[j] for j in order[:10]], atol=1e-4)
        rated = set(seen[seen.user_id == uid].item_id)
        keep = [int(iid[j]) for j in order if iid[j] not in rated][:10]
        assert [int(x) for x in unseen[unseen.user_id == uid].sort_values("rank").item_id] == keep


def test_training_rejects_bad_input(spark):
    big = spark.createDataFrame([(1, 3_000_000_000, 4.0)], "user_id BIGINT, item_id BIGINT, rating DOUBLE")
    with pytest.raises(ValueError, match="32 bits"):
        collaborative.fit_als(big)
    with pytest.raises(ValueError, match="empty"):
        collaborative.fit_als(big.where(F.lit(False)))


def test_content_index_round_trip(spark, fitted):
    _, index, _, _, _ = fitted
    path = os.path.join(tempfile.mkdtemp(prefix="cinerank-ci-"), "index")
    index.save(path)
    back = content.ContentIndex.load(spark.newSession(), path)
    assert back.params() == index.params()
    assert sorted(back.vectors.collect()) == sorted(index.vectors.collect())
    assert sorted(back.items.collect()) == sorted(index.items.collect())
    assert content.similar_items(back).orderBy("seed_id", "rank").collect() == \
        content.similar_items(index).orderBy("seed_id", "rank").collect()


def test_als_round_trip(fitted):
    model, _, _, _, _ = fitted
    path = os.path.join(tempfile.mkdtemp(prefix="cinerank-als-"), "als")
    model.write().save(path)
    back = ALSModel.load(path)
    assert sorted(collaborative.all_factors(back).collect()) == sorted(collaborative.all_factors(model).collect())


def test_batch_run_resumes(spark):
    run_dir = os.path.join(tempfile.mkdtemp(prefix="cinerank-run-"), "run")
    d = sf_dir("sf0.001")
    hybrid_jobs._step(spark, run_dir, "prepare", lambda: hybrid_jobs.prepare_tables(
        valid_ratings(read_table(spark, d, "user_ratings")), read_table(spark, d, "movies"), f"{run_dir}/data"))
    first = hybrid_jobs.run_batch(spark, d, run_dir).orderBy("user_id", "rank").collect()
    for step in ("prepare", "fit_als", "fit_content", "evaluate", "recommend"):
        assert os.path.exists(f"{run_dir}/_done/{step}")
    again = hybrid_jobs.run_batch(spark, d, run_dir).orderBy("user_id", "rank").collect()
    assert first == again
    ev = spark.read.parquet(f"{run_dir}/evaluation").first()
    assert ev["model"] == "als" and ev["n_users"] > 0


def test_fit_keeps_few_iterations_on_disk(spark):
    ratings = spark.range(2000).selectExpr("id % 100 as user_id", "id % 37 as item_id", "1.0 + id % 5 as rating")
    shuffles = lambda: {f.getName().split("_")[1] for f in spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()) if f.getName().startswith("shuffle_")}
    before = shuffles()
    model = collaborative.fit_als(ratings, rank=2, max_iter=15)
    assert model.rank == 2 and len(shuffles() - before) <= 6
