"""Hybrid jobs: per-user hybrid lists, batch answers to recommendation
requests, blend sweeps, model comparison, persistence, dataset preparation
and the resumable end-to-end batch run."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import baseline, collaborative, content, evaluation, prepare, stats
from cinerank.operators.hybrid import HybridModel, candidate_pools, finish
from cinerank.operators.hybrid import hybrid_recommend as hybrid_lists
from cinerank.operators.quality import MAX_N, request_parameters
from cinerank.operators.ranking import blend, top_n
from cinerank.plans.collaborative_jobs import ratings_and_split
from cinerank.session import materialize, new_path, path_exists, shuffles_deleted
from cinerank.sources.tables import catalog, read_table, valid_ratings

SWEEP_WEIGHTS = (0.1, 0.2, 0.4, 0.6, 0.8, 0.9)


def _models(spark: SparkSession, data_dir: str, max_iter: int = 15):
    ratings, split = ratings_and_split(spark, data_dir)
    model = collaborative.fit_als(split.where(F.col("split") == "train"), max_iter=max_iter)
    index = content.fit_content_index(catalog(read_table(spark, data_dir, "movies")), 512)
    return model, index, ratings, split


def hybrid_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 hybrid recommendations (0.6 factor model, 0.4 content) for every
    trained user and every user with a liked catalog movie."""
    model, index, ratings, _ = _models(spark, data_dir)
    return hybrid_lists(model, index, ratings, 10, 0.6)


def hybrid_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid top 10 with every movie the user rated removed from both pools."""
    model, index, ratings, _ = _models(spark, data_dir)
    return hybrid_lists(model, index, ratings, 10, 0.6, exclude_seen=True)


def recommend_request_outcomes(spark: SparkSession, data_dir: str):
    """Answer every logged '/recommend' request in one batch.

    Returns (answers, not_found, rejected).  Pools depend on n (3n per side),
    so blends are keyed by (user, n); the pools themselves are computed once
    per distinct user at the largest n and cut by rank, which is exact because
    a single model's top 3n is a prefix of its top 150.
    """
    model, index, ratings, _ = _models(spark, data_dir)
    req = request_parameters(
        read_table(spark, data_dir, "api_requests").where(F.col("endpoint") == "/recommend")
    )
    rejected = req.where(F.col("reason").isNotNull()).select("request_id", "user_id", "reason")
    valid = req.where(F.col("reason").isNull()).select("request_id", "user_id", F.col("n_eff").alias("n"))
    users = valid.select("user_id").distinct()
    als_pool, content_pool = candidate_pools(model, index, ratings, 3 * MAX_N, users=users)
    served = als_pool.select("user_id").unionByName(content_pool.select("user_id")).distinct()
    not_found = valid.join(served, "user_id", "left_anti").select(
        "request_id", "user_id", F.lit("user_not_found").alias("reason")
    )
    keys = valid.select("user_id", "n").distinct()
    a = keys.join(als_pool, "user_id").where(F.col("rank") <= 3 * F.col("n")).drop("rank")
    c = keys.join(content_pool, "user_id").where(F.col("rank") <= 3 * F.col("n")).drop("rank")
    lists = finish(blend(a, c, 0.6, ("user_id", "n")), index, F.col("n"), ["user_id", "n"])
    answers = valid.join(lists, ["user_id", "n"]).select(
        "request_id", "rank", "item_id", "title", "hybrid_score", "als_score", "content_score"
    )
    return answers, not_found, rejected


def serve_recommend_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid top-n answers to all valid recommendation requests."""
    return recommend_request_outcomes(spark, data_dir)[0]


def blend_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blend of a stand-in collaborative pool (the 30 best train-mean movies,
    scored by the bias baseline) with each user's 30-best content pool built
    from train history; all scores min-max normalised per user."""
    _, split = ratings_and_split(spark, data_dir)
    train = split.where(F.col("split") == "train").select("event_id", "user_id", "item_id", "rating", "ts")
    index = content.fit_content_index(catalog(read_table(spark, data_dir, "movies")), 512)
    g, mu, mi = baseline.bias_baseline(train)
    top = baseline.top_mean_items(train, 30).select("item_id")
    # thirty rows: a bounded broadcast
    als_pool = (
        mu.crossJoin(F.broadcast(top)).join(mi, "item_id").crossJoin(F.broadcast(g))
        .select("user_id", "item_id", (F.col("mu") + F.col("mi") - F.col("g")).alias("als"))
    )
    content_pool = content.content_recommend(train, index, 30, titles=False).select(
        "user_id", F.col("movie_id").alias("item_id"), F.col("score").alias("content")
    )
    return blend(als_pool, materialize(content_pool, "content-pool"), 0.6).select(
        "user_id", "item_id", "als_score", "content_score", "hybrid_score"
    )


def _train_test(split: DataFrame):
    train = split.where(F.col("split") == "train").select("event_id", "user_id", "item_id", "rating", "ts")
    test = split.where(F.col("split") == "test")
    return train, test


def lists_per_weight(als_pool: DataFrame, content_pool: DataFrame) -> DataFrame:
    """Hybrid top-10 lists for every weight of the sweep.  Pools and their normalisation do
    not depend on the weight.  Each weight sorts the normalised pool by itself, since one sort
    of a copy for every weight outgrows a task's memory; what was shuffled is shared."""
    normed = blend(als_pool.drop("rank"), content_pool.drop("rank"), 0.0)
    hybrid_score = F.col("weight") * F.col("als_score") + (1 - F.col("weight")) * F.col("content_score")
    order = [F.round("hybrid_score", 9).desc(), F.col("item_id").asc()]
    return reduce(DataFrame.unionByName, [
        top_n(normed.withColumn("weight", F.lit(w)).withColumn("hybrid_score", hybrid_score), ["user_id"], order, 10)
        for w in SWEEP_WEIGHTS])


def weight_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled precision and recall at 10 of hybrid lists for blend weights 0.1
    to 0.9, from one ALS fit (10 iterations) and train-only history."""
    model, index, _, split = _models(spark, data_dir, max_iter=10)
    train, test = _train_test(split)
    als_pool, content_pool = candidate_pools(model, index, train, 30)
    lists = lists_per_weight(als_pool, content_pool)
    metrics = evaluation.precision_recall_at_k(lists, prepare.relevant_items(test), 10, ("weight",))
    grid = spark.createDataFrame([(w,) for w in SWEEP_WEIGHTS], "weight DOUBLE")
    return grid.join(metrics, "weight", "left").select(
        "weight", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"), "precision", "recall"
    )


def coverage_per_weight(lists: DataFrame, movies: DataFrame) -> DataFrame:
    """How many of ``movies`` (one row per movie_id) are on at least one of the lists of each weight."""
    known = movies.select(F.col("movie_id").alias("item_id"))
    listed = lists.select("weight", "item_id").distinct().join(known, "item_id", "left_semi").groupBy("weight").count()
    grid = lists.sparkSession.createDataFrame([(w,) for w in SWEEP_WEIGHTS], "weight DOUBLE")
    catalog_size = F.broadcast(known.agg(F.count(F.lit(1)).alias("n_catalog")))  # a single row
    found = F.coalesce("count", F.lit(0)).cast("bigint")
    return grid.join(listed, "weight", "left").crossJoin(catalog_size).select(
        "weight", "n_catalog", found.alias("n_recommended"), F.try_divide(found, "n_catalog").alias("coverage"))


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of catalog movies on at least one user's hybrid top-10 list, for each blend
    weight, from one ALS fit.  A low share means that most of the catalog is never shown."""
    model, index, ratings, _ = _models(spark, data_dir)
    return coverage_per_weight(lists_per_weight(*candidate_pools(model, index, ratings, 30)), index.items)


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled precision, recall and F1 at 10 of factor-model, content and
    hybrid lists on the same held-out ratings, with train-only history."""
    model, index, _, split = _models(spark, data_dir)
    train, test = _train_test(split)
    als = collaborative.recommend(model, 10).select(F.lit("als").alias("model"), "user_id", "item_id")
    cb = content.content_recommend(train, index, 10, titles=False).select(
        F.lit("content").alias("model"), "user_id", F.col("movie_id").alias("item_id")
    )
    hy = hybrid_lists(model, index, train, 10, 0.6).select(F.lit("hybrid").alias("model"), "user_id", "item_id")
    metrics = evaluation.precision_recall_at_k(
        als.unionByName(cb).unionByName(hy), prepare.relevant_items(test), 10, ("model",)
    )
    grid = spark.createDataFrame([("als",), ("content",), ("hybrid",)], "model STRING")
    return grid.join(metrics, "model", "left").select(
        "model", F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"), "precision", "recall", "f1"
    )


def hybrid_model_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the hybrid model (both sub-models, weight, titles, history), load
    it in a new session and return the loaded model's top-10 lists."""
    model, index, ratings, _ = _models(spark, data_dir)
    path = new_path(spark, "hybrid-model")
    HybridModel(model, index, ratings.select("user_id", "item_id", "rating"), 0.6).save(path)
    return HybridModel.load(spark.newSession(), path).recommend(10)


PREPARED_COLUMNS = ["event_id", "user_id", "item_id", "rating", "ts", "rating_norm", "split"]


def prepare_tables(ratings: DataFrame, movies: DataFrame, out: str) -> None:
    """Centre and split valid ratings, then write ``prepared`` (all rows),
    ``train``, ``test``, ``catalog`` and ``summary`` under ``out``."""
    split = prepare.temporal_split(prepare.center_ratings(ratings), 0.8, holdout="oldest")
    prepared = split.select(*PREPARED_COLUMNS)
    prepared.write.mode("overwrite").partitionBy("split").parquet(f"{out}/prepared")
    spark = ratings.sparkSession
    written = spark.read.parquet(f"{out}/prepared")
    written.where(F.col("split") == "train").drop("split").write.mode("overwrite").parquet(f"{out}/train")
    written.where(F.col("split") == "test").drop("split").write.mode("overwrite").parquet(f"{out}/test")
    catalog(movies).write.mode("overwrite").parquet(f"{out}/catalog")
    stats.dataset_summary(written, movies).write.mode("overwrite").parquet(f"{out}/summary")


def prepare_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, centre and split the ratings, write train, test, catalog and
    summary tables under the shared folder, and return the prepared rows."""
    out = new_path(spark, "prepared")
    prepare_tables(valid_ratings(read_table(spark, data_dir, "user_ratings")),
                   read_table(spark, data_dir, "movies"), out)
    return spark.read.parquet(f"{out}/prepared").select(*PREPARED_COLUMNS)


def _step(spark: SparkSession, run_dir: str, name: str, work) -> None:
    """Run ``work`` unless the step already completed in ``run_dir``; a step
    is complete once its marker table exists, written after its outputs."""
    marker = f"{run_dir}/_done/{name}"
    if path_exists(spark, marker):
        return
    with shuffles_deleted(spark):
        work()
    spark.createDataFrame([(name,)], "step STRING").coalesce(1).write.mode("overwrite").parquet(marker)


def run_batch(spark: SparkSession, data_dir: str, run_dir: str, *, n: int = 10,
              weight: float = 0.6) -> DataFrame:
    """The whole batch: prepare, fit both models, evaluate and write hybrid
    top-n lists for every user, each step written under ``run_dir``.  Calling
    again with the same ``run_dir`` resumes after the last completed step."""
    _step(spark, run_dir, "prepare", lambda: prepare_tables(
        valid_ratings(read_table(spark, data_dir, "user_ratings")),
        read_table(spark, data_dir, "movies"), f"{run_dir}/data"))
    train = spark.read.parquet(f"{run_dir}/data/train")
    test = spark.read.parquet(f"{run_dir}/data/test")
    cat = spark.read.parquet(f"{run_dir}/data/catalog")
    history = spark.read.parquet(f"{run_dir}/data/prepared").select("user_id", "item_id", "rating")

    _step(spark, run_dir, "fit_als", lambda: collaborative.fit_als(train).write().overwrite().save(
        f"{run_dir}/models/als"))
    _step(spark, run_dir, "fit_content", lambda: content.fit_content_index(cat, 512).save(
        f"{run_dir}/models/content", overwrite=True))
    model = ALSModel.load(f"{run_dir}/models/als")
    index = content.ContentIndex.load(spark, f"{run_dir}/models/content")

    def evaluate():
        err = evaluation.rmse(collaborative.predict(model, test.select("user_id", "item_id", "rating")))
        ranking = evaluation.precision_recall_at_k(
            collaborative.recommend(model, n), prepare.relevant_items(test), n)
        ranking.crossJoin(err.select("rmse")).select(
            F.lit("als").alias("model"), "n_users", "rmse", "precision", "recall", "f1"
        ).write.mode("overwrite").parquet(f"{run_dir}/evaluation")

    _step(spark, run_dir, "evaluate", evaluate)
    _step(spark, run_dir, "recommend", lambda: hybrid_lists(model, index, history, n, weight).write.mode(
        "overwrite").parquet(f"{run_dir}/recommendations"))
    return spark.read.parquet(f"{run_dir}/recommendations")


def train_evaluate_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole batch run in a fresh run folder; returns the hybrid top-10 lists."""
    return run_batch(spark, data_dir, new_path(spark, "batch-run"))
