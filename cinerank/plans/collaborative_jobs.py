"""Factor-model jobs: fit, predict, export, recommend, evaluate and persist."""

from __future__ import annotations

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import backtest, collaborative, evaluation, prepare
from cinerank.operators.quality import MAX_N, request_parameters
from cinerank.session import materialize, new_path
from cinerank.sources.tables import read_table, valid_ratings

SWEEP_RANKS = (5, 10, 15, 20, 30)


def ratings_and_split(spark: SparkSession, data_dir: str):
    """(valid ratings, split rows) with the oldest 20% of each user held out.
    Every model job reads both several times, so they are written, as one table:
    the split holds every rating."""
    ratings = valid_ratings(read_table(spark, data_dir, "user_ratings"))
    split = materialize(prepare.temporal_split(ratings, 0.8, holdout="oldest"), "split")
    return split.select(*ratings.columns), split


def fitted(spark: SparkSession, data_dir: str, max_iter: int = 15, rank: int = 20):
    """Fit ALS on the train rows; returns (model, ratings, split)."""
    ratings, split = ratings_and_split(spark, data_dir)
    model = collaborative.fit_als(split.where(F.col("split") == "train"), rank=rank, max_iter=max_iter)
    return model, ratings, split


def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor vectors of every trained user and movie (rank 20, 15 iterations)."""
    model, _, _ = fitted(spark, data_dir)
    return collaborative.all_factors(model)


def als_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factor-model predictions for held-out ratings with both sides trained."""
    model, _, split = fitted(spark, data_dir)
    test = split.where(F.col("split") == "test").select("event_id", "user_id", "item_id", "rating")
    return collaborative.predict(model, test).select(
        "event_id", "user_id", "item_id", "rating", F.col("prediction").cast("float")
    )


def item_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned factor vector of every trained movie."""
    model, _, _ = fitted(spark, data_dir)
    return collaborative.factors(model, "item").withColumnRenamed("id", "item_id")


def als_recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 trained movies per trained user, already rated ones included."""
    model, _, _ = fitted(spark, data_dir)
    return collaborative.recommend(model, 10)


def als_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 trained movies per trained user that the user never rated."""
    model, ratings, _ = fitted(spark, data_dir)
    return collaborative.recommend(model, 10, exclude=ratings.select("user_id", "item_id"))


def als_recommend_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top n factor-model movies for users named in valid '/recommend'
    requests; one list per distinct user at the largest n, cut per request."""
    model, _, _ = fitted(spark, data_dir)
    req = request_parameters(
        read_table(spark, data_dir, "api_requests").where(F.col("endpoint") == "/recommend")
    ).where(F.col("reason").isNull()).select("request_id", "user_id", F.col("n_eff").alias("n"))
    lists = collaborative.recommend(model, MAX_N, users=req.select("user_id"))
    return req.join(lists, "user_id").where(F.col("rank") <= F.col("n")).select(
        "request_id", "rank", "item_id", "als_score"
    )


def als_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE of the factor model (n_scored, rmse)."""
    return evaluation.rmse(als_predict(spark, data_dir))


def rank_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out RMSE for ranks 5, 10, 15, 20 and 30 at 10 iterations, all on
    one split; one small record per rank."""
    _, split = ratings_and_split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test").select("user_id", "item_id", "rating")
    rows = None
    for rank in SWEEP_RANKS:
        model = collaborative.fit_als(train, rank=rank, max_iter=10)
        r = evaluation.rmse(collaborative.predict(model, test)).select(
            F.lit(rank).cast("int").alias("rank"), "n_scored", "rmse"
        )
        rows = r if rows is None else rows.unionByName(r)
    return rows


def als_save_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted factor model, load it back and return the loaded
    model's top-10 lists (identical to the fitted model's)."""
    model, _, _ = fitted(spark, data_dir)
    path = new_path(spark, "als-model")
    model.write().save(path)
    return collaborative.recommend(ALSModel.load(path), 10)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE and pooled precision, recall and F1 at 10 of the factor model's
    top-10 lists (seen items included), as one record."""
    model, _, split = fitted(spark, data_dir)
    test = split.where(F.col("split") == "test")
    err = evaluation.rmse(collaborative.predict(model, test.select("user_id", "item_id", "rating")))
    lists = collaborative.recommend(model, 10)
    ranking = evaluation.precision_recall_at_k(lists, prepare.relevant_items(test), 10)
    return ranking.crossJoin(err.select("rmse")).select(
        F.lit("als").alias("model"), "n_users", "rmse", "precision", "recall", "f1"
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The factor model against the bias baseline year by year, each learnt from all
    ratings before the year."""
    return backtest.rolling_backtest(valid_ratings(read_table(spark, data_dir, "user_ratings")))
