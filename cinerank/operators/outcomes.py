"""What the recommendation service makes of its requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators.prepare import LIKE_THRESHOLD
from cinerank.operators.quality import request_parameters

#: A user with fewer ratings has none in the training part of the history.
TRAINED_FROM = 2
DAY_MICROS = 86_400_000_000


def known_users(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(user_id): users with a factor vector or a taste profile.

    Two ratings give factors, so the catalog is looked up only for users with a single one.
    """
    users = ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("rating").alias("rating"), F.max("item_id").alias("item_id"))
    single = users.where((F.col("n") < TRAINED_FROM) & (F.col("rating") >= LIKE_THRESHOLD))
    profiled = single.join(movies.select(F.col("movie_id").alias("item_id")), "item_id", "left_semi")
    return users.where(F.col("n") >= TRAINED_FROM).select("user_id").unionByName(profiled.select("user_id"))


def service_outcomes(requests: DataFrame, ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Requests per UTC day, endpoint and outcome (``ok``, ``invalid`` or ``not_found``) with
    their share of the day's requests to the endpoint.

    Equal requests are counted before users and movies are looked up, so one that is asked
    for all the time is one row.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("requested_at") / F.lit(DAY_MICROS)).cast("int"))
    subject = lambda endpoint, column: F.when(F.col("endpoint") == endpoint, F.col(column))
    counted = request_parameters(requests).groupBy(
        day.alias("day"), "endpoint", "reason", subject("/recommend", "user_id").alias("user_id"),
        subject("/similar", "movie_id").alias("movie_id")).agg(F.count(F.lit(1)).alias("n"))
    users = known_users(ratings, movies).withColumn("known_user", F.lit(True))
    titles = movies.select("movie_id").distinct().withColumn("known_movie", F.lit(True))
    missing = ((F.col("endpoint") == "/recommend") & F.col("known_user").isNull()) | (
        (F.col("endpoint") == "/similar") & F.col("known_movie").isNull())
    outcome = (F.when(F.col("reason") == "endpoint", "not_found").when(F.col("reason").isNotNull(), "invalid")
               .when(missing, "not_found").otherwise("ok"))
    found = counted.join(users, "user_id", "left").join(titles, "movie_id", "left").groupBy(
        "day", "endpoint", outcome.alias("outcome")).agg(F.sum("n").alias("n_requests"))
    everything = F.sum("n_requests").over(Window.partitionBy("day", "endpoint"))
    return found.withColumn("share", F.col("n_requests") / everything)
