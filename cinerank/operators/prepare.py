"""Preparation of valid ratings: likes, centring, time split, relevance sets."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.ordering import number_within_groups
from cinerank.session import materialize

LIKE_THRESHOLD = 3.5


def liked_ratings(ratings: DataFrame, threshold: float = LIKE_THRESHOLD, users: DataFrame | None = None) -> DataFrame:
    """Ratings that count as liking a movie (rating at or above ``threshold``),
    of all users or only those in ``users`` (user_id)."""
    liked = ratings.where(F.col("rating") >= threshold)
    return liked if users is None else liked.join(users.select("user_id"), "user_id", "left_semi")


def center_ratings(ratings: DataFrame) -> DataFrame:
    """Add ``rating_norm`` = rating minus the user's mean rating.

    The means are written first: adaptive execution splits a hot user's
    partition of a join only when both sides are plain tables.
    """
    means = materialize(ratings.groupBy("user_id").agg(F.avg("rating").alias("_mean")), "means")
    return ratings.join(means, "user_id").withColumn(
        "rating_norm", F.col("rating").cast("double") - F.col("_mean")
    ).drop("_mean")


def temporal_split(
    ratings: DataFrame,
    ratio: float = 0.8,
    *,
    holdout: str = "oldest",
) -> DataFrame:
    """Number each user's ratings in time order and label them train or test.

    ``holdout="oldest"`` numbers newest first (ts descending, then item_id and
    event_id ascending), so the oldest ratings are held out; ``"newest"``
    numbers oldest first and holds out the newest, the sound choice for
    forward-looking evaluation.  Row k of n is train when k <= floor(ratio * n),
    computed in exact decimals; a one-rating user is test only.
    Adds ``pos``, ``n_user`` and ``split``.
    """
    if holdout == "oldest":
        order = [F.col("ts").desc(), F.col("item_id").asc(), F.col("event_id").asc()]
    elif holdout == "newest":
        order = [F.col("ts").asc(), F.col("item_id").asc(), F.col("event_id").asc()]
    else:
        raise ValueError(f"holdout must be 'oldest' or 'newest', not {holdout!r}")
    numbered = number_within_groups(ratings, "user_id", order, pos="pos", size="n_user")
    cut = F.floor(F.lit(Decimal(str(ratio))) * F.col("n_user"))
    return numbered.withColumn(
        "split", F.when(F.col("pos") <= cut, F.lit("train")).otherwise(F.lit("test"))
    )


def relevant_items(test: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Per user, the distinct held-out items rated at or above ``threshold``.

    Long form (user_id, item_id): one row per relevant pair.  The pairs are
    de-duplicated by a partial aggregate, so a heavy user never gathers in one task.
    """
    return (
        test.where(F.col("rating") >= threshold)
        .select("user_id", "item_id")
        .distinct()
    )


def relevant_item_sets(test: DataFrame, threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Relevant items as one sorted array per user (bounded by the catalog size)."""
    return (
        relevant_items(test, threshold)
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("item_id")).alias("items"))
        .withColumn("n_relevant", F.size("items").cast("int"))
    )


def cold_start_report(split: DataFrame) -> DataFrame:
    """Held-out rows whose user or item never appears in train."""
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    # Written first, so that adaptive execution can split a hot user or movie in the joins.
    train_users = materialize(train.select("user_id").distinct(), "users").withColumn("_u", F.lit(True))
    train_items = materialize(train.select("item_id").distinct(), "items").withColumn("_i", F.lit(True))
    flagged = (
        test.join(train_users, "user_id", "left")
        .join(train_items, "item_id", "left")
        .select(
            "user_id",
            F.col("_u").isNull().alias("new_user"),
            F.col("_i").isNull().alias("new_item"),
        )
    )
    return flagged.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if("new_user").alias("n_new_user"),
        F.count_if("new_item").alias("n_new_item"),
        F.count_if(F.col("new_user") | F.col("new_item")).alias("n_either"),
        F.count_distinct(F.when(F.col("new_user"), F.col("user_id"))).alias("n_users_test_only"),
    )
