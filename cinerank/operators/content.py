"""Content-based recommendation: the TF-IDF content index, user taste
profiles, similar items and per-user content recommendations."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import features as feat
from cinerank.operators.prepare import LIKE_THRESHOLD
from cinerank.operators.similarity import packed_vectors, top_n_dot
from cinerank.session import materialize, path_exists


@dataclass
class ContentIndex:
    """A fitted content index.

    ``vectors``: movie_id, feature, weight (non-zero entries of unit vectors);
    ``items``: movie_id, title for every indexed movie, zero vectors included.
    ``num_features`` is the bucket count, or None for exact tokens (then
    ``feature`` is the token text).
    """

    vectors: DataFrame
    items: DataFrame
    num_features: int | None = 512
    split_genres: bool = False

    def params(self) -> dict:
        return {"num_features": self.num_features, "split_genres": self.split_genres}

    def save(self, path: str, *, overwrite: bool = False) -> None:
        """Write vectors, titles and parameters under ``path``.  Refuses an
        existing path unless ``overwrite`` is set."""
        spark = self.vectors.sparkSession
        if path_exists(spark, path) and not overwrite:
            raise FileExistsError(f"{path} exists; pass overwrite=True to replace it")
        mode = "overwrite" if overwrite else "errorifexists"
        self.vectors.write.mode(mode).parquet(f"{path}/vectors")
        self.items.write.mode(mode).parquet(f"{path}/items")
        spark.createDataFrame([(json.dumps(self.params()),)], "params STRING").coalesce(1).write.mode(
            mode
        ).parquet(f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ContentIndex":
        params = json.loads(spark.read.parquet(f"{path}/params").first()["params"])
        return cls(
            vectors=spark.read.parquet(f"{path}/vectors"),
            items=spark.read.parquet(f"{path}/items"),
            num_features=params["num_features"],
            split_genres=params["split_genres"],
        )


def fit_content_index(catalog: DataFrame, num_features: int | None = 512, *,
                      split_genres: bool = False) -> ContentIndex:
    """Item text -> tokens -> term counts (hashed or exact) -> TF-IDF -> unit
    length.  ``catalog`` must hold one row per movie with ``genres``."""
    texts = feat.item_texts(catalog, split_genres=split_genres)
    tf = feat.term_frequencies(texts, num_features)
    n_docs = catalog.agg(F.count(F.lit(1)).alias("n_docs"))
    weighted = feat.tf_idf(tf, n_docs, bounded_features=num_features is not None)
    vectors = materialize(feat.l2_normalize(weighted, "movie_id"), "index-vectors")
    items = materialize(catalog.select("movie_id", "title"), "index-items")
    return ContentIndex(vectors, items, num_features, split_genres)


def _dim(index: ContentIndex) -> int:
    if index.num_features is None:
        raise ValueError("similarity needs a hashed index (num_features set)")
    return index.num_features


def item_vectors(index: ContentIndex) -> DataFrame:
    """The vector of every indexed movie as one row (id, idx, val), zero vectors included."""
    return packed_vectors(index.vectors, "movie_id", index.items)


def user_profiles(ratings: DataFrame, index: ContentIndex,
                  threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Unit-length taste vectors: the rating-weighted mean of the vectors of
    liked movies (re-ratings each count), scaled to unit length.

    Likes are summed per (user, item) before the join to the index, so a
    blockbuster costs one row per liker, and the per-user, per-feature sum is a
    partial aggregate.  Only non-zero weights are returned.
    """
    liked = (
        ratings.where(F.col("rating") >= threshold)
        .groupBy("user_id", "item_id")
        .agg(F.sum(F.col("rating").cast("double")).alias("_r"))
    )
    vec = index.vectors.select(F.col("movie_id").alias("item_id"), "feature", "weight")
    summed = (
        liked.join(vec, "item_id")
        .groupBy("user_id", "feature")
        .agg(F.sum(F.col("_r") * F.col("weight")).alias("weight"))
    )
    return feat.l2_normalize(summed, "user_id").select("user_id", "feature", "weight")


def profile_users(ratings: DataFrame, index: ContentIndex,
                  threshold: float = LIKE_THRESHOLD) -> DataFrame:
    """Users with at least one liked indexed movie (their profile may be zero)."""
    liked = ratings.where(F.col("rating") >= threshold).select("user_id", "item_id")
    known = index.items.select(F.col("movie_id").alias("item_id"))
    return liked.join(known, "item_id", "left_semi").select("user_id").distinct()


def _ranked(top: DataFrame, index: ContentIndex, id_name: str, titles: bool = True) -> DataFrame:
    if titles:
        top = top.join(index.items.select(F.col("movie_id").alias("item_id"), "title"), "item_id", "left")
    return top.select(
        F.col("qid").alias(id_name),
        "rank",
        F.col("item_id").alias("movie_id"),
        *["title"] * titles,
        F.round("score", 6).alias("score"),
    )


def similar_items(index: ContentIndex, n: int = 10, seeds: DataFrame | None = None, *,
                  exclude_self: bool = True) -> DataFrame:
    """Top ``n`` indexed movies per seed by cosine (seed_id, rank, movie_id,
    title, score rounded to 6 places).  Seeds default to every indexed movie;
    zero-score movies fill short lists.  A seed is no answer to itself unless
    ``exclude_self`` is off."""
    items = item_vectors(index)
    queries = items if seeds is None else packed_vectors(
        index.vectors, "movie_id", seeds.select("movie_id").distinct().join(index.items, "movie_id", "left_semi"))
    top = top_n_dot(queries, items, n, dim=_dim(index), exclude_self=exclude_self)
    return _ranked(top, index, "seed_id")


def similar_to_movie(index: ContentIndex, movie_id: int, n: int = 10) -> DataFrame:
    """Top ``n`` movies similar to one seed; an id that is not indexed raises
    ``ValueError`` (a seeds table with unknown ids yields no rows instead)."""
    seed = index.items.where(F.col("movie_id") == movie_id).select("movie_id")
    if seed.isEmpty():
        raise ValueError(f"movie_id {movie_id} is not in the content index")
    return similar_items(index, n, seed)


def content_recommend(history: DataFrame, index: ContentIndex, n: int = 10,
                      threshold: float = LIKE_THRESHOLD, *, seen: DataFrame | None = None,
                      titles: bool = True) -> DataFrame:
    """Top ``n`` unseen indexed movies per user by cosine to the user's profile.

    ``history`` (user_id, item_id, rating) gives the likes and, by default, the seen
    movies: every movie the user rated is excluded.  ``seen`` (user_id, item_id)
    excludes these pairs instead; an empty table excludes nothing.  Without ``titles`` the
    lists are not shuffled once more to look them up."""
    users = profile_users(history, index, threshold)
    profiles = packed_vectors(user_profiles(history, index, threshold), "user_id", users)
    seen = (history if seen is None else seen).select(F.col("user_id").alias("qid"), "item_id").distinct()
    seen = seen.join(users.select(F.col("user_id").alias("qid")), "qid", "left_semi")
    top = top_n_dot(profiles, item_vectors(index), n, dim=_dim(index), exclude=seen)
    return _ranked(top, index, "user_id", titles)
