"""Catalog operators: genre views, lookups, paging and cold-start items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.genres import GENRES
from cinerank.operators.ordering import global_positions


def movie_genres(catalog: DataFrame) -> DataFrame:
    """One row per movie with its ordered genre list and pipe-joined string."""
    return catalog.select("movie_id", "title", "genres", "genre_string")


def movies_with_genre(catalog: DataFrame, genre: str) -> DataFrame:
    """Movies whose genre list contains ``genre`` (exact, case-sensitive)."""
    return catalog.where(F.array_contains("genres", genre)).select(
        "movie_id", "title", "genre_string"
    )


def genre_vocabulary(spark, labels: list[str] = GENRES) -> DataFrame:
    """The genre labels with their flag position, as a small fixed table."""
    return spark.createDataFrame(
        [(i, name) for i, name in enumerate(labels)], "genre_pos INT, genre STRING"
    )


def genre_counts(catalog: DataFrame, *, skip_unknown: bool = True) -> DataFrame:
    """Movies per genre, zero counts kept.  Explode-and-count is a partial
    aggregate over at most 19 keys, so no shuffle grows with the catalog."""
    counts = (
        catalog.select("movie_id", F.explode("genres").alias("genre"))
        .groupBy("genre")
        .agg(F.count_distinct("movie_id").alias("n_movies"))
    )
    vocab = genre_vocabulary(catalog.sparkSession)
    if skip_unknown:
        vocab = vocab.where(F.col("genre") != "unknown")
    return (
        vocab.join(counts, "genre", "left")
        .select("genre", F.coalesce("n_movies", F.lit(0)).cast("bigint").alias("n_movies"))
    )


def lookup_movies(ids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Resolve ``movie_id`` values against the catalog; ``found`` flags known ids."""
    known = catalog.select("movie_id", "title", F.lit(True).alias("_found"))
    return ids.select("movie_id").distinct().join(known, "movie_id", "left").select(
        "movie_id", F.coalesce("_found", F.lit(False)).alias("found"), "title"
    )


def attach_titles(df: DataFrame, catalog: DataFrame, *, id_col: str = "item_id",
                  default: str | None = None) -> DataFrame:
    """Left-join catalog titles onto ``df``; unknown ids get ``default``."""
    titles = catalog.select(F.col("movie_id").alias(id_col), F.col("title").alias("_title"))
    title = F.col("_title") if default is None else F.coalesce("_title", F.lit(default))
    return df.join(titles, id_col, "left").withColumn("title", title).drop("_title")


def catalog_pages(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Answer page requests (request_id, page, page_size) against the catalog
    ordered by ``movie_id``.

    Each request expands to its at most ``page_size`` positions and equi-joins
    the globally numbered catalog, so the work is proportional to the rows
    served, not to requests times catalog size.
    """
    numbered = global_positions(catalog.select("movie_id", "title", "genre_string"),
                                [F.col("movie_id")], "_gpos")
    total = catalog.agg(F.count_distinct("movie_id").alias("total"))
    page, size = F.col("page").cast("bigint"), F.col("page_size").cast("bigint")
    slots = (
        requests.crossJoin(F.broadcast(total))  # one row
        .where((page - 1) * size < F.col("total"))
        .select("request_id", "total", F.posexplode(F.sequence((page - 1) * size + 1, page * size)).alias("_slot", "_gpos"))
    )
    return slots.join(numbered, "_gpos").select(
        "request_id",
        (F.col("_slot") + 1).cast("int").alias("position"),
        "movie_id",
        "title",
        "genre_string",
        F.col("total").cast("bigint").alias("total"),
    )


def unrated_movies(catalog: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog movies with no rating row: the catalog's cold-start items."""
    rated = ratings.select(F.col("item_id").alias("movie_id"))
    return catalog.join(rated, "movie_id", "left_anti").select("movie_id", "title")
