"""Catalog jobs: genre views, per-genre counts, seed lookups, page serving and
cold-start items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import catalog as cat
from cinerank.operators.quality import request_parameters
from cinerank.plans.sql_common import CATALOG_CTE, GENRE_VOCAB_CTE, VALID_RATINGS_CTE
from cinerank.sources.tables import catalog, read_table, valid_ratings


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog(read_table(spark, data_dir, "movies"))


def movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each catalog movie with its ordered genre list and pipe-joined genre string."""
    return cat.movie_genres(_catalog(spark, data_dir))


MOVIE_GENRES_SQL = f"""WITH {CATALOG_CTE}
SELECT movie_id, title, genres, genre_string FROM CG"""


def movies_with_genre(spark: SparkSession, data_dir: str, genre: str = "Thriller") -> DataFrame:
    """Catalog movies carrying one genre (default Thriller)."""
    return cat.movies_with_genre(_catalog(spark, data_dir), genre)


MOVIES_WITH_GENRE_SQL = f"""WITH {CATALOG_CTE}
SELECT movie_id, title, genre_string FROM CG WHERE list_contains(genres, 'Thriller')"""


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies per genre (18 genres, 'unknown' skipped), zeros kept."""
    return cat.genre_counts(_catalog(spark, data_dir))


GENRE_COUNTS_SQL = f"""WITH {CATALOG_CTE}, {GENRE_VOCAB_CTE},
E AS (SELECT movie_id, unnest(genres) AS genre FROM C)
SELECT V.genre, CAST(count(DISTINCT E.movie_id) AS BIGINT) AS n_movies
FROM V LEFT JOIN E ON V.genre = E.genre
WHERE V.genre <> 'unknown' GROUP BY V.genre"""


def lookup_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed ids of similar-movie requests resolved against the catalog."""
    req = read_table(spark, data_dir, "api_requests")
    seeds = req.where((F.col("endpoint") == "/similar") & F.col("movie_id").isNotNull())
    return cat.lookup_movies(seeds.select("movie_id"), _catalog(spark, data_dir))


LOOKUP_MOVIES_SQL = f"""WITH {CATALOG_CTE},
Q AS (SELECT DISTINCT movie_id FROM api_requests WHERE endpoint = '/similar' AND movie_id IS NOT NULL)
SELECT Q.movie_id, C.movie_id IS NOT NULL AS found, C.title
FROM Q LEFT JOIN C ON Q.movie_id = C.movie_id"""


def serve_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid catalog-listing requests answered in one batch."""
    req = request_parameters(
        read_table(spark, data_dir, "api_requests").where(F.col("endpoint") == "/movies")
    ).where(F.col("reason").isNull())
    pages = req.select(
        "request_id", F.col("page_eff").alias("page"), F.col("page_size_eff").alias("page_size")
    )
    return cat.catalog_pages(pages, _catalog(spark, data_dir))


SERVE_CATALOG_PAGES_SQL = f"""WITH {CATALOG_CTE},
P AS (SELECT movie_id, title, genre_string, row_number() OVER (ORDER BY movie_id) AS gpos FROM CG),
T AS (SELECT count(DISTINCT movie_id) AS total FROM CG),
Q AS (SELECT request_id, coalesce(page, 1) AS page, coalesce(page_size, 20) AS page_size
      FROM api_requests WHERE endpoint = '/movies'),
V AS (SELECT * FROM Q WHERE page >= 1 AND page_size BETWEEN 1 AND 100)
SELECT V.request_id, CAST(P.gpos - (V.page - 1) * V.page_size AS INTEGER) AS position,
       P.movie_id, P.title, P.genre_string, CAST(T.total AS BIGINT) AS total
FROM V JOIN P ON P.gpos > (V.page - 1) * V.page_size AND P.gpos <= V.page * V.page_size
CROSS JOIN T"""


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog movies without any valid rating (cold-start items)."""
    ratings = valid_ratings(read_table(spark, data_dir, "user_ratings"))
    return cat.unrated_movies(_catalog(spark, data_dir), ratings)


UNRATED_MOVIES_SQL = f"""WITH {VALID_RATINGS_CTE}, {CATALOG_CTE}
SELECT movie_id, title FROM C WHERE movie_id NOT IN (SELECT item_id FROM R)"""
