"""Ingestion jobs: legacy rating files, catalog drop files, catalog upsert and
the current-ratings merge.  Outputs are written under the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import upsert
from cinerank.operators.backfill import merge_histories
from cinerank.plans.sql_common import VALID_RATINGS_CTE
from cinerank.session import materialize, new_path
from cinerank.sources.catalog_files import ingest_catalog_lines, parse_catalog_lines
from cinerank.sources.rating_files import ingest_rating_lines
from cinerank.sources.tables import read_table, valid_ratings


def load_rating_files(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Parse rating lines once, write ``ratings`` and ``quarantine`` under
    ``out`` and return the typed ratings as written."""
    good, bad = ingest_rating_lines(lines)
    good.write.mode("overwrite").parquet(f"{out}/ratings")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/ratings")


def ingest_rating_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ratings from the legacy export lines; bad lines quarantined."""
    return load_rating_files(spark, read_table(spark, data_dir, "rating_lines"), new_path(spark, "rating-files"))


INGEST_RATING_FILES_SQL = r"""WITH L AS (
  SELECT file_name, line_no, regexp_replace(line, '\r$', '') AS t FROM rating_lines),
P AS (SELECT file_name, line_no, t, string_split(t, chr(9)) AS f FROM L),
Q AS (SELECT file_name, line_no,
        CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN TRY_CAST(f[1] AS DECIMAL(38, 0)) END AS u,
        CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS DECIMAL(38, 0)) END AS i,
        CASE WHEN regexp_full_match(f[3], '[0-9]+(\.[0-9]+)?') THEN TRY_CAST(f[3] AS DECIMAL(38, 9)) END AS r,
        CASE WHEN regexp_full_match(f[4], '[0-9]+') THEN TRY_CAST(f[4] AS DECIMAL(38, 0)) END AS s
      FROM P WHERE t <> '' AND len(f) = 4)
SELECT file_name, line_no, CAST(u AS INTEGER) AS user_id, CAST(i AS INTEGER) AS item_id,
       CAST(r AS FLOAT) AS rating, CAST(s AS BIGINT) AS ts
FROM Q WHERE u BETWEEN 1 AND 2147483647 AND i BETWEEN 1 AND 2147483647
  AND r BETWEEN 1 AND 5 AND s <= 9999999999"""


def load_catalog_files(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Decode drop lines, write ``catalog_rows`` and ``quarantine`` under
    ``out`` and return the parsed rows as written."""
    good, bad = ingest_catalog_lines(lines)
    good.write.mode("overwrite").parquet(f"{out}/catalog_rows")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/catalog_rows")


def ingest_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows from ISO-8859-1 drop lines; malformed lines quarantined."""
    return load_catalog_files(spark, read_table(spark, data_dir, "movie_lines"), new_path(spark, "catalog-files"))


def refresh_catalog(spark: SparkSession, movies: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """Upsert the newest good drop line per id into the catalog, write the
    refreshed catalog and the quarantined lines under ``out``."""
    parsed = materialize(parse_catalog_lines(lines), "parsed-lines")
    parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason").write.mode(
        "overwrite").parquet(f"{out}/quarantine")
    upsert.upsert_catalog(movies, parsed).write.mode("overwrite").parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog")


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog refreshed with the catalog drop files."""
    return refresh_catalog(spark, read_table(spark, data_dir, "movies"),
                           read_table(spark, data_dir, "movie_lines"), new_path(spark, "catalog"))


def ratings_upsert(spark: SparkSession, data_dir: str, batches: int = 3) -> DataFrame:
    """Current rating per user and movie, merged from the rating log in
    arrival-ordered batches.  Batch edges are approximate arrival-time quantiles."""
    log = read_table(spark, data_dir, "user_ratings")
    root = new_path(spark, "ratings-upsert")
    qs = [i / batches for i in range(1, batches)]
    edges = log.agg(F.percentile_approx(F.unix_micros("arrived_at"), qs, 10_000).alias("e")).first()["e"]
    bounds = [None, *(edges or []), None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.unix_micros("arrived_at") >= lo)
        if hi is not None:
            cond = cond & (F.unix_micros("arrived_at") < hi)
        upsert.merge_rating_events(spark, root, log.where(cond))
    return upsert.current_pairs(spark, root)


RATINGS_UPSERT_SQL = """WITH V AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrived_at, ts, item_id, user_id,
                                               rating, source NULLS FIRST) AS k
                 FROM user_ratings
                 WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
                   AND NOT isnan(rating) AND rating >= 1 AND rating <= 5 AND ts >= 0 AND ts <= 9999999999)
  WHERE k = 1),
W AS (SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, event_id DESC) AS r,
             count(*) OVER (PARTITION BY user_id, item_id) AS n FROM V)
SELECT user_id, item_id, rating, ts, event_id, n AS n_events FROM W WHERE r = 1"""


def ratings_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rating per user and movie from the event log and the legacy export
    files together.  Bad export lines are quarantined, and the merged table is written."""
    out = new_path(spark, "ratings-backfill")
    exports = load_rating_files(spark, read_table(spark, data_dir, "rating_lines"), out)
    log = valid_ratings(read_table(spark, data_dir, "user_ratings"))
    merge_histories(log, exports).write.mode("overwrite").parquet(f"{out}/merged")
    return spark.read.parquet(f"{out}/merged")


RATINGS_BACKFILL_SQL = f"""WITH {VALID_RATINGS_CTE},
X AS (SELECT DISTINCT user_id, item_id, rating, ts FROM ({INGEST_RATING_FILES_SQL})),
A AS (SELECT user_id, item_id, rating, ts, event_id, 'log' AS origin FROM R
      UNION ALL SELECT X.*, NULL, 'export' FROM X ANTI JOIN R USING (user_id, item_id, rating, ts)),
K AS (SELECT *, count(*) OVER (PARTITION BY user_id, item_id) AS n_ratings,
        row_number() OVER (PARTITION BY user_id, item_id ORDER BY ts DESC, origin DESC, event_id DESC, rating DESC) AS k FROM A)
SELECT user_id, item_id, rating, ts, origin, n_ratings FROM K WHERE k = 1"""
