"""SQL fragments that state the shared input rules, for reference SQL checks.

The queries over these fragments are reference statements of what a job
returns, written for an embedded SQL engine over the same tables registered as
views under their own names.
"""

from cinerank.functions.genres import GENRES

_GENRE_CASES = ", ".join(
    f"CASE WHEN genre_flags[{i + 1}] = 1 THEN '{g.replace(chr(39), chr(39) * 2)}' END"
    for i, g in enumerate(GENRES)
)

FIRST_ARRIVAL = "ORDER BY arrived_at, ts NULLS FIRST, item_id NULLS FIRST, user_id NULLS FIRST, rating NULLS FIRST, source NULLS FIRST"

# Valid rating events, one row per event id: its first valid arrival.
VALID_RATINGS_CTE = f"""R AS (
  SELECT event_id, user_id, item_id, rating, ts FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id {FIRST_ARRIVAL}) AS _k
    FROM user_ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL
      AND NOT isnan(rating) AND rating >= 1 AND rating <= 5
      AND ts >= 0 AND ts <= 9999999999)
  WHERE _k = 1)"""

# The catalog once per movie with its genre list and genre string.
CATALOG_CTE = f"""C0 AS (SELECT DISTINCT ON (movie_id) * FROM movies),
C AS (
  SELECT movie_id, title, release_date, genre_flags,
         list_filter(list_value({_GENRE_CASES}), lambda x: x IS NOT NULL) AS genres
  FROM C0),
CG AS (SELECT *, array_to_string(genres, '|') AS genre_string FROM C)"""

# Newest-first numbering per user; rows past floor(0.8 n) are held out.
SPLIT_CTE = """S AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_id, event_id) AS pos,
         count(*) OVER (PARTITION BY user_id) AS n_user
  FROM R),
SP AS (SELECT *, CASE WHEN pos <= floor(0.8 * n_user) THEN 'train' ELSE 'test' END AS split FROM S)"""

GENRE_VOCAB_CTE = "V AS (SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{g.replace(chr(39), chr(39) * 2)}')" for i, g in enumerate(GENRES)
) + ") AS t(genre_pos, genre))"
