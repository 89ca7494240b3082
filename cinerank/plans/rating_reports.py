"""Rating-log jobs: preparation views, profiles, quality reports and the bias
baseline.  Each job reads the raw tables from ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import baseline, context, evaluation, outcomes, prepare, quality, stats
from cinerank.plans.sql_common import (
    CATALOG_CTE,
    FIRST_ARRIVAL,
    GENRE_VOCAB_CTE,
    SPLIT_CTE,
    VALID_RATINGS_CTE,
)
from cinerank.functions.validity import valid_rating_condition
from cinerank.sources.tables import catalog, first_arrivals, read_table, valid_ratings


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_ratings(read_table(spark, data_dir, "user_ratings"))


def _split(spark: SparkSession, data_dir: str, holdout: str = "oldest") -> DataFrame:
    return prepare.temporal_split(_ratings(spark, data_dir), 0.8, holdout=holdout)


def liked_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings of 3.5 or more."""
    return prepare.liked_ratings(_ratings(spark, data_dir)).select(
        "event_id", "user_id", "item_id", "rating"
    )


LIKED_RATINGS_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT event_id, user_id, item_id, rating FROM R WHERE rating >= 3.5"""


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings centred on each user's mean."""
    return prepare.center_ratings(_ratings(spark, data_dir)).select(
        "event_id", "user_id", "item_id", "rating", "rating_norm"
    )


CENTER_RATINGS_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT event_id, user_id, item_id, rating,
       CAST(rating AS DOUBLE) - avg(rating) OVER (PARTITION BY user_id) AS rating_norm FROM R"""


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user time split, 80% train, the oldest ratings held out."""
    return _split(spark, data_dir, "oldest").select(
        "event_id", "user_id", "item_id", "pos", "split"
    )


TEMPORAL_SPLIT_SQL = f"""WITH {VALID_RATINGS_CTE}, {SPLIT_CTE}
SELECT event_id, user_id, item_id, CAST(pos AS INTEGER) AS pos, split FROM SP"""


def temporal_split_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user time split, 80% train, the newest ratings held out."""
    return _split(spark, data_dir, "newest").select(
        "event_id", "user_id", "item_id", "pos", "split"
    )


TEMPORAL_SPLIT_NEWEST_SQL = f"""WITH {VALID_RATINGS_CTE},
S AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, item_id, event_id) AS pos,
             count(*) OVER (PARTITION BY user_id) AS n_user FROM R)
SELECT event_id, user_id, item_id, CAST(pos AS INTEGER) AS pos,
       CASE WHEN pos <= floor(0.8 * n_user) THEN 'train' ELSE 'test' END AS split FROM S"""


def relevant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the sorted set of held-out items rated 3.5 or more."""
    test = _split(spark, data_dir).where(F.col("split") == "test")
    return prepare.relevant_item_sets(test).select("user_id", "items", "n_relevant")


RELEVANT_ITEMS_SQL = f"""WITH {VALID_RATINGS_CTE}, {SPLIT_CTE},
D AS (SELECT DISTINCT user_id, item_id FROM SP WHERE split = 'test' AND rating >= 3.5)
SELECT user_id, list_sort(list(item_id)) AS items, CAST(count(*) AS INTEGER) AS n_relevant
FROM D GROUP BY user_id"""


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out ratings no factor model can score (new user or new item)."""
    return prepare.cold_start_report(_split(spark, data_dir))


COLD_START_REPORT_SQL = f"""WITH {VALID_RATINGS_CTE}, {SPLIT_CTE},
TU AS (SELECT DISTINCT user_id FROM SP WHERE split = 'train'),
TI AS (SELECT DISTINCT item_id FROM SP WHERE split = 'train'),
X AS (SELECT user_id, user_id NOT IN (SELECT user_id FROM TU) AS nu,
             item_id NOT IN (SELECT item_id FROM TI) AS ni FROM SP WHERE split = 'test')
SELECT count(*) AS n_test, count(*) FILTER (WHERE nu) AS n_new_user,
       count(*) FILTER (WHERE ni) AS n_new_item, count(*) FILTER (WHERE nu OR ni) AS n_either,
       count(DISTINCT user_id) FILTER (WHERE nu) AS n_users_test_only FROM X"""


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One record of ratings, catalog, train/test, users and rated items."""
    return stats.dataset_summary(_ratings(spark, data_dir), read_table(spark, data_dir, "movies"))


DATASET_SUMMARY_SQL = f"""WITH {VALID_RATINGS_CTE}, {SPLIT_CTE}
SELECT count(*) AS n_ratings, (SELECT count(DISTINCT movie_id) FROM movies) AS n_movies,
       count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'test') AS n_test,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_rated_items FROM SP"""


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of valid ratings."""
    return stats.rating_summary(_ratings(spark, data_dir))


RATING_SUMMARY_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT count(rating) AS n, avg(rating) AS mean, stddev_samp(rating) AS stddev,
       min(rating) AS min_rating, max(rating) AS max_rating FROM R"""


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per rating value."""
    return stats.rating_distribution(_ratings(spark, data_dir))


RATING_DISTRIBUTION_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT rating, count(*) AS n FROM R GROUP BY rating"""


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings per user."""
    return stats.user_activity(_ratings(spark, data_dir))


USER_ACTIVITY_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT user_id, count(*) AS n_ratings FROM R GROUP BY user_id"""


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, exact median and max of ratings per user."""
    return stats.activity_summary(stats.user_activity(_ratings(spark, data_dir)))


ACTIVITY_SUMMARY_SQL = f"""WITH {VALID_RATINGS_CTE},
A AS (SELECT user_id, count(*) AS c FROM R GROUP BY user_id)
SELECT avg(c) AS mean_ratings, CAST(quantile_cont(c, 0.5) AS DOUBLE) AS median_ratings,
       max(c) AS max_ratings, count(*) AS n_users FROM A"""


def activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per 40 equal-width bins of ratings per user, empty bins kept."""
    return stats.activity_histogram(stats.user_activity(_ratings(spark, data_dir)), 40)


ACTIVITY_HISTOGRAM_SQL = f"""WITH {VALID_RATINGS_CTE},
A AS (SELECT user_id, count(*) AS c FROM R GROUP BY user_id),
G AS (SELECT min(c) AS lo, max(c) AS hi, (max(c) - min(c)) / 40.0 AS w FROM A),
B AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 41) t(b)),
E AS (SELECT B.bin, G.lo + (B.bin - 1) * G.w AS lower, G.lo + B.bin * G.w AS upper, G.w, G.hi FROM B, G),
M AS (SELECT E.bin, count(A.user_id) AS n FROM E LEFT JOIN A ON
        (E.w = 0 AND E.bin = 1) OR
        (E.w > 0 AND A.c >= E.lower AND (A.c < E.upper OR (E.bin = 40 AND A.c = E.hi)))
      GROUP BY E.bin)
SELECT E.bin, E.lower, E.upper, CAST(M.n AS BIGINT) AS n_users FROM E JOIN M ON E.bin = M.bin"""


def item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per rated item."""
    return stats.item_stats(_ratings(spark, data_dir))


ITEM_STATS_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM R GROUP BY item_id"""


def most_rated_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most rated catalog movies with title, count and mean."""
    cat = catalog(read_table(spark, data_dir, "movies"), with_genres=False)
    return stats.most_rated_items(_ratings(spark, data_dir), cat, 20)


MOST_RATED_ITEMS_SQL = f"""WITH {VALID_RATINGS_CTE}, {CATALOG_CTE},
S AS (SELECT item_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM R GROUP BY item_id),
J AS (SELECT S.*, C.title FROM S JOIN C ON S.item_id = C.movie_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, item_id) AS INTEGER) AS rank,
       item_id, title, n_ratings, avg_rating FROM J
ORDER BY n_ratings DESC, item_id LIMIT 20"""


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating count and mean per genre (all 19)."""
    return stats.genre_rating_stats(
        _ratings(spark, data_dir), catalog(read_table(spark, data_dir, "movies"))
    )


GENRE_RATING_STATS_SQL = f"""WITH {VALID_RATINGS_CTE}, {CATALOG_CTE}, {GENRE_VOCAB_CTE},
E AS (SELECT movie_id, unnest(genres) AS genre FROM C),
J AS (SELECT E.genre, R.rating FROM R JOIN E ON R.item_id = E.movie_id)
SELECT V.genre, count(J.rating) AS n_ratings, avg(J.rating) AS avg_rating
FROM V LEFT JOIN J ON V.genre = J.genre GROUP BY V.genre"""


def approx_item_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per item (HyperLogLog++, about 1% error)."""
    return stats.approx_item_reach(_ratings(spark, data_dir))


def approx_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of ratings per user."""
    return stats.approx_activity_quantiles(stats.user_activity(_ratings(spark, data_dir)))


def rating_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating-log rows per first data-quality defect."""
    return quality.rating_quality_report(
        read_table(spark, data_dir, "user_ratings"), read_table(spark, data_dir, "movies")
    )


RATING_QUALITY_REPORT_SQL = f"""WITH F AS (
  SELECT *, row_number() OVER (PARTITION BY event_id {FIRST_ARRIVAL}) AS k FROM user_ratings),
X AS (SELECT CASE
    WHEN k > 1 THEN 'duplicate'
    WHEN user_id IS NULL THEN 'null_user'
    WHEN item_id IS NULL THEN 'null_item'
    WHEN rating IS NULL OR isnan(rating) THEN 'null_rating'
    WHEN rating < 1 OR rating > 5 THEN 'rating_out_of_range'
    WHEN ts IS NULL OR ts < 0 OR ts > 9999999999 THEN 'bad_ts'
    WHEN item_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_item'
    ELSE 'ok' END AS reason FROM F),
L AS (SELECT * FROM (VALUES ('duplicate'), ('null_user'), ('null_item'), ('null_rating'),
        ('rating_out_of_range'), ('bad_ts'), ('unknown_item'), ('ok')) t(reason))
SELECT L.reason, count(X.reason) AS n_rows,
       count(X.reason) / (SELECT count(*) FROM user_ratings)::DOUBLE AS share
FROM L LEFT JOIN X ON L.reason = X.reason GROUP BY L.reason"""


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item ids with rating events but no catalog row."""
    return quality.orphan_ratings(
        read_table(spark, data_dir, "user_ratings"), read_table(spark, data_dir, "movies")
    )


ORPHAN_RATINGS_SQL = f"""WITH E AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id {FIRST_ARRIVAL}) AS k
                 FROM user_ratings WHERE item_id IS NOT NULL) WHERE k = 1)
SELECT item_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM E WHERE item_id NOT IN (SELECT movie_id FROM movies) GROUP BY item_id"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event lateness per UTC arrival day and source."""
    return quality.late_arrival_report(read_table(spark, data_dir, "user_ratings"))


LATE_ARRIVAL_REPORT_SQL = f"""WITH F AS (
  SELECT *, row_number() OVER (PARTITION BY event_id {FIRST_ARRIVAL}) AS k
  FROM user_ratings WHERE ts >= 0 AND ts <= 9999999999),
E AS (SELECT CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date, source,
             CAST(floor(epoch_us(arrived_at) / 1000000) AS BIGINT) - ts AS lateness FROM F WHERE k = 1)
SELECT arrival_date, source, count(*) AS n_events, count(*) FILTER (WHERE lateness > 3600) AS n_late,
       max(lateness) AS max_lateness_s,
       (count(*) FILTER (WHERE lateness > 3600)) / count(*)::DOUBLE AS p_late
FROM E GROUP BY arrival_date, source"""


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every logged request marked ok or invalid with its first failing parameter."""
    return quality.validate_requests(read_table(spark, data_dir, "api_requests"))


VALIDATE_REQUESTS_SQL = """SELECT request_id, endpoint,
  CASE WHEN r IS NULL THEN 'ok' ELSE 'invalid' END AS status, r AS reason FROM (
  SELECT request_id, endpoint, CASE
    WHEN endpoint = '/recommend' THEN CASE
      WHEN user_id IS NULL OR user_id < 1 THEN 'user_id'
      WHEN coalesce(n, 10) < 1 OR coalesce(n, 10) > 50 THEN 'n' END
    WHEN endpoint = '/similar' THEN CASE
      WHEN movie_id IS NULL OR movie_id < 1 THEN 'movie_id'
      WHEN coalesce(n, 10) < 1 OR coalesce(n, 10) > 50 THEN 'n' END
    WHEN endpoint = '/movies' THEN CASE
      WHEN coalesce(page, 1) < 1 THEN 'page'
      WHEN coalesce(page_size, 20) < 1 OR coalesce(page_size, 20) > 100 THEN 'page_size' END
    WHEN endpoint = '/health' THEN NULL
    ELSE 'endpoint' END AS r
  FROM api_requests)"""


def baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bias-baseline predictions for held-out ratings."""
    split = _split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test").select("event_id", "user_id", "item_id", "rating")
    return baseline.baseline_predict(test, train).select(
        "event_id", "user_id", "item_id", "rating", "prediction"
    )


_BASELINE_CTE = f"""{VALID_RATINGS_CTE}, {SPLIT_CTE},
TR AS (SELECT * FROM SP WHERE split = 'train'),
G AS (SELECT avg(rating) AS g FROM TR),
MU AS (SELECT user_id, avg(rating) AS mu FROM TR GROUP BY user_id),
MI AS (SELECT item_id, avg(rating) AS mi FROM TR GROUP BY item_id),
P AS (SELECT T.event_id, T.user_id, T.item_id, T.rating, MU.mu + MI.mi - G.g AS prediction
      FROM SP T JOIN MU ON T.user_id = MU.user_id JOIN MI ON T.item_id = MI.item_id, G
      WHERE T.split = 'test')"""

BASELINE_SCORES_SQL = f"WITH {_BASELINE_CTE} SELECT * FROM P"


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE of the bias baseline on held-out ratings."""
    return evaluation.rmse(baseline_scores(spark, data_dir))


BASELINE_RMSE_SQL = f"""WITH {_BASELINE_CTE}
SELECT count(*) AS n_scored, sqrt(avg(power(prediction - rating, 2))) AS rmse FROM P"""


def precision_recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled precision, recall and F1 at 10 of stand-in lists (the 10 items
    with the highest train mean, for every user with train rows)."""
    split = _split(spark, data_dir)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    top = baseline.top_mean_items(train, 10).select("item_id")
    users = train.select("user_id").distinct()
    # ten rows: a bounded broadcast
    lists = users.crossJoin(F.broadcast(top))
    return evaluation.precision_recall_at_k(lists, prepare.relevant_items(test), 10)


PRECISION_RECALL_AT_K_SQL = f"""WITH {VALID_RATINGS_CTE}, {SPLIT_CTE},
TR AS (SELECT * FROM SP WHERE split = 'train'),
TOP AS (SELECT item_id FROM (SELECT item_id, avg(rating) AS m FROM TR GROUP BY item_id)
        ORDER BY round(m, 9) DESC, item_id LIMIT 10),
L AS (SELECT U.user_id, TOP.item_id FROM (SELECT DISTINCT user_id FROM TR) U, TOP),
REL AS (SELECT DISTINCT user_id, item_id FROM SP WHERE split = 'test' AND rating >= 3.5),
RC AS (SELECT user_id, count(*) AS nrel FROM REL GROUP BY user_id),
H AS (SELECT L.user_id, count(*) AS hits FROM L JOIN REL USING (user_id, item_id) GROUP BY L.user_id),
PU AS (SELECT RC.user_id, RC.nrel, coalesce(H.hits, 0) AS hits FROM RC
       JOIN (SELECT DISTINCT user_id FROM L) LU USING (user_id) LEFT JOIN H USING (user_id)),
A AS (SELECT count(*) AS n_users, sum(hits)::DOUBLE / (count(*) * 10) AS p, sum(hits)::DOUBLE / sum(nrel) AS r FROM PU)
SELECT n_users, p AS precision, r AS recall,
       CASE WHEN p IS NULL OR r IS NULL THEN NULL WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1
FROM A"""


def rerating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, how often users re-rate a movie and how far the rating moves."""
    events = read_table(spark, data_dir, "user_ratings").where(valid_rating_condition())
    return stats.rerating_report(first_arrivals(events, ["user_id", "item_id", "rating", "ts", "source"]))


RERATING_REPORT_SQL = f"""WITH R AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id {FIRST_ARRIVAL}) AS _k FROM user_ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
      AND rating >= 1 AND rating <= 5 AND ts >= 0 AND ts <= 9999999999) WHERE _k = 1),
D AS (SELECT source, CAST(rating AS DOUBLE) - lag(rating) OVER (PARTITION BY user_id, item_id ORDER BY ts, event_id) AS d FROM R)
SELECT source, count(*) AS n_ratings, count(d) AS n_reratings, count(d) / count(*) AS p_rerating,
       avg(d) AS mean_change, avg(abs(d)) AS mean_abs_change FROM D GROUP BY source"""


def user_genre_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the share of liked ratings that falls on each genre."""
    liked = prepare.liked_ratings(_ratings(spark, data_dir))
    return stats.user_genre_affinity(liked, catalog(read_table(spark, data_dir, "movies")))


USER_GENRE_AFFINITY_SQL = f"""WITH {VALID_RATINGS_CTE}, {CATALOG_CTE},
L AS (SELECT user_id, genres FROM R JOIN C ON item_id = movie_id WHERE rating >= 3.5),
T AS (SELECT user_id, count(*) AS n FROM L GROUP BY user_id),
G AS (SELECT user_id, unnest(genres) AS genre FROM L)
SELECT user_id, genre, count(*) AS n_liked, count(*) / any_value(n) AS share FROM G JOIN T USING (user_id) GROUP BY 1, 2"""


def rating_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating with what its user and movie had behind them at that moment."""
    return context.rating_context(_ratings(spark, data_dir))


RATING_CONTEXT_SQL = f"""WITH {VALID_RATINGS_CTE}
SELECT event_id, user_id, item_id, rating, ts, count(*) OVER u AS n_user, avg(rating) OVER u AS user_mean,
       count(*) OVER i AS n_item, avg(rating) OVER i AS item_mean, count(*) OVER p AS n_pair, ts - max(ts) OVER u AS idle_s
FROM R WINDOW u AS (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
              i AS (PARTITION BY item_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
              p AS (PARTITION BY user_id, item_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def service_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged requests per day, endpoint and outcome."""
    return outcomes.service_outcomes(read_table(spark, data_dir, "api_requests"), _ratings(spark, data_dir),
                                     read_table(spark, data_dir, "movies"))


SERVICE_OUTCOME_REPORT_SQL = f"""WITH {VALID_RATINGS_CTE}, V AS ({VALIDATE_REQUESTS_SQL}),
K AS (SELECT user_id FROM R GROUP BY user_id HAVING count(*) >= 2
      UNION SELECT user_id FROM R WHERE rating >= 3.5 AND item_id IN (SELECT movie_id FROM movies)),
O AS (SELECT CAST(requested_at AS DATE) AS day, q.endpoint, CASE
        WHEN q.endpoint NOT IN ('/recommend', '/similar', '/movies', '/health') THEN 'not_found'
        WHEN V.status = 'invalid' THEN 'invalid'
        WHEN q.endpoint = '/similar' AND movie_id NOT IN (SELECT movie_id FROM movies) THEN 'not_found'
        WHEN q.endpoint = '/recommend' AND user_id NOT IN (SELECT user_id FROM K) THEN 'not_found'
        ELSE 'ok' END AS outcome FROM api_requests q JOIN V USING (request_id))
SELECT day, endpoint, outcome, count(*) AS n_requests,
       count(*) / sum(count(*)) OVER (PARTITION BY day, endpoint) AS share FROM O GROUP BY day, endpoint, outcome"""
