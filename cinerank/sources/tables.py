"""Table readers and the two cleaned inputs every job starts from.

* ``valid_ratings``: the rating log filtered to valid events, one row per event id.
* ``catalog``: the movie catalog with repeated rows once, plus genre list and string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.genres import genre_list, genre_string
from cinerank.functions.validity import valid_rating_condition

RATING_COLUMNS = ["event_id", "user_id", "item_id", "rating", "ts"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# Which copy of an event counts: the earliest arrival, then the smallest fields.
FIRST_ARRIVAL_ORDER = ["arrived_at", "ts", "item_id", "user_id", "rating", "source"]


# Enough to pick among copies when the output holds only rating fields: copies
# tied on all of these give identical rows, so ``source`` need not be read.
RATING_ARRIVAL_ORDER = ["arrived_at", "ts", "item_id", "user_id", "rating"]


def first_arrivals(events: DataFrame, columns: list[str], order: list[str] = FIRST_ARRIVAL_ORDER) -> DataFrame:
    """One row per ``event_id``: the copy that arrived first.

    Redeliveries normally differ only in ``arrived_at``; when copies disagree the
    earliest arrival wins, ties broken by the smallest ts, item, user, rating
    and source, so the choice is deterministic and survives task retries.  This
    is a partial aggregate on the near-unique ``event_id``, so no partition runs
    hot.  ``order`` must hold all ``columns``: each field is then sent only once.
    """
    picked = events.groupBy("event_id").agg(F.min(F.struct(*order)).alias("_e"))
    return picked.select("event_id", *[F.col("_e")[c].alias(c) for c in columns])


def valid_ratings(events: DataFrame) -> DataFrame:
    """Valid rating events, one row per ``event_id`` (its first valid arrival).

    Valid: user and item present, rating from 1 to 5 (not NaN), ts from 0 to
    9,999,999,999.  The filter runs before the de-duplication so it reaches the
    Parquet scan.
    """
    return first_arrivals(
        events.where(valid_rating_condition()), [c for c in RATING_COLUMNS if c != "event_id"],
        RATING_ARRIVAL_ORDER,
    )


def catalog(movies: DataFrame, *, with_genres: bool = True) -> DataFrame:
    """Catalog rows once per ``movie_id`` (repeats are exact copies), with
    ``genres`` and ``genre_string`` derived from the 19 genre flags."""
    base = movies.dropDuplicates(["movie_id"])
    if not with_genres:
        return base
    return base.withColumn("genres", genre_list("genre_flags")).withColumn(
        "genre_string", genre_string("genres")
    )
