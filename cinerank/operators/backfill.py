"""One rating history from the event log and the legacy exports.

The result depends only on which ratings there are, not on the order or the number of times
in which they were loaded: equal ratings of the exports are one, a rating that the log holds
as well is the log's, and the current rating of a user and movie is the greatest by a total order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR, RATING = ["user_id", "item_id"], ["user_id", "item_id", "rating", "ts"]


def merge_histories(log: DataFrame, exports: DataFrame) -> DataFrame:
    """The current rating per user and movie (user_id, item_id, rating, ts), its
    ``origin`` ('log' or 'export') and the pair's number of ratings.

    ``log``: user_id, item_id, rating, ts and event_id, each event once.  ``exports``: the
    same without event_id.  The latest rating is current; at the same time one from the
    log, then that with the greatest event id, or the greatest rating among exported ones.
    """
    typed = [F.col("user_id").cast("long"), F.col("item_id").cast("long"), F.col("rating").cast("float"), F.col("ts").cast("long")]
    both = log.select(*typed, "event_id").unionByName(exports.select(*typed), allowMissingColumns=True)
    # Dealt out by user and movie once, which serves both groupings.
    ratings = both.repartition(*PAIR).groupBy(*RATING).agg(F.max("event_id").alias("event_id"), F.greatest(F.count("event_id"), F.lit(1)).alias("n"))
    in_log = F.col("event_id").isNotNull()
    current = ratings.groupBy(*PAIR).agg(
        F.max(F.struct("ts", in_log.alias("in_log"), "event_id", "rating")).alias("c"), F.sum("n").alias("n_ratings"))
    return current.select(*PAIR, "c.rating", "c.ts", F.when(F.col("c.in_log"), "log").otherwise("export").alias("origin"), "n_ratings")
