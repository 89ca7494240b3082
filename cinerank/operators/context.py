"""What was known about a rating's user and movie just before it was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import materialize

# Ratings of one key within so many seconds are sorted together; longer ago, only totals count.
PERIOD_S = 30 * 86_400


def earlier_ratings(ratings: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``ratings`` (ts, rating, period and ``keys``) with ``n_<name>``, ``<name>_mean`` and ``<name>_last_ts``
    over the rows of the same keys with a smaller ``ts`` (0 and nulls without any).

    Whole periods before the rating come from running sums over their totals, so only the rows
    of one period are sorted together, and a movie rated by everybody is spread over its periods.
    """
    totals = ratings.groupBy(*keys, "period").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("double")).alias("total"), F.max("ts").alias("last"))
    periods_before = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    past = totals.select(*keys, "period", F.sum("n").over(periods_before).alias("_n"), F.sum("total").over(periods_before).alias("_total"),
                        F.max("last").over(periods_before).alias("_last"))
    same_period = Window.partitionBy(*keys, "period").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    n = F.coalesce("_n", F.lit(0)) + F.count(F.lit(1)).over(same_period)
    total = F.coalesce("_total", F.lit(0.0)) + F.coalesce(F.sum(F.col("rating").cast("double")).over(same_period), F.lit(0.0))
    return ratings.join(past, [*keys, "period"]).select(
        *ratings.columns, n.alias(f"n_{name}"), F.try_divide(total, n).alias(f"{name}_mean"),
        F.coalesce(F.max("ts").over(same_period), "_last").alias(f"{name}_last_ts"))


def rating_context(ratings: DataFrame) -> DataFrame:
    """Each rating with the number and mean of its user's and of its movie's earlier ratings,
    the user's earlier ratings of this very movie (``n_pair``) and the seconds since the
    user's last one (``idle_s``).  Ratings of the same second do not count for each other."""
    period = F.floor(F.col("ts") / PERIOD_S).alias("period")
    rows = materialize(ratings.select("event_id", "user_id", "item_id", "rating", "ts", period), "dated-ratings")
    same_pair = Window.partitionBy("user_id", "item_id").orderBy("ts").rangeBetween(Window.unboundedPreceding, -1)
    # The more a step adds, the later it comes: each one sends all rows with what they have so far.
    rows = rows.withColumn("n_pair", F.count(F.lit(1)).over(same_pair))
    rows = earlier_ratings(earlier_ratings(rows, ["item_id"], "item").drop("item_last_ts"), ["user_id"], "user")
    return rows.select("event_id", "user_id", "item_id", "rating", "ts", "n_user", "user_mean", "n_item", "item_mean",
                       "n_pair", (F.col("ts") - F.col("user_last_ts")).alias("idle_s"))
