"""The users whose taste fits a movie best, found from the movies' side.

Few movies are asked for, but there are many users.  Users with like taste are put into
blocks together.  The largest weight of each feature within a block bounds the score that
any of its users can reach with a movie.  Each movie first meets its most promising block;
after that, only blocks whose bound reaches the ``n``-th best score found so far are scored.
The others cannot hold a better user, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.operators import similarity
from cinerank.operators.ordering import global_positions
from cinerank.operators.ranking import top_n
from cinerank.session import materialize

# More than rounding to 9 places and the order of additions can change a score by.
SLACK = 1e-8


def taste_blocks(profiles: DataFrame, size: int) -> DataFrame:
    """``profiles`` (id, idx, val) with their block ``ib``: users in the order of their
    heaviest features, ``size`` at a time."""
    heaviest = F.expr("slice(transform(array_sort(zip_with(idx, val, (i, v) -> struct(-v as v, i as i))), e -> e.i), 1, 4)")
    placed = global_positions(profiles.withColumn("_taste", heaviest), [F.col("_taste"), F.col("id")], "_at")
    return materialize(placed.select("id", "idx", "val", F.expr(f"int((_at - 1) div {size})").alias("ib")), "taste-blocks")


def _entries(vectors: DataFrame, *columns: str) -> DataFrame:
    return vectors.select(*columns, F.inline(F.arrays_zip(F.col("idx").alias("f"), F.col("val").alias("w"))))


def reachable_scores(movies: DataFrame, blocks: DataFrame) -> DataFrame:
    """(id, ib, bound): the score that no user of the block can exceed with the movie.
    Pairs without a common feature are left out: all their scores are zero."""
    most = _entries(blocks, "ib").groupBy("ib", "f").agg(F.max("w").alias("most"))
    return _entries(movies, "id").join(most, "f").groupBy("id", "ib").agg(F.sum(F.col("w") * F.col("most")).alias("bound"))


def _score(pairs: DataFrame, movies: DataFrame, blocks: DataFrame, n: int, dim: int, qb: int, exclude: DataFrame) -> DataFrame:
    """The best ``n`` users of each movie within the given ``pairs`` (id, ib)."""
    pairs = pairs.select("id", similarity.block_of("id", qb).alias("qb"), "ib")
    banned = exclude.join(blocks.select(F.col("id").alias("banned"), "ib"), "banned").join(pairs, ["id", "ib"])
    left = pairs.join(movies, "id").unionByName(banned, allowMissingColumns=True)
    right = blocks.join(pairs.select("qb", "ib").distinct(), "ib")
    return similarity.score_blocks(left, right, n, dim=dim, groups=pairs.select("qb", "ib").distinct().count(), positive_only=True)


def best_users(movies: DataFrame, profiles: DataFrame, n: int = 10, *, dim: int, exclude: DataFrame,
               user_block: int = 4096, movie_block: int = 2048) -> tuple[DataFrame, DataFrame]:
    """(best, scored) for ``movies`` and ``profiles``, both (id, idx, val) without
    negative values.

    ``best``: movie_id, rank, user_id and score of the ``n`` users with the largest dot
    product (to 9 places, then by user id), where it rounds above zero.  ``exclude`` (movie_id, user_id)
    names pairs that may not be returned.  ``scored``: the pairs (id, ib) of a movie and a block of users
    that were looked at, and ``first``, whether before the others.
    """
    movies, blocks = materialize(movies, "movies"), taste_blocks(profiles, user_block)
    qb = max(1, -(-movies.count() // movie_block))
    exclude = materialize(exclude.select(F.col("movie_id").cast("long").alias("id"), F.col("user_id").cast("long").alias("banned"))
                          .join(movies.select("id"), "id", "left_semi").distinct(), "excluded")
    bounds = materialize(reachable_scores(movies, blocks), "bounds")
    first = bounds.withColumn("_k", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("bound"), "ib")))
    first = materialize(first.where("_k = 1").select("id", "ib"), "first-blocks")
    found = materialize(_score(first, movies, blocks, n, dim, qb, exclude), "found")
    reached = found.where(F.col("rank") == n).select(F.col("qid").alias("id"), F.col("score").alias("reached"))
    rest = bounds.join(first, ["id", "ib"], "left_anti").join(reached, "id", "left")
    rest = materialize(rest.where(F.col("bound") + SLACK >= F.coalesce("reached", F.lit(0.0))).select("id", "ib"), "other-blocks")
    every = found.unionByName(_score(rest, movies, blocks, n, dim, qb, exclude)).where(F.round("score", 9) > 0)
    best = top_n(every.drop("rank"), ["qid"], [F.round("score", 9).desc(), F.col("item_id")], n)
    scored = first.withColumn("first", F.lit(True)).unionByName(rest.withColumn("first", F.lit(False)))
    return best.select(F.col("qid").alias("movie_id"), "rank", F.col("item_id").alias("user_id"), "score"), scored
