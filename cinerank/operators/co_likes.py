"""Movies liked by the same users: common likers counted for all pairs of movies.

Movies are numbered from the most liked one down and cut into blocks.  A user's likes
become one short list for each block, so even a user who likes everything has small rows
only.  Lists of the same user meet in pairs, which are dealt out by their two blocks and a
slice of the users: neither the pairs of one user nor those of a popular movie gather in one
task.  Each task adds its pairs up in a matrix of one block by another and lets only the
sums leave, never the single pairs.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.ordering import global_positions
from cinerank.operators.prepare import LIKE_THRESHOLD
from cinerank.operators.ranking import top_n
from cinerank.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 2048
# Blocks that one task joins with a user's lists at most.
GROUP = 64
LIKES_PER_SLICE = 5_000_000
LIKES_PER_TASK = 500_000
_PAIRS_AT_ONCE = 1 << 21


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(values, start, length) of the lists of a batch."""
    length = column.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), np.cumsum(length) - length, length


def add_pairs(counts: np.ndarray, left: pa.Array, right: pa.Array) -> None:
    """Add 1 to ``counts`` for each pair of a value of ``left`` and one of ``right`` in the same row."""
    (a, a_start, a_size), (b, b_start, b_size) = _lists(left), _lists(right)
    pairs = a_size * b_size
    for row in np.flatnonzero(pairs > BLOCK):
        one, other = a[a_start[row]:][: a_size[row]], b[b_start[row]:][: b_size[row]]
        counts[np.ix_(one, other)] += 1  # a list names a movie once
    rows = np.flatnonzero(pairs <= BLOCK)
    for part in np.split(rows, np.flatnonzero(np.diff(np.cumsum(pairs[rows]) // _PAIRS_AT_ONCE)) + 1):
        row = np.repeat(part, pairs[part])
        k = np.arange(len(row)) - np.repeat(np.cumsum(pairs[part]) - pairs[part], pairs[part])
        np.add.at(counts, (a[a_start[row] + k // b_size[row]], b[b_start[row] + k % b_size[row]]), 1)


def _counter(block: int):
    def sums(a: int, b: int, counts: np.ndarray) -> pa.RecordBatch:
        i, j = np.nonzero(np.triu(counts, 1) if a == b else counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(i + a * block), pa.array(j + b * block), pa.array(counts[i, j].astype(np.int64))], names=["i", "j", "n"])

    def run(batches):
        at, counts = None, np.zeros((block, block), np.int32)
        for batch in batches:
            blocks = np.stack([batch.column(c).to_numpy() for c in ("a", "b")])
            edges = [0, *(np.flatnonzero((blocks[:, 1:] != blocks[:, :-1]).any(axis=0)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(edges, edges[1:]):
                if start == stop:
                    continue
                here = tuple(blocks[:, start].tolist())
                if at is not None and here != at:
                    yield sums(*at, counts)
                    counts[:] = 0
                at, part = here, batch.slice(start, stop - start)
                add_pairs(counts, part.column("left"), part.column("right"))
        if at is not None:
            yield sums(*at, counts)

    return run


def common_likers(likes: DataFrame, *, block: int = BLOCK) -> tuple[DataFrame, DataFrame]:
    """(pairs, movies) of ``likes`` (user_id, item_id; each pair once).

    ``pairs``: i, j and ``n_both``, the users who like both movies, for each pair with any,
    once, with i < j.  ``movies``: item_id, its number ``i`` and ``n_users``.
    """
    movies = likes.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_users"))
    movies = global_positions(movies, [F.col("n_users").desc(), F.col("item_id")], "i").withColumn("i", F.col("i") - 1)
    movies = materialize(movies, "liked-movies")
    size = movies.agg(F.count(F.lit(1)).alias("movies"), F.sum("n_users").alias("likes")).first()
    n_likes, n_groups = size["likes"] or 0, max(1, math.ceil(size["movies"] / (block * GROUP)))

    lists = likes.join(movies.select("item_id", "i"), "item_id").groupBy("user_id", F.expr(f"int(i div {block})").alias("b")).agg(
        F.collect_list((F.col("i") % block).cast("int")).alias("right"))
    lists = materialize(lists.withColumn("g", F.expr(f"b div {GROUP}").cast("int")), "like-lists")
    left = lists.select("user_id", F.col("b").alias("a"), F.col("right").alias("left"), F.explode(F.sequence("g", F.lit(n_groups - 1))).alias("g"))
    users = F.pmod(F.xxhash64("user_id"), F.lit(max(8, math.ceil(n_likes / LIKES_PER_SLICE))))
    tasks = max(2 * likes.sparkSession.sparkContext.defaultParallelism, math.ceil(n_likes / LIKES_PER_TASK))
    met = left.join(lists, ["user_id", "g"]).where("a <= b").select("a", "b", users.alias("users"), "left", "right")
    met = met.repartition(tasks, "a", "b", "users").sortWithinPartitions("a", "b").select("a", "b", "left", "right")
    sums = met.mapInArrow(_counter(block), "i long, j long, n long")
    return sums.groupBy("i", "j").agg(F.sum("n").alias("n_both")), movies


def also_liked(ratings: DataFrame, n: int = 10, *, threshold: float = LIKE_THRESHOLD, block: int = BLOCK) -> DataFrame:
    """The ``n`` movies most strongly liked by the users who like a movie (seed_id,
    rank, item_id, n_both, score), for each liked movie.

    The score is the cosine of the two movies' sets of likers.  Liking a movie twice
    counts once.  Equal scores (to 9 places) are ordered by movie id.
    """
    likes = materialize(ratings.where(F.col("rating") >= threshold).select("user_id", "item_id").distinct(), "likes")
    pairs, movies = common_likers(likes, block=block)
    pairs = pairs.select(F.inline(F.array(F.struct("i", "j", "n_both"), F.struct(F.col("j").alias("i"), F.col("i").alias("j"), "n_both"))))
    seeds = movies.select("i", F.col("item_id").alias("seed_id"), F.col("n_users").alias("_seed_users"))
    others = movies.select(F.col("i").alias("j"), "item_id", "n_users")
    scored = pairs.join(seeds, "i").join(others, "j").withColumn("score", F.col("n_both") / F.sqrt(F.col("_seed_users") * F.col("n_users")))
    best = top_n(scored, ["seed_id"], [F.round("score", 9).desc(), F.col("item_id")], n)
    return best.select("seed_id", "rank", "item_id", "n_both", "score")
