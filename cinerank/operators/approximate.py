"""Approximate similar movies from short lists of what movies have most in common.

Similar movies share at least some of their heaviest features.  So every movie is filed
under each set of up to ``SHARED`` of its ``HEAVY`` heaviest features, and every such set
keeps a list of only the movies that consist of it most (the largest part of their
length).  A seed is compared with the lists of its own sets alone.

A movie has at most 41 sets and a list a fixed length, so the work grows with the catalog
and not with its square, by one method at every size.  Every returned score is exact; a
true neighbour is missed only when other movies crowd it out of all lists that it shares
with the seed.  The tests measure recall against the exact search.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.content import ContentIndex
from cinerank.operators.ranking import top_n
from cinerank.operators.similarity import packed_vectors
from cinerank.session import materialize

HEAVY = 6
SHARED = 3


def feature_sets(vectors: DataFrame) -> DataFrame:
    """(key, share, id, idx, val): each row of ``vectors`` (id, idx, val) once for every set of
    its heavy features.  ``key`` names the set, ``share`` is its part of the squared length."""
    entries = F.transform(F.arrays_zip("idx", "val"), lambda e: F.struct((-e["val"]).alias("w"), e["idx"].alias("f")))
    choices = [m for m in range(1, 1 << HEAVY) if m.bit_count() <= SHARED]  # a bit for each heavy feature taken
    possible = F.filter(F.array(*map(F.lit, choices)), lambda m: m < F.pow(F.lit(2), F.size("heavy")))
    rows = vectors.withColumn("heavy", F.slice(F.array_sort(entries), 1, HEAVY)).withColumn("choice", F.explode(possible))
    taken = F.filter("heavy", lambda e, i: F.getbit("choice", i) == 1)
    return rows.withColumn("taken", taken).select(
        F.xxhash64(F.array_sort(F.transform("taken", lambda e: e["f"]))).alias("key"),
        F.aggregate("taken", F.lit(0.0), lambda total, e: total + e["w"] * e["w"]).alias("share"), "id", "idx", "val")


def scored_pairs(vectors: DataFrame, list_length: int) -> DataFrame:
    """(seed_id, movie_id, score): every seed with the movies on the lists of its sets, once.

    A list is cut before its rows are shuffled, so a set that many movies have costs no more
    than others; its many seeds are split by adaptive execution.
    """
    sets = feature_sets(vectors)
    lists = top_n(sets, ["key"], [F.round("share", 9).desc(), F.col("id").asc()], list_length).select(
        "key", F.col("id").alias("movie_id"), F.map_from_arrays("idx", "val").alias("weights"))
    seeds = sets.select("key", F.col("id").alias("seed_id"), F.arrays_zip("idx", "val").alias("entries"))
    score = F.aggregate("entries", F.lit(0.0), lambda total, e: total + e["val"] * F.coalesce(
        F.element_at("weights", e["idx"]), F.lit(0.0)))
    return seeds.join(lists, "key").where("seed_id <> movie_id").groupBy("seed_id", "movie_id").agg(F.max(score).alias("score"))


def approx_similar_items(index: ContentIndex, n: int = 10, *, list_length: int | None = None) -> DataFrame:
    """Up to ``n`` other movies per seed with a positive score (seed_id, rank, movie_id, score
    rounded to 6 places).  Longer lists (by default twice ``n``) find more of the true ones."""
    vectors = materialize(packed_vectors(index.vectors, "movie_id"), "similar-vectors")
    pairs = scored_pairs(vectors, list_length or 2 * n).where("score > 0")
    best = top_n(pairs, ["seed_id"], [F.round("score", 9).desc(), F.col("movie_id").asc()], n)
    return best.select("seed_id", "rank", "movie_id", F.round("score", 6).alias("score"))
