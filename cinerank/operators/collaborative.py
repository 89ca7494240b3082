"""Collaborative filtering with MLlib's alternating least squares.

Training, prediction and factor export are MLlib calls.  Top-n lists use the
blocked scorer of :mod:`cinerank.operators.similarity` on the factor tables,
so ties break by item id and a user's seen items can be excluded before the
cut (MLlib's ``recommendForAllUsers`` can do neither).
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.similarity import packed_arrays, top_n_dot

INT_MAX = 2_147_483_647
INT_MIN = -2_147_483_648

# Every iteration sends each vector to all blocks that need it.  Those files are deleted at
# the next checkpoint, so the shortest interval keeps only one iteration on disk.
CHECKPOINT_INTERVAL = 1


def check_training_ids(train: DataFrame) -> int:
    """Fail clearly on an empty train set or ids outside 32 bits; return the
    row count.  One aggregate pass, nothing collected but five numbers."""
    r = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("user_id").alias("u0"), F.max("user_id").alias("u1"),
        F.min("item_id").alias("i0"), F.max("item_id").alias("i1"),
    ).first()
    if r["n"] == 0:
        raise ValueError("empty train set: ALS needs at least one rating")
    for lo, hi, name in ((r["u0"], r["u1"], "user_id"), (r["i0"], r["i1"], "item_id")):
        if lo < INT_MIN or hi > INT_MAX:
            raise ValueError(f"{name} values must fit in 32 bits for ALS (found {lo}..{hi})")
    return r["n"]


def fit_als(train: DataFrame, *, rank: int = 20, max_iter: int = 15, reg_param: float = 0.1,
            seed: int = 42, rating_col: str = "rating", num_blocks: int | None = None) -> ALSModel:
    """Explicit-feedback ALS on (user_id, item_id, rating).  Regularisation is
    scaled by each user's and item's rating count (MLlib's default)."""
    check_training_ids(train)
    data = train.select(
        F.col("user_id").cast("int").alias("user_id"),
        F.col("item_id").cast("int").alias("item_id"),
        F.col(rating_col).cast("float").alias("rating"),
    )
    # one block per core (MLlib's default of 10 at least): the factor updates
    # run one task per block, so more blocks than cores only add overhead
    blocks = num_blocks or max(10, train.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed, checkpointInterval=CHECKPOINT_INTERVAL,
        userCol="user_id", itemCol="item_id", ratingCol="rating",
        implicitPrefs=False, nonnegative=False, coldStartStrategy="drop",
        numUserBlocks=blocks, numItemBlocks=blocks,
    )
    return als.fit(data)


def factors(model: ALSModel, side: str) -> DataFrame:
    """(id BIGINT, features ARRAY<FLOAT>) of trained users or items."""
    f = model.userFactors if side == "user" else model.itemFactors
    return f.select(F.col("id").cast("bigint").alias("id"), F.col("features").cast("array<float>"))


def all_factors(model: ALSModel) -> DataFrame:
    """side ('user' or 'item'), id, features for every trained user and item."""
    return factors(model, "user").select(F.lit("user").alias("side"), "id", "features").unionByName(
        factors(model, "item").select(F.lit("item").alias("side"), "id", "features")
    )


def predict(model: ALSModel, pairs: DataFrame, cold_start: str = "drop") -> DataFrame:
    """Add ``prediction`` (unclipped factor dot product) to pairs whose user
    and item were both trained.  Other pairs, also those with ids beyond the
    model's 32 bits, are dropped, or get NaN with ``cold_start="nan"``."""
    if cold_start not in ("drop", "nan"):
        raise ValueError(f"cold_start must be 'drop' or 'nan', not {cold_start!r}")
    cols, ids = pairs.columns, ("user_id", "item_id")
    known = pairs.withColumns({c: F.col(c).try_cast("int") for c in ids}).dropna(subset=list(ids))
    scored = model.copy().setColdStartStrategy(cold_start).transform(known)
    if cold_start == "drop":
        scored = scored.where(F.col("prediction").isNotNull() & ~F.isnan("prediction"))
    else:
        other = pairs.where(F.col("user_id").try_cast("int").isNull() | F.col("item_id").try_cast("int").isNull())
        scored = scored.unionByName(other.withColumn("prediction", F.lit(float("nan")).cast("float")))
    return scored.select(*[F.col(c).cast(pairs.schema[c].dataType) if c in ids else F.col(c) for c in cols], "prediction")


def _vectors(model: ALSModel, side: str) -> DataFrame:
    return packed_arrays(factors(model, side))


def recommend(model: ALSModel, n: int = 10, *, users: DataFrame | None = None,
              exclude: DataFrame | None = None) -> DataFrame:
    """Top ``n`` trained items per trained user by factor dot product.

    ``users`` (user_id) restricts the users; ``exclude`` (user_id, item_id)
    removes pairs (for example already rated movies) before the cut.  Returns
    user_id, rank, item_id, als_score (FLOAT), ties broken by item id.
    """
    q = factors(model, "user")
    if users is not None:
        q = q.join(users.select(F.col("user_id").cast("bigint").alias("id")).distinct(), "id", "left_semi")
    q = packed_arrays(q)
    ex = None
    if exclude is not None:
        ex = exclude.select(F.col("user_id").cast("bigint").alias("qid"),
                            F.col("item_id").cast("bigint").alias("item_id")).distinct()
    # factor tables are kept persisted by MLlib after fitting (or are Parquet
    # after loading), so reading them twice is cheap: no extra write needed
    top = top_n_dot(q, _vectors(model, "item"), n, dim=model.rank, exclude=ex, checkpoint=False)
    return top.select(
        F.col("qid").alias("user_id"), "rank", "item_id", F.col("score").cast("float").alias("als_score")
    )


def flatten_recommendations(nested: DataFrame, id_col: str = "user_id", item_col: str = "item_id") -> DataFrame:
    """MLlib's nested top-n output (id, recommendations: array of (item,
    rating) structs) as flat rows: id, rank, item_id, als_score."""
    return nested.select(id_col, F.posexplode("recommendations").alias("_pos", "_rec")).select(
        F.col(id_col),
        (F.col("_pos") + 1).cast("int").alias("rank"),
        F.col(f"_rec.{item_col}").cast("bigint").alias("item_id"),
        F.col("_rec.rating").cast("float").alias("als_score"),
    )
