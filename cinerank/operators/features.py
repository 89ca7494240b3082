"""Text features of catalog movies: item text, tokens, hashed or exact term
frequencies, TF-IDF weights and unit-length scaling, all in long form
(one row per movie and feature) so nothing is ever densified per catalog."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.genres import genre_string
from cinerank.functions.text import item_text, split_tokens


def item_texts(catalog: DataFrame, *, split_genres: bool = False) -> DataFrame:
    """movie_id, title, text: the genre string (labels joined by '|', or by a
    space with ``split_genres``), a space, then the cleaned title."""
    sep = " " if split_genres else "|"
    return catalog.select(
        "movie_id", "title", item_text(genre_string("genres", sep), "title").alias("text")
    )


def tokens(texts: DataFrame) -> DataFrame:
    """Add the ``tokens`` array of each text."""
    return texts.withColumn("tokens", split_tokens("text"))


def token_rows(texts: DataFrame) -> DataFrame:
    """movie_id, pos, token: one row per token position."""
    return tokens(texts).select("movie_id", F.posexplode("tokens").alias("pos", "token")).select(
        "movie_id", F.col("pos").cast("int").alias("pos"), "token"
    )


def term_frequencies(texts: DataFrame, num_features: int | None = 512) -> DataFrame:
    """Token counts per movie and feature.

    Hashed mode uses MLlib's ``HashingTF`` (32-bit MurmurHash3, seed 42, of the
    UTF-8 bytes, non-negative modulo ``num_features``; collisions add up) and
    keeps the non-zero buckets.  Exact mode (``num_features=None``) keeps each
    token as its own feature.  Both are narrow per-row work: no shuffle.
    """
    tok = tokens(texts)
    if num_features is None:
        return (
            tok.select("movie_id", F.explode("tokens").alias("feature"))
            .groupBy("movie_id", "feature")
            .agg(F.count(F.lit(1)).cast("double").alias("tf"))
        )
    hashed = HashingTF(inputCol="tokens", outputCol="_tf", numFeatures=num_features).transform(tok)
    return (
        hashed.select("movie_id", F.posexplode(vector_to_array("_tf")).alias("feature", "tf"))
        .where(F.col("tf") > 0)
        .select("movie_id", F.col("feature").cast("int").alias("feature"), "tf")
    )


def tf_idf(tf: DataFrame, n_docs: DataFrame, *, bounded_features: bool = True) -> DataFrame:
    """weight = tf * ln((N + 1) / (df + 1)), df = movies having the feature.

    ``n_docs`` is a one-row frame holding ``n_docs``.  With hashed features the
    document-frequency table has at most ``num_features`` rows, so it is
    broadcast; an exact vocabulary is joined normally.
    """
    dfreq = tf.groupBy("feature").agg(F.count(F.lit(1)).alias("_df"))
    dfreq = dfreq.crossJoin(F.broadcast(n_docs)).select(
        "feature",
        F.log((F.col("n_docs") + 1.0) / (F.col("_df") + 1.0)).alias("_idf"),
    )
    if bounded_features:
        dfreq = F.broadcast(dfreq)
    return tf.join(dfreq, "feature").select(
        "movie_id", "feature", (F.col("tf") * F.col("_idf")).alias("weight")
    )


def l2_normalize(long_form: DataFrame, key: str, *, keep_zero: bool = False) -> DataFrame:
    """Scale each key's vector to unit length; a zero vector stays zero.
    A key's rows are its non-zero features (bounded by the feature count)."""
    norm = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(key)))
    scaled = long_form.withColumn(
        "weight", F.when(norm > 0, F.col("weight") / norm).otherwise(F.col("weight"))
    )
    return scaled if keep_zero else scaled.where(F.col("weight") != 0)
