"""One query per operator over the tables of a data folder.

Each takes ``(spark, data_dir)`` and applies an operator to the whole of its
table, with the settings meant for production.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (
    decontamination, fingerprints, licenses, line_dedup, mixing, near_duplicates, quality, repeated_passages, secrets,
    token_counts, token_packing, whitening,
)
from cinerank.session import materialize
from cinerank.sources.tables import read_table


def fit_quality(featured: DataFrame, spark: SparkSession, data_dir: str) -> quality.QuadraticDiscriminant:
    """The classifier learnt from those of the ``featured`` documents that ``labels`` marks."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality").distinct()
    return quality.fit(featured.join(labels, "doc_id"), "quality")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``score`` (0 to 1) and ``predicted`` (1 from
    0.7).  A quarter of the ids is held out of learning, told by ``held_out``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    featured = materialize(quality.add_features(docs), "features")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return quality.score(featured, fit_quality(featured.where(~held_out), spark, data_dir)).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of secrets in every document: counts for each pattern, a digest of
    the patterns' spans, and all spans as text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, token_counts.default_model_path("byte_bpe_50k.tiktoken"))
    spans = F.col("secrets")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter(spans, lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", *map(count, ("assign", "access", "hex")),
        F.sha2(secrets.span_text(base), 256).alias("base_sha256"), secrets.span_text(spans).alias("spans"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with the likeness
    of the two and that to the next document."""
    return fingerprints.compare_with_next(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(docs, token_counts.default_model_path()).withColumn(
        "over_limit", F.col("n_tokens") > 4096)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 50 words that an earlier document
    holds: word counts and a digest of the kept words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word runs are at least 85 % alike;
    the document with the smallest id of each group is ``kept``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_groups(docs, shingle=3, percent=85).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in documents, also with some words replaced."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_passages(docs, read_table(spark, data_dir, "benchmark"))


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less, in random order."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def pack_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_packing.pack_tokens(docs, token_counts.default_model_path("byte_bpe_50k.tiktoken"))


def find_similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the lines that nearly repeat an earlier line of the corpus."""
    return line_dedup.find_similar_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding along the eight strongest components, each with
    variance 1: a row for each embedding and component.  ``deviation`` is null where
    64 bits cannot hold it."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(embeddings)
    if model is None or not len(model.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    rows = materialize(whitening.whiten(embeddings, model), "whitened")
    explained = F.array(*[F.lit(float(v / model.total)) for v in model.variances])
    return rows.select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("_k", "whitened")).select(
        "vec_id", (F.col("_k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("_k")].alias("explained"), F.lit(whitening.identity_error(rows, len(model.variances))).alias("identity_error"))


def find_license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names and notices of licenses in every document."""
    return licenses.find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
