"""From raw documents to packed token ids, in five stages.

Each stage takes (spark, docs, data_dir) and works on all documents that the one
before it kept.  Between stages the documents are written as Parquet, so a lost
executor or a restart repeats one stage at most.  All but the last return the
columns of ``documents``, and further columns stay unchanged, whatever their names.

A null text is an empty one, which the quality stage judges like any other.  Rows
that repeat an id are one document to the stages that compare documents: they stay
or go together.  Rows without an id are never compared and stay there.  An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import decontamination, jobs, mixing, near_duplicates, quality, token_counts, token_packing
from cinerank.session import materialize
from cinerank.sources.tables import read_table

KEEP_FROM = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is at least ``KEEP_FROM``."""
    featured = materialize(quality.add_features(docs.select("doc_id", "text")), "features")
    model = jobs.fit_quality(featured, spark, data_dir)
    # Scored again where the text is, so no document moves between tasks.
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return quality.score(quality.add_features(rows), model).where(F.col("score") >= KEEP_FROM).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs)
    dropped = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sources brought to their target weights, in random order."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed rows of token ids."""
    return token_packing.pack_tokens(docs, token_counts.default_model_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_documents),
    ("mixing", mix),
    ("tokens", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
