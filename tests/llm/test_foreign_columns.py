"""Columns of the caller keep their values, even with names that the operators use themselves."""

import random
import string

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinerank.llm import decontamination, line_dedup, mixing, repeated_passages

NAMES = ["_copy", "_copies", "chances", "row", "score", "features", "removed_lines", "_windows", "windows", "_doc", "_text", "_place", "words", "component_id"]


@pytest.fixture(scope="module")
def crowded(docs):
    """The shared texts with one column for each name that could clash."""
    plain = docs.select("doc_id", "text", "source").withColumns({"lang": F.lit("en"), "n_chars": F.length("text")})
    return plain.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in NAMES}).cache()


def unchanged(got, but=()):
    names = [n for n in NAMES if n not in but]
    assert got.where(~F.forall(F.array(*[F.col(n) == F.concat(F.lit(n), F.col("doc_id")) for n in names]), lambda same: same)).count() == 0
    return got.count()


def test_operators(spark, crowded):
    n = crowded.count()
    assert 0 < unchanged(mixing.mix_sources(crowded))
    assert unchanged(line_dedup.remove_similar_lines(crowded)) == n
    assert unchanged(repeated_passages.remove_repeated_passages(crowded)) == n
    items = crowded.where("doc_id = 1").select(F.lit("a").alias("item_id"), "text")
    assert 0 < unchanged(decontamination.remove_contaminated(crowded, items)) < n


def test_stages(spark, crowded, tmp_path):
    labels = crowded.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    crowded.where("doc_id = 1").select(F.lit("a").alias("item_id"), "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, crowded, str(tmp_path))
        assert got.columns == crowded.columns and unchanged(got) > 0


def test_first_word_after_blanks(spark):
    words = [f"word{k}" for k in range(30)]  # made up
    docs = spark.createDataFrame([(1, " \n\t" + " ".join(["zero", "one", *words])), (2, " ".join(words) + " \n")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "  " + " ".join(words))], "item_id string, text string")
    got = {tuple(r)[:4] for r in decontamination.find_passages(docs, items).collect()}
    assert got == {(1, "i", 2, 30), (2, "i", 0, 30)}
