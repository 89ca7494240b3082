"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the output over its
present share.  A document's number of copies is drawn from the Poisson
distribution with that mean, by inverting the distribution at a number between
0 and 1 that is hashed from the document's id and a seed.  Runs with the same
seed therefore give the same mixture, on any cluster.  Copies are then dealt out
and ordered by a hash of their own, a random order of the whole output.

Documents without a source form a source of their own.  Rows that repeat an id
get the same number of copies; null or empty texts are mixed like any other.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Without weights of its own, a source's target is its size to this power, which favours small sources.
SMOOTHING = 0.5


def _distribution(rate: float) -> list[float]:
    """Chance of at most 0, 1, 2, ... copies, as far as doubles can tell from 1."""
    if rate <= 0:
        return [1.0]
    total, out = 0.0, []
    for k in range(int(rate + 12 * math.sqrt(rate) + 30)):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        out.append(min(total, 1.0))
    return out


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, source: str = "source", size: float | None = None) -> DataFrame:
    """(source, rate, chances) for every source of ``docs``.

    ``weights`` has columns (source, weight) with one row for each source; those
    it lacks get no copies.  ``size`` is the wanted number of documents, by
    default as many as there are."""
    sizes = docs.groupBy(F.col(source).alias("_source")).agg(F.count("*").alias("n"))
    if weights is None:
        sizes = sizes.withColumn("_weight", F.pow("n", F.lit(SMOOTHING)))
    else:
        given = weights.select(F.col(source).alias("_given"), F.col("weight").cast("double").alias("_weight"))
        sizes = sizes.join(given, F.col("_source").eqNullSafe(F.col("_given")), "left").drop("_given").fillna(0.0, ["_weight"])
    sizes = materialize(sizes, "source-sizes")
    total = sizes.agg(F.sum("n"), F.sum("_weight")).first()
    wanted = size if size is not None else total[0]
    scale = wanted / total[1] if total[1] else 0.0

    def chances(frames):
        for f in frames:
            yield pd.DataFrame({"_source": f["_source"], "rate": f["rate"], "chances": [_distribution(r) for r in f["rate"]]})

    kind = docs.schema[source].dataType.simpleString()
    return sizes.select("_source", (F.col("_weight") * scale / F.col("n")).alias("rate")).mapInPandas(
        chances, f"_source {kind}, rate double, chances array<double>")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, *, seed: int = 42, doc_id: str = "doc_id",
                source: str = "source", size: float | None = None) -> DataFrame:
    """``docs`` with each row repeated by its number of copies, in random order.

    Rows keep all of their columns unchanged, whatever their names."""
    # Written first, so its size is known and Spark broadcasts it only when it is small.
    rates = materialize(repetition_rates(docs, weights, source, size), "rates").select("_source", "chances")
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(doc_id)), 11) / F.lit(2.0**53)
    copies = F.size(F.filter("chances", lambda c: c <= F.col("_draw")))
    # A row's own columns travel in one, so their names cannot clash with those used here.
    return (docs.select(F.struct(*docs.columns).alias("row"), draw.alias("_draw"))
            .join(rates, F.col(f"row.{source}").eqNullSafe(F.col("_source")))
            .withColumn("_copies", copies).where("_copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy"))
            .select("row", F.xxhash64(F.lit(seed + 1), F.col(f"row.{doc_id}"), F.col("_copy")).alias("_place"))
            .repartition("_place").sortWithinPartitions("_place").select("row.*"))
