"""Finding benchmark passages in training documents with spaced seeds.

A seed hashes the words at fixed places of a short stretch and ignores the places
between.  Seeds of documents and benchmark items are joined; hits with the same
shift between document and item belong together, and there the words are compared
one by one over the whole overlap of both.  A passage counts when at least
``similarity`` of the words agree in some stretch of at least ``min_words`` words
(or of the whole item, if shorter).  It is reported from its first to its last
agreeing word, the longest one for each shift.  Letters A to Z match in either case.

The places are chosen so that no replacement of a fifth of the words, wherever they
stand, avoids all seeds.  Items shorter than ``SHORT`` words get runs of words short
enough for the same.  With a ``similarity`` below 0.8 longer items can be missed.

Everything is built from DataFrame functions.  Null and blank texts and rows
without an id have no passages.  Repeated rows are reported once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialize

#: Places that count in each seed.
MASKS = ((0, 1, 3, 4, 5), (0, 1, 3, 4, 6))
#: Items of fewer words have seeds of their own.
SHORT = 13
#: The benchmark's seeds are sent to every task only up to this number (32 MB);
#: beyond it both sides are shuffled.
BROADCAST_SEEDS = 1_000_000


def _words(text: Column) -> Column:
    """A hash for each word."""
    return F.transform(F.split(F.lower(text), r"[ \t\n\x0B\f\r]+"), lambda w: F.xxhash64(w))


def _short_mask(n_words: int, similarity: float) -> tuple[int, ...]:
    """The longest run of words that stays whole in an item of ``n_words`` words
    however its permitted replacements are placed."""
    equal = max(1, math.ceil(similarity * n_words))
    return tuple(range(math.ceil(equal / (n_words - equal + 1))))


def _seeds(table: DataFrame, key: str, at: str, masks) -> DataFrame:
    """(key, at, seed) for every place of ``table``'s ``words`` where a mask fits."""
    seed = lambda i, mask: F.when(i + mask[-1] < F.size("words"), F.xxhash64(
        F.lit(sum(1 << place for place in mask)), *[F.get("words", i + place) for place in mask]))
    places = F.sequence(F.lit(0), F.size("words") - 1)
    seeds = F.transform(places, lambda i: F.struct(*[seed(i, mask).alias(f"s{m}") for m, mask in enumerate(masks)]))
    # The outer form keeps the optimizer from hashing all words once more in a filter.
    return (table.select(key, F.posexplode_outer(F.when(F.size("words") > 0, seeds)).alias(at, "_s"))
            .where(F.col(at).isNotNull())
            .select(key, at, F.explode(F.array(*[F.col("_s")[f"s{m}"] for m in range(len(masks))])).alias("seed"))
            .where(F.col("seed").isNotNull()))


def _longest_stretch(same: str, similarity: float, least: Column) -> Column:
    """(n_words, before, n_equal) of the longest passage, given the places of equal
    words; ``before`` is minus its first place.  Null fields when there is none."""
    place = lambda i: F.get(same, i)
    last = F.size(same) - 1
    fits = lambda a, b: b - a + 1 >= similarity * F.greatest(place(b) - place(a) + 1, least)
    stretch = lambda a, b: F.struct((place(b) - place(a) + 1).alias("n_words"), (-place(a)).alias("before"),
                                    (b - a + 1).alias("n_equal"))
    end = lambda a: F.array_max(F.filter(F.sequence(a, last), lambda b: fits(a, b)))
    return (F.when(last < 0, None).when(fits(F.lit(0), last), stretch(F.lit(0), last))
            .otherwise(F.array_max(F.transform(F.sequence(F.lit(0), last), lambda a: stretch(a, end(a))))))


def find_passages(docs: DataFrame, benchmark: DataFrame, *, similarity: float = 0.8, min_words: int = 13,
                  doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """(doc_id, item_id, first_word, n_words, n_equal) of every passage, with
    ``first_word`` counted from 0 in the document."""
    blanks = F.lit(" \t\n\x0B\f\r")
    trimmed = F.regexp_replace(text, r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+\z", "")
    items = materialize(benchmark.where(trimmed != "").select(F.col(item_id).alias("_item"), _words(trimmed).alias("words"))
                        .distinct(), "items")
    n_words = F.size("words")
    short = {r[0]: _short_mask(r[0], similarity) for r in items.where(n_words < SHORT).select(n_words).distinct().collect()}
    wanted = _seeds(items.where(n_words >= SHORT), "_item", "_at", MASKS)
    for n, mask in short.items():
        wanted = wanted.unionAll(_seeds(items.where(n_words == n), "_item", "_at", [mask]))
    wanted = materialize(wanted.distinct(), "seeds")
    if wanted.count() <= BROADCAST_SEEDS:
        wanted = F.broadcast(wanted)
    worded = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("_doc"), _words(F.btrim(F.col(text), blanks)).alias("words"))
    hits = (_seeds(worded, "_doc", "_i", [*MASKS, *sorted(set(short.values()))]).join(wanted, "seed")
            .select("_doc", "_item", (F.col("_i") - F.col("_at")).alias("_shift")).distinct())
    # Written first: few documents are hit, so Spark can find their texts without moving the others.
    hits = materialize(hits, "hits")
    both = (docs.select(F.col(doc_id).alias("_doc"), text).join(hits, "_doc")
            .withColumn("words", _words(F.btrim(F.col(text), blanks))).drop(text)
            .join(items.select("_item", F.col("words").alias("_of_item")), "_item"))
    start = F.greatest(F.col("_shift"), F.lit(0))
    end = F.least(F.col("_shift") + F.size("_of_item"), F.size("words"))
    least = F.least(F.lit(min_words), F.size("_of_item"))
    same = F.filter(F.sequence(start, end - 1), lambda i: F.get("words", i) == F.get("_of_item", i - F.col("_shift")))
    return (both.withColumn("_same", F.when(end - start >= least, same))
            .withColumn("_found", _longest_stretch("_same", similarity, least))
            .where(F.col("_found.n_words").isNotNull())
            .select(F.col("_doc").alias(doc_id), F.col("_item").alias(item_id), (-F.col("_found.before")).alias("first_word"),
                    "_found.n_words", "_found.n_equal").distinct())


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, *, doc_id: str = "doc_id", **settings) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    found = find_passages(docs, benchmark, doc_id=doc_id, **settings).select(doc_id).distinct()
    return docs.join(found, doc_id, "left_anti").select(*docs.columns)
