"""Lines that are near-copies of other lines, as an exact similarity join.

A line's set holds its distinct runs of ``shingle`` words (lower case; with fewer
words, the whole line is its one element).  Lines with the same lower-case text are one
class, and two classes are linked when their sets have a Jaccard similarity of at least
``percent`` / 100.  A line goes when an earlier line, by document id and then line
number, has its text or is linked with it.  Lines are judged on the input, not on what
is left.

Elements are ordered by rarity: their counts over the whole corpus, added up in
``COUNTERS`` counters, give each element a rank.  Two similar sets must then share one
of their first, rarest elements (prefix filter), and these with the elements after
them must be enough (positional filter).  What passes is verified on the full sets.

Lines without words always stay.  Null counts as the empty text.  Rows that
repeat an id count as one document whose lines come twice; rows without an id
come first in order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.session import materialize

COUNTERS = 1 << 14
_BLANKS = "\t\x0b\f\r "


def _lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc, line_no, key, words): each line with a hash of its text (null without words) and those of its words."""
    # The outer form keeps the optimizer from splitting every text a second time in a filter.
    split = F.posexplode_outer(F.split(F.lower(F.coalesce(text, F.lit(""))), "\n")).alias("line_no", "_line")
    line = F.btrim("_line", F.lit(_BLANKS))
    words = F.transform(F.split(line, f"[{_BLANKS}]+"), lambda word: F.hash(word))
    return docs.select(F.col(doc_id).alias("doc"), split).select(
        "doc", "line_no", F.when(line != "", F.xxhash64("_line")).alias("key"), words.alias("words"))


def _elements(shingle: int) -> Column:
    """A hash of every run of ``words``."""
    runs = F.slice("words", F.lit(1), F.greatest(F.size("words") - (shingle - 1), F.lit(1)))
    return F.transform(runs, lambda word, i: F.xxhash64(word, *[F.get("words", i + k) for k in range(1, shingle)]))


def _counter(element: Column) -> Column:
    return element.bitwiseAND(F.lit(COUNTERS - 1)).cast("int")


def _ranks(lines: DataFrame, shingle: int) -> Column:
    """The rank by frequency of each counter, as an array."""
    counted = lines.select(F.explode_outer(_elements(shingle)).alias("e")).groupBy(_counter(F.col("e")).alias("counter")).count()
    counts = np.zeros(COUNTERS, np.int64)
    for row in counted.collect():  # one row for each counter
        if row["counter"] is not None:
            counts[row["counter"]] = row["count"]
    ranks = np.empty(COUNTERS, np.int64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(COUNTERS)
    return F.split(F.lit(",".join(map(str, ranks))), ",").cast("array<bigint>")


def similar_line_pairs(lines: DataFrame, *, shingle: int = 5, percent: int = 80) -> DataFrame:
    """(a, b), a < b: the keys of every two linked classes of ``lines`` (key, words)."""
    lines = lines.where("key is not null")
    ranks, bits = _ranks(lines, shingle), COUNTERS.bit_length() - 1
    # The rank comes first, then the bits of the hash that do not tell the counter.
    ranked = F.transform(_elements(shingle), lambda e: F.shiftleft(F.get(ranks, _counter(e)), 63 - bits).bitwiseOR(
        F.shiftrightunsigned(e, bits + 1)))
    needed = F.size("elements") + 1 - F.ceil(F.size("elements") * percent / 100).cast("int")
    sets = lines.select("key", F.sort_array(F.array_distinct(ranked)).alias("elements"))
    sets = sets.select("key", F.struct(F.size("elements").alias("n"), F.slice("elements", F.lit(1), needed).alias("first")).alias("set"))
    distinct = sets.groupBy("key").agg(F.first("set").alias("set"))
    # Both sides of the join read this one shuffle.
    holders = distinct.select("key", "set.n", F.posexplode_outer("set.first").alias("place", "element")).select(
        "element", "key", "n", (F.col("n") - F.col("place")).alias("left")).repartition("element")

    others = holders.select("element", F.col("key").alias("b"), F.col("n").alias("_n"), F.col("left").alias("_left"))
    # Common elements are the ones met so far and, at most, all that follow the last of these in the shorter rest.
    met = (holders.join(others, "element").where(F.col("key") < F.col("b")).groupBy(F.col("key").alias("a"), "b")
           .agg(F.count(F.lit(1)).alias("met"), F.min(F.least("left", "_left")).alias("rest"), F.first(F.col("n") + F.col("_n")).alias("sizes")))
    pairs = materialize(met.where((100 + percent) * (F.col("met") + F.col("rest") - 1) >= percent * F.col("sizes")).select("a", "b"), "pairs")

    # Written first: while they are few, Spark broadcasts them and does not shuffle all lines' words.
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct(), "wanted")
    full = lines.join(wanted, "key").groupBy("key").agg(F.first("words").alias("words"))
    full = materialize(full.select("key", F.array_distinct(_elements(shingle)).alias("elements")), "sets")
    side = lambda key, name: full.select(F.col("key").alias(key), F.col("elements").alias(name))
    common = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(side("a", "_a"), "a").join(side("b", "_b"), "b")
            .where((100 + percent) * common >= percent * (F.size("_a") + F.size("_b"))).select("a", "b"))


def find_similar_lines(docs: DataFrame, *, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_lines, removed_lines, similar_lines) for each document.

    ``removed_lines`` holds the numbers, from 0, of the lines to remove.  ``similar_lines``
    has an entry for each line with a copy or a link: its ``line_no``, its ``class_id``, the
    same for all copies, and ``n_links``, the number of other classes linked with it.
    """
    lines = materialize(_lines(docs, doc_id, text), "lines")
    pairs = materialize(similar_line_pairs(lines, shingle=shingle, percent=percent), "links")
    place = F.struct("doc", "line_no")
    classes = materialize(lines.where("key is not null").groupBy("key").agg(F.min(place).alias("at"), F.count(F.lit(1)).alias("copies")), "classes")

    # Rows that repeat an id can hold two classes at one place: the key decides which is earlier.
    ends = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = (ends.join(classes.withColumnRenamed("key", "b"), "b").groupBy(F.col("a").alias("key"))
             .agg(F.count(F.lit(1)).alias("n_links"), F.min(F.struct("at", "b")).alias("earliest")))
    similar = classes.join(links, "key", "left").where("copies > 1 or n_links > 0").select(
        "key", "at", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce(F.col("earliest") < F.struct("at", F.col("key").alias("b")), F.lit(False)).alias("_later"))
    gone = F.col("_later") | (F.col("at") != place)
    entry = F.struct("line_no", F.col("key").alias("class_id"), "n_links")
    return (lines.select("doc", "line_no", "key").join(materialize(similar, "similar"), "key", "left")
            .groupBy(F.col("doc").alias(doc_id))
            .agg(F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_list(F.when(gone, F.col("line_no")))).alias("removed_lines"),
                 F.sort_array(F.collect_list(F.when(F.col("at").isNotNull(), entry))).alias("similar_lines")))


def remove_similar_lines(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """``docs`` without the lines that ``find_similar_lines`` names.  Other columns stay, whatever their names."""
    found = find_similar_lines(docs, doc_id=doc_id, text=text, **settings).select(F.col(doc_id).alias("_doc"), "removed_lines")
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(found, F.col(f"row.{doc_id}").eqNullSafe(F.col("_doc")), "left")
    kept = F.filter(F.split(F.col(f"row.{text}"), "\n"), lambda line, i: ~F.array_contains("removed_lines", i))
    return rows.select(*[F.array_join(kept, "\n").alias(c) if c == text else F.col(f"row.{c}") for c in docs.columns])
