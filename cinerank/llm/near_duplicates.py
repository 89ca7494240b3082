"""Near-duplicate documents: SuperMinHash, banding, verification, union-find.

A document's set holds its distinct runs of ``shingle`` words (letters A to Z
in either case); with fewer words, the whole sequence is its one element, and
without words the set is empty and like no other.  Documents are linked when
their sets' Jaccard similarity is at least ``percent`` / 100, and a group is
what links connect.

1. *Signatures.*  SuperMinHash gives every element a random order of the
   signature's places instead of one independent value for each, which lowers
   the variance; it stops early, as soon as no later place can improve.
2. *Copies.*  Documents with equal sets are one class from here on.
3. *Candidates.*  Bands of the signature deal classes into buckets.  Buckets are
   sorted over all tasks and only neighbours meet, so a bucket of any size costs
   what it has rows.  Each class keeps the two partners it meets most often.
4. *Verification* compares full sets: members stream past their partner's set.
5. Linked classes are grouped.  What is left to find are links between different
   groups that share a bucket.  An exact prefix filter on rare elements names the
   pairs that can be similar enough; they are verified too, and grouped again.

At a similarity of 0.8, the chance that a pair shares none of the 21 bands is
3 in 10 million.  Rows that repeat an id belong together; a row without an id
has no group.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm import packed_text
from cinerank.llm.components import connected_components
from cinerank.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACES = 64
BAND_ROWS = 3
BANDS = PLACES // BAND_ROWS
#: Classes whose signatures agree in a smaller share of places than the wanted
#: similarity less this margin (five standard deviations) aren't compared in full.
MARGIN = 0.25
#: Members that one task compares with a partner's set before the partner is dealt out again.
MEMBERS_PER_TASK = 2_000


#: Counters of element frequencies, one byte each when merged.
COUNTERS = 1 << 20
_COUNTER_SHIFT = np.uint64(44)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, text index) of each text's distinct elements, in that order of sorting."""
    data = packed_text.LOWER[data]
    begins, ends, first = packed_text.word_bounds(data, offsets)
    words = packed_text.word_hashes(data, begins, ends)
    starts, owner = packed_text.window_starts(first, shingle)
    stops = starts + shingle
    few = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < shingle))
    starts, stops = np.append(starts, first[few]), np.append(stops, first[few + 1])
    owner = np.append(owner, few)
    hashes = packed_text.run_hashes(words, starts, stops)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], owner[new]


def signatures(hashes: np.ndarray, owner: np.ndarray, texts: int, places: int = PLACES) -> np.ndarray:
    """SuperMinHash signature of each text, texts x places.

    In round j every element offers j plus a random fraction to the j-th place
    of its own random order.  A text is finished once all its places hold less
    than j + 1, because later rounds only offer more."""
    out = np.full(texts * places, np.iinfo(np.uint32).max, np.uint32)
    order = None
    for j in range(places):
        if len(hashes) == 0:
            break
        draw = packed_text.mix(hashes + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = j + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(places - j) >> np.uint64(32)).astype(np.int64)
        value = (draw >> np.uint64(38)).astype(np.uint32) | np.uint32(j << 26)
        if order is None:
            place = pick
        else:  # a step of the Fisher-Yates shuffle
            row = np.arange(len(hashes))
            place = order[row, pick].astype(np.int64)
            order[row, pick] = order[:, j]
        np.minimum.at(out, owner * places + place, value)
        open_ = out.reshape(texts, places).max(axis=1) >= np.uint64((j + 1) << 26)
        stay = open_[owner]
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint8), (int(stay.sum()), 1))
            order[np.arange(len(order)), pick[stay]] = 0
        else:
            order = order[stay]
        hashes, owner = hashes[stay], owner[stay]
    return out.reshape(texts, places)


def sign(docs: DataFrame, shingle: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc, n_shingles, set_a, set_b, signature, bands): set_a and set_b name the set."""

    def run(batches):
        for batch in batches:
            for part in packed_text.bounded_slices(batch, text, packed_text.BATCH_BYTES // 2):
                n = part.num_rows
                hashes, owner = shingle_sets(*packed_text.utf8(part.column(text)), shingle)
                size = np.bincount(owner, minlength=n)
                first = np.append(np.cumsum(size) - size, len(hashes))
                names = []
                for salt in (1, 2):
                    total = np.concatenate([[0], np.cumsum(packed_text.mix(hashes + np.uint64(salt)), dtype=np.uint64)]).astype(np.uint64)
                    names.append(pa.array((total[first[1:]] - total[first[:-1]]).view(np.int64)))
                signature = signatures(hashes, owner, n)
                rows = signature[:, : BANDS * BAND_ROWS].reshape(n * BANDS, BAND_ROWS).astype(np.uint64)
                key = np.tile(np.arange(BANDS, dtype=np.uint64), n)
                for column in rows.T:
                    key = packed_text.mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
                yield pa.RecordBatch.from_arrays(
                    [part.column(doc_id), pa.array(size, pa.int64()), *names,
                     pa.array([r.tobytes() for r in signature.astype(np.uint8)], pa.binary()),
                     pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), pa.array(key.view(np.int64)))],
                    names=["doc", "n_shingles", "set_a", "set_b", "signature", "bands"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(
        run, f"doc {kind}, n_shingles long, set_a long, set_b long, signature binary, bands array<long>")


def _neighbours(buckets: DataFrame, kind: str) -> DataFrame:
    """Each class with the one before it in each of its buckets."""

    def run(batches):
        last = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            rows = pa.Table.from_batches([last, batch] if last is not None else [batch]).combine_chunks()
            key = np.asarray(rows.column("key"))
            at = np.flatnonzero(key[1:] == key[:-1])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc").take(pa.array(at + k)).combine_chunks() for k in (1, 0)], names=["a", "b"])
            last = batch.slice(batch.num_rows - 1)

    ordered = buckets.repartitionByRange("key", "tie", "doc").sortWithinPartitions("key", "tie", "doc")
    return ordered.select("key", "doc").mapInArrow(run, f"a {kind}, b {kind}").where("a <> b")


def _promising(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sizes allow the similarity and whose signatures agree often enough."""
    side = lambda c: classes.select(F.col("doc").alias(c), F.col("n_shingles").alias(f"n_{c}"), F.col("signature").alias(f"s_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    both = both.where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
    least = (percent / 100 - MARGIN) * PLACES

    def run(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, PLACES) for c in ("s_a", "s_b"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).sum(axis=1) >= least))

    return both.select("a", "b", "s_a", "s_b").mapInArrow(run, pairs.select("a", "b").schema)


def verify(docs: DataFrame, pairs: DataFrame, shingle: int, percent: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Those of the pairs (a, b) whose full sets are similar enough.

    Each b is a host: its text is sent once for every ``MEMBERS_PER_TASK``
    members that are compared with it, and the members stream past it."""
    kind = pairs.schema["a"].dataType.simpleString()
    hosts = pairs.groupBy("b").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).cast("int").alias("_shares"))
    roles = (pairs.join(hosts, "b").select(F.col("a").alias("_doc"), F.col("b").alias("host"),
                                           F.pmod(F.xxhash64("a"), "_shares").cast("int").alias("share"), F.lit(1).alias("role"))
             .unionByName(hosts.select(F.col("b").alias("_doc"), F.col("b").alias("host"),
                                       F.explode(F.sequence(F.lit(0), F.col("_shares") - 1)).alias("share"), F.lit(0).alias("role"))))

    def run(batches):
        host, held = None, None
        for batch in batches:
            for part in packed_text.bounded_slices(batch, text):
                hashes, owner = shingle_sets(*packed_text.utf8(part.column(text)), shingle)
                bounds = np.searchsorted(owner, np.arange(part.num_rows + 1))
                linked = []
                for i, (key, share, role) in enumerate(zip(*(part.column(c).to_pylist() for c in ("host", "share", "role")))):
                    mine = hashes[bounds[i] : bounds[i + 1]]
                    if role == 0:
                        host, held = (key, share), mine
                    elif len(mine) and host == (key, share):
                        at = np.searchsorted(held, mine)
                        common = int(np.count_nonzero(held[np.minimum(at, len(held) - 1)] == mine)) if len(held) else 0
                        if 100 * common >= percent * (len(mine) + len(held) - common):
                            linked.append(i)
                chosen = part.take(pa.array(linked, pa.int64()))
                yield pa.RecordBatch.from_arrays([chosen.column("_doc"), chosen.column("host")], names=["a", "b"])

    texts = docs.select(F.col(doc_id).alias("_doc"), text)
    return (texts.join(roles, "_doc").repartition("host", "share").sortWithinPartitions("host", "share", "role")
            .mapInArrow(run, f"a {kind}, b {kind}").distinct())


def _frequencies(texts: DataFrame, shingle: int, text: str) -> np.ndarray:
    """How many documents hold an element, up to 255, counted by the first bits of its hash.  Never too low."""

    def count(batches):
        total = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for part in packed_text.bounded_slices(batch, text):
                hashes, _ = shingle_sets(*packed_text.utf8(part.column(text)), shingle)
                total += np.bincount(hashes >> _COUNTER_SHIFT, minlength=COUNTERS).astype(np.uint32)
        if total.any():
            blocks = np.minimum(total, 255).astype(np.uint8).reshape(16, -1)
            yield pa.RecordBatch.from_arrays([pa.array(range(16), pa.int32()), pa.array([x.tobytes() for x in blocks])], ["block", "counts"])

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.frombuffer(counts, np.uint8).astype(np.uint32)
                totals[block] = np.minimum(totals.get(block, 0) + counts, 255)
        for block, counts in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([counts.astype(np.uint8).tobytes()])], ["block", "counts"])

    parts = texts.select(text).mapInArrow(count, "block int, counts binary").repartition("block")
    out = np.zeros((16, COUNTERS // 16), np.uint8)
    for row in parts.mapInArrow(add, "block int, counts binary").collect():
        out[row["block"]] = np.frombuffer(row["counts"], np.uint8)
    return out.ravel()


def rare_elements(texts: DataFrame, shingle: int, percent: int, text: str = "text") -> DataFrame:
    """(element, doc, n, left): the elements by which a set can be told similar to another.

    An exact prefix filter: with elements ordered by rarity, two similar sets
    have an element in common among their first few, and enough elements
    (``left`` of ``n``) from there on.  Elements that no other document holds
    lead nowhere, so documents far from their group cost nothing, however large
    the group."""
    kind = texts.schema["doc"].dataType.simpleString()
    frequency = texts.sparkSession.sparkContext.broadcast(_frequencies(texts, shingle, text))

    def run(batches):
        for batch in batches:
            for part in packed_text.bounded_slices(batch, text):
                hashes, owner = shingle_sets(*packed_text.utf8(part.column(text)), shingle)
                held_by = frequency.value[hashes >> _COUNTER_SHIFT]
                order = np.lexsort((hashes, held_by, owner))
                hashes, owner, held_by = hashes[order], owner[order], held_by[order]
                size = np.bincount(owner, minlength=part.num_rows)
                place = np.arange(len(owner)) - (np.cumsum(size) - size)[owner]
                n = size[owner]
                chosen = np.flatnonzero((100 * (n - place) >= percent * n) & (held_by > 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[chosen].view(np.int64)), part.column("doc").take(pa.array(owner[chosen])),
                     pa.array(n[chosen]), pa.array(n[chosen] - place[chosen])], names=["element", "doc", "n", "left"])

    return texts.select("doc", text).mapInArrow(run, f"element long, doc {kind}, n long, left long")


def _pairs_by_element(rare: DataFrame, others: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different groups, b from ``others``, that can reach the similarity."""
    grouped = groups.select(F.col("id").alias("doc"), "component")
    side = lambda rows, x: (rows.join(grouped, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
                            .select("element", *[F.col(c).alias(f"{c}_{x}") for c in ("doc", "component", "n", "left")]))
    enough = (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("n_a") + F.col("n_b"))
    apart = F.col("component_a") > F.col("component_b") if others is rare else F.col("component_a") != F.col("component_b")
    return (side(rare, "a").join(side(others, "b"), "element").where(apart & enough)
            .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, *, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``n_shingles`` and ``component_id``,
    the smallest id that links lead to (the document's own when it has none)."""
    kind = docs.schema[doc_id].dataType.simpleString()
    signed = materialize(sign(docs, shingle, doc_id, text), "signatures")
    usable = signed.where((F.col("n_shingles") > 0) & F.col("doc").isNotNull())
    firsts = usable.groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc").alias("doc"))
    classes = materialize(usable.join(firsts, ["set_a", "set_b", "n_shingles", "doc"], "left_semi")
                          .dropDuplicates(["doc", "set_a", "set_b"]), "classes")
    buckets = classes.select("doc", F.posexplode("bands").alias("band", "key"), "bands").select(
        "doc", "key", F.get("bands", (F.col("band") + 1) % BANDS).alias("tie"))

    votes = _neighbours(buckets, kind).groupBy("a", "b").count()
    best = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    partners = votes.withColumn("_n", F.row_number().over(best)).where("_n <= 2").select("a", "b")
    links = materialize(verify(docs, _promising(partners, classes, percent), shingle, percent, doc_id, text), "links")
    groups = connected_components(links)

    # Groups that share a bucket may still be linked by documents that didn't meet.
    placed = materialize(buckets.select("doc", "key").join(groups.withColumnRenamed("id", "doc"), "doc", "left")
                         .withColumn("component", F.coalesce("component", "doc")), "buckets")
    mixed = placed.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    open_ = placed.join(mixed.where("_low < _high").select("key"), "key", "left_semi").select("doc").distinct()
    texts = materialize(docs.select(F.col(doc_id).alias("doc"), text).join(open_, "doc"), "texts")
    rare = materialize(rare_elements(texts, shingle, percent, text), "elements")
    # First with the most ordinary document for each element, which joins most of them; then all that are still apart.
    ordinary = rare.groupBy("element").agg(F.max_by(F.struct("doc", "n", "left"), "left").alias("_o")).select("element", "_o.*")
    for others in (ordinary, rare):
        pairs = materialize(_pairs_by_element(rare, others, groups, percent), "pairs")
        links = links.unionByName(materialize(verify(texts, pairs, shingle, percent, "doc", text), "links"))
        groups = connected_components(links)

    copies = usable.join(firsts.withColumnRenamed("doc", "first"), ["set_a", "set_b", "n_shingles"]).select("doc", "first")
    found = (copies.join(groups, F.col("first") == F.col("id"), "left")
             .groupBy("doc").agg(F.min(F.coalesce("component", "first")).alias("component_id")))
    return signed.select("doc", "n_shingles").join(found, "doc", "left").select(
        F.col("doc").alias(doc_id), "n_shingles", F.coalesce("component_id", "doc").alias("component_id"))
