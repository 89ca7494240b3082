"""Comparing many vectors with many others, block by block.

A vector is one row: its id, the places of its non-zero entries (``idx``) and their
values (``val``).  Queries and items are hashed into blocks of bounded size.  Each query
block meets each item block in one cogrouped task, which goes through both in small tiles
and lets only a few rows per query leave.  Memory depends on the block sizes, never on the
catalog or the number of users, and no matrix is written out.

A tile is first multiplied in single precision, with long vectors shortened so that the
product can only grow.  Where it exceeds the query's n-th best score so far, the exact
score is computed.  So the lists are exact.

Scores are compared after rounding to 9 places, then by item id, so results do not depend
on the blocks.  Every item takes part, so items with score zero fill short lists.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.session import materialize

# The functions that run in Python workers are shipped by value, so workers need no copy
# of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_SCORING_TASKS = 20_000

# The most that one task holds of either side: non-zero entries, and numbers of shortened vectors.
BLOCK_ENTRIES = 8_000_000
BLOCK_CELLS = 64_000_000
# Queries and items that are multiplied at a time.
TILE = 1024


def packed_vectors(long_form: DataFrame, key: str, ids: DataFrame | None = None,
                   feature: str = "feature", weight: str = "weight") -> DataFrame:
    """(id, idx, val): one row per ``key`` from a row per non-zero entry.

    ``ids`` lists the keys to return; those without an entry get a zero vector.
    """
    entry = F.struct(F.col(feature).cast("int").alias("f"), F.col(weight).cast("double").alias("w"))
    entries = long_form.select(F.col(key).cast("long").alias("id"), entry.alias("e"), F.lit(ids is None).alias("known"))
    if ids is not None:
        entries = entries.unionByName(
            ids.select(F.col(key).cast("long").alias("id"), F.lit(True).alias("known")), allowMissingColumns=True)
    packed = entries.groupBy("id").agg(F.collect_list("e").alias("e"), F.max("known").alias("known"))
    return packed.where("known").select("id", F.col("e.f").alias("idx"), F.col("e.w").alias("val"))


def packed_arrays(vectors: DataFrame, id_col: str = "id", array_col: str = "features") -> DataFrame:
    """(id, idx, val) from a column of dense vectors, whose numbers keep their type."""
    return vectors.select(F.col(id_col).cast("long").alias("id"), F.sequence(F.lit(0), F.size(array_col) - 1).alias("idx"),
                          F.col(array_col).alias("val"))


def lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """(values, length of each list) of a list column; null counts as empty."""
    length = pc.fill_null(pc.list_value_length(column), 0).to_numpy().astype(np.int64)
    return pc.list_flatten(column).to_numpy(), length


def dense(table: pa.Table, dim: int, idx: str = "idx", val: str = "val") -> np.ndarray:
    """The vectors of a table as a matrix of ``dim`` columns."""
    places, length = lists(table.column(idx))
    matrix = np.zeros((table.num_rows, dim))
    matrix[np.repeat(np.arange(table.num_rows), length), places] = lists(table.column(val))[0]
    return matrix


def by_id(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The table in the order of its ids, and those ids."""
    table = table.sort_by("id").combine_chunks()
    return table, table.column("id").to_numpy()


def sides(left: pa.Table, right: pa.Table) -> tuple[pa.Table, np.ndarray, pa.Table, np.ndarray, np.ndarray]:
    """(queries, their ids, items, their ids, banned pairs) of a pair of blocks, by id.
    Rows of ``left`` with a ``banned`` item ban that pair; pairs are numbered row by row."""
    is_query = pc.is_null(left.column("banned"))
    queries, qids = by_id(left.filter(is_query))
    items, iids = by_id(right)
    banned = left.filter(pc.invert(is_query))
    if not (banned.num_rows and len(qids) and len(iids)):
        return queries, qids, items, iids, np.empty(0, np.int64)
    return queries, qids, items, iids, np.sort(_pairs(banned.column("id").to_numpy(), banned.column("banned").to_numpy(), qids, iids))


def _pairs(user: np.ndarray, item: np.ndarray, qids: np.ndarray, iids: np.ndarray) -> np.ndarray:
    row = np.minimum(np.searchsorted(qids, user), len(qids) - 1)
    column = np.minimum(np.searchsorted(iids, item), len(iids) - 1)
    known = (qids[row] == user) & (iids[column] == item)
    return row[known] * len(iids) + column[known]


def contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is among the ``ordered`` ones."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def tiles(rows: int, size: int | None = None) -> list[slice]:
    size = size or TILE
    return [slice(i, min(i + size, rows)) for i in range(0, rows, size)]


def exact_scores(places: np.ndarray, values: np.ndarray, length: np.ndarray, start: np.ndarray, row: np.ndarray,
                 items: np.ndarray, column: np.ndarray) -> np.ndarray:
    """The dot product of each query ``row``, given by its entries, with a ``column`` of dense ``items``."""
    out = np.empty(len(row))
    for part in tiles(len(row), 1 << 17):
        n = length[row[part]]
        pair = np.repeat(np.arange(len(n)), n)
        entry = np.arange(len(pair)) + (start[row[part]] - np.cumsum(n) + n)[pair]
        out[part] = np.bincount(pair, values[entry] * items[column[part][pair], places[entry]], minlength=len(n))
    return out


def main_directions(vectors: np.ndarray) -> np.ndarray | None:
    """Orthonormal directions that hold 95 % of the squared length of ``vectors``; none for short vectors."""
    if vectors.shape[1] <= 64:
        return None
    weight, directions = np.linalg.eigh(vectors.T @ vectors)
    kept = np.searchsorted(np.cumsum(weight[::-1]), 0.95 * weight.sum()) + 1
    return directions[:, ::-1][:, :kept]


def shortened(vectors: np.ndarray, directions: np.ndarray | None) -> np.ndarray:
    """Vectors along ``directions``, then the length of what is left.  By the Cauchy-Schwarz
    inequality, the product of two shortened vectors is at least that of the whole ones."""
    if directions is None:
        return vectors.astype(np.float32)
    along = vectors @ directions
    rest = np.sqrt(np.maximum((vectors**2).sum(axis=1) - (along**2).sum(axis=1), 0.0))
    return np.column_stack([along, rest]).astype(np.float32)


class _Best:
    """The best ``n`` pairs of every query so far.  Items come in the order of their ids, so a
    later one must beat the ``n``-th best (``reached``), not only equal it."""

    def __init__(self, rows: int, n: int):
        self.rows, self.n, self.found, self.waiting = rows, n, [], 0
        self.reached = np.full(rows, -np.inf)
        self.limit = 2 * rows * n + 4_000_000

    def add(self, row: np.ndarray, column: np.ndarray, score: np.ndarray, key: np.ndarray) -> None:
        self.found.append((row, column, score, key))
        self.waiting += len(row)
        if self.waiting > self.limit:
            self.cut()

    def cut(self) -> tuple[np.ndarray, ...]:
        """(row, column, score, key, rank) of the best pairs, in order."""
        empty = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))
        row, column, score, key = map(np.concatenate, zip(empty, *self.found))
        order = np.lexsort((column, -key, row))
        place = np.arange(len(row)) - np.searchsorted(row[order], np.arange(self.rows))[row[order]]
        order, place = order[place < self.n], place[place < self.n]
        best = row[order], column[order], score[order], key[order]
        last = place == self.n - 1
        self.reached[best[0][last]] = best[3][last]
        self.found, self.waiting = [best], len(order)
        return *best, place + 1


def _best_of_block(dim: int, n: int, exclude_self: bool, positive_only: bool):
    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        queries, qids, items, iids, banned = sides(left, right)
        if exclude_self and len(qids) and len(iids):
            banned = np.union1d(banned, _pairs(qids, qids, qids, iids))
        found = _Best(len(qids), n)
        places, length = lists(queries.column("idx"))
        values = lists(queries.column("val"))[0].astype(np.float64)
        start = np.cumsum(length) - length
        squares = np.bincount(np.repeat(np.arange(len(qids)), length), values**2, minlength=len(qids))
        if len(iids) and len(qids):
            some = np.linspace(0, len(iids) - 1, min(len(iids), 4 * TILE)).astype(np.int64)
            directions = main_directions(dense(items.take(pa.array(some)), dim))
            short = np.concatenate([shortened(dense(queries.slice(t.start, TILE), dim), directions) for t in tiles(len(qids))])
            # What single precision can take from a product of vectors of length 1.
            slack = (short.shape[1] + 8) * 2.0**-23
        for number, tile in enumerate(tiles(len(iids)) if len(qids) else []):
            exact = dense(items.slice(tile.start, TILE), dim)
            bounds = shortened(exact, directions).T
            margin = slack * np.sqrt(squares * (exact**2).sum(axis=1).max())
            for part in tiles(len(qids)):
                if number == 0:
                    found.reached[part] = _first_guess(dense(queries.slice(part.start, TILE), dim) @ exact.T, part, banned, len(iids), n)
                least = np.nextafter((found.reached[part] - margin[part]).astype(np.float32), np.float32(-np.inf))
                least[squares[part] == 0] = found.reached[part][squares[part] == 0]
                hit = np.flatnonzero(short[part] @ bounds > least[:, None])
                row, column = hit // len(exact) + part.start, hit % len(exact)
                score = exact_scores(places, values, length, start, row, exact, column)
                key = np.round(score, 9)
                keep = (key > found.reached[row]) & ~contains(banned, row * len(iids) + column + tile.start)
                if positive_only:
                    keep &= score > 0
                found.add(row[keep], column[keep] + tile.start, score[keep], key[keep])
            if number & (number + 1) == 0:  # the more items were seen, the less a cut changes
                found.cut()
        row, column, score, key, rank = found.cut()
        return pa.table({"qid": pa.array(qids[row], pa.int64()), "item_id": pa.array(iids[column], pa.int64()),
                         "score": score, "skey": key, "rank": pa.array(rank, pa.int32())})

    return best


def _first_guess(scores: np.ndarray, part: slice, banned: np.ndarray, n_items: int, n: int) -> np.ndarray:
    """A little less than the ``n``-th best score of each row, from the first tile of items."""
    if scores.shape[1] < n:
        return np.full(len(scores), -np.inf)
    row, column = np.divmod(banned[slice(*np.searchsorted(banned, [part.start * n_items, part.stop * n_items]))], n_items)
    near = column < scores.shape[1]
    scores[row[near] - part.start, column[near]] = -np.inf
    return np.partition(scores, scores.shape[1] - n, axis=1)[:, scores.shape[1] - n] - 2e-9


def block_counts(queries: DataFrame, items: DataFrame, dim: int, *, query_block: int | None = None,
                 item_block: int | None = None) -> tuple[int, int]:
    """(query blocks, item blocks) for two tables of vectors; (0, 0) if one is empty.

    Every vector is sent once for each block of the other side, so blocks are as large as a
    task's memory allows: ``BLOCK_ENTRIES`` non-zero entries.  There are at least four pairs
    of blocks per core, if that leaves 256 queries in each.
    """
    def size(vectors: DataFrame, block: int | None) -> tuple[int, int]:
        n, entries = vectors.agg(F.count(F.lit(1)), F.sum(F.size("idx"))).first()
        return n, math.ceil(n / block) if block else max(1, math.ceil((entries or 0) / BLOCK_ENTRIES), math.ceil(n * dim / BLOCK_CELLS))

    (n_q, qb), (n_i, ib) = size(queries, query_block), size(items, item_block)
    if n_q == 0 or n_i == 0:
        return 0, 0
    if query_block:
        return qb, ib
    cores = queries.sparkSession.sparkContext.defaultParallelism
    return max(qb, min(math.ceil(4 * cores / ib), math.ceil(n_q / 256))), ib


def block_of(column: str, blocks: int):
    """The block of an id."""
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(blocks)).cast("int")


def every_block(blocks: int):
    """One copy of a row for each block."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def meet(left: DataFrame, right: DataFrame, kernel: Callable[[pa.Table, pa.Table], pa.Table], schema: str, groups: int) -> DataFrame:
    """Run ``kernel`` on the rows of both sides that share a pair of blocks (qb, ib).

    Scoring takes long for its few bytes, so there is a task for each pair of blocks: an
    explicit number of partitions is kept by adaptive execution, which would otherwise merge
    them into a few tasks.
    """
    tasks = max(1, min(groups, MAX_SCORING_TASKS))
    # Rows without a vector get an empty one: long runs of null arrays are slow to send to Python.
    # New column names for one side, because both may come from one table.
    filled = lambda c, kind: F.coalesce(c, F.array().cast(kind)) if kind.startswith("array") else F.col(c)
    left = left.select(*[filled(c, kind).alias(c) for c, kind in left.dtypes])
    left, right = left.repartition(tasks, "qb", "ib"), right.repartition(tasks, "qb", "ib")
    return left.groupBy("qb", "ib").cogroup(right.groupBy("qb", "ib")).applyInArrow(kernel, schema)


def query_side(queries: DataFrame, exclude: DataFrame | None, qb: int, ib: int) -> DataFrame:
    """The rows of ``queries`` for every item block, and those of ``exclude`` (qid,
    item_id) for the block of their item."""
    left = queries.select(block_of("id", qb).alias("qb"), every_block(ib).alias("ib"), "*")
    if exclude is None:
        return left.withColumn("banned", F.lit(None).cast("long"))
    banned = exclude.select(block_of("qid", qb).alias("qb"), block_of("item_id", ib).alias("ib"),
                            F.col("qid").cast("long").alias("id"), F.col("item_id").cast("long").alias("banned"))
    return left.unionByName(banned, allowMissingColumns=True)


def item_side(items: DataFrame, qb: int, ib: int) -> DataFrame:
    """The rows of ``items`` in their block, for every query block."""
    return items.select(every_block(qb).alias("qb"), block_of("id", ib).alias("ib"), "*")


def top_n_dot(
    queries: DataFrame,
    items: DataFrame,
    n: int,
    *,
    dim: int,
    exclude: DataFrame | None = None,
    exclude_self: bool = False,
    positive_only: bool = False,
    query_block: int | None = None,
    item_block: int | None = None,
    checkpoint: bool = True,
) -> DataFrame:
    """Top ``n`` items per query by dot product (qid, rank, item_id, score).

    ``queries`` and ``items``: (id, idx, val) rows.  ``exclude``: (qid, item_id) pairs
    that may not be returned.  The numbers of ids size the blocks; with ``checkpoint``
    both inputs are written first, so counting and scoring do not run their plans twice.
    """
    if checkpoint:
        queries, items = materialize(queries, "queries"), materialize(items, "items")
    qb, ib = block_counts(queries, items, dim, query_block=query_block, item_block=item_block) if n > 0 else (0, 0)
    if not qb:
        return queries.sparkSession.createDataFrame([], "qid BIGINT, rank INT, item_id BIGINT, score DOUBLE")
    return score_blocks(query_side(queries, exclude, qb, ib), item_side(items, qb, ib), n, dim=dim, groups=qb * ib, complete=ib == 1,
                        exclude_self=exclude_self, positive_only=positive_only)


def score_blocks(left: DataFrame, right: DataFrame, n: int, *, dim: int, groups: int, complete: bool = False,
                 exclude_self: bool = False, positive_only: bool = False) -> DataFrame:
    """The top ``n`` of each query over all pairs of blocks.  ``left`` (qb, ib, id, idx, val,
    banned) and ``right`` (qb, ib, id, idx, val) may meet in at most one pair of blocks for
    a query and an item.  ``complete``: each query meets all its items in one pair of blocks."""
    scored = meet(left, right, _best_of_block(dim, n, exclude_self, positive_only),
                  "qid BIGINT, item_id BIGINT, score DOUBLE, skey DOUBLE, rank INT", groups)
    if complete:
        return scored.select("qid", "rank", "item_id", "score")
    w = Window.partitionBy("qid").orderBy(F.col("skey").desc(), F.col("item_id").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("qid", F.col("rank").cast("int").alias("rank"), "item_id", "score")
    )
