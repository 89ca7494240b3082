"""Whitening of embeddings with an exact covariance.

Entries become whole numbers (1,024 steps to one, floored).  For the scatter matrix,
each dimension is cut into its bit planes, and the bits of 64 vectors are packed into
one word.  The sum of products of two dimensions is then a weighted count of the bits
that their planes have in common, which is exact.  The sums are centred as integers,
and only the finished covariance is turned into floating-point numbers for its
eigenvectors.  What leaves the tasks depends on the number of dimensions alone.

Vectors that are null or empty, or hold an entry that is null, not finite or at least
2**40 in size, are left out.  So are vectors with another number of dimensions than
most have.  Equal vectors count each.  Directions without variance give no component:
a table of one repeated vector, or an empty one, has none.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from decimal import Context

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS, OFFSET, LARGEST = 1024, 100_000, 2.0**40
_WHOLE = pa.decimal128(38)


def whole_vectors(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each number of dimensions: (places in the batch, entries as whole numbers)."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = pc.cast(column.flatten(), pa.float64()).to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    with np.errstate(invalid="ignore"):
        unfit = ~(np.abs(entries) < LARGEST)
    usable = lengths > 0
    usable[row[unfit]] = False
    found = {}
    for dims in np.unique(lengths[usable]).tolist():
        places = np.flatnonzero(usable & (lengths == dims))
        values = entries[np.isin(row, places)].reshape(-1, dims)
        found[dims] = places, np.floor(values * STEPS).astype(np.int64) + OFFSET
    return found


def scatter(x: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns of ``x``, by common bits of their planes."""
    rows, dims = x.shape
    least = x.min(axis=0)
    shifted = x - least
    depth = [max(1, int(top).bit_length()) for top in shifted.max(axis=0)]
    planes = np.zeros((sum(depth), -(-rows // 64) * 8), np.uint8)
    first = np.cumsum([0, *depth[:-1]])
    for bit in range(max(depth)):
        deep = [d for d in range(dims) if depth[d] > bit]
        packed = np.packbits((shifted[:, deep] >> bit & 1).astype(np.uint8), axis=0)
        planes[first[deep] + bit, : len(packed)] = packed.T
    words = planes.view(np.uint64)
    common = np.zeros((len(words), len(words)), np.int64)
    for plane in range(len(words)):
        common[plane, plane:] = np.bitwise_count(words[plane] & words[plane:]).sum(axis=1, dtype=np.int64)
    common += np.triu(common, 1).T
    # Whole numbers of any size where 64 bits might not hold a sum.
    kind = np.int64 if 2 * max(depth) + rows.bit_length() < 62 else object
    weights = np.concatenate([[1 << bit for bit in range(d)] for d in depth]).astype(kind)
    products = np.add.reduceat(np.add.reduceat(common * weights[:, None] * weights, first, axis=0), first, axis=1)
    least, sums = least.astype(object), shifted.sum(axis=0).astype(object)
    return products.astype(object) + np.outer(least, sums) + np.outer(sums, least) + rows * np.outer(least, least)


@dataclass
class Whitening:
    """What ``fit`` learns: the number of vectors, the exact ``sums`` of each dimension,
    the ``components`` (a column each), their variances and the ``total`` variance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float


def _task_sums(vector: str):
    def run(batches):
        totals = {}
        for batch in batches:
            for dims, (places, x) in whole_vectors(batch.column(vector)).items():
                n, sums, products = totals.get(dims, (0, 0, 0))
                totals[dims] = n + len(places), sums + x.sum(axis=0).astype(object), products + scatter(x)
        exact = Context(prec=38)
        for dims, (n, sums, products) in totals.items():
            i, j = np.triu_indices(dims)
            values = [n, *sums, *products[i, j]]
            yield pa.RecordBatch.from_arrays([
                pa.array([dims] * len(values), pa.int32()), pa.array([-1] * (1 + dims) + i.tolist(), pa.int32()),
                pa.array([-1, *range(dims), *j.tolist()], pa.int32()), pa.array([exact.create_decimal(int(v)) for v in values], _WHOLE),
            ], names=["dims", "i", "j", "value"])

    return run


def fit(embeddings: DataFrame, vector: str = "embedding", components: int = 8) -> Whitening | None:
    """The strongest ``components`` of all vectors, or None where there is no vector."""
    sums = embeddings.select(vector).mapInArrow(_task_sums(vector), "dims int, i int, j int, value decimal(38,0)")
    sums = materialize(sums.groupBy("dims", "i", "j").agg(F.sum("value").alias("value")), "scatter")
    usual = sums.where("i = -1 and j = -1").orderBy(F.desc("value"), F.desc("dims")).first()
    if usual is None:
        return None
    n, dims = int(usual["value"]), usual["dims"]
    total, products = [0] * dims, np.zeros((dims, dims), object)
    for row in sums.where(F.col("dims") == dims).collect():  # one row for each pair of dimensions
        if row["i"] >= 0:
            products[row["i"], row["j"]] = products[row["j"], row["i"]] = int(row["value"])
        elif row["j"] >= 0:
            total[row["j"]] = int(row["value"])
    centred = n * products - np.outer(np.array(total, object), np.array(total, object))
    covariance = np.array([[value / (n * n) for value in line] for line in centred.tolist()], np.float64)
    variances, vectors = np.linalg.eigh(covariance)
    variances, vectors = variances[::-1], vectors[:, ::-1]
    some = min(components, int((variances > variances[0] * dims * np.finfo(float).eps).sum())) if variances[0] > 0 else 0
    return Whitening(n, total, vectors[:, :some], variances[:some], float(np.trace(covariance)))


def whiten(embeddings: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The usable rows of ``embeddings`` without their ``vector``, with ``whitened``
    (a value for each component) and ``deviation``, the exact sum over dimensions of
    (n * x - sum)^2.  Columns called like these two are replaced."""
    kept = [c for c in embeddings.columns if c not in (vector, "deviation", "whitened")]
    schema = T.StructType([embeddings.schema[c] for c in kept] + [
        T.StructField("deviation", T.DecimalType(38, 0)), T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def run(batches):
        exact = Context(prec=38)
        sums = np.array(model.sums, object)
        project = model.components / np.sqrt(model.variances)
        some = project.shape[1]
        for batch in batches:
            places, x = whole_vectors(batch.column(vector)).get(len(sums), (np.empty(0, np.int64), np.empty((0, len(sums)), np.int64)))
            # Whole numbers of any size where 64 bits might not hold a square.
            most = model.n * int(np.abs(x).max(initial=0)) + max(map(abs, model.sums))
            kind = np.int64 if most < 2**62 else object
            apart = model.n * x.astype(kind) - sums.astype(kind)
            widest = int(np.abs(apart).max(initial=0))
            squares = apart if widest * widest * len(sums) < 2**63 else apart.astype(object)
            deviation = (squares * squares).sum(axis=1)
            deviation = pa.array(deviation).cast(_WHOLE) if deviation.dtype == np.int64 else pa.array(
                [exact.create_decimal(value) for value in deviation], _WHOLE)
            whitened = (apart / model.n).astype(np.float64) @ project
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(places)) for c in kept]
                + [deviation, pa.ListArray.from_arrays(pa.array(np.arange(len(places) + 1) * some, pa.int32()), pa.array(whitened.ravel()))],
                names=schema.names)

    return embeddings.select(*kept, vector).mapInArrow(run, schema)


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of the ``whitened`` values is from the identity matrix, at most."""
    value = [F.col("whitened")[k] for k in range(components)]
    means = whitened.agg(*[F.avg(v) for v in value]).first()
    pairs = [(i, j) for i in range(components) for j in range(i, components)]
    found = whitened.agg(*[F.avg((value[i] - F.lit(means[i])) * (value[j] - F.lit(means[j]))) for i, j in pairs]).first()
    return max(abs(got - (i == j)) for got, (i, j) in zip(found, pairs))
