"""Quality classifier: regularised quadratic discriminant analysis.

Each text becomes a short vector of transformed statistics (logarithms of
lengths, log-odds of character and word shares).  Per class, Spark sums the
labelled vectors and their products, from which the driver forms a mean and a
covariance shrunk towards a diagonal.  A document's score is the posterior
probability of the good class, from the difference of the two Gaussian
log-densities.  Their Mahalanobis terms use Cholesky factors that are computed
once and kept with the model.

Null and empty texts are scored like any other text, from all-zero counts.
Repeated rows are scored one by one; labels that are null are not learned from.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm import packed_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = (
    "log_words", "word_length", "word_spread", "upper", "digit", "symbol", "bar", "sentence_end", "comma",
    "exclamation", "newline", "other_alphabet", "distinct_words", "repeated_next", "capitalised",
)

_KIND = np.zeros(256, np.uint8)  # 1 capital, 2 digit, 3 other symbol, 4 bar, 5 sentence end, 6 comma, 7 "!", 8 newline, 9 not ASCII
_KIND[33:127] = 3
_KIND[48:58] = 2
_KIND[65:91] = 1
_KIND[97:123] = 0
for _c, _k in (("|", 4), (".", 5), ("?", 5), (",", 6), ("!", 7), ("\n", 8)):
    _KIND[ord(_c)] = _k
_KIND[128:] = 9


def _log_odds(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.log((part + 0.5) / (np.maximum(whole - part, 0) + 0.5))


def text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` for each text of a packed batch."""
    n = len(offsets) - 1
    starts, ends, first = packed_text.word_bounds(data, offsets)
    words = np.diff(first).astype(float)
    size = np.diff(offsets).astype(float)
    text = np.repeat(np.arange(n), np.diff(first))
    kinds = _KIND[data]
    at = np.flatnonzero(kinds)
    owner = np.searchsorted(offsets, at, side="right") - 1
    share = np.bincount(owner * 10 + kinds[at], minlength=n * 10).reshape(n, 10).astype(float)
    length = (ends - starts).astype(float)
    total = np.bincount(text, length, n)
    mean = total / np.maximum(words, 1)
    spread = np.sqrt(np.maximum(np.bincount(text, length**2, n) / np.maximum(words, 1) - mean**2, 0))
    hashes = packed_text.word_hashes(data, starts, ends)
    order = np.lexsort((hashes, text))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    distinct = np.bincount(text[order][new], minlength=n)
    same = np.zeros(len(hashes), bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    capital = np.bincount(text[kinds[starts] == 1], minlength=n) if len(starts) else np.zeros(n)
    return np.column_stack([
        np.log1p(words), np.log1p(mean), np.log1p(spread),
        *(_log_odds(share[:, k], size) for k in range(1, 10)),
        _log_odds(distinct, words), _log_odds(np.bincount(text[same], minlength=n), words), _log_odds(capital, words),
    ])


def add_features(docs: DataFrame, text: str = "text", output: str = "features") -> DataFrame:
    """``docs`` without its text, plus its feature vector as an array."""
    kept = [c for c in docs.columns if c not in (text, output)]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(output, T.ArrayType(T.DoubleType()))])

    def run(batches):
        for batch in batches:
            for part in packed_text.bounded_slices(batch, text):
                x = text_features(*packed_text.utf8(part.column(text)))
                bounds = np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.ListArray.from_arrays(bounds, pa.array(x.ravel()))],
                    names=[*kept, output])

    return docs.select(*kept, F.col(text)).mapInArrow(run, schema)


@dataclass
class QuadraticDiscriminant:
    """Means, Cholesky factors of the inverse covariances' inverses, and offsets of two classes."""

    means: np.ndarray  # class x feature
    factors: np.ndarray  # class x feature x feature, lower triangular, inverted
    offsets: np.ndarray  # log prior less half the log determinant

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        logs = [self.offsets[k] - 0.5 * np.sum(((x - self.means[k]) @ self.factors[k].T) ** 2, axis=1) for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(labelled: DataFrame, label: str, features: str = "features", shrinkage: float = 0.02) -> QuadraticDiscriminant:
    """Fit on all rows whose ``label`` is 0 or 1.

    Each task adds up counts, sums and products of its rows, so what reaches
    the driver is one small matrix per task and class.  Covariances are shrunk
    by ``shrinkage`` towards their class's diagonal, and a class without rows
    takes the pooled values."""
    d = len(FEATURES)

    def sums(batches):
        total = np.zeros((2, d + 1, d + 1))
        for batch in batches:
            x = np.asarray(batch.column(0).flatten()).reshape(-1, d)
            y = np.asarray(batch.column(1))
            x = np.column_stack([np.ones(len(x)), x])
            for k in (0, 1):
                total[k] += x[y == k].T @ x[y == k]
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["i", "v"])

    rows = (labelled.where(F.col(label).isin(0, 1)).select(features, F.col(label).cast("int"))
            .mapInArrow(sums, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).collect())
    total = np.zeros(2 * (d + 1) ** 2)
    for r in rows:
        total[r["i"]] = r["v"]
    total = total.reshape(2, d + 1, d + 1)
    count = total[:, 0, 0].copy()
    for k in (0, 1):
        if count[k] == 0:
            total[k] = total[1 - k] if count[1 - k] else np.eye(d + 1)
    means, factors, offsets = [], [], []
    for k in (0, 1):
        n = total[k][0, 0]
        mean = total[k][0, 1:] / n
        cov = total[k][1:, 1:] / n - np.outer(mean, mean)
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 1e-3 * np.eye(d)
        lower = np.linalg.cholesky(cov)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log((count[k] + 1) / (count.sum() + 2)) - np.log(np.diag(lower)).sum())
    return QuadraticDiscriminant(np.array(means), np.array(factors), np.array(offsets))


def score(featured: DataFrame, model: QuadraticDiscriminant, features: str = "features", output: str = "score") -> DataFrame:
    """``featured`` without its vectors, plus the probability of class 1."""
    kept = [c for c in featured.columns if c not in (features, output)]
    schema = T.StructType([featured.schema[c] for c in kept] + [T.StructField(output, T.DoubleType())])

    def run(batches):
        for batch in batches:
            x = np.asarray(batch.column(features).flatten()).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(model.score(x))], names=[*kept, output])

    return featured.select(*kept, features).mapInArrow(run, schema)
