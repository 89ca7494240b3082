"""Removing passages that already occur in an earlier document.

A window is ``size`` consecutive words of one document.  A word goes when some
window over it has the same words as a window that starts in a document with a
smaller id.  Windows are judged on the input, not on what is left.

Most windows occur once, so a count-min sketch keeps them out of the exact work:

1. Every task sketches its share of the corpus.  Each window is counted under
   the run of ``size // 2`` words inside it whose hash is smallest.  Equal
   windows hold equal runs, so a run's count is never below its window's, and
   neighbouring windows mostly share one run, which makes the sketch small.
2. The partition sketches are merged block by block.  A counter of two or more
   marks runs that may be repeated; collisions can only add to it.
3. Only windows whose run may be repeated are shuffled and grouped exactly, so
   none that is repeated gets lost.

The merged sketch holds one bit for each counter, at most ``MAX_COUNTERS`` in
each of two rows (128 MB), whatever the size of the corpus.  A fuller sketch lets
more windows through to the exact step; results stay the same.  Windows count as
equal when their 64-bit hashes are.

Null and empty texts have no words.  Rows with the same id count as one
document; a row without an id neither removes nor loses words.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm import packed_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW_WORDS = 50
BLOCK = 1 << 16  # counters in a block of the sketch
MAX_COUNTERS = 1 << 29
ROWS = 2


def _windows(part: pa.RecordBatch, text: str, size: int):
    """(word hashes, starts, text index, smallest run inside) of all windows."""
    data, offsets = packed_text.utf8(part.column(text))
    begins, ends, first = packed_text.word_bounds(data, offsets)
    words = packed_text.word_hashes(data, begins, ends)
    starts, owner = packed_text.window_starts(first, size)
    if len(starts) == 0:
        return words, starts, owner, np.empty(0, np.uint64)
    run = size // 2
    at = np.arange(len(words) - run + 1)
    least = packed_text.run_hashes(words, at, at + run)
    width, span = 1, size - run + 1  # runs that fit into a window
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    return words, starts, owner, least[starts]


def _counters(runs: np.ndarray, row: int, counters: int) -> np.ndarray:
    """The counter of each run in one row of the sketch."""
    return ((packed_text.mix(runs + np.uint64(row)) >> np.uint64(20)) & np.uint64(counters - 1)).astype(np.int64)


def repeated_runs(docs: DataFrame, size: int, counters: int, text: str = "text") -> dict[tuple[int, int], bytes]:
    """The merged sketch: for each (row, block) a bit for every counter of two or more."""

    def sketch(batches):
        seen = []
        for batch in batches:
            for part in packed_text.bounded_slices(batch, text):
                _, _, owner, runs = _windows(part, text, size)
                if len(runs):
                    new = np.ones(len(runs), bool)
                    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
                    runs, owner = runs[new], owner[new]
                    order = np.lexsort((runs, owner))
                    runs, owner = runs[order], owner[order]
                    new = np.ones(len(runs), bool)  # once for each document
                    new[1:] = (runs[1:] != runs[:-1]) | (owner[1:] != owner[:-1])
                    seen.append(runs[new])
        runs = np.concatenate(seen) if seen else np.empty(0, np.uint64)
        for row in range(ROWS):
            cells, counts = np.unique(_counters(runs, row, counters), return_counts=True)
            cells = np.repeat(cells, np.minimum(counts, 2))  # two is as good as more
            blocks, starts = np.unique(cells // BLOCK, return_index=True)
            inside = (cells % BLOCK).astype(np.uint16)
            stops = np.append(starts[1:], len(cells))
            for at in range(0, len(blocks), 1024):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(blocks[at : at + 1024]), row, np.int32)), pa.array(blocks[at : at + 1024].astype(np.int32)),
                     pa.array([inside[a:b].tobytes() for a, b in zip(starts[at : at + 1024], stops[at : at + 1024])], pa.binary())],
                    names=["row", "block", "cells"])

    def merge(batches):
        totals: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for row, block, cells in zip(*(c.to_pylist() for c in batch.columns)):
                total = totals.setdefault((row, block), np.zeros(BLOCK, np.uint8))
                total[:] = np.minimum(total + np.bincount(np.frombuffer(cells, np.uint16), minlength=BLOCK), 2)
        for (row, block), total in totals.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([row], pa.int32()), pa.array([block], pa.int32()), pa.array([np.packbits(total > 1).tobytes()], pa.binary())],
                names=["row", "block", "bits"])

    parts = docs.select(text).mapInArrow(sketch, "row int, block int, cells binary")
    merged = parts.repartition("row", "block").mapInArrow(merge, "row int, block int, bits binary")
    return {(r["row"], r["block"]): bytes(r["bits"]) for r in merged.toLocalIterator()}


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS, *, doc_id: str = "doc_id", text: str = "text",
                     counters: int | None = None) -> DataFrame:
    """(document, ``windows``): hashes of its windows that start in an earlier document too."""
    if counters is None:  # about eight for each run that is counted
        characters = docs.agg(F.sum(F.length(text))).first()[0] or 0
        counters = min(MAX_COUNTERS, max(BLOCK, 1 << int(characters // 8).bit_length()))
    bits = docs.sparkSession.sparkContext.broadcast(repeated_runs(docs, size, counters, text))

    def candidates(batches):
        sketch = np.zeros((ROWS, counters // 8), np.uint8)
        for (row, block), some in bits.value.items():
            sketch[row, block * BLOCK // 8 : (block + 1) * BLOCK // 8] = np.frombuffer(some, np.uint8)
        for batch in batches:
            for part in packed_text.bounded_slices(batch, text):
                words, starts, owner, runs = _windows(part, text, size)
                maybe = np.ones(len(runs), bool)
                for row in range(ROWS):
                    cell = _counters(runs, row, counters)
                    maybe &= (sketch[row, cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                if maybe.any():
                    starts, owner = starts[maybe], owner[maybe]
                    windows = packed_text.run_hashes(words, starts, starts + size).view(np.int64)
                    order = np.lexsort((windows, owner))
                    windows, owner = windows[order], owner[order]
                    new = np.ones(len(windows), bool)
                    new[1:] = (windows[1:] != windows[:-1]) | (owner[1:] != owner[:-1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(windows[new]), part.column(doc_id).take(pa.array(owner[new]))], names=["window", "doc"])

    schema = T.StructType([T.StructField("window", T.LongType()), T.StructField("doc", docs.schema[doc_id].dataType)])
    found = docs.where(F.col(doc_id).isNotNull()).select(doc_id, text).mapInArrow(candidates, schema)
    earliest = found.groupBy("window").agg(F.min("doc").alias("_first"), F.max("doc").alias("_last"))
    earliest = earliest.where("_first < _last").drop("_last")
    return (found.join(earliest, "window").where(F.col("doc") > F.col("_first"))
            .groupBy(F.col("doc").alias(doc_id)).agg(F.collect_set("window").alias("windows")))


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS, *, doc_id: str = "doc_id", text: str = "text",
                             counters: int | None = None) -> DataFrame:
    """``docs`` with ``text`` set to its kept words, joined by single spaces,
    plus ``n_words`` and ``n_removed``.  Other columns stay, whatever their names; columns
    called like these two are replaced."""
    # A row's own columns travel in one, so their names cannot clash with those used here.
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in (text, "n_words", "n_removed")]).alias("row"), F.col(text).alias("text"))
    schema = T.StructType([rows.schema["row"],
        T.StructField("text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def run(batches):
        for batch in batches:
            for part in packed_text.bounded_slices(batch, "text"):
                data, offsets = packed_text.utf8(part.column("text"))
                begins, ends, first = packed_text.word_bounds(data, offsets)
                hashes = packed_text.word_hashes(data, begins, ends)
                hit = part.column("_windows")
                gone = np.zeros(len(begins) + 1, np.int64)
                for i in np.flatnonzero(np.asarray(hit.is_valid())):
                    starts = np.arange(first[i], first[i + 1] - size + 1)
                    mine = packed_text.run_hashes(hashes[first[i] : first[i + 1]], starts - first[i], starts - first[i] + size)
                    starts = starts[np.isin(mine.view(np.int64), np.asarray(hit[i].values))]
                    gone[starts] += 1
                    gone[starts + size] -= 1
                gone = np.cumsum(gone[:-1]) > 0
                # Kept words move together behind one space each; a text's leading space goes.
                length = np.where(gone, 0, ends - begins + 1)
                keep = np.zeros(len(data) + 1, np.int8)
                keep[begins[~gone]] += 1
                keep[ends[~gone]] -= 1
                inside = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
                stop = np.cumsum(length)
                packed = np.full(int(length.sum()), 0x20, np.uint8)
                word = np.ones(len(packed), bool)
                word[stop[~gone] - 1] = False  # the space after each word
                packed[word] = data[inside]
                bounds = np.concatenate([[0], stop])[first]
                raw = packed.tobytes()
                texts = [raw[a : max(a, b - 1)] for a, b in zip(bounds[:-1], bounds[1:])]
                removed = np.add.reduceat(np.append(gone, False), first[:-1]) * (np.diff(first) > 0) if len(first) > 1 else []
                yield pa.RecordBatch.from_arrays(
                    [part.column("row")]
                    + [pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(first), pa.int64()), pa.array(removed, pa.int64())],
                    names=["row", "text", "n_words", "n_removed"])

    repeats = repeated_windows(docs, size, doc_id=doc_id, text=text, counters=counters)
    repeats = repeats.select(F.col(doc_id).alias("_doc"), F.col("windows").alias("_windows"))
    done = rows.join(repeats, F.col(f"row.{doc_id}") == F.col("_doc"), "left").drop("_doc").mapInArrow(run, schema)
    return done.select("row.*", F.col("text").alias(text), "n_words", "n_removed")
