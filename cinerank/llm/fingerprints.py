"""Document fingerprints by locally consistent parsing.

A text's bytes are cut into phrases, the phrases into phrases of phrases, and
so on.  Cuts come from deterministic coin tossing: each symbol is labelled by
the lowest bit in which it differs from its left neighbour, a few repetitions
leave a tiny alphabet, and phrases start where the label is lowest among its
neighbours.  A cut therefore depends on a few symbols around it and not on its
position, so equal substrings get equal phrase names inside, at any offset.
Runs of one symbol count as a single symbol.

The fingerprint is a MinHash of the phrase names of the levels in ``LEVELS``, as
a string of hexadecimal digits; ``likeness`` of two fingerprints estimates the
share of phrases in common.  Equal texts have equal fingerprints.  Null counts
as the empty text, whose fingerprint is all zeros and unlike any other.
"""

from __future__ import annotations

import hashlib
import sys

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm import packed_text
from cinerank.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WIDTH = 64  # MinHash values, one byte each
LEVELS = (2,)  # levels of the hierarchy that count: phrases of phrases, about 6 bytes long

_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**63, WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWEST_BIT = np.array([8] + [(x & -x).bit_length() - 1 for x in range(1, 256)], np.uint8)


def _labels(names: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Labels below 8 for a sequence of 64-bit names, neighbours unequal."""
    before = np.empty_like(names)
    before[1:] = names[:-1]
    before[begins] = ~names[begins]
    change = names ^ before
    lowest = np.bitwise_count((change & (~change + np.uint64(1))) - np.uint64(1))
    label = (lowest << np.uint8(1)) | ((names >> lowest.astype(np.uint64)) & np.uint64(1)).astype(np.uint8)
    for _ in range(2):
        old = np.empty_like(label)
        old[1:] = label[:-1]
        old[begins] = ~label[begins]
        lowest = _LOWEST_BIT[label ^ old]
        label = (lowest << np.uint8(1)) | ((label >> lowest) & np.uint8(1))
    return label


def parse_level(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the next level and, as ``first`` for the symbols, the index of
    each text's first phrase (with the total as last entry)."""
    if len(names) == 0:
        return names, first
    begins = first[:-1][np.diff(first) > 0]
    new = np.ones(len(names), bool)
    np.not_equal(names[1:], names[:-1], out=new[1:])
    new[begins] = True
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(names)))
    names = names[at] + (length - 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    first = np.searchsorted(at, first)
    begins = first[:-1][np.diff(first) > 0]
    label = _labels(names, begins)
    after = np.append(label[1:], np.uint8(255))
    after[begins[1:] - 1] = 255  # a text's end doesn't see the next text
    cut = label <= after
    cut[1:] &= label[1:] < label[:-1]
    cut[begins] = True
    starts = np.flatnonzero(cut)
    return packed_text.run_hashes(names, starts, np.append(starts[1:], len(names))), np.searchsorted(starts, first)


def fingerprint_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``WIDTH`` bytes for each text of a packed batch."""
    out = np.zeros((len(offsets) - 1, WIDTH), np.uint8)
    names, first = packed_text.BYTE_CODE[data], offsets
    parts, owners = [], []
    for level in range(1, max(LEVELS) + 1):
        names, first = parse_level(names, first)
        if level in LEVELS:
            parts.append(names + np.uint64(level))
            owners.append(np.repeat(np.arange(len(first) - 1), np.diff(first)))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    names, owner = np.concatenate(parts)[order], owner[order]
    if len(names):
        starts = np.flatnonzero(np.diff(owner, prepend=-1))
        for k, by in enumerate(_MULTIPLIERS):
            least = np.minimum.reduceat(names * by, starts)
            out[owner[starts], k] = packed_text.mix(least) >> np.uint64(56)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated share of common phrases (0 to 1) of fingerprints row by row;
    agreement by chance, one byte in 256, is taken off."""
    agree = (a == b).mean(axis=1)
    return np.clip((agree - 1 / 256) / (1 - 1 / 256), 0, 1)


def add_fingerprints(docs: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """``docs`` without its text, plus its fingerprint as hexadecimal digits."""
    kept = [c for c in docs.columns if c not in (text, output)]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(output, T.StringType())])

    def run(batches):
        for batch in batches:
            for part in packed_text.bounded_slices(batch, text):
                prints = fingerprint_bytes(*packed_text.utf8(part.column(text)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array([p.tobytes().hex() for p in prints], pa.string())],
                    names=[*kept, output])

    return docs.select(*kept, F.col(text)).mapInArrow(run, schema)


_RESULT = "doc_id {id}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _compare(ids: list, texts: list[str], following: list[str]) -> list[pa.Array]:
    """Result columns for texts and the text that follows each."""
    edited = []
    for here, after in zip(texts, following):
        tail = len(here) // 4
        edited.append(here[: len(here) - tail] + after[:tail])
    # The following texts are the same list one further, so only the last is new.
    own = fingerprint_bytes(*packed_text.utf8(pa.array([*texts, following[-1]], pa.string())))
    new = fingerprint_bytes(*packed_text.utf8(pa.array(edited, pa.string())))
    digits = lambda rows: pa.array([r.tobytes().hex() for r in rows], pa.string())
    return [ids, pa.array([len(x) for x in texts], pa.int64()),
            pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited]),
            digits(own[:-1]), digits(new), pa.array(likeness(own[:-1], new)), pa.array(likeness(own[:-1], own[1:]))]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """How far fingerprints tell an edited text from an unrelated one.

    Documents are taken in ascending ``doc_id`` (then text); the last is
    followed by the first.  A document's edited text has its last quarter
    replaced by the beginning of the next document.

    Documents are range-partitioned and sorted once.  Each task compares
    neighbours as they stream by; only the first and last text of each
    partition are kept for a second, small step across partition borders."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    result = _RESULT.format(id=id_type)
    names = [c.split()[0] for c in result.split(", ")]

    def within(batches):
        task, held, began = TaskContext.get().partitionId(), None, False

        def edge(kind, row):
            return pa.RecordBatch.from_arrays(
                [row.column("doc_id")] + [pa.nulls(1, t) for t in (pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2)]
                + [pa.array([kind]), pa.array([task], pa.int32()), row.column("text")], names=[*names, "edge", "task", "text"])

        for batch in batches:
            for part in packed_text.bounded_slices(batch, "text"):
                if not began:
                    yield edge("first", part.slice(0, 1))
                    began = True
                rows = pa.Table.from_batches([held, part] if held is not None else [part]).combine_chunks()
                texts = rows.column("text").fill_null("").to_pylist()
                held = part.slice(part.num_rows - 1)
                if len(texts) > 1:
                    n = len(texts) - 1
                    yield pa.RecordBatch.from_arrays(
                        _compare(rows.column("doc_id").combine_chunks().slice(0, n), texts[:-1], texts[1:])
                        + [pa.nulls(n, pa.string()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.string())],
                        names=[*names, "edge", "task", "text"])
        if held is not None:
            yield edge("last", held)

    def across(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                texts = [row.column(c).fill_null("")[0].as_py() for c in ("text", "following")]
                yield pa.RecordBatch.from_arrays(_compare(row.column("doc_id"), texts[:1], texts[1:]), names=names)

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    done = materialize(ordered.mapInArrow(within, f"{result}, edge string, task int, text string"), "neighbours")
    first, last = (done.where(F.col("edge") == kind) for kind in ("first", "last"))
    # One row for each task that had rows: which task's first text comes after its last.
    everyone = Window.orderBy("task")
    after = first.select("task", F.coalesce(
        F.lead("task").over(everyone), F.min("task").over(Window.partitionBy())).alias("next_task"))
    pairs = (last.select("doc_id", "text", "task").join(after, "task")
             .join(first.select(F.col("task").alias("next_task"), F.col("text").alias("following")), "next_task"))
    return done.where(F.col("edge").isNull()).select(*names).unionByName(
        pairs.select("doc_id", "text", "following").mapInArrow(across, result))
