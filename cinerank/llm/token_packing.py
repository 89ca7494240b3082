"""Token ids in rows of equal length, ready for training.

Texts are tokenised with a byte-pair vocabulary and each is closed by an end
token.  A text longer than a row is split into consecutive segments, losing
nothing.  Segments are packed by best-fit decreasing: longest first, each into
the row with the least room that still holds it, which a segment tree over the
free capacities finds.  Tasks pack their own share of the corpus in pools of
``POOL_TOKENS``, so nothing is shuffled and memory stays bounded.

Each output row is one row of the id matrix: ``input_ids`` and ``position_ids``
are little-endian unsigned integers (``dtype``) of ``row_tokens`` entries, the
rest padded with the end token.  ``cu_seqlens`` are the cumulative segment
lengths from 0, at which positions start again from 0.  ``doc_ids`` and
``offsets`` say which document each segment is of, and from which of its tokens.

Null and empty texts have no tokens and take no place.  Repeated rows are packed
one by one.
"""

from __future__ import annotations

import base64
import sys
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cinerank.llm import packed_text
from cinerank.llm.secrets import load_encoding

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROW_TOKENS = 2048
END_TOKEN = 50256
POOL_TOKENS = 4_000_000


class PieceEncoder:
    """Encodes whole batches, each distinct piece of text once.

    The vocabulary's split rule never joins a character with white space after
    it, unless both are white space, so text can be cut there.  For the same
    reason the distinct pieces can be encoded in one go, one behind the other."""

    def __init__(self, ranks: bytes):
        self.encode = load_encoding(ranks).encode_ordinary
        tokens = [line.split() for line in ranks.splitlines()]
        self.width = np.zeros(max(int(rank) for _, rank in tokens) + 1, np.int64)
        for token, rank in tokens:
            self.width[int(rank)] = len(base64.b64decode(token))

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(token ids of all texts, index of each text's first token and the total)."""
        if len(data) == 0:
            return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
        space = packed_text.SPACE[data]
        # White space outside ASCII ends in one of these pairs of bytes.
        space[1:] |= _WIDE_LAST[data[1:]] & _WIDE_BEFORE[data[:-1]]
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = packed_text.SPACE[data[1:]] & ~space[:-1]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(data)])
        # Pieces at the ends of texts may lack white space before them or end in it: those are encoded alone.
        alone = ~packed_text.SPACE[data[edges[:-1]]] | space[edges[1:] - 1]
        parts, sizes, which, seen = [], [], np.empty(len(pieces), np.int64), 0
        for joined, rows in ((True, np.flatnonzero(~alone)), (False, np.flatnonzero(alone))):
            if len(rows) == 0:
                continue
            coded = pieces.take(pa.array(rows)).dictionary_encode()
            distinct = coded.dictionary
            if joined:
                text = b"".join(distinct.to_numpy(zero_copy_only=False))
                tokens = np.array(self.encode(text.decode()), np.int64)
                length = np.asarray(pc.binary_length(distinct))
                stops = np.searchsorted(np.cumsum(self.width[tokens]), np.cumsum(length)) + 1
                sizes.append(np.diff(stops, prepend=0))
            else:
                lists = [self.encode(p.decode()) for p in distinct.to_numpy(zero_copy_only=False)]
                tokens = np.fromiter(chain.from_iterable(lists), np.int64)
                sizes.append(np.fromiter(map(len, lists), np.int64, len(lists)))
            which[rows] = np.asarray(coded.indices) + seen
            seen += len(distinct)
            parts.append(tokens)
        flat, sizes = np.concatenate(parts), np.concatenate(sizes)
        size = sizes[which]
        stop = np.cumsum(size)
        source = np.arange(int(stop[-1])) + np.repeat((np.cumsum(sizes) - sizes)[which] - (stop - size), size)
        return flat[source], np.concatenate([[0], stop])[np.searchsorted(edges, offsets)]


_WIDE_LAST, _WIDE_BEFORE = np.zeros((2, 256), bool)
_WIDE_LAST[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_WIDE_BEFORE[[0x80, 0x81, 0x9A, 0xC2]] = True


class CapacityTree:
    """Finds the smallest free capacity of at least a given size.

    A segment tree over capacities 0 .. ``top`` counts the open rows below each node."""

    def __init__(self, top: int):
        self.leaves = 1 << top.bit_length()
        self.count = [0] * (2 * self.leaves)

    def add(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def at_least(self, size: int) -> int | None:
        node = size + self.leaves
        if self.count[node]:
            return size
        while node > 1:  # up to the first right neighbour with rows below it, then down its left side
            if not node & 1 and self.count[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node + (not self.count[2 * node])
                return node - self.leaves
            node >>= 1
        return None


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of indices into ``sizes`` (all from 1 to ``capacity``)."""
    tree, rows, free = CapacityTree(capacity), [], [[] for _ in range(capacity + 1)]
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        room = tree.at_least(size)
        if room is None:
            row, room = len(rows), capacity
            rows.append([i])
        else:
            row = free[room].pop()
            tree.add(room, -1)
            rows[row].append(i)
        if room > size:
            free[room - size].append(row)
            tree.add(room - size, 1)
    return rows


def pack_tokens(docs: DataFrame, ranks_path: str, *, row_tokens: int = ROW_TOKENS, end_token: int = END_TOKEN,
                doc_id: str = "doc_id", text: str = "text", pool_tokens: int = POOL_TOKENS) -> DataFrame:
    """The corpus as packed rows of token ids, see above."""
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    dtype = np.dtype("<u2" if max(end_token, ranks.count(b"\n"), row_tokens) < 2**16 else "<u4")
    id_type = docs.schema[doc_id].dataType

    def packed(ids, tokens, first):
        """One pool: documents' ids, all their tokens, and where each begins."""
        length = np.diff(first)
        parts = -(-length // row_tokens)
        doc = np.repeat(np.arange(len(length)), parts)
        offset = (np.arange(len(doc)) - np.repeat(np.cumsum(parts) - parts, parts)) * row_tokens
        size = np.minimum(length[doc] - offset, row_tokens)
        rows = best_fit_decreasing(size, row_tokens)
        matrix = np.full((len(rows), row_tokens), end_token, dtype)
        positions = np.zeros((len(rows), row_tokens), dtype)
        count = np.arange(row_tokens, dtype=dtype)
        bounds, order = [], np.fromiter(chain.from_iterable(rows), np.int64, len(doc))
        for r, row in enumerate(rows):
            at = 0
            bounds.append([0])
            for i in row:
                n, start = int(size[i]), int(first[doc[i]] + offset[i])
                matrix[r, at : at + n] = tokens[start : start + n]
                positions[r, at : at + n] = count[:n]
                at += n
                bounds[-1].append(at)
        lists = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
        raw = lambda m: pa.array([r.tobytes() for r in m], pa.binary())
        return pa.RecordBatch.from_arrays(
            [raw(matrix), raw(positions), pa.array(bounds, pa.list_(pa.int32())),
             pa.ListArray.from_arrays(lists, ids.take(pa.array(doc[order]))),
             pa.ListArray.from_arrays(lists, pa.array(offset[order], pa.int64())),
             pa.array([dtype.str[1:]] * len(rows))],
            names=["input_ids", "position_ids", "cu_seqlens", "doc_ids", "offsets", "dtype"])

    def run(batches):
        encoder = PieceEncoder(ranks)
        ids, tokens, lengths, held = [], [], [], 0

        def pool():
            table = packed(pa.concat_arrays(ids), np.concatenate(tokens), np.concatenate([[0], np.cumsum(np.concatenate(lengths))]))
            for at in range(0, table.num_rows, 512):
                yield table.slice(at, 512)

        for batch in batches:
            for part in packed_text.bounded_slices(batch, text, 4 * packed_text.BATCH_BYTES):
                flat, first = encoder(*packed_text.utf8(part.column(text)))
                some = np.flatnonzero(np.diff(first) > 0)
                if len(some) == 0:
                    continue
                flat = np.insert(flat, first[some + 1], end_token).astype(dtype)
                ids.append(part.column(doc_id).take(pa.array(some)))
                tokens.append(flat)
                lengths.append(np.diff(first)[some] + 1)
                held += len(flat)
                if held >= pool_tokens:
                    yield from pool()
                    ids, tokens, lengths, held = [], [], [], 0
        if held:
            yield from pool()

    return docs.select(doc_id, text).mapInArrow(
        run, f"input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<{id_type.simpleString()}>, "
             "offsets array<long>, dtype string")
