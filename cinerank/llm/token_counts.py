"""Exact token counts of texts of any length under a SentencePiece BPE model.

Texts up to ``chunk_chars`` are encoded as they are.  A longer text is encoded
in overlapping chunks, so memory follows the chunk and not the text.  Two
neighbouring chunks are spliced at a border that

* is stable: its two characters are adjacent in no piece of the vocabulary, so
  no merge can ever cross it and the text on either side cannot matter, and
* is a token border in both encodings, which is checked.

Stable borders are found by looking at neighbouring characters alone, before
anything is encoded.  Where the usual overlap holds none, it is widened back to the
last one, or the chunk is taken longer up to the next, so every character is
encoded a few times at most, whatever the text.

Null and empty texts have 0 tokens.  Rows that repeat an id are counted one by
one; other columns are passed on as they are.
"""

from __future__ import annotations

import os
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm import packed_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 500
#: Characters looked at together in the search for stable borders.
SCAN_CHARS = 1_000_000


class ChunkedCounter:
    """Counts tokens of single texts with one loaded model."""

    def __init__(self, model: bytes, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS):
        import sentencepiece

        self.sp = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.chunk, self.overlap = chunk_chars, overlap_chars
        self.width = np.ones(len(sp), np.int64)  # characters that a token covers
        joined: set[str] = set()  # neighbours inside any piece
        byte = 0
        for i in range(len(sp)):
            if sp.is_byte(i):
                self.width[i] = not 0x80 <= byte < 0xC0  # a character's first byte stands for it
                byte += 1
            elif not (sp.is_control(i) or sp.is_unknown(i)):
                piece = sp.id_to_piece(i)
                self.width[i] = len(piece)
                joined.update(a + b for a, b in zip(piece, piece[1:]))
        self.joined = np.unique(self.pairs("".join(joined))[::2])

    def borders(self, text: str) -> np.ndarray | None:
        """Character offset at which each token of ``text`` starts, or None
        when the model rewrites the text so that offsets cannot be told."""
        width = self.width[self.sp.encode(text)]
        ends = np.cumsum(width) - 1  # less the space put before a text
        if len(ends) == 0 or ends[-1] != len(text):
            return None
        starts = np.concatenate([[0], ends[:-1]])
        starts[width == 0] = -1  # inside a character
        return starts

    @staticmethod
    def pairs(text: str) -> np.ndarray:
        """Each two neighbouring characters as one number."""
        code = np.frombuffer(text.replace(" ", "▁").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        return code[:-1] << 32 | code[1:]

    def stable_borders(self, text: str) -> np.ndarray:
        """The sorted positions in ``text`` that no merge can cross."""
        found = [np.empty(0, np.int64)]
        for at in range(0, len(text), SCAN_CHARS):
            pairs = self.pairs(text[at : at + SCAN_CHARS + 1])
            place = np.minimum(np.searchsorted(self.joined, pairs), len(self.joined) - 1)
            found.append(np.flatnonzero(self.joined[place] != pairs) + at + 1)
        return np.concatenate(found)

    def count(self, text: str) -> int:
        if len(text) <= self.chunk:
            return len(self.sp.encode(text))
        stable = self.stable_borders(text)
        begin, cut, total = 0, 0, 0  # the chunk's start, and where its tokens begin to count
        while cut < len(text):
            end = cut + self.chunk
            last = int(np.searchsorted(stable, end)) - 1
            if end >= len(text):
                splice = end = len(text)
            elif last >= 0 and stable[last] > cut:
                splice = int(stable[last])
            elif last + 1 < len(stable):  # nothing to splice at in the whole chunk: take it longer
                splice = int(stable[last + 1])
                end = min(len(text), splice + self.overlap)
            else:
                splice = end = len(text)
            starts = self.borders(text[begin:end])
            if starts is None:
                return len(self.sp.encode(text))
            own = self._owner(starts) + begin
            aligned = (cut == 0 or cut in own) and (splice == len(text) or splice in own)
            if not aligned:
                return len(self.sp.encode(text))
            total += int(np.count_nonzero((own >= cut) & (own < splice)))
            begin, cut = max(0, splice - self.overlap), splice
        return total

    @staticmethod
    def _owner(starts: np.ndarray) -> np.ndarray:
        """Start offsets with tokens inside a character set to that character's."""
        return np.maximum.accumulate(starts)


def count_tokens(docs: DataFrame, model_path: str, *, text: str = "text", output: str = "n_tokens",
                 chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``docs`` without its text, plus ``n_bytes`` (UTF-8) and the token count
    ``output``.  The model file is read here and travels with the job."""
    with open(model_path, "rb") as f:
        model = f.read()
    kept = [c for c in docs.columns if c not in (text, output, "n_bytes")]
    schema = T.StructType([docs.schema[c] for c in kept] + [
        T.StructField("n_bytes", T.LongType()), T.StructField(output, T.LongType())])

    def run(batches):
        counter = ChunkedCounter(model, chunk_chars, overlap_chars)
        for batch in batches:
            for part in packed_text.bounded_slices(batch, text):
                texts = part.column(text).fill_null("").to_pylist()
                short = [x for x in texts if len(x) <= chunk_chars]
                counts = iter([len(x) for x in counter.sp.encode(short, num_threads=1)] if short else [])
                tokens = [next(counts) if len(x) <= chunk_chars else counter.count(x) for x in texts]
                _, offsets = packed_text.utf8(part.column(text))
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept]
                    + [pa.array(np.diff(offsets), pa.int64()), pa.array(tokens, pa.int64())],
                    names=[*kept, "n_bytes", output])

    return docs.select(*kept, F.col(text)).mapInArrow(run, schema)


def default_model_path(name: str = "piece_bpe_32k.model") -> str:
    """A file of the tokenizer folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
