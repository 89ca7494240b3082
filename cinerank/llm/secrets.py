"""Finding secrets in text: credential patterns plus a token-efficiency test.

Patterns catch assignments (``password: ...``), cloud access keys and long hex
strings.  What has no tell-tale shape is found by how badly a byte-pair
vocabulary compresses it: words and names take several characters per token,
random strings hardly more than one.  A long run of key characters is reported
as ``random`` when it, or else a part of it between ``/ _ = -``, stays below
``max_chars_per_token``, unless it is a known
digest (hex of a usual digest length), an identifier (UUID, number, date,
version) or already inside a pattern's match.

Positions are code points, end exclusive.  Null and empty texts have no spans;
repeated rows are scanned one by one.
"""

from __future__ import annotations

import base64
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinerank.llm import packed_text

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ASSIGN = r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
KINDS = ("assign", "access", "hex", "random")

KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")

#: Long runs of key characters: the token-efficiency test looks at those with both letters and digits.
RUN = r"[A-Za-z0-9+/_=-]{20,}"
#: What stands between the separators of a run.
PART = r"[A-Za-z0-9+]{20,}"
MAX_CHARS_PER_TOKEN = 2.0
#: Hex digests (MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512), UUIDs, and numbers with separators.
KNOWN = (r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
         r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|v?[0-9]+([-_/+=][0-9]+)*)")

#: The vocabulary's rule for splitting text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPAN = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                 T.StructField("end", T.LongType())]))


def load_encoding(ranks: bytes):
    """A tiktoken encoding from the contents of a rank file."""
    import tiktoken

    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=table, special_tokens={})


class SecretFinder:
    def __init__(self, ranks: bytes, max_chars_per_token: float = MAX_CHARS_PER_TOKEN):
        self.encode = load_encoding(ranks).encode_ordinary
        self.limit = max_chars_per_token
        self.assign, self.access, self.hex, self.run, self.part, self.known = map(
            re.compile, (ASSIGN, ACCESS, HEX, RUN, PART, KNOWN))

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """(start, kind number, end), sorted."""
        found = []
        lower = text.lower()
        if any(k in lower for k in KEYWORDS):
            found += [(m.start(), 0, m.end()) for m in self.assign.finditer(text) if m.end(2) - m.start(2) >= 8]
        if "AKIA" in text:
            found += [(m.start(), 1, m.end()) for m in self.access.finditer(text) if m.end() - m.start() >= 16]
        runs = list(self.run.finditer(text))
        for run in runs:  # 32 hex characters in a row always lie inside one of these
            found += [(m.start(), 2, m.end()) for m in self.hex.finditer(text, *run.span()) if m.end() - m.start() >= 32]
        matched = list(found)
        for run in runs:
            # Names or a path before a random string hide it, so the parts of a run are rated as well.
            for spans in ([run.span()], [m.span() for m in self.part.finditer(text, *run.span())]):
                random = [(start, 3, end) for start, end in spans if self.is_random(text[start:end])
                          and not any(s < end and start < e for s, _, e in matched)]
                if random:
                    found += random
                    break
        return sorted(found)

    def is_random(self, run: str) -> bool:
        """True for a run of letters and digits that takes many tokens for its length and is no known identifier."""
        return bool(re.search("[0-9]", run) and re.search("[A-Za-z]", run) and not self.known.fullmatch(run)
                    and len(run) < self.limit * len(self.encode(run)))


def find_secrets(docs: DataFrame, ranks_path: str, *, text: str = "text", output: str = "secrets",
                 max_chars_per_token: float = MAX_CHARS_PER_TOKEN) -> DataFrame:
    """``docs`` without its text, plus ``output``: an array of (kind, start, end)
    by start, then kind in the order of ``KINDS``."""
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    kept = [c for c in docs.columns if c not in (text, output)]
    schema = T.StructType([docs.schema[c] for c in kept] + [T.StructField(output, SPAN)])
    arrow_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        finder = SecretFinder(ranks, max_chars_per_token)
        for batch in batches:
            for part in packed_text.bounded_slices(batch, text):
                found = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in finder.spans(x or "")]
                         for x in part.column(text).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in kept] + [pa.array(found, arrow_type)], names=[*kept, output])

    return docs.select(*kept, F.col(text)).mapInArrow(run, schema)


def span_text(spans):
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
