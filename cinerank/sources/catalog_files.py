"""Decode ISO-8859-1 catalog drop lines into catalog rows, quarantining bad lines.

A drop line holds 24 ``|``-separated fields: id, title, release date, video
release date, URL and the 19 genre flags.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.genres import GENRES, genre_list, genre_string
from cinerank.operators.ordering import number_within_groups
from cinerank.session import materialize

N_FIELDS = 24
FLAG_FIELDS = range(5, 24)


def _text_or_null(c):
    return F.when(c != "", c)


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Decode and split every drop line; ``reason`` is null for a good line."""
    text = F.regexp_replace(F.decode(F.col("raw"), "ISO-8859-1"), r"\r\z", "")
    fields = F.split(text, r"\|", -1)
    ident = F.get(fields, 0)
    item_id = F.when(ident.rlike(r"^[0-9]+\z"), ident.try_cast("bigint"))
    flags_ok = F.lit(True)
    for i in FLAG_FIELDS:
        flags_ok = flags_ok & F.get(fields, i).isin("0", "1")
    reason = (
        F.when(text == "", F.lit("empty_line"))
        .when(F.size(fields) != N_FIELDS, F.lit("field_count"))
        .when(item_id.isNull() | (item_id < 1), F.lit("bad_id"))
        .when(~flags_ok, F.lit("bad_genre_flag"))
    )
    flags = F.array(*[F.get(fields, i).cast("int") for i in FLAG_FIELDS])
    return lines.select(
        "file_name",
        "line_no",
        text.alias("line"),
        reason.alias("reason"),
        item_id.alias("item_id"),
        _text_or_null(F.get(fields, 1)).alias("title"),
        _text_or_null(F.get(fields, 2)).alias("release_date"),
        _text_or_null(F.get(fields, 3)).alias("video_release_date"),
        _text_or_null(F.get(fields, 4)).alias("imdb_url"),
        F.when(reason.isNull(), flags).alias("genre_flags"),
    )


def ingest_catalog_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split drop lines into (parsed catalog rows, quarantine).  Parsed lines are
    written once, and both outputs read them."""
    parsed = materialize(parse_catalog_lines(lines), "parsed-lines")
    genres = genre_list("genre_flags", GENRES)
    good = parsed.where(F.col("reason").isNull()).select(
        "file_name",
        "line_no",
        "item_id",
        "title",
        "release_date",
        genres.alias("genres"),
        genre_string(genres).alias("genre_string"),
    )
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    return good, bad


def read_catalog_files(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Read ISO-8859-1 catalog drop files from ``path`` as raw bytes per line
    and parse them like :func:`ingest_catalog_lines`; returns (rows, quarantine).
    A large file is numbered by many tasks."""
    # the text source keeps each line's bytes unchanged; casting to binary
    # recovers them for the ISO-8859-1 decoder
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").cast("binary").alias("raw"),
        F.monotonically_increasing_id().alias("_order"),
    )
    numbered = number_within_groups(lines, "file_name", [F.col("_order")], pos="line_no", pos_type="bigint")
    return ingest_catalog_lines(numbered)
