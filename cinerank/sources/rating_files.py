"""Parse legacy tab-separated rating export lines with a fixed four-field schema.

Each line either parses into a typed rating or lands in quarantine with the
first reason that applies; no line is in both outputs and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.ordering import number_within_groups
from cinerank.session import materialize

# Anchored with \z (absolute end): a bare $ in Java regex also matches before a
# final line terminator, which would accept a stray carriage return.
_DIGITS = r"^[0-9]+\z"
_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
_MAX_ID = 2_147_483_647
_MAX_TS = 9_999_999_999

RATING_FILE_SCHEMA = "file_name STRING, line_no BIGINT, user_id INT, item_id INT, rating FLOAT, ts BIGINT"


def _num(field, pattern):
    return F.when(field.rlike(pattern), field.try_cast("decimal(38,9)"))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Add ``reason`` (null for a good line) and the typed fields to every line."""
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    fields = F.split(text, "\t", -1)
    f = [F.get(fields, i) for i in range(4)]
    user, item, rating, ts = (
        _num(f[0], _DIGITS),
        _num(f[1], _DIGITS),
        F.when(f[2].rlike(_DECIMAL), f[2].try_cast("double")),  # not rounded before its range is checked
        _num(f[3], _DIGITS),
    )
    reason = (
        F.when(text == "", F.lit("empty_line"))
        .when(F.size(fields) != 4, F.lit("field_count"))
        .when(user.isNull() | (user < 1) | (user > _MAX_ID), F.lit("bad_user_id"))
        .when(item.isNull() | (item < 1) | (item > _MAX_ID), F.lit("bad_item_id"))
        .when(rating.isNull(), F.lit("bad_rating"))
        .when((rating < 1) | (rating > 5), F.lit("rating_out_of_range"))
        .when(ts.isNull() | (ts > _MAX_TS), F.lit("bad_ts"))
    )
    return lines.select(
        "file_name",
        "line_no",
        "line",
        reason.alias("reason"),
        user.try_cast("int").alias("user_id"),
        item.try_cast("int").alias("item_id"),
        rating.cast("float").alias("rating"),
        ts.try_cast("bigint").alias("ts"),
    )


def ingest_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (typed ratings, quarantine).

    Parsed lines are written once, and both outputs read them.
    """
    parsed = materialize(parse_rating_lines(lines), "parsed-lines")
    good = parsed.where(F.col("reason").isNull()).select(
        "file_name", "line_no", "user_id", "item_id", "rating", "ts"
    )
    bad = parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason"
    )
    return good, bad


def read_rating_files(spark, path: str) -> tuple[DataFrame, DataFrame]:
    """Read tab-separated rating export files from ``path`` as text lines and
    parse them with the fixed four-field rules (no schema inference).

    Returns (typed ratings, quarantine) keyed by file name and 1-based line
    number; line numbers come from each file's line order.  A large file is
    numbered by many tasks.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("_order"),
    )
    numbered = number_within_groups(lines, "file_name", [F.col("_order")], pos="line_no", pos_type="bigint")
    return ingest_rating_lines(numbered)
