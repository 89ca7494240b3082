"""File ingestion and upserts: every line accounted for, brute-force parsing,
idempotent merges."""

import os
import tempfile

from pyspark.sql import functions as F

from cinerank.functions.genres import GENRES
from cinerank.plans import ingest_jobs
from cinerank.sources.catalog_files import ingest_catalog_lines, parse_catalog_lines
from cinerank.sources.rating_files import ingest_rating_lines
from cinerank.sources.tables import first_arrivals, read_table
from tests.conftest import sf_dir


def _expected_catalog_rows(lines):
    out = {}
    for r in lines:
        text = bytes(r.raw).decode("iso-8859-1")
        if text.endswith("\r"):
            text = text[:-1]
        f = text.split("|")
        if text == "" or len(f) != 24:
            continue
        if not (f[0].isascii() and f[0].isdigit()) or int(f[0]) < 1:
            continue
        if any(x not in ("0", "1") for x in f[5:24]):
            continue
        genres = [g for g, x in zip(GENRES, f[5:24]) if x == "1"]
        out[(r.file_name, r.line_no)] = (int(f[0]), f[1] or None, f[2] or None, genres, "|".join(genres))
    return out


def test_catalog_lines_match_python_decoding(spark):
    lines = read_table(spark, sf_dir("odd"), "movie_lines")
    good, bad = ingest_catalog_lines(lines)
    got = {(r.file_name, r.line_no): (r.item_id, r.title, r.release_date, r.genres, r.genre_string)
           for r in good.collect()}
    assert got == _expected_catalog_rows(lines.collect())
    assert good.count() + bad.count() == lines.count()
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_rating_lines_each_in_one_output(spark):
    # lines made up for the test, covering the defect kinds
    rows = [("f", 1, "user_id\tmovie_id\trating\ttimestamp"), ("f", 2, "1\t2\t3\t100"),
            ("f", 3, "1\t2\t4.5\t100\r"), ("f", 4, ""), ("f", 5, "1,2,3,100"), ("f", 6, "u1\t2\t3\t100"),
            ("f", 7, "1\t2\tfive\t100"), ("f", 8, "1\t2\t\t100"), ("f", 9, "1\t2\t6\t100"),
            ("f", 10, " 1\t2\t3\t100"), ("f", 11, "4294967296\t2\t3\t100"), ("f", 12, "1\t2\t3\t100\t9"),
            ("f", 13, "1\t2\t3\t100\r\r"), ("f", 14, "1\t2\t-3\t100")]
    lines = spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING")
    good, bad = ingest_rating_lines(lines)
    assert sorted(r.line_no for r in good.collect()) == [2, 3]
    assert sorted(r.line_no for r in bad.collect()) == [1] + list(range(4, 15))
    assert good.where(F.col("line_no") == 3).first().rating == 4.5


def test_catalog_upsert_newest_line_wins_and_is_idempotent(spark):
    d = sf_dir("odd")
    movies = read_table(spark, d, "movies")
    lines = read_table(spark, d, "movie_lines")
    out1 = tempfile.mkdtemp(prefix="cinerank-cat-")
    once = ingest_jobs.refresh_catalog(spark, movies, lines, os.path.join(out1, "a"))
    twice = ingest_jobs.refresh_catalog(spark, once, lines, os.path.join(out1, "b"))
    key = lambda r: r.movie_id
    assert sorted(once.collect(), key=key) == sorted(twice.collect(), key=key)
    assert once.count() == once.select("movie_id").distinct().count()
    newest = {}
    for r in parse_catalog_lines(lines).where(F.col("reason").isNull()).collect():
        if r.item_id not in newest or (r.file_name, r.line_no) > newest[r.item_id][0]:
            newest[r.item_id] = ((r.file_name, r.line_no), r.title, list(r.genre_flags))
    rows = {r.movie_id: r for r in once.collect()}
    for mid, (_, title, flags) in newest.items():
        assert rows[mid].title == title and list(rows[mid].genre_flags) == flags


def test_lines_of_a_large_file_are_numbered_by_many_tasks(spark, tmp_path):
    """Two files of lines made up for the test; no window takes in all lines of a file."""
    from cinerank.sources.rating_files import read_rating_files

    for name, n in (("a", 3000), ("b", 5)):
        (tmp_path / name).write_text("".join(f"{i}\t7\t4\t100\n" for i in range(1, n + 1)))
    good, bad = read_rating_files(spark, str(tmp_path))
    assert good.where("line_no = user_id").count() == good.count() == 3005 and bad.count() == 0
    assert "row_number" not in good._jdf.queryExecution().optimizedPlan().toString()


def test_first_arrivals_send_each_field_once(spark):
    rows = spark.createDataFrame(
        [(1, 5, 7, 4.0, 100, 20, "web"), (1, 5, 7, 3.0, 100, 10, None), (2, None, 7, 1.0, 90, 5, "ios")],
        "event_id long, user_id long, item_id long, rating float, ts long, arrived_at long, source string")
    picked = first_arrivals(rows, ["user_id", "rating"])
    assert sorted(map(tuple, picked.collect())) == [(1, 5, 3.0), (2, None, 1.0)]
    sent = next(line for line in picked._jdf.queryExecution().sparkPlan().toString().splitlines() if "partial_" in line)
    assert sent.count("user_id#") == 1
