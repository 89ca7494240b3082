"""File readers, single-seed lookups, model fitting helpers and flattening."""

import os
import tempfile

import pytest

from cinerank.operators import content
from cinerank.sources.catalog_files import read_catalog_files
from cinerank.sources.rating_files import read_rating_files
from tests.test_content import FIX_MOVIES


def test_read_rating_files(spark):
    folder = tempfile.mkdtemp(prefix="cinerank-tsv-")
    # a small export file made up for the test, with a header and a bad line
    with open(os.path.join(folder, "u.data"), "w") as fh:
        fh.write("user_id\tmovie_id\trating\ttimestamp\n1\t2\t4\t100\n3\tx\t5\t200\n4\t5\t3.5\t300\r\n")
    good, bad = read_rating_files(spark, folder)
    rows = sorted((r.line_no, r.user_id, r.item_id, r.rating, r.ts) for r in good.collect())
    assert rows == [(2, 1, 2, 4.0, 100), (4, 4, 5, 3.5, 300)]
    assert sorted(r.line_no for r in bad.collect()) == [1, 3]


def test_read_catalog_files(spark):
    folder = tempfile.mkdtemp(prefix="cinerank-item-")
    flags = "|".join(["0"] * 5 + ["1"] + ["0"] * 13)
    # a small catalog drop made up for the test, in ISO-8859-1 with one bad line
    text = f"7|Garçon (1999)|01-Jan-1999||http://x.invalid|{flags}\nbad|line\n"
    with open(os.path.join(folder, "u.item"), "wb") as fh:
        fh.write(text.encode("iso-8859-1"))
    good, bad = read_catalog_files(spark, folder)
    row = good.first()
    assert (row.item_id, row.title, row.genres, row.genre_string) == (7, "Garçon (1999)", ["Comedy"], "Comedy")
    assert bad.count() == 1


def test_unknown_single_seed_raises(spark):
    movies = spark.createDataFrame(FIX_MOVIES, "movie_id BIGINT, title STRING, genres ARRAY<STRING>")
    index = content.fit_content_index(movies, 64)
    assert content.similar_to_movie(index, 2, 3).count() == 3
    with pytest.raises(ValueError):
        content.similar_to_movie(index, 9999)
