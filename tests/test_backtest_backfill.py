"""The yearly backtest and the merge of two rating sources against brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cinerank.operators.backfill import merge_histories
from cinerank.plans import ingest_jobs as ij
from cinerank.sources.rating_files import ingest_rating_lines
from cinerank.sources.tables import read_table, valid_ratings
from tests.compare import assert_same
from tests.conftest import duck_for, sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_matches_reference_sql(spark, folder):
    d = sf_dir(folder)
    assert_same(ij.ratings_backfill(spark, d), duck_for(d).sql(ij.RATINGS_BACKFILL_SQL))


def test_order_and_repeats_of_loads_change_nothing(spark):
    d = sf_dir("odd")
    events, lines = read_table(spark, d, "user_ratings"), read_table(spark, d, "rating_lines")
    # Some exported ratings are made to equal, or to tie with, one of the log.
    known = valid_ratings(events).where("event_id % 50 = 0").select(
        F.lit("made-up").alias("file_name"), F.col("event_id").alias("line_no"),
        F.concat_ws("\t", "user_id", "item_id", F.when(F.col("event_id") % 100 == 0, F.col("rating").cast("int")).otherwise(1), "ts").alias("line"))
    lines = lines.select("file_name", "line_no", "line").unionByName(known)
    merge = lambda e, x: sorted(map(tuple, merge_histories(valid_ratings(e), ingest_rating_lines(x)[0]).collect()))
    once = merge(events, lines)
    assert {r[4] for r in once} == {"log", "export"}
    late = lines.where("line_no % 3 = 0")
    assert merge(events.orderBy(F.rand(1)), lines.orderBy(F.rand(2))) == once
    assert merge(events.where("event_id % 2 = 0").unionByName(events), late.unionByName(lines).unionByName(late)) == once
