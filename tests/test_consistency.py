"""Jobs without reference SQL checked against each other and their invariants."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinerank.plans import collaborative_jobs as cj
from cinerank.plans import hybrid_jobs as hj
from cinerank.sources.tables import read_table
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def d():
    return sf_dir("sf0.001")


def test_recommend_requests_match_hybrid_lists(spark, d):
    answers = hj.serve_recommend_requests(spark, d).toPandas()
    lists = hj.hybrid_recommend(spark, d).toPandas()
    req = read_table(spark, d, "api_requests").where(F.col("endpoint") == "/recommend").toPandas()
    req = req[(req.user_id >= 1) & (req.n.isna() | (req.n == 10))]
    checked = 0
    for r in req.itertuples():
        got = answers[answers.request_id == r.request_id].sort_values("rank")
        want = lists[lists.user_id == r.user_id].sort_values("rank")
        assert list(got.item_id) == list(want.item_id)
        assert got.hybrid_score.round(6).tolist() == want.hybrid_score.round(6).tolist()
        checked += len(want) > 0
    assert checked > 0


def test_als_requests_are_prefixes_of_top_lists(spark, d):
    answers = cj.als_recommend_users(spark, d).toPandas()
    lists = cj.als_recommend_all(spark, d).toPandas()
    req = read_table(spark, d, "api_requests").where(F.col("endpoint") == "/recommend").toPandas()
    for r in req[(req.user_id >= 1) & (req.n.fillna(10).between(1, 10))].itertuples():
        got = answers[answers.request_id == r.request_id].sort_values("rank")
        want = lists[lists.user_id == r.user_id].sort_values("rank")
        assert list(got.item_id) == list(want.item_id)[:len(got)]
        assert len(got) == min(len(want), 10 if pd.isna(r.n) else int(r.n))


def test_blend_scores_invariants(spark, d):
    b = hj.blend_scores(spark, d).toPandas()
    assert not b.duplicated(["user_id", "item_id"]).any()
    for c in ("als_score", "content_score", "hybrid_score"):
        assert b[c].between(0, 1).all()
    assert ((b.hybrid_score - (0.6 * b.als_score + 0.4 * b.content_score)).abs() < 1e-9).all()
    assert b.groupby("user_id").size().max() <= 60


def test_sweeps_and_comparison(spark, d):
    sweep = hj.weight_sweep(spark, d).toPandas().sort_values("weight")
    assert sweep.weight.tolist() == [0.1, 0.2, 0.4, 0.6, 0.8, 0.9]
    assert sweep.n_users.nunique() == 1
    cmp = hj.compare_models(spark, d).toPandas().set_index("model")
    assert sorted(cmp.index) == ["als", "content", "hybrid"]
    ranks = cj.rank_sweep(spark, d).toPandas()
    assert ranks["rank"].tolist() == [5, 10, 15, 20, 30] and ranks.n_scored.nunique() == 1
