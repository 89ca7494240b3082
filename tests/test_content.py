"""Content index and similarity: hashing, TF-IDF, blocked top-n versus brute force."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinerank.operators import content, features, similarity
from cinerank.operators.similarity import packed_vectors, top_n_dot
from cinerank.sources.tables import catalog, read_table, valid_ratings
from tests.conftest import sf_dir


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86 32-bit, returned as a signed int."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def _catalog(spark, folder="odd"):
    return catalog(read_table(spark, sf_dir(folder), "movies"))


def test_hashed_buckets_are_murmur3(spark):
    texts = features.item_texts(_catalog(spark))
    got = {(r.movie_id, r.feature): r.tf for r in features.term_frequencies(texts, 512).collect()}
    expect = {}
    for r in features.token_rows(texts).collect():
        b = murmur3_32(r.token.encode("utf-8")) % 512
        expect[(r.movie_id, b)] = expect.get((r.movie_id, b), 0.0) + 1.0
    assert got == expect


def test_tokens_keep_leading_and_inner_empties(spark):
    df = spark.createDataFrame([(1, " a  b  "), (2, "   "), (3, "")], "movie_id BIGINT, text STRING")
    rows = {r.movie_id: r.tokens for r in features.tokens(df).collect()}
    assert rows == {1: ["", "a", "", "b"], 2: [], 3: [""]}


def _dense_index(index, dim):
    items = index.items.toPandas()
    ids = np.sort(items.movie_id.to_numpy())
    pos = {m: i for i, m in enumerate(ids)}
    mat = np.zeros((len(ids), dim))
    for r in index.vectors.collect():
        mat[pos[r.movie_id], r.feature] = r.weight
    return ids, mat


def _brute_top(scores, ids, n, banned):
    key = np.round(scores, 9)
    order = sorted((i for i in range(len(ids)) if ids[i] not in banned), key=lambda i: (-key[i], ids[i]))
    return [(ids[i], round(scores[i], 6)) for i in order[:n]]


def test_similar_items_match_brute_force(spark):
    index = content.fit_content_index(_catalog(spark), 512)
    ids, mat = _dense_index(index, 512)
    got = content.similar_items(index, 10).toPandas()
    sims = mat @ mat.T
    for qi, seed in enumerate(ids):
        expect = _brute_top(sims[qi], ids, 10, {seed})
        rows = got[got.seed_id == seed].sort_values("rank")
        assert list(rows["rank"]) == list(range(1, len(expect) + 1))
        assert [int(m) for m in rows.movie_id] == [m for m, _ in expect], seed
        assert np.allclose(rows.score.to_numpy(), [s for _, s in expect], atol=1e-6)


def test_content_recommend_matches_brute_force(spark):
    index = content.fit_content_index(_catalog(spark, "sf0.001"), 512)
    ratings = valid_ratings(read_table(spark, sf_dir("sf0.001"), "user_ratings"))
    ids, mat = _dense_index(index, 512)
    pos = {m: i for i, m in enumerate(ids)}
    got = content.content_recommend(ratings, index, 10).toPandas()
    r = ratings.toPandas()
    users = set(r[(r.rating >= 3.5) & r.item_id.isin(ids)].user_id)
    assert set(got.user_id) == users
    for u in users:
        mine = r[r.user_id == u]
        prof = np.zeros(512)
        for rec in mine[mine.rating >= 3.5].itertuples():
            if rec.item_id in pos:
                prof += rec.rating * mat[pos[rec.item_id]]
        norm = np.linalg.norm(prof)
        if norm > 0:
            prof = prof / norm
        expect = _brute_top(mat @ prof, ids, 10, set(mine.item_id))
        rows = got[got.user_id == u].sort_values("rank")
        assert [int(m) for m in rows.movie_id] == [m for m, _ in expect], u
        assert np.allclose(rows.score.to_numpy(), [s for _, s in expect], atol=1e-6)


def test_blocked_scorer_independent_of_block_sizes(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(40):
        for f in sorted(rng.choice(16, 4, replace=False)):
            rows.append((i, int(f), float(rng.random())))
    items = []
    for j in range(30):
        for f in sorted(rng.choice(16, 3, replace=False)):
            items.append((100 + j, int(f), float(rng.random())))
    schema = "id BIGINT, feature INT, weight DOUBLE"
    qdf = packed_vectors(spark.createDataFrame(rows, schema), "id")
    ids = spark.createDataFrame([(100 + j,) for j in range(30)] + [(999,)], "id BIGINT")
    idf = packed_vectors(spark.createDataFrame(items, schema), "id", ids)
    ex = spark.createDataFrame([(0, 100), (0, 101), (5, 999)], "qid BIGINT, item_id BIGINT")
    one = top_n_dot(qdf, idf, 7, dim=16, exclude=ex).toPandas().sort_values(["qid", "rank"])
    many = top_n_dot(qdf, idf, 7, dim=16, exclude=ex, query_block=3, item_block=4).toPandas().sort_values(["qid", "rank"])
    assert one[["qid", "rank", "item_id"]].values.tolist() == many[["qid", "rank", "item_id"]].values.tolist()
    assert not ((one.qid == 0) & one.item_id.isin([100, 101])).any()
    assert len(one) == 40 * 7
    q = {}
    for i, f, w in rows:
        q.setdefault(i, np.zeros(16))[f] = w
    it = {j: np.zeros(16) for j in range(100, 130)}
    it[999] = np.zeros(16)
    for j, f, w in items:
        it[j][f] = w
    for qid, grp in one.groupby("qid"):
        banned = {100, 101} if qid == 0 else ({999} if qid == 5 else set())
        cand = sorted((j for j in it if j not in banned), key=lambda j: (-round(float(q[qid] @ it[j]), 9), j))
        assert list(grp.item_id) == cand[:7]


# Five movies and nine ratings made up for these tests.  Beside the year, which
# all share, only "drama", "harbor" and "storm" occur twice.
FIX_MOVIES = [
    (2, "Harbor Lights (2003)", ["Drama"]),
    (7, "Harbor Storm (2003)", ["Drama"]),
    (9, "Paper Storm (2003)", ["Comedy"]),
    (12, "Tin Orchard (2003)", ["Western"]),
    (20, "Cold Engine (2003)", ["Horror"]),
]
FIX_RATINGS = [
    (1, 1, 2, 5.0, 50), (2, 1, 12, 2.0, 60), (3, 3, 9, 4.5, 55), (4, 3, 2, 1.0, 70), (5, 4, 20, 3.0, 10),
    (6, 6, 7, 4.0, 20), (7, 6, 9, 1.5, 30), (8, 8, 12, 4.5, 40), (9, 8, 7, 2.5, 90),
]
# A word of two movies weighs ln(6/3), a word of one ln(6/2).
TWO, ONE = np.log(2), np.log(3)
LIGHTS, STORM, PAPER = np.sqrt(2 * TWO**2 + ONE**2), np.sqrt(3) * TWO, np.sqrt(TWO**2 + 2 * ONE**2)
LIGHTS_STORM = 2 * TWO**2 / (LIGHTS * STORM)
STORM_PAPER = TWO**2 / (STORM * PAPER)


@pytest.fixture()
def fixture_tables(spark):
    movies = spark.createDataFrame(FIX_MOVIES, "movie_id BIGINT, title STRING, genres ARRAY<STRING>")
    ratings = spark.createDataFrame(
        FIX_RATINGS, "event_id BIGINT, user_id BIGINT, item_id BIGINT, rating DOUBLE, ts BIGINT"
    )
    return movies, ratings


def _pairs(index):
    got = content.similar_items(index, 4).where(F.col("score") > 0).collect()
    return {(min(r.seed_id, r.movie_id), max(r.seed_id, r.movie_id)): r.score for r in got}


def test_fixture_similarities(spark, fixture_tables):
    movies, _ = fixture_tables
    exact = content.fit_content_index(movies, None)
    hashed = content.fit_content_index(movies, 4096)  # wide enough for these words not to collide
    assert _pairs(hashed) == pytest.approx({(2, 7): LIGHTS_STORM, (7, 9): STORM_PAPER}, abs=1e-6)
    assert exact.vectors.where(F.col("feature") == "2003").count() == 0


def test_fixture_content_recommendations(spark, fixture_tables):
    movies, ratings = fixture_tables
    index = content.fit_content_index(movies, 4096)
    got = content.content_recommend(ratings, index, 10).orderBy("user_id", "rank").collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append((r.movie_id, r.score))
    assert [m for m, _ in by_user[1]] == [7, 9, 20] and by_user[1][0][1] == pytest.approx(LIGHTS_STORM, abs=1e-6)
    assert [m for m, _ in by_user[3]] == [7, 12, 20] and by_user[3][0][1] == pytest.approx(STORM_PAPER, abs=1e-6)
    assert 4 not in by_user


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_approx_similar_items_recall(spark, folder):
    from cinerank.operators.approximate import approx_similar_items

    index = content.fit_content_index(_catalog(spark, folder), 512)
    index = content.ContentIndex(index.vectors.cache(), index.items.cache(), 512)
    exact = content.similar_items(index, 10).where(F.col("score") > 0).toPandas()
    approx = approx_similar_items(index, 10).toPandas()
    assert (approx.score > 0).all()
    assert not (approx.seed_id == approx.movie_id).any()
    scores = {(r.seed_id, r.movie_id): r.score for r in exact.itertuples()}
    truth = exact.groupby("seed_id").movie_id.apply(set)
    got = approx.groupby("seed_id").movie_id.apply(set)
    recall = np.mean([len(truth[s] & got.get(s, set())) / len(truth[s]) for s in truth.index])
    assert recall >= 0.98
    for r in approx.itertuples():
        if (r.seed_id, r.movie_id) in scores:
            assert abs(scores[(r.seed_id, r.movie_id)] - r.score) <= 1e-6


def test_approx_search_scores_far_fewer_pairs_than_the_square(spark):
    from cinerank.operators.approximate import scored_pairs
    from cinerank.operators.similarity import packed_vectors

    found = []
    for folder in ("sf0.01", "sf0.1"):
        vectors = packed_vectors(content.fit_content_index(_catalog(spark, folder), 512).vectors, "movie_id")
        found.append((vectors.count(), scored_pairs(vectors, 20).count()))
    (small, few), (large, many) = found
    growth = large / small
    assert growth > 5 and many / few < growth**1.5 and many < large**2 / 20


def test_vectors_are_sent_a_bounded_number_of_times(spark):
    vectors = lambda n: spark.range(n).selectExpr("id", "sequence(0, 19) as idx")
    users, movies = 1_000_000, 50_000
    qb, ib = similarity.block_counts(vectors(users), vectors(movies), 20)
    assert users * ib + movies * qb < 4 * (users + movies)


@pytest.mark.parametrize("dim,positive_only", [(12, False), (90, False), (90, True)])
def test_best_of_block_over_many_tiles(monkeypatch, dim, positive_only):
    monkeypatch.setattr(similarity, "TILE", 16)
    rng = np.random.default_rng(dim)
    vectors = lambda n: np.round(rng.normal(size=(n, dim)), 1) * (rng.random((n, dim)) < 0.2)
    queries, items = vectors(50), vectors(200)
    items[100:] = items[:100]  # ties
    queries[7] = 0
    table = lambda m: pa.table({"id": np.arange(len(m)) * 3, "idx": [np.flatnonzero(v).astype(np.int32) for v in m], "val": [v[v != 0] for v in m]})
    row, column = rng.integers(0, 50, 400), rng.integers(0, 200, 400)
    banned = pa.table({"id": row * 3, "banned": column * 3})
    keys = np.round(queries @ items.T, 9)
    keys[row, column] = -np.inf
    if positive_only:
        keys[keys <= 0] = -np.inf
    want = [(q * 3, i * 3, k + 1) for q in range(50) for k, i in enumerate(np.lexsort((np.arange(200), -keys[q]))[:7]) if keys[q, i] > -np.inf]
    got = similarity._best_of_block(dim, 7, False, positive_only)(pa.concat_tables([table(queries), banned], promote_options="default"), table(items))
    assert list(zip(*(got.column(c).to_pylist() for c in ("qid", "item_id", "rank")))) == want
