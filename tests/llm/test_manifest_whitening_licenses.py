"""The dataset manifest, whitening and license notices against brute force."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import licenses, manifest, whitening

sha = lambda *parts: hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_tree(leaves, fanout):
    """(root, for each leaf its siblings from the leaf up)."""
    paths, level, at = [[] for _ in leaves], list(leaves), list(range(len(leaves)))
    while len(level) > 1:
        for leaf, k in enumerate(at):
            run = level[k // fanout * fanout:][:fanout]
            paths[leaf].append(("".join(run[: k % fanout]), "".join(run[k % fanout + 1:])))
        level = [sha(*level[k: k + fanout]) for k in range(0, len(level), fanout)]
        at = [k // fanout for k in at]
    return level[0], paths


@pytest.mark.parametrize("fanout,groups", [(8, [0, 1, 9, 65]), (3, [1, 2, 3, 4, 10, 28, 1, 1, 1, 5]), (8, [1]), (2, [7])])
def test_proofs(spark, fanout, groups):
    rng = random.Random(fanout)
    rows = [(None if g == 1 else f"g{g}" if g else "", rng.randrange(10**6) if k % 7 else k // 14, sha(str((g, k)))) for g, n in enumerate(groups) for k in range(n)]
    table = spark.createDataFrame(rows, "lang string, doc_id long, leaf string").withColumns({"root": F.lit(1), "tree": F.col("doc_id"), "pos": F.lit("x")})
    got = manifest.with_proofs(table.repartition(4), fanout=fanout)
    folded = manifest.recomputed_root(F.col("leaf"), F.col("siblings"))
    got = {r.leaf: r for r in got.withColumns({"folded": folded, "proof": manifest.siblings_digest(F.col("siblings"))}).collect()}
    keys = sorted({r[0] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = [sorted(r[1:] for r in rows if r[0] == key) for key in keys]
    trees = [hash_tree([leaf for _, leaf in m], fanout) for m in members]
    root, above = hash_tree([subroot for subroot, _ in trees], fanout)
    assert len(got) == len(rows)
    for m, (subroot, paths), top in zip(members, trees, above):
        for (doc_id, leaf), path in zip(m, paths):
            r = got[leaf]
            assert (r.subroot, r.root, r.folded, r.tree, r.pos) == (subroot, root, root, doc_id, "x")
            assert [tuple(s) for s in r.siblings] == path + top
            assert r.proof == sha(*[x for pair in path + top for x in pair])


def test_altered_rows_do_not_fit(spark, docs, empty):
    leaf = manifest.row_digest(F.col("doc_id"), F.col("text"), F.col("source"))
    rows = docs.withColumn("leaf", leaf)
    received = F.when(F.col("doc_id") % 2 == 0, manifest.row_digest(F.col("doc_id"), F.concat("text", F.lit(" ")), F.col("source")))
    proven = manifest.with_proofs(rows.withColumn("received", received), group="source")
    fits = manifest.recomputed_root(F.coalesce("received", "leaf"), F.col("siblings")) == F.col("root")
    assert proven.count() == docs.count()
    assert proven.where(fits != (F.col("received").isNull() | F.col("text").isNull())).count() == 0
    one = docs.where("text = 'one'").select(leaf.alias("d")).first()[0]
    r = docs.where("text = 'one'").first()
    assert one == sha(*[f"{len(str(v))}:{v}" if v is not None else "-" for v in (r.doc_id, r.text, r.source)])
    assert manifest.with_proofs(empty.withColumn("leaf", leaf), group="source").count() == 0


def test_equal_rows_are_leaves_of_their_own(spark):
    rows = spark.createDataFrame([("a", 1, sha("x"))] * 9, "lang string, doc_id int, leaf string")
    got = manifest.with_proofs(rows).collect()
    assert len(got) == 9 and {r.root for r in got} == {hash_tree([sha("x")] * 9, 8)[0]}


def test_scatter_is_exact():
    rng = np.random.default_rng(3)
    for rows, top in [(1, 5), (63, 2), (64, 3000), (1000, 2**20), (130, 2**50)]:
        x = rng.integers(-top, top, (rows, 5))
        x[:, 2] = 7
        wide = x.astype(object)
        assert (whitening.scatter(x) == wide.T @ wide).all()


def test_whitening(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12))).round(3)
    vectors[0] *= 1e4
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, [1e30] * 12, [1.0, 2.0]]
    rows = [(k, v.tolist(), "w") for k, v in enumerate(vectors)] + [(1000 + k, v, "w") for k, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(5)
    model = whitening.fit(table)
    got = {r.vec_id: r for r in whitening.whiten(table, model).collect()}
    assert set(got) == set(range(700)) and model.n == 700
    x = [[math.floor(1024 * c) + 100_000 for c in v] for v in vectors.tolist()]
    sums = [sum(c) for c in zip(*x)]
    assert model.sums == sums
    assert all(got[k].deviation == sum((700 * c - s) ** 2 for c, s in zip(v, sums)) for k, v in enumerate(x))
    covariance = np.cov(np.array(x, float).T, bias=True)
    assert np.allclose(model.variances, np.linalg.eigvalsh(covariance)[::-1][:8], rtol=1e-6)
    assert whitening.identity_error(whitening.whiten(table, model), 8) < 1e-6
    assert whitening.fit(table.where("vec_id >= 1000 and vec_id < 1006")) is None
    assert len(whitening.fit(table.where("vec_id = 3")).variances) == 0


def plain_licenses(text):
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    places = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i: i + len(p.split())] == p.split()]
    labels, score = {label for _, label in places}, float(bool(places))
    for start in range(0, len(words), licenses.STEP):
        block = set(words[start: start + 2 * licenses.STEP])
        for notice, label in licenses.NOTICES.items():
            share = len(block & set(notice.split())) / len(set(notice.split()))
            if share >= 0.8:
                labels, score = labels | {label}, max(score, share)
    at = [i for i, _ in places]
    return (len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})), ",".join(sorted(labels)), score)


def test_licenses(spark, docs, texts, empty):
    rng = random.Random(6)
    pool = [w for t in [*licenses.PHRASES, *licenses.NOTICES] for w in t.split()] + ["é", "\u212a", "ma\u212ae", "foo"] * 5
    made = [x for _, x in texts]
    for k in range(150):  # made-up texts with whole, altered and scattered notices
        words = [rng.choice(pool) for _ in range(rng.choice([0, 3, 60, 400]))]
        for _ in range(rng.randint(0, 3)):
            notice = rng.choice([*licenses.PHRASES, *licenses.NOTICES]).split()
            for _ in range(rng.randint(0, len(notice) // 4)):
                notice[rng.randrange(len(notice))] = "changed"
            at = rng.randint(0, len(words))
            words[at:at] = notice
        made.append(rng.choice([" ", ", ", "\n"]).join(w.upper() if k % 2 else w for w in words))
    table = spark.createDataFrame([(k // 2, x, 1) for k, x in enumerate(made)], "doc_id int, text string, words int").repartition(3)
    got = sorted(map(str, (tuple(r) for r in licenses.find_licenses(table).collect())))
    assert got == sorted(str((k // 2, *plain_licenses(x))) for k, x in enumerate(made))
    assert licenses.find_licenses(empty).count() == 0
