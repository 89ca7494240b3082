"""Grouping, passage and line removal, benchmark search: against brute force over all pairs."""

import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinerank.llm import decontamination, line_dedup, near_duplicates, repeated_passages
from cinerank.llm.components import connected_components

lower = lambda x: re.sub("[A-Z]", lambda m: m[0].lower(), x or "")
words = lambda x: re.findall(r"[^\x20\x09-\x0D]+", x or "")


def shingles(tokens, k):
    return {tuple(tokens[i : i + k]) for i in range(len(tokens) - k + 1)} or ({tuple(tokens)} if tokens else set())


@pytest.mark.parametrize("shingle,percent", [(3, 85), (5, 80)])
def test_groups(docs, texts, shingle, percent):
    sets = {i: shingles(words(lower(x)), shingle) for i, x in texts}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = near_duplicates.near_duplicate_groups(docs, shingle=shingle, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 20


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**63, 400, dtype=np.uint64), rng.integers(0, 2**63, 100, dtype=np.uint64)
    pair = np.concatenate([a, a[:300], b])
    agree = near_duplicates.signatures(pair, np.repeat([0, 1], 400), 2, 64)
    assert abs((agree[0] == agree[1]).mean() - 0.6) < 0.2


def test_components_of_chain_and_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 40)] + [(5, 5), (3, None)]
    got = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a BIGINT, b BIGINT")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 7: 7, **{i: 7 for i in range(20, 40)}}


@pytest.mark.parametrize("counters", [None, 1 << 16])
def test_passages(docs, texts, counters):
    size, first = 20, {}
    for i, x in texts:
        for w in shingles(words(x), size) if len(words(x)) >= size else ():
            first.setdefault(w, i)
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs, size, counters=counters).collect()}
    removed = 0
    for i, x in texts:
        w, gone = words(x), set()
        for a in range(len(w) - size + 1):
            if first[tuple(w[a : a + size])] < i:
                gone.update(range(a, a + size))
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(w), len(gone), " ".join(y for k, y in enumerate(w) if k not in gone))
        removed += len(gone)
    assert removed > 1000


def test_lines(docs, texts):
    holders, sets, seen, want = defaultdict(list), [], set(), {}
    for i, x in texts:
        kept = []
        for line in (x or "").split("\n"):
            s = frozenset(shingles([w for w in re.split(r"[\t\x0b\f\r ]+", line.lower()) if w], 5))
            common = Counter(a for e in s for a in holders[e])
            if not (s in seen or any(180 * n >= 80 * (len(sets[a]) + len(s)) for a, n in common.items())):
                kept.append(line)
            if s and s not in seen:
                seen.add(s)
                sets.append(s)
                for e in s:
                    holders[e].append(len(sets) - 1)
        want[i] = "\n".join(kept)
    got = line_dedup.remove_similar_lines(docs)
    assert got.columns == docs.columns
    assert {r.doc_id: r.text or "" for r in got.collect()} == want


def test_lines_of_repeated_and_missing_ids(spark):
    one, two = (" ".join(f"{x}{i}" for i in range(60)) for x in "ab")
    rows = [(1, one), (1, two), (None, "c d"), (None, None), (2, one + " end"), (3, "new\n" + two + " end"), (4, "C  D\n\n")]
    got = line_dedup.find_similar_lines(spark.createDataFrame(rows, "doc_id BIGINT, text STRING")).collect()
    assert {r.doc_id: (r.n_lines, r.removed_lines) for r in got} == {
        None: (2, []), 1: (2, []), 2: (1, [0]), 3: (2, [1]), 4: (3, [0])}


def test_every_link_between_lines(docs, texts):
    """Classes of equal lines, and for each the number of all classes similar to it, against all pairs."""
    sets, at = {}, defaultdict(list)
    for i, x in texts:
        for number, line in enumerate((x or "").lower().split("\n")):
            tokens = [w for w in re.split(r"[\t\x0b\f\r ]+", line) if w]
            if tokens:
                sets[line] = shingles(tokens, 5)
                at[line].append((i, number))
    links = Counter()
    for a, b in itertools.combinations(sets, 2):
        if 180 * len(sets[a] & sets[b]) >= 80 * (len(sets[a]) + len(sets[b])):
            links.update((a, b))
    want = {place: (at[line][0], links[line]) for line in sets for place in at[line] if links[line] or len(at[line]) > 1}
    got = {(r.doc_id, s.line_no): s for r in line_dedup.find_similar_lines(docs).collect() for s in r.similar_lines}
    first = {}
    for place in sorted(got):
        first.setdefault(got[place].class_id, place)
    assert {place: (first[s.class_id], s.n_links) for place, s in got.items()} == want
    assert max(links.values()) > 2


def test_benchmark_passages(spark, docs):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon"
    changed = item.replace("delta", "DELTA,").replace("kappa", "other").split()
    rows = [(1, f"some words first {item} and after"), (2, " ".join(changed[:18]).upper()), (3, " ".join(item.split()[:8])),
            (4, " ".join(reversed(item.split()))), (5, None), (6, ""), (1, f"some words first {item} and after")]
    mine = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    benchmark = spark.createDataFrame([(9, item), (8, "too short"), (7, None)], "item_id BIGINT, text STRING")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_passages(mine, benchmark).collect()}
    assert set(got) == {(1, 9), (2, 9)}
    assert (got[1, 9].first_word, got[1, 9].n_words, got[1, 9].n_equal) == (3, 20, 20)
    assert decontamination.remove_contaminated(docs, benchmark).count() == docs.count()


def test_altered_and_short_benchmark_items(spark):
    """Every way to replace a fifth of the words of short items (words made up for the test)."""
    rows, items = [], []
    for n, replaced in ((1, 0), (3, 0), (5, 1), (8, 1), (10, 2), (12, 2), (13, 2), (15, 3), (16, 3)):
        words = [f"w{n}x{i}" for i in range(n)]
        items.append((n, " " + " ".join(words)))
        for places in itertools.combinations(range(n), replaced):
            rows.append((len(rows), n, "before " + " ".join("other" if i in places else w for i, w in enumerate(words)) + " after"))
        too_many = ["other" if i % 3 == 0 else w for i, w in enumerate(words)]
        rows.append((len(rows), None, " ".join(too_many)))
    mine = spark.createDataFrame(rows, "doc_id BIGINT, item BIGINT, text STRING")
    benchmark = spark.createDataFrame([*items, (99, " ")], "item_id BIGINT, text STRING")
    got = [(r.doc_id, r.item_id) for r in decontamination.find_passages(mine, benchmark).collect()]
    assert sorted(got) == [(i, n) for i, n, _ in rows if n]


def test_empty_tables(empty):
    assert near_duplicates.near_duplicate_groups(empty).count() == 0
    assert repeated_passages.remove_repeated_passages(empty).count() == 0
    assert line_dedup.remove_similar_lines(empty).count() == 0
    assert decontamination.remove_contaminated(empty, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
