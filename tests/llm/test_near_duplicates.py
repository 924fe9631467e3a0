"""Near-duplicate components against all pairs, and the search behind them."""

from __future__ import annotations

import random

import numpy as np
import pytest

from effortgrid.llm.near_duplicates import drop_near_duplicates, near_duplicate_components
from effortgrid.llm.occurrence_search import InvertedLists


def _sets(texts, size):
    out = {}
    for i, text in texts:
        words = (text or "").lower().split()
        out[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} if words else set()
    return out


def _components(sets, percent):
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if a != b and both and 100 * both >= percent * len(sets[a] | sets[b]) and label[a] != label[b]:
                    label[a] = label[b] = min(label[a], label[b])
                    changed = True
    return label


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, chains of small edits, shared passages and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    shared = [word() for _ in range(60)]
    rows = [(0, None), (1, ""), (2, "  \n"), (3, "one two"), (4, "ONE  two"), (5, "one two three")]
    for family in range(4):
        base = [word() for _ in range(120)]
        for _ in range(9):
            rows.append((len(rows), " ".join(base)))
            base = list(base)
            base[rng.randrange(len(base))] = word()
    rows += [(len(rows) + k, " ".join(shared + [word() for _ in range(40)])) for k in range(8)]
    return rows


@pytest.mark.parametrize(("size", "percent", "shard_tokens", "pivots"), [(4, 85, 400_000, 2048), (5, 80, 500, 2)])
def test_components_equal_all_pairs(spark, texts, size, percent, shard_tokens, pivots):
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "'x' AS label", "1 AS n_shingles")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_components(docs, size, percent, shard_tokens, pivots).collect()}
    sets = _sets(texts, size)
    label = _components(sets, percent)
    assert got == {i: (len(s), label[i]) for i, s in sets.items()}


def test_one_of_each_group_stays(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    label = _components(_sets(texts, 5), 80)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(label.values())


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_occurrence_search_equals_counting():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.zipf(1.3, 40) % 200).astype(np.uint64) for _ in range(80)]
    index = InvertedLists(np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])]))
    for query in sets[:30]:
        for least in (1, 3, len(query)):
            common = [len(np.intersect1d(query, s)) for s in sets]
            found, counts = index.sharing(query, least)
            assert dict(zip(found.tolist(), counts.tolist())) == {k: n for k, n in enumerate(common) if n >= least}
