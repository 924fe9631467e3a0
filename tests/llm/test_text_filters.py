"""Line dedup, decontamination, licenses, toxicity and quality on texts made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from effortgrid.llm.decontamination import MASKS, benchmark_overlaps, longest_overlap, without_benchmark_passages
from effortgrid.llm.licenses import ANCHORS, PHRASES, detect_licenses, license_summary, signature_rules
from effortgrid.llm.line_dedup import LineRuns, index_lines, without_indexed_lines, without_repeated_lines
from effortgrid.sources.tables import run_path
from effortgrid.llm.quality import score_quality, train_quality
from effortgrid.llm.term_automaton import TermAutomaton
from effortgrid.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity, without_toxic

DOCS = "doc_id long, text string"
RNG = random.Random(11)


def _words(n):
    return [RNG.choice("bcdfgklmnprstv") + RNG.choice("aeiou") + RNG.choice("bdklmnrst") + RNG.choice(["", "en", "ung", "ly"]) for _ in range(n)]


def test_line_dedup_equals_counting(spark):
    common = ["  " + "Shared Line " * 5, "short", "almost shared " * 4]
    rows = [(i, "\n".join([" ".join(_words(12)), common[0].upper() if i % 2 else common[0], "short", *([common[2]] if i < 4 else []), common[0]])) for i in range(12)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (None, common[0])]
    got = {r.doc_id: r for r in without_repeated_lines(spark.createDataFrame(rows, DOCS).withColumn("n_lines", F.lit("old")), batches=3).collect()}
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 40:
                holders.setdefault(key(line), set()).add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_benchmark_passages_with_replaced_words(spark):
    item, short = _words(40), _words(7)
    changed = [w if k % 13 != 5 else "other" for k, w in enumerate(item)]
    texts = {
        1: [*_words(300), *item, *_words(50)], 2: [*_words(30), *changed, *_words(30)], 3: _words(400), 4: item[:20],
        5: [*_words(20), *short, *_words(9)], 6: [*_words(30), *item[:6], *_words(30)],
    }
    rows = [(i, " ".join(w).upper() if i == 2 else ", ".join(w)) for i, w in texts.items()] + [(7, None), (8, ""), (None, " ".join(item))]
    docs = spark.createDataFrame(rows, DOCS).withColumn("words", F.lit(1))
    bench = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, " ".join(short)), (3, None), (4, "the")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(docs, bench).collect()}
    assert set(found) == {(1, 1), (2, 1), (4, 1), (5, 2)}
    assert (found[1, 1].doc_word, found[1, 1].n_same, found[1, 1].coverage) == (300, 40, 1.0)
    assert {r.doc_id for r in without_benchmark_passages(docs, bench).collect()} == {3, 6, 7, 8, None}
    assert benchmark_overlaps(docs, bench.limit(0)).count() == 0


def test_passages_with_a_fifth_replaced(spark):
    sizes = {1: 60, 2: 15, 3: 12, 4: 7, 5: 15}
    items = {i: _words(n) for i, n in sizes.items()}
    replaced = {1: range(4, 60, 5), 2: [3], 3: [2, 8], 4: [3], 5: [2, 5, 8, 11]}
    docs = [(i, " ".join([*_words(50), *("other" if k in replaced[i] else w for k, w in enumerate(words)), *_words(50)])) for i, words in items.items()]
    bench = [(i, " ".join(words)) for i, words in items.items()]
    found = benchmark_overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame(bench, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.n_same) for r in found} == {(1, 1, 48), (2, 2, 14), (3, 3, 10), (4, 4, 6)}


def test_longest_overlap_equals_trying_all():
    for _ in range(200):
        same = [RNG.random() < 0.8 for _ in range(RNG.randrange(1, 30))]
        tried = [sum(same[a:b]) for a in range(len(same)) for b in range(a + 1, len(same) + 1) if 100 * sum(same[a:b]) >= 80 * (b - a)]
        start, end = longest_overlap(np.array(same), 80)
        assert sum(same[start:end]) == max(tried, default=0) and 100 * sum(same[start:end]) >= 80 * (end - start)


@pytest.mark.parametrize("n", range(5, 26))
def test_masks_meet_every_allowed_replacement(n):
    masks = MASKS[max(k for k in MASKS if k <= n)]
    places = [{at + k for k, used in enumerate(m) if used == "1"} for m in masks for at in range(n - len(m) + 1)]
    assert all(any(p.isdisjoint(gone) for p in places) for gone in combinations(range(n), n // 5))


def test_license_phrases_and_signatures(spark):
    rows = [
        (1, "x Under the MIT-License. under the mit license"), (2, "Apache License, Version 2.0; cc-by-nc"), (3, None), (4, ""), (5, "mit license under the"),
        (6, "Licensed under the GNU Lesser General Public License version 2.1"), (7, "SPDX-License-Identifier: MPL-2.0"), (8, "nothing here"),
    ]
    got = {r.doc_id: r for r in license_summary(spark.createDataFrame(rows, DOCS)).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (9, 2, 1, 5, "mit")
    assert (got[2].n_base, got[2].base_labels, got[2].labels) == (2, "apache-2,cc-by-nc", "apache-2,cc-by-nc")
    assert [(got[i].n_words, got[i].n_base, got[i].first_word, got[i].labels, got[i].score) for i in (3, 4, 8)] == [(0, 0, None, "", 0.0)] * 2 + [(2, 0, None, "", 0.0)]
    assert (got[5].base_labels, got[5].labels) == ("", "mit")
    assert (got[6].labels, got[7].labels, got[7].score) == ("lgpl-2.1", "mpl-2", 1.0)
    assert len(signature_rules()) >= 200 and set(PHRASES.values()) <= {r[0] for r in signature_rules()}
    places = detect_licenses(spark.createDataFrame(rows[5:6], DOCS)).first().licenses
    assert [(p.start, p.end) for p in places] == [(0, 10)]


def _alternatives(pattern):
    """Texts that ``pattern`` matches: every branch, with and without each optional part; one character per class."""

    def texts(items):
        return ["".join(x) for x in product(*(one(str(kind), value) for kind, value in items))]

    def one(kind, value):
        if kind == "LITERAL":
            return [chr(value)]
        if kind == "IN":
            return [chr(value[0][1] if str(value[0][0]) == "LITERAL" else value[0][1][0])]
        if kind == "BRANCH":
            return [x for branch in value[1] for x in texts(branch)]
        if kind == "SUBPATTERN":
            return texts(value[-1])
        if kind == "MAX_REPEAT":
            return ([""] if value[0] == 0 else []) + texts(value[2])
        assert kind in ("ASSERT", "ASSERT_NOT"), kind
        return [""]

    return texts(re._parser.parse(pattern))


def test_every_license_match_passes_its_keywords():
    for label, _, _, keyword, pattern in signature_rules():
        for text in _alternatives(pattern):
            assert keyword in f" {text} " and any(a in f" {text} " for a in ANCHORS), (label, text)


def test_style_licenses(spark):
    rows = [(1, "BSD-style license"), (2, "an MIT-style license"), (3, "MIT/X11 License"), (4, "MIT No Attribution"), (5, "mit dem BSD")]
    assert {r.doc_id: r.labels for r in license_summary(spark.createDataFrame(rows, DOCS)).collect()} == {1: "bsd", 2: "mit", 3: "mit", 4: "mit-0", 5: ""}


def test_terms_with_one_edit():
    found = TermAutomaton(["idiot", "scum"], ["vequ"]).find(["an idiot idot idiott xdiot idoit scum scu vequtra", "", "x" * 30])
    assert [(h.start, h.end - h.start, h.exact) for h in found if h.text == 0] == [(3, 5, True), (9, 4, False), (14, 6, False), (21, 5, False), (33, 4, True), (42, 4, True)]


def test_toxicity_learns_terms(spark):
    # "zorkil" stands for an unknown insult.
    rows = [(i, " ".join([*_words(40), *(["zorkil" + RNG.choice("abcde")] if i % 4 == 0 else []), *_words(10)])) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "You idiot!"), (902, "you idiiot")], DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert all((score[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert score[900] < 0.5 <= score[901]
    assert train_toxicity(docs, labels.limit(0)) == ToxicityModel(model.words) or not model.stems
    kept = {r.doc_id for r in without_toxic(docs, labels).collect()}
    assert {1, 2, 3, 900} <= kept and not {0, 4, 901} & kept


def test_misspelt_stems():
    automaton = TermAutomaton(["idiot"], ["zorkil"])  # a made-up stem
    found = lambda text: [(text[h.start : h.end], h.exact) for h in automaton.find([text])]
    assert found("zorkilung zorkil idiot") == [("zorkil", True), ("zorkil", True), ("idiot", True)]
    assert found("zorkkilung zokilung zorkxlung zrokilung orkilung zorki") == [("zorkki", False), ("zokilu", False), ("zorkxl", False), ("zorki", False)]


def test_toxicity_counts_use_for_length(spark):
    # "zorkil" stands for an unknown insult: harmless texts use it once, toxic ones all the time.
    use = lambda i: ["zorkil" + RNG.choice("abcde") for _ in range(12 if i % 4 == 0 else 1)]
    rows = [(i, " ".join([*_words(150), *use(i), *_words(150)])) for i in range(400)]
    misspelt = [(900, " ".join([*_words(150), *["zorkkila"] * 12, *_words(150)]))]
    docs = spark.createDataFrame([*rows, *misspelt], DOCS)
    model = train_toxicity(docs, spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int"))
    score = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    assert model.stems == ["zorkil"] and all((score[i] >= 0.5) == (i % 4 == 0) for i in range(400))
    assert score[900] >= 0.5


def test_quality_separates_junk(spark):
    good = lambda: ". ".join(" ".join(_words(12)).capitalize() for _ in range(8)) + "."
    junk = [lambda: " ".join(w + RNG.choice(["%%%", "$$$", "&&&"]) for w in _words(90)), lambda: " ".join(w.upper() + "!!" for w in _words(90)), lambda: "Buy " * 90]
    rows = [(i, junk[i % 3]() if i % 5 == 0 else good()) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], DOCS)
    scored = {r.doc_id: r for r in score_quality(docs, train_quality(docs)).collect()}
    wrong = [i for i in range(400) if scored[i].keep != (i % 5 != 0)]
    assert len(wrong) <= 8
    assert scored[900].score == scored[901].score == 0.0
    assert score_quality(docs.limit(0), train_quality(docs.limit(0))).count() == 0


def test_license_versions_and_short_names(spark):
    expected = {
        "Apache License, Version 1.0": "apache-1", "Apache License 1.1": "apache-1.1", "the Apache License": "apache-2", "Apache License v2": "apache-2", "Apache 2.0": "apache-2",
        "Mozilla Public License 1.0": "mpl-1", "Mozilla Public License, v. 2.0": "mpl-2", "MPL 2.0": "mpl-2", "Artistic License 1.0": "artistic-1", "Affero General Public License version 1": "agpl-1",
        "AGPLv3": "agpl-3", "LGPL v3": "lgpl-3", "GNU LGPL 2.1": "lgpl-2.1", "MIT licensed": "mit", "GNU GPL": "gpl", "GPLv2": "gpl-2",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    }
    rows = [(k, f"See {text} for more.") for k, text in enumerate(expected)]
    got = {r.doc_id: r.labels for r in license_summary(spark.createDataFrame(rows, DOCS)).collect()}
    assert {text: got[k] for k, text in enumerate(expected)} == expected


def test_line_index_lasts(spark):
    # Made-up deliveries; later ones have higher ids and repeat earlier lines.
    def line(k):
        return f"A line that is long enough to count, number {k}, and more"

    deliveries = [[(d * 100 + i, "\n".join([line(i % 7), line(100 + i % (d + 2)), f"short {i}", line(1000 * d + i)])) for i in range(20)] for d in range(5)]
    root = run_path(spark, "line_index")
    for rows in deliveries:
        index_lines(spark.createDataFrame(rows, DOCS), LineRuns(spark, 5, runs_per_level=2, root=root))
    docs = spark.createDataFrame([r for rows in deliveries for r in rows], DOCS)
    got = sorted(map(tuple, without_indexed_lines(docs, LineRuns(spark, 5, root=root)).collect()))
    assert got == sorted(map(tuple, without_repeated_lines(docs).collect())) and sum(r[3] for r in got) > 100
