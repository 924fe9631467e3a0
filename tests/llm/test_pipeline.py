"""The whole corpus pipeline over a small folder of tables made up for the test."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _write(spark, folder, docs, benchmark, labels):
    tables = {"documents": (docs, DOCS), "benchmark": (benchmark, "item_id long, text string"), "labels": (labels, "doc_id long, quality int, toxic int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def words():
    rng = random.Random(4)
    letters = "abcdefghilmnoprstuv"
    vocabulary = ["".join(rng.choice(letters) for _ in range(rng.randrange(3, 9))) for _ in range(4000)]
    return lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))


def test_stages_take_effect(spark, scratch_dir, words):
    shared, item = words(20), words(25)
    texts = {k: f"{words(200)}\n{shared}" for k in range(20)}
    texts |= {20: texts[3], 21: texts[3] + " end", 22: f"{words(40)} {item} {words(40)}", 23: f"You are a pathetic worthless idiot, you stupid moron. {words(20)}"}
    texts |= {24: None, 25: "", 26: words(200_000)}
    rows = [(k, t, "en" if k % 2 else None, "web", None if t is None else len(t)) for k, t in texts.items()] + [(5, texts[5], "en", "web", len(texts[5]))]
    folder = _write(spark, os.path.join(scratch_dir, "corpus"), rows, [(1, item), (2, None)], [(23, 0, 1), (0, 1, 0), (1, 1, 0)])
    docs = corpus_pipeline.read_table(spark, folder, "documents")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), corpus_pipeline.run_path(spark, "stage"))
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(texts) - set(kept["toxicity"]) == {23}
    # The last document with the line keeps it; in document 21 the line goes on and is another one.
    assert {k for k, t in kept["line dedup"].items() if shared in (t or "")} == {20, 21}
    assert len({3, 20, 21} & set(kept["near duplicates"])) == 1 and {*range(3), *range(4, 20), 26} <= set(kept["near duplicates"])
    assert set(kept["near duplicates"]) - set(kept["decontamination"]) == {22}
    assert kept["decontamination"][26] == texts[26]
    mixed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert mixed and mixed <= set(kept["decontamination"])


def test_empty_tables(spark, scratch_dir):
    folder = _write(spark, os.path.join(scratch_dir, "empty_corpus"), [], [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
