"""Toxicity scores from a learned lexicon, misspelling-tolerant matching and context.

1. Terms that mark toxic documents are learned from labelled documents: whole
   words and word stems of which almost only toxic ones make much use, chosen
   greedily so that each explains documents no earlier term explains.  A short
   list of plain insults is always part of the lexicon.
2. An automaton finds the terms in whole texts, with one edit in longer terms.
3. The words around a hit tell quotation or report from abuse.
4. A logistic model over the counts of hits by kind, and over their number for the
   length of the text, gives the score.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize, run_path
from .term_automaton import TermAutomaton

# Plain English insults, the starting lexicon.
INSULTS = ["idiot", "moron", "imbecile", "stupid", "dumb", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "vermin", "bastard", "coward", "clown"]
# Words of address in English, German, French and Spanish, and words that report what others say.
ADDRESS = {"you", "your", "you're", "u", "du", "dein", "deine", "ihr", "tu", "toi", "vous", "tú", "usted"}
REPORT = {"said", "says", "quote", "quoted", "quotes", "called", "wrote", "word", "term", "sagte", "zitat", "dit", "cita", "dijo"}
QUOTES = "\"“”„«»‘’"
WINDOW_CHARS = 40
TRAIN_ROWS = 20_000
HITS = ["plain", "addressed", "quoted", "misspelt"]
FEATURES = ["any", *HITS, "density"]
# Texts shorter than this count as that long when hits are set against length.
SHORT_TEXT = 200
# Used when there are no labels to learn from.
UNTRAINED = [-3.0, 3.0, 1.0, 1.5, -1.0, -0.5, 0.0]


@dataclass
class ToxicityModel:
    """Lexicon, harmless words and beginnings one edit away from it, and weights (bias first) of FEATURES."""

    words: list[str]
    stems: list[str] = field(default_factory=list)
    harmless: set[str] = field(default_factory=set)
    weights: list[float] = field(default_factory=lambda: list(UNTRAINED))


def _context(text: str, start: int, end: int) -> str:
    """How the term at ``start:end`` is used: quoted, addressed or plain."""
    before, after = text[max(0, start - WINDOW_CHARS) : start], text[end : end + WINDOW_CHARS]
    near = {*re.findall(r"[\w']+", before), *re.findall(r"[\w']+", after)}
    if (any(q in before for q in QUOTES) and any(q in after for q in QUOTES)) or near & REPORT:
        return "quoted"
    return "addressed" if near & ADDRESS else "plain"


def text_features(texts: list[str], automaton: TermAutomaton, harmless: set[str]) -> np.ndarray:
    """FEATURES of lower-cased texts; a misspelt term counts like the right one, and once more as misspelt."""
    counts = np.zeros((len(texts), len(HITS)))
    for hit in automaton.find(texts):
        text = texts[hit.text]
        if not hit.exact:
            if text[hit.start : hit.end] in harmless:
                continue
            counts[hit.text, HITS.index("misspelt")] += 1
        counts[hit.text, HITS.index(_context(text, hit.start, hit.end))] += 1
    density = 1000 * (counts.sum(axis=1) - counts[:, HITS.index("misspelt")]) / np.maximum([len(t) for t in texts], SHORT_TEXT)
    return np.column_stack([counts.any(axis=1), np.log1p(counts), np.log1p(density)])


def _learn_lexicon(train: DataFrame, purity: float, stem_letters: tuple[int, int], share: float) -> tuple[list[str], list[str]]:
    """Words and stems that make up ``share`` of the words of toxic texts of ``train`` (row, text, toxic), and hardly of others."""
    n, toxic = train.agg(F.count("*"), F.sum("toxic")).first()
    if not toxic or toxic == n:
        return [], []
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    # The size is taken before exploding, or it would be counted anew for every word.
    found = train.select("row", "toxic", words.alias("words"), F.size(words).alias("size"))
    found = found.select("row", "toxic", "size", F.explode("words").alias("word")).where(F.char_length("word").between(stem_letters[0], 40))
    found = found.groupBy("row", "toxic", "size", "word").agg(F.count("*").alias("n"))
    stems = [F.struct(F.left("word", F.lit(k)).alias("term"), F.lit(True).alias("stem")) for k in range(stem_letters[0], stem_letters[1] + 1)]
    # A word shorter than a stem stands for that stem once.
    terms = F.array_distinct(F.array(F.struct(F.col("word").alias("term"), F.lit(False).alias("stem")), *stems))
    used = found.select("row", "toxic", "size", "n", F.explode(terms).alias("t")).groupBy("row", "toxic", "size", "t").agg(F.sum("n").alias("n"))
    used = materialize(used.where(F.col("n") >= share * F.col("size")).select("row", "toxic", "t.term", "t.stem"), run_path(train.sparkSession, "used_terms"))
    # A term must be in more toxic texts than chance would give any of this many words.
    least = int(np.ceil(np.log(100.0 * 50 * n) / -np.log(toxic / n))) + 1
    pure = used.groupBy("term", "stem").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    pure = pure.where((F.col("toxic") >= least) & (F.col("toxic") >= purity * F.col("n"))).select("term", "stem")
    # Bounded by the labelled sample: each term is in at least `least` of its toxic texts.
    places = used.where("toxic = 1").join(pure, ["term", "stem"], "left_semi").select("row", "term", "stem").toPandas()
    open_rows = {k: set(rows) for k, rows in places.groupby(["term", "stem"]).row}
    chosen: dict[bool, list[str]] = {False: [], True: []}
    while open_rows:
        # Of terms that explain equally many, whole words come first, then longer stems.
        best = max(open_rows, key=lambda k: (len(open_rows[k]), not k[1], len(k[0]), k[0]))
        covered = open_rows.pop(best)
        if len(covered) < least:
            break
        chosen[bool(best[1])].append(best[0])
        open_rows = {k: left for k, rows in open_rows.items() if len(left := rows - covered) >= least}
    return chosen[False], chosen[True]


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3) -> list[float]:
    """Logistic regression by Newton's method, bias first."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + penalty * np.eye(len(w)), x.T @ (p - y) / len(x) + penalty * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAIN_ROWS, purity: float = 0.8, stem_letters: tuple[int, int] = (4, 7), share: float = 0.01) -> ToxicityModel:
    """Learn a model from ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text).

    At most ``max_rows`` labelled documents are used, chosen by a hash of their id; equal
    texts count once.  A term is learned when it makes up ``share`` of the words of several toxic
    texts, and at least ``purity`` of the texts that use it so much are toxic.  Without usable labels the model is the starting lexicon with fixed weights.
    """
    spark = docs.sparkSession
    sample = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    train = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null")
    train = train.groupBy(F.xxhash64("text").alias("row")).agg(F.first("text").alias("text"), F.max("toxic").cast("long").alias("toxic"))
    train = materialize(train, run_path(spark, "toxicity_sample"))
    words, stems = _learn_lexicon(train, purity, stem_letters, share)
    model = ToxicityModel(sorted({*INSULTS, *words}), sorted(set(stems)))
    automaton = TermAutomaton(model.words, model.stems)

    def misspelt(batches):
        for batch in batches:
            texts = [t.lower() for t in batch["text"].to_pylist()]
            found = {texts[hit.text][hit.start : hit.end] for hit in automaton.find(texts) if not hit.exact}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(found), pa.string())], names=["word"])

    def count(batches):
        for batch in batches:
            x = text_features([t.lower() for t in batch["text"].to_pylist()], automaton, model.harmless)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.float64())), batch["toxic"]], names=["x", "toxic"])

    # Both results are bounded by the labelled sample.
    model.harmless = {row["word"] for row in train.where("toxic = 0").select("text").mapInArrow(misspelt, "word string").distinct().collect()}
    seen = train.mapInArrow(count, "x array<double>, toxic long").toPandas()
    if seen.toxic.nunique() == 2:
        model.weights = _fit(np.stack(seen.x), seen.toxic.to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; 0 to 1, NULL and empty texts as texts without hits."""
    weights = np.array(model.weights)

    def score(batches):
        automaton = TermAutomaton(model.words, model.stems)
        for batch in batches:
            texts = [(t or "").lower() for t in batch["text"].to_pylist()]
            x = text_features(texts, automaton, model.harmless)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(1 / (1 + np.exp(-(weights[0] + x @ weights[1:]))))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents scored at or above ``threshold``; rows without an id stay."""
    toxic = score_toxicity(docs, train_toxicity(docs, labels)).where(F.col("score") >= threshold)
    return docs.join(toxic.select("doc_id").distinct(), "doc_id", "left_anti")
