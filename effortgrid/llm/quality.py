"""Document quality without hand-made labels.

Several heuristics each vote that a text is good (1), poor (0) or abstain (-1).
Expectation-maximisation estimates how accurate each of them is from how they
agree (Dawid and Skene, 1979), which gives every pattern of votes a probability
of being good.  Those probabilities are the training labels of a linear scorer
over hashed byte trigrams, which then also judges texts the heuristics say
little about.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize, run_path
from .hashing import hashed_trigrams

TRAIN_ROWS = 4_000
BUCKETS = 1 << 16


def _share(part: str, whole: Column) -> Column:
    """Characters of ``text`` that match ``part``, per character of ``whole``."""
    return F.regexp_count("text", F.lit(part)) / F.greatest(whole, F.lit(1))


def _vote(value: Column, good: Column, poor: Column) -> Column:
    return F.when(value.isNull(), -1).when(good, 1).when(poor, 0).otherwise(-1).cast("int")


def heuristic_votes(docs: DataFrame) -> DataFrame:
    """(doc_id, text, votes): one vote per heuristic, in the order of the names below."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.char_length("text")
    measured = text.withColumns({
        "_n": size,
        "_words": F.regexp_count("text", F.lit(r"\S+")),
        "_symbols": _share(r"[#$%&*|<>{}\[\]=~^\\@_+]", size),
        "_capitals": _share(r"\p{Lu}", size),
        "_shouts": _share(r"[!?]{2,}", F.regexp_count("text", F.lit(r"\S+"))),
        "_ends": _share(r"[.!?](?=\s|$)", F.regexp_count("text", F.lit(r"\S+"))),
        "_repeats": _share(r"(?<=\s)(\S+)(?= \1(?:\s|$))", F.regexp_count("text", F.lit(r"\S+"))),
    })
    c = F.col
    votes = F.array(
        _vote(c("_words"), c("_words") >= 50, c("_words") < 5),  # length
        _vote(c("_symbols"), c("_symbols") < 0.01, c("_symbols") > 0.05),  # symbols
        _vote(c("_capitals"), c("_capitals").between(0.002, 0.15), c("_capitals") > 0.4),  # capitals
        _vote(c("_shouts"), c("_shouts") == 0, c("_shouts") > 0.1),  # exclamations
        _vote(c("_ends"), c("_ends").between(0.02, 0.4), (c("_ends") < 0.005) | (c("_ends") > 0.7)),  # sentences
        _vote(c("_n") / F.greatest("_words", F.lit(1)), (c("_n") / F.greatest("_words", F.lit(1))).between(3.5, 13), (c("_n") / F.greatest("_words", F.lit(1))).between(2, 20) == F.lit(False)),  # word length
        _vote(c("_repeats"), c("_repeats") < 0.02, c("_repeats") > 0.2),  # repetition
    )
    return measured.select("doc_id", "text", votes.alias("votes"))


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Probability of "good" for each distinct row of ``votes``, and how often each heuristic votes as it should.

    Texts are good, or poor in one of as many ways as there are heuristics, since each of
    them knows one way and approves of the others.  The second result has two rows: the
    share of good texts that a heuristic calls good, and of its own kind that it calls poor.
    """
    n = votes.shape[1]
    if not len(votes):
        return np.zeros(0), np.zeros((2, n))
    cast, poor = votes >= 0, votes == 0
    # Class 0 is good, class k + 1 is what heuristic k calls poor.
    member = np.column_stack([~poor.any(1), poor]).astype(float)
    member /= member.sum(1, keepdims=True)
    for _ in range(rounds):
        weights = member * counts[:, None]
        share = (weights.sum(0) + 1e-3) / (counts.sum() + 1e-3 * (n + 1))
        rate = np.clip((weights.T @ poor + 1e-2) / (weights.T @ cast + 1), 1e-4, 1 - 1e-4)
        log = np.log(share) + poor @ np.log(rate).T + (cast & ~poor) @ np.log(1 - rate).T
        new = np.exp(log - log.max(1, keepdims=True))
        new /= new.sum(1, keepdims=True)
        if np.abs(new - member).max() < 1e-7:
            break
        member = new
    return member[:, 0], np.stack([1 - rate[0], rate[np.arange(n) + 1, np.arange(n)]])


@dataclass
class QualityModel:
    """Weights of hashed trigrams and a bias, with the estimated accuracy of each heuristic."""

    weights: np.ndarray
    bias: float
    accuracies: np.ndarray


def _fit(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, epochs: int = 60, rate: float = 0.5, penalty: float = 1e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows by full-batch AdaGrad."""
    columns, values = (np.concatenate(x) for x in zip(*rows, strict=True))
    owner = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    w, total, bias, bias_total = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8), 0.0, 1e-8
    for _ in range(epochs):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(owner, values * w[columns], len(rows)) + bias, -30, 30))) - target
        step = np.bincount(columns, values * error[owner], BUCKETS) / len(rows) + penalty * w
        total += step**2
        w -= rate * step / np.sqrt(total)
        bias_total += error.mean() ** 2
        bias -= rate * error.mean() / np.sqrt(bias_total)
    return w, bias


def train_quality(docs: DataFrame, max_rows: int = TRAIN_ROWS) -> QualityModel:
    """Learn from the heuristics' votes on all of ``docs`` (doc_id, text).

    Vote patterns are counted over every document; the linear scorer is fitted on at most
    about ``max_rows`` of them, chosen by a hash.
    """
    spark = docs.sparkSession
    voted = heuristic_votes(docs)
    # Three outcomes for each of seven heuristics: at most 2,187 patterns.
    patterns = materialize(voted.groupBy("votes").count(), run_path(spark, "vote_patterns")).toPandas()
    if patterns.empty:
        return QualityModel(np.zeros(BUCKETS), 0.0, np.zeros((2, 7)))
    votes, counts = np.stack(patterns.votes), patterns["count"].to_numpy(float)
    posterior, accuracies = estimate_accuracies(votes, counts)
    good = {tuple(v): p for v, p in zip(votes.tolist(), posterior, strict=True)}
    share = min(1.0, max_rows / counts.sum())
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < share * (1 << 30))

    def features(batches):
        for batch in batches:
            for _, rows in hashed_trigrams(batch["text"], BUCKETS):
                yield pa.RecordBatch.from_pydict({"columns": [c.astype(np.int32) for c, _ in rows], "values": [v.astype(np.float32) for _, v in rows], "votes": batch["votes"].slice(_, len(rows))})

    train = heuristic_votes(sample).select("text", "votes").mapInArrow(features, "columns array<int>, values array<float>, votes array<int>").toPandas()
    if train.empty:
        return QualityModel(np.zeros(BUCKETS), 0.0, accuracies)
    target = np.array([good[tuple(v)] for v in train.votes])
    weights, bias = _fit(list(zip(train["columns"], train["values"], strict=True)), target)
    return QualityModel(weights, bias, accuracies)


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, keep) of every row: ``score`` from 0 (poor) to 1 (good), ``keep`` at ``threshold`` or above.

    NULL and empty texts have nothing to judge and score 0.
    """

    def score(batches):
        for batch in batches:
            for first, rows in hashed_trigrams(batch["text"], BUCKETS):
                z = np.array([v @ model.weights[c] + model.bias if len(c) else -np.inf for c, v in rows])
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(rows)), pa.array(np.where(np.isneginf(z), 0.0, 1 / (1 + np.exp(-np.clip(z, -700, 700)))))], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
    return scored.withColumn("keep", F.col("score") >= threshold)
