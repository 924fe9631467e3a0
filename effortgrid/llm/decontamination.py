"""Search for benchmark passages in training documents by spaced seeds.

A seed hashes the words of a window at the positions a mask marks and ignores
the others, so a passage is found although words in it were replaced.  Seeds of
both sides are joined; around every hit the words of document and benchmark
item are compared along the same alignment.

The documents' seeds are first tested against a bit filter of fixed size built
from the benchmark's seeds, so that only hits, with the words around them,
leave the scan.  A larger benchmark lets more false hits through to the join,
which removes them.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize, run_path
from .hashing import PLAIN_WORDS, hashed_words, long_lists, mix

# Masks by the least number of words of the items they serve.  1: the word counts, 0: it may differ.
# Wherever a fifth of the words of a shorter item was replaced, or of a stretch of 12 to 29 words of
# which 12 agree, one of the masks meets agreeing words only.  Longer stretches hold such a shorter one.
MASKS = {
    5: ("1111", "11011", "10111", "11101"),
    10: ("1110111", "110100111", "1111101", "10011111", "1101010011"),
    15: ("1110010111", "11111011", "1110001000111", "11011000111", "1101010010011", "110111000011"),
}
FILTER_BITS = 1 << 27
MIN_WORDS = min(MASKS)
# Words kept on both sides of a seed, so that the stretch it was found in is whole.
MARGIN = 30


def _seeds(hashes: np.ndarray, owner: np.ndarray, masks: tuple[str, ...]):
    """For each mask, the starts of its windows inside one text and the windows' seeds."""
    for mask in masks:
        n = len(hashes) - len(mask) + 1
        if n <= 0:
            continue
        starts = np.flatnonzero(owner[:n] == owner[len(mask) - 1 :])
        seed = np.full(len(starts), int(mask, 2), np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                seed = seed * np.uint64(0x9E3779B97F4A7C15) + hashes[starts + k]
        yield starts, mix(seed).view(np.int64)


def _item_words(batches):
    for batch in batches:
        for words in hashed_words(batch["text"], PLAIN_WORDS):
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"].slice(words.first, len(words)), long_lists(words.hashes, words.bounds)], names=["item_id", "words"]
            )


def _item_seeds(masks):
    def run(batches):
        for batch in batches:
            lists = batch["words"]
            sizes = lists.value_lengths().to_numpy()
            owner, hashes = np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy().view(np.uint64)
            first = np.concatenate([[0], np.cumsum(sizes)])
            for starts, seeds in _seeds(hashes, owner, masks):
                of = owner[starts]
                yield pa.RecordBatch.from_arrays(
                    [batch["item_id"].take(pa.array(of)), pa.array((starts - first[of]).astype(np.int32)), pa.array(seeds)], names=["item_id", "item_at", "seed"]
                )

    return run


def _document_regions(masks, bits: Broadcast, margin: int):
    """Stretches of a document's words around seeds that pass the filter, and those seeds."""

    def passes(seeds):
        slot = seeds.view(np.uint64) & np.uint64(FILTER_BITS - 1)
        return (bits.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1

    def run(batches):
        for batch in batches:
            for words in hashed_words(batch["text"], PLAIN_WORDS):
                owner = np.repeat(np.arange(len(words)), np.diff(words.bounds))
                found = [(s[hit], x[hit]) for s, x in _seeds(words.hashes, owner, masks) if (hit := passes(x)).any()]
                if not found:
                    continue
                starts, seeds = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(starts, kind="stable")
                starts, seeds = starts[order], seeds[order]
                cut = np.flatnonzero((np.diff(starts) > margin) | (np.diff(owner[starts]) != 0)) + 1
                edges = np.concatenate([[0], cut, [len(starts)]])
                of = owner[starts[edges[:-1]]]
                low = np.maximum(starts[edges[:-1]] - margin, words.bounds[of])
                high = np.minimum(starts[edges[1:] - 1] + 2 * margin, words.bounds[of + 1])
                places = (starts - np.repeat(low, np.diff(edges))).astype(np.int32)
                stretch = np.concatenate([words.hashes[a:b] for a, b in zip(low, high, strict=True)])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(of + words.first)),
                        pa.array(low - words.bounds[of]),
                        long_lists(stretch, np.concatenate([[0], np.cumsum(high - low)])),
                        pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(places)),
                        long_lists(seeds, edges),
                    ],
                    names=["doc_id", "region_at", "words", "places", "seeds"],
                )

    return run


def longest_overlap(same: np.ndarray, percent: int) -> tuple[int, int]:
    """Start and end of the stretch with the most agreeing words of which at least ``percent`` of 100 agree."""
    # A stretch holds the share when this sum is at its end no lower than at its start.
    total = np.concatenate([[0], np.cumsum(np.where(same, 100 - percent, -percent))])
    first = np.searchsorted(-np.minimum.accumulate(total), -total)
    agreeing = np.concatenate([[0], np.cumsum(same)])
    end = int(np.argmax(agreeing - agreeing[first]))
    inside = np.flatnonzero(same[first[end] : end]) + first[end]
    return (int(inside[0]), int(inside[-1]) + 1) if len(inside) else (0, 0)


def _overlaps(percent: int):
    """The longest overlap of a document and an item along each alignment."""

    def run(batches):
        for batch in batches:
            rows = []
            for doc, region_at, words, item_id, item, shift in zip(*(batch[c].to_pylist() for c in ("doc_id", "region_at", "words", "item_id", "item", "shift")), strict=True):
                a, b = max(0, shift), min(len(words), shift + len(item))
                same = np.array(words[a:b], np.int64) == np.array(item[a - shift : b - shift], np.int64)
                start, end = longest_overlap(same, percent)
                rows.append((doc, item_id, region_at + a + start, a - shift + start, end - start, int(same[start:end].sum()), len(item)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 7)],
                names=["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_same", "item_words"],
            )

    return run


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_overlap: int = 12, percent: int = 80) -> DataFrame:
    """Documents that hold passages of benchmark items, one row per document and item.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored.  Words are runs of letters and digits, compared in lower case.  An overlap counts when at
    least ``min_overlap`` words of one stretch agree and at most a fifth of the stretch was
    replaced (``percent``); of a shorter item that share of all its words is enough.  The seeds
    find every such overlap for the given defaults and stricter values.  Items of fewer than five words
    are phrases rather than passages and match nothing; so do NULL and empty texts and rows
    without an id.  Repeated rows yield one row.

    Returns doc_id, item_id, doc_word and item_word (where the longest overlap starts),
    n_words (its length), n_same (agreeing words) and coverage (their share of the item).
    """
    spark = docs.sparkSession
    items = materialize(benchmark.where("item_id is not null").select("item_id", F.lower("text").alias("text")).distinct().mapInArrow(_item_words, "item_id long, words array<long>"), run_path(spark, "items"))
    lengths = sorted(MASKS)
    least = F.array_max(F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.size("words")))
    used = sorted(r[0] for r in items.select(least.alias("n")).where("n is not null").distinct().collect())
    masks = tuple(m for n in used for m in MASKS[n])
    seeds = reduce(DataFrame.unionByName, (items.where(least == n).mapInArrow(_item_seeds(MASKS[n]), "item_id long, item_at int, seed long") for n in used or lengths[:1]))
    seeds = materialize(seeds.distinct(), run_path(spark, "item_seeds"))
    # As unsigned numbers: the slot of a negative seed counts from 2**64.
    slot = F.pmod(F.col("seed"), F.lit(FILTER_BITS))
    filled = seeds.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(seed, {FILTER_BITS}) & 63))")).alias("bits"))
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    for at, value in filled.collect():  # at most FILTER_BITS / 64 rows
        bits[at] = value
    regions = docs.where("doc_id is not null").select("doc_id", F.lower("text").alias("text")).mapInArrow(
        _document_regions(masks, spark.sparkContext.broadcast(bits.view(np.uint64)), MARGIN), "doc_id long, region_at long, words array<long>, places array<int>, seeds array<long>"
    )
    regions = materialize(regions, run_path(spark, "regions"))
    hits = regions.select("doc_id", "region_at", F.explode(F.arrays_zip("places", "seeds")).alias("h"))
    hits = hits.select("doc_id", "region_at", F.col("h.places").alias("at"), F.col("h.seeds").alias("seed"))
    aligned = hits.join(seeds, "seed").select("doc_id", "region_at", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    compared = (
        aligned.join(items.withColumnRenamed("words", "item"), "item_id")
        .join(regions.select("doc_id", "region_at", "words"), ["doc_id", "region_at"])
        .select("doc_id", "region_at", "words", "item_id", "item", "shift")
        .mapInArrow(_overlaps(percent), "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_same long, item_words long")
    )
    best = (
        compared.where(F.col("n_same") >= F.least(F.lit(min_overlap), F.ceil(F.col("item_words") * percent / 100)))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("n_same", (-F.col("doc_word")).alias("before"), "item_word", "n_words", "item_words")).alias("b"))
    )
    return best.select(
        "doc_id", "item_id", (-F.col("b.before")).alias("doc_word"), "b.item_word", "b.n_words", "b.n_same", (F.col("b.n_same") / F.col("b.item_words")).alias("coverage")
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold benchmark passages; rows without an id stay."""
    return docs.join(benchmark_overlaps(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
