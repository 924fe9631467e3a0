"""Exact k nearest neighbours among binary codes by multi-index hashing.

A code is cut into segments, each with an inverted index of its values.  If two
codes differ in at most d bits, some segment differs in at most d / segments
bits.  A query therefore looks up all segment values within radius 0, 1, 2, ...
and verifies what it finds; after radius r every code within distance
``segments * (r + 1) - 1`` has been seen, so the search ends once the k-th
verified distance is at most that (Norouzi, Punjani and Fleet, "Fast Exact
Search in Hamming Space with Multi-Index Hashing", 2012).

Equal codes are searched once.  Index blocks and query blocks are dealt over
tasks, and the blocks' nearest codes are merged per query.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize, run_path

SEGMENT_BITS = 8
INDEX_BLOCK = 1 << 18
QUERY_BLOCK = 512


def sign_code(vector: str = "embedding", bits: int = 64) -> Column:
    """The signs of a vector's first ``bits`` numbers as a 64-bit code; missing numbers count as not positive."""
    bit = lambda k: F.when(F.get(vector, F.lit(k)) > 0, F.lit(1).cast("long")).otherwise(F.lit(0).cast("long"))
    code = F.lit(0).cast("long")
    for k in range(bits):
        code = code.bitwiseOR(F.shiftleft(bit(k), k))
    return code


_FLIPS = [np.array([sum(1 << b for b in at) for at in combinations(range(SEGMENT_BITS), r)], np.uint8) for r in range(SEGMENT_BITS + 1)]


class SegmentIndex:
    """Multi-index hashing over distinct 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.segments = codes.view(np.uint8).reshape(len(codes), -1)
        self.order = [np.argsort(s, kind="stable") for s in self.segments.T]
        self.starts = [np.searchsorted(s[o], np.arange(257)) for s, o in zip(self.segments.T, self.order, strict=True)]

    def nearest(self, code: np.uint64, weight: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Codes up to the distance at which their weights sum to ``k``, all ties included, and their distances."""
        own = np.array([code]).view(np.uint8)
        seen = np.zeros(len(self.codes), bool)
        at, distance = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius, flips in enumerate(_FLIPS):
            for value, order, starts in zip(own, self.order, self.starts, strict=True):
                values = value ^ flips
                new = np.concatenate([order[starts[v] : starts[v + 1]] for v in values.tolist()])
                new = new[~seen[new]]
                seen[new] = True
                at = np.concatenate([at, new])
                distance = np.concatenate([distance, np.bitwise_count(self.codes[new] ^ code).astype(np.int64)])
            counts = np.bincount(distance, weight[at], 65).cumsum()
            kth = int(np.searchsorted(counts, k))
            if kth <= len(own) * (radius + 1) - 1:
                break
        near = distance <= kth
        return at[near], distance[near]


def _search(k: int):
    def run(block: pa.Table) -> pa.Table:
        query = block["is_query"].to_numpy()
        codes, weight = block["code"].to_numpy().view(np.uint64), block["copies"].to_numpy()
        stored = np.flatnonzero(~query)
        out: list[tuple] = []
        if len(stored):
            index = SegmentIndex(np.ascontiguousarray(codes[stored]))
            for code in codes[query]:
                # One more, for the query itself.
                at, distance = index.nearest(code, weight[stored], k + 1)
                out.append((np.full(len(at), code), index.codes[at], distance))
        cols = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.uint64)] * 2 + [np.zeros(0, np.int64)]
        return pa.table({"query_code": cols[0].view(np.int64), "code": cols[1].view(np.int64), "distance": cols[2].astype(np.int32)})

    return run


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10, index_block: int = INDEX_BLOCK, query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``k`` nearest other vectors of every query by Hamming distance, ties by smaller id.

    ``codes`` and ``queries`` have vec_id and code (64 bits as a long).  Rows without an id
    or code take no part; repeated rows count once.  A query with fewer than ``k`` others
    gets them all.  Returns query_id, rank (from 1), vec_id and distance.
    """
    spark = codes.sparkSession
    rows = codes.where("vec_id is not null and code is not null").select("vec_id", "code").distinct()
    # A code's first k + 1 ids are all that any result can hold; salting keeps a hot code off one task.
    order = lambda *by: Window.partitionBy(*by).orderBy("vec_id")
    first = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(64))).withColumn("n", F.row_number().over(order("code", "part"))).where(F.col("n") <= k + 1)
    first = first.withColumn("n", F.row_number().over(order("code"))).where(F.col("n") <= k + 1).select("code", "vec_id")
    first = materialize(first, run_path(spark, "code_members"))
    distinct = first.groupBy("code").agg(F.count("*").alias("copies"))
    asked = queries.where("vec_id is not null and code is not null").select(F.col("vec_id").alias("query_id"), F.col("code").alias("query_code")).distinct()
    asked = materialize(asked, run_path(spark, "queries"))
    asked_codes = asked.select(F.col("query_code").alias("code")).distinct()
    sizes = (distinct.count() // index_block + 1, asked_codes.count() // query_block + 1)
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    deal = lambda n: F.pmod(F.xxhash64("code", F.lit(7)), F.lit(n)).cast("int")
    stored = distinct.select("code", "copies", F.lit(False).alias("is_query"), deal(sizes[0]).alias("block"), every(sizes[1], "part"))
    sent = asked_codes.select("code", F.lit(0).cast("long").alias("copies"), F.lit(True).alias("is_query"), every(sizes[0], "block"), deal(sizes[1]).alias("part"))
    near = stored.unionByName(sent.select(stored.columns)).groupBy("block", "part").applyInArrow(_search(k), "query_code long, code long, distance int")
    ranked = (
        asked.join(near, "query_code")
        .join(first, "code")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id")))
    )
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")
