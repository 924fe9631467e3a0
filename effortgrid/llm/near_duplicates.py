"""Near-duplicate documents: an exact Jaccard join on word shingles.

Two documents link when ``100 * |A & B| >= percent * |A | B|`` for their sets of
word shingles.  The job finds every link's component without listing all pairs
of copies:

1. Documents with equal sets form a class, which its smallest id represents.
2. A document can only link if enough of its smallest-hashed shingles occur in
   another class (prefix filter).  Most documents end here.
3. The rest are grouped by their rarest shared shingles; no link crosses groups.
4. Pivots of each group search its inverted lists for sets with the required
   overlap (:mod:`.occurrence_search`).  Jaccard distance obeys the triangle
   inequality, so a document linked to a pivot can only have links to documents
   within twice the distance of that pivot.  Only documents not yet accounted
   for are pivots of the next round, so a very large group of near copies takes a
   few rounds of pivots, not all pairs.

Every document takes part, whatever its length and however common its shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..sources.tables import materialize, run_path
from .hashing import SPACED_WORDS, hashed_words, long_lists, mix
from .occurrence_search import InvertedLists

SHARD_TOKENS = 400_000
PIVOTS = 2_048


def _misses(n, percent: int):
    """How many of its ``n`` shingles a document's link partner may lack."""
    return n - (n * percent + 99) // 100


def _surplus(n, percent: int):
    """Shared shingles asked for among the smallest-hashed ones of a set of ``n``."""
    return _misses(n, percent) // 2 + 1


def _shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for words in hashed_words(texts, SPACED_WORDS):
        hashes, bounds = words.shingles(size)
        yield words.first, [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _lists(sets: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    return long_lists(np.concatenate([*sets, np.zeros(0, np.uint64)]), bounds)


def shingle_signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the set and its smallest-hashed shingles."""

    def sign(batches):
        for batch in batches:
            for first, sets in _shingle_sets(batch["text"], size):
                n = np.array([len(s) for s in sets], np.int64)
                low = [s[: _misses(len(s), percent) + _surplus(len(s), percent)] for s in sets]
                sums = [[np.sum(f(s), dtype=np.uint64) for s in sets] for f in (mix, lambda s: mix(s ^ np.uint64(0x5851F42D4C957F2D)))]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, len(sets)), pa.array(n), *(pa.array(np.array(x, np.uint64).view(np.int64)) for x in sums), _lists(low)],
                    names=["doc_id", "n_shingles", "print_a", "print_b", "low"],
                )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n_shingles long, print_a long, print_b long, low array<long>")


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """Per document its whole set of shingle hashes, ascending as unsigned numbers."""

    def sets_of(batches):
        for batch in batches:
            for first, sets in _shingle_sets(batch["text"], size):
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(sets)), _lists(sets)], names=["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(sets_of, "doc_id long, tokens array<long>")


def _linkable(signed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Ids of class representatives that share enough small shingles with other classes."""
    small = signed.select("doc_id", "n_shingles", "print_a", F.explode("low").alias("token"))
    shared = small.groupBy("token").agg(F.min("print_a").alias("a"), F.max("print_a").alias("b")).where("a <> b")
    least_n = F.floor((F.col("n_shingles") * percent + 99) / 100)
    found = small.join(shared.select("token"), "token", "left_semi").groupBy("doc_id", "n_shingles").count()
    misses = least_n - F.floor((least_n * percent + 99) / 100)
    return (
        found.where(F.col("count") >= F.floor(misses / 2) + 1)
        .select("doc_id")
        .join(classes.select(F.col("representative").alias("doc_id")), "doc_id", "left_semi")
    )


def _candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, group): documents that may link, directly or through others, share a group."""
    spark = sets.sparkSession
    tokens = sets.select("doc_id", F.size("tokens").cast("long").alias("n"), F.explode("tokens").alias("token"))
    frequency = tokens.groupBy("token").agg(F.count("*").alias("in_docs")).where("in_docs > 1")
    # Shingles of one document only would come first among its rarest, and link nothing.
    ranked = (
        tokens.join(frequency, "token")
        .groupBy("doc_id", "n")
        .agg(F.sort_array(F.collect_list(F.struct("in_docs", "token"))).alias("common"))
        .withColumn("take", F.col("n") - F.floor((F.col("n") * percent + 99) / 100) + 1 - (F.col("n") - F.size("common")))
        .where("take > 0")
        .select("doc_id", F.explode(F.expr("slice(common, 1, int(take))")).alias("c"))
        .select("doc_id", F.col("c.token").alias("token"))
    )
    ranked = materialize(ranked, run_path(spark, "rare_shingles"))
    hubs = ranked.groupBy("token").agg(F.min("doc_id").alias("v"), F.count("*").alias("k")).where("k > 1")
    edges = ranked.join(hubs, "token").select(F.col("doc_id").alias("u"), "v").distinct()
    return connected_components(edges).select(F.col("id").alias("doc_id"), F.col("label").alias("group"))


def _smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that the links ``a``-``b`` lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _search(percent: int):
    """Search one shard's inverted lists for sets near each of its pivots.

    Links come back as one edge per linked document.  Documents near a pivot that no link
    joins to it are listed too where their group has documents that are not pivots yet.
    """
    reach = max(1, 2 * percent - 100)

    def run(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id").combine_chunks()
        lists = shard["tokens"].combine_chunks()
        bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        values = lists.flatten().to_numpy().view(np.uint64)
        doc, group, pivot, more = (shard[c].to_numpy() for c in ("doc_id", "group", "is_pivot", "more_to_come"))
        kept = np.flatnonzero(~pivot)
        sizes = np.diff(bounds)
        part = np.concatenate([*(values[bounds[r] : bounds[r + 1]] for r in kept), values[:0]])
        index = InvertedLists(part, np.concatenate([[0], np.cumsum(sizes[kept])]))
        ids, node = np.unique(doc, return_inverse=True)
        found_near: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for row in np.flatnonzero(pivot):
            n = int(sizes[row])
            least = reach if more[row] else percent
            found, common = index.sharing(values[bounds[row] : bounds[row + 1]], max(1, -(-n * least // 100)))
            at = kept[found]
            union = n + sizes[at] - common
            near = (100 * common >= least * union) & (group[at] == group[row]) & (doc[at] != doc[row])
            found_near.append((np.full(near.sum(), node[row]), node[at[near]], (100 * common >= percent * union)[near]))
        a, b, linked = (np.concatenate([*(x[k] for x in found_near), np.zeros(0, np.int64)]).astype(np.int64) for k in range(3))
        joined = linked > 0
        label = _smallest_linked(len(ids), a[joined], b[joined])
        member = np.flatnonzero(label != np.arange(len(ids)))
        ring = ~joined & (label[a] != label[b])
        # Pivots of one component say the same about a document near them.
        ring = np.unique(np.column_stack([label[a[ring]], b[ring]]), axis=0)
        return pa.table({
            "pivot": ids[np.concatenate([label[member], ring[:, 0]])],
            "doc_id": ids[np.concatenate([member, ring[:, 1]])],
            "linked": np.concatenate([np.ones(len(member), bool), np.zeros(len(ring), bool)]),
        })

    return run


def _pivot_rounds(sets: DataFrame, percent: int, shard_tokens: int, pivots: int) -> DataFrame:
    """Edges (u, v) that connect exactly what the links between ``sets`` (doc_id, tokens, group) connect."""
    spark = sets.sparkSession
    pending, searched, done = sets.select("doc_id", "group"), None, None
    weight = sets.groupBy("group").agg(F.sum(F.size("tokens")).alias("weight"))
    weight = materialize(weight, run_path(spark, "group_weights"))
    packs = int(weight.agg(F.sum("weight")).first()[0] or 0) // shard_tokens + 1
    # Small groups share shards; a large group spreads over shards of its own.
    weight = weight.select(
        "group", F.when(F.col("weight") > shard_tokens, F.ceil(F.col("weight") / shard_tokens)).otherwise(0).cast("int").alias("parts")
    )
    pack = F.when(F.col("parts") == 0, F.pmod(F.xxhash64("group"), F.lit(packs)))
    shard = lambda part: F.coalesce(pack, F.xxhash64("group", part))
    turn = 0
    while True:
        waiting = pending.groupBy("group").agg(F.count("*").alias("waiting"))
        share = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        chosen = materialize(
            pending.join(waiting, "group").where((F.col("waiting") <= pivots) | (share * F.col("waiting") < pivots)).select("doc_id", "group"),
            run_path(spark, "pivots"),
        )
        here = sets.join(waiting.select("group", (F.col("waiting") > pivots).alias("more_to_come")), "group").join(weight, "group")
        stored = here.select(shard(F.pmod(F.xxhash64("doc_id"), F.greatest("parts", F.lit(1)))).alias("shard"), "doc_id", "group", "tokens", "more_to_come", F.lit(False).alias("is_pivot"))
        parts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("parts", F.lit(1)).cast("long") - 1))
        asked = here.join(chosen.select("doc_id"), "doc_id", "left_semi").select("*", parts.alias("part"))
        asked = asked.select(shard(F.col("part")).alias("shard"), "doc_id", "group", "tokens", "more_to_come", F.lit(True).alias("is_pivot"))
        pairs = stored.unionByName(asked).groupBy("shard").applyInArrow(_search(percent), "pivot long, doc_id long, linked boolean")
        pairs = materialize(pairs, run_path(spark, "near_pairs"))
        searched = pairs if searched is None else searched.unionByName(pairs)
        done = chosen if done is None else done.unionByName(chosen)
        edges = searched.where("linked").select(F.col("pivot").alias("u"), F.col("doc_id").alias("v"))
        if waiting.where(F.col("waiting") > pivots).isEmpty():
            return edges
        labels = materialize(connected_components(edges), run_path(spark, "labels"))
        ring = (
            searched.where("not linked")
            .join(labels.select(F.col("id").alias("pivot"), F.col("label").alias("a")), "pivot", "left")
            .join(labels.select(F.col("id").alias("doc_id"), F.col("label").alias("b")), "doc_id", "left")
            .where(F.coalesce("a", "pivot") != F.coalesce("b", "doc_id"))
        )
        unlinked = sets.select("doc_id").join(labels.select(F.col("id").alias("doc_id")), "doc_id", "left_anti")
        # Groups that fitted into one round are complete; their documents are all in `done`.
        left = unlinked.unionByName(ring.select("doc_id")).distinct().join(done.select("doc_id"), "doc_id", "left_anti")
        pending = materialize(sets.select("doc_id", "group").join(left, "doc_id", "left_semi"), run_path(spark, "pending"))
        turn += 1


def near_duplicate_components(
    docs: DataFrame, size: int = 5, percent: int = 80, shard_tokens: int = SHARD_TOKENS, pivots: int = PIVOTS
) -> DataFrame:
    """Components of documents linked by the Jaccard similarity of their word shingles.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    A-Z count as a-z and words end at ASCII white space.  A text shorter than
    ``size`` words has its whole word sequence as its one shingle.  NULL and empty
    texts have no shingles and link with nothing.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to (the document's own without links).  Rows whose doc_id is NULL
    take no part and are returned with a NULL component.
    """
    spark = docs.sparkSession
    signed = materialize(shingle_signatures(docs, size, percent), run_path(spark, "signatures"))
    prints = ["n_shingles", "print_a", "print_b"]
    classes = signed.where("n_shingles > 0 and doc_id is not null").groupBy(*prints).agg(F.min("doc_id").alias("representative"))
    classes = materialize(classes, run_path(spark, "classes"))
    linkable = materialize(_linkable(signed.where("doc_id is not null"), classes, percent), run_path(spark, "linkable"))
    sets = materialize(shingle_sets(docs.join(linkable, "doc_id", "left_semi"), size), run_path(spark, "shingle_sets"))
    grouped = materialize(sets.join(_candidate_groups(sets, percent), "doc_id"), run_path(spark, "grouped_sets"))
    labels = connected_components(_pivot_rounds(grouped, percent, shard_tokens, pivots))
    components = classes.join(labels.withColumnRenamed("id", "representative"), "representative", "left").select(
        *prints, F.coalesce("label", "representative").alias("component")
    )
    return signed.join(components, prints, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near duplicates: the smallest doc_id of each component stays."""
    gone = near_duplicate_components(docs, size, percent).where("component_id <> doc_id").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti")
