"""Mixing a corpus to target weights over a tree of document classes.

Weights are propagated from the root through the levels of the tree (for example
form, language, source).  A node that cannot fill its share passes the shortage
to its siblings; only when a whole subtree is exhausted does it reach the level
above.  Each leaf then takes its tokens from seeded epochs: full passes over its
documents, and a prefix of one more pass in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize, run_path

BUCKET_TOKENS = 1_000_000


def document_form(text: str = "text") -> Column:
    """Coarse form of a document by its length in characters: note, article or longform."""
    n = F.coalesce(F.char_length(text), F.lit(0))
    return F.when(n < 1_000, "note").when(n < 10_000, "article").otherwise("longform")


def word_count(text: str = "text") -> Column:
    """Words between white space, the token measure of the budgets."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split every parent's ``budget`` among its children by weight, none above its ``capacity``.

    The common level per unit of weight is found from children in the order in which they
    fill up: the first child that is not full at the level left for it and the rest sets it.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), nodes.columns[len(parent)])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levelled = nodes.withColumn("level", F.when(level * F.col("weight") <= F.col("capacity"), level))
    # Behind that child the levels only fall, since they count it as full.
    common = F.max("level").over(Window.partitionBy(*parent))
    return levelled.withColumn("budget", F.least("capacity", F.greatest(F.coalesce(common * F.col("weight"), F.col("capacity")), F.lit(0.0)))).drop("level")


def leaf_budgets(leaves: DataFrame, levels: dict[str, dict[str, float]], budget: float, max_epochs: int) -> DataFrame:
    """Token budgets of the leaves: one row per leaf of ``leaves`` (level columns, tokens).

    ``levels`` maps each level column, from the root down, to the weights of its values;
    a value without a weight has weight 1.  Leaves below a value of weight 0 get nothing and
    count for nothing, so that their siblings take the whole budget.
    """
    spark, columns = leaves.sparkSession, list(levels)
    for column, weights in levels.items():
        unwanted = [value for value, weight in weights.items() if weight <= 0]
        leaves = leaves.where(~F.coalesce(F.col(column).isin(unwanted), F.lit(False)))
    out = spark.range(1).select(F.lit(float(budget)).alias("budget"))
    for depth, column in enumerate(columns):
        path = columns[: depth + 1]
        weight = F.coalesce(*(F.when(F.col(column) == value, float(w)) for value, w in levels[column].items()), F.lit(1.0))
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * float(max_epochs)).alias("capacity")).withColumn("weight", weight)
        nodes = nodes.where("capacity > 0")
        nodes = nodes.join(out, columns[:depth]) if depth else nodes.withColumn("budget", F.lit(float(budget)))
        out = _share_out(nodes.select(*path, "capacity", "weight", "budget"), columns[:depth]).select(*path, "budget")
    return out.join(leaves, columns)


def mix_to_weights(
    docs: DataFrame,
    levels: dict[str, dict[str, float]],
    tokens: Column | None = None,
    budget: int | None = None,
    max_epochs: int = 4,
    seed: int = 0,
    bucket_tokens: int = BUCKET_TOKENS,
) -> DataFrame:
    """Select documents so that their tokens follow the weights of ``levels``.

    ``docs`` needs doc_id and the level columns; ``tokens`` counts a document's tokens
    (words of ``text`` by default) and ``budget`` is the tokens to select (by default as
    many as ``docs`` has).  NULL level values form a class named "unknown".  Documents
    without tokens, rows of weight 0 and documents beyond a leaf's prefix are left out.
    Repeated rows are selected alike.

    Returns the selected rows with their columns, ``n_tokens`` and ``n_copies`` (how many
    epochs a document takes part in); existing columns of these names are replaced.
    """
    spark, columns = docs.sparkSession, list(levels)
    keyed = docs.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for c in columns})
    keyed = keyed.withColumn("n_tokens", word_count() if tokens is None else tokens).where("n_tokens > 0")
    counted = materialize(keyed.select("doc_id", *columns, "n_tokens"), run_path(spark, "token_counts"))
    leaves = materialize(counted.groupBy(*columns).agg(F.sum("n_tokens").alias("tokens")), run_path(spark, "leaves"))
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    epochs = F.floor(F.col("budget") / F.col("tokens"))
    shares = leaf_budgets(leaves, levels, budget, max_epochs).select(
        *columns, epochs.alias("_epochs"), (F.col("budget") - epochs * F.col("tokens")).alias("_rest"), F.ceil(F.col("tokens") / bucket_tokens).alias("_buckets")
    )
    shares = materialize(shares, run_path(spark, "leaf_shares"))

    # A document's place in the seeded order of its leaf's last epoch.  Buckets are stretches
    # of that order, so a leaf of any size is summed up in parallel.
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.col("_epochs")), F.lit(1 << 40))
    bucket = F.floor(F.col("_place") * F.col("_buckets") / float(1 << 40))
    placed = counted.join(shares, columns).withColumn("_place", place).withColumn("_bucket", bucket)
    sums = placed.groupBy(*columns, "_bucket", "_rest").agg(F.sum("n_tokens").alias("_sum"))
    upto = Window.partitionBy(*columns).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_sum").over(upto), F.lit(0)))
    # One bucket of each leaf crosses the end of the prefix; a document at the end is taken if half of it fits.
    # One row per leaf; once stored its size is known, and a large leaf need not move to meet it.
    edges = sums.where("_before <= _rest and _before + _sum > _rest").select(*columns, "_bucket", "_before")
    edges = materialize(edges, run_path(spark, "crossing_buckets"))
    ordered = Window.partitionBy(*columns).orderBy("_place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    crossing = placed.join(edges, [*columns, "_bucket"]).withColumn("_upto", F.col("_before") + F.sum("n_tokens").over(ordered))
    fits = F.when(F.col("_upto") - F.col("n_tokens") / 2 <= F.col("_rest"), F.col("_place"))
    ends = crossing.groupBy(*columns, "_bucket").agg(F.coalesce(F.max(fits), F.lit(-1)).alias("_last")).withColumnRenamed("_bucket", "_edge")
    ends = materialize(shares.join(ends, columns, "left"), run_path(spark, "prefix_ends"))

    inside = F.col("_edge").isNull() | (F.col("_bucket") < F.col("_edge")) | (F.col("_place") <= F.col("_last"))
    chosen = keyed.join(ends, columns).withColumn("_place", place).withColumn("_bucket", bucket)
    chosen = chosen.withColumn("n_copies", (F.col("_epochs") + inside.cast("int")).cast("int")).where("n_copies > 0")
    return chosen.drop("_epochs", "_rest", "_buckets", "_place", "_bucket", "_edge", "_last")
