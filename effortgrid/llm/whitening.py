"""Whitening of embeddings by an eigendecomposition that grows vector by vector.

Every task keeps mean, eigenvalues and eigenvectors of the vectors it has seen.  A new vector changes
their scatter matrix by one centred product, so the eigenvalues are the roots of a secular equation
between the old ones; directions that the vector doesn't touch are set aside first.  Blocks of vectors
are first turned into as many centred rows as there are dimensions, with the same scatter matrix, so that
this work grows with the number of blocks rather than of vectors.  The spectra of the
tasks are joined in a tree, adding each eigenvector of one to the other in the same way.  A last pass
over all vectors takes their covariance within the basis found (Rayleigh-Ritz), which removes what
rounding has left.

Vectors are put on a grid of 1/256 first, so that copies are found exactly: each different vector
counts once for the model, while every row is whitened.  Defined results: rows whose vector is NULL or
empty, holds NULL, NaN or infinity, or has another length than most vectors are left out.  Directions
without variance give no component; with a single different vector, or none, the result is empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import materialize, run_path

GRID = 256
# Spectra joined by one task.
FAN_IN = 8
BLOCK_ROWS = 4096
TINY = 1e-14
SPECTRUM = "part long, n long, mean array<double>, values array<double>, vectors array<double>"
RESULT = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)) for rising ``poles``.

    Returns every pole minus every root (exact also where they nearly meet), and the roots.
    """
    m = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (poles + upper) / 2
    left = 1 + (weights[:, None] / (poles[:, None] - middle)).sum(axis=0) >= 0
    left[-1] = True
    near = np.where(left, np.arange(m), np.minimum(np.arange(m) + 1, m - 1))
    half = np.where(np.arange(m) == m - 1, upper - poles, middle - poles)
    low, high = np.where(left, 0.0, -half), np.where(left, half, 0.0)
    apart = poles[:, None] - poles[near]
    others = weights[:, None] * (apart != 0)
    x = (low + high) / 2
    for _ in range(60):
        # The equation times x has no pole at 0, where the root may lie very close.
        to_pole = apart - x
        ratio = others / to_pole
        value = x * (1 + ratio.sum(axis=0)) - weights[near]
        above = (value > 0) == (x > 0)
        low, high = np.where(above, low, x), np.where(above, x, high)
        step = x - value / (1 + (ratio * apart / to_pole).sum(axis=0))
        new = np.where((step > low) & (step < high), step, (low + high) / 2)
        done = np.abs(new - x) <= 4e-16 * np.abs(new)
        x = new
        if done.all():
            break
    return apart - x, poles[near] + x


def add_product(values: np.ndarray, vectors: np.ndarray, x: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors (columns) of a matrix after adding ``weight`` times the product of ``x`` with itself."""
    z = vectors.T @ x
    total = weight * (z @ z)
    if total <= 0:
        return values, vectors
    tiny = TINY * max(values[-1], total)
    same = np.diff(values) <= tiny
    if same.any():
        # Turn directions of one eigenvalue so that a single one of them meets x.
        vectors = vectors.copy()
        groups = np.split(np.arange(len(values)), np.flatnonzero(~same) + 1)
        for g in groups:
            size = np.linalg.norm(z[g])
            if len(g) > 1 and size > 0:
                mirror = z[g].copy()
                mirror[0] += np.copysign(size, mirror[0])
                mirror /= np.linalg.norm(mirror)
                vectors[:, g] -= 2 * np.outer(vectors[:, g] @ mirror, mirror)
                z[g] = 0
                z[g[0]] = vectors[:, g[0]] @ x
    live = weight * z * z > tiny * 1e-2
    poles, weights = values[live], weight * z[live] ** 2
    apart, roots = _secular_roots(poles, weights)
    # The weights for which these roots are exact keep the new directions at right angles.
    gaps = poles[:, None] - poles
    np.fill_diagonal(gaps, 1)
    exact = np.exp((np.log(np.abs(apart) + 1e-300).sum(axis=1) - np.log(np.abs(gaps)).sum(axis=1)) / 2)
    turn = np.copysign(exact, z[live])[:, None] / np.where(apart == 0, 1e-300, apart)
    turn /= np.linalg.norm(turn, axis=0)
    values, new = values.copy(), vectors.copy()
    values[live], new[:, live] = roots, vectors[:, live] @ turn
    order = np.argsort(values, kind="stable")
    return values[order], new[:, order]


class Spectrum:
    """Mean and scatter matrix of ``n`` vectors, the latter by its eigenvalues and eigenvectors."""

    def __init__(self, size: int):
        self.n, self.mean, self.values, self.vectors = 0, np.zeros(size), np.zeros(size), np.eye(size)

    def add(self, x: np.ndarray, n: int = 1) -> None:
        """Add ``n`` vectors at ``x``."""
        away = x - self.mean
        self.values, self.vectors = add_product(self.values, self.vectors, away, self.n * n / (self.n + n))
        self.n += n
        self.mean = self.mean + away * (n / self.n)

    def add_block(self, x: np.ndarray) -> None:
        """Add the rows of ``x``."""
        if len(x) <= x.shape[1] + 1:
            for row in x:
                self.add(row)
            return
        mean = x.mean(axis=0)
        # The triangular factor of the centred rows has the same product with itself.
        for row in np.linalg.qr(x - mean, mode="r"):
            self.values, self.vectors = add_product(self.values, self.vectors, row, 1.0)
        self.add(mean, len(x))

    def join(self, other: Spectrum) -> None:
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.values, self.vectors = add_product(self.values, self.vectors, vector, value)
        self.add(other.mean, other.n)

    def frame(self, part: int) -> pd.DataFrame:
        return pd.DataFrame({"part": [part], "n": [self.n], "mean": [self.mean], "values": [self.values], "vectors": [self.vectors.ravel()]})

    @classmethod
    def of(cls, row) -> Spectrum:
        found = cls(len(row["mean"]))
        found.n, found.mean, found.values = int(row["n"]), np.array(row["mean"]), np.array(row["values"])
        found.vectors = np.array(row["vectors"]).reshape(len(found.mean), -1)
        return found


def _matrix(batch: pa.RecordBatch, size: int) -> np.ndarray:
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)


def task_spectra(points: DataFrame, size: int) -> DataFrame:
    """One spectrum for each task's share of ``points`` (x)."""

    def grow(batches):
        found, part = Spectrum(size), 0
        for batch in batches:
            part = batch.column(1)[0].as_py() if len(batch) else part
            x = _matrix(batch, size)
            for at in range(0, len(x), BLOCK_ROWS):
                found.add_block(x[at : at + BLOCK_ROWS])
        if found.n:
            yield pa.RecordBatch.from_pandas(found.frame(part), preserve_index=False)

    return points.select("x", F.spark_partition_id().cast("long")).mapInArrow(grow, SPECTRUM)


def joined_spectrum(spectra: DataFrame) -> Spectrum:
    """All spectra as one, joined in a tree of small groups."""

    def join(rows: pd.DataFrame) -> pd.DataFrame:
        first, *others = (Spectrum.of(row) for _, row in rows.sort_values("part").iterrows())
        for other in others:
            first.join(other)
        return first.frame(int(rows["part"].min()) // FAN_IN)

    parts = spectra.agg(F.max("part")).first()[0] + 1
    while parts > 1:
        spectra = spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(join, SPECTRUM)
        parts = -(-parts // FAN_IN)
    return Spectrum.of(spectra.first())


def covariance_within(points: DataFrame, mean: np.ndarray, basis: np.ndarray, n: int) -> np.ndarray:
    """Covariance of ``points`` (x) along the columns of ``basis``."""
    size, k = basis.shape

    def products(batches):
        total = np.zeros((k, k))
        for batch in batches:
            x = _matrix(batch, size)
            for at in range(0, len(x), BLOCK_ROWS):
                y = (x[at : at + BLOCK_ROWS] - mean) @ basis
                total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k * k)), pa.array(total.ravel())], names=["at", "total"])

    sums = points.select("x").mapInArrow(products, "at long, total double").groupBy("at").agg(F.sum("total").alias("total"))
    out = np.zeros(k * k)
    for row in sums.collect():  # as many rows as the matrix has entries
        out[row["at"]] = row["total"]
    return out.reshape(k, k) / n


def _dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda p, q: p * q), F.lit(0.0), lambda s, p: s + p)


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Every vector of ``embeddings`` (vec_id, embedding) along the ``components`` strongest directions, scaled to variance 1.

    One row for each vector and component: the number ``n`` of different vectors, ``deviation`` (exact squared
    distance of n times the vector from the sum of them all; NULL where it exceeds a long), ``whitened``, the
    share of variance ``explained`` and the largest ``identity_error`` of the whitened covariance.
    """
    spark = embeddings.sparkSession
    entries = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = embeddings.where("size(embedding) > 0").where(finite).select("vec_id", F.transform(entries, lambda c: F.floor(c * GRID).cast("long")).alias("x"))
    points = materialize(rows.select("x").distinct(), run_path(spark, "distinct_vectors"))
    sizes = points.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    empty = spark.createDataFrame([], f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, {RESULT}")
    if not sizes or sizes["n"] < 2:
        return empty
    size, n = sizes["size"], sizes["n"]
    points = points.where(F.size("x") == size)
    sums = list(points.agg(*(F.sum(F.get("x", F.lit(i))) for i in range(size))).first())
    mean = np.array([s / n for s in sums])
    spectrum = joined_spectrum(materialize(task_spectra(points, size), run_path(spark, "spectra")))
    basis = np.linalg.qr(spectrum.vectors)[0]
    values, turn = np.linalg.eigh(covariance_within(points, mean, basis, n))
    order = np.argsort(-values)[:components]
    order = order[values[order] > 1e-12 * values.sum()]
    scaled = basis @ turn[:, order] / np.sqrt(values[order])
    error = np.abs(covariance_within(points, mean, scaled, n) - np.eye(len(order))).max()

    centred = F.zip_with("x", F.lit(mean.tolist()), lambda x, m: x - m)
    apart = F.zip_with("x", F.lit(sums), lambda x, s: F.try_subtract(F.try_multiply(F.lit(n), x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    found = F.array(
        *(
            F.struct(F.lit(k + 1).alias("component"), _dot(F.col("centred"), F.lit(scaled[:, k].tolist())).alias("whitened"), F.lit(float(values[at] / values.sum())).alias("explained"))
            for k, at in enumerate(order)
        )
    )
    whole = rows.where(F.size("x") == size).select("vec_id", deviation.alias("deviation"), centred.alias("centred"))
    return whole.select("vec_id", "deviation", F.explode(found).alias("c")).select(
        "vec_id", "c.component", F.lit(n).cast("long").alias("n"), "deviation", "c.whitened", "c.explained", F.lit(float(error)).alias("identity_error")
    )
