"""Fast double paths of the rounding helpers agree with the exact 15-digit decimal path."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from effortgrid.functions import numeric as N


def _values(seed: int = 7, n: int = 4000):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        k = rnd.randint(-18000, 18000)
        base = k / 100
        out += [base, base + 0.005, base - 0.005, base + 1e-13, base - 1e-13, base + 0.004999999999999, rnd.uniform(-180, 180)]
        d = 2024 + rnd.randint(0, 730) / 365
        out += [d, d + 0.0005, d - 0.0005, d + 1e-12, round(d, 3) + 0.0005]
    return out + [0.29, 1.0049999999999997, 50.125, -50.125, 1.005, 0.0, -0.0]


def _check(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    exact_round2 = (F.round(N.decimal15("x"), 2) * 100).cast("long")
    exact_round3 = (F.round(N.decimal15("x"), 3) * 1000).cast("long")
    exact_floor = F.floor(N.decimal15("x") * 100).cast("long")
    half = F.lit(5).cast("decimal(1,0)") / F.lit(1000)
    exact_centre = (N.decimal15("x") + half).cast("double")
    bad = df.where(
        ~N.round_index("x", 2).eqNullSafe(exact_round2)
        | ~N.round_index("x", 3).eqNullSafe(exact_round3)
        | ~N.floor_index("x", 2).eqNullSafe(exact_floor)
        | ~N.cell_centre("x", 2).eqNullSafe(exact_centre)
    )
    assert bad.count() == 0, bad.take(5)


def test_fast_paths_match_exact(spark):
    _check(spark, _values())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=1, max_size=300))
def test_fast_paths_property(spark, xs):
    _check(spark, xs)


def test_special_values(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (1e300,)], "x double")
    rows = df.select(N.round_index("x", 2).alias("r"), N.floor_index("x", 2).alias("f")).collect()
    assert all(r.r is None and r.f is None for r in rows)
