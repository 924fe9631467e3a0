"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb

TABLES = ["effort_observed", "vessel_activity", "report_files", "area_features", "modelling_windows", "region_catalogue"]


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    return cols, rows


def _norm(v):
    if v is None:
        return ("0null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("1nan",)
        return ("2num", v)
    if isinstance(v, Decimal):
        return ("2num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("5time", v.isoformat())
    if isinstance(v, bool):
        return ("3bool", v)
    if isinstance(v, int):
        return ("2num", float(v))
    return ("4str", str(v))


def _close(a, b, rel=1e-9, abs_tol=1e-6):
    if a[0] != b[0]:
        return False
    if a[0] == "2num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, data_dir: str, sql: str, float_cols=()):
    """Assert equal multisets of rows; doubles in ``float_cols`` compare with a tolerance."""
    cols, expected = duck(data_dir, sql)
    got = rows_of(spark_df)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    idx_f = [cols.index(c) for c in float_cols]
    idx_k = [i for i in range(len(cols)) if i not in idx_f]

    def key(r):
        n = [_norm(v) for v in r]
        return tuple(n[i] for i in idx_k), tuple(n[i] for i in idx_f)

    g = sorted(key(r) for r in got)
    e = sorted(key(r) for r in expected)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs reference {len(e)}"
    bad = [(a, b) for a, b in zip(g, e) if a[0] != b[0] or not all(_close(x, y) for x, y in zip(a[1], b[1]))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as text, as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


def count_rows(data_dir: str, sql: str) -> int:
    return duck(data_dir, f"SELECT count(*) FROM ({sql})")[1][0][0]


def assert_same_in_duckdb(spark_df, data_dir: str, sql: str, float_cols=(), group_cols=None):
    """Compare a result too large to collect: the Spark rows are written to Parquet and checked by DuckDB.

    The columns outside ``float_cols`` must form equal multisets of rows; each
    double column is compared as its sum (NaN and NULL counted apart) per group
    of ``group_cols``, by default the first two other columns.
    """
    import tempfile

    out = os.path.join(tempfile.mkdtemp(prefix="effortgrid-compare-"), "got")
    spark_df.write.parquet(out)
    cols, _ = duck(data_dir, f"SELECT * FROM ({sql}) LIMIT 0")
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    keys = [c for c in cols if c not in float_cols]
    groups = list(group_cols) if group_cols is not None else keys[:2]
    numeric = {f.name for f in spark_df.schema.fields if f.dataType.typeName() in ("decimal", "double", "float")}

    def key_expr(c):
        return f'CAST("{c}" AS DOUBLE) AS "{c}"' if c in numeric else f'"{c}"'

    sel = ", ".join(key_expr(c) for c in keys)
    got = f"(SELECT * FROM read_parquet('{out}/*.parquet'))"
    exp = f"({sql})"
    diff = f"""
      SELECT count(*) FROM (
        (SELECT {sel} FROM {got} EXCEPT ALL SELECT {sel} FROM {exp})
        UNION ALL
        (SELECT {sel} FROM {exp} EXCEPT ALL SELECT {sel} FROM {got}))"""
    assert duck(data_dir, f"SELECT (SELECT count(*) FROM {got}) - (SELECT count(*) FROM {exp})")[1][0][0] == 0
    n_diff = duck(data_dir, diff)[1][0][0]
    assert n_diff == 0, f"{n_diff} key rows differ"
    if not float_cols:
        return
    gsel = ", ".join(f'"{c}"' for c in groups)
    aggs = ", ".join(
        f'sum(CASE WHEN NOT isnan("{c}") THEN "{c}" END), count(*) FILTER (WHERE isnan("{c}")), count("{c}")'
        for c in float_cols
    )

    def by_group(src):
        q = f"SELECT {gsel + ', ' if gsel else ''}{aggs} FROM {src} {'GROUP BY ' + gsel if gsel else ''}"
        return {tuple(_norm(v) for v in r[: len(groups)]): r[len(groups):] for r in duck(data_dir, q)[1]}

    g, e = by_group(got), by_group(exp)
    assert set(g) == set(e)
    for k in g:
        for a, b in zip(g[k], e[k]):
            if isinstance(a, float) or isinstance(b, float):
                assert (a is None) == (b is None) and (a is None or math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-6)), (k, a, b)
            else:
                assert a == b, (k, a, b)
