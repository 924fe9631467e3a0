"""Report-file loading against a plain-Python reading of the same rules, plus made-up edge cases."""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import Decimal

from compare import duck

from effortgrid.plans import report_jobs as J
from effortgrid.sources import reports as R

KNOWN = set(R.KNOWN_COLUMNS)
FIELD = re.compile(r'(?:^|,)(\s*"(?:[^"]|"")*"\s*|[^,]*)')


def _fields(line):
    out = []
    for m in FIELD.finditer(line):
        t = m.group(1).strip()
        if len(t) >= 2 and t[0] == '"' and t[-1] == '"':
            out.append(t[1:-1].replace('""', '"'))
        elif t in ("", "NA"):
            out.append(None)
        else:
            out.append(t)
    return out


def _num(v):
    return v is None or re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v) is not None


def _date(v):
    if v is None:
        return True, None
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", v):
        return False, None
    try:
        return True, dt.date.fromisoformat(v)
    except ValueError:
        return False, None


def brute_load(files):
    rows, rejected = [], []
    for path, _, content in files:
        if not path.rsplit("/", 1)[-1].endswith(".csv"):
            continue
        lines = [l[:-1] if l.endswith("\r") else l for l in content.split("\n")]
        header = _fields(lines[0])
        if any(h not in KNOWN for h in header):
            continue
        for n, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            f = _fields(line)
            get = {h: f[i] for i, h in enumerate(header)} if len(f) == len(header) else None
            if get is None:
                rejected.append((path, n, line, "field_count"))
                continue
            ok_date, d = _date(get.get("obs_date"))
            if not ok_date:
                rejected.append((path, n, line, "bad_date"))
                continue
            vc = get.get("vessel_count")
            if not all(_num(get.get(c)) for c in ("cell_ll_lat", "cell_ll_lon", "fishing_hours")) or (
                vc is not None and re.fullmatch(r"[+-]?\d+", vc) is None
            ):
                rejected.append((path, n, line, "bad_number"))
                continue
            fl = lambda c: None if get.get(c) is None else float(get[c])
            rows.append((path, n, fl("cell_ll_lat"), fl("cell_ll_lon"), d, get.get("geartype"), fl("fishing_hours"),
                         None if vc is None else int(vc)))
    return rows, rejected


def _norm(rows):
    return sorted(rows, key=lambda r: (r[0], r[1]))


def test_ingest_matches_brute_force(spark, mid_dir):
    _, files = duck(mid_dir, "SELECT path, modified_at, content FROM report_files")
    want, want_rej = brute_load(files)
    got = [tuple(r) for r in J.ingest_report_files(spark, mid_dir).collect()]
    assert _norm(got) == _norm(want) and want
    rej = [tuple(r) for r in J.quarantine_report_rows(spark, mid_dir).collect()]
    assert _norm(rej) == _norm(want_rej)


def test_made_up_edge_cases(spark):
    # Made-up report files exercising quoting, padding, CRLF, NA, cut lines and unknown columns.
    files = [
        ("/in/a.csv", dt.datetime(2025, 1, 1), 'cell_ll_lon,"cell_ll_lat",obs_date,geartype,fishing_hours\r\n'
         ' 1.5 , 50.25 ,2025-03-01, "pots, traps" ,NA\r\n1.5,50.25,2025-02-30,"x",1\r\n\r\n1.5,50.2\r\n'),
        ("/in/b.csv", dt.datetime(2025, 1, 2), '"cell_ll_lat","flag"\n50,1\n'),
        ("/in/c.CSV", dt.datetime(2025, 1, 3), "cell_ll_lat\n50\n"),
        ("/in/_d.csv", dt.datetime(2025, 1, 4), "cell_ll_lat,vessel_count\n50,x\n51,\n"),
    ]
    df = spark.createDataFrame(files, "path string, modified_at timestamp, content string")
    acc = sorted(tuple(r) for r in R.accepted_rows(df).collect())
    assert acc == [
        ("/in/_d.csv", 3, 51.0, None, None, None, None, None),
        ("/in/a.csv", 2, 50.25, 1.5, dt.date(2025, 3, 1), "pots, traps", None, None),
    ]
    rej = sorted((r.source_path, r.line_number, r.reason) for r in R.rejected_rows(df).collect())
    assert rej == [("/in/_d.csv", 2, "bad_number"), ("/in/a.csv", 3, "bad_date"), ("/in/a.csv", 5, "field_count")]
    status = {r.path: (r.status, r.n_data_lines, r.n_rejected) for r in R.validate_files(df).collect()}
    assert status == {
        "/in/a.csv": ("ok", 3, 2),
        "/in/b.csv": ("unknown_column", 1, 0),
        "/in/c.CSV": ("not_csv", 1, 0),
        "/in/_d.csv": ("ok", 2, 1),
    }


def test_reload_replaces_rows_per_path(spark, scratch_dir):
    root = os.path.join(scratch_dir, "reload")
    v1 = [("/in/a.csv", dt.datetime(2025, 1, 1), "cell_ll_lat\n1\n2\n"), ("/in/b.csv", dt.datetime(2025, 1, 1), "cell_ll_lat\n3\n")]
    v2 = [("/in/a.csv", dt.datetime(2025, 2, 1), "cell_ll_lat\n9\n")]
    schema = "path string, modified_at timestamp, content string"
    J.reload_reports(spark, spark.createDataFrame(v1, schema), root)
    J.reload_reports(spark, spark.createDataFrame(v1, schema), root)
    out = J.reload_reports(spark, spark.createDataFrame(v2, schema), root)
    got = sorted((r.source_path, r.line_number, r.cell_ll_lat) for r in out.collect())
    assert got == [("/in/a.csv", 2, 9.0), ("/in/b.csv", 2, 3.0)]


def test_export_round_trip(spark, small_dir, scratch_dir):
    from effortgrid.plans import activity_jobs as A

    out = J.export_report_csv(spark, small_dir, out_dir=os.path.join(scratch_dir, "exports"))
    assert os.path.isdir(os.path.join(scratch_dir, "exports", "93.5.c_2025-01-01_2025-12-31_by_geartype"))
    rep = A.fishing_hours_report(spark, small_dir)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, rep.collect()), key=str)


def test_export_keeps_odd_gear_names(spark, scratch_dir):
    # Made-up gear names that look like missing values or hold CSV's own characters.
    gears = ["NA", None, "", ' a, "b" ', "pots"]
    rows = [(Decimal("50.10"), None, dt.date(2025, 1, k + 1), gear, 0.5) for k, gear in enumerate(gears)]
    report = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in J.REPORT_CSV_COLUMNS.items()))
    out = J.write_report_csv(report, os.path.join(scratch_dir, "odd_exports"), "gears")
    assert sorted(map(tuple, out.collect()), key=str) == sorted(rows, key=str)


def test_landing_folder_reads_like_table(spark, scratch_dir):
    # Made-up landing folder with a report, a backup copy, an upper-case name and a note.
    root = os.path.join(scratch_dir, "landing_folder")
    os.makedirs(os.path.join(root, "2025", "area_a"), exist_ok=True)
    files = {
        "2025/area_a/r1.csv": 'cell_ll_lat,cell_ll_lon,obs_date,"geartype",fishing_hours\n50.25,-0.8,2025-01-02,"trawlers",1.5\n',
        "2025/area_a/r1.csv.bak": "cell_ll_lat\n1\n",
        "2025/R2.CSV": "cell_ll_lat\n2\n",
        "note.txt": "made-up note\n",
    }
    for name, text in files.items():
        with open(os.path.join(root, name), "w") as fh:
            fh.write(text)
    df = R.read_landing(spark, root)
    assert df.count() == 4
    listed = [r.path for r in R.list_reports(df).collect()]
    assert len(listed) == 1 and listed[0].endswith("2025/area_a/r1.csv")
    rows = R.accepted_rows(df).collect()
    assert [(r.line_number, r.cell_ll_lat, r.geartype, r.fishing_hours) for r in rows] == [(2, 50.25, "trawlers", 1.5)]
    status = {r.path.rsplit("/", 1)[-1]: r.status for r in R.validate_files(df).collect()}
    assert status == {"r1.csv": "ok", "r1.csv.bak": "not_csv", "R2.CSV": "not_csv", "note.txt": "not_csv"}
