"""Reference SQL (DuckDB) for the effort summaries, used by the test suite."""

from .panel_sql import _GROUP, SPARSE_EFFORT_SQL, TOTAL_PANELS_SQL, _WINDOWS


def _skip(h: str) -> str:
    return f"coalesce(sum(CASE WHEN NOT isnan({h}) THEN {h} END), 0.0)"


# Nearest calendar day of a decimal year: ties go to the later day.
_DAY = """CASE WHEN dec_date IS NOT NULL AND NOT isnan(dec_date) THEN
  CAST(make_date(CAST(floor(dec_date) AS INT), 1, 1)
       + CAST(floor((dec_date - floor(dec_date))
              * (dayofyear(make_date(CAST(floor(dec_date) AS INT), 12, 31))) + 0.5) AS INT) AS DATE) END"""

MONTHLY_SQL = f"""
SELECT area_modelling_window, {_GROUP} AS geartype_grouped, year({_DAY}) AS year, month({_DAY}) AS month,
       {_skip('fishing_hours')} AS fishing_hours, count(*) AS n_rows
FROM effort_observed GROUP BY ALL
"""

ROLLUP_SQL = f"""
WITH c AS (SELECT area_modelling_window, {_GROUP} AS geartype_grouped, fishing_hours FROM effort_observed)
SELECT 'detail' AS level, area_modelling_window, geartype_grouped, {_skip('fishing_hours')} AS fishing_hours,
       count(*) AS n_rows FROM c GROUP BY area_modelling_window, geartype_grouped
UNION ALL
SELECT 'window', area_modelling_window, NULL, {_skip('fishing_hours')}, count(*) FROM c GROUP BY area_modelling_window
UNION ALL
SELECT 'all', NULL, NULL, {_skip('fishing_hours')}, count(*) FROM c
"""

SHARE_SQL = f"""
WITH d AS (SELECT area_modelling_window, {_GROUP} AS geartype_grouped, {_skip('fishing_hours')} AS fishing_hours
           FROM effort_observed WHERE area_modelling_window IN {_WINDOWS} GROUP BY ALL)
SELECT *, CASE WHEN sum(fishing_hours) OVER (PARTITION BY area_modelling_window) <> 0
          THEN fishing_hours / sum(fishing_hours) OVER (PARTITION BY area_modelling_window) END AS share
FROM d
"""

TOP_CELLS_SQL = f"""
WITH c AS (SELECT area_modelling_window, cell_ll_lat, cell_ll_lon, {_skip('fishing_hours')} AS fishing_hours
           FROM effort_observed
           WHERE area_modelling_window IN {_WINDOWS} AND cell_ll_lat IS NOT NULL AND cell_ll_lon IS NOT NULL
           GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY area_modelling_window
                      ORDER BY fishing_hours DESC, cell_ll_lat, cell_ll_lon) AS INT) AS rank FROM c)
SELECT area_modelling_window, rank, cell_ll_lat, cell_ll_lon, fishing_hours FROM r WHERE rank <= 10
"""

DAILY_SERIES_SQL = f"""
WITH w AS (SELECT unnest(['area_a', 'area_b_east', 'area_b_west', 'area_c', 'area_d']) AS area_modelling_window),
cal AS (SELECT area_modelling_window, CAST(unnest(range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY)) AS DATE) AS obs_date FROM w),
d AS (SELECT area_modelling_window, {_DAY} AS obs_date, {_skip('fishing_hours')} AS fishing_hours, count(*) AS n_rows
      FROM effort_observed WHERE area_modelling_window IN {_WINDOWS} GROUP BY ALL)
SELECT cal.area_modelling_window, cal.obs_date, coalesce(d.fishing_hours, 0.0) AS fishing_hours,
       coalesce(d.n_rows, 0) AS n_rows
FROM cal LEFT JOIN d USING (area_modelling_window, obs_date)
"""

ACTIVE_DAYS_SQL = f"""
WITH d AS (SELECT area_modelling_window, cell_ll_lat, cell_ll_lon, {_DAY} AS day, {_skip('fishing_hours')} AS h
           FROM effort_observed
           WHERE area_modelling_window IN {_WINDOWS} AND cell_ll_lat IS NOT NULL AND cell_ll_lon IS NOT NULL
           GROUP BY ALL)
SELECT area_modelling_window, cell_ll_lat, cell_ll_lon,
       CAST(count(*) FILTER (WHERE day IS NOT NULL AND h > 0) AS INT) AS active_days, sum(h) AS fishing_hours
FROM d GROUP BY ALL
"""

GEAR_OVERLAP_SQL = f"""
WITH s AS (SELECT * FROM ({SPARSE_EFFORT_SQL}) WHERE area_modelling_window IN {_WINDOWS}
           AND fishing_hours > 0 AND NOT isnan(fishing_hours))
SELECT t.area_modelling_window, t.cell_ll_lat, t.cell_ll_lon, t.dec_date,
       t.fishing_hours AS towed_hours, st.fishing_hours AS static_hours
FROM s t JOIN s st
  ON t.area_modelling_window = st.area_modelling_window
 AND t.cell_ll_lat IS NOT DISTINCT FROM st.cell_ll_lat AND t.cell_ll_lon IS NOT DISTINCT FROM st.cell_ll_lon
 AND t.dec_date IS NOT DISTINCT FROM st.dec_date
WHERE t.geartype = 'towed' AND st.geartype = 'static'
"""

TREND_SQL = f"""
WITH m AS (
  SELECT area_modelling_window, {_GROUP} AS geartype_grouped, CAST(date_trunc('month', {_DAY}) AS DATE) AS ms,
         {_skip('fishing_hours')} AS fishing_hours, count(*) AS n_rows
  FROM effort_observed WHERE ({_DAY}) IS NOT NULL GROUP BY ALL),
b AS (SELECT area_modelling_window, geartype_grouped, min(ms) AS lo, max(ms) AS hi FROM m GROUP BY ALL),
cal AS (SELECT area_modelling_window, geartype_grouped,
               CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS ms FROM b),
f AS (SELECT c.area_modelling_window, c.geartype_grouped, c.ms,
             coalesce(m.fishing_hours, 0.0) AS fishing_hours, coalesce(m.n_rows, 0) AS n_rows
      FROM cal c LEFT JOIN m
        ON c.area_modelling_window IS NOT DISTINCT FROM m.area_modelling_window
       AND c.geartype_grouped IS NOT DISTINCT FROM m.geartype_grouped AND c.ms = m.ms),
l AS (SELECT *, lag(fishing_hours) OVER (PARTITION BY area_modelling_window, geartype_grouped ORDER BY ms) AS prev
      FROM f)
SELECT area_modelling_window, geartype_grouped, CAST(year(ms) AS INT) AS year, CAST(month(ms) AS INT) AS month,
       fishing_hours, n_rows, prev AS prev_fishing_hours, fishing_hours - prev AS change,
       CASE WHEN prev <> 0 THEN (fishing_hours - prev) / abs(prev) END AS rel_change, n_rows = 0 AS is_gap
FROM l
"""

HOTSPOTS_SQL = f"""
WITH c AS (SELECT area_modelling_window AS w, cell_ll_lat AS lat, cell_ll_lon AS lon, {_skip('fishing_hours')} AS x
           FROM ({TOTAL_PANELS_SQL}) GROUP BY ALL),
s AS (SELECT w, count(*) AS n, avg(x) AS mean, sqrt(greatest(avg(x * x) - avg(x) * avg(x), 0)) AS spread, min(x) < max(x) AS varied
      FROM c GROUP BY w),
b AS (SELECT c.w, c.lat, c.lon, c.x, count(*) AS m, sum(near.x) AS block
      FROM c JOIN c near ON c.w = near.w AND abs(c.lat - near.lat) <= 0.01 AND abs(c.lon - near.lon) <= 0.01 GROUP BY ALL)
SELECT w AS area_modelling_window, lat AS cell_ll_lat, lon AS cell_ll_lon, x AS fishing_hours,
       CASE WHEN varied AND m < n THEN (block - mean * m) / (spread * sqrt((n * m - m * m) / (n - 1))) END AS z_score
FROM b JOIN s USING (w)
"""
