"""Reference SQL (DuckDB) for the effort checks, used by the test suite."""

from .panel_sql import _GROUP, DENSE_PANELS_SQL, SPARSE_EFFORT_SQL, TOTAL_PANELS_SQL, _WINDOWS, _r

_LISTED = (
    "('drifting_longlines', 'pole_and_line', 'trollers', 'fixed_gear', 'pots_and_traps', 'set_gillnets', "
    "'set_longlines', 'trawlers', 'dredge_fishing', 'tuna_purse_seines', 'other_seines', 'other_purse_seines', "
    "'purse_seines', 'seiners', 'fishing', 'inconclusive')"
)


def _skip(h: str) -> str:
    return f"coalesce(sum(CASE WHEN NOT isnan({h}) THEN {h} END), 0.0)"


POSITIVE_CELL_EFFORT_SQL = f"""
SELECT cell_ll_lat, cell_ll_lon, dec_date, area_modelling_window, {_skip('fishing_hours')} AS sum_fishing_hours
FROM effort_observed GROUP BY ALL HAVING {_skip('fishing_hours')} > 0
"""

DUPLICATE_ROWS_SQL = """
SELECT cell_ll_lat, cell_ll_lon, dec_date, area_modelling_window, geartype, fishing_hours, count(*) AS n_copies
FROM effort_observed GROUP BY ALL HAVING count(*) >= 2
"""

UNLISTED_GEARS_SQL = f"""
SELECT geartype, count(*) AS n_rows, {_skip('fishing_hours')} AS hours,
       lower(trim(geartype)) AS normalized,
       CASE WHEN lower(trim(geartype)) IN {_LISTED} THEN
         {_GROUP.replace('geartype', 'lower(trim(geartype))')} END AS normalized_group
FROM effort_observed WHERE geartype IS NULL OR geartype NOT IN {_LISTED}
GROUP BY geartype
"""

QUALITY_PROFILE_SQL = f"""
WITH d AS (SELECT area_modelling_window, count(*) AS n FROM
             (SELECT DISTINCT * FROM effort_observed) GROUP BY ALL)
SELECT e.area_modelling_window, count(*) AS n_rows,
  count(*) FILTER (WHERE cell_ll_lat IS NULL OR cell_ll_lon IS NULL) AS n_null_coord,
  count(*) FILTER (WHERE cell_ll_lat IS NOT NULL AND cell_ll_lon IS NOT NULL AND
     (cell_ll_lat <> CAST({_r('cell_ll_lat', 2)} AS DOUBLE) OR cell_ll_lon <> CAST({_r('cell_ll_lon', 2)} AS DOUBLE))) AS n_off_grid,
  count(*) FILTER (WHERE dec_date IS NULL) AS n_null_date,
  count(*) FILTER (WHERE geartype IS NULL) AS n_null_gear,
  count(*) FILTER (WHERE geartype IS NOT NULL AND geartype NOT IN {_LISTED}) AS n_unlisted_gear,
  count(*) FILTER (WHERE fishing_hours IS NULL) AS n_null_hours,
  count(*) FILTER (WHERE isnan(fishing_hours)) AS n_nan_hours,
  count(*) FILTER (WHERE fishing_hours < 0 AND NOT isnan(fishing_hours)) AS n_negative_hours,
  count(*) - any_value(d.n) AS n_repeats
FROM effort_observed e JOIN d ON e.area_modelling_window IS NOT DISTINCT FROM d.area_modelling_window
GROUP BY e.area_modelling_window
"""

OFF_GRID_LOSS_SQL = f"""
WITH s AS (SELECT *, cell_ll_lat = CAST(round(cell_ll_lat * 100) AS DOUBLE) / 100.0
                  AND cell_ll_lon = CAST(round(cell_ll_lon * 100) AS DOUBLE) / 100.0
                  AND dec_date IS NOT NULL AS kept
           FROM ({SPARSE_EFFORT_SQL}) WHERE area_modelling_window IN {_WINDOWS})
SELECT geartype, area_modelling_window,
  count(*) FILTER (WHERE NOT coalesce(kept, false)) AS lost_rows,
  coalesce(sum(fishing_hours) FILTER (WHERE NOT coalesce(kept, false) AND NOT isnan(fishing_hours)), 0.0) AS lost_hours,
  coalesce(sum(fishing_hours) FILTER (WHERE kept AND NOT isnan(fishing_hours)), 0.0) AS kept_hours
FROM s GROUP BY ALL
"""

PANEL_SUMMARY_SQL = f"""
SELECT geartype, area_modelling_window, count(*) AS n_rows,
  count(*) FILTER (WHERE fishing_hours > 0 AND NOT isnan(fishing_hours)) AS n_positive,
  count(*) FILTER (WHERE isnan(fishing_hours)) AS n_nan,
  {_skip('fishing_hours')} AS total_hours
FROM (({DENSE_PANELS_SQL}) UNION ALL ({TOTAL_PANELS_SQL})) GROUP BY ALL
"""

_DAY = """CASE WHEN dec_date IS NOT NULL AND NOT isnan(dec_date) THEN
  CAST(make_date(CAST(floor(dec_date) AS INT), 1, 1)
       + CAST(floor((dec_date - floor(dec_date))
              * (dayofyear(make_date(CAST(floor(dec_date) AS INT), 12, 31))) + 0.5) AS INT) AS DATE) END"""

CALENDAR_GAPS_SQL = f"""
WITH c AS (SELECT {_GROUP} AS g, area_modelling_window AS w, {_DAY} AS day FROM effort_observed
           WHERE area_modelling_window IN {_WINDOWS} AND dec_date IS NOT NULL),
d AS (SELECT DISTINCT g, w, day FROM c WHERE g IN ('towed', 'static') AND year(day) = 2025),
l AS (SELECT g, w,
        day - coalesce(lag(day) OVER (PARTITION BY g, w ORDER BY day), DATE '2024-12-31') - 1 AS gap_before,
        CASE WHEN lead(day) OVER (PARTITION BY g, w ORDER BY day) IS NULL THEN DATE '2026-01-01' - day - 1 END AS gap_after
      FROM d),
per AS (SELECT g, w, count(*) AS n, greatest(max(gap_before), max(gap_after)) AS longest FROM l GROUP BY ALL),
s AS (SELECT g, w FROM (VALUES ('towed'), ('static')) t(g),
        (VALUES ('area_a'), ('area_b_east'), ('area_b_west'), ('area_c'), ('area_d')) u(w))
SELECT s.g AS geartype, s.w AS area_modelling_window, CAST(coalesce(n, 0) AS INT) AS n_observed_days,
       CAST(365 - coalesce(n, 0) AS INT) AS n_missing_days, CAST(coalesce(longest, 365) AS INT) AS longest_gap_days
FROM s LEFT JOIN per USING (g, w)
"""

RECONCILE_SQL = f"""
WITH s AS (SELECT area_modelling_window, cell_ll_lat, cell_ll_lon,
                  CAST({_r('dec_date', 3)} AS DECIMAL(7,3)) AS dec_date, {_skip('fishing_hours')} AS source_hours
           FROM effort_observed WHERE area_modelling_window IN {_WINDOWS}
           GROUP BY ALL HAVING {_skip('fishing_hours')} > 0),
p AS (SELECT area_modelling_window, CAST(cell_ll_lat AS DOUBLE) AS cell_ll_lat, CAST(cell_ll_lon AS DOUBLE) AS cell_ll_lon,
             dec_date, {_skip('fishing_hours')} AS panel_hours
      FROM ({TOTAL_PANELS_SQL}) GROUP BY ALL HAVING {_skip('fishing_hours')} > 0)
SELECT coalesce(s.area_modelling_window, p.area_modelling_window) AS area_modelling_window,
       CASE WHEN s.source_hours IS NOT NULL THEN s.cell_ll_lat ELSE p.cell_ll_lat END AS cell_ll_lat,
       CASE WHEN s.source_hours IS NOT NULL THEN s.cell_ll_lon ELSE p.cell_ll_lon END AS cell_ll_lon,
       CASE WHEN s.source_hours IS NOT NULL THEN s.dec_date ELSE p.dec_date END AS dec_date,
       s.source_hours, p.panel_hours,
       CASE WHEN p.panel_hours IS NULL THEN 'missing' WHEN s.source_hours IS NULL THEN 'extra'
            WHEN abs(s.source_hours - p.panel_hours) <= 1e-9 * greatest(abs(s.source_hours), abs(p.panel_hours))
            THEN 'match' ELSE 'differs' END AS status
FROM s FULL OUTER JOIN p
  ON s.area_modelling_window IS NOT DISTINCT FROM p.area_modelling_window
 AND s.cell_ll_lat IS NOT DISTINCT FROM p.cell_ll_lat AND s.cell_ll_lon IS NOT DISTINCT FROM p.cell_ll_lon
 AND s.dec_date IS NOT DISTINCT FROM p.dec_date
"""

VALIDATE_SQL = f"""
WITH p AS (({DENSE_PANELS_SQL}) UNION ALL ({TOTAL_PANELS_SQL})),
k AS (SELECT geartype, area_modelling_window, count(*) AS n_distinct_keys
      FROM (SELECT DISTINCT geartype, area_modelling_window, cell_ll_lat, cell_ll_lon, dec_date FROM p) GROUP BY ALL),
st AS (SELECT geartype, area_modelling_window, count(*) AS n_rows,
         count(DISTINCT cell_ll_lat) * count(DISTINCT cell_ll_lon)
           * (count(DISTINCT dec_date) + max(CASE WHEN dec_date IS NULL THEN 1 ELSE 0 END)) AS n_expected,
         count(*) FILTER (WHERE fishing_hours IS NULL) AS n_null_hours,
         (max(cell_ll_lat) - min(cell_ll_lat)) * 100 + 1 = count(DISTINCT cell_ll_lat)
           AND (max(cell_ll_lon) - min(cell_ll_lon)) * 100 + 1 = count(DISTINCT cell_ll_lon) AS axes_ok
       FROM p GROUP BY ALL)
SELECT geartype, area_modelling_window, n_rows, n_expected, n_distinct_keys, n_null_hours,
       n_rows = n_expected AND n_rows = n_distinct_keys AND axes_ok AND n_null_hours = 0 AS ok
FROM st JOIN k USING (geartype, area_modelling_window)
"""

EXPAND_GRID_SQL = f"""
SELECT geartype, area_modelling_window, cell_ll_lat, cell_ll_lon, dec_date FROM ({DENSE_PANELS_SQL})
"""

LOAD_PANEL_SQL = f"""
SELECT * FROM ({TOTAL_PANELS_SQL}) WHERE area_modelling_window = 'area_b_east'
"""
