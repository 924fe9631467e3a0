"""Reference SQL for the panel jobs, written for DuckDB over the input tables.

Each constant states in plain SQL what one panel job returns; the test suite
runs it against the same Parquet files and compares the results with the
Spark jobs.  Doubles are read as 15-significant-digit decimals with
``printf('%.14e', x)`` before rounding, like the Spark code.
"""

_GROUP = """CASE
  WHEN geartype IN ('drifting_longlines', 'pole_and_line', 'trollers') THEN 'mobile_lines'
  WHEN geartype IN ('fixed_gear', 'pots_and_traps', 'set_gillnets', 'set_longlines') THEN 'static'
  WHEN geartype IN ('trawlers', 'dredge_fishing', 'tuna_purse_seines', 'other_seines',
                    'other_purse_seines', 'purse_seines', 'seiners') THEN 'towed'
  WHEN geartype IN ('fishing', 'inconclusive') THEN 'inconclusive'
  ELSE geartype END"""

_WINDOWS = "('area_a', 'area_b_east', 'area_b_west', 'area_c', 'area_d')"


def _r(x: str, n: int) -> str:
    return f"round(CAST(printf('%.14e', {x}) AS DECIMAL(38,18)), {n})"


CLASSIFIED_EFFORT_SQL = f"""
SELECT cell_ll_lat, cell_ll_lon, dec_date, area_modelling_window, geartype, fishing_hours,
       {_GROUP} AS geartype_grouped
FROM effort_observed
"""

SPARSE_EFFORT_SQL = f"""
SELECT geartype_grouped AS geartype, cell_ll_lat, cell_ll_lon,
       CAST({_r('dec_date', 3)} AS DECIMAL(7,3)) AS dec_date, area_modelling_window,
       sum(fishing_hours) AS fishing_hours
FROM ({CLASSIFIED_EFFORT_SQL}) c
WHERE geartype_grouped IN ('towed', 'static')
GROUP BY ALL
"""


def _panel_sql(sparse_from: str) -> str:
    return f"""
WITH sparse AS ({sparse_from}),
b AS (
  SELECT geartype, area_modelling_window,
         min(CAST({_r('cell_ll_lat', 2)} * 100 AS BIGINT)) AS min_lat,
         max(CAST({_r('cell_ll_lat', 2)} * 100 AS BIGINT)) AS max_lat,
         min(CAST({_r('cell_ll_lon', 2)} * 100 AS BIGINT)) AS min_lon,
         max(CAST({_r('cell_ll_lon', 2)} * 100 AS BIGINT)) AS max_lon
  FROM sparse GROUP BY ALL),
d AS (SELECT DISTINCT geartype, area_modelling_window, dec_date FROM sparse),
g1 AS (
  SELECT geartype, area_modelling_window, dec_date, unnest(range(min_lat, max_lat + 1)) AS la, min_lon, max_lon
  FROM b JOIN d USING (geartype, area_modelling_window)
  WHERE min_lat IS NOT NULL AND min_lon IS NOT NULL),
grid AS (
  SELECT geartype, area_modelling_window, dec_date, la, unnest(range(min_lon, max_lon + 1)) AS lo FROM g1)
SELECT grid.geartype, grid.area_modelling_window,
       CAST(la / 100 AS DECIMAL(5,2)) AS cell_ll_lat, CAST(lo / 100 AS DECIMAL(5,2)) AS cell_ll_lon,
       grid.dec_date, coalesce(s.fishing_hours, 0.0) AS fishing_hours
FROM grid LEFT JOIN sparse s
  ON s.geartype = grid.geartype AND s.area_modelling_window = grid.area_modelling_window
 AND s.cell_ll_lat = CAST(la AS DOUBLE) / 100.0 AND s.cell_ll_lon = CAST(lo AS DOUBLE) / 100.0
 AND s.dec_date = grid.dec_date
"""


DENSE_PANELS_SQL = _panel_sql(f"SELECT * FROM ({SPARSE_EFFORT_SQL}) WHERE area_modelling_window IN {_WINDOWS}")

TOTAL_PANELS_SQL = _panel_sql(
    f"""SELECT 'total' AS geartype, cell_ll_lat, cell_ll_lon,
       CAST({_r('dec_date', 3)} AS DECIMAL(7,3)) AS dec_date, area_modelling_window,
       sum(fishing_hours) AS fishing_hours
FROM effort_observed WHERE area_modelling_window IN {_WINDOWS} GROUP BY ALL"""
)

SNAPPED_PANELS_SQL = _panel_sql(
    f"""SELECT geartype_grouped AS geartype,
       CAST({_r('cell_ll_lat', 2)} AS DOUBLE) AS cell_ll_lat, CAST({_r('cell_ll_lon', 2)} AS DOUBLE) AS cell_ll_lon,
       CAST({_r('dec_date', 3)} AS DECIMAL(7,3)) AS dec_date, area_modelling_window,
       sum(fishing_hours) AS fishing_hours
FROM ({CLASSIFIED_EFFORT_SQL}) c
WHERE geartype_grouped IN ('towed', 'static') AND area_modelling_window IN {_WINDOWS}
GROUP BY ALL"""
)

PANEL_BOUNDS_SQL = f"""
WITH sparse AS (SELECT * FROM ({SPARSE_EFFORT_SQL}) WHERE area_modelling_window IN {_WINDOWS})
SELECT geartype, area_modelling_window,
       CAST(min({_r('cell_ll_lat', 2)}) AS DECIMAL(5,2)) AS min_lat,
       CAST(max({_r('cell_ll_lat', 2)}) AS DECIMAL(5,2)) AS max_lat,
       CAST(min({_r('cell_ll_lon', 2)}) AS DECIMAL(5,2)) AS min_lon,
       CAST(max({_r('cell_ll_lon', 2)}) AS DECIMAL(5,2)) AS max_lon,
       count(DISTINCT dec_date) + max(CASE WHEN dec_date IS NULL THEN 1 ELSE 0 END) AS n_dates,
       coalesce(CAST((max({_r('cell_ll_lat', 2)}) - min({_r('cell_ll_lat', 2)})) * 100 + 1 AS BIGINT)
         * CAST((max({_r('cell_ll_lon', 2)}) - min({_r('cell_ll_lon', 2)})) * 100 + 1 AS BIGINT)
         * (count(DISTINCT dec_date) + max(CASE WHEN dec_date IS NULL THEN 1 ELSE 0 END)), 0) AS n_rows
FROM sparse GROUP BY ALL
"""

OBSERVED_DATES_SQL = f"""
SELECT DISTINCT geartype, area_modelling_window, dec_date
FROM ({SPARSE_EFFORT_SQL}) WHERE area_modelling_window IN {_WINDOWS}
"""
