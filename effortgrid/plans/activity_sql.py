"""Reference SQL (DuckDB) for the vessel-position and area-containment jobs, used by the test suite.

Containment follows the same even-odd rule as the Spark code: edges with
``y1 <= py < y2`` whose crossing lies strictly east of the point count.
Area vertices are reprojected from Web Mercator with R = 6378137.
"""

from .panel_sql import DENSE_PANELS_SQL
from .spatial_sql import WINDOW_EDGES_SQL

_VALID = "lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon >= -180 AND lon < 180"


def _floor_cell(x: str) -> str:
    return f"CAST(floor(CAST(printf('%.14e', {x}) AS DECIMAL(38,18)) * 100) / 100 AS DECIMAL(5,2))"


def _centre(x: str) -> str:
    return f"CAST(CAST(printf('%.14e', {x}) AS DECIMAL(38,18)) + 0.005 AS DOUBLE)"


_DEC_DATE = (
    "year(d) + (dayofyear(d) - 1) / CAST(dayofyear(make_date(year(d), 12, 31)) AS DOUBLE)"
)

AREA_EDGES_SQL = """
WITH f AS (SELECT objectid, area_full, srid, unnest(geometry) AS poly FROM area_features WHERE area_full IS NOT NULL),
r AS (SELECT objectid, area_full, srid, unnest(poly) AS ring FROM f),
i AS (SELECT objectid, area_full, srid, ring, unnest(range(1, len(ring) + 1)) AS k FROM r WHERE len(ring) > 1),
v AS (SELECT objectid, area_full,
        CASE WHEN srid = 3857 THEN degrees(ring[k].x / 6378137.0) ELSE ring[k].x END AS a_x,
        CASE WHEN srid = 3857 THEN degrees(atan(sinh(ring[k].y / 6378137.0))) ELSE ring[k].y END AS a_y,
        CASE WHEN srid = 3857 THEN degrees(ring[(k % len(ring)) + 1].x / 6378137.0) ELSE ring[(k % len(ring)) + 1].x END AS b_x,
        CASE WHEN srid = 3857 THEN degrees(atan(sinh(ring[(k % len(ring)) + 1].y / 6378137.0)))
             ELSE ring[(k % len(ring)) + 1].y END AS b_y
      FROM i)
SELECT objectid, area_full,
       CASE WHEN a_y < b_y THEN a_x ELSE b_x END AS x1, CASE WHEN a_y < b_y THEN a_y ELSE b_y END AS y1,
       CASE WHEN a_y < b_y THEN b_x ELSE a_x END AS x2, CASE WHEN a_y < b_y THEN b_y ELSE a_y END AS y2
FROM v WHERE a_y <> b_y
"""


def _inside(points: str, keys: str, edges: str, feature: str, px: str = "px", py: str = "py") -> str:
    return f"""
SELECT {keys}, {feature}
FROM ({points}) p JOIN ({edges}) e
  ON e.y1 <= p.{py} AND p.{py} < e.y2 AND e.x1 + (p.{py} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > p.{px}
GROUP BY ALL HAVING count(*) % 2 = 1
"""


_POSITION_AREAS = _inside(
    f"SELECT event_id, lon AS px, lat AS py FROM vessel_activity WHERE {_VALID}",
    "event_id",
    AREA_EDGES_SQL,
    "objectid, area_full",
)

SNAP_SQL = f"""
SELECT event_id, {_floor_cell('lat')} AS cell_ll_lat, {_floor_cell('lon')} AS cell_ll_lon, d AS obs_date,
       CAST(round(CAST(printf('%.14e', {_DEC_DATE}) AS DECIMAL(38,18)), 3) AS DECIMAL(7,3)) AS dec_date
FROM (SELECT *, CAST(ts AS DATE) AS d FROM vessel_activity WHERE {_VALID})
"""

DEDUP_SQL = """
SELECT event_id, vessel_id, ts, lat, lon, speed_knots, geartype, fishing_hours, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY vessel_id, ts, lat, lon, speed_knots, geartype, fishing_hours
                                   ORDER BY received_at, event_id) AS rn FROM vessel_activity)
WHERE rn = 1
"""

LATE_SQL = """
SELECT event_id, vessel_id, ts, received_at, (epoch_us(received_at) - epoch_us(ts)) / 3.6e9 AS delay_hours
FROM vessel_activity WHERE (epoch_us(received_at) - epoch_us(ts)) / 3.6e9 > 24
"""

CLIP_SQL = f"""
SELECT event_id, vessel_id, ts, lat, lon FROM vessel_activity
WHERE event_id IN (SELECT event_id FROM ({_POSITION_AREAS}) WHERE area_full = '93.5.c')
"""

REPORT_SQL = f"""
SELECT {_floor_cell('lat')} AS cell_ll_lat, {_floor_cell('lon')} AS cell_ll_lon, CAST(ts AS DATE) AS obs_date,
       geartype, sum(fishing_hours) AS fishing_hours
FROM vessel_activity
WHERE event_id IN (SELECT event_id FROM ({_POSITION_AREAS}) WHERE area_full = '93.5.c')
  AND CAST(ts AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY ALL
"""

ALL_AREAS_SQL = f"""
WITH a AS (SELECT DISTINCT event_id, area_full FROM ({_POSITION_AREAS}))
SELECT a.area_full, {_floor_cell('lat')} AS cell_ll_lat, {_floor_cell('lon')} AS cell_ll_lon,
       CAST(ts AS DATE) AS obs_date, geartype, sum(fishing_hours) AS fishing_hours
FROM vessel_activity v JOIN a USING (event_id)
WHERE CAST(ts AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY ALL
"""

OUTSIDE_SQL = f"""
SELECT event_id, lat, lon,
  CASE WHEN lat IS NULL OR lon IS NULL THEN 'missing'
       WHEN NOT ({_VALID}) THEN 'invalid'
       WHEN lat = 0 AND lon = 0 THEN 'null_island'
       ELSE 'outside' END AS reason
FROM vessel_activity
WHERE lat IS NULL OR lon IS NULL OR NOT ({_VALID}) OR (lat = 0 AND lon = 0)
   OR event_id NOT IN (SELECT event_id FROM ({_POSITION_AREAS}))
"""

VESSEL_WINDOW_SQL = f"""
WITH w AS ({_inside(f"SELECT event_id, lon AS px, lat AS py FROM vessel_activity WHERE {_VALID}", "event_id",
                    WINDOW_EDGES_SQL, "area_modelling_window")}),
t AS (SELECT w.area_modelling_window, v.vessel_id, CAST(v.ts AS DATE) AS d, v.fishing_hours
      FROM vessel_activity v JOIN w USING (event_id))
SELECT area_modelling_window, vessel_id, CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month,
       coalesce(sum(fishing_hours), 0.0) AS fishing_hours,
       CAST(count(DISTINCT CASE WHEN fishing_hours > 0 AND NOT isnan(fishing_hours) THEN d END) AS INT) AS fishing_days,
       count(*) AS n_positions
FROM t GROUP BY ALL
"""

LABEL_MISMATCH_SQL = f"""
WITH cells AS (SELECT DISTINCT cell_ll_lat, cell_ll_lon, {_centre('cell_ll_lat')} AS py, {_centre('cell_ll_lon')} AS px
               FROM effort_observed WHERE cell_ll_lat IS NOT NULL AND cell_ll_lon IS NOT NULL),
ins AS ({_inside("SELECT * FROM cells", "cell_ll_lat, cell_ll_lon", WINDOW_EDGES_SQL, "area_modelling_window")}),
names AS (SELECT DISTINCT area_modelling_window AS label FROM modelling_windows)
SELECT e.area_modelling_window, count(*) AS n_rows,
  count(*) FILTER (WHERE e.cell_ll_lat IS NULL OR e.cell_ll_lon IS NULL) AS n_null_coord,
  count(*) FILTER (WHERE e.area_modelling_window IS NULL OR e.area_modelling_window NOT IN (SELECT label FROM names))
    AS n_unknown_label,
  count(*) FILTER (WHERE e.cell_ll_lat IS NOT NULL AND e.cell_ll_lon IS NOT NULL
                     AND e.area_modelling_window IN (SELECT label FROM names)
                     AND NOT EXISTS (SELECT 1 FROM ins WHERE ins.cell_ll_lat = e.cell_ll_lat
                                     AND ins.cell_ll_lon = e.cell_ll_lon
                                     AND ins.area_modelling_window = e.area_modelling_window)) AS n_outside
FROM effort_observed e GROUP BY e.area_modelling_window
"""

AREA_CODE_SQL = f"""
WITH cells AS (SELECT DISTINCT cell_ll_lat, cell_ll_lon, {_centre('cell_ll_lat')} AS py, {_centre('cell_ll_lon')} AS px
               FROM effort_observed WHERE cell_ll_lat IS NOT NULL AND cell_ll_lon IS NOT NULL),
ins AS (SELECT DISTINCT cell_ll_lat, cell_ll_lon, area_full FROM
        ({_inside("SELECT * FROM cells", "cell_ll_lat, cell_ll_lon", AREA_EDGES_SQL, "objectid, area_full")})),
e AS (SELECT *, CASE WHEN dec_date IS NOT NULL AND NOT isnan(dec_date) THEN
        CAST(make_date(CAST(floor(dec_date) AS INT), 1, 1)
             + CAST(floor((dec_date - floor(dec_date)) * dayofyear(make_date(CAST(floor(dec_date) AS INT), 12, 31)) + 0.5)
                    AS INT) AS DATE) END AS day
      FROM effort_observed)
SELECT ins.area_full, year(day) AS year, month(day) AS month,
       coalesce(sum(CASE WHEN NOT isnan(fishing_hours) THEN fishing_hours END), 0.0) AS fishing_hours, count(*) AS n_rows
FROM e LEFT JOIN ins ON e.cell_ll_lat = ins.cell_ll_lat AND e.cell_ll_lon = ins.cell_ll_lon
GROUP BY ALL
"""

STREAM_DAILY_SQL = f"""
SELECT {_floor_cell('lat')} AS cell_ll_lat, {_floor_cell('lon')} AS cell_ll_lon, CAST(ts AS DATE) AS obs_date,
       geartype, sum(fishing_hours) AS fishing_hours, count(*) AS n_positions
FROM vessel_activity WHERE {_VALID} GROUP BY ALL
"""

LIST_REPORT_FILES_SQL = """
SELECT path, modified_at FROM report_files WHERE ends_with(regexp_extract(path, '[^/]*$'), '.csv')
"""

# Exact distinct vessels per cell and day; the Spark job estimates these within a stated error.
EXACT_VESSELS_SQL = f"""
SELECT {_floor_cell('lat')} AS cell_ll_lat, {_floor_cell('lon')} AS cell_ll_lon, CAST(ts AS DATE) AS obs_date,
       count(DISTINCT vessel_id) AS n_vessels
FROM vessel_activity WHERE {_VALID} AND fishing_hours > 0 AND NOT isnan(fishing_hours) GROUP BY ALL
"""

FISHING_EVENTS_SQL = f"""
WITH p AS (SELECT DISTINCT vessel_id, ts, lat, lon, speed_knots, geartype, fishing_hours FROM vessel_activity
           WHERE {_VALID} AND NOT (lat = 0 AND lon = 0) AND fishing_hours > 0 AND NOT isnan(fishing_hours)),
b AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY vessel_id ORDER BY ts) > INTERVAL 24 HOURS, true) AS begins FROM p),
e AS (SELECT *, sum(CASE WHEN begins THEN 1 ELSE 0 END) OVER (PARTITION BY vessel_id ORDER BY ts) AS event FROM b)
SELECT vessel_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_positions, sum(fishing_hours) AS fishing_hours,
       avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM e GROUP BY vessel_id, event
"""

PANEL_AT_POSITIONS_SQL = f"""
WITH panel AS ({DENSE_PANELS_SQL}),
hit AS (SELECT s.event_id, p.area_modelling_window, p.geartype, p.fishing_hours
        FROM ({SNAP_SQL}) s LEFT JOIN panel p USING (cell_ll_lat, cell_ll_lon, dec_date))
SELECT event_id, area_modelling_window, max(CASE WHEN geartype = 'towed' THEN fishing_hours END) AS towed_hours,
       max(CASE WHEN geartype = 'static' THEN fishing_hours END) AS static_hours
FROM hit GROUP BY ALL
"""
