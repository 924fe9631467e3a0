"""Reference SQL (DuckDB) for containment of cell centres in the modelling windows.

Rings are exploded to edges with their ends ordered by latitude; a point is
inside when an odd number of edges with ``y1 <= py < y2`` cross the eastward
ray strictly east of it.
"""

WINDOW_EDGES_SQL = """
WITH p AS (SELECT area_modelling_window, unnest(geometry) AS poly FROM modelling_windows),
r AS (SELECT area_modelling_window, unnest(poly) AS ring FROM p),
i AS (SELECT area_modelling_window, ring, unnest(range(1, len(ring) + 1)) AS k FROM r WHERE len(ring) > 1),
s AS (SELECT area_modelling_window, ring[k] AS a, ring[(k % len(ring)) + 1] AS b FROM i)
SELECT area_modelling_window,
       CASE WHEN a.y < b.y THEN a.x ELSE b.x END AS x1, CASE WHEN a.y < b.y THEN a.y ELSE b.y END AS y1,
       CASE WHEN a.y < b.y THEN b.x ELSE a.x END AS x2, CASE WHEN a.y < b.y THEN b.y ELSE a.y END AS y2
FROM s WHERE a.y <> b.y
"""

ASSIGN_CELLS_SQL = f"""
WITH e AS ({WINDOW_EDGES_SQL}),
c AS (SELECT DISTINCT cell_ll_lat, cell_ll_lon,
         CAST(CAST(printf('%.14e', cell_ll_lat) AS DECIMAL(38,18)) + 0.005 AS DOUBLE) AS cy,
         CAST(CAST(printf('%.14e', cell_ll_lon) AS DECIMAL(38,18)) + 0.005 AS DOUBLE) AS cx
      FROM effort_observed WHERE cell_ll_lat IS NOT NULL AND cell_ll_lon IS NOT NULL)
SELECT cell_ll_lat, cell_ll_lon, area_modelling_window
FROM c JOIN e ON e.y1 <= c.cy AND c.cy < e.y2 AND e.x1 + (c.cy - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > c.cx
GROUP BY ALL HAVING count(*) % 2 = 1
"""
