"""Reference SQL (DuckDB) for the area-code and region catalogue jobs, used by the test suite."""

DISTINCT_CODES_SQL = "SELECT area_full, count(*) AS n_features FROM area_features GROUP BY area_full"

OUTPUT_NAMES_SQL = """
WITH c AS (SELECT DISTINCT area_full, regexp_replace(area_full, '[^A-Za-z0-9_.]', '_', 'g') AS safe_name
           FROM area_features WHERE area_full IS NOT NULL)
SELECT area_full, safe_name, safe_name AS layer, safe_name || '.zip' AS archive,
       count(*) OVER (PARTITION BY safe_name) > 1 OR safe_name IN ('.', '..') AS collides
FROM c
"""

LIST_REGIONS_SQL = "SELECT region_id, region_source, iso3, label FROM region_catalogue WHERE region_source = 'EEZ'"

LOOKUP_REGIONS_SQL = """
WITH codes AS (SELECT DISTINCT upper(trim(iso3)) AS code FROM region_catalogue WHERE iso3 IS NOT NULL
               UNION SELECT 'ZZZ'),
cat AS (SELECT upper(trim(iso3)) AS code, region_id, label FROM region_catalogue WHERE region_source = 'EEZ')
SELECT codes.code, cat.region_id, cat.label FROM codes LEFT JOIN cat USING (code)
"""
