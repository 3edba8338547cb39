"""Reference SQL (DuckDB dialect) for the shift of positions, over the dataset's tables."""

from __future__ import annotations

from incimart.plans.cleaning_sql import CLEANING_CTES

_SUMMARY = """count(*) AS n, quantile_cont(shift, 0.25) AS q1, quantile_cont(shift, 0.5) AS median, quantile_cont(shift, 0.75) AS q3,
       quantile_cont(shift, 0.95) AS p95, avg(shift) AS mean, max(shift) AS max"""
_NUMBER = r"CASE WHEN regexp_matches({0}, '^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$') THEN TRY_CAST(trim({0}) AS DOUBLE) END"

POSITION_SHIFT_SQL = f"""WITH {CLEANING_CTES},
pairs AS (
  SELECT r.barrio, radians({_NUMBER.format('r.latitud')}) AS a, radians({_NUMBER.format('r.longitud')}) AS x,
         radians(p.latitud) AS b, radians(p.longitud) AS y
  FROM incident_raw r JOIN replaced p USING (orden)),
shifts AS (
  SELECT barrio, 2 * 6371000 * asin(sqrt(least(1, pow(sin((b - a) / 2), 2) + cos(a) * cos(b) * pow(sin((y - x) / 2), 2)))) AS shift
  FROM pairs WHERE a <> 0 AND b <> 0 AND x <> 0 AND y <> 0)
SELECT 'barrio' AS ambito, barrio, {_SUMMARY} FROM shifts GROUP BY barrio
UNION ALL
SELECT 'ciudad', NULL, {_SUMMARY} FROM shifts HAVING count(*) > 0"""
