"""Reference SQL (DuckDB dialect) for the spellings of names, over the dataset's tables."""

from __future__ import annotations

from incimart.plans.spelling import NAME_FIELDS

SPELLINGS_SQL = f"""WITH texts AS (
  {' UNION ALL '.join(f"SELECT '{c}' AS column_name, {c} AS value FROM incident_raw WHERE {c} IS NOT NULL" for c in NAME_FIELDS)}),
counted AS (SELECT column_name, value, count(*) AS n FROM texts GROUP BY ALL),
named AS (SELECT *, trim(regexp_replace(lower(strip_accents(value)), '\\s+', ' ', 'g')) AS name FROM counted)
SELECT column_name, value, n, first_value(value) OVER (PARTITION BY column_name, name ORDER BY n DESC, value) AS unified
FROM named WHERE name NOT IN ('', 'null')"""
