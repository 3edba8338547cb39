"""Reference SQL (DuckDB dialect) for a star that grows by one extract, over the dataset's tables."""

from __future__ import annotations

from incimart.jobs import LATEST_EXTRACT
from incimart.plans.cleaning_sql import (
    CANDIDATES_CTE, CANONICAL_CTE, CLEAN_CTE, FILLED_CTE, INCIDENT_COLUMNS_SQL, REPAIRED_CTE, REPLACED_CTE, TITLED_CTE, TYPED_CTE,
)

_AFTER_COORDINATES = ",\n".join([REPLACED_CTE, FILLED_CTE, REPAIRED_CTE, TITLED_CTE, CLEAN_CTE])
_DATA = INCIDENT_COLUMNS_SQL.removeprefix("orden, ")


def _typed(condition: str) -> str:
    return TYPED_CTE.replace("FROM incident_raw", f"FROM incident_raw WHERE archivo {condition} '{LATEST_EXTRACT}'")


def _members(name: str, columns: str) -> str:
    """Keys by first appearance: all of the first load's, then those that only the added rows have."""
    return f"""{name} AS (
  SELECT row_number() OVER (ORDER BY least_load, first_orden) AS id, {columns} FROM (
    SELECT {columns}, min(load) AS least_load, min(orden) FILTER (WHERE load = first_load) AS first_orden FROM (
      SELECT *, min(load) OVER (PARTITION BY {columns}) AS first_load FROM both_loads) GROUP BY {columns}))"""


def _same(a: str, b: str, columns: str) -> str:
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in columns.split(", "))


_OFFENCE, _LOCATION = "tipo, subtipo, uso_arma, uso_moto", "barrio, comuna, latitud, longitud"

GROWN_FACTS_SQL = f"""WITH first_coordinates AS (
  WITH {_typed('<>')}, {CANDIDATES_CTE}, {CANONICAL_CTE} SELECT * FROM canonical),
first_clean AS (
  WITH {_typed('<>')}, canonical AS (SELECT * FROM first_coordinates), {_AFTER_COORDINATES} SELECT {INCIDENT_COLUMNS_SQL} FROM clean),
added_coordinates AS (
  WITH {_typed('=')}, {CANDIDATES_CTE}, {CANONICAL_CTE} SELECT * FROM canonical
  WHERE NOT EXISTS (SELECT 1 FROM first_coordinates f WHERE f.barrio IS NOT DISTINCT FROM canonical.barrio)),
added_clean AS (
  WITH {_typed('=')}, canonical AS (SELECT * FROM first_coordinates UNION ALL SELECT * FROM added_coordinates),
  {_AFTER_COORDINATES} SELECT {INCIDENT_COLUMNS_SQL} FROM clean),
new_rows AS (SELECT {_DATA} FROM added_clean EXCEPT SELECT {_DATA} FROM first_clean),
both_loads AS (
  SELECT 1 AS load, * FROM first_clean
  UNION ALL
  SELECT 2 AS load, a.* FROM added_clean a JOIN new_rows n ON {_same('a', 'n', _DATA)}),
{_members('offences', _OFFENCE)},
{_members('locations', _LOCATION)}
SELECT c.orden, c.fecha AS id_fecha, CAST(coalesce(c.franja + 1, 25) AS INTEGER) AS id_franja,
       CAST(o.id AS INTEGER) AS id_delito, CAST(l.id AS INTEGER) AS id_ubicacion, c.cantidad
FROM both_loads c JOIN offences o ON {_same('c', 'o', _OFFENCE)} JOIN locations l ON {_same('c', 'l', _LOCATION)}"""
