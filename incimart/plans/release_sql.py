"""Reference SQL (DuckDB dialect) for the release of protected figures, over the dataset's tables."""

from __future__ import annotations

from incimart.plans.cleaning_sql import CLEANING_CTES


def _round(level: int, since: str, place: str, subtype: str) -> str:
    """The groups of a round, and the rows that are left after it."""
    groups = f"PARTITION BY {since}, {place}, tipo, {subtype}"
    return f"""round{level} AS (
  SELECT *, CAST({since} AS DATE) AS desde, {place} AS lugar, {subtype} AS sub, count(*) OVER ({groups}) AS size FROM left{level - 1}),
left{level} AS (SELECT orden, fecha, barrio, comuna, zona, tipo, subtipo, cantidad FROM round{level} WHERE size < 10)"""


_ROUNDS = [
    _round(1, "fecha", "barrio", "subtipo"), _round(2, "date_trunc('month', fecha)", "barrio", "subtipo"),
    _round(3, "date_trunc('month', fecha)", "comuna", "CAST(NULL AS VARCHAR)"), _round(4, "date_trunc('year', fecha)", "zona", "CAST(NULL AS VARCHAR)"),
]

PROTECTED_FIGURES_SQL = f"""WITH {CLEANING_CTES},
left0 AS (
  SELECT c.orden, c.fecha, c.barrio, c.comuna, z.zona, c.tipo, c.subtipo, c.cantidad
  FROM clean c LEFT JOIN comuna_zone z ON CAST(z.comuna AS VARCHAR) = c.comuna),
{', '.join(_ROUNDS)}
""" + "\nUNION ALL\n".join(
    f"SELECT {i} AS nivel, desde, lugar, tipo, sub AS subtipo, count(*) AS incidents, CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS total_cantidad "
    f"FROM round{i} WHERE size >= 10 GROUP BY ALL"
    for i in range(1, 5)
)
