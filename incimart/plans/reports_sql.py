"""Reference SQL (DuckDB dialect) for the reports over the star schema."""

from __future__ import annotations

from incimart.plans.star_sql import DERIVED_CTES, STAR_CTES

_TOTALS = "count(*) AS incidents, CAST(coalesce(sum(f.cantidad), 0) AS BIGINT) AS total_cantidad"

TOTALS_BY_ZONE_YEAR_SQL = f"""WITH {STAR_CTES}
SELECT l.zona, CAST(year(f.id_fecha) AS INTEGER) AS anio, {_TOTALS}
FROM hechos_delito f LEFT JOIN dim_ubicacion l ON f.id_ubicacion = l.id_ubicacion
GROUP BY l.zona, year(f.id_fecha)"""

TOTALS_BY_OFFENCE_YEAR_SQL = f"""WITH {STAR_CTES}
SELECT o.tipo, o.subtipo, CAST(year(f.id_fecha) AS INTEGER) AS anio, {_TOTALS}
FROM hechos_delito f LEFT JOIN dim_delito o ON f.id_delito = o.id_delito
GROUP BY o.tipo, o.subtipo, year(f.id_fecha)"""

TOTALS_BY_HOUR_BAND_SQL = f"""WITH {STAR_CTES}
SELECT f.id_franja, h.tramo, {_TOTALS}
FROM hechos_delito f LEFT JOIN dim_horario h ON f.id_franja = h.id_franja
GROUP BY f.id_franja, h.tramo"""

TOTALS_BY_DISTRICT_SQL = f"""WITH {STAR_CTES}
SELECT l.comuna, max(l.zona) AS zona, max(l.poblacion) AS poblacion, {_TOTALS}
FROM hechos_delito f LEFT JOIN dim_ubicacion l ON f.id_ubicacion = l.id_ubicacion
GROUP BY l.comuna"""

DISTRICT_LOOKUP_SQL = """SELECT coalesce(z.comuna, p.comuna) AS comuna, z.zona, p.poblacion
FROM comuna_zone z FULL OUTER JOIN comuna_population p ON z.comuna = p.comuna"""

TOTALS_BY_DAY_TYPE_SQL = f"""WITH {DERIVED_CTES}
SELECT d.fin_de_semana, d.feriado, {_TOTALS}, count(DISTINCT f.id_fecha) AS dias
FROM hechos_unicos f LEFT JOIN dim_fecha_derived d ON f.id_fecha = d.id_fecha
GROUP BY d.fin_de_semana, d.feriado"""

TOTALS_BY_QUARTER_YEAR_SQL = f"""WITH {DERIVED_CTES}
SELECT d.anio, d.trimestre, d.trimestre_nombre, {_TOTALS}
FROM hechos_unicos f LEFT JOIN dim_fecha_derived d ON f.id_fecha = d.id_fecha
GROUP BY d.anio, d.trimestre, d.trimestre_nombre"""

RATE_BY_DISTRICT_YEAR_SQL = f"""WITH {DERIVED_CTES},
totals AS (
  SELECT l.comuna, CAST(year(f.id_fecha) AS INTEGER) AS anio, {_TOTALS}
  FROM hechos_unicos f LEFT JOIN dim_ubicacion l ON f.id_ubicacion = l.id_ubicacion
  GROUP BY l.comuna, year(f.id_fecha)
)
SELECT t.comuna, t.anio, CAST(p.poblacion AS DOUBLE) AS poblacion, t.incidents, t.total_cantidad,
       t.total_cantidad / CAST(p.poblacion AS DOUBLE) * 100000 AS tasa_100k
FROM totals t LEFT JOIN comuna_population p ON t.comuna = CAST(p.comuna AS VARCHAR)"""

INCIDENTS_BY_NEIGHBOURHOOD_YEAR_SQL = f"""WITH {DERIVED_CTES},
totals AS (
  SELECT CAST(year(f.id_fecha) AS INTEGER) AS anio, l.barrio, {_TOTALS}
  FROM hechos_unicos f LEFT JOIN dim_ubicacion l ON f.id_ubicacion = l.id_ubicacion
  GROUP BY year(f.id_fecha), l.barrio
)
SELECT anio, barrio, incidents, total_cantidad,
       CAST(rank() OVER (PARTITION BY anio ORDER BY total_cantidad DESC) AS INTEGER) AS rank
FROM totals"""

OFFENCE_MIX_BY_ZONE_SQL = f"""WITH {DERIVED_CTES},
totals AS (
  SELECT l.zona, CAST(year(f.id_fecha) AS INTEGER) AS anio, o.tipo, {_TOTALS}
  FROM hechos_unicos f
  LEFT JOIN dim_ubicacion l ON f.id_ubicacion = l.id_ubicacion
  LEFT JOIN dim_delito o ON f.id_delito = o.id_delito
  GROUP BY l.zona, year(f.id_fecha), o.tipo
)
SELECT zona, anio, tipo, incidents, total_cantidad,
       CASE WHEN sum(total_cantidad) OVER (PARTITION BY zona, anio) <> 0
            THEN total_cantidad / CAST(sum(total_cantidad) OVER (PARTITION BY zona, anio) AS DOUBLE) END AS share
FROM totals"""

WEAPON_MOTORCYCLE_RATES_SQL = f"""WITH {DERIVED_CTES},
totals AS (
  SELECT o.tipo, CAST(year(f.id_fecha) AS INTEGER) AS anio, count(*) AS incidents,
         count(*) FILTER (WHERE o.uso_arma) AS con_arma, count(*) FILTER (WHERE o.uso_moto) AS con_moto
  FROM hechos_unicos f LEFT JOIN dim_delito o ON f.id_delito = o.id_delito
  GROUP BY o.tipo, year(f.id_fecha)
)
SELECT tipo, anio, incidents, con_arma, con_moto,
       con_arma / CAST(incidents AS DOUBLE) AS share_arma, con_moto / CAST(incidents AS DOUBLE) AS share_moto
FROM totals"""
