"""Reference SQL (DuckDB dialect) for the star schema and its reports, over the dataset's tables."""

from __future__ import annotations

from incimart.plans.cleaning_sql import CLEANING_CTES

DIM_DELITO_CTE = """dim_delito AS (
  SELECT CAST(row_number() OVER (ORDER BY first_orden) AS INTEGER) AS id_delito, tipo, subtipo, uso_arma, uso_moto
  FROM (SELECT tipo, subtipo, uso_arma, uso_moto, min(orden) AS first_orden FROM clean
        GROUP BY tipo, subtipo, uso_arma, uso_moto))"""

DIM_UBICACION_CTE = """locations AS (
  SELECT CAST(row_number() OVER (ORDER BY first_orden) AS INTEGER) AS id_ubicacion, barrio, comuna, latitud, longitud
  FROM (SELECT barrio, comuna, latitud, longitud, min(orden) AS first_orden FROM clean
        GROUP BY barrio, comuna, latitud, longitud)),
dim_ubicacion AS (
  SELECT l.id_ubicacion, l.barrio, l.comuna, l.latitud, l.longitud, z.zona, CAST(p.poblacion AS DOUBLE) AS poblacion
  FROM locations l
  LEFT JOIN comuna_zone z ON CAST(z.comuna AS VARCHAR) = l.comuna
  LEFT JOIN comuna_population p ON CAST(p.comuna AS VARCHAR) = l.comuna)"""

DIM_HORARIO_CTE = """hours AS (
  SELECT CAST(row_number() OVER (ORDER BY franja) AS INTEGER) AS id_franja, CAST(franja AS VARCHAR) AS franja,
         franja AS hora_inicio, franja + 1 AS hora_fin,
         CAST(franja AS VARCHAR) || ' - ' || CAST(franja + 1 AS VARCHAR) AS tramo
  FROM (SELECT DISTINCT franja FROM clean WHERE franja IS NOT NULL)),
dim_horario AS (
  SELECT * FROM hours
  UNION ALL
  SELECT CAST(coalesce(max(id_franja), 0) + 1 AS INTEGER), 'No especificado', NULL, NULL, 'No especificado' FROM hours)"""


def _calendar(d: str) -> str:
    week = f"CAST(ceil(day({d}) / 7.0) AS INTEGER)"
    quarter = f"CAST(quarter({d}) AS INTEGER)"
    period = f"CAST(ceil(month({d}) / 4.0) AS INTEGER)"
    return f"""CAST(month({d}) AS INTEGER) AS mes_numero,
         CAST(isodow({d}) AS INTEGER) AS dia_numero,
         {week} AS semana_mes,
         CASE {week} WHEN 1 THEN 'Semana 1' WHEN 2 THEN 'Semana 2' WHEN 3 THEN 'Semana 3'
                     WHEN 4 THEN 'Semana 4' ELSE 'Semana 5' END AS semana_mes_nombre,
         {quarter} AS trimestre,
         CASE {quarter} WHEN 1 THEN 'Primer trimestre' WHEN 2 THEN 'Segundo trimestre'
                        WHEN 3 THEN 'Tercer trimestre' WHEN 4 THEN 'Cuarto trimestre' END AS trimestre_nombre,
         {period} AS cuatrimestre,
         CASE {period} WHEN 1 THEN 'Primer cuatrimestre' WHEN 2 THEN 'Segundo cuatrimestre'
                       WHEN 3 THEN 'Tercer cuatrimestre' END AS cuatrimestre_nombre,
         coalesce({d} IN (SELECT fecha FROM holiday), false) AS feriado"""


DATE_COLUMNS_SQL = (
    "id_fecha, anio, mes_numero, mes_nombre, dia_numero, dia_nombre, semana_mes, semana_mes_nombre, trimestre, "
    "trimestre_nombre, cuatrimestre, cuatrimestre_nombre, fin_de_semana, feriado"
)

DIM_FECHA_CTE = f"""dates_observed AS (SELECT DISTINCT fecha, anio, mes, dia FROM clean),
dim_fecha AS (
  SELECT {DATE_COLUMNS_SQL} FROM (
    SELECT fecha AS id_fecha, anio, mes AS mes_nombre, dia AS dia_nombre,
           coalesce(dia IN ('Sabado', 'Domingo'), false) AS fin_de_semana,
           {_calendar('fecha')}
    FROM dates_observed))"""

DIM_FECHA_DERIVED_CTE = f"""dates_unique AS (SELECT DISTINCT fecha FROM clean WHERE fecha IS NOT NULL),
dim_fecha_derived AS (
  SELECT {DATE_COLUMNS_SQL} FROM (
    SELECT fecha AS id_fecha, CAST(year(fecha) AS INTEGER) AS anio,
           ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
            'Octubre', 'Noviembre', 'Diciembre'][month(fecha)] AS mes_nombre,
           ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][isodow(fecha)] AS dia_nombre,
           isodow(fecha) >= 6 AS fin_de_semana,
           {_calendar('fecha')}
    FROM dates_unique))"""

_KEYED = """SELECT c.orden, c.fecha AS id_fecha,
         CAST(coalesce(c.franja + 1, 25) AS INTEGER) AS id_franja, o.id_delito, l.id_ubicacion, c.cantidad
  FROM clean c
  LEFT JOIN dim_delito o ON c.tipo IS NOT DISTINCT FROM o.tipo AND c.subtipo IS NOT DISTINCT FROM o.subtipo
       AND c.uso_arma IS NOT DISTINCT FROM o.uso_arma AND c.uso_moto IS NOT DISTINCT FROM o.uso_moto
  LEFT JOIN dim_ubicacion l ON c.barrio IS NOT DISTINCT FROM l.barrio AND c.comuna IS NOT DISTINCT FROM l.comuna
       AND c.latitud IS NOT DISTINCT FROM l.latitud AND c.longitud IS NOT DISTINCT FROM l.longitud"""

FACTS_CTE = f"""keyed AS ({_KEYED}),
hechos_delito AS (
  SELECT k.id_fecha, k.id_franja, k.id_delito, k.id_ubicacion, k.cantidad
  FROM keyed k LEFT JOIN (SELECT id_fecha AS f FROM dim_fecha) d ON k.id_fecha IS NOT DISTINCT FROM d.f)"""

FACTS_DERIVED_CTE = f"""hechos_unicos AS ({_KEYED})"""

STAR_CTES = ",\n".join([CLEANING_CTES, DIM_DELITO_CTE, DIM_UBICACION_CTE, DIM_HORARIO_CTE, DIM_FECHA_CTE, FACTS_CTE])
DERIVED_CTES = ",\n".join([CLEANING_CTES, DIM_DELITO_CTE, DIM_UBICACION_CTE, DIM_FECHA_DERIVED_CTE, FACTS_DERIVED_CTE])

OFFENCE_DIMENSION_SQL = f"WITH {CLEANING_CTES},\n{DIM_DELITO_CTE} SELECT * FROM dim_delito"
LOCATION_DIMENSION_SQL = f"WITH {CLEANING_CTES},\n{DIM_UBICACION_CTE} SELECT * FROM dim_ubicacion"
HOUR_DIMENSION_SQL = f"WITH {CLEANING_CTES},\n{DIM_HORARIO_CTE} SELECT * FROM dim_horario"
DATE_DIMENSION_SQL = f"WITH {CLEANING_CTES},\n{DIM_FECHA_CTE} SELECT * FROM dim_fecha"
DATE_DIMENSION_DERIVED_SQL = f"WITH {CLEANING_CTES},\n{DIM_FECHA_DERIVED_CTE} SELECT * FROM dim_fecha_derived"
INCIDENT_FACTS_SQL = f"WITH {STAR_CTES} SELECT * FROM hechos_delito"
INCIDENT_FACTS_DERIVED_SQL = f"WITH {DERIVED_CTES} SELECT * FROM hechos_unicos"

STAR_ROW_COUNTS_SQL = f"""WITH {STAR_CTES}
SELECT 'hechos_delito' AS table_name, count(*) AS row_count FROM hechos_delito
UNION ALL SELECT 'dim_delito', count(*) FROM dim_delito
UNION ALL SELECT 'dim_ubicacion', count(*) FROM dim_ubicacion
UNION ALL SELECT 'dim_horario', count(*) FROM dim_horario
UNION ALL SELECT 'dim_fecha', count(*) FROM dim_fecha"""

REBUILD_ROW_COUNTS_SQL = f"""WITH {STAR_CTES}
SELECT 'consolidado' AS table_name, count(*) AS row_count FROM incident_raw
UNION ALL SELECT 'limpio', count(*) FROM clean
UNION ALL SELECT 'hechos_delito', count(*) FROM hechos_delito
UNION ALL SELECT 'dim_delito', count(*) FROM dim_delito
UNION ALL SELECT 'dim_ubicacion', count(*) FROM dim_ubicacion
UNION ALL SELECT 'dim_horario', count(*) FROM dim_horario
UNION ALL SELECT 'dim_fecha', count(*) FROM dim_fecha"""

STAR_KEY_CHECK_SQL = f"""WITH {STAR_CTES}
SELECT 'id_fecha' AS key_name, count(*) AS fact_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_fecha d WHERE d.id_fecha IS NOT DISTINCT FROM f.id_fecha)) AS orphans
FROM hechos_delito f
UNION ALL
SELECT 'id_franja', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_horario d WHERE d.id_franja IS NOT DISTINCT FROM f.id_franja))
FROM hechos_delito f
UNION ALL
SELECT 'id_delito', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_delito d WHERE d.id_delito IS NOT DISTINCT FROM f.id_delito))
FROM hechos_delito f
UNION ALL
SELECT 'id_ubicacion', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM dim_ubicacion d WHERE d.id_ubicacion IS NOT DISTINCT FROM f.id_ubicacion))
FROM hechos_delito f"""
