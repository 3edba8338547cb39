"""Reference SQL (DuckDB dialect) for the cleaning steps, over the dataset's tables as views.

Tests run these statements next to the Spark jobs and compare the results. The common table
expressions build on each other in the cleaning order, so later statements reuse them.
"""

from __future__ import annotations

# A decimal number, optionally signed and padded with blanks.
_DECIMAL = r"'^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$'"


def _int(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_DECIMAL}) THEN TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS INTEGER) END"


def _double(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_DECIMAL}) THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _date(c: str) -> str:
    parts = f"string_split(replace({c}, '/', '-'), '-')"
    return (
        f"CASE WHEN regexp_matches({c}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
        f"OR regexp_matches({c}, '^[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}$') "
        f"THEN TRY_CAST(printf('%s-%02d-%02d', {parts}[1], CAST({parts}[2] AS INTEGER), "
        f"CAST({parts}[3] AS INTEGER)) AS DATE) "
        f"WHEN regexp_matches({c}, '^[0-9]{{8}}$') "
        f"THEN TRY_CAST(substr({c}, 1, 4) || '-' || substr({c}, 5, 2) || '-' || substr({c}, 7, 2) AS DATE) END"
    )


def _fill(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ('', 'NULL') THEN 'No especificado' ELSE {c} END"


def _title(c: str) -> str:
    return (
        f"array_to_string(list_transform(range(1, length({c}) + 1), lambda i: "
        f"CASE WHEN i = 1 OR NOT regexp_matches(substr({c}, i - 1, 1), '[\\p{{L}}\\p{{M}}]') "
        f"THEN upper(substr({c}, i, 1)) ELSE lower(substr({c}, i, 1)) END), '')"
    )


INCIDENT_COLUMNS_SQL = (
    "orden, anio, mes, dia, fecha, franja, tipo, subtipo, uso_arma, uso_moto, barrio, comuna, "
    "latitud, longitud, cantidad"
)

TYPED_CTE = f"""typed AS (
  SELECT orden, {_int('anio')} AS anio, mes, dia, {_date('fecha')} AS fecha, {_int('franja')} AS franja,
         tipo, subtipo, uso_arma = 'SI' AS uso_arma, uso_moto = 'SI' AS uso_moto, barrio, comuna,
         latitud, longitud, {_int('cantidad')} AS cantidad
  FROM incident_raw)"""

CANDIDATES_CTE = """candidates AS (
  SELECT barrio, latitud, longitud, count(*) AS n
  FROM typed WHERE latitud IS NOT NULL AND longitud IS NOT NULL
  GROUP BY barrio, latitud, longitud)"""

CANONICAL_CTE = """canonical AS (
  SELECT b.barrio, coalesce(o.latitud, b.latitud) AS latitud, coalesce(o.longitud, b.longitud) AS longitud
  FROM (SELECT barrio, latitud, longitud FROM candidates
        QUALIFY row_number() OVER (PARTITION BY barrio ORDER BY n DESC, latitud, longitud) = 1) b
  LEFT JOIN coord_override o ON o.barrio = b.barrio)"""

REPLACED_CTE = f"""replaced AS (
  SELECT t.orden, t.anio, t.mes, t.dia, t.fecha, t.franja, t.tipo, t.subtipo, t.uso_arma, t.uso_moto,
         t.barrio, t.comuna, {_double('c.latitud')} AS latitud, {_double('c.longitud')} AS longitud, t.cantidad
  FROM typed t LEFT JOIN canonical c ON t.barrio IS NOT DISTINCT FROM c.barrio)"""

FILLED_CTE = f"""filled AS (
  SELECT orden, anio, {_fill('mes')} AS mes, {_fill('dia')} AS dia, fecha, franja, {_fill('tipo')} AS tipo,
         {_fill('subtipo')} AS subtipo, uso_arma, uso_moto, {_fill('barrio')} AS barrio,
         {_fill('comuna')} AS comuna, latitud, longitud, cantidad
  FROM replaced)"""

REPAIRED_CTE = """repaired AS (
  SELECT orden, anio, mes, dia, fecha, franja, tipo, subtipo, uso_arma, uso_moto, barrio,
         CASE WHEN comuna = 'No especificado' AND barrio = 'SAN TELMO' THEN '1'
              WHEN comuna = 'No especificado' AND barrio = 'VILLA GRAL. MITRE' THEN '11'
              ELSE comuna END AS comuna,
         latitud, longitud, cantidad
  FROM filled)"""

TITLED_CTE = f"""titled AS (
  SELECT orden, anio, {_title('mes')} AS mes, {_title('dia')} AS dia, fecha, franja, tipo, subtipo,
         uso_arma, uso_moto, {_title('barrio')} AS barrio, comuna, latitud, longitud, cantidad
  FROM repaired)"""

CLEAN_CTE = """clean AS (
  SELECT min(orden) AS orden, anio, mes, dia, fecha, franja, tipo, subtipo, uso_arma, uso_moto,
         barrio, comuna, latitud, longitud, cantidad
  FROM titled
  GROUP BY anio, mes, dia, fecha, franja, tipo, subtipo, uso_arma, uso_moto, barrio, comuna,
           latitud, longitud, cantidad)"""

# Every cleaning step as one chain of common table expressions, ending in ``clean``.
CLEANING_CTES = ",\n".join(
    [TYPED_CTE, CANDIDATES_CTE, CANONICAL_CTE, REPLACED_CTE, FILLED_CTE, REPAIRED_CTE, TITLED_CTE, CLEAN_CTE]
)

TYPED_FIELDS_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed"
COORDINATE_CANDIDATES_SQL = f"WITH {TYPED_CTE}, {CANDIDATES_CTE} SELECT * FROM candidates"
CANONICAL_COORDINATES_SQL = f"WITH {TYPED_CTE}, {CANDIDATES_CTE}, {CANONICAL_CTE} SELECT * FROM canonical"
REPLACED_COORDINATES_SQL = f"WITH {CLEANING_CTES} SELECT * FROM replaced"
FILLED_TEXT_SQL = f"WITH {CLEANING_CTES} SELECT * FROM filled"
REPAIRED_DISTRICT_SQL = f"WITH {CLEANING_CTES} SELECT * FROM repaired"
TITLE_CASED_SQL = f"WITH {CLEANING_CTES} SELECT * FROM titled"
CLEAN_INCIDENTS_SQL = f"WITH {CLEANING_CTES} SELECT {INCIDENT_COLUMNS_SQL} FROM clean"

DISTRICT_FILL_CHECK_SQL = f"""WITH {CLEANING_CTES},
before AS (SELECT comuna, count(*) AS n FROM replaced WHERE comuna IS NOT NULL GROUP BY comuna),
after AS (SELECT comuna, count(*) AS n FROM repaired WHERE comuna IS NOT NULL GROUP BY comuna)
SELECT coalesce(b.comuna, a.comuna) AS comuna, coalesce(b.n, 0) AS n_before, coalesce(a.n, 0) AS n_after
FROM before b FULL OUTER JOIN after a ON a.comuna = b.comuna"""
