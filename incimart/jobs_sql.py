"""Reference SQL (DuckDB dialect) for the profile, statistics, ingestion and publishing jobs in
``incimart.jobs``, over the dataset's tables as views."""

from __future__ import annotations

from incimart.jobs import CLEAN_CATEGORY_FIELDS, RAW_CATEGORY_FIELDS
from incimart.plans.cleaning_sql import CLEANING_CTES, TYPED_CTE
from incimart.sources.tables import RAW_COLUMNS, RAW_SCHEMA

CONSOLIDATED_EXTRACT_SQL = f"SELECT {', '.join(RAW_COLUMNS)} FROM incident_raw"
HEAD_ROWS_SQL = f"SELECT {', '.join(RAW_COLUMNS)} FROM incident_raw ORDER BY orden LIMIT 5"

SCHEMA_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"(SELECT count(*) FROM incident_raw) AS row_count, "
    f"(SELECT CAST({f.name} AS VARCHAR) FROM incident_raw ORDER BY orden LIMIT 1) AS first_value"
    for i, f in enumerate(RAW_SCHEMA.fields)
)

_SUMMARY_VALUES = {
    "anio": "CAST(anio AS DOUBLE)",
    "franja": "CAST(franja AS DOUBLE)",
    "cantidad": "CAST(cantidad AS DOUBLE)",
    "fecha": "CAST(datediff('day', DATE '1970-01-01', fecha) AS DOUBLE)",
}

COLUMN_SUMMARY_SQL = f"WITH {TYPED_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, min({x}) AS min, quantile_cont({x}, 0.25) AS q1, "
    f"quantile_cont({x}, 0.5) AS median, avg({x}) AS mean, quantile_cont({x}, 0.75) AS q3, "
    f"max({x}) AS max, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM typed"
    for c, x in _SUMMARY_VALUES.items()
)

FREQUENCY_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM incident_raw WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in RAW_CATEGORY_FIELDS
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM incident_raw"
    for c in RAW_COLUMNS
)

SENTINEL_ROW_COUNT_SQL = (
    "SELECT count(*) AS n FROM incident_raw WHERE "
    + " OR ".join(f"coalesce({f.name} = 'NULL', false)" for f in RAW_SCHEMA.fields if f.dataType.simpleString() == "string")
)

MEASURE_STATS_SQL = f"""WITH {CLEANING_CTES}
SELECT CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS Total, avg(cantidad) AS Media, stddev_samp(cantidad) AS Desvio
FROM clean"""

MEASURE_VALUE_COUNTS_SQL = f"""WITH {CLEANING_CTES}
SELECT cantidad, count(*) AS n FROM clean WHERE cantidad IS NOT NULL GROUP BY cantidad"""

_NUMERIC_RANK = {"anio", "franja", "uso_arma", "uso_moto"}

RANKED_FREQUENCIES_SQL = f"WITH {CLEANING_CTES},\ncounts AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, "
    f"{f'CAST({c} AS DOUBLE)' if c in _NUMERIC_RANK else 'CAST(NULL AS DOUBLE)'} AS num, count(*) AS n "
    f"FROM clean WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in CLEAN_CATEGORY_FIELDS
) + """)
SELECT column_name, value, n,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY n DESC, num, value) AS INTEGER) AS rank
FROM counts"""

DAILY_TREND_SQL = f"""WITH {CLEANING_CTES}
SELECT fecha, CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS total_delitos FROM clean GROUP BY fecha"""

MONTHLY_TREND_SQL = f"""WITH {CLEANING_CTES}
SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes_inicio, CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS total_delitos
FROM clean GROUP BY date_trunc('month', fecha)"""

SEASONALITY_WITHOUT_YEAR_SQL = f"""WITH {CLEANING_CTES}
SELECT CAST(month(fecha) AS INTEGER) AS mes_numero,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
        'Octubre', 'Noviembre', 'Diciembre'][month(fecha)] AS mes,
       CASE WHEN count(cantidad) = count(*) THEN CAST(sum(cantidad) AS BIGINT) END AS total_delitos
FROM clean WHERE fecha IS NOT NULL AND year(fecha) <> 2020
GROUP BY month(fecha)"""

WEEKDAY_HOUR_MATRIX_SQL = f"""WITH {CLEANING_CTES}
SELECT CAST(isodow(fecha) AS INTEGER) AS dia_numero,
       ['Lunes', 'Martes', 'Miercoles', 'Jueves', 'Viernes', 'Sabado', 'Domingo'][isodow(fecha)] AS dia_nombre,
       franja AS hora, count(*) AS incidents, CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS total_cantidad
FROM clean
GROUP BY isodow(fecha), franja"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""WITH {CLEANING_CTES},
years AS (
  SELECT tipo, CAST(year(fecha) AS INTEGER) AS anio, count(*) AS incidents,
         CAST(coalesce(sum(cantidad), 0) AS BIGINT) AS total_cantidad
  FROM clean WHERE fecha IS NOT NULL
  GROUP BY tipo, year(fecha)
)
SELECT y.tipo, y.anio, y.incidents, y.total_cantidad, p.total_cantidad AS prev_total_cantidad,
       CASE WHEN p.total_cantidad <> 0
            THEN (y.total_cantidad - p.total_cantidad) / CAST(p.total_cantidad AS DOUBLE) END AS rel_change
FROM years y LEFT JOIN years p ON y.tipo IS NOT DISTINCT FROM p.tipo AND p.anio = y.anio - 1"""
