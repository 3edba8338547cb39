"""The star schema: offence, location, hour and calendar dimensions and the incident fact table.

Dimensions are built from the clean incident table, whose ``orden`` keeps the line order: offence
and location keys follow first appearance, hour keys follow the hour. Lookups join the dimension
rows, never the facts, and each fact join uses a dimension that has been materialised and counted,
so it is broadcast only while it is small. The dimensions handed to the fact builders should be
stored tables or checkpoints, which makes counting them cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incimart.functions import calendar as cal
from incimart.functions.text import MISSING_LABEL
from incimart.operators.relational import append_member, first_seen_keys, join_null_safe, number_rows
from incimart.sources.tables import ORDER_COL

OFFENCE_KEYS = ["tipo", "subtipo", "uso_arma", "uso_moto"]
LOCATION_KEYS = ["barrio", "comuna", "latitud", "longitud"]
DATE_LABELS = ["fecha", "anio", "mes", "dia"]

# Fact key of an incident whose hour is unknown.
UNKNOWN_HOUR_KEY = 25

DATE_COLUMNS = [
    "id_fecha", "anio", "mes_numero", "mes_nombre", "dia_numero", "dia_nombre", "semana_mes",
    "semana_mes_nombre", "trimestre", "trimestre_nombre", "cuatrimestre", "cuatrimestre_nombre",
    "fin_de_semana", "feriado",
]


def offence_dimension(clean: DataFrame) -> DataFrame:
    """One key per observed (tipo, subtipo, uso_arma, uso_moto), nulls as values, by first appearance."""
    return first_seen_keys(clean, OFFENCE_KEYS, ORDER_COL, "id_delito")


def location_dimension(clean: DataFrame, zones: DataFrame, population: DataFrame) -> DataFrame:
    """One key per observed (barrio, comuna, latitud, longitud) by first appearance, then the
    district's zone and population (as a double), matched on the district's decimal text.

    Keys are assigned before enrichment; a text district such as 'No especificado' matches nothing.
    """
    return with_district(first_seen_keys(clean, LOCATION_KEYS, ORDER_COL, "id_ubicacion"), zones, population)


def with_district(rows: DataFrame, zones: DataFrame, population: DataFrame) -> DataFrame:
    """Add the zone and population of each row's district, matched on the district's decimal text."""
    zone = zones.select(F.col("comuna").cast("string").alias("__c"), "zona")
    pop = population.select(F.col("comuna").cast("string").alias("__c"), F.col("poblacion").cast("double"))
    return (
        rows.join(zone, rows["comuna"] == zone["__c"], "left").drop("__c")
        .join(pop, rows["comuna"] == pop["__c"], "left").drop("__c")
        .select(*rows.columns, "zona", "poblacion")
    )


def hour_dimension(clean: DataFrame) -> DataFrame:
    """Observed hours numbered 1..N in hour order, plus a member N+1 for an unknown hour."""
    hours = clean.where(F.col("franja").isNotNull()).select("franja").distinct()
    numbered = number_rows(hours, ["franja"], "id_franja").select(
        "id_franja",
        F.col("franja").cast("string").alias("franja"),
        F.col("franja").alias("hora_inicio"),
        F.try_add(F.col("franja"), F.lit(1)).alias("hora_fin"),
        cal.hour_band(F.col("franja")).alias("tramo"),
    )
    return append_member(numbered, "id_franja", {"franja": MISSING_LABEL, "tramo": MISSING_LABEL})


def _calendar_attributes(d) -> dict:
    month = F.month(d)
    week = cal.week_of_month(d)
    quarter = F.quarter(d)
    period = cal.four_month_period(d)
    return {
        "mes_numero": month.cast("int"),
        "dia_numero": cal.iso_weekday(d),
        "semana_mes": week,
        "semana_mes_nombre": cal.week_of_month_label(week),
        "trimestre": quarter.cast("int"),
        "trimestre_nombre": cal.quarter_label(quarter),
        "cuatrimestre": period,
        "cuatrimestre_nombre": cal.four_month_label(period),
    }


def _holiday_flag(dim: DataFrame, holidays: DataFrame) -> DataFrame:
    dates = holidays.select(F.col("fecha").alias("__h")).distinct()
    return (
        dim.join(dates, dim["id_fecha"] == dates["__h"], "left")
        .withColumn("feriado", F.col("__h").isNotNull())
        .drop("__h")
    )


def date_dimension(clean: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per observed (fecha, anio, mes, dia), labels copied from the records.

    A date seen with two weekday spellings gives two rows. The weekend flag tests the weekday name
    exactly ('Sábado' with an accent is not a weekend); the holiday flag tests the date.
    """
    d = F.col("id_fecha")
    dim = (
        clean.select(*DATE_LABELS).distinct()
        .withColumnsRenamed({"fecha": "id_fecha", "mes": "mes_nombre", "dia": "dia_nombre"})
        .withColumns(_calendar_attributes(d))
        .withColumn("fin_de_semana", cal.weekend_by_name(F.col("dia_nombre")))
    )
    return _holiday_flag(dim, holidays).select(*DATE_COLUMNS)


def date_dimension_derived(clean: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per observed non-null date, with year and names derived from the date itself."""
    d = F.col("id_fecha")
    dim = (
        clean.where(F.col("fecha").isNotNull()).select(F.col("fecha").alias("id_fecha")).distinct()
        .withColumns(_calendar_attributes(d))
        .withColumns({
            "anio": F.year(d).cast("int"),
            "mes_nombre": cal.month_name(d),
            "dia_nombre": cal.weekday_name(d),
            "fin_de_semana": cal.iso_weekday(d) >= 6,
        })
    )
    return _holiday_flag(dim, holidays).select(*DATE_COLUMNS)


def _with_keys(clean: DataFrame, offences: DataFrame | None, locations: DataFrame | None) -> DataFrame:
    """Look up the dimension keys; without a dimension, its key is null and nothing is joined."""
    keyed = clean
    for dim, key, columns in (
        (offences, "id_delito", OFFENCE_KEYS), (locations, "id_ubicacion", LOCATION_KEYS),
    ):
        if dim is None:
            keyed = keyed.withColumn(key, F.lit(None).cast("int"))
        else:
            keyed = join_null_safe(keyed, dim.select(key, *columns), columns, "left")
    return keyed.withColumn(
        "id_franja", F.coalesce(F.try_add(F.col("franja"), F.lit(1)), F.lit(UNKNOWN_HOUR_KEY)).cast("int")
    )


def incident_facts(clean: DataFrame, dates: DataFrame, offences: DataFrame | None = None, locations: DataFrame | None = None) -> DataFrame:
    """Each clean incident once for every date-dimension row of its date (a null date matching a
    null key), with its hour, offence and location keys and its count.

    The hour key is the hour plus one, or 25 when the hour is unknown.
    """
    keys = dates.select(F.col("id_fecha").alias("fecha"))
    keyed = join_null_safe(_with_keys(clean, offences, locations), keys, ["fecha"], "left")
    return keyed.select(
        F.col("fecha").alias("id_fecha"), "id_franja", "id_delito", "id_ubicacion", "cantidad"
    )


def incident_facts_derived(clean: DataFrame, offences: DataFrame | None = None, locations: DataFrame | None = None) -> DataFrame:
    """Exactly one fact per clean incident, keyed by its line, for use with the date dimension
    that is unique by date."""
    return _with_keys(clean, offences, locations).select(
        ORDER_COL, F.col("fecha").alias("id_fecha"), "id_franja", "id_delito", "id_ubicacion", "cantidad"
    )
