"""Reports over the star schema: incident counts and measure totals by zone, offence, hour band,
district, day type, quarter and neighbourhood, offence mix per zone and weapon and motorcycle use.

Facts are first reduced to one row per dimension key (and year), and only those rows are joined
to the dimension: the join then carries far fewer rows than the fact table. Dimensions should be
stored tables or checkpoints; each is counted before the lookup and broadcast only while small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _reduce(facts: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Incident count and non-null measure total per key combination.

    Facts with a column ``copies`` count that many times.
    """
    copies = F.col("copies") if "copies" in facts.columns else F.lit(1)
    return facts.groupBy(*keys).agg(F.sum(copies).alias("__incidents"), F.sum(F.col("cantidad") * copies).alias("__total"))


def _totals() -> list[Column]:
    return [
        F.sum("__incidents").cast("bigint").alias("incidents"),
        F.coalesce(F.sum("__total"), F.lit(0)).cast("bigint").alias("total_cantidad"),
    ]


def totals_by_zone_year(facts: DataFrame, locations: DataFrame) -> DataFrame:
    reduced = _reduce(facts, ["id_ubicacion", F.year("id_fecha").alias("anio")])
    dim = locations.select("id_ubicacion", "zona")
    return (
        reduced.join(dim, "id_ubicacion", "left")
        .groupBy("zona", F.col("anio").cast("int").alias("anio"))
        .agg(*_totals())
    )


def totals_by_offence_year(facts: DataFrame, offences: DataFrame) -> DataFrame:
    reduced = _reduce(facts, ["id_delito", F.year("id_fecha").alias("anio")])
    dim = offences.select("id_delito", "tipo", "subtipo")
    return (
        reduced.join(dim, "id_delito", "left")
        .groupBy("tipo", "subtipo", F.col("anio").cast("int").alias("anio"))
        .agg(*_totals())
    )


def totals_by_hour_band(facts: DataFrame, hours: DataFrame) -> DataFrame:
    reduced = _reduce(facts, ["id_franja"])
    dim = hours.select("id_franja", "tramo")
    return reduced.join(dim, "id_franja", "left").groupBy("id_franja", "tramo").agg(*_totals())


def totals_by_district(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Per district text: its zone and population from the location dimension (taken once per
    district, never summed over locations), incident count and measure total."""
    reduced = _reduce(facts, ["id_ubicacion"])
    dim = locations.select("id_ubicacion", "comuna", "zona", "poblacion")
    return (
        reduced.join(dim, "id_ubicacion", "left")
        .groupBy("comuna")
        .agg(F.max("zona").alias("zona"), F.max("poblacion").alias("poblacion"), *_totals())
    )


def district_lookup(zones: DataFrame, population: DataFrame) -> DataFrame:
    """One reference row per district found in either lookup."""
    return zones.select("comuna", "zona").join(population.select("comuna", "poblacion"), "comuna", "full")


def totals_by_day_type(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Incidents, measure total and number of days per (weekend, holiday) pair; facts without a
    date form the group with null flags."""
    reduced = _reduce(facts, ["id_fecha"])
    dim = dates.select("id_fecha", "fin_de_semana", "feriado")
    return (
        reduced.join(dim, "id_fecha", "left")
        .groupBy("fin_de_semana", "feriado")
        .agg(*_totals(), F.count("id_fecha").cast("bigint").alias("dias"))
    )


def totals_by_quarter_year(facts: DataFrame, dates: DataFrame) -> DataFrame:
    reduced = _reduce(facts, ["id_fecha"])
    dim = dates.select("id_fecha", "anio", "trimestre", "trimestre_nombre")
    return (
        reduced.join(dim, "id_fecha", "left")
        .groupBy("anio", "trimestre", "trimestre_nombre")
        .agg(*_totals())
    )


def rate_by_district_year(facts: DataFrame, locations: DataFrame, population: DataFrame,
                          per: int = 100_000) -> DataFrame:
    """Incidents, measure total and measure per ``per`` residents, per district text and year.

    Use facts with exactly one row per incident. Population comes from the district lookup, matched
    on the district's decimal text, so it is taken once per district and never summed over
    locations; a district without population (such as 'No especificado') gets a null rate.
    """
    reduced = _reduce(facts, ["id_ubicacion", F.year("id_fecha").alias("anio")])
    dim = locations.select("id_ubicacion", "comuna")
    residents = population.select(F.col("comuna").cast("string").alias("__c"), F.col("poblacion").cast("double"))
    totals = (
        reduced.join(dim, "id_ubicacion", "left")
        .groupBy("comuna", F.col("anio").cast("int").alias("anio"))
        .agg(*_totals())
    )
    return (
        totals.join(residents, totals["comuna"] == residents["__c"], "left")
        .select(
            "comuna", "anio", "poblacion", "incidents", "total_cantidad",
            (F.col("total_cantidad") / F.col("poblacion") * per).alias("tasa_100k"),
        )
    )


def incidents_by_neighbourhood_year(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Incident count and measure total per neighbourhood and year, ranked within each year.

    Use facts with exactly one row per incident. Rank 1 is the neighbourhood with the largest
    measure total of its year; equal totals share a rank. Facts without a date form the year null.
    The ranking window sees one row per (neighbourhood, year), never the facts themselves.
    """
    reduced = _reduce(facts, ["id_ubicacion", F.year("id_fecha").alias("anio")])
    dim = locations.select("id_ubicacion", "barrio")
    totals = (
        reduced.join(dim, "id_ubicacion", "left")
        .groupBy(F.col("anio").cast("int").alias("anio"), "barrio")
        .agg(*_totals())
    )
    by_year = Window.partitionBy("anio").orderBy(F.desc("total_cantidad"))
    return totals.select(
        "anio", "barrio", "incidents", "total_cantidad", F.rank().over(by_year).cast("int").alias("rank")
    )


def hotspot_locations(facts: DataFrame, locations: DataFrame, k: int) -> DataFrame:
    """The locations ranked 1 to ``k`` by incidents within their district and year.

    Use facts with exactly one row per incident. Equal counts share a rank, so ties at the limit are
    all kept. The ranking window sees one row per (location, year), never the facts themselves.
    """
    reduced = _reduce(facts, ["id_ubicacion", F.year("id_fecha").cast("int").alias("anio")])
    totals = reduced.groupBy("id_ubicacion", "anio").agg(*_totals()).join(locations, "id_ubicacion")
    rank = F.rank().over(Window.partitionBy("comuna", "anio").orderBy(F.desc("incidents")))
    return totals.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select(
        "comuna", "anio", "rank", "id_ubicacion", "barrio", "latitud", "longitud", "zona",
        "incidents", F.coalesce("total_cantidad", F.lit(0)).cast("bigint").alias("total_cantidad"),
    )


def offence_mix_by_zone(facts: DataFrame, offences: DataFrame, locations: DataFrame) -> DataFrame:
    """Each offence type's share of the measure total of its zone and year.

    Use facts with exactly one row per incident. Facts are reduced to one row per (location,
    offence, year) before either lookup; the share's denominator is a window over the final
    (zone, year, type) rows. The share is null where the zone and year total 0.
    """
    reduced = _reduce(facts, ["id_ubicacion", "id_delito", F.year("id_fecha").alias("anio")])
    loc = locations.select("id_ubicacion", "zona")
    off = offences.select("id_delito", "tipo")
    totals = (
        reduced.join(loc, "id_ubicacion", "left").join(off, "id_delito", "left")
        .groupBy("zona", F.col("anio").cast("int").alias("anio"), "tipo")
        .agg(*_totals())
    )
    zone_year = F.sum("total_cantidad").over(Window.partitionBy("zona", "anio"))
    return totals.select(
        "zona", "anio", "tipo", "incidents", "total_cantidad",
        F.when(zone_year != 0, F.col("total_cantidad") / zone_year).alias("share"),
    )


def weapon_motorcycle_rates(facts: DataFrame, offences: DataFrame) -> DataFrame:
    """Per offence type and year: incidents, incidents with a weapon and with a motorcycle, and
    their shares of all incidents. An unknown flag counts in the incidents but not as a use."""
    reduced = _reduce(facts, ["id_delito", F.year("id_fecha").alias("anio")])
    off = offences.select("id_delito", "tipo", "uso_arma", "uso_moto")
    n = F.col("__incidents")
    totals = (
        reduced.join(off, "id_delito", "left")
        .groupBy("tipo", F.col("anio").cast("int").alias("anio"))
        .agg(
            F.sum(n).cast("bigint").alias("incidents"),
            F.coalesce(F.sum(F.when(F.col("uso_arma"), n)), F.lit(0)).cast("bigint").alias("con_arma"),
            F.coalesce(F.sum(F.when(F.col("uso_moto"), n)), F.lit(0)).cast("bigint").alias("con_moto"),
        )
    )
    return totals.select(
        "tipo", "anio", "incidents", "con_arma", "con_moto",
        (F.col("con_arma") / F.col("incidents")).alias("share_arma"),
        (F.col("con_moto") / F.col("incidents")).alias("share_moto"),
    )
