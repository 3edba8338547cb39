"""A ten-line extract, made up for the test, whose results are derived by hand.

It holds an exact copy (line 2), a copy that differs only in position (line 3), a district to
repair, the sentinel text in several fields, a tie between two coordinate pairs, an accented
weekday, an override for a neighbourhood without candidates and an unknown hour.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from incimart.operators import profiling, stats
from incimart.plans import cleaning, star
from incimart.sources.tables import HOLIDAY_SCHEMA, OVERRIDE_SCHEMA, POPULATION_SCHEMA, RAW_SCHEMA, ZONE_SCHEMA

FIELDS = ["anio", "mes", "dia", "fecha", "franja", "tipo", "subtipo", "uso_arma", "uso_moto",
          "barrio", "comuna", "latitud", "longitud", "cantidad"]

# 'NA' marks a real null below; 'NULL' is the sentinel text.
LINES = """\
1,2019,ENERO,MARTES,2019-01-01,0,Hurto,Hurto total,NO,NO,SAN TELMO,1,-34.62,-58.37,1
2,2019,ENERO,MARTES,2019-01-01,0,Hurto,Hurto total,NO,NO,SAN TELMO,1,-34.62,-58.37,1
3,2019,ENERO,MARTES,2019-01-01,0,Hurto,Hurto total,NO,NO,SAN TELMO,1,-34.63,-58.38,1
4,2019,MARZO,SABADO,2019-03-30,23,Robo,Robo total,SI,SI,SAN TELMO,NULL,NA,NA,2
5,2020,MAYO,VIERNES,2020-05-01,NULL,Robo,Robo total,SI,NO,CABALLITO,6,0,0,1
6,2021,SEPTIEMBRE,SÁBADO,2021-09-04,7,Robo,Robo total,NA,NO,NUÑEZ,13,-34.55,-58.46,1
7,2021,SEPTIEMBRE,DOMINGO,2021-09-05,7,Hurto,Hurto total,NULL,NO,NUÑEZ,13,-34.54,-58.47,NA
8,2022,DICIEMBRE,JUEVES,2022-12-08,12,Amenazas,Amenazas,NO,NO,NULL,NULL,NULL,NULL,1
9,2023,JULIO,LUNES,2023-07-10,12,Hurto,Hurto total,NO,NO,RETIRO,1,NA,NA,1
10,2023,JULIO,LUNES,2023-07-10,12,Hurto,Hurto total,NO,NO,VILLA GRAL. MITRE,NULL,-34.61,-58.46,3
"""

OVERRIDES = [
    ("CABALLITO", "-34.700125", "-58.500375"),
    ("RETIRO", "-34.701250", "-58.501500"),
    ("VILLA URQUIZA", "-34.702375", "-58.502625"),
]
HOLIDAYS = [dt.date(2019, 1, 1), dt.date(2020, 5, 1), dt.date(2022, 12, 8), dt.date(2023, 12, 25)]


def _raw_rows(changes=None):
    rows = []
    for line in LINES.splitlines():
        parts = line.split(",")
        values = dict(zip(["orden", *FIELDS], parts))
        for key, (field, value) in (changes or {}).items():
            if int(values["orden"]) == key:
                values[field] = value
        rows.append(
            (int(values["orden"]), "delitos.csv", *[None if values[f] == "NA" else values[f] for f in FIELDS])
        )
    return rows


@pytest.fixture()
def lookups(spark):
    return {
        "overrides": spark.createDataFrame(OVERRIDES, OVERRIDE_SCHEMA),
        "holidays": spark.createDataFrame([(d, "feriado") for d in HOLIDAYS], HOLIDAY_SCHEMA),
        "zones": spark.createDataFrame([(i, "Centro" if i != 6 else "Oeste") for i in range(1, 16)], ZONE_SCHEMA),
        "population": spark.createDataFrame([(i, 1000 * i) for i in range(1, 16)], POPULATION_SCHEMA),
    }


def _raw(spark, changes=None):
    return spark.createDataFrame(_raw_rows(changes), RAW_SCHEMA)


def test_clean_rows(spark, lookups):
    clean = cleaning.clean_incidents(_raw(spark), lookups["overrides"])
    got = {r.orden: (r.barrio, r.comuna, r.latitud, r.longitud) for r in clean.collect()}
    assert got == {
        1: ("San Telmo", "1", -34.62, -58.37),
        4: ("San Telmo", "1", -34.62, -58.37),
        5: ("Caballito", "6", -34.700125, -58.500375),
        6: ("Nuñez", "13", -34.54, -58.47),
        7: ("Nuñez", "13", -34.54, -58.47),
        8: ("No Especificado", "No especificado", None, None),
        9: ("Retiro", "1", None, None),
        10: ("Villa Gral. Mitre", "11", -34.61, -58.46),
    }
    flags = {r.orden: (r.uso_arma, r.dia, r.franja) for r in clean.collect()}
    assert flags[6] == (None, "Sábado", 7)
    assert flags[7] == (False, "Domingo", 7)
    assert flags[5] == (True, "Viernes", None)


def test_keys(spark, lookups):
    clean = cleaning.clean_incidents(_raw(spark), lookups["overrides"])
    offences = star.offence_dimension(clean)
    locations = star.location_dimension(clean, lookups["zones"], lookups["population"])
    dates = star.date_dimension(clean, lookups["holidays"])
    facts = star.incident_facts_derived(clean, offences, locations).collect()
    keys = {r.orden: (r.id_delito, r.id_ubicacion, r.id_franja) for r in facts}
    assert keys == {
        1: (1, 1, 1), 4: (2, 1, 24), 5: (3, 2, 25), 6: (4, 3, 8),
        7: (1, 3, 8), 8: (5, 4, 13), 9: (1, 5, 13), 10: (1, 6, 13),
    }
    assert star.incident_facts(clean, dates, offences, locations).count() == 8
    loc = {r.id_ubicacion: (r.zona, r.poblacion) for r in locations.collect()}
    assert loc[2] == ("Oeste", 6000.0)
    assert loc[4] == (None, None)


def test_hour_dimension_orphans(spark, lookups):
    clean = cleaning.clean_incidents(_raw(spark), lookups["overrides"])
    hours = star.hour_dimension(clean).orderBy("id_franja").collect()
    assert [(r.id_franja, r.hora_inicio) for r in hours] == [(1, 0), (2, 7), (3, 12), (4, 23), (5, None)]
    assert hours[-1].franja == "No especificado" and hours[-1].tramo == "No especificado"


def test_date_dimension(spark, lookups):
    clean = cleaning.clean_incidents(_raw(spark), lookups["overrides"])
    dates = {r.id_fecha: r for r in star.date_dimension(clean, lookups["holidays"]).collect()}
    assert len(dates) == 7
    assert {d for d, r in dates.items() if r.feriado} == {dt.date(2019, 1, 1), dt.date(2020, 5, 1), dt.date(2022, 12, 8)}
    assert {d for d, r in dates.items() if r.fin_de_semana} == {dt.date(2019, 3, 30), dt.date(2021, 9, 5)}
    first = dates[dt.date(2019, 1, 1)]
    assert (first.dia_numero, first.semana_mes_nombre, first.trimestre_nombre, first.cuatrimestre_nombre) == (
        2, "Semana 1", "Primer trimestre", "Primer cuatrimestre")


def test_raw_profiles(spark):
    raw = _raw(spark)
    nulls = {r.column_name: r.nulls for r in profiling.null_counts(raw).collect()}
    assert nulls == {**{c: 0 for c in ["orden", "archivo", *FIELDS]}, "uso_arma": 1, "latitud": 2, "longitud": 2,
                     "cantidad": 1}
    assert profiling.sentinel_row_count(raw).first().n == 5
    assert [r.orden for r in profiling.head_rows(raw, "orden", 5).collect()] == [1, 2, 3, 4, 5]


def test_measure_views(spark, lookups):
    clean = cleaning.clean_incidents(_raw(spark), lookups["overrides"])
    m = stats.measure_stats(clean, "cantidad").first()
    assert m.Total == 10
    assert m.Media == pytest.approx(1.428571, abs=1e-6)
    assert m.Desvio == pytest.approx(0.786796, abs=1e-6)
    daily = {r.fecha: r.total_delitos for r in stats.totals_by_day(clean, "fecha", "cantidad").collect()}
    assert len(daily) == 7 and daily[dt.date(2021, 9, 5)] == 0 and daily[dt.date(2023, 7, 10)] == 4
    season = {r.mes_numero: (r.mes, r.total_delitos)
              for r in stats.month_seasonality(clean, "fecha", "cantidad", 2020).collect()}
    assert season == {1: ("Enero", 1), 3: ("Marzo", 2), 7: ("Julio", 4), 9: ("Septiembre", None), 12: ("Diciembre", 1)}


def test_two_weekday_spellings_double_the_facts(spark, lookups):
    clean = cleaning.clean_incidents(_raw(spark, {10: ("dia", "LUN")}), lookups["overrides"])
    dates = star.date_dimension(clean, lookups["holidays"])
    assert dates.count() == 8
    facts = star.incident_facts(clean, dates, star.offence_dimension(clean),
                                star.location_dimension(clean, lookups["zones"], lookups["population"]))
    assert facts.count() == 10
    derived = star.date_dimension_derived(clean, lookups["holidays"])
    assert derived.count() == 7 and derived.select("id_fecha").distinct().count() == 7


def test_impossible_date_is_unknown(spark, lookups):
    clean = cleaning.clean_incidents(_raw(spark, {8: ("fecha", "2022-02-30")}), lookups["overrides"])
    row = star.date_dimension(clean, lookups["holidays"]).where(F.col("id_fecha").isNull()).collect()
    assert len(row) == 1
    assert (row[0].semana_mes_nombre, row[0].feriado, row[0].trimestre) == ("Semana 5", False, None)
    season = {r.mes_numero: r.total_delitos for r in stats.month_seasonality(clean, "fecha", "cantidad", 2020).collect()}
    assert 12 not in season


def test_fractional_hour_truncates(spark, lookups):
    clean = cleaning.clean_incidents(_raw(spark, {6: ("franja", "7.9")}), lookups["overrides"])
    assert clean.where("orden = 6").first().franja == 7


def test_unique_extra_column_keeps_every_line(spark, lookups):
    raw = _raw(spark).withColumn("id_extra", F.col("orden") * 10)
    clean = cleaning.clean_incidents(raw, lookups["overrides"])
    assert clean.count() == 10
    assert "id_extra" in clean.columns
