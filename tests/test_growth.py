"""A star that grows by an extract, on a few made-up lines, with keys and facts worked out by hand."""

import pytest
from pyspark.sql import functions as F

from incimart import jobs
from incimart.plans import growth
from incimart.plans.cleaning import type_incident_fields
from incimart.sources.store import TableStore
from incimart.sources.tables import RAW_SCHEMA, load_tables


class Stop(Exception):
    pass


def line(orden, archivo, fecha, tipo="Robo", barrio="BOEDO", lat="-34.5", franja="7"):
    return (orden, archivo, fecha[:4], "ENERO", "LUNES", fecha, franja, tipo, "x", "SI", "NO", barrio, "5", lat, "-58.4", "1")


LINES = [
    line(1, "delitos_2022.csv", "2022-01-03"),
    line(2, "delitos_2022.csv", "2022-01-10", tipo="Hurto"),
    line(3, "delitos_2023.csv", "2022-01-10", tipo="Hurto", lat="-34.9"),  # repeats line 2, whose neighbourhood keeps its place
    line(4, "delitos_2023.csv", "2023-01-02", tipo="Amenazas", franja=None),
    line(5, "delitos_2023.csv", "2023-01-02", barrio="RETIRO", lat="-34.7"),
    line(6, "delitos_2023.csv", "2023-01-02", barrio="RETIRO", lat="-34.7"),
]
FACTS = [(1, "2022-01-03", 8, 1, 1), (2, "2022-01-10", 8, 2, 1), (4, "2023-01-02", 25, 3, 1), (5, "2023-01-02", 8, 1, 2)]


@pytest.fixture()
def dataset(spark, data_root, scratch):
    folder = f"{scratch}/in"
    spark.createDataFrame(LINES, RAW_SCHEMA).write.parquet(f"{folder}/incident_raw.parquet")
    for name in ("coord_override", "comuna_zone", "comuna_population", "holiday"):
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    return folder


def facts(df):
    return sorted((r.orden, str(r.id_fecha), r.id_franja, r.id_delito, r.id_ubicacion) for r in df.collect())


def test_added_extract_keeps_keys_and_can_be_repeated(spark, dataset, scratch):
    assert facts(jobs.append_extract_to_star(spark, dataset, target=f"{scratch}/out")) == FACTS
    store, t = TableStore(spark, f"{scratch}/out"), load_tables(spark, dataset)
    latest = type_incident_fields(t.raw.where(F.col("archivo") == "delitos_2023.csv"))
    again = growth.add_extract(store, "again", latest, t.overrides, t.zones, t.population, t.holidays)
    assert facts(again) == FACTS
    assert {n: store.read(n).count() for n in ("dim_delito", "dim_ubicacion", "dim_fecha", "dim_horario", "limpio")} == {
        "dim_delito": 3, "dim_ubicacion": 2, "dim_fecha": 3, "dim_horario": 2, "limpio": 4,
    }


@pytest.mark.parametrize("place", [3, 8])  # in the first load, and in the second
def test_stopped_load_goes_on(spark, dataset, scratch, place):
    seen = []

    def stop(name):
        seen.append(name)
        if len(seen) == place:
            raise Stop(name)

    with pytest.raises(Stop):
        jobs.append_extract_to_star(spark, dataset, target=f"{scratch}/out", on_published=stop)
    assert facts(jobs.append_extract_to_star(spark, dataset, target=f"{scratch}/out")) == FACTS
    assert TableStore(spark, f"{scratch}/out").read("limpio").count() == 4


def test_corrected_lines_replace_the_earlier_ones(spark, dataset, scratch):
    # Line 2 is withdrawn, so its repeat, line 3, returns; line 1 gets another date, day first, and a new offence comes in.
    store, t = TableStore(spark, scratch + "/out"), load_tables(spark, dataset)
    lookups = (t.overrides, t.zones, t.population, t.holidays)
    growth.add_extract(store, "first", type_incident_fields(t.raw), *lookups, first=True)
    lines = spark.createDataFrame([line(1, "delitos_2022.csv", "04/01/2022"), line(7, "delitos_2022.csv", "05/01/2022", tipo="Vialidad")], RAW_SCHEMA)
    valid = type_incident_fields(t.raw.where("orden > 2")).union(type_incident_fields(lines, "dd/MM/yyyy"))
    expected = [(1, "2022-01-04", 8, 1, 1), (3, "2022-01-10", 8, 2, 1), (4, "2023-01-02", 25, 3, 1), (5, "2023-01-02", 8, 1, 2), (7, "2022-01-05", 8, 4, 1)]
    for run in ("corrected", "again"):
        found = growth.add_extract(store, run, valid, *lookups, replace=True)
        assert [(o, d, h, i) for o, d, h, i, _ in facts(found)] == [(o, d, h, i) for o, d, h, i, _ in expected]
        assert store.read("dim_delito").count() == 4
