"""Rerun and multi-file behaviour of the publishing and ingesting jobs, on a small copy of the raw extract."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from incimart import jobs
from incimart.functions.calendar import hour_band
from incimart.functions.text import parse_ymd_date
from incimart.session import stored
from incimart.sources.extracts import consolidate_extracts
from incimart.sources.store import TableStore


@pytest.fixture()
def source(data_root):
    return f"{data_root}/sf0.001"


def test_stream_reads_every_file_of_a_table_once(spark, source, scratch):
    raw = spark.read.parquet(f"{source}/incident_raw.parquet")
    raw.repartition(3).write.parquet(f"{scratch}/in/incident_raw.parquet")
    for _ in range(2):  # the second call finds nothing new
        got = jobs.ingest_extracts_stream(spark, f"{scratch}/in", f"{scratch}/out")
        assert got.count() == got.select("orden").distinct().count() == raw.count()


def test_stream_reads_a_single_file(spark, source, scratch):
    got = jobs.ingest_extracts_stream(spark, source, f"{scratch}/out")
    assert got.count() == spark.read.parquet(f"{source}/incident_raw.parquet").count()


def test_stream_takes_a_replaced_file_anew(spark, source, scratch):
    raw, path = spark.read.parquet(f"{source}/incident_raw.parquet"), f"{scratch}/in/incident_raw.parquet"
    counts = []
    for rows in (raw.limit(5), raw.limit(3)):
        os.makedirs(f"{scratch}/in", exist_ok=True)
        pq.write_table(rows.toArrow(), path)  # a single file, under the same name each time
        counts += [jobs.ingest_extracts_stream(spark, f"{scratch}/in", f"{scratch}/out").count() for _ in range(2)]
    assert counts == [5, 5, 3, 3]


def test_rerun_replaces_the_clean_table(spark, source, scratch):
    first = jobs.clean_incidents(spark, source, scratch).count()
    assert jobs.clean_incidents(spark, source, scratch).count() == first
    entries = TableStore(spark, scratch).entries().collect()
    assert [(e.table_name, e.row_count) for e in entries] == [("limpio", first)]


def test_current_csv_copy_keeps_padded_text(spark, scratch):
    store = TableStore(spark, scratch)
    for names in ([("old",)], [(" a ",), ("a",)]):
        store.publish("t", spark.createDataFrame(names, "name string"), "run", csv=True)
    assert sorted(r.name for r in store.read_csv("t").collect()) == [" a ", "a"]


def test_consolidation_keeps_unknown_columns_and_quoted_line_breaks(spark, scratch):
    header = "anio,mes,dia,fecha,franja,tipo,subtipo,uso_arma,uso_moto,barrio,comuna,latitud,longitud,cantidad"
    old, new = f"{scratch}/delitos_2019.csv", f"{scratch}/delitos_2020.csv"
    values = ",".join(["x"] * 13)
    with open(old, "w") as file:
        file.write(f"{header}\n{values},1\n")
    with open(new, "w") as file:
        file.write(f'{header},id\n{values},"2\n3",7\n')
    rows = consolidate_extracts(spark, [old, new], f"{scratch}/staged", line_breaks=True).orderBy("orden").collect()
    assert [(r.orden, r.cantidad, r.id) for r in rows] == [(1, "1", None), (2, "2\n3", "7")]


def test_date_before_a_line_break_is_no_date(spark):
    row = spark.createDataFrame([("2019-03-05\n", "2019-03-05")], "a string, b string").select(parse_ymd_date("a"), parse_ymd_date("b")).first()
    assert row[0] is None and str(row[1]) == "2019-03-05"


def test_largest_hour_has_no_next_one(spark):
    row = spark.range(1).select(hour_band(F.lit(2147483647)), hour_band(F.lit(23))).first()
    assert list(row) == [None, "23 - 24"]


def test_hotspots_keep_ties(spark):
    from incimart.plans.reports import hotspot_locations

    facts = spark.sql("select * from values (1, date'2020-01-01', 2), (1, date'2020-02-01', 1), (2, date'2020-01-01', null), (3, date'2020-01-01', 5) t(id_ubicacion, id_fecha, cantidad)")
    places = spark.sql("select id id_ubicacion, '1' comuna, 'b' barrio, 0d latitud, 0d longitud, 'Sur' zona from range(1, 4)").withColumn("id_ubicacion", F.col("id_ubicacion").cast("int"))
    got = hotspot_locations(facts, places, 2).orderBy("id_ubicacion").collect()
    assert [(r.id_ubicacion, r["rank"], r.incidents, r.total_cantidad) for r in got] == [(1, 1, 2, 3), (2, 2, 1, 0), (3, 2, 1, 5)]


def test_hour_report_reads_no_long_text(spark, source, capsys):
    clean = stored(jobs._clean(jobs._tables(spark, source)))
    clean.groupBy("franja").count().explain()
    assert "subtipo" not in capsys.readouterr().out


def test_profiles_have_every_section(spark, source):
    raw = jobs.profile_raw_incidents(spark, source)
    assert {r.section for r in raw.select("section").distinct().collect()} == {"rows", "schema", "summary", "frequency", "nulls", "sentinel_rows", "head"}
    assert raw.where("section = 'rows'").first().value == str(spark.read.parquet(f"{source}/incident_raw.parquet").count())
    clean = jobs.describe_clean_incidents(spark, source)
    assert {r.section for r in clean.select("section").distinct().collect()} == {"measure", "ranked", "daily", "seasonality"}
