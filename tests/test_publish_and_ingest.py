"""Publishing, restarts and ingestion: exact round trips and stop-and-resume runs on made-up rows."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from incimart.plans import publish
from incimart.sources.extracts import consolidate_extracts
from incimart.sources.store import TableStore
from incimart.sources.tables import EXTRACT_FIELDS, RAW_COLUMNS, load_tables
from incimart.streaming.ingest import ingest_extracts_stream, start_ingest
from tests.helpers import assert_same_rows, spark_rows


def _write_csv(path: str, header: list[str], lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n")
        for line in lines:
            f.write(line + "\n")


def _fields(values: dict) -> str:
    return ",".join(values.get(c, "x") for c in EXTRACT_FIELDS)


def test_consolidation_keeps_text_and_order(spark, scratch):
    # Made-up yearly extracts: an unquoted empty field is a null, "" is empty text, blanks and
    # the text NULL are kept, and the second file lists its columns in another order.
    first = [
        _fields({"anio": "2019", "barrio": "SAN TELMO ", "comuna": ""}),
        _fields({"anio": "2019", "barrio": '""', "comuna": "NULL"}),
        _fields({"anio": "2019", "barrio": "RETIRO", "comuna": "1"}),
        _fields({"anio": "2019", "barrio": "RETIRO", "comuna": "1"}),
    ]
    reordered = list(reversed(EXTRACT_FIELDS))
    second = [",".join({"anio": "2020", "barrio": '"A, B"'}.get(c, "y") for c in reordered) for _ in range(3)]
    p1, p2 = f"{scratch}/raw/delitos_2019.csv", f"{scratch}/raw/delitos_2020.csv"
    _write_csv(p1, EXTRACT_FIELDS, first)
    _write_csv(p2, reordered, second)
    out = consolidate_extracts(spark, [p1, p2], f"{scratch}/staging").orderBy("orden").collect()
    assert [r.orden for r in out] == list(range(1, 8))
    assert [r.archivo for r in out] == ["delitos_2019.csv"] * 4 + ["delitos_2020.csv"] * 3
    assert (out[0].barrio, out[0].comuna) == ("SAN TELMO ", None)
    assert (out[1].barrio, out[1].comuna) == ("", "NULL")
    assert {r.barrio for r in out[4:]} == {"A, B"} and {r.anio for r in out[4:]} == {"2020"}
    assert out[4].tipo == "y"


def test_consolidation_numbers_lines_across_splits(spark, scratch):
    lines = [_fields({"anio": str(i)}) for i in range(20000)]
    path = f"{scratch}/raw/delitos_2021.csv"
    _write_csv(path, EXTRACT_FIELDS, lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        out = consolidate_extracts(spark, [path], f"{scratch}/staging")
        rows = out.select("orden", "anio").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.orden, int(r.anio)) for r in rows) == [(i + 1, i) for i in range(20000)]


class Stop(Exception):
    pass


def test_restarted_rebuild_publishes_each_table_once(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    t = load_tables(spark, folder)
    raw = t.raw
    paths = []
    for name in ["delitos_2019.csv", "delitos_2020.csv"]:
        path = f"{scratch}/extracts/{name}"
        (raw.where(F.col("archivo") == name).orderBy("orden").select(*EXTRACT_FIELDS).coalesce(1)
         .write.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
        paths.append(path)
    store = TableStore(spark, f"{scratch}/out")
    args = (spark, store, "run-1", paths, t.overrides, t.zones, t.population, t.holidays)

    def stop_after_dimensions(name):
        if name == "dim_fecha":
            raise Stop()

    with pytest.raises(Stop):
        publish.rebuild_star_from_raw(*args, on_published=stop_after_dimensions)
    assert store.entry("hechos_delito", "run-1") is None
    report = {r.table_name: r.row_count for r in publish.rebuild_star_from_raw(*args).collect()}
    again = {r.table_name: r.row_count for r in publish.rebuild_star_from_raw(*args).collect()}
    assert report == again
    expected_lines = raw.where(F.col("archivo").isin("delitos_2019.csv", "delitos_2020.csv")).count()
    assert report["consolidado"] == expected_lines
    for name, rows in report.items():
        assert store.read(name, "run-1").count() == rows
    assert len(glob.glob(f"{scratch}/out/dim_delito/run-1-*")) == 1
    clean = store.read("limpio", "run-1")
    assert report["hechos_delito"] >= clean.count()
    assert store.read("consolidado", "run-1").select("orden").distinct().count() == expected_lines


def test_stream_resumes_without_loss_or_repeats(spark, data_root, scratch):
    raw = load_tables(spark, f"{data_root}/sf0.001").raw
    names = [r.archivo for r in raw.select("archivo").distinct().collect()]
    landing = f"{scratch}/landing"
    for name in names[:2]:
        raw.where(F.col("archivo") == name).write.parquet(f"{landing}/{name}")
    table, checkpoint = f"{scratch}/table", f"{scratch}/checkpoint"
    query = start_ingest(spark, f"{landing}/*", table, checkpoint, max_files_per_trigger=1)
    query.awaitTermination()
    for name in names[2:]:
        raw.where(F.col("archivo") == name).write.parquet(f"{landing}/{name}")
    result = ingest_extracts_stream(spark, f"{landing}/*", table, checkpoint)
    assert_same_rows(spark_rows(result.select(*RAW_COLUMNS)), spark_rows(raw.select(*RAW_COLUMNS)))


def test_ingestion_keeps_unknown_columns(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/sf0.001/incident_raw.parquet").limit(5)
    raw.withColumn("source_id", F.lit(7)).write.parquet(f"{scratch}/landing")
    result = ingest_extracts_stream(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/checkpoint")
    assert [r.source_id for r in result.collect()] == ["7"] * 5
