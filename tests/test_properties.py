"""Laws of the clean table and the star schema on the small dataset."""

from pyspark.sql import functions as F

from incimart import jobs
from incimart.plans import cleaning, star
from incimart.session import materialize
from incimart.sources.tables import load_tables
from tests.helpers import assert_same_rows, spark_rows


def test_result_does_not_depend_on_partitioning(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    base = spark_rows(cleaning.clean_incidents(t.raw, t.overrides))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = spark_rows(cleaning.clean_incidents(t.raw.repartition(5), t.overrides))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert_same_rows(other, base)


def test_clean_table_laws(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    clean = materialize(cleaning.clean_incidents(t.raw, t.overrides))
    data = [c for c in clean.columns if c != "orden"]
    assert clean.select(*data).distinct().count() == clean.count()
    for c in ["mes", "dia", "tipo", "subtipo", "barrio", "comuna"]:
        assert clean.where(F.col(c).isNull() | F.col(c).isin("", "NULL")).count() == 0
    # The three spellings of a missing neighbourhood each keep their own coordinate pair, chosen
    # before filling, and only then share the (title-cased) missing label; every named neighbourhood has one pair.
    named = clean.where(F.lower("barrio") != "no especificado")
    per_barrio = named.groupBy("barrio").agg(F.countDistinct(F.struct("latitud", "longitud")).alias("n"))
    assert per_barrio.where("n > 1").count() == 0


def test_star_laws(spark, data_root):
    t = load_tables(spark, f"{data_root}/sf0.001")
    clean = materialize(cleaning.clean_incidents(t.raw, t.overrides))
    offences = star.offence_dimension(clean)
    locations = star.location_dimension(clean, t.zones, t.population)
    for dim, key in [(offences, "id_delito"), (locations, "id_ubicacion")]:
        keys = [r[0] for r in dim.select(key).collect()]
        assert sorted(keys) == list(range(1, len(keys) + 1))
    facts = star.incident_facts_derived(clean, offences, locations)
    totals = facts.agg(F.count(F.lit(1)), F.sum("cantidad")).first()
    assert tuple(totals) == tuple(clean.agg(F.count(F.lit(1)), F.sum("cantidad")).first())
    assert facts.where(F.col("id_delito").isNull() | F.col("id_ubicacion").isNull()).count() == 0


def test_golden_hour_dimension(spark, data_root):
    rows = jobs.build_hour_dimension(spark, f"{data_root}/sf0.001").orderBy("id_franja").collect()
    expected = [(h + 1, str(h), h, h + 1, f"{h} - {h + 1}") for h in range(24)]
    expected.append((25, "No especificado", None, None, "No especificado"))
    assert [tuple(r) for r in rows] == expected


def test_published_counts_match_the_tables(spark, data_root):
    report = {r.table_name: r.row_count for r in jobs.publish_star_schema(spark, f"{data_root}/sf0.001").collect()}
    assert set(report) == {"hechos_delito", "dim_delito", "dim_ubicacion", "dim_horario", "dim_fecha"}
    assert report["dim_horario"] == 25
