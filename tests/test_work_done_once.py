"""Large extracts are read, judged and written without doing the same work several times."""

import os

from pyspark.sql import functions as F

from incimart.functions import text
from incimart.operators.quantiles import exact_quantiles
from incimart.plans import cleaning, quarantine
from incimart.sources.store import TableStore
from incimart.sources.tables import RAW_SCHEMA


def _plan(df) -> str:
    """The plan's operators, without the schema that Spark repeats after each."""
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_dates_are_read_once_for_all_rules(spark):
    zones = spark.createDataFrame([(1, "Sur")], "comuna int, zona string")
    plan = _plan(quarantine.with_faults(spark.range(3).select(*[F.col("id").cast(f.dataType).alias(f.name) for f in RAW_SCHEMA]), zones))
    assert plan.count(text.YMD_SEPARATED) == 1


def test_counted_values_give_the_quantiles_of_all(spark):
    counted = spark.createDataFrame([("a", 1.0, 3), ("a", 5.0, 1), ("b", None, 2), ("b", 7.0, 2)], "g string, v double, n long")
    every = counted.withColumn("one", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))))
    found = exact_quantiles(counted, "v", [0.25, 0.9], ["g"], times="n")
    assert sorted(found.collect()) == sorted(exact_quantiles(every, "v", [0.25, 0.9], ["g"]).collect())


def test_coordinates_become_numbers_once_for_each_neighbourhood(spark):
    typed = spark.range(2).select(*[F.col("id").cast("string").alias(c) for c in cleaning.INCIDENT_COLUMNS])
    pairs = spark.createDataFrame([("0", "-34.5", "x")], "barrio string, latitud string, longitud string")
    replaced = cleaning.replace_coordinates(typed, pairs)
    assert "RLIKE" not in _plan(replaced)
    assert sorted((r.barrio, r.latitud, r.longitud) for r in replaced.collect()) == [("0", -34.5, None), ("1", None, None)]


def test_csv_copies_are_compressed(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    store.publish("t", spark.range(1000).select(F.lit("the same words").alias("words")).coalesce(1), "run", csv=True)
    folder = store.entry("t").csv_path
    assert sum(os.path.getsize(f"{folder}/{f}") for f in os.listdir(folder)) < 1000
    assert store.read_csv("t").where("words = 'the same words'").count() == 1000
