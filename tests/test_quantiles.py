"""Exact quantiles against Spark's own percentile, on random decimals."""

import random

from pyspark.sql import functions as F

from incimart.operators.quantiles import exact_quantiles

QUANTILES = [0.0, 0.25, 0.5, 0.75, 0.95, 1.0]


def test_quantiles_equal_percentile(spark):
    r = random.Random(1)
    # A third of all rows have one value, one group has most rows, and one has a single row.
    rows = [(r.choice(["a", "a", "a", "a", None]), 7.25 if r.random() < 0.33 else r.uniform(-1e6, 1e6)) for _ in range(5000)]
    df = spark.createDataFrame([*rows, ("b", 1.5), ("c", None)], "g string, v double").repartition(5)
    found = {x.g: x for x in exact_quantiles(df, "v", QUANTILES, ["g"]).collect()}
    expected = {x.g: x for x in df.where("v is not null").groupBy("g").agg(F.percentile("v", QUANTILES).alias("q"), F.count("*").alias("n"), F.max("v").alias("m")).collect()}
    assert found.keys() == expected.keys() == {"a", "b", None}
    for g, x in expected.items():
        assert (found[g].n, found[g].max) == (x.n, x.m)
        assert all(abs(a - b) <= 1e-9 * max(1, abs(b)) for a, b in zip(found[g].quantiles, x.q, strict=True))


def test_quantiles_of_a_whole_table(spark):
    row = exact_quantiles(spark.range(1, 102).select(F.col("id").cast("double").alias("v")), "v", [0.25, 0.5]).first()
    assert (row.n, row["mean"], row["max"], row.quantiles) == (101, 51.0, 101.0, [26.0, 51.0])
    assert exact_quantiles(spark.createDataFrame([], "v double"), "v", [0.5]).count() == 0
