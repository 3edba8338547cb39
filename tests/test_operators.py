"""Relational operators and profiles against brute-force versions on small made-up rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from incimart.operators import profiling, relational, stats


def test_number_rows_matches_a_global_row_number(spark):
    rng = random.Random(7)
    keys = rng.sample(range(1_000_000), 3000)
    df = spark.createDataFrame([(k, k % 13) for k in keys], "k long, g long").repartition(5)
    got = {r.k: r.seq for r in relational.number_rows(df, ["k"], "seq", partitions=6).collect()}
    expected = {k: i + 1 for i, k in enumerate(sorted(keys))}
    assert got == expected


def test_number_rows_with_descending_and_null_keys(spark):
    df = spark.createDataFrame([(None, "a"), (3, "b"), (3, "a"), (1, "z"), (None, "b")], "n int, v string")
    brute = df.withColumn("seq", F.row_number().over(Window.orderBy(F.desc("n"), "v")))
    got = relational.number_rows(df, [F.desc("n"), "v"], "seq", partitions=3)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, brute.collect()), key=str)


def test_first_seen_keys_follow_first_appearance(spark):
    df = spark.createDataFrame(
        [(5, "x", None), (1, "y", True), (3, "x", None), (2, "x", False), (9, "y", True)],
        "o long, a string, b boolean",
    )
    got = {(r.a, r.b): r.id for r in relational.first_seen_keys(df, ["a", "b"], "o", "id").collect()}
    assert got == {("y", True): 1, ("x", False): 2, ("x", None): 3}


def test_keep_first_treats_nulls_as_equal(spark):
    df = spark.createDataFrame(
        [(4, None, "a"), (2, None, "a"), (3, "x", "a"), (1, "x", "A")], "o long, p string, q string"
    )
    got = sorted(map(tuple, relational.keep_first(df, "o").collect()), key=lambda r: r[0])
    assert got == [(1, "x", "A"), (2, None, "a"), (3, "x", "a")]


def test_join_null_safe_matches_nulls(spark):
    left = spark.createDataFrame([(1, None), (2, "a"), (3, "b")], "id int, k string")
    right = spark.createDataFrame([(None, "n"), ("a", "A")], "k string, v string")
    got = {r.id: r.v for r in relational.join_null_safe(left, right, ["k"]).collect()}
    assert got == {1: "n", 2: "A", 3: None}


def test_append_member(spark):
    dim = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    rows = relational.append_member(dim, "id", {"name": "?"}).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "a"), (2, "b"), (3, "?")]
    empty = spark.createDataFrame([], "id int, name string")
    assert [tuple(r) for r in relational.append_member(empty, "id", {}).collect()] == [(1, None)]


def test_column_summary_interpolates(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    row = profiling.column_summary(df, ["x"]).first()
    assert (row.min, row.q1, row.median, row.q3, row.max, row.nulls) == (1.0, 1.75, 2.5, 4.75, 10.0, 1)
    assert row.mean == pytest.approx(4.0)
    empty = profiling.column_summary(spark.createDataFrame([(None,)], "x int"), ["x"]).first()
    assert (empty.min, empty.median, empty.mean, empty.nulls) == (None, None, None, 1)


def test_approximate_quartiles_stay_within_rank_error(spark):
    values = list(range(1, 20001))
    random.Random(3).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "x int").repartition(7)
    row = profiling.column_summary(df, ["x"], approx=True).first()
    n = len(values)
    for p, got in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
        assert abs(got - (p * (n - 1) + 1)) <= 0.01 * n


def test_ranked_frequencies_break_ties_by_value(spark):
    df = spark.createDataFrame(
        [(10, "b", True), (9, "a", False), (10, "a", True), (9, "b", None), (2, "c", False)],
        "h int, t string, f boolean",
    )
    got = {(r.column_name, r.value): (r.n, r.rank) for r in stats.ranked_frequencies(df, ["h", "t", "f"]).collect()}
    assert got == {
        ("h", "9"): (2, 1), ("h", "10"): (2, 2), ("h", "2"): (1, 3),
        ("t", "a"): (2, 1), ("t", "b"): (2, 2), ("t", "c"): (1, 3),
        ("f", "false"): (2, 1), ("f", "true"): (2, 2),
    }


def test_seasonality_null_propagates(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.date(2019, 1, 3), 1), (dt.date(2019, 1, 4), None), (dt.date(2020, 2, 1), 5), (None, 7)],
        "fecha date, cantidad int",
    )
    got = {r.mes_numero: r.total_delitos for r in stats.month_seasonality(df, "fecha", "cantidad", 2020).collect()}
    assert got == {1: None}


def test_year_over_year_reads_exactly_the_year_before(spark):
    import datetime as dt

    def d(y):
        return dt.date(y, 6, 1)

    df = spark.createDataFrame(
        [
            ("a", d(2019), 2), ("a", d(2019), 3), ("a", d(2020), 10),
            ("a", d(2022), 4),                      # 2021 is missing: no previous total for 2022
            ("b", d(2019), 0), ("b", d(2020), 7),   # previous total 0: no change
            ("b", d(2021), None),                   # only a null measure: total 0
            (None, d(2020), 1), (None, d(2021), 3), # the null group is a group of its own
            ("a", None, 100),                       # rows without a date are left out
        ],
        "g string, fecha date, cantidad int",
    )
    got = {(r.g, r.anio): (r.incidents, r.total_cantidad, r.prev_total_cantidad, r.rel_change)
           for r in stats.year_over_year(df, "g", "fecha", "cantidad").collect()}
    assert got == {
        ("a", 2019): (2, 5, None, None),
        ("a", 2020): (1, 10, 5, 1.0),
        ("a", 2022): (1, 4, None, None),
        ("b", 2019): (1, 0, None, None),
        ("b", 2020): (1, 7, 0, None),
        ("b", 2021): (1, 0, 7, -1.0),
        (None, 2020): (1, 1, None, None),
        (None, 2021): (1, 3, 1, 2.0),
    }


def test_weekday_hour_totals_group_unknown_dates_and_hours(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.date(2021, 3, 1), 0, 1), (dt.date(2021, 3, 8), 0, 2), (dt.date(2021, 3, 7), 23, None),
         (None, 5, 4), (dt.date(2021, 3, 1), None, 1)],
        "fecha date, franja int, cantidad int",
    )
    got = {(r.dia_numero, r.dia_nombre, r.hora): (r.incidents, r.total_cantidad)
           for r in stats.weekday_hour_totals(df, "fecha", "franja", "cantidad").collect()}
    assert got == {
        (1, "Lunes", 0): (2, 3),
        (7, "Domingo", 23): (1, 0),
        (None, None, 5): (1, 4),
        (1, "Lunes", None): (1, 1),
    }
