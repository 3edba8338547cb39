"""Near repeats, series, unusual days, forecasts and reports on a few made-up rows, worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from incimart.operators import series, space_time
from incimart.plans import reports

DAY = dt.date(2023, 1, 1)


def incidents(spark, rows):
    schema = "orden long, fecha date, tipo string, subtipo string, uso_arma boolean, uso_moto boolean, latitud string, longitud string"
    typed = spark.createDataFrame([(i, DAY + dt.timedelta(d), t, None, True, None, lat, lon) for i, (d, t, lat, lon) in enumerate(rows, 1)], schema)
    return space_time.located_incidents(typed, "orden")


ROWS = [
    (0, "a", "-34.6122", "-58.4001"), (0, "a", "-34.6122", "-58.4001"),  # equal lines are one incident
    (1, "a", "-34.6139", "-58.4"), (3, "a", "-34.6122", "-58.4001"), (9, "a", "-34.6122", "-58.4001"),
    (0, "a", "-34.7", "-58.4"), (0, None, "1", "1"), (0, None, "1", "1.0"), (0, "b", "0", "1"), (0, "b", "1", "NULL"), (0, "c", "1", "1"),
]


def test_cells_are_rounded_down_exactly(spark):
    found = {r.orden: (r.x, r.y) for r in incidents(spark, ROWS).collect()}
    assert found == {1: (-58401, -34613), 3: (-58400, -34614), 4: (-58401, -34613), 5: (-58401, -34613), 6: (-58400, -34700), 7: (1000, 1000), 8: (1000, 1000), 11: (1000, 1000)}


def test_near_repeats_by_hand(spark):
    found = {(r.tipo, r.dias): (r.near_pairs, round(r.expected, 6)) for r in space_time.near_repeat_pairs(incidents(spark, ROWS)).collect()}
    assert len(found) == 30 and {t for t, _ in found} == {"a", None}
    # Type a: 5 incidents, 6 of the 10 pairs near; on days 0, 0, 1, 3 and 9.
    apart = {0: 1, 1: 2, 2: 1, 3: 2, 6: 1, 8: 1, 9: 2}
    near = {1: 1, 2: 1, 3: 1, 6: 1, 8: 1, 9: 1}
    assert all(found["a", d] == (near.get(d, 0), round(6 * apart.get(d, 0) / 10, 6)) for d in range(15))
    assert found[None, 0] == (1, 1.0) and found[None, 1] == (0, 0.0)


def test_series_by_hand(spark):
    members = space_time.series_members(incidents(spark, ROWS), "orden")
    found = {r.serie: (r.tipo, r.incidents, r.desde, r.hasta, r.cells) for r in space_time.incident_series(members).collect()}
    assert found == {1: ("a", 3, DAY, DAY + dt.timedelta(3), 2), 7: (None, 2, DAY, DAY, 1)}


def test_series_need_few_columns_and_tell_nulls_apart(spark):
    schema = "orden long, fecha date, tipo string, subtipo string, uso_arma boolean, uso_moto boolean, latitud string, longitud string, barrio string, comuna string"
    start = (DAY, "a", None, True, None, "-34.6", "-58.4")
    lines = [(1, *start, None, "x"), (2, *start, "x", None), (3, *start, "x", None)]
    found = space_time.series_incidents(spark.createDataFrame(lines, schema), "orden")
    assert {"barrio", "comuna", "latitud", "longitud"}.isdisjoint(found.columns)
    assert sorted(r.orden for r in found.collect()) == [1, 2]
    (r,) = space_time.incident_series(space_time.series_members(found, "orden")).collect()
    assert (r.serie, r.incidents, r.cells) == (1, 2, 1)


def test_unusual_day_by_hand(spark):
    # One or two incidents every Sunday for 26 weeks, then nine; another district has none at all.
    rows = [(1, DAY + dt.timedelta(7 * w)) for w in range(26) for _ in range(1 + w % 2)] + [(1, DAY + dt.timedelta(182))] * 9
    zones = spark.createDataFrame([(1, "x"), (2, "y")], "comuna int, zona string")
    holidays = spark.createDataFrame([(DAY + dt.timedelta(182), "h")], "fecha date, descripcion string")
    (r,) = series.unusual_days(spark.createDataFrame(rows, "comuna int, fecha date"), zones, holidays).collect()
    assert (r.comuna, r.fecha, r.incidents, r.expected, r.feriado) == (1, DAY + dt.timedelta(182), 9, 1.5, True)
    assert abs(r.deviation - (26 * 0.25 / 25) ** 0.5) < 1e-12 and abs(r.score - 7.5 / r.deviation) < 1e-9


def test_forecast_continues_a_line(spark):
    # Totals of 10 + month number, plus 100 each January; 2020 is left out of the fit.
    months = [dt.date(2019 + m // 12, m % 12 + 1, 15) for m in range(36)]
    rows = [(1, d, 10 + m + 100 * (d.month == 1) + 5000 * (d.year == 2020)) for m, d in enumerate(months)]
    zones = spark.createDataFrame([(1, "x")], "comuna int, zona string")
    found = series.forecast_months(spark.createDataFrame(rows, "comuna int, fecha date, n int"), zones, months[0], months[-1], "n", 2020).orderBy("mes_inicio").collect()
    assert [round(r.prediccion, 6) for r in found] == [10 + m + 100 * (m == 36) for m in range(36, 48)]
    assert [r.previous_year for r in found] == [10 + m + 100 * (m == 24) for m in range(24, 36)]


def test_facts_count_as_often_as_they_have_date_rows(spark):
    facts = spark.sql("select * from values (1, date'2020-01-01', 2, 1L), (1, null, 3, 4L), (2, null, null, 4L) t(id_ubicacion, id_fecha, cantidad, copies)")
    places = spark.sql("select * from values (1, 'Sur'), (2, 'Norte') t(id_ubicacion, zona)").withColumn("x", F.lit(0))
    found = {(r.zona, r.anio): (r.incidents, r.total_cantidad) for r in reports.totals_by_zone_year(facts, places).collect()}
    assert found == {("Sur", 2020): (1, 2), ("Sur", None): (4, 12), ("Norte", None): (4, 0)}
