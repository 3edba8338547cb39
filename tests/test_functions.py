"""Column expressions against hand-computed values, including odd inputs."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from incimart.functions import calendar as cal
from incimart.functions import text


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates(spark):
    values = ["2019-03-05", "2019-3-5", "2019/03/05", "20190305", "2021-02-30", "2020-02-29", "05/03/2019",
              "NULL", "", None, "2019-03-05 ", "12019-03-05", "2019-03/05", "2019-13-01"]
    d = dt.date(2019, 3, 5)
    assert _one(spark, text.parse_ymd_date, values) == [
        d, d, d, d, None, dt.date(2020, 2, 29), None, None, None, None, None, None, None, None]


def test_numbers(spark):
    values = ["7", "7.9", "-7.9", " 12 ", "NULL", "", None, "1e3", "99999999999", ".5", "+3", "abc"]
    assert _one(spark, text.text_to_int, values) == [7, 7, -7, 12, None, None, None, None, None, 0, 3, None]
    assert _one(spark, text.text_to_double, ["-34.61202", "0", "NULL", "-34.612020"]) == [
        -34.61202, 0.0, None, -34.61202]


def test_flags(spark):
    assert _one(spark, text.flag_is_true, ["SI", "NO", "si", "S/D", "NULL", "", None]) == [
        True, False, False, False, False, False, None]


def test_title_case_examples(spark):
    values = ["VILLA GRAL. MITRE", "VILLA NORTE-SUR", "NUÑEZ", "SÁBADO", "No especificado", "LAS ACACIAS ",
              "O'HIGGINS", "BARRIO 5X", "GRAL.MITRE", "", None]
    assert _one(spark, text.title_case, values) == [
        "Villa Gral. Mitre", "Villa Norte-Sur", "Nuñez", "Sábado", "No Especificado", "Las Acacias ",
        "O'Higgins", "Barrio 5X", "Gral.Mitre", "", None]


def _title_reference(s: str) -> str:
    out, prev_letter = [], False
    for ch in s:
        is_letter = ch.isalpha()
        out.append((ch.lower() if prev_letter else ch.upper()) if is_letter else ch)
        prev_letter = is_letter
    return "".join(out)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet="abcXYZñÑáÉ .-'3 ", max_size=12), min_size=1, max_size=8))
def test_title_case_rule_and_idempotence(spark, words):
    once = _one(spark, text.title_case, words)
    assert once == [_title_reference(w) for w in words]
    assert _one(spark, text.title_case, once) == once


def test_fill_and_repair(spark):
    df = spark.createDataFrame(
        [("NULL", "SAN TELMO"), ("", "VILLA GRAL. MITRE"), (None, "SAN TELMO "), (" ", "RETIRO"), ("3", "SAN TELMO")],
        "comuna string, barrio string",
    )
    filled = text.fill_missing_text(df)
    repaired = filled.select(text.repair_by_rule("comuna", "barrio", {"SAN TELMO": "1", "VILLA GRAL. MITRE": "11"}))
    assert [r[0] for r in repaired.collect()] == ["1", "11", "No especificado", " ", "3"]


def test_calendar(spark):
    days = [dt.date(2023, 1, 1), dt.date(2023, 1, 2), dt.date(2023, 5, 29), dt.date(2023, 9, 7), None]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select(
        cal.iso_weekday(F.col("d")), cal.weekday_name(F.col("d")), cal.week_of_month(F.col("d")),
        cal.week_of_month_label(cal.week_of_month(F.col("d"))), cal.four_month_period(F.col("d")),
        cal.month_name(F.col("d")),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (7, "Domingo", 1, "Semana 1", 1, "Enero"),
        (1, "Lunes", 1, "Semana 1", 1, "Enero"),
        (1, "Lunes", 5, "Semana 5", 2, "Mayo"),
        (4, "Jueves", 1, "Semana 1", 3, "Septiembre"),
        (None, None, None, "Semana 5", None, None),
    ]


@pytest.mark.parametrize("hour,label", [(0, "0 - 1"), (23, "23 - 24")])
def test_hour_band(spark, hour, label):
    assert _one(spark, cal.hour_band, [hour], "int") == [label]
