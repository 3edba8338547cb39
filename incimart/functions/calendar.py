"""Calendar and hour-of-day attributes for the date and hour dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish month names, January to December, as the date dimension spells them.
MONTH_NAMES = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]

# Spanish weekday names, Monday to Sunday, without accents.
WEEKDAY_NAMES = ["Lunes", "Martes", "Miercoles", "Jueves", "Viernes", "Sabado", "Domingo"]

# Weekday names that mark a weekend in the date dimension.
WEEKEND_NAMES = ["Sabado", "Domingo"]

# Labels of the weeks of a month; every day past the fourth week, and an unknown date, is week 5.
WEEK_LABELS = ["Semana 1", "Semana 2", "Semana 3", "Semana 4"]
LAST_WEEK_LABEL = "Semana 5"

# Labels of the quarters and of the four-month periods.
QUARTER_LABELS = ["Primer trimestre", "Segundo trimestre", "Tercer trimestre", "Cuarto trimestre"]
FOUR_MONTH_LABELS = ["Primer cuatrimestre", "Segundo cuatrimestre", "Tercer cuatrimestre"]


def _label(labels: list[str], index: Column) -> Column:
    """The 1-based ``index``-th label, null when the index is null or out of range."""
    return F.when(index.between(1, len(labels)), F.element_at(F.array(*[F.lit(x) for x in labels]), index))


def month_label(m: Column) -> Column:
    """Full Spanish month name of a month number 1-12."""
    return _label(MONTH_NAMES, m)


def month_name(d: Column) -> Column:
    """Full Spanish month name of a date."""
    return month_label(F.month(d))


def iso_weekday(d: Column) -> Column:
    """Weekday number, Monday 1 to Sunday 7."""
    return (F.weekday(d) + 1).cast("int")


def weekday_name(d: Column) -> Column:
    """Spanish weekday name of a date, without accents."""
    return _label(WEEKDAY_NAMES, iso_weekday(d))


def week_of_month(d: Column) -> Column:
    """Seven-day block of the month the day falls in, 1 to 5."""
    return F.ceil(F.dayofmonth(d) / F.lit(7)).cast("int")


def week_of_month_label(week: Column) -> Column:
    """'Semana 1' to 'Semana 4'; anything else, including an unknown week, is 'Semana 5'."""
    return F.coalesce(_label(WEEK_LABELS, week), F.lit(LAST_WEEK_LABEL))


def quarter_label(q: Column) -> Column:
    return _label(QUARTER_LABELS, q)


def four_month_period(d: Column) -> Column:
    """Months 1-4 give 1, 5-8 give 2 and 9-12 give 3."""
    return F.ceil(F.month(d) / F.lit(4)).cast("int")


def four_month_label(p: Column) -> Column:
    return _label(FOUR_MONTH_LABELS, p)


def weekend_by_name(day_name: Column, names: list[str] | None = None) -> Column:
    """True when the weekday name is one of the weekend names, compared exactly; never null."""
    return F.coalesce(day_name.isin(names or WEEKEND_NAMES), F.lit(False))


def hour_band(start: Column) -> Column:
    """Label of the hour that starts at ``start``, such as '23 - 24'; null if no hour can follow."""
    return F.concat(start.cast("string"), F.lit(" - "), F.try_add(start, F.lit(1)).cast("string"))
