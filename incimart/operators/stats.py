"""Descriptive statistics of a measure and of categorical fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incimart.functions.calendar import iso_weekday, month_label, weekday_name
from incimart.operators.relational import number_rows


def null_skipping_sum(c: Column | str) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def null_propagating_sum(c: str) -> Column:
    """Sum of the values, null as soon as one of them is null."""
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).cast("bigint")


def measure_stats(df: DataFrame, measure: str) -> DataFrame:
    """Total, mean and sample standard deviation of a measure, skipping nulls."""
    return df.agg(
        null_skipping_sum(measure).alias("Total"),
        F.avg(measure).alias("Media"),
        F.stddev_samp(measure).alias("Desvio"),
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """How many rows hold each non-null value of ``column``."""
    return df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def ranked_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Value counts of several columns, ranked 1.. from the most frequent value within each column.

    Ties follow the value's own order: numeric for numbers, false before true for flags and code
    points for text. Values are reported as text. The ranking is a global numbering of all
    (column, -n, value) rows, shifted per column, so no column's values have to fit in one task.
    """
    parts = []
    for c in columns:
        dtype = df.schema[c].dataType
        numeric = isinstance(dtype, (T.NumericType, T.BooleanType))
        parts.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
                (F.col(c).cast("double") if numeric else F.lit(None).cast("double")).alias("__num"),
            )
        )
    counts = (
        df.select(F.inline(F.array(*parts)))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value", "__num")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    numbered = number_rows(
        counts, ["column_name", F.desc("n"), "__num", "value"], "__seq", key_type="bigint"
    )
    starts = numbered.groupBy("column_name").agg(F.min("__seq").alias("__start"))
    return (
        numbered.join(F.broadcast(starts), "column_name")
        .select("column_name", "value", "n", (F.col("__seq") - F.col("__start") + 1).cast("int").alias("rank"))
    )


def totals_by_day(df: DataFrame, date_col: str, measure: str) -> DataFrame:
    """Measure total per calendar day (one row for a null date); days without rows get no row."""
    return df.groupBy(date_col).agg(null_skipping_sum(measure).alias("total_delitos"))


def totals_by_month(df: DataFrame, date_col: str, measure: str) -> DataFrame:
    """Measure total per calendar month of each year, keyed by the month's first day."""
    return (
        df.groupBy(F.trunc(date_col, "month").alias("mes_inicio"))
        .agg(null_skipping_sum(measure).alias("total_delitos"))
    )


def month_seasonality(df: DataFrame, date_col: str, measure: str, exclude_year: int | None) -> DataFrame:
    """Measure total per calendar month across years, optionally leaving one year out.

    Rows without a date are left out; a month with a null measure totals null.
    """
    d = F.col(date_col)
    kept = df.where(d.isNotNull() & (F.year(d) != F.lit(exclude_year)) if exclude_year is not None else d.isNotNull())
    return (
        kept.groupBy(F.month(d).alias("mes_numero"))
        .agg(null_propagating_sum(measure).alias("total_delitos"))
        .select(
            F.col("mes_numero").cast("int").alias("mes_numero"),
            month_label(F.col("mes_numero")).alias("mes"),
            "total_delitos",
        )
    )


def weekday_hour_totals(df: DataFrame, date_col: str, hour_col: str, measure: str) -> DataFrame:
    """Row count and measure total per ISO weekday (Monday 1) and hour of day, for a weekly heat map.

    One aggregation, combined map-side, so the shuffle carries at most 7 x 24 rows per task (plus
    the groups of an unknown date or hour). Rows without a date form the weekday null.
    """
    d = F.col(date_col)
    return (
        df.groupBy(
            iso_weekday(d).alias("dia_numero"),
            weekday_name(d).alias("dia_nombre"),
            F.col(hour_col).alias("hora"),
        )
        .agg(F.count(F.lit(1)).alias("incidents"), null_skipping_sum(measure).alias("total_cantidad"))
    )


def year_over_year(df: DataFrame, group_col: str, date_col: str, measure: str) -> DataFrame:
    """Measure total per group and year next to the same group's total of the year before and the
    relative change, (total - previous) / previous.

    Rows without a date are left out. The previous total is null when the group has no rows in the
    year before, and the change is null when there is no previous total or it is 0. The rows are
    first reduced to one row per (group, year); a window over those rows, partitioned by group and
    framed on exactly the year before, reads the previous total without a join.
    """
    years = (
        df.where(F.col(date_col).isNotNull())
        .groupBy(group_col, F.year(date_col).cast("int").alias("anio"))
        .agg(F.count(F.lit(1)).alias("incidents"), null_skipping_sum(measure).alias("total_cantidad"))
    )
    year_before = Window.partitionBy(group_col).orderBy("anio").rangeBetween(-1, -1)
    prev = F.sum("total_cantidad").over(year_before).cast("bigint")
    return years.select(
        group_col, "anio", "incidents", "total_cantidad", prev.alias("prev_total_cantidad"),
    ).withColumn(
        "rel_change",
        F.when(F.col("prev_total_cantidad") != 0,
               (F.col("total_cantidad") - F.col("prev_total_cantidad")) / F.col("prev_total_cantidad")),
    )
