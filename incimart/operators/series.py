"""Daily and monthly series per district: unusual days and forecasts.

Incidents are counted per district and day or month first. The series that follow have one row for each step of the
calendar, whatever the number of incidents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incimart.session import stored

PRECEDING_WEEKS = 26
LEAST_SCORE = 3.0
TOLERANCE = 1e-9
FORECAST_MONTHS = 12


def in_districts(clean: DataFrame, zones: DataFrame) -> DataFrame:
    """Clean incidents with a date whose district is a known one, with the district as a number."""
    districts = zones.select(F.col("comuna").alias("district")).distinct()
    known = clean.where(F.col("fecha").isNotNull()).withColumnRenamed("comuna", "__comuna")
    return known.join(districts, F.col("__comuna") == F.col("district").cast("string")).drop("__comuna").withColumnRenamed("district", "comuna")


def _calendar(steps: DataFrame, first, last, interval: str, name: str) -> DataFrame:
    """Every district with every step of the calendar between two dates."""
    return steps.withColumn(name, F.explode(F.expr(f"sequence(date'{first}', date'{last}', interval 1 {interval})")))


def unusual_days(incidents: DataFrame, zones: DataFrame, holidays: DataFrame, weeks: int = PRECEDING_WEEKS, least: float = LEAST_SCORE) -> DataFrame:
    """Days on which a district had far more incidents than on the same weekday of the preceding ``weeks`` weeks.

    ``incidents`` has ``comuna`` and ``fecha``. Days without incidents count as 0. The score is the distance from the
    mean of those weeks in their sample standard deviations; days without a full history or a deviation have none.
    """
    daily = stored(incidents.groupBy("comuna", "fecha").agg(F.count(F.lit(1)).alias("n")))
    span = daily.agg(F.min("fecha"), F.max("fecha")).first()
    if span[0] is None:  # any day will do, as none has a history
        span = ("1970-01-01",) * 2
    days = _calendar(zones.select("comuna").distinct(), *span, "day", "fecha")
    series = days.join(daily, ["comuna", "fecha"], "left").select("comuna", "fecha", F.coalesce("n", F.lit(0)).cast("bigint").alias("incidents"))
    before = Window.partitionBy("comuna", F.weekday("fecha")).orderBy("fecha").rowsBetween(-weeks, -1)
    scored = series.select(
        "*", F.count(F.lit(1)).over(before).alias("history"), F.avg("incidents").over(before).alias("expected"),
        F.stddev_samp("incidents").over(before).alias("deviation"),
    ).where((F.col("history") == weeks) & (F.col("deviation") > 0))
    scored = scored.withColumn("score", (F.col("incidents") - F.col("expected")) / F.col("deviation")).where(F.col("score") >= least - TOLERANCE)
    festive = holidays.select("fecha", F.lit(True).alias("feriado")).distinct()
    return scored.join(festive, "fecha", "left").select(
        "comuna", "fecha", "incidents", "expected", "deviation", "score", F.coalesce("feriado", F.lit(False)).alias("feriado")
    )


def forecast_months(
    incidents: DataFrame, zones: DataFrame, first, last, measure: str, excluded_year: int, months: int = FORECAST_MONTHS
) -> DataFrame:
    """Forecast each district's monthly total of ``measure`` for the ``months`` after the one that holds ``last``.

    The formula is a line over the months with a level of its own for each calendar month, fitted by least squares to
    the months from ``first`` to ``last`` without ``excluded_year``. Taking each calendar month's means off leaves a
    single slope to fit, so a district's sums are all that is needed. ``prediccion`` is null where those months don't
    determine it, ``previous_year`` (the total twelve months before) where it lies before the first month.
    """
    month = F.trunc("fecha", "month")
    totals = incidents.groupBy("comuna", month.alias("mes_inicio")).agg(F.sum(measure).alias("total"))
    districts, at = zones.select("comuna").distinct(), F.trunc(F.lit(first).cast("date"), "month")
    bounds = first.replace(day=1), last.replace(day=1)

    def t(of: Column) -> Column:
        return F.months_between(of, at).cast("bigint")

    series = _calendar(districts, *bounds, "month", "mes_inicio").join(totals, ["comuna", "mes_inicio"], "left")
    series = series.select("comuna", "mes_inicio", F.coalesce("total", F.lit(0)).cast("bigint").alias("y"), t(F.col("mes_inicio")).alias("t"))
    fitted = series.where(F.year("mes_inicio") != excluded_year).groupBy("comuna", F.month("mes_inicio").alias("m")).agg(
        F.avg("t").alias("mean_t"), F.avg("y").alias("mean_y"), F.covar_pop("t", "y").alias("cov"), F.var_pop("t").alias("var"), F.count("*").alias("n"),
    )
    whole = Window.partitionBy("comuna")
    slope = F.sum(F.col("cov") * F.col("n")).over(whole) / F.nullif(F.sum(F.col("var") * F.col("n")).over(whole), F.lit(0.0))
    fitted = fitted.select("comuna", "m", "mean_t", "mean_y", slope.alias("slope"))

    ahead = districts.withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(months))))
    ahead = ahead.select("comuna", F.add_months(F.lit(bounds[1]), F.col("k")).alias("mes_inicio"))
    ahead = ahead.withColumns({"m": F.month("mes_inicio"), "before": F.add_months("mes_inicio", -12)})
    earlier = series.select("comuna", F.col("mes_inicio").alias("before"), F.col("y").alias("previous_year"))
    return ahead.join(fitted, ["comuna", "m"], "left").join(earlier, ["comuna", "before"], "left").select(
        "comuna", "mes_inicio", (F.col("mean_y") + F.col("slope") * (t(F.col("mes_inicio")) - F.col("mean_t"))).alias("prediccion"), "previous_year"
    )
