"""Publishing incident figures so that no row stands for a few incidents only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incimart.operators.relational import join_null_safe
from incimart.session import stored
from incimart.sources.store import TableStore

LEAST_INCIDENTS = 10
RELEASE_TABLE = "publicacion"


def protected_figures(clean: DataFrame, zones: DataFrame, least: int = LEAST_INCIDENTS) -> DataFrame:
    """Incident counts and totals, each as fine in time and place as ``least`` incidents allow.

    Groups by day and neighbourhood come first; what is too few goes on to months, then to districts, then to years
    and zones. What is still too few is withheld. The rows are counted by the finest groups once, and coarser rounds
    add up those counts.
    """
    by_district = zones.select(F.col("comuna").cast("string").alias("__c"), "zona")
    fine = clean.groupBy("fecha", "barrio", "comuna", "tipo", "subtipo").agg(
        F.count(F.lit(1)).alias("incidents"), F.coalesce(F.sum("cantidad"), F.lit(0)).cast("bigint").alias("total_cantidad")
    )
    fine = fine.join(by_district, fine["comuna"] == by_district["__c"], "left").drop("__c")
    month, year = (F.trunc("fecha", unit) for unit in ("month", "year"))
    rounds = [
        (F.col("fecha"), "barrio", F.col("subtipo")), (month, "barrio", F.col("subtipo")),
        (month, "comuna", F.lit(None).cast("string")), (year, "zona", F.lit(None).cast("string")),
    ]
    left, published = stored(fine), []
    keys = ["desde", "lugar", "tipo", "__subtipo"]
    for level, (since, place, subtype) in enumerate(rounds, 1):
        rows = left.withColumns({"desde": since, "lugar": F.col(place), "__subtipo": subtype})
        groups = rows.groupBy(*keys).agg(F.sum("incidents").alias("incidents"), F.sum("total_cantidad").alias("total_cantidad"))
        enough = stored(groups.where(F.col("incidents") >= least))
        published.append(enough.select(F.lit(level).alias("nivel"), "desde", "lugar", "tipo", F.col("__subtipo").alias("subtipo"), "incidents", "total_cantidad"))
        if level < len(rounds):
            left = stored(join_null_safe(rows, enough.select(*keys), keys, "left_anti").drop("desde", "lugar", "__subtipo"))
    return reduce(DataFrame.union, published)


def release(store: TableStore, run_id: str, clean: DataFrame, zones: DataFrame, least: int = LEAST_INCIDENTS) -> DataFrame:
    """Publish the protected figures in place of any earlier release."""
    store.publish_once(RELEASE_TABLE, lambda: protected_figures(clean, zones, least), run_id)
    return store.read(RELEASE_TABLE, run_id)
