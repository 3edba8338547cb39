"""One spelling for every name, so that accents, case or stray blanks don't split it in reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incimart.functions.text import SENTINEL, plain_letters
from incimart.operators.profiling import long_values
from incimart.operators.relational import join_null_safe
from incimart.session import stored
from incimart.sources.store import TableStore

NAME_FIELDS = ["mes", "dia", "tipo", "subtipo", "barrio", "comuna"]
UNIFIED_TABLE = "nombres_unificados"


def _name(value: Column) -> Column:
    """What all spellings of a name have in common: its letters without case and marks, with single blanks."""
    return F.trim(F.regexp_replace(plain_letters(value), r"[\s\p{Z}]+", " "))


def spellings(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``column_name``, ``value``, ``n`` and ``unified``: each text of the name fields, how many lines hold it, and
    the spelling of the same name that most lines hold, ties going to the least by code points.

    Missing texts, in any spelling, have no row. Texts are counted first, so a frequent name costs no more than a rare one.
    """
    counted = long_values(raw, columns or NAME_FIELDS).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    named = counted.withColumn("__name", _name(F.col("value"))).where(~F.col("__name").isin("", SENTINEL.lower()))
    best = Window.partitionBy("column_name", "__name").orderBy(F.desc("n"), "value")
    return named.select("column_name", "value", "n", F.first("value").over(best).alias("unified"))


def unify_spellings(store: TableStore, run_id: str, raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Publish the extract with every name in its unified spelling, and return the spellings found."""
    columns = columns or NAME_FIELDS
    found = stored(spellings(raw, columns))

    def unified() -> DataFrame:
        lines = raw
        for c in columns:
            other = found.where((F.col("column_name") == c) & (F.col("value") != F.col("unified"))).select(F.col("value").alias(c), F.col("unified").alias("__unified"))
            lines = join_null_safe(lines, other, [c], "left").withColumn(c, F.coalesce("__unified", c)).drop("__unified")
        return lines.select(*raw.columns)

    store.publish_once(UNIFIED_TABLE, unified, run_id)
    return found
