"""Finding stated values that cleaning would lose or that contradict the incident's date.

A value is stated unless it is null, empty or the missing-value text. Each column has at most one fault in a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incimart.functions import calendar as cal
from incimart.functions import text
from incimart.plans.cleaning import typed_field
from incimart.session import stored
from incimart.sources.store import TableStore
from incimart.sources.tables import FILE_COL, ORDER_COL

QUARANTINE_TABLE = "cuarentena"
ACCEPTED_TABLE = "aceptado"
FLAGS = ("SI", "NO")


def with_faults(raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``faults`` to every raw line: an array of (column_name, problem, value), empty for a sound line."""
    # Read once here, as several rules need them.
    typed = {f"__{c}": typed_field(c) for c in ("fecha", "anio", "franja", "cantidad")}
    date, year, hour = map(F.col, ("__fecha", "__anio", "__franja"))
    known = zones.select(F.col("comuna").cast("string").alias("__district")).distinct()
    is_known = F.col("__district").isNotNull()

    def unreadable(c: str) -> tuple[str, str, Column]:
        return c, "unreadable", (F.col(f"__{c}") if f"__{c}" in typed else text.text_to_double(c)).isNull()

    def other_name(c: str, name: Column) -> tuple[str, str, Column]:
        # Most names need no more than lower case to agree.
        return c, "contradicts_date", date.isNotNull() & (F.lower(c) != F.lower(name)) & (text.plain_letters(c) != F.lower(name))

    rules = [
        *map(unreadable, ("fecha", "anio", "franja", "cantidad", "latitud", "longitud")),
        *((c, "unreadable", ~F.col(c).isin(*FLAGS)) for c in ("uso_arma", "uso_moto")),
        ("anio", "contradicts_date", year != F.year(date)),
        other_name("mes", cal.month_name(date)),
        other_name("dia", cal.weekday_name(date)),
        ("franja", "out_of_range", ~hour.between(0, 23)),
        ("comuna", "out_of_range", ~is_known),
    ]
    none = F.array().cast("array<struct<column_name:string,problem:string,value:string>>")
    found = [
        F.when(~text.is_missing_text(c) & faulty, F.array(F.struct(F.lit(c).alias("column_name"), F.lit(problem).alias("problem"), F.col(c).alias("value"))))
        .otherwise(none) for c, problem, faulty in rules
    ]
    looked_up = raw.join(known, raw["comuna"] == known["__district"], "left").withColumns(typed)
    return looked_up.withColumn("faults", F.concat(*found)).drop("__district", *typed)


def quarantine_faulty_values(store: TableStore, run_id: str, raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Publish the lines with a fault and the others as two tables, and list the faults.

    Returns ``orden``, ``archivo``, ``column_name``, ``problem`` and ``value``; repeated lines each have theirs.
    """
    lines = stored(with_faults(raw, zones))  # each line is judged once, not for each table and condition
    store.publish_once(QUARANTINE_TABLE, lambda: lines.where("size(faults) > 0"), run_id)
    store.publish_once(ACCEPTED_TABLE, lambda: lines.where("size(faults) = 0").drop("faults"), run_id)
    return store.read(QUARANTINE_TABLE, run_id).select(ORDER_COL, FILE_COL, F.inline("faults"))
