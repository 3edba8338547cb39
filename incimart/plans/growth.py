"""A star schema that grows by further or corrected extracts, without renumbering what is published.

Each load goes through the cleaning steps of the first one and is appended to the same tables: new dimension
members take the next keys, new clean rows and facts become further parts of their tables. The pairs of coordinates
chosen for neighbourhoods are published too, so that a neighbourhood stays where it was. Tables are appended in an
order that never leaves a fact without its dimension rows, and each is recorded once for a run, so a stopped load
goes on where it ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incimart.operators.relational import first_seen_keys, join_null_safe
from incimart.plans import cleaning, star
from incimart.plans.publish import CLEAN_TABLE
from incimart.session import stored
from incimart.sources.store import TableStore
from incimart.sources.tables import ORDER_COL

COORDINATES_TABLE = "coordenadas_barrio"
FACTS_TABLE = "hechos_delito"


def without_known(rows: DataFrame, known: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows whose values in ``columns`` no row of ``known`` has; a null equals a null.

    The known rows that matter are sought with the new ones, so that a small load can be sent to a large table.
    """
    wanted = rows.select(*columns).distinct()
    met = stored(join_null_safe(known.select(*columns), wanted, columns, "left_semi").distinct())
    return join_null_safe(rows, met, columns, "left_anti")


def _same_dates(published: DataFrame, added: DataFrame) -> DataFrame:
    """The published rows that an added one could repeat: files without dates of the load's span are skipped."""
    span = added.agg(F.min("fecha").alias("low"), F.max("fecha").alias("high")).first()
    if span.low is None:
        return published.where(F.col("fecha").isNull())
    return published.where(F.col("fecha").isNull() | F.col("fecha").between(span.low, span.high))


def _next_members(clean: DataFrame, published: DataFrame | None, columns: list[str], key: str) -> DataFrame:
    """Combinations of ``columns`` not published yet, numbered on from the largest key by first appearance."""
    if published is None:
        return first_seen_keys(clean, columns, ORDER_COL, key)
    firsts = clean.groupBy(*columns).agg(F.min(ORDER_COL).alias(ORDER_COL))
    last = published.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    return first_seen_keys(without_known(firsts, published, columns), columns, ORDER_COL, key).withColumn(key, (F.col(key) + last).cast("int"))


def add_extract(
    store: TableStore, run_id: str, typed: DataFrame, overrides: DataFrame, zones: DataFrame, population: DataFrame,
    holidays: DataFrame, first: bool = False, replace: bool = False, on_published: Callable[[str], None] | None = None,
) -> DataFrame:
    """Clean typed lines, add them to the published star, and return all its facts, one for each clean row.

    With ``first``, the lines begin a new star that takes the place of an earlier one. With ``replace``, they are all
    lines that are valid now: clean rows and facts are written anew from them, and the dimensions only grow, so that
    every key stays with what it stood for. A neighbourhood keeps the coordinates that it has in the star. Added rows equal to a published one in all columns but ``orden`` are dropped, so
    adding the same extract again changes nothing. Call it again with the same ``run_id`` after a stop.
    """

    def published(name: str) -> DataFrame | None:
        """The table as it was before this run."""
        earlier = [] if first else [p for p in store.parts(name) if p.run_id != run_id]
        return store.spark.read.parquet(*[p.path for p in earlier]) if earlier else None

    def step(name: str, build: Callable[[DataFrame | None], DataFrame], append: bool = not first) -> DataFrame:
        store.publish_once(name, lambda: build(published(name)), run_id, append=append)
        if on_published:
            on_published(name)
        return store.read(name, run_id)

    def coordinates(known: DataFrame | None) -> DataFrame:
        chosen = cleaning.canonical_coordinates(cleaning.coordinate_candidates(typed), overrides)
        return chosen if known is None else without_known(chosen, known, ["barrio"])

    def clean_rows(known: DataFrame | None) -> DataFrame:
        clean = cleaning.clean_with_coordinates(typed, store.read(COORDINATES_TABLE))
        if known is None or replace:
            return clean
        clean = stored(clean)
        return without_known(clean, _same_dates(known, clean), [c for c in clean.columns if c != ORDER_COL])

    def dates(known: DataFrame | None) -> DataFrame:
        seen = star.date_dimension_derived(clean, holidays)
        return seen if known is None else without_known(seen, known, ["id_fecha"])

    step(COORDINATES_TABLE, coordinates)
    clean = step(CLEAN_TABLE, clean_rows, append=not first and not replace)
    step("dim_delito", lambda known: _next_members(clean, known, star.OFFENCE_KEYS, "id_delito"))
    step("dim_ubicacion", lambda known: star.with_district(
        _next_members(clean, known, star.LOCATION_KEYS, "id_ubicacion"), zones, population))
    step("dim_fecha", dates)
    # Hours are numbered by the clock, so this small table is written anew.
    store.publish_once("dim_horario", lambda: star.hour_dimension(store.read(CLEAN_TABLE).select("franja")), run_id)
    step(FACTS_TABLE, lambda _: star.incident_facts_derived(clean, store.read("dim_delito"), store.read("dim_ubicacion")),
         append=not first and not replace)
    return store.read(FACTS_TABLE)
