"""Publishing the clean table and the star schema, and rebuilding everything from raw extracts.

The clean table is written once and every star table is built from that stored copy, so the
dimension keys the facts carry are the keys the dimensions were published with. Dimensions are
published before the facts, and the facts join the stored dimensions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from incimart.plans import cleaning, star
from incimart.sources.extracts import consolidate_extracts
from incimart.sources.store import TableStore
from incimart.sources.tables import POPULATION_SCHEMA, ZONE_SCHEMA, read_delimited_lookup

STAR_TABLES = ["hechos_delito", "dim_delito", "dim_ubicacion", "dim_horario", "dim_fecha"]
CONSOLIDATED_TABLE = "consolidado"
CLEAN_TABLE = "limpio"
IDENTIFIED_TABLE = "limpio_identificado"


def run_to_end(store: TableStore, job: str, work: Callable[[str], DataFrame]) -> DataFrame:
    """Do ``work`` as one run of ``job``; the same call after a stop goes on with the unfinished run."""
    run_id = store.begin(job)
    result = work(run_id)
    store.finish(job, run_id)
    return result


def publish_star_schema(
    store: TableStore,
    run_id: str,
    clean: DataFrame,
    zones: DataFrame,
    population: DataFrame,
    holidays: DataFrame,
    csv: bool = True,
    on_published: Callable[[str], None] | None = None,
) -> DataFrame:
    """Publish the four dimensions and the fact table; return (table_name, row_count) per table.

    ``clean`` should be a stored table. Tables this run already published are kept, so a restarted
    run only builds what is missing. ``on_published`` is called with each table name once its
    version is recorded.
    """

    def step(name: str, build: Callable[[], DataFrame]) -> None:
        store.publish_once(name, build, run_id, csv)
        if on_published:
            on_published(name)

    step("dim_delito", lambda: star.offence_dimension(clean))
    step("dim_ubicacion", lambda: star.location_dimension(clean, zones, population))
    step("dim_horario", lambda: star.hour_dimension(clean))
    step("dim_fecha", lambda: star.date_dimension(clean, holidays))
    step("hechos_delito", lambda: star.incident_facts(
        clean,
        store.read("dim_fecha", run_id),
        store.read("dim_delito", run_id),
        store.read("dim_ubicacion", run_id),
    ))
    return store.report(run_id, STAR_TABLES)


def publish_clean_table(store: TableStore, run_id: str, raw: DataFrame, overrides: DataFrame,
                        csv: bool = False) -> DataFrame:
    """Clean the raw extract, publish it (once per run) and return the stored table."""
    store.publish_once(CLEAN_TABLE, lambda: cleaning.clean_incidents(raw, overrides), run_id, csv)
    return store.read(CLEAN_TABLE, run_id)


def publish_consolidated(spark: SparkSession, store: TableStore, run_id: str, extracts: Sequence[str],
                         fmt: str = "csv", line_breaks: bool = False) -> DataFrame:
    """Consolidate the yearly extracts, publish the result (once per run) and return the stored table."""

    def consolidated() -> DataFrame:
        staging = f"{store.root}/_staging/{run_id}-{CONSOLIDATED_TABLE}-{uuid.uuid4().hex[:8]}"
        return consolidate_extracts(spark, extracts, staging, fmt, line_breaks)

    store.publish_once(CONSOLIDATED_TABLE, consolidated, run_id)
    return store.read(CONSOLIDATED_TABLE, run_id)


def rebuild_star_from_raw(
    spark: SparkSession,
    store: TableStore,
    run_id: str,
    extracts: Sequence[str],
    overrides: DataFrame,
    zones: DataFrame,
    population: DataFrame,
    holidays: DataFrame,
    fmt: str = "csv",
    on_published: Callable[[str], None] | None = None,
    line_breaks: bool = False,
) -> DataFrame:
    """Consolidate the yearly extracts, clean them and publish the star schema, all as one run.

    Start the same ``run_id`` again after a stop and the finished tables are kept while the rest
    are built, so the end state is that of one clean run. Returns the row count of every table.
    """

    consolidated = publish_consolidated(spark, store, run_id, extracts, fmt, line_breaks)
    if on_published:
        on_published(CONSOLIDATED_TABLE)
    clean = publish_clean_table(store, run_id, consolidated, overrides)
    if on_published:
        on_published(CLEAN_TABLE)
    publish_star_schema(store, run_id, clean, zones, population, holidays, on_published=on_published)
    return store.report(run_id, [CONSOLIDATED_TABLE, CLEAN_TABLE, *STAR_TABLES])



def clean_identified_extracts(
    spark: SparkSession, store: TableStore, run_id: str, extracts: Sequence[str], overrides: DataFrame, zones_path: str, population_path: str
) -> DataFrame:
    """Clean yearly extracts of which some have further columns, such as an identifier of the incident.

    The extracts are united by column name and cleaned together; a further column is text like any other, so missing
    values are labelled and incidents that differ in it stay apart. Each row gets the zone and population of its
    district from two semicolon-separated lookups.
    """
    lines = publish_consolidated(spark, store, run_id, extracts, line_breaks=True)
    zones = read_delimited_lookup(spark, zones_path, ZONE_SCHEMA)
    population = read_delimited_lookup(spark, population_path, POPULATION_SCHEMA)
    store.publish_once(IDENTIFIED_TABLE, lambda: star.with_district(cleaning.clean_incidents(lines, overrides), zones, population), run_id)
    return store.read(IDENTIFIED_TABLE, run_id)
