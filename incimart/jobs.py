"""Ready-to-run jobs over a dataset folder.

Each function takes a SparkSession and the folder holding the dataset's Parquet tables
(``incident_raw``, ``coord_override``, ``comuna_zone``, ``comuna_population``, ``holiday``) and
returns a DataFrame. Jobs that publish tables write a new version of them to a folder that belongs
to the dataset, under the session's shared folder, and return what they wrote. Jobs that start from the clean table clean
the raw extract once, store the result, and build everything else from the stored copy.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.operators import positions, profiling, series, space_time, stats
from incimart.operators.relational import join_null_safe
from incimart.plans import cleaning, growth, publish, quarantine, release, reports, spelling, star
from incimart.session import dataset_folder, stored
from incimart.sources.store import TableStore, input_state, new_run_id
from incimart.sources.tables import FILE_COL, ORDER_COL, RAW_COLUMNS, IncidentTables, load_tables, table_path
from incimart.streaming.ingest import current_folder
from incimart.streaming.ingest import ingest_extracts_stream as run_ingest

# Fields profiled as categories, and the measure.
RAW_CATEGORY_FIELDS = [
    "anio", "mes", "dia", "franja", "tipo", "subtipo", "uso_arma", "uso_moto", "barrio", "comuna", "cantidad",
]
CLEAN_CATEGORY_FIELDS = [
    "anio", "mes", "dia", "franja", "tipo", "subtipo", "uso_arma", "uso_moto", "barrio", "comuna",
]
SUMMARY_FIELDS = ["anio", "franja", "cantidad", "fecha"]
MEASURE = "cantidad"

# The year whose pattern is atypical and is left out of the seasonality view.
ATYPICAL_YEAR = 2020

# The extract that arrives after the others.
LATEST_EXTRACT = "delitos_2023.csv"


def _tables(spark: SparkSession, folder: str) -> IncidentTables:
    return load_tables(spark, folder)


def _typed(t: IncidentTables) -> DataFrame:
    return cleaning.type_incident_fields(t.raw)


def _replaced(t: IncidentTables) -> DataFrame:
    typed = _typed(t)
    canonical = cleaning.canonical_coordinates(cleaning.coordinate_candidates(typed), t.overrides)
    return cleaning.replace_coordinates(typed, canonical)


def _clean(t: IncidentTables) -> DataFrame:
    """The clean table, written once as Parquet, so that each later read takes only the columns it needs."""
    return stored(cleaning.clean_incidents(t.raw, t.overrides))


def _clean_read_once(t: IncidentTables) -> DataFrame:
    """The clean table as a plan, for jobs that read it in a single aggregation: there the
    deduplicating shuffle's files already let lost tasks recover, and a checkpoint would only add a
    write and a read."""
    return cleaning.clean_incidents(t.raw, t.overrides)


def _store(spark: SparkSession, folder: str, target: str | None = None) -> tuple[TableStore, str]:
    """The store where a dataset's tables are published, at ``target`` or the dataset's own place."""
    return TableStore(spark, target or dataset_folder(spark, folder, "tables")), new_run_id()


def _publish_one(spark: SparkSession, folder: str, name: str, df: DataFrame, csv: bool = False) -> DataFrame:
    store, run_id = _store(spark, folder)
    store.publish(name, df, run_id, csv)
    return store.read(name, run_id)


# Cleaning steps.

def type_incident_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _typed(_tables(spark, folder))


def coordinate_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.coordinate_candidates(_typed(_tables(spark, folder)))


def canonical_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return cleaning.canonical_coordinates(cleaning.coordinate_candidates(_typed(t)), t.overrides)


def replace_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    return _replaced(_tables(spark, folder))


def fill_missing_text(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.fill_missing_text(_replaced(_tables(spark, folder)))


def repair_district(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.repair_district(cleaning.fill_missing_text(_replaced(_tables(spark, folder))))


def title_case_names(spark: SparkSession, folder: str) -> DataFrame:
    return (
        _replaced(_tables(spark, folder))
        .transform(cleaning.fill_missing_text)
        .transform(cleaning.repair_district)
        .transform(cleaning.title_case_names)
    )


def dedup_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedup_incidents(title_case_names(spark, folder))


def district_fill_check(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.district_fill_check(_replaced(_tables(spark, folder)))


def clean_incidents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean the raw extract and publish the clean table."""
    t = _tables(spark, folder)
    store, run_id = _store(spark, folder, target)
    return publish.publish_clean_table(store, run_id, t.raw, t.overrides)


# Star schema.

def build_offence_dimension(spark: SparkSession, folder: str) -> DataFrame:
    dim = star.offence_dimension(_clean_read_once(_tables(spark, folder)))
    return _publish_one(spark, folder, "dim_delito", dim)


def build_location_dimension(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    dim = star.location_dimension(_clean_read_once(t), t.zones, t.population)
    return _publish_one(spark, folder, "dim_ubicacion", dim)


def build_hour_dimension(spark: SparkSession, folder: str) -> DataFrame:
    dim = star.hour_dimension(_clean_read_once(_tables(spark, folder)))
    return _publish_one(spark, folder, "dim_horario", dim)


def build_date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    dim = star.date_dimension(_clean_read_once(t), t.holidays)
    return _publish_one(spark, folder, "dim_fecha", dim)


def build_date_dimension_derived(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return star.date_dimension_derived(_clean_read_once(t), t.holidays)


OFFENCES, LOCATIONS = "dim_delito", "dim_ubicacion"


def _star_parts(t: IncidentTables, *dims: str) -> dict[str, DataFrame]:
    """The clean table and the offence and location dimensions asked for, each stored once, so every
    later lookup and report reads the stored keys instead of numbering them again."""
    clean = _clean(t)
    build = {
        OFFENCES: lambda: star.offence_dimension(clean),
        LOCATIONS: lambda: star.location_dimension(clean, t.zones, t.population),
    }
    return {"clean": clean} | {name: stored(build[name]()) for name in dims}


def _facts(t: IncidentTables, *dims: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """One fact per incident and date row, with the keys of the dimensions asked for."""
    parts = _star_parts(t, *dims)
    parts["dim_fecha"] = stored(star.date_dimension(parts["clean"], t.holidays))
    return star.incident_facts(parts["clean"], parts["dim_fecha"], parts.get(OFFENCES), parts.get(LOCATIONS)), parts


def _counted_facts(t: IncidentTables, *dims: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """One fact per incident, with the number of date rows that it stands for as ``copies``.

    Reports that count a fact once for every date row of its date add these numbers up, so that the many incidents
    without a date never meet the many date rows without one.
    """
    facts, parts = _single_facts(t, *dims)
    parts["dim_fecha"] = stored(star.date_dimension(parts["clean"], t.holidays))
    copies = stored(parts["dim_fecha"].groupBy("id_fecha").agg(F.count(F.lit(1)).alias("copies")))
    return join_null_safe(facts, copies, ["id_fecha"], "left"), parts


def _single_facts(t: IncidentTables, *dims: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """One fact per incident, with the keys of the dimensions asked for."""
    parts = _star_parts(t, *dims)
    return star.incident_facts_derived(parts["clean"], parts.get(OFFENCES), parts.get(LOCATIONS)), parts


def build_incident_facts(spark: SparkSession, folder: str) -> DataFrame:
    facts, _ = _facts(_tables(spark, folder), OFFENCES, LOCATIONS)
    return _publish_one(spark, folder, "hechos_delito", facts)


def build_incident_facts_derived(spark: SparkSession, folder: str) -> DataFrame:
    facts, _ = _single_facts(_tables(spark, folder), OFFENCES, LOCATIONS)
    return facts


def publish_star_schema(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Clean once, then publish the five star tables (Parquet and headed CSV); report row counts."""
    t = _tables(spark, folder)
    store, run_id = _store(spark, folder, target)
    clean = publish.publish_clean_table(store, run_id, t.raw, t.overrides)
    return publish.publish_star_schema(store, run_id, clean, t.zones, t.population, t.holidays)


def append_extract_to_star(
    spark: SparkSession, folder: str, extract: str = LATEST_EXTRACT, target: str | None = None,
    on_published: Callable[[str], None] | None = None,
) -> DataFrame:
    """Publish the star of all extracts but one, then add that one, and return the facts of both.

    Every key published for the first extracts stays as it is. Call it again after a stop and the unfinished run
    goes on; after a finished one, the star is published anew. ``on_published`` is called with each table's name.
    """
    t = _tables(spark, folder)
    store = TableStore(spark, target or dataset_folder(spark, folder, "growing"))
    job = f"append {extract} {input_state(t.raw, t.overrides, t.zones, t.population, t.holidays)}"
    lookups = (t.overrides, t.zones, t.population, t.holidays)
    is_latest = F.col(FILE_COL) == extract
    earlier, latest = (cleaning.type_incident_fields(t.raw.where(c)) for c in (~is_latest, is_latest))

    def load(run_id: str) -> DataFrame:
        if store.entry(growth.FACTS_TABLE, f"{run_id}-first") is None:
            growth.add_extract(store, f"{run_id}-first", earlier, *lookups, first=True, on_published=on_published)
        return growth.add_extract(store, f"{run_id}-latest", latest, *lookups, on_published=on_published)

    return publish.run_to_end(store, job, load)


def quarantine_faulty_values(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """List the stated values that cleaning would lose or that contradict the date, and set their lines aside."""
    t = _tables(spark, folder)
    store, run_id = _store(spark, folder, target)
    return quarantine.quarantine_faulty_values(store, run_id, t.raw, t.zones)


def unify_spellings(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """List every text of the name fields with the one spelling that its name gets, and publish the extract so."""
    store, run_id = _store(spark, folder, target)
    return spelling.unify_spellings(store, run_id, _tables(spark, folder).raw)


def release_protected_incidents(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish incident figures of which none stands for fewer than ten incidents."""
    t = _tables(spark, folder)
    store, run_id = _store(spark, folder, target)
    return release.release(store, run_id, _clean_read_once(t), t.zones)


def star_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan keys of the facts against the four dimensions of the same run.

    The facts are read once: each dimension's distinct keys are looked up null-safely in turn (a
    broadcast lookup while the key set is small), and one aggregate counts the misses of all four.
    """
    t = _tables(spark, folder)
    facts, parts = _counted_facts(t, OFFENCES, LOCATIONS)
    dims = {
        "id_fecha": parts["dim_fecha"],
        "id_franja": stored(star.hour_dimension(parts["clean"])),
        "id_delito": parts["dim_delito"],
        "id_ubicacion": parts["dim_ubicacion"],
    }
    checked = facts.groupBy(*dims).agg(F.sum("copies").alias("rows"))
    for key, dim in dims.items():
        keys = dim.select(key).distinct().withColumn(f"__found_{key}", F.lit(True))
        checked = join_null_safe(checked, keys, [key], "left")
    counts = checked.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("fact_rows"),
        *[F.coalesce(F.sum(F.when(F.col(f"__found_{key}").isNull(), F.col("rows"))), F.lit(0)).alias(key) for key in dims],
    )
    return counts.unpivot("fact_rows", list(dims), "key_name", "orphans").select("key_name", "fact_rows", "orphans")


# Reports.

def totals_by_zone_year(spark: SparkSession, folder: str) -> DataFrame:
    facts, parts = _counted_facts(_tables(spark, folder), LOCATIONS)
    return reports.totals_by_zone_year(facts, parts["dim_ubicacion"])


def totals_by_offence_year(spark: SparkSession, folder: str) -> DataFrame:
    facts, parts = _counted_facts(_tables(spark, folder), OFFENCES)
    return reports.totals_by_offence_year(facts, parts["dim_delito"])


def totals_by_hour_band(spark: SparkSession, folder: str) -> DataFrame:
    facts, parts = _counted_facts(_tables(spark, folder))
    return reports.totals_by_hour_band(facts, stored(star.hour_dimension(parts["clean"])))


def totals_by_district(spark: SparkSession, folder: str) -> DataFrame:
    facts, parts = _counted_facts(_tables(spark, folder), LOCATIONS)
    return reports.totals_by_district(facts, parts["dim_ubicacion"])


def district_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    return reports.district_lookup(t.zones, t.population)


def rate_by_district_year(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per district and year next to the measure per 100,000 residents."""
    t = _tables(spark, folder)
    facts, parts = _single_facts(t, LOCATIONS)
    return reports.rate_by_district_year(facts, parts["dim_ubicacion"], t.population)


def incidents_by_neighbourhood_year(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents and measure total per neighbourhood and year, ranked within each year."""
    t = _tables(spark, folder)
    facts, parts = _single_facts(t, LOCATIONS)
    return reports.incidents_by_neighbourhood_year(facts, parts["dim_ubicacion"])


def hotspot_locations(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` locations with the most incidents in each district and year."""
    facts, parts = _single_facts(_tables(spark, folder), LOCATIONS)
    return reports.hotspot_locations(facts, parts[LOCATIONS], k)


def offence_mix_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Each offence type's share of the measure total of its zone and year."""
    t = _tables(spark, folder)
    facts, parts = _single_facts(t, OFFENCES, LOCATIONS)
    return reports.offence_mix_by_zone(facts, parts["dim_delito"], parts["dim_ubicacion"])


def weapon_motorcycle_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per offence type and year, how many incidents involved a weapon or a motorcycle."""
    t = _tables(spark, folder)
    facts, parts = _single_facts(t, OFFENCES)
    return reports.weapon_motorcycle_rates(facts, parts["dim_delito"])


def position_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles of how far cleaning moves incidents, per neighbourhood and for the city."""
    t = _tables(spark, folder)
    reported = stored(cleaning.coordinate_candidates(_typed(t)))
    return positions.position_shift(reported, cleaning.canonical_coordinates(reported, t.overrides))


def near_repeat_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Per offence type, pairs of incidents close in place by days between them, next to what chance would give."""
    return space_time.near_repeat_pairs(space_time.located_incidents(_typed(_tables(spark, folder)), ORDER_COL))


def incident_series(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Series of incidents alike that follow each other closely in place and time; publishes their members too."""
    store, run_id = _store(spark, folder, target)
    incidents = stored(space_time.series_incidents(_typed(_tables(spark, folder)), ORDER_COL))
    store.publish("series_miembros", space_time.series_members(incidents, ORDER_COL), run_id)
    return space_time.incident_series(store.read("series_miembros", run_id))


def unusual_days_by_district(spark: SparkSession, folder: str) -> DataFrame:
    """Days with far more incidents in a district than on the same weekday of the preceding half year."""
    t = _tables(spark, folder)
    return series.unusual_days(series.in_districts(_clean_read_once(t), t.zones), t.zones, t.holidays)


def forecast_district_months(spark: SparkSession, folder: str) -> DataFrame:
    """Each district's expected monthly totals for the year after the last month, the atypical year left out."""
    t = _tables(spark, folder)
    clean = _clean(t)
    first, last = clean.agg(F.min("fecha"), F.max("fecha")).first()
    return series.forecast_months(series.in_districts(clean, t.zones), t.zones, first, last, MEASURE, ATYPICAL_YEAR)


def totals_by_day_type(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    facts, parts = _single_facts(t)
    dates = stored(star.date_dimension_derived(parts["clean"], t.holidays))
    return reports.totals_by_day_type(facts, dates)


def totals_by_quarter_year(spark: SparkSession, folder: str) -> DataFrame:
    t = _tables(spark, folder)
    facts, parts = _single_facts(t)
    dates = stored(star.date_dimension_derived(parts["clean"], t.holidays))
    return reports.totals_by_quarter_year(facts, dates)


# Profiles of the raw extract.

def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.schema_profile(_tables(spark, folder).raw, ORDER_COL)


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_summary(_typed(_tables(spark, folder)), SUMMARY_FIELDS)


def column_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_summary(_typed(_tables(spark, folder)), SUMMARY_FIELDS, approx=True)


def frequency_tables(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.frequency_tables(_tables(spark, folder).raw, RAW_CATEGORY_FIELDS)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(_tables(spark, folder).raw.select(*RAW_COLUMNS))


def sentinel_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.sentinel_row_count(_tables(spark, folder).raw)


def head_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.head_rows(_tables(spark, folder).raw.select(*RAW_COLUMNS), ORDER_COL, 5)


def profile_raw_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw profile in one long table: (section, column_name, item, value), all as text."""
    t = _tables(spark, folder)
    raw = t.raw.select(*RAW_COLUMNS)
    typed = cleaning.type_incident_fields(raw)

    def long(df: DataFrame, section: str, name_col, item_col, value_col) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            name_col.cast("string").alias("column_name"),
            item_col.cast("string").alias("item"),
            value_col.cast("string").alias("value"),
        )

    schema = profiling.schema_profile(raw, ORDER_COL)
    summary = profiling.column_summary(typed, SUMMARY_FIELDS)
    summary_long = summary.select(
        "column_name",
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("item"), F.col(s).cast("string").alias("value"))
            for s in ["min", "q1", "median", "mean", "q3", "max", "nulls"]
        ])),
    )
    head = profiling.head_rows(raw, ORDER_COL, 5)
    head_long = head.select(
        F.col(ORDER_COL),
        F.inline(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in RAW_COLUMNS])),
    )
    parts = [
        long(schema.limit(1), "rows", F.lit(None), F.lit(None), F.col("row_count")),
        long(schema, "schema", F.col("column_name"), F.col("data_type"), F.col("first_value")),
        long(summary_long, "summary", F.col("column_name"), F.col("item"), F.col("value")),
        long(profiling.frequency_tables(raw, RAW_CATEGORY_FIELDS), "frequency",
             F.col("column_name"), F.col("value"), F.col("n")),
        long(profiling.null_counts(raw), "nulls", F.col("column_name"), F.lit(None), F.col("nulls")),
        long(profiling.sentinel_row_count(raw), "sentinel_rows", F.lit(None), F.lit(None), F.col("n")),
        long(head_long, "head", F.col("c"), F.col(ORDER_COL), F.col("v")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Statistics of the clean table.

def measure_stats(spark: SparkSession, folder: str) -> DataFrame:
    return stats.measure_stats(_clean_read_once(_tables(spark, folder)), MEASURE)


def ranked_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return stats.ranked_frequencies(_clean_read_once(_tables(spark, folder)), CLEAN_CATEGORY_FIELDS)


def measure_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return stats.value_counts(_clean_read_once(_tables(spark, folder)), MEASURE)


def daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    return stats.totals_by_day(_clean_read_once(_tables(spark, folder)), "fecha", MEASURE)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return stats.totals_by_month(_clean_read_once(_tables(spark, folder)), "fecha", MEASURE)


def seasonality_without_year(spark: SparkSession, folder: str) -> DataFrame:
    return stats.month_seasonality(_clean_read_once(_tables(spark, folder)), "fecha", MEASURE, ATYPICAL_YEAR)


def weekday_hour_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents and measure total per ISO weekday and hour of day, from the clean table."""
    return stats.weekday_hour_totals(_clean_read_once(_tables(spark, folder)), "fecha", "franja", MEASURE)


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per offence type, the measure total of each year next to the year before and the change."""
    return stats.year_over_year(_clean_read_once(_tables(spark, folder)), "tipo", "fecha", MEASURE)


def describe_clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Measure statistics, ranked frequencies, daily trend and seasonality in one long table:
    (section, key, item, value), all as text."""
    clean = _clean(_tables(spark, folder))

    def long(df: DataFrame, section: str, key, item, value) -> DataFrame:
        return df.select(
            F.lit(section).alias("section"), key.cast("string").alias("key"),
            item.cast("string").alias("item"), value.cast("string").alias("value"),
        )

    m = stats.measure_stats(clean, MEASURE)
    measure_long = m.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("item"), F.col(c).cast("string").alias("value")) for c in ["Total", "Media", "Desvio"]
    ])))
    ranked = stats.ranked_frequencies(clean, CLEAN_CATEGORY_FIELDS)
    parts = [
        long(measure_long, "measure", F.lit(MEASURE), F.col("item"), F.col("value")),
        long(ranked, "ranked", F.col("column_name"), F.col("value"),
             F.concat_ws(":", F.col("rank").cast("string"), F.col("n").cast("string"))),
        long(stats.totals_by_day(clean, "fecha", MEASURE), "daily", F.col("fecha"), F.lit(None), F.col("total_delitos")),
        long(stats.month_seasonality(clean, "fecha", MEASURE, ATYPICAL_YEAR), "seasonality",
             F.col("mes_numero"), F.col("mes"), F.col("total_delitos")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Streaming.

def ingest_extracts_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the raw extract's lines into a consolidated table and return it.

    The table and the stream's progress lie in ``target``, or in the dataset's own place. A further
    call takes only files that came since, and goes on where a stopped one ended. If a file was replaced,
    the table is built anew.
    """
    place = current_folder(spark, table_path(folder, "incident_raw"), target or dataset_folder(spark, folder, "ingest"))
    # As a pattern, because a file stream takes a single file only so; a folder of files works as well.
    source = f"{folder}/{{{posixpath.basename(table_path(folder, 'incident_raw'))}}}"
    return run_ingest(spark, source, f"{place}/consolidado", f"{place}/_checkpoint")
