"""Every job with a fixed result equals its reference SQL run in DuckDB over the same tables."""

import pytest

from incimart import jobs, jobs_sql
from incimart.operators import positions_sql, series_sql
from incimart.plans import cleaning_sql, growth_sql, quarantine_sql, release_sql, reports_sql, spelling_sql, star_sql
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = {
    "type_incident_fields": (jobs.type_incident_fields, cleaning_sql.TYPED_FIELDS_SQL),
    "coordinate_candidates": (jobs.coordinate_candidates, cleaning_sql.COORDINATE_CANDIDATES_SQL),
    "canonical_coordinates": (jobs.canonical_coordinates, cleaning_sql.CANONICAL_COORDINATES_SQL),
    "replace_coordinates": (jobs.replace_coordinates, cleaning_sql.REPLACED_COORDINATES_SQL),
    "fill_missing_text": (jobs.fill_missing_text, cleaning_sql.FILLED_TEXT_SQL),
    "repair_district": (jobs.repair_district, cleaning_sql.REPAIRED_DISTRICT_SQL),
    "title_case_names": (jobs.title_case_names, cleaning_sql.TITLE_CASED_SQL),
    "dedup_incidents": (jobs.dedup_incidents, cleaning_sql.CLEAN_INCIDENTS_SQL),
    "district_fill_check": (jobs.district_fill_check, cleaning_sql.DISTRICT_FILL_CHECK_SQL),
    "ingest_extracts_stream": (jobs.ingest_extracts_stream, jobs_sql.CONSOLIDATED_EXTRACT_SQL),
    "clean_incidents": (jobs.clean_incidents, cleaning_sql.CLEAN_INCIDENTS_SQL),
    "build_offence_dimension": (jobs.build_offence_dimension, star_sql.OFFENCE_DIMENSION_SQL),
    "build_location_dimension": (jobs.build_location_dimension, star_sql.LOCATION_DIMENSION_SQL),
    "build_hour_dimension": (jobs.build_hour_dimension, star_sql.HOUR_DIMENSION_SQL),
    "build_date_dimension": (jobs.build_date_dimension, star_sql.DATE_DIMENSION_SQL),
    "build_incident_facts": (jobs.build_incident_facts, star_sql.INCIDENT_FACTS_SQL),
    "publish_star_schema": (jobs.publish_star_schema, star_sql.STAR_ROW_COUNTS_SQL),
    "schema_profile": (jobs.schema_profile, jobs_sql.SCHEMA_PROFILE_SQL),
    "column_summary": (jobs.column_summary, jobs_sql.COLUMN_SUMMARY_SQL),
    "frequency_tables": (jobs.frequency_tables, jobs_sql.FREQUENCY_TABLES_SQL),
    "null_counts": (jobs.null_counts, jobs_sql.NULL_COUNTS_SQL),
    "sentinel_row_count": (jobs.sentinel_row_count, jobs_sql.SENTINEL_ROW_COUNT_SQL),
    "head_rows": (jobs.head_rows, jobs_sql.HEAD_ROWS_SQL),
    "build_date_dimension_derived": (jobs.build_date_dimension_derived, star_sql.DATE_DIMENSION_DERIVED_SQL),
    "build_incident_facts_derived": (jobs.build_incident_facts_derived, star_sql.INCIDENT_FACTS_DERIVED_SQL),
    "append_extract_to_star": (jobs.append_extract_to_star, growth_sql.GROWN_FACTS_SQL),
    "quarantine_faulty_values": (jobs.quarantine_faulty_values, quarantine_sql.FAULTY_VALUES_SQL),
    "position_shift": (jobs.position_shift, positions_sql.POSITION_SHIFT_SQL),
    "unify_spellings": (jobs.unify_spellings, spelling_sql.SPELLINGS_SQL),
    "release_protected_incidents": (jobs.release_protected_incidents, release_sql.PROTECTED_FIGURES_SQL),
    "incident_series": (jobs.incident_series, series_sql.INCIDENT_SERIES_SQL),
    "near_repeat_pairs": (jobs.near_repeat_pairs, series_sql.NEAR_REPEAT_PAIRS_SQL),
    "unusual_days_by_district": (jobs.unusual_days_by_district, series_sql.UNUSUAL_DAYS_SQL),
    "forecast_district_months": (jobs.forecast_district_months, series_sql.FORECAST_MONTHS_SQL),
    "star_key_check": (jobs.star_key_check, star_sql.STAR_KEY_CHECK_SQL),
    "totals_by_zone_year": (jobs.totals_by_zone_year, reports_sql.TOTALS_BY_ZONE_YEAR_SQL),
    "totals_by_offence_year": (jobs.totals_by_offence_year, reports_sql.TOTALS_BY_OFFENCE_YEAR_SQL),
    "totals_by_hour_band": (jobs.totals_by_hour_band, reports_sql.TOTALS_BY_HOUR_BAND_SQL),
    "totals_by_district": (jobs.totals_by_district, reports_sql.TOTALS_BY_DISTRICT_SQL),
    "district_lookup": (jobs.district_lookup, reports_sql.DISTRICT_LOOKUP_SQL),
    "totals_by_day_type": (jobs.totals_by_day_type, reports_sql.TOTALS_BY_DAY_TYPE_SQL),
    "rate_by_district_year": (jobs.rate_by_district_year, reports_sql.RATE_BY_DISTRICT_YEAR_SQL),
    "totals_by_quarter_year": (jobs.totals_by_quarter_year, reports_sql.TOTALS_BY_QUARTER_YEAR_SQL),
    "incidents_by_neighbourhood_year": (
        jobs.incidents_by_neighbourhood_year, reports_sql.INCIDENTS_BY_NEIGHBOURHOOD_YEAR_SQL,
    ),
    "weekday_hour_matrix": (jobs.weekday_hour_matrix, jobs_sql.WEEKDAY_HOUR_MATRIX_SQL),
    "year_over_year_change": (jobs.year_over_year_change, jobs_sql.YEAR_OVER_YEAR_CHANGE_SQL),
    "offence_mix_by_zone": (jobs.offence_mix_by_zone, reports_sql.OFFENCE_MIX_BY_ZONE_SQL),
    "weapon_motorcycle_rates": (jobs.weapon_motorcycle_rates, reports_sql.WEAPON_MOTORCYCLE_RATES_SQL),
    "measure_stats": (jobs.measure_stats, jobs_sql.MEASURE_STATS_SQL),
    "ranked_frequencies": (jobs.ranked_frequencies, jobs_sql.RANKED_FREQUENCIES_SQL),
    "measure_value_counts": (jobs.measure_value_counts, jobs_sql.MEASURE_VALUE_COUNTS_SQL),
    "daily_trend": (jobs.daily_trend, jobs_sql.DAILY_TREND_SQL),
    "monthly_trend": (jobs.monthly_trend, jobs_sql.MONTHLY_TREND_SQL),
    "seasonality_without_year": (jobs.seasonality_without_year, jobs_sql.SEASONALITY_WITHOUT_YEAR_SQL),
}

# The tables with nulls, repeated rows and repeated keys exercise every job.
ODD_CASES = list(CASES)


def _check(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, expected = duckdb_rows(folder, sql)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)


@pytest.mark.parametrize("name", list(CASES))
def test_small_scale(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_rows(spark, data_root, name):
    _check(spark, f"{data_root}/odd", name)
