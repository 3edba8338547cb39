"""Physical plans: no Python in the row path, no pair-producing joins, lookups broadcast, scans pruned."""

import pytest

from incimart import jobs
from incimart.plans import cleaning, star
from incimart.session import stored
from incimart.sources.tables import load_tables


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return load_tables(spark, f"{data_root}/sf0.001")


def test_cleaning_plan(spark, tables, capsys):
    clean = cleaning.clean_incidents(tables.raw, tables.overrides)
    # Adaptive execution fuses operators into generated code per stage, so the final plan shows it.
    clean.collect()
    plan = _plan(clean, capsys)
    for node in FORBIDDEN:
        assert node not in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "[codegen id" in plan


def test_fact_joins_are_broadcast(spark, tables, capsys):
    clean = stored(cleaning.clean_incidents(tables.raw, tables.overrides))
    facts = star.incident_facts(
        clean,
        stored(star.date_dimension(clean, tables.holidays)),
        stored(star.offence_dimension(clean)),
        stored(star.location_dimension(clean, tables.zones, tables.population)),
    )
    plan = _plan(facts, capsys)
    for node in FORBIDDEN:
        assert node not in plan
    assert plan.count("BroadcastHashJoin") >= 3
    assert "SortMergeJoin" not in plan


def test_profiles_read_only_their_columns(spark, data_root, capsys):
    plan = _plan(jobs.frequency_tables(spark, f"{data_root}/sf0.001"), capsys)
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("latitud" not in line and "orden" not in line for line in read_schema)
