"""Reference SQL (DuckDB dialect) for the faults that the quarantine finds, over the dataset's tables."""

from __future__ import annotations

from incimart.functions.calendar import MONTH_NAMES, WEEKDAY_NAMES
from incimart.plans.cleaning_sql import TYPED_CTE


def _fault(column: str, problem: str, condition: str) -> str:
    return (
        f"SELECT r.orden, r.archivo, '{column}' AS column_name, '{problem}' AS problem, r.{column} AS value "
        f"FROM incident_raw r JOIN typed t USING (orden) WHERE r.{column} NOT IN ('', 'NULL') AND ({condition})"
    )


def _other_name(column: str, names: list[str], number: str) -> str:
    name = f"({names})[{number}]"  # a list of texts is written alike in Python and SQL
    return f"t.fecha IS NOT NULL AND lower(strip_accents(trim(r.{column}))) <> lower({name})"


_DECIMAL = r"'^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *$'"

FAULTY_VALUES_SQL = f"WITH {TYPED_CTE}\n" + "\nUNION ALL\n".join([
    *(_fault(c, "unreadable", f"t.{c} IS NULL") for c in ("fecha", "anio", "franja", "cantidad")),
    *(_fault(c, "unreadable", f"NOT regexp_matches(r.{c}, {_DECIMAL})") for c in ("latitud", "longitud")),
    *(_fault(c, "unreadable", f"r.{c} NOT IN ('SI', 'NO')") for c in ("uso_arma", "uso_moto")),
    _fault("anio", "contradicts_date", "t.anio <> year(t.fecha)"),
    _fault("mes", "contradicts_date", _other_name("mes", MONTH_NAMES, "month(t.fecha)")),
    _fault("dia", "contradicts_date", _other_name("dia", WEEKDAY_NAMES, "isodow(t.fecha)")),
    _fault("franja", "out_of_range", "t.franja NOT BETWEEN 0 AND 23"),
    _fault("comuna", "out_of_range", "r.comuna NOT IN (SELECT CAST(comuna AS VARCHAR) FROM comuna_zone)"),
])
