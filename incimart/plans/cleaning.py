"""From the consolidated raw extract to the clean incident table.

The steps run in a fixed order, and the order decides the result:

1. ``type_incident_fields``: dates, flags, year, hour and count get their types.
2. ``canonical_coordinates`` + ``replace_coordinates``: each neighbourhood's most frequent reported
   coordinate pair (taken over the raw text, before any filling), patched by manual overrides,
   replaces the coordinates of every line of that neighbourhood.
3. ``fill_missing_text``: null, empty and 'NULL' text become 'No especificado'.
4. ``repair_district``: unspecified districts of neighbourhoods that lie in one district are filled
   (matching the upper-case names, so before title-casing).
5. ``title_case_names``: month, weekday and neighbourhood names go to title case.
6. ``dedup_incidents``: repeated rows collapse to their earliest line. This runs after coordinate
   replacement, so lines that differed only in position collapse too.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incimart.functions import calendar as cal
from incimart.functions import text
from incimart.operators.relational import join_null_safe, keep_first
from incimart.session import stored
from incimart.sources.tables import ORDER_COL, RAW_COLUMNS

# Columns of the typed and of the clean incident table, in order.
INCIDENT_COLUMNS = [
    ORDER_COL, "anio", "mes", "dia", "fecha", "franja", "tipo", "subtipo", "uso_arma", "uso_moto",
    "barrio", "comuna", "latitud", "longitud", "cantidad",
]

# Neighbourhoods that lie in a single district, used to fill an unspecified district.
DISTRICT_RULES = {"SAN TELMO": "1", "VILLA GRAL. MITRE": "11"}

# Fields that are title-cased.
NAME_FIELDS = ("mes", "dia", "barrio")

_TYPE_RULES = {
    "anio": text.text_to_int,
    "fecha": text.parse_ymd_date,
    "franja": text.text_to_int,
    "uso_arma": text.flag_is_true,
    "uso_moto": text.flag_is_true,
    "cantidad": text.text_to_int,
}


def _extra_columns(df: DataFrame) -> list[str]:
    """Columns the job does not know; they are carried through unchanged."""
    return [c for c in df.columns if c not in RAW_COLUMNS]


def typed_field(c: str) -> Column:
    """A field of the raw extract with its type."""
    return _TYPE_RULES[c](F.col(c)) if c in _TYPE_RULES else F.col(c)


def type_incident_fields(raw: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Give the raw extract its types; the file name column is dropped and other text is untouched.

    Dates are year first, unless the extract writes them all by a ``date_pattern`` such as 'dd/MM/yyyy'.
    """
    typed = raw.select(*[typed_field(c).alias(c) for c in INCIDENT_COLUMNS if c != "fecha" or not date_pattern],
                       *([text.parse_date_as("fecha", date_pattern).alias("fecha")] if date_pattern else []), *_extra_columns(raw))
    return typed.select(*INCIDENT_COLUMNS, *_extra_columns(raw))


def coordinate_candidates(typed: DataFrame) -> DataFrame:
    """How often each (barrio, latitud, longitud) text triple is reported, over lines giving both
    coordinates. Only real nulls are left out; 'NULL', '0' and empty text are values."""
    return (
        typed.where(F.col("latitud").isNotNull() & F.col("longitud").isNotNull())
        .groupBy("barrio", "latitud", "longitud")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def canonical_coordinates(candidates: DataFrame, overrides: DataFrame) -> DataFrame:
    """One coordinate pair per neighbourhood: the most frequent pair, ties to the smallest latitude
    text and then longitude text, replaced column by column by a manual override where one exists.

    An override for a neighbourhood without candidates is not added. The ranking runs over counted
    pairs, not over lines, and Spark keeps only each task's best pair per neighbourhood before the
    shuffle, so a neighbourhood holding a large share of the lines does not overload one task.
    """
    best = (
        candidates.withColumn(
            "__rank",
            F.row_number().over(Window.partitionBy("barrio").orderBy(F.desc("n"), "latitud", "longitud")),
        )
        .where(F.col("__rank") == 1)
        .select("barrio", "latitud", "longitud")
    )
    fixes = overrides.select("barrio", F.col("latitud").alias("__lat"), F.col("longitud").alias("__lon"))
    return best.join(fixes, "barrio", "left").select(
        "barrio",
        F.coalesce("__lat", "latitud").alias("latitud"),
        F.coalesce("__lon", "longitud").alias("longitud"),
    )


def replace_coordinates(typed: DataFrame, canonical: DataFrame) -> DataFrame:
    """Give every line its neighbourhood's chosen pair (a null neighbourhood takes the null group's)
    and read the pair as numbers; lines of a neighbourhood without a pair get nulls."""
    # Stored, its size is known, so Spark can look the pairs up without moving the incidents.
    numbers = stored(canonical.withColumns({c: text.text_to_double(c) for c in ("latitud", "longitud")}))
    return join_null_safe(typed.drop("latitud", "longitud"), numbers, ["barrio"], "left").select(*INCIDENT_COLUMNS, *_extra_columns(typed))


def fill_missing_text(df: DataFrame, label: str = text.MISSING_LABEL) -> DataFrame:
    """Label every missing text value, whichever of the three spellings of missing it had."""
    return text.fill_missing_text(df, label)


def repair_district(df: DataFrame, rules: Mapping[str, str] = DISTRICT_RULES,
                    label: str = text.MISSING_LABEL) -> DataFrame:
    """Fill an unspecified district from the neighbourhood, matching names exactly."""
    return df.withColumn("comuna", text.repair_by_rule("comuna", "barrio", rules, label))


def title_case_names(df: DataFrame, columns: Sequence[str] = NAME_FIELDS) -> DataFrame:
    """Title-case the name fields."""
    # Months and weekdays in capitals are looked up, which is quicker than casing each anew.
    known = F.create_map(*[F.lit(x) for name in (*cal.MONTH_NAMES, *cal.WEEKDAY_NAMES) for x in (name.upper(), name)])
    return df.withColumns({
        c: F.coalesce(F.element_at(known, F.col(c)), text.title_case(c)) if c in ("mes", "dia") else text.title_case(c) for c in columns
    })


def dedup_incidents(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column but ``orden`` into their earliest line."""
    return keep_first(df, ORDER_COL)


def clean_incidents(raw: DataFrame, overrides: DataFrame) -> DataFrame:
    """The full cleaning chain, in its required order."""
    typed = type_incident_fields(raw)
    return clean_with_coordinates(typed, canonical_coordinates(coordinate_candidates(typed), overrides))


def clean_with_coordinates(typed: DataFrame, canonical: DataFrame) -> DataFrame:
    """The steps after typing, with each neighbourhood's pair of coordinates given."""
    return (
        replace_coordinates(typed, canonical).transform(fill_missing_text)
        .transform(repair_district)
        .transform(title_case_names)
        .transform(dedup_incidents)
    )


def district_fill_check(replaced: DataFrame, rules: Mapping[str, str] = DISTRICT_RULES,
                        label: str = text.MISSING_LABEL) -> DataFrame:
    """District value counts before and after filling and repair, over the same rows, in one pass.

    Before counts the raw district text (nulls excluded, 'NULL' and empty text as values); after
    counts the filled and repaired district.
    """
    step = replaced.select(F.col("comuna").alias("__before"), "comuna", "barrio")
    step = text.fill_missing_text(step, label, columns=["comuna", "barrio"])
    step = step.withColumn("comuna", text.repair_by_rule("comuna", "barrio", rules, label))
    sides = F.array(
        F.struct(F.lit(True).alias("before"), F.col("__before").alias("value")),
        F.struct(F.lit(False).alias("before"), F.col("comuna").alias("value")),
    )
    return (
        step.select(F.inline(sides))
        .where(F.col("value").isNotNull())
        .groupBy(F.col("value").alias("comuna"))
        .agg(F.count_if(F.col("before")).alias("n_before"), F.count_if(~F.col("before")).alias("n_after"))
    )
