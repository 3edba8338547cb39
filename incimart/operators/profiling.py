"""Table profiles: shape, column summaries, value frequencies, null counts and first rows.

Each multi-column profile reads its input once: one aggregation computes the figures of every
column, and the one-row result is reshaped into a row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incimart.functions.text import SENTINEL


def _rows_per_column(agg_row: DataFrame, structs: list) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


def schema_profile(df: DataFrame, order_col: str) -> DataFrame:
    """One row per column: position (from 1), name, Spark SQL type, the table's row count and the
    column's value in the row with the least ``order_col``, as text."""
    fields = df.schema.fields
    agg_row = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.min_by(F.col(f.name).cast("string"), F.col(order_col)).alias(f"__first{i}") for i, f in enumerate(fields)],
    )
    structs = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col("__rows").alias("row_count"),
            F.col(f"__first{i}").alias("first_value"),
        )
        for i, f in enumerate(fields)
    ]
    return _rows_per_column(agg_row, structs)


def _numeric_view(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    if isinstance(dtype, T.DateType):
        return F.unix_date(F.col(name)).cast("double")
    return F.col(name).cast("double")


def column_summary(
    df: DataFrame, columns: Sequence[str], approx: bool = False, accuracy: int = 10000
) -> DataFrame:
    """Minimum, quartiles, mean, maximum and null count of numeric and date columns.

    Dates count as days since 1970-01-01. Quartiles are exact and interpolated linearly between
    sorted values; with ``approx`` they come from Spark's quantile sketch, whose rank error is at most
    ``1/accuracy`` of the row count, for inputs too large to keep every distinct value.
    """
    probs = [0.25, 0.5, 0.75]
    aggs = []
    for i, c in enumerate(columns):
        x = _numeric_view(df, c)
        q = F.percentile_approx(x, probs, accuracy) if approx else F.percentile(x, probs)
        aggs += [
            F.min(x).alias(f"__min{i}"),
            q.alias(f"__q{i}"),
            F.avg(x).alias(f"__mean{i}"),
            F.max(x).alias(f"__max{i}"),
            F.count_if(F.col(c).isNull()).alias(f"__nulls{i}"),
        ]
    agg_row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"__min{i}").alias("min"),
            F.col(f"__q{i}")[0].cast("double").alias("q1"),
            F.col(f"__q{i}")[1].cast("double").alias("median"),
            F.col(f"__mean{i}").alias("mean"),
            F.col(f"__q{i}")[2].cast("double").alias("q3"),
            F.col(f"__max{i}").alias("max"),
            F.col(f"__nulls{i}").alias("nulls"),
        )
        for i, c in enumerate(columns)
    ]
    return _rows_per_column(agg_row, structs)


def long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Reshape the given columns into (column_name, value) rows, values as text, nulls dropped."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return df.select(F.inline(pairs)).where(F.col("value").isNotNull())


def frequency_tables(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count every non-null value of each column in one pass: (column_name, value, n)."""
    return long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def null_counts(df: DataFrame) -> DataFrame:
    """Number of real nulls in every column; sentinel text and empty text are values."""
    agg_row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)])
    structs = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls")) for i, c in enumerate(df.columns)
    ]
    return _rows_per_column(agg_row, structs)


def sentinel_row_count(df: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Number of rows in which at least one text column equals the sentinel exactly."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    hit = F.lit(False)
    for c in text_cols:
        hit = hit | F.coalesce(F.col(c) == F.lit(sentinel), F.lit(False))
    return df.agg(F.count_if(hit).alias("n"))


def head_rows(df: DataFrame, order_col: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the least ``order_col``; each task keeps only its own top ``n``."""
    return df.orderBy(order_col).limit(n)
