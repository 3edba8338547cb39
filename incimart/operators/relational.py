"""Relational building blocks: null-safe lookups, ordered deduplication and surrogate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incimart.session import materialize

_RIGHT = "__lookup_"


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join where every key pair must be equal and a null key matches a null key.

    ``on`` names the shared keys, or maps left key names to right key names. The right keys are
    dropped from the result. Right keys are renamed before the join, so both sides may come from
    the same table without ambiguous columns.
    """
    pairs = dict(on) if isinstance(on, Mapping) else {k: k for k in on}
    right_keys = set(pairs.values())
    renamed = right.select(
        *[F.col(c).alias(_RIGHT + c) if c in right_keys else F.col(c) for c in right.columns]
    )
    cond = reduce(
        lambda a, b: a & b,
        [F.col(lk).eqNullSafe(F.col(_RIGHT + rk)) for lk, rk in pairs.items()],
    )
    return left.join(renamed, cond, how).drop(*[_RIGHT + rk for rk in right_keys])


def keep_first(df: DataFrame, order_col: str, data_cols: Sequence[str] | None = None) -> DataFrame:
    """Collapse rows equal in ``data_cols`` (default: all columns but ``order_col``) into one row
    carrying the least ``order_col`` of the group. Nulls are equal to each other.

    This is one aggregation: Spark combines repeats inside each map task before the shuffle, so a
    group of copies that holds a large share of the rows sends one row per task, not all of them.
    """
    cols = list(data_cols) if data_cols is not None else [c for c in df.columns if c != order_col]
    return df.groupBy(*cols).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    key: str,
    key_type: str = "int",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = 1..N following ``order_by``, which must order the rows uniquely.

    A window over the whole table would run in one task. Instead the rows are range-partitioned by
    the ordering and frozen with a checkpoint; each partition numbers its own rows, and the sizes of
    all earlier partitions (one small row per partition, broadcast) are added as an offset.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order_by).withColumn("__part", F.spark_partition_id()))
    local = ranged.withColumn(
        "__pos", F.row_number().over(Window.partitionBy("__part").orderBy(*order_by))
    )
    sizes = ranged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    offsets = sizes.select(
        "__part", (F.sum("__rows").over(Window.orderBy("__part")) - F.col("__rows")).alias("__offset")
    )
    return (
        local.join(F.broadcast(offsets), "__part")
        .withColumn(key, (F.col("__offset") + F.col("__pos")).cast(key_type))
        .drop("__part", "__pos", "__offset")
    )


def first_seen_keys(df: DataFrame, cols: Sequence[str], order_col: str, key: str) -> DataFrame:
    """Distinct combinations of ``cols``, numbered 1..N by the least ``order_col`` carrying each."""
    firsts = df.groupBy(*cols).agg(F.min(order_col).alias("__first"))
    return number_rows(firsts, ["__first"], key).drop("__first").select(key, *cols)


def append_member(dim: DataFrame, key: str, values: Mapping[str, object]) -> DataFrame:
    """Append one row whose key is the largest key plus one (1 for an empty table).

    Columns not given in ``values`` are null.
    """
    key_type = dim.schema[key].dataType
    row = dim.agg((F.coalesce(F.max(key), F.lit(0)) + 1).cast(key_type).alias(key)).select(
        key, *[F.lit(v).cast(dim.schema[c].dataType).alias(c) for c, v in values.items()]
    )
    return dim.unionByName(row, allowMissingColumns=True)
