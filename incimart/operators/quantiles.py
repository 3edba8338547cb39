"""Exact quantiles of any column, whole or per group, without holding all values in one task.

Equal values are counted together first. The counts are range-partitioned by group and value, and each partition
learns how many rows of the group lie before it. A row then knows the ranks that its value covers, and only the values
at the wanted ranks are kept. A group that holds most rows is spread over many partitions like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from incimart.operators.relational import join_null_safe
from incimart.session import materialize


def exact_quantiles(df: DataFrame, value: str, quantiles: Sequence[float], groups: Sequence[str] = (), times: str | None = None) -> DataFrame:
    """One row per group with ``n`` (non-null values), ``mean``, ``max`` and ``quantiles``, an array in the order given.

    Quantiles are interpolated linearly between sorted values, as Spark's ``percentile`` does. Null groups are groups;
    a group without values has no row. A row counts as often as its column ``times`` says, if one is given.
    """
    groups = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, F.col(value).alias("__value")).agg((F.sum(times) if times else F.count(F.lit(1))).alias("__n"))
    counts = materialize(counts.repartitionByRange(*groups, "__value").withColumn("__part", F.spark_partition_id()))

    parts = counts.groupBy(*groups, "__part").agg(F.sum("__n").alias("__rows"))
    whole = Window.partitionBy(*groups)
    parts = parts.select(
        *groups, "__part", F.sum("__rows").over(whole).alias("n"),
        (F.sum("__rows").over(whole.orderBy("__part")) - F.col("__rows")).alias("__before"),
    )
    within = Window.partitionBy(*groups, "__part").orderBy("__value")
    ranked = join_null_safe(counts.withColumn("__upto", F.sum("__n").over(within)), parts, [*groups, "__part"], "inner")
    last = F.col("__before") + F.col("__upto")  # ranks from last - n to last - 1 have this value

    def share(q: float):
        """How much of the quantile this value makes up."""
        place = F.lit(q) * (F.col("n") - 1)
        low, high = F.floor(place), F.ceil(place)

        def holds(rank):
            return (rank >= last - F.col("__n")) & (rank < last)

        upper = F.when(holds(high), place - low).otherwise(0.0)
        return F.when(holds(low), F.when(low == high, 1.0).otherwise(high - place)).otherwise(0.0) + upper

    shares = [share(q) for q in quantiles]
    total = [F.sum(F.when(s > 0, s * F.col("__value"))).alias(f"__q{i}") for i, s in enumerate(shares)]
    rows = ranked.groupBy(*groups, "n").agg(
        (F.sum(F.col("__value") * F.col("__n")) / F.col("n")).alias("mean"), F.max("__value").alias("max"), *total
    )
    return rows.select(*groups, "n", "mean", "max", F.array(*[f"__q{i}" for i in range(len(shares))]).alias("quantiles"))
