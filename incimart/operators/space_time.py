"""Incidents that are close in place and time: pairs, counted without listing them, and series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from incimart.functions.text import decimal_floor
from incimart.operators.components import connected
from incimart.operators.relational import join_null_safe, keep_first
from incimart.session import stored

# A cell's side is a thousandth of a degree.
CELL_PLACES = 3
NEAR_DAYS = 14
# Incidents of a series are alike in these columns, and each is linked to another at most so many days away.
SERIES_KEYS = ["tipo", "subtipo", "uso_arma", "uso_moto"]
SERIES_DAYS = 2
# Cells are moved by tiles of so many by so many.
TILE_SIDE = 16

_AROUND = [(x, y) for x in (-1, 0, 1) for y in (-1, 0, 1)]
# Half of the cells around one, so that each pair of cells meets once.
_HALF_AROUND = [(x, y) for x, y in _AROUND if (x, y) > (0, 0)]


def _fingerprint(cols: list[str]) -> Column:
    """A hash of several columns that also tells in which of them a null stands."""
    return F.xxhash64(*cols, *[F.col(c).isNull() for c in cols])


def _cell(col: str) -> Column:
    return decimal_floor(col, CELL_PLACES)


def _placed(typed: DataFrame) -> DataFrame:
    """Rows with a date and a position other than 0."""
    given = [F.col(c).rlike("[1-9]") & _cell(c).isNotNull() for c in ("latitud", "longitud")]
    return typed.where(F.col("fecha").isNotNull() & given[0] & given[1])


def located_incidents(typed: DataFrame, order_col: str) -> DataFrame:
    """Each different incident that has a date and a position other than 0, with its ``day`` and cell ``x`` and ``y``.

    Rows equal in all columns but ``order_col`` are one incident, for which the least ``order_col`` stands.
    """
    different = keep_first(_placed(typed), order_col)
    return different.withColumns({"day": F.unix_date("fecha"), "x": _cell("longitud"), "y": _cell("latitud")})


def series_incidents(typed: DataFrame, order_col: str) -> DataFrame:
    """The rows of ``located_incidents`` with only the columns that series need.

    All others travel as one hash while repeats are found.
    """
    kept = [order_col, *SERIES_KEYS, "fecha"]
    rest = _fingerprint([c for c in typed.columns if c not in kept])
    slim = _placed(typed).select(*kept, _cell("longitud").alias("x"), _cell("latitud").alias("y"), rest.alias("rest"))
    return keep_first(slim, order_col).drop("rest").withColumn("day", F.unix_date("fecha"))


def _moved(counts: DataFrame, steps: list[tuple[int, int]]) -> DataFrame:
    """Each cell once for every step, at the place to which the step leads."""
    step = F.explode(F.array(*[F.struct(F.lit(x).alias("dx"), F.lit(y).alias("dy")) for x, y in steps]))
    return counts.withColumn("step", step).withColumns({"x": F.col("x") + F.col("step.dx"), "y": F.col("y") + F.col("step.dy")})


def _within(n: Column) -> Column:
    """Pairs among n incidents."""
    return (n * (n - 1) / 2).cast("decimal(38,0)")


def _sum_pairs(pairs: Column, name: str) -> Column:
    return F.sum(pairs.cast("decimal(38,0)")).alias(name)


def near_repeat_pairs(incidents: DataFrame, days: int = NEAR_DAYS) -> DataFrame:
    """Per offence type and distance in days up to ``days``, the pairs in the same or touching cells, and how many
    chance would bring together.

    ``incidents`` has ``tipo``, ``day``, ``x`` and ``y``. Chance keeps the type's pairs near in place and its pairs so
    many days apart as they are, and mixes them: near pairs at any time, times pairs at that distance anywhere,
    divided by all pairs. Incidents are first counted per cell and day. Then cells meet the cells around them within
    spans of days, so that the work grows with the cells in use, not with the pairs of incidents. A type of fewer than
    two incidents has no row.
    """
    wide = "decimal(38,0)"
    daily = stored(incidents.groupBy("tipo", "x", "y", "day").agg(F.count(F.lit(1)).cast(wide).alias("n")))
    n, other = F.col("n"), F.col("other_n")

    # Later days lie in the same span as a day or in the next one.
    span = F.floor(F.col("day") / (days + 1))
    earlier = _moved(daily, _AROUND).withColumn("span", F.explode(F.array(span, span + 1)))
    later = daily.select("tipo", "x", "y", F.col("day").alias("other_day"), F.col("n").alias("other_n"), F.floor(F.col("day") / (days + 1)).alias("span"))
    met = join_null_safe(earlier, later, ["tipo", "x", "y", "span"], "inner").withColumn("dias", F.col("other_day") - F.col("day"))
    is_same_cell = (F.col("step.dx") == 0) & (F.col("step.dy") == 0)
    is_first_half = F.col("step").isin([F.struct(F.lit(x).alias("dx"), F.lit(y).alias("dy")) for x, y in _HALF_AROUND])
    pairs = F.when((F.col("dias") > 0) | is_first_half, n * other).when(is_same_cell, _within(n)).otherwise(0)
    near = met.where(F.col("dias").between(0, days)).groupBy("tipo", "dias").agg(_sum_pairs(pairs, "near_pairs"))

    cells = stored(daily.groupBy("tipo", "x", "y").agg(F.sum("n").cast(wide).alias("n")))
    beside = join_null_safe(_moved(cells, _HALF_AROUND), cells.withColumnRenamed("n", "other_n"), ["tipo", "x", "y"], "inner")
    any_time = cells.select("tipo", _within(n).alias("pairs")).union(beside.select("tipo", (n * other).cast(wide)))
    any_time = any_time.groupBy("tipo").agg(F.sum("pairs").alias("near_any_time"))

    by_day = stored(daily.groupBy("tipo", "day").agg(F.sum("n").cast(wide).alias("n")))
    after = by_day.withColumn("dias", F.explode(F.sequence(F.lit(0), F.lit(days)))).withColumn("day", F.col("day") + F.col("dias"))
    apart = join_null_safe(after, by_day.withColumnRenamed("n", "other_n"), ["tipo", "day"], "inner")
    apart = apart.groupBy("tipo", "dias").agg(_sum_pairs(F.when(F.col("dias") == 0, _within(n)).otherwise(n * other), "apart_anywhere"))

    types = by_day.groupBy("tipo").agg(F.sum("n").cast(wide).alias("n")).where("n >= 2")
    rows = types.withColumn("dias", F.explode(F.sequence(F.lit(0), F.lit(days))))
    rows = join_null_safe(rows, any_time, ["tipo"], "left")
    for part in (near, apart):
        rows = join_null_safe(rows, part, ["tipo", "dias"], "left")
    zero = F.lit(0).cast(wide)
    expected = F.col("near_any_time").cast("double") * F.coalesce("apart_anywhere", zero).cast("double") / _within(n).cast("double")
    return rows.select("tipo", "dias", F.coalesce("near_pairs", zero).cast("bigint").alias("near_pairs"), expected.alias("expected"))


def series_members(incidents: DataFrame, order_col: str, days: int = SERIES_DAYS) -> DataFrame:
    """The incidents that belong to a series, with the least ``order_col`` of their series as ``serie``.

    Incidents alike in ``SERIES_KEYS`` are linked if their cells are the same or touch and their dates lie at most
    ``days`` apart; a series is all that links reach. Those of one cell and day are linked anyway, so only cells and
    days are compared, and a crowded cell costs no more than another. Days of one cell that are close are linked in turn,
    so one link to each cell around is enough. Cells meet in tiles, and only those at an edge are sent to several.
    """
    place = ["kind", "x", "y"]
    alike = incidents.withColumn("kind", _fingerprint(SERIES_KEYS))
    nodes = stored(alike.groupBy(*place, "day").agg(F.min(order_col).alias("node"), F.count(F.lit(1)).alias("n")))

    def tile(x: int = 0, y: int = 0) -> Column:
        """The tile of the cell that lies this many steps away."""
        return F.struct(F.floor((F.col("x") + x) / TILE_SIDE).alias("x"), F.floor((F.col("y") + y) / TILE_SIDE).alias("y"))

    tiles = F.explode(F.array_distinct(F.array(*[tile(x, y) for x, y in _AROUND]))).alias("tile")
    spread = nodes.select(*place, "day", "node", tiles).repartition("kind", "tile")
    by_day = Window.partitionBy("tile", *place).orderBy("day")

    def linked(x: int, y: int) -> Column:
        """A node of the cell from which this step leads here, at most ``days`` earlier."""
        is_from = (F.col("step.dx") == x) & (F.col("step.dy") == y)
        return F.min(F.when(is_from, F.col("node"))).over(by_day.rangeBetween(-days, -1 if (x, y) == (0, 0) else 0))

    met = _moved(spread, _AROUND).where(F.col("tile") == tile()).select("node", "step", F.array(*[linked(x, y) for x, y in _AROUND]).alias("linked"))
    links = met.where("step.dx = 0 and step.dy = 0").select(F.col("node").alias("a"), F.explode("linked").alias("b")).where("b is not null")
    reached = stored(connected(links).select("node", F.col("root").alias("serie")))
    joined = nodes.join(reached, "node", "left").where(F.col("serie").isNotNull() | (F.col("n") > 1))
    joined = stored(joined.select(*place, "day", F.coalesce("serie", "node").alias("serie")))
    return alike.join(joined, [*place, "day"]).select(*incidents.columns, "serie")


def incident_series(members: DataFrame) -> DataFrame:
    """One row per series: what its incidents have in common, their number, first and last date, and cells."""
    return members.groupBy("serie", *SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("incidents"), F.min("fecha").alias("desde"), F.max("fecha").alias("hasta"), F.count_distinct("x", "y").alias("cells")
    )
