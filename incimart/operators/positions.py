"""Distances between positions on the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from incimart.functions.text import text_to_double
from incimart.operators.quantiles import exact_quantiles
from incimart.session import stored

EARTH_RADIUS_M = 6_371_000
SHIFT_QUANTILES = [0.25, 0.5, 0.75, 0.95]


def distance_m(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance in metres between two positions in degrees."""
    a, b = F.radians(latitude), F.radians(other_latitude)
    across = F.sin((b - a) / 2) ** 2 + F.cos(a) * F.cos(b) * F.sin(F.radians(other_longitude - longitude) / 2) ** 2
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.when(across > 1, 1.0).otherwise(across)))


def position_shift(reported: DataFrame, canonical: DataFrame) -> DataFrame:
    """How far lines move when each neighbourhood gets one position: quartiles per neighbourhood and for the city.

    ``reported`` has each position reported for a neighbourhood with its number of lines ``n``, ``canonical`` the one
    of each neighbourhood, all as text. Lines where one of the four numbers is missing or 0 are left out.
    """
    chosen = stored(canonical.select(F.col("barrio").alias("__b"), text_to_double("latitud").alias("__lat"), text_to_double("longitud").alias("__lon")))
    own = reported.select("barrio", "n", text_to_double("latitud").alias("lat"), text_to_double("longitud").alias("lon"))
    numbers = [F.nullif(c, F.lit(0.0)) for c in ("lat", "lon", "__lat", "__lon")]
    # Lines without a shift are left out when the stored ones are read, so that no distance is worked out twice.
    shifts = stored(own.join(chosen, F.col("barrio").eqNullSafe(F.col("__b"))).select("barrio", "n", distance_m(*numbers).alias("shift")))

    def row(scope: str, groups: list[str]) -> DataFrame:
        found = exact_quantiles(shifts, "shift", SHIFT_QUANTILES, groups, times="n")
        names = F.col("barrio") if groups else F.lit(None).cast("string")
        parts = [F.col("quantiles")[i].alias(c) for i, c in enumerate(("q1", "median", "q3", "p95"))]
        return found.select(F.lit(scope).alias("ambito"), names.alias("barrio"), "n", *parts, "mean", "max")

    return row("barrio", ["barrio"]).union(row("ciudad", []))
