"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incimart.session import materialize


def _towards_smallest(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    Either its larger neighbours (and links stay as many), or its smaller ones and itself.
    """
    pairs = links.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if not only_smaller:
        pairs = pairs.union(links.select("b", "a"))
    smallest = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    joined = pairs.join(smallest, "u")
    if only_smaller:
        moved = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).union(
            smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
        )
    else:
        moved = joined.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node that its links reach, for each node with a link.

    ``links`` has long columns a and b, in any order and with repeats. The two steps alternate until nothing
    changes; each halves long chains, so the number of rounds grows with the logarithm of the longest one.
    """
    now = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        now = materialize(now)
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select("b", "b").distinct()
            )
        before = state
        now = _towards_smallest(_towards_smallest(now, only_smaller=False), only_smaller=True)
