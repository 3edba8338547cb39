"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ.

Copies share a fingerprint and are linked by it at once, so only distinct fingerprints are compared. Two that
differ in at most ``bits`` bits agree in all but ``bits`` of eight bytes; grouping by the remaining bytes
brings every such pair together at least once and bounds a group by what the left-out bytes can hold. Within
a group, a table of Hamming distances to reference fingerprints discards most pairs (distances to one
reference differ by no more than the fingerprints do), and the rest are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incimart.operators.components import connected
from incimart.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
REFERENCES = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)


def text_fingerprint(text: bytes | None, words: int) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, as a signed number; 0 if it has no word.

    A bit is 1 if more than half of the shingles' hashes have it. Repeated shingles count each time.
    """
    found = (text or b"").lower().split()  # on bytes, both touch ASCII only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(words, len(found)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, last, strict=False)), np.uint64, len(last))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 65_536):
        ones += np.unpackbits(hashes[i : i + 65_536].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def fingerprint(text_column: F.Column, words: int = SHINGLE_WORDS) -> F.Column:
    """SimHash of each text as a long."""

    @F.arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_fingerprint(t.as_py(), words) for t in texts], pa.int64())

    return fingerprints(text_column.cast("string").cast("binary"))


def close_pairs(values: np.ndarray, ends: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs within a group that differ in at most ``bits`` bits.

    ``ends`` has, for each value, the end of its group. Each step compares every value with the one ``step``
    places on, so memory follows the number of values, not of pairs.
    """
    table = np.bitwise_count(values[:, None] ^ REFERENCES).astype(np.int8)
    left, right = [], []
    at, step = np.arange(len(values)), 1
    while len(at := at[at + step < ends[at]]):
        near = at[(np.abs(table[at] - table[at + step]) <= bits).all(axis=1)]
        near = near[np.bitwise_count(values[near] ^ values[near + step]) <= bits]
        left.append(near)
        right.append(near + step)
        step += 1
    return np.concatenate([*left, at[:0]]), np.concatenate([*right, at[:0]])


def linked_fingerprints(distinct: DataFrame, bits: int = MAX_BITS) -> DataFrame:
    """Every pair (a, b) of distinct values of column ``fingerprint`` that differ in 1 to ``bits`` bits."""
    masks = [
        sum(0xFF << 8 * byte for byte in range(8) if byte not in left_out) for left_out in combinations(range(8), bits)
    ]
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    groups = (
        distinct.select(
            "fingerprint",
            F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed))).alias("mask", "kept"),
        )
        .groupBy("mask", "kept")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
        .select("members")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            sizes = lists.value_lengths().to_numpy()
            values = lists.flatten().to_numpy()
            a, b = close_pairs(values.view(np.uint64), np.repeat(np.cumsum(sizes), sizes), bits)
            low, high = np.minimum(values[a], values[b]), np.maximum(values[a], values[b])
            yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high)], names=["a", "b"])

    return groups.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, bits: int = MAX_BITS, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long) and ``component_id`` for every row of ``docs``.

    Two documents are linked if their fingerprints differ in at most ``bits`` bits; a component is all that
    links reach, named by its smallest id. Null and wordless texts have fingerprint 0 and are linked like any
    other. Rows that share an id, and rows without one, keep a row each; null ids never name a component
    unless it has no other.
    """
    prints = materialize(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), words).alias("fingerprint")))
    smallest = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")))
    roots = connected(linked_fingerprints(smallest, bits))
    joined = smallest.join(roots, smallest.fingerprint == roots.node, "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root")
    )
    named = joined.groupBy("root").agg(F.min("smallest").alias("component_id"))
    components = joined.join(named, "root").select("fingerprint", "component_id")
    return prints.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")
