"""Whitening of embeddings along their principal components, from exact integers.

Vectors are turned into whole numbers, so that their scatter matrix is exact however many there are. Its
characteristic polynomial is computed modulo many primes, one group of primes a task, and put together by the Chinese
remainder theorem. The largest roots of the polynomial are isolated by counting sign changes, and inverse iteration
at these roots gives the components. The driver holds the scatter matrix and the polynomial, whose sizes depend on the
length of a vector and not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from math import comb, isqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from incimart.llm.arrays import numpy_lists
from incimart.session import stored

SCALE = 256
COMPONENTS = 4
# Rows and bits of a product of matrices that floating-point numbers still hold exactly.
EXACT_ROWS, LIMB_BITS = 1 << 13, 20
# Sums travel in two parts, so that neither outgrows a decimal.
LOW_BITS = 60
PRIMES_AT_ONCE = 32
# Binary places to which roots, and the numbers of the inverse iteration, are computed.
ROOT_BITS, SOLVER_BITS = 64, 320


def whole_numbers(vector: Column) -> Column:
    """The vector times ``SCALE``, rounded down; null if it is null, empty, or has a null or non-finite entry."""
    numbers = vector.cast("array<double>")
    finite = F.forall(numbers, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite & (F.size(numbers) > 0), F.transform(numbers, lambda c: F.floor(c * SCALE)))


def _matrix(lists: pa.ListArray, length: int) -> np.ndarray:
    return np.concatenate([*numpy_lists(lists), np.empty(0, np.int64)]).astype(np.int64, copy=False).reshape(-1, length)


def exact_product(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` in Python's integers. Entries are cut into limbs whose products floating point adds exactly."""
    total = np.zeros((x.shape[1],) * 2, object)
    for at in range(0, len(x), EXACT_ROWS):
        rest, limbs = x[at : at + EXACT_ROWS], []
        while rest.size and (rest.min() < -(1 << LIMB_BITS) or rest.max() >= 1 << LIMB_BITS):
            limbs.append((rest & ((1 << LIMB_BITS) - 1)).astype(float))
            rest = rest >> LIMB_BITS
        limbs.append(rest.astype(float))
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << (LIMB_BITS * (i + j))
    return total


def scatter(vectors: DataFrame, length: int) -> np.ndarray:
    """Exact sums of products of all pairs of entries of column ``x``, with a leading entry of 1 in each vector.

    So the first entry is the number of rows and the rest of the first row the sum of the vectors.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((length + 1,) * 2, object)
        for batch in batches:
            x = _matrix(batch.column(0), length)
            total += exact_product(np.column_stack([np.ones(len(x), np.int64), x]))
        i, j = np.triu_indices(length + 1)
        parts = ([Decimal(v >> LOW_BITS) for v in total[i, j]], [Decimal(v & ((1 << LOW_BITS) - 1)) for v in total[i, j]])
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), *(pa.array(p, pa.decimal128(38, 0)) for p in parts)], names=["i", "j", "high", "low"])

    sums = vectors.select("x").mapInArrow(add, "i long, j long, high decimal(38,0), low decimal(38,0)")
    total = np.zeros((length + 1,) * 2, object)
    for i, j, high, low in sums.groupBy("i", "j").agg(F.sum("high"), F.sum("low")).collect():
        total[i, j] = total[j, i] = (int(high) << LOW_BITS) + int(low)
    return total


def primes_below(limit: int, bits: int) -> list[int]:
    """The largest primes below ``limit`` (at most 2^31) whose product has more than ``bits`` bits."""
    found, product, n = [], 1, limit - 1 | 1
    while product.bit_length() <= bits + 1:
        n -= 2
        # These bases decide primality of all numbers below 3 billion.
        odd = (n - 1) // ((n - 1) & -(n - 1))
        if all(pow(a, odd, n) == 1 or any(pow(a, odd << r, n) == n - 1 for r in range(((n - 1) // odd).bit_length() - 1)) for a in (2, 3, 5, 7)):
            found.append(n)
            product *= n
    return found


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Characteristic polynomial of an integer matrix modulo each prime, lowest coefficient first.

    Row and column operations bring the matrix to Hessenberg form, for all primes at once.
    """
    p, size = np.array(primes, np.int64), len(matrix)
    p1, p2 = p[:, None], p[:, None, None]
    h = np.stack([(matrix % q).astype(np.int64) for q in primes])
    each = np.arange(len(p))
    for m in range(1, size - 1):
        pivot = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        h[each, m], h[each, pivot] = h[each, pivot], h[each, m].copy()
        h[each, :, m], h[each, :, pivot] = h[each, :, pivot], h[each, :, m].copy()
        inverse = np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(h[:, m, m - 1], primes, strict=True)], np.int64)
        u = h[:, m + 1 :, m - 1] * inverse[:, None] % p1
        h[:, m + 1 :] = (h[:, m + 1 :] - u[:, :, None] * h[:, m, None] % p2) % p2
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1 :] * u[:, None] % p2).sum(axis=2)) % p1
    leading = np.zeros((size + 1, len(p), size + 1), np.int64)  # polynomials of the leading parts of the matrix
    leading[0, :, 0] = 1
    for k in range(size):
        grown = np.roll(leading[k], 1, axis=1) - h[:, k, k, None] * leading[k] % p1
        below = np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            grown -= (below * h[:, i, k] % p)[:, None] * leading[i] % p1
        leading[k + 1] = grown % p1
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact characteristic polynomial of a positive semidefinite integer matrix, lowest coefficient first.

    Its coefficients are sums of products of eigenvalues, so the trace bounds them.
    """
    size, trace = len(matrix), int(np.trace(matrix))
    most = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = primes_below(1 << 31, most.bit_length() + 1)
    shared = spark.sparkContext.broadcast(matrix)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for some in batch["primes"]:
                rows = polynomials_modulo(shared.value, [int(q) for q in some])
                yield pd.DataFrame({"prime": some, "coefficients": list(rows)})

    groups = [(primes[i : i + PRIMES_AT_ONCE],) for i in range(0, len(primes), PRIMES_AT_ONCE)]
    tasks = spark.createDataFrame(groups, "primes array<long>").repartition(len(groups))
    total, product = [0] * (size + 1), 1
    for prime, coefficients in tasks.mapInPandas(reduce, "prime long, coefficients array<long>").collect():
        inverse = pow(product, -1, prime)
        total = [t + product * ((c - t) * inverse % prime) for t, c in zip(total, coefficients, strict=True)]
        product *= prime
    return [t - product if 2 * t > product else t for t in total]


def _roots_above(polynomial: list[int], a: int) -> int:
    """Number of roots above ``a`` of a polynomial with real roots only: the sign changes once it is moved by ``a``."""
    moved = polynomial[:]
    for i in range(len(moved) - 1):
        for j in range(len(moved) - 2, i - 1, -1):
            moved[j] += a * moved[j + 1]
    signs = [c > 0 for c in moved if c]
    return sum(x != y for x, y in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int) -> list[Fraction]:
    """The ``count`` largest positive roots, repeated ones included, each to ``ROOT_BITS`` binary places.

    The polynomial must be monic with real, non-negative roots. Halving an interval first leaves the root alone in
    it; from then on the polynomial's sign tells the halves apart.
    """
    degree = len(polynomial) - 1
    scaled = [c << (ROOT_BITS * (degree - k)) for k, c in enumerate(polynomial)]
    count = min(count, _roots_above(scaled, 0))
    top = 1 << (ROOT_BITS + abs(polynomial[-2]).bit_length()) if degree else 0
    roots = []
    for k in range(1, count + 1):  # at most k - 1 roots lie above high, at least k above low
        low, high, above_low, above_high = 0, top, None, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low is not None and above_low - above_high == 1:
                value = 0
                for c in reversed(scaled):
                    value = value * middle + c
                is_above = value != 0 and (value > 0) == (above_high % 2 == 1)
                if value == 0:
                    low, high = middle - 1, middle
                elif is_above:
                    low = middle
                else:
                    high = middle
            elif (above := _roots_above(scaled, middle)) >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        roots.append(Fraction(high, 1 << ROOT_BITS))
    return roots


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a linear system in fixed-point numbers of ``SOLVER_BITS`` binary places, by elimination with pivots."""
    a = np.column_stack([matrix, right])
    size = len(matrix)
    for m in range(size):
        pivot = m + max(range(size - m), key=lambda i: abs(a[m + i, m]))
        a[[m, pivot]] = a[[pivot, m]]
        a[m, m] = a[m, m] or 1  # the shift is an eigenvalue to the last place
        factors = (a[m + 1 :, m] << SOLVER_BITS) // a[m, m]
        a[m + 1 :, m:] -= factors[:, None] * a[m, m:] >> SOLVER_BITS
    x = np.zeros(size, object)
    for m in range(size - 1, -1, -1):
        x[m] = ((a[m, size] << SOLVER_BITS) - (a[m, m + 1 : size] * x[m + 1 :]).sum()) // a[m, m]
    return x


def _unit(v: np.ndarray) -> np.ndarray:
    """The vector at length 1, in fixed-point numbers."""
    return (v << SOLVER_BITS) // max(1, isqrt(int((v * v).sum())))


def eigenvectors(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """A unit eigenvector for each eigenvalue, as rows; those of equal eigenvalues are at right angles."""
    found: list[np.ndarray] = []
    size = len(matrix)
    for k, root in enumerate(roots):
        shifted = matrix.astype(object) << SOLVER_BITS
        shifted[np.diag_indices(size)] -= (root.numerator << SOLVER_BITS) // root.denominator
        v = np.array([1 + (i * 2654435761 + k * 40503) % 1009 for i in range(size)], object) << SOLVER_BITS
        for _ in range(3):
            v = _unit(_solve(shifted, _unit(v)))
            for other in found:
                v = v - (other * ((v * other).sum() >> SOLVER_BITS) >> SOLVER_BITS)
        found.append(_unit(v))
    units = np.array([[float(Fraction(int(x), 1 << SOLVER_BITS)) for x in v] for v in found]).reshape(len(found), size)
    return units * np.sign(units[np.arange(len(units)), np.abs(units).argmax(axis=1)])[:, None]


@dataclass
class Whitening:
    """Components of the distinct vectors, to be applied to whole-number vectors."""

    rows: int
    sums: np.ndarray  # of each entry, as Python's integers
    roots: list[Fraction]  # eigenvalues of the scatter about the mean, times the number of rows
    components: np.ndarray
    trace: int

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``rows * x - sums``, in 64 bits where they hold the squares too, else in Python's integers."""
        largest = self.rows * max(abs(int(x.min(initial=0))), abs(int(x.max(initial=0)))) + max(map(abs, self.sums), default=0)
        kind = np.int64 if largest**2 * len(self.sums) < 1 << 63 else object
        return x.astype(kind) * self.rows - self.sums.astype(kind)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return centred.astype(float) @ self.components.T / np.sqrt([float(r) for r in self.roots])


def fit(distinct: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """Find the components of column ``x`` of a table of distinct whole-number vectors. Those without variance are left out."""
    sums = scatter(distinct, length)
    rows = int(sums[0, 0])
    about_mean = rows * sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    roots = largest_roots(characteristic_polynomial(distinct.sparkSession, about_mean), components)
    return Whitening(rows, sums[0, 1:], roots, eigenvectors(about_mean, roots), int(np.trace(about_mean)))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest entry of the whitened vectors' covariance less the identity, over a table of whole-number vectors ``x``."""
    k, length = len(model.roots), len(model.sums)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k + 1))
        for batch in batches:
            w = model.whitened(model.centred(_matrix(batch.column(0), length)))
            w = np.column_stack([np.ones(len(w)), w])
            total += w.T @ w
        cells = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.ravel())], names=["cell", "total"])

    sums = np.zeros((k + 1) ** 2)
    for cell, total in distinct.select("x").mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total")).collect():
        sums[cell] = total
    means = sums.reshape(k + 1, k + 1) / max(1, model.rows)
    return float(np.abs(means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Project every vector on the largest principal components and bring each to variance 1.

    Returns ``vec_id``, ``component`` (from 1), ``n`` (distinct vectors), ``deviation`` (sum of squares of n times the
    vector less the sum of all, exact), ``whitened``, ``explained`` (share of the variance) and ``identity_error``.
    Vectors that are null, empty, or hold a null or non-finite entry are left out, as are those of another length than
    most. Repeated vectors count once for the components, and each row is returned. Components without variance
    have no row, so equal vectors give an empty table. A deviation over 64 bits is null.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).alias("vec_id"), whole_numbers(F.col(embedding)).alias("x")).where("x is not null")
    kind = rows.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    usual = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if not usual:
        return spark.createDataFrame([], schema)
    length = usual["length"]
    rows = rows.where(F.size("x") == length)
    distinct = stored(rows.select("x").distinct())
    model = fit(distinct, length, components)
    error = identity_error(distinct, model)
    explained = np.array([float(r / model.trace) for r in model.roots])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.roots)
        for batch in batches:
            centred = model.centred(_matrix(batch.column(1), length))
            squares = [int(s) if s < 1 << 63 else None for s in (centred * centred).sum(axis=1)]
            size = len(centred) * k
            row = np.repeat(np.arange(len(centred)), k)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(centred))),
                    pa.array(np.full(size, model.rows)), pa.array(squares, pa.int64()).take(pa.array(row)),
                    pa.array(model.whitened(centred).ravel()), pa.array(np.tile(explained, len(centred))), pa.array(np.full(size, error)),
                ],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(project, schema)
