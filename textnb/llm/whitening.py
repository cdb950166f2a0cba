"""Whitening embeddings: uncorrelated components of equal variance.

Vectors are rounded to a grid of whole numbers, so sums over any number of
them are exact.  Spark adds up the scatter matrix of the distinct vectors,
whose size depends on their dimensions alone.  From it follow the components:
the characteristic polynomial is found modulo many primes by reduction to
Hessenberg form and put together by the Chinese remainder theorem; its roots,
all real, are isolated by exact counts of sign changes; and each component is
the null space of the matrix less a root, found by inverse iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textnb.sources import storage, tables

MAX_COMPONENTS = 16
GRID_STEPS = 64
GRID_ZERO = 1_000_000
# Entries whose grid value would be larger are treated like infinite ones.
LARGEST_ENTRY = float(1 << 40)
# Bits of each root, and digits of the arithmetic that finds its component.
ROOT_BITS = 64
DIGITS = 50


def on_grid(vector: Column | str) -> Column:
    """Each entry ``c`` as the whole number ``floor(64 c) + 1000000``; null where an entry is null or not finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST_ENTRY, F.lit(False)))
    return F.when(usable, F.transform(vector, lambda c: F.floor(c.cast("double") * GRID_STEPS) + GRID_ZERO))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix, less the grid's zero."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) - GRID_ZERO


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a.T @ b`` of whole numbers, exact: in floating point while that cannot round, else in Python's integers."""
    largest = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * len(a)
    if largest < 1 << 53:
        return (a.T.astype(float) @ b.astype(float)).astype(np.int64).astype(object)
    return a.T.astype(object) @ b.astype(object)


def _added_up(vectors: DataFrame, totals: Callable[[np.ndarray], np.ndarray], value: str) -> np.ndarray:
    """Sum over all batches of ``x`` of the square matrix that ``totals`` makes of each."""
    schema = f"i int, j int, total {value}"
    arrow_type = pa.float64() if value == "double" else pa.decimal128(38, 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(totals(_matrix(b.column("x"))) for b in batches if len(b))
        if isinstance(found, np.ndarray):
            i, j = np.indices(found.shape, np.int32).reshape(2, -1)
            entries = [Decimal(v) if value != "double" else v for v in found.ravel().tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(entries, arrow_type)], ["i", "j", "total"])

    cells = vectors.select("x").mapInArrow(run, schema).groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    size = max((r["i"] for r in cells), default=-1) + 1
    found = np.zeros((size, size), float if value == "double" else object)
    for r in cells:
        found[r["i"], r["j"]] = r["total"] if value == "double" else int(r["total"])
    return found


def _with_ones(x: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(x), x.dtype), x])


def _primes() -> Iterator[int]:
    """Primes below 2**31, from the largest down."""
    small = np.arange(3, 46_341, 2)
    for p in range(3, 216, 2):
        small = small[(small % p != 0) | (small == p)]
    for n in range((1 << 31) - 1, 0, -2):
        if (n % small).all():
            yield n


def _polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomials modulo each prime, highest power first; all primes are worked on at once."""
    size, every = len(matrix), np.arange(len(primes))
    p, q = primes[:, None], primes[:, None, None]
    h = np.array([[[int(v) % int(m) for v in row] for row in matrix] for m in primes], np.int64)

    def inverse(values: np.ndarray) -> np.ndarray:
        return np.array([pow(int(v), -1, int(m)) if v else 0 for v, m in zip(values, primes)], np.int64)

    for k in range(1, size - 1):
        # A row with an entry to divide by comes up, and its column moves along.
        pivot = k + np.argmax(h[:, k:, k - 1] != 0, axis=1)
        h[every, k], h[every, pivot] = h[every, pivot], h[every, k]
        h[every, :, k], h[every, :, pivot] = h[every, :, pivot], h[every, :, k]
        factor = h[:, k + 1 :, k - 1] * inverse(h[:, k, k - 1])[:, None] % p
        h[:, k + 1 :] = (h[:, k + 1 :] - factor[:, :, None] * h[:, None, k] % q) % q
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factor[:, None] % q).sum(axis=2)) % p
    # Polynomials of the leading blocks, lowest power first, each from those before it.
    found = [np.zeros((len(primes), size + 1), np.int64)]
    found[0][:, 0] = 1
    for k in range(size):
        latest = (np.roll(found[k], 1, axis=1) - h[:, k, k, None] * found[k] % p) % p
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % primes
            latest = (latest - (below * h[:, i, k] % primes)[:, None] * found[i] % p) % p
        found.append(latest)
    return found[size][:, ::-1]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Coefficients of a symmetric matrix of integers without negative eigenvalues, highest power first."""
    size, trace = len(matrix), int(np.trace(matrix))
    # No coefficient exceeds the sum of all of (x + trace / size) ** size.
    needed, primes, product = 2 * (trace // size + 2) ** size, [], 1
    for prime in _primes():
        if product > needed:
            break
        primes.append(prime)
        product *= prime
    residues, found = _polynomials_modulo(matrix, np.array(primes, np.int64)), [0] * (size + 1)
    for prime, line in zip(primes, residues.tolist()):
        part = product // prime
        unit = part * pow(part, -1, prime)
        found = [total + unit * r for total, r in zip(found, line)]
    found = [total % product for total in found]
    return [total - product if 2 * total > product else total for total in found]


def roots_above(polynomial: list[int], point: int, bits: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``point / 2**bits`` (``point`` above 0).

    Moving the point to zero, the roots beyond it become the positive ones,
    and with only real roots there are as many as sign changes.
    """
    size, power, moved = len(polynomial) - 1, 1, []
    for k, c in enumerate(reversed(polynomial)):
        moved.append((c * power) << (bits * (size - k)))
        power *= point
    moved.reverse()
    for last in range(size, 0, -1):
        for i in range(1, last + 1):
            moved[i] += moved[i - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots as ``numerator, bits`` of a binary fraction, repeated roots repeated.

    Expects only real roots, none negative.  Each is found to ``ROOT_BITS`` bits.
    """
    positive = len(polynomial) - 1
    while positive and polynomial[positive] == 0:
        positive -= 1
    polynomial = polynomial[: positive + 1]
    roots: list[tuple[int, int]] = []
    # Roots near each other ask for the same counts until their paths part.
    above = cache(lambda point, bits: roots_above(polynomial, point << max(0, -bits), max(0, bits)))
    top = max(0, -polynomial[1]).bit_length() if positive else 0
    for rank in range(1, min(count, positive) + 1):
        # The root lies above low / 2**bits and not above (low + 1) / 2**bits.
        low, bits = 0, -top
        while low.bit_length() < ROOT_BITS:
            bits += 1
            low = 2 * low + (above(2 * low + 1, bits) >= rank)
        roots.append((2 * low + 1, bits + 1))
    return roots


def null_vectors(matrix: np.ndarray, roots: list[tuple[int, int]]) -> np.ndarray:
    """A unit eigenvector for each root, by inverse iteration; those of equal roots are at right angles."""
    size, found = len(matrix), []
    exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
    with localcontext() as context:
        context.prec = DIGITS
        for turn, (numerator, bits) in enumerate(roots):
            root = Decimal(numerator) / Decimal(2) ** bits
            tiny, left = root * Decimal(10) ** (10 - DIGITS), exact - np.diag([root] * size)
            order = np.arange(size)
            for k in range(size):
                pivot = k + int(np.argmax(np.abs(left[k:, k])))
                left[[k, pivot]], order[[k, pivot]] = left[[pivot, k]], order[[pivot, k]]
                if abs(left[k, k]) < tiny:
                    left[k, k] = tiny
                left[k + 1 :, k] /= left[k, k]
                left[k + 1 :, k + 1 :] -= np.outer(left[k + 1 :, k], left[k, k + 1 :])
            vector = np.array([Decimal(1 + (7 * i * i + 3 * i * (turn + 1)) % 11) for i in range(size)], object)
            for _ in range(3):
                vector = vector[order]
                for k in range(1, size):
                    vector[k] -= left[k, :k] @ vector[:k]
                for k in range(size - 1, -1, -1):
                    vector[k] = (vector[k] - left[k, k + 1 :] @ vector[k + 1 :]) / left[k, k] if k + 1 < size else vector[k] / left[k, k]
                for _ in range(2):
                    for other in found:
                        vector = vector - other * (other @ vector)
                    vector = vector / (vector @ vector).sqrt()
            found.append(vector)
        return np.array(found, object).astype(float).reshape(len(found), size)


@dataclass(frozen=True)
class Whitening:
    """Means and components of ``n`` distinct grid vectors.

    ``sums`` are those of the vectors less the grid's zero.  ``components``
    holds one unit vector per line and ``variances`` their eigenvalues, from
    the largest; directions without variance have none.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """``n x - sum`` of each vector, exact."""
        if self.n * int(np.abs(x).max(initial=0)) + int(np.abs(self.sums).max(initial=0)) < 1 << 62:
            return self.n * x - self.sums.astype(np.int64)
        return self.n * x.astype(object) - self.sums

    def projected(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x).astype(float) / self.n) @ self.components.T / np.sqrt(self.variances)

    def whitened(self, vector: Column | str) -> Column:
        """``deviation`` and ``whitened`` of grid vectors, as a struct.

        ``deviation`` is the sum of ``(n x - sum)**2`` over all dimensions.
        """
        result = T.StructType().add("deviation", "decimal(38,0)").add("whitened", T.ArrayType(T.DoubleType()))

        @F.arrow_udf(result)
        def whiten(column: pa.Array) -> pa.Array:
            x = _matrix(column) if len(column) else np.zeros((0, len(self.sums)), np.int64)
            centred = self.centred(x)
            if int(np.abs(centred).max(initial=0)) ** 2 * len(self.sums) >= 1 << 63:
                centred = centred.astype(object)
            deviation = pa.array(list(map(Decimal, (centred * centred).sum(axis=1).tolist())), pa.decimal128(38, 0))
            places = np.arange(len(x) + 1, dtype=np.int32) * len(self.components)
            parts = pa.ListArray.from_arrays(pa.array(places), pa.array(self.projected(x).ravel()))
            return pa.StructArray.from_arrays([deviation, parts], result.names)

        return whiten(vector)

    def identity_error(self, distinct: DataFrame) -> float:
        """Largest entry of the whitened vectors' covariance less the identity, over the vectors fitted."""
        if not len(self.components):
            return 0.0
        totals = _added_up(distinct, lambda x: (w := _with_ones(self.projected(x))).T @ w, "double") / self.n
        covariance = totals[1:, 1:] - np.outer(totals[0, 1:], totals[0, 1:])
        return float(np.abs(covariance - np.eye(len(covariance))).max())


def fit(distinct: DataFrame, max_components: int = MAX_COMPONENTS) -> Whitening:
    """Learn from stored grid vectors ``x``, all of one length, each of which counts once."""
    totals = _added_up(distinct, lambda x: _product(_with_ones(x), _with_ones(x)), "decimal(38,0)")
    if len(totals) < 2:
        none = np.zeros(0)
        return Whitening(0, none, none.reshape(0, 0), none, none)
    n, sums = totals[0, 0], totals[0, 1:]
    scatter = n * totals[1:, 1:] - np.outer(sums, sums)
    roots = largest_roots(characteristic_polynomial(scatter), max_components)
    values = [Decimal(numerator) / Decimal(2) ** bits for numerator, bits in roots]
    trace = Decimal(int(np.trace(scatter)))
    return Whitening(
        n, sums, null_vectors(scatter, roots), np.array([float(v / (n * n)) for v in values]), np.array([float(v / trace) for v in values])
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened components of every usable embedding, one row per component.

    Embeddings with null or non-finite entries are left out, and so are those
    of another length than most: they lack entries, or have some that others
    lack.  Equal grid vectors count once when the components are learned.
    Where all vectors are equal nothing varies, so there are no components.
    """
    rows = tables.read_table(spark, data_dir, "embeddings").select("vec_id", on_grid("embedding").alias("x")).where("x is not null")
    distinct = storage.write_table(rows.select("x").distinct(), storage.new_run_dir(spark, "whitening"))
    lengths = distinct.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head(1)
    of_one_length = F.size("x") == (lengths[0]["length"] if lengths else 0)
    rows, distinct = rows.where(of_one_length), distinct.where(of_one_length)
    model = fit(distinct)
    found = rows.select("vec_id", model.whitened("x").alias("w")).select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("place", "whitened"))
    return found.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(F.lit(model.explained.tolist()).cast("array<double>"), "place").alias("explained"),
        F.lit(model.identity_error(distinct)).alias("identity_error"),
    )
