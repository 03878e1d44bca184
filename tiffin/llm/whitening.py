"""Whitening of embedding vectors with exactly computed principal components.

Vectors are rounded to whole numbers, so their scatter matrix is a matrix of integers and
is summed without any rounding.  Its characteristic polynomial is exact as well: it is
computed modulo many primes, each in its own row of a Spark job, and put together by the
Chinese remainder theorem.  All its roots are real, so sign changes count the roots above
any number, and bisection isolates the largest ones as closely as wanted.  Each component
then spans the null space of the matrix less its root.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm.stages import Stages
from tiffin.sources.tables import read_table

COMPONENTS = 4
SCALE = 256
# Roots are bisected to this many bits, and components computed with this many digits.
ROOT_BITS = 160
DIGITS = 60
PRIMES_PER_TASK = 64
MAX_LONG = (1 << 63) - 1


# --- whole-number vectors and their scatter ------------------------------------------------

def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``x``, the floor of ``scale`` times each entry.

    Left out are null and empty vectors and those with null or non-finite entries.
    Entries beyond the range of a long become its nearest end.
    """
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(F.greatest(F.least(
        c.cast("double") * scale, F.lit(9223372036854774784.0)), F.lit(-9223372036854775808.0))))
    return vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite).select("vec_id", whole.alias("x"))


def _rows(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sums of products of entries, per length; place ``size`` stands for the number 1."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        lengths = batch.column(0).value_lengths().to_numpy()
        for size in np.unique(lengths).tolist():
            x = _rows(batch.column(0).filter(pa.array(lengths == size)))
            x = np.hstack([x, np.ones((len(x), 1), np.int64)])
            # Doubles hold these sums exactly as long as they stay below 2 ** 53.
            exact = int(max(x.max(), -int(x.min()))) ** 2 * len(x) < 1 << 53
            part = (x.astype(float).T @ x.astype(float)).astype(np.int64) if exact else x.astype(object).T @ x.astype(object)
            sums[size] = sums.get(size, 0) + part.astype(object)
    for size, total in sums.items():
        i, j = np.triu_indices(size + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), size, np.int32)), pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
             pa.array([decimal.Decimal(v) for v in total[i, j]], pa.decimal128(38, 0))], ["size", "i", "j", "total"])


# --- eigenvalues of an integer matrix ----------------------------------------------------------

def _primes(count: int) -> list[int]:
    """The ``count`` largest primes below 2 ** 31, so that products of remainders fit a long."""
    small = np.flatnonzero(np.bincount(np.concatenate([np.arange(k * k, 46342, k) for k in range(2, 216)]), minlength=46342) == 0)[2:]
    found: list[int] = []
    high = 1 << 31
    while len(found) < count:
        low = high - (1 << 16)
        open_ = np.ones(high - low, bool)
        for p in small.tolist():
            open_[-low % p::p] = False
        found += (np.flatnonzero(open_)[::-1] + low).tolist()
        high = low
    return found[:count]


def characteristic_remainders(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients modulo ``p`` of det(t - matrix), from the constant term up.

    The matrix is brought to Hessenberg form by similar row and column steps; the
    polynomials of its leading blocks then follow from each other.
    """
    h, n = matrix.copy() % p, len(matrix)
    for k in range(1, n - 1):
        pivots = np.flatnonzero(h[k:, k - 1])
        if not len(pivots):
            continue
        at = k + pivots[0]
        h[[k, at]] = h[[at, k]]
        h[:, [k, at]] = h[:, [at, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % p).sum(1)) % p
    polynomials = np.zeros((n + 1, n + 1), np.int64)
    polynomials[0, 0] = 1
    for k in range(1, n + 1):
        polynomials[k, 1:] = polynomials[k - 1, :-1]
        polynomials[k] = (polynomials[k] - h[k - 1, k - 1] * polynomials[k - 1]) % p
        product = 1
        for i in range(k - 1, 0, -1):
            product = product * int(h[i, i - 1]) % p
            polynomials[k] = (polynomials[k] - int(h[i - 1, k - 1]) * product % p * polynomials[i - 1]) % p
    return polynomials[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(t - matrix) of a symmetric matrix of Python integers, constant first."""
    n = len(matrix)
    # No coefficient exceeds the product of (1 + row length) over all rows.
    bits = 2 + sum((1 + sum(abs(v) for v in row)).bit_length() for row in matrix.tolist())
    primes = _primes(bits // 30 + 1)

    def remainders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [characteristic_remainders((matrix % p).astype(np.int64), p).tolist() for p in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["p", "coefficients"])

    tasks = -(-len(primes) // PRIMES_PER_TASK)
    rows = (spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks, "p")
            .mapInArrow(remainders, "p long, coefficients array<long>").collect())
    total, modulus = [0] * (n + 1), 1
    for p, found in rows:
        inverse = pow(modulus, -1, p)
        total = [c + modulus * ((r - c) * inverse % p) for c, r in zip(total, found)]
        modulus *= p
    return [c - modulus if 2 * c > modulus else c for c in total]


def roots_above(polynomial: list[int], low: int, shift: int) -> int:
    """How many roots, all of them real, exceed ``low / 2 ** shift``; repeated ones count again.

    The polynomial is moved by that number; its sign changes are then its positive roots.
    """
    n = len(polynomial) - 1
    moved = [c << shift * (n - k) for k, c in enumerate(polynomial)]
    for start in range(n):
        for k in range(n - 1, start - 1, -1):
            moved[k] += low * moved[k + 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bound: int) -> list[Fraction]:
    """The ``count`` largest positive roots below ``bound``, falling, to about ``ROOT_BITS`` bits."""
    roots: list[Fraction] = []
    for k in range(1, min(count, roots_above(polynomial, 0, 0)) + 1):
        low, width, shift = 0, 1 << bound.bit_length(), 0
        for _ in range(ROOT_BITS):
            if width > 1:
                width //= 2
            else:
                low, shift = 2 * low, shift + 1
            if roots_above(polynomial, low + width, shift) >= k:
                low += width
        roots.append(Fraction(2 * low + width, 2 << shift))
    return roots


# --- components --------------------------------------------------------------------------------

def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a nearly singular system of decimals by elimination with row exchanges."""
    rows, n = np.column_stack([matrix, right]), len(matrix)
    for k in range(n):
        at = k + int(np.argmax(np.abs(rows[k:, k])))
        rows[[k, at]] = rows[[at, k]]
        if not rows[k, k]:
            rows[k, k] = decimal.Decimal(10) ** (-2 * DIGITS)
        rows[k + 1:, k:] -= np.outer(rows[k + 1:, k] / rows[k, k], rows[k, k:])
    out = np.full(n, decimal.Decimal(0))
    for k in range(n - 1, -1, -1):
        out[k] = (rows[k, n] - rows[k, k + 1:n] @ out[k + 1:]) / rows[k, k]
    return out


def null_vectors(matrix: np.ndarray, roots: list[Fraction]) -> np.ndarray:
    """Unit eigenvectors, one row of decimals for each of the falling ``roots`` of ``matrix``.

    Inverse iteration keeps every vector at right angles to those before it, so a
    repeated root gets as many components as it counts.
    """
    found = np.zeros((0, len(matrix)), object)
    entries = np.vectorize(decimal.Decimal, otypes=[object])(matrix)
    for k, root in enumerate(roots):
        shifted = entries - np.diag([decimal.Decimal(root.numerator) / root.denominator] * len(matrix))
        vector = np.array([decimal.Decimal(v) for v in np.random.default_rng(k).standard_normal(len(matrix)).tolist()])
        for _ in range(4):
            for _ in range(2):
                vector = vector - found.T @ (found @ vector) if len(found) else vector
                vector = vector / (vector @ vector).sqrt()
            vector = _solve(shifted, vector)
            vector = vector / max(abs(vector))
        for _ in range(2):
            vector = vector - found.T @ (found @ vector) if len(found) else vector
            vector = vector / (vector @ vector).sqrt()
        found = np.vstack([found, vector])
    return found


@dataclass
class Whitening:
    """The fit of vectors of one length: their number and sums, and the components by falling variance."""

    n: int
    sums: list[int]
    directions: np.ndarray  # a component's unit vector divided by the root of its variance
    explained: list[float]
    identity_error: float


def fit_one(spark: SparkSession, n: int, sums: list[int], products: np.ndarray, components: int) -> Whitening:
    """Components of ``n`` vectors with the given sums of entries and of products of entries."""
    scatter = n * products - np.outer(np.array(sums, object), np.array(sums, object))
    trace = int(np.trace(scatter))
    with decimal.localcontext(decimal.Context(prec=DIGITS, Emax=decimal.MAX_EMAX, Emin=decimal.MIN_EMIN)):
        roots = largest_roots(characteristic_polynomial(spark, scatter), components, trace) if trace else []
        vectors = null_vectors(scatter, roots)
        # The scatter is n squared times the covariance.
        scales = [n / (decimal.Decimal(r.numerator) / r.denominator).sqrt() for r in roots]
        directions = np.array([[float(v * s) for v in row] for row, s in zip(vectors, scales)]).reshape(len(roots), len(sums))
        exact = np.vectorize(decimal.Decimal, otypes=[object])(directions) if roots else directions
        spread = exact @ scatter @ exact.T / (n * n) if roots else np.zeros((0, 0))
        error = max((abs(float(v) - (i == j)) for (i, j), v in np.ndenumerate(spread)), default=0.0)
    return Whitening(n, sums, directions, [float(r / trace) for r in roots], error)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """Fit on the distinct vectors ``x`` of a table of ``whole_vectors``, each length on its own.

    Only sums of products come to the driver, whose number depends on the length of the
    vectors and not on how many there are.  There are fewer components where the
    vectors vary in fewer directions.
    """
    moments: dict[int, dict] = {}
    distinct = vectors.select("x").distinct().mapInArrow(_moments, "size int, i int, j int, total decimal(38,0)")
    for size, i, j, total in distinct.groupBy("size", "i", "j").agg(F.sum("total")).collect():
        moments.setdefault(size, {})[i, j] = moments.setdefault(size, {})[j, i] = int(total)
    out = {}
    for size, found in moments.items():
        products = np.array([[found[i, j] for j in range(size)] for i in range(size)], object)
        out[size] = fit_one(vectors.sparkSession, found[size, size], [found[size, i] for i in range(size)], products, components)
    return out


def _deviations(x: np.ndarray, fit: Whitening) -> list[int | None]:
    """Sum over dimensions of (n * x - S) ** 2; null where a long cannot hold it."""
    largest = fit.n * max(int(x.max()), -int(x.min())) + max(map(abs, fit.sums))
    exact = largest * largest * x.shape[1] <= MAX_LONG
    moved = fit.n * x.astype(np.int64 if exact else object) - np.array(fit.sums, np.int64 if exact else object)
    return [v if v <= MAX_LONG else None for v in (moved * moved).sum(1).tolist()]


def whiten(x: Column, fits: dict[int, Whitening]) -> Column:
    """Struct of a whole-number vector's ``n``, ``deviation`` and ``whitened`` values by component."""

    @F.arrow_udf("n long, deviation long, whitened array<double>")
    def apply(vectors: pa.Array) -> pa.Array:
        lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        out = np.empty(len(vectors), object)
        for size in np.unique(lengths).tolist():
            fit, at = fits[size], np.flatnonzero(lengths == size)
            rows = _rows(vectors.take(pa.array(at)))
            mean = np.array([float(Fraction(s, fit.n)) for s in fit.sums])
            values = (rows - mean) @ fit.directions.T
            for k, deviation, row in zip(at.tolist(), _deviations(rows, fit), values.tolist()):
                out[k] = {"n": fit.n, "deviation": deviation, "whitened": row}
        return pa.array(out.tolist(), pa.struct([("n", pa.int64()), ("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))

    return apply(x)


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of ``vectors`` (``vec_id``, ``embedding``), one row per component.

    Vectors are rounded down to multiples of 1/256 and counted in these units.  Each
    distinct one counts once in the fit; every row gets its coordinates.  Columns:
    ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors in the fit),
    ``deviation`` (squared distance from the mean times the square of ``n``, exact, or null if a
    long can't hold it), ``whitened``, ``explained`` (the component's share of all variance)
    and ``identity_error``: how far the covariance of the whitened fit is from the identity.

    Null and empty vectors and those with null or non-finite entries have no rows.
    Vectors of different lengths are fitted apart.  Directions without variance are no
    components, so a table of equal vectors gives no rows.
    """
    whole = Stages(vectors.sparkSession, "whitening").keep(whole_vectors(vectors), "whole")
    fits = fit_whitening(whole, components)
    rows = [(size, k + 1, share, fit.identity_error) for size, fit in fits.items() for k, share in enumerate(fit.explained)]
    shares = vectors.sparkSession.createDataFrame(rows, "size int, component int, explained double, identity_error double")
    values = whole.select("vec_id", F.size("x").alias("size"), whiten(F.col("x"), fits).alias("fit")).select(
        "vec_id", "size", "fit.n", "fit.deviation", F.posexplode("fit.whitened").alias("place", "whitened"))
    return (values.withColumn("component", F.col("place") + 1).join(F.broadcast(shares), ["size", "component"])
            .select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embeddings table on its four main components, each with variance 1."""
    return whitened_vectors(read_table(spark, tables_dir, "embeddings"))
