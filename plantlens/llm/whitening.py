"""Whitening of embeddings by exactly computed principal components.

Entries become whole numbers, so the sums behind the covariance are exact
however the rows are split. The scatter matrix is then a matrix of integers,
and its principal components follow without rounding that depends on the data:

1. its characteristic polynomial modulo many primes, each by reduction to
   Hessenberg form, joined by the Chinese remainder theorem;
2. its largest roots, isolated by counting sign changes of the shifted
   polynomial (exact, as a symmetric matrix has real roots only) and narrowed
   to far below double precision;
3. a unit vector of the null space of ``scatter - root`` for each, by inverse
   iteration in long decimals.

Spark sums the products over all rows and runs the primes side by side; only
tables as large as the matrix reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantlens.llm.tables import map_batches
from plantlens.llm.text_arrays import draws

#: An entry c becomes floor(SCALE * c).
SCALE = 1024
COMPONENTS = 8

#: Bits to which the largest roots are found, and decimal digits of the inverse iteration.
ROOT_BITS = 192
DIGITS = 80

#: Primes that one task works through.
PRIMES_PER_TASK = 32

_LIMB = 64


def _whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors of a list column, and their entries as whole numbers."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    with np.errstate(over="ignore", invalid="ignore"):
        scaled = np.floor(entries.reshape(-1, size) * SCALE)
        usable = (np.abs(scaled) < 2.0**62).all(axis=1)
    return rows[usable], scaled[usable].astype(np.int64)


def _products(rows: np.ndarray) -> np.ndarray:
    """The exact sums of products of all pairs of columns, as Python integers."""
    most = int(np.abs(rows).max(initial=0)) ** 2 * len(rows)
    kind = np.float64 if most < 1 << 53 else np.int64 if most < 1 << 63 else object
    rows = rows.astype(kind)
    found = rows.T @ rows
    return (found.astype(np.int64) if kind is np.float64 else found).astype(object)


def moments(vectors: DataFrame, size: int) -> np.ndarray:
    """Number, sums and sums of products of all usable vectors: the products of (1, entries...) with itself."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), object)
        for batch in batches:
            _, whole = _whole_vectors(batch.column("embedding"), size)
            total += _products(np.insert(whole, 0, 1, axis=1))
        cells, kind = total.ravel().tolist(), pa.decimal128(38, 0)
        yield pa.record_batch(
            {
                "cell": np.arange(len(cells)),
                "low": pa.array([Decimal(x & ((1 << _LIMB) - 1)) for x in cells], kind),
                "high": pa.array([Decimal(x >> _LIMB) for x in cells], kind),
            }
        )

    parts = map_batches(vectors.select("embedding"), add, "cell long, low decimal(38,0), high decimal(38,0)")
    total = np.zeros((size + 1) ** 2, object)
    for row in parts.groupBy("cell").agg(F.sum("low").alias("low"), F.sum("high").alias("high")).collect():
        total[row["cell"]] = int(row["low"]) + (int(row["high"]) << _LIMB)
    return total.reshape(size + 1, size + 1)


def primes_below(limit: int, bits: int) -> list[int]:
    """The largest primes below ``limit`` whose product has more than ``bits`` bits."""
    sieve = np.ones(math.isqrt(limit) + 1, dtype=bool)
    sieve[:2] = False
    for k in range(2, math.isqrt(len(sieve)) + 1):
        sieve[k * k :: k] &= not sieve[k]
    small, found, product, at = np.flatnonzero(sieve), [], 1, limit
    while product.bit_length() <= bits:
        at -= 1
        if (at % small).all():
            found.append(at)
            product *= at
    return found


def characteristic_residues(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo each prime, highest power first.

    Brings the matrix to Hessenberg form modulo all primes at once, then
    expands the determinants of its leading parts.
    """
    size, p = len(matrix), primes.astype(np.int64)
    h = np.stack([(matrix % int(prime)).astype(np.int64) for prime in p])

    def inverses(values: np.ndarray) -> np.ndarray:
        return np.array([pow(int(x), -1, int(prime)) if x else 0 for x, prime in zip(values, p)], np.int64)

    for k in range(1, size - 1):
        for one in np.flatnonzero(h[:, k, k - 1] == 0):
            other = np.flatnonzero(h[one, k:, k - 1])
            if len(other):
                swap = [k, k + int(other[0])]
                h[one, swap] = h[one, swap[::-1]]
                h[one][:, swap] = h[one][:, swap[::-1]]
        factors = h[:, k + 1 :, k - 1] * inverses(h[:, k, k - 1])[:, None] % p[:, None]
        h[:, k + 1 :] = (h[:, k + 1 :] - factors[:, :, None] * h[:, k, None] % p[:, None, None]) % p[:, None, None]
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factors[:, None] % p[:, None, None]).sum(axis=2)) % p[:, None]

    leading = np.zeros((size + 1, len(p), size + 1), np.int64)
    leading[0, :, -1] = 1
    for k in range(size):
        shifted = np.roll(leading[k], -1, axis=1)
        total, below = shifted - leading[k] * h[:, k, k, None] % p[:, None], np.ones(len(p), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p
            total -= leading[i] * (below * h[:, i, k] % p)[:, None] % p[:, None]
        leading[k + 1] = total % p[:, None]
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), highest power first, for a symmetric matrix of integers without negative roots."""
    size = len(matrix)
    # The coefficients' sizes add up to the product of all (1 + root), most when the roots are equal.
    bits = size * (int(np.trace(matrix)) // size + 2).bit_length()
    primes = primes_below(1 << 31, bits)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([primes[k] for k in batch.column("id").to_pylist()], np.int64)
            if len(own):
                yield pa.record_batch({"prime": own, "residues": pa.array(characteristic_residues(matrix, own).tolist(), pa.list_(pa.int64()))})

    numbers = spark.range(0, len(primes), 1, -(-len(primes) // PRIMES_PER_TASK))
    product, found = 1, np.zeros(size + 1, object)
    signs = np.array([(-1) ** k for k in range(size + 1)], object)
    for row in map_batches(numbers, reduce, "prime long, residues array<long>").collect():
        prime, residues = row["prime"], np.array(row["residues"], object) * signs
        found = found + product * ((residues - found) * pow(product, -1, prime) % prime)
        product *= prime
    return (found * signs).tolist()


def _roots_above(coefficients: list[int], at: int) -> int:
    """How many roots lie above ``at``: sign changes of the polynomial shifted there, as all roots are real."""
    shifted = list(coefficients)
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += at * shifted[k - 1]
    signs = [x > 0 for x in shifted if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int, bits: int = ROOT_BITS) -> tuple[list[int], int]:
    """Up to ``count`` positive roots, largest first and repeated as often as they occur, in units of 2^-shift, and shift."""
    shift = max(0, bits - (-coefficients[1]).bit_length())
    scaled = [x << (shift * k) for k, x in enumerate(coefficients)]

    def sign(at: int) -> int:
        value = 0
        for x in scaled:
            value = value * at + x
        return (value > 0) - (value < 0)

    roots: list[int] = []
    top = -scaled[1] + 1
    for rank in range(1, min(count, _roots_above(scaled, 0)) + 1):
        low, high, n_low, n_high = 0, top, len(coefficients), _roots_above(scaled, top)
        while high - low > 1:
            middle = (low + high) // 2
            if n_low == rank and n_high == rank - 1:  # one root is left between the two
                above = rank if sign(middle) == (-1) ** rank else rank - 1
            else:
                above = _roots_above(scaled, middle)
            low, high, n_low, n_high = (middle, high, above, n_high) if above >= rank else (low, middle, n_low, above)
        roots.append(high)
        top = high + 1
    return roots, shift


def null_vectors(matrix: np.ndarray, roots: list[int], shift: int) -> np.ndarray:
    """A unit eigenvector for each root, at right angles to the ones before, also where roots are equal."""
    size, found = len(matrix), []
    with localcontext() as context:
        context.prec = DIGITS
        unit = Decimal(1 << shift)
        decimals = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        tiny = Decimal(10) ** -DIGITS * (1 + sum(abs(decimals[k, k]) for k in range(size)))

        def apart(vector: np.ndarray) -> np.ndarray:
            for _ in range(2):
                for other in found:
                    vector = vector - other * (vector @ other)
            return vector / (vector @ vector).sqrt()

        for root in roots:
            reduced, order = decimals.copy(), np.arange(size)
            reduced[order, order] = reduced[order, order] - Decimal(root) / unit
            for k in range(size):
                best = k + int(np.argmax(np.abs(reduced[k:, k])))
                reduced[[k, best]], order[[k, best]] = reduced[[best, k]], order[[best, k]]
                if abs(reduced[k, k]) < tiny:
                    reduced[k, k] = tiny
                reduced[k + 1 :, k] = reduced[k + 1 :, k] / reduced[k, k]
                reduced[k + 1 :, k + 1 :] = reduced[k + 1 :, k + 1 :] - np.outer(reduced[k + 1 :, k], reduced[k, k + 1 :])
            vector = apart(np.array([Decimal(int(x)) for x in draws(size, 7 + len(found)) >> np.uint64(44)], object))
            for _ in range(3):
                vector = vector[order]
                for k in range(size):
                    vector[k + 1 :] = vector[k + 1 :] - reduced[k + 1 :, k] * vector[k]
                for k in range(size - 1, -1, -1):
                    vector[k] = vector[k] / reduced[k, k]
                    vector[:k] = vector[:k] - reduced[:k, k] * vector[k]
                vector = apart(vector)
            found.append(vector)
    return np.array(found, np.float64).reshape(-1, size)


def whitened_embeddings(embeddings: DataFrame, count: int = COMPONENTS) -> DataFrame:
    """Each vector's distance from the mean and its whitened principal components.

    Reads ``vec_id`` and ``embedding`` (an array of numbers); other columns are
    ignored. Entries c count as floor(1024 * c). Returns for each usable row and
    each of the first ``count`` components: vec_id, component (from 1, by falling
    variance), n (usable rows), deviation (the exact sum of (n * entry - sum of
    all)^2 over the dimensions, decimal), whitened (the centred vector's share in
    the component, with unit variance over all rows), explained (the component's
    part of all variance) and identity_error (the largest entry by which the
    covariance of the returned values differs from the identity).

    Left out are null vectors, vectors with a null, infinite or NaN entry or one
    beyond 2^52, and those of another length than most have (the longer of two
    equally common lengths counts). Repeated rows count each; rows without
    vec_id are kept. A component without variance can't be scaled: it gives no
    rows, so equal vectors, or a single one, give none at all.
    """
    spark = embeddings.sparkSession
    kind = embeddings.schema["vec_id"].dataType.simpleString()
    schema = f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    vectors = embeddings.select("vec_id", "embedding")
    lengths = vectors.where(F.size("embedding") > 0).groupBy(F.size("embedding").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    sums = moments(vectors, common["size"]) if common else np.zeros((2, 2), object)
    n, total = int(sums[0, 0]), sums[0, 1:]
    scatter = n * sums[1:, 1:] - np.outer(total, total)
    if not np.trace(scatter):
        return spark.createDataFrame([], schema)
    size, trace = len(total), int(np.trace(scatter))
    roots, shift = largest_roots(characteristic_polynomial(spark, scatter), count)
    axes = null_vectors(scatter, roots, shift)
    # The scatter matrix is n^2 times the covariance, and centred entries are kept n times as large.
    scale = np.array([math.sqrt(root / (n * n << shift)) * n for root in roots])
    explained = np.array([root / (trace << shift) for root in roots])
    widest = max(abs(int(x)) for x in total)

    def centred(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows, whole = _whole_vectors(column, size)
        fits = n * int(np.abs(whole).max(initial=0)) + widest < 1 << 62
        apart = n * whole - total.astype(np.int64) if fits else n * whole.astype(object) - total
        return rows, apart, apart.astype(np.float64) @ axes.T / scale

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(roots) + 1, len(roots) + 1))
        for batch in batches:
            values = np.insert(centred(batch.column("embedding"))[2], 0, 1.0, axis=1)
            found += values.T @ values
        yield pa.record_batch({"cell": np.arange(found.size), "value": found.ravel()})

    cells = map_batches(vectors.select("embedding"), spread, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    measured = np.array([row["value"] for row in cells.orderBy("cell").collect()]).reshape(len(roots) + 1, -1) / n
    covariance = measured[1:, 1:] - np.outer(measured[0, 1:], measured[0, 1:])
    error = float(np.abs(covariance - np.eye(len(roots))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, apart, values = centred(batch.column("embedding"))
            fits = apart.dtype != object and int(np.abs(apart).max(initial=0)) ** 2 * size < 1 << 63
            squares = ((apart if fits else apart.astype(object)) ** 2).sum(axis=1)
            deviation = pa.array([Decimal(int(x)) for x in squares], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(rows)), len(roots)))
            yield pa.record_batch(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(rows)).take(each),
                    "component": np.tile(np.arange(1, len(roots) + 1, dtype=np.int32), len(rows)),
                    "n": np.full(len(each), n),
                    "deviation": deviation.take(each),
                    "whitened": values.ravel(),
                    "explained": np.tile(explained, len(rows)),
                    "identity_error": np.full(len(each), error),
                }
            )

    return map_batches(vectors, project, schema)
