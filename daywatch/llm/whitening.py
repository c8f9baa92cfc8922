"""Whiten embedding vectors: project them on their principal components, each scaled to variance 1.

Vectors are turned into whole numbers first. Their cross-products are then
counted instead of multiplied: every dimension, shifted to start at 0, is cut
into bit planes, one bit for each row, packed into words. The cross-product of
two dimensions is the sum, over all pairs of their planes, of the bits that both
have set, weighted by the planes' places. All sums are exact, so the result
depends neither on the order of the rows nor on how they are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywatch.sources.paths import materialize

# Steps between two whole numbers.
SCALE = 256
# Rows whose bit planes are compared at a time.
ROWS = 1 << 14
# Components of less than this share of the total variance are noise of the arithmetic.
LEAST_SHARE = 1e-12

EXACT = "decimal(38,0)"
_LARGEST = 10**38 - 1


def whole_vector(vector: Column, scale: int = SCALE) -> Column:
    """The vector in steps of ``1 / scale``, rounded down; null if it is null, empty or has an entry that isn't a finite number."""
    bad = F.exists(vector, lambda c: F.coalesce(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(True)))
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("long"))
    return F.when((F.size(vector) > 0) & ~bad, whole)


def bit_planes(values: np.ndarray) -> list[np.ndarray]:
    """For each bit of some whole numbers from 0 on (rows by dimensions): its words, 64 rows in each, by dimension."""
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), dtype=values.dtype)
    padded[: len(values)] = values
    bits = int(values.max(initial=0)).bit_length()
    planes = [np.packbits(((padded >> b) & 1).astype(bool), axis=0, bitorder="little") for b in range(bits)]
    return [np.ascontiguousarray(plane.T).view(np.uint64) for plane in planes]


def scatter(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact sums and sums of cross-products over the rows of ``values``, as Python's whole numbers."""
    low = values.min(axis=0)
    planes = bit_planes((values - low).view(np.uint64))
    # Sums of a narrow range fit a machine word.
    kind = np.int64 if 2 * len(planes) + len(values).bit_length() < 62 else object
    dims = values.shape[1]
    sums, products = np.zeros(dims, dtype=kind), np.zeros((dims, dims), dtype=kind)
    for a, left in enumerate(planes):
        sums += np.bitwise_count(left).sum(axis=1, dtype=np.int64).astype(kind) * (1 << a)
        for b, right in enumerate(planes[a:], a):
            both = np.bitwise_count(left[:, None] & right[None]).sum(axis=2, dtype=np.int64).astype(kind) * (1 << (a + b))
            products += both if a == b else both + both.T
    low, sums, products = low.astype(object), sums.astype(object), products.astype(object)
    shifted = np.outer(low, sums)
    return sums + len(values) * low, products + shifted + shifted.T + len(values) * np.outer(low, low)


def _matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    return np.asarray(vectors.flatten()).reshape(-1, dims)


@dataclass(frozen=True)
class Whitening:
    """What ``fit`` learns: the number of vectors, their sums, and the components with their variances, largest first."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total: float

    def project(self, values: np.ndarray) -> np.ndarray:
        """Whitened coordinates of whole vectors."""
        mean = np.array([s / self.n for s in self.sums])
        return (values - mean) @ self.components / np.sqrt(self.variances)

    def deviations(self, values: np.ndarray) -> list[int | None]:
        """For each vector, the squared distance from the mean times the squared number of vectors, exactly."""
        reach = self.n * max(abs(int(values.min(initial=0))), abs(int(values.max(initial=0)))) + max(map(abs, self.sums))
        kind = np.int64 if len(self.sums) * reach**2 < 1 << 63 else object
        apart = values.astype(kind) * self.n - np.array(self.sums, dtype=kind)
        return [d if d <= _LARGEST else None for d in (apart * apart).sum(axis=1).tolist()]


def fit(distinct_vectors: DataFrame, dims: int, components: int) -> Whitening | None:
    """Components of ``distinct_vectors(x)``, whole vectors of ``dims`` entries; None if all are alike or there are none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums, products = 0, 0, 0
        for batch in batches:
            values = _matrix(batch.column(0), dims)
            for at in range(0, len(values), ROWS):
                part = scatter(values[at : at + ROWS])
                n, sums, products = n + len(values[at : at + ROWS]), sums + part[0], products + part[1]
        if n:
            # Row 0 and column 0 stand for the constant 1.
            table = np.block([[np.array([[n]], dtype=object), sums[None]], [sums[:, None], products]])
            i, j = np.triu_indices(dims + 1)
            totals = pa.array([str(v) for v in table[i, j]]).cast(pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), totals], ["i", "j", "total"])

    # One row for each pair of dimensions comes to the driver.
    totals = distinct_vectors.select("x").mapInArrow(count, f"i int, j int, total {EXACT}").groupBy("i", "j")
    table = np.zeros((dims + 1, dims + 1), dtype=object)
    for r in totals.agg(F.sum("total").alias("total")).collect():
        table[r.i, r.j] = table[r.j, r.i] = int(r.total)
    n, sums = table[0, 0], table[0, 1:]
    if not n:
        return None
    centred = n * table[1:, 1:] - np.outer(sums, sums)
    covariance = np.array([[v / n**2 for v in row] for row in centred.tolist()], dtype=np.float64)
    variances, vectors = np.linalg.eigh(covariance)
    total = float(np.trace(covariance))
    best = [i for i in np.argsort(-variances, kind="stable")[:components] if variances[i] > LEAST_SHARE * total]
    if not best:
        return None
    return Whitening(int(n), [int(s) for s in sums], vectors[:, best], variances[best], total)


def _projected(x: Column, model: Whitening) -> Column:
    @F.arrow_udf(f"struct<deviation:{EXACT},whitened:array<double>>")
    def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = _matrix(batch, len(model.sums))
            whitened = model.project(values)
            offsets = pa.array(np.arange(len(values) + 1) * whitened.shape[1], pa.int32())
            deviations = pa.array([None if d is None else str(d) for d in model.deviations(values)], pa.string())
            columns = [deviations.cast(pa.decimal128(38, 0)), pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel()))]
            yield pa.StructArray.from_arrays(columns, ["deviation", "whitened"])

    return project(x)


def whiten(embeddings: DataFrame, vector: str = "embedding", components: int = 4, scale: int = SCALE) -> DataFrame:
    """``embeddings`` with a column ``white`` (an own column of that name is replaced).

    ``white`` holds ``whitened``, the vector's coordinates on the first
    ``components``, each of mean 0 and variance 1 over the distinct vectors;
    ``explained``, each component's share of the total variance; ``n``, the
    number of distinct vectors; ``deviation``, the vector's squared distance
    from the mean times ``scale**2 * n**2``, exact (null beyond 38 digits); and
    ``identity_error``, the largest entry by which the covariance of the
    whitened distinct vectors differs from the identity.

    Vectors count in whole steps of ``1 / scale``. Rows are left out whose
    vector is null, empty, has an entry that isn't a finite number, or is of
    another length than most distinct ones. Repeated vectors are learnt from
    once. There are fewer components where the vectors vary in fewer
    directions; if all are alike, no row is left.
    """
    rows = embeddings.withColumn("white", whole_vector(F.col(vector), scale)).where("white is not null")
    kinds = materialize(rows.select(F.col("white").alias("x")).distinct(), "distinct-vectors")
    sizes = kinds.groupBy(F.size("x").alias("dims")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("dims")).first()
    model = None
    if sizes:
        kinds = kinds.where(F.size("x") == sizes.dims)
        model = fit(kinds, sizes.dims, components)
    if model is None:
        empty = f"struct<n:bigint,deviation:{EXACT},whitened:array<double>,explained:array<double>,identity_error:double>"
        return embeddings.withColumn("white", F.lit(None).cast(empty)).limit(0)

    k = len(model.variances)
    white = kinds.select(_projected(F.col("x"), model)["whitened"].alias("w"))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    covariance = white.agg(*[F.avg(F.col("w")[i] * F.col("w")[j]) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(covariance, pairs))

    rows = rows.where(F.size("white") == sizes.dims).withColumn("white", _projected(F.col("white"), model))
    learnt = F.struct(
        F.lit(model.n).cast("long").alias("n"),
        F.col("white.deviation").alias("deviation"),
        F.col("white.whitened").alias("whitened"),
        F.array(*[F.lit(float(v / model.total)) for v in model.variances]).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
    return rows.withColumn("white", learnt)
