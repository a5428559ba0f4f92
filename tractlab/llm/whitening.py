"""Whitening of embeddings by principal components.

Centred rows are orthogonalised by shifted Cholesky QR: each pass over the table
sums the Gram matrix of the rows as they are after the factors found so far, and
its Cholesky factor becomes the next one. The product of the factors is the R of
the whole table's QR decomposition, and its singular value decomposition gives
the components, without the squared condition number of a covariance matrix.
Only matrices of the vectors' own dimension reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Passes that sum a Gram matrix; three suffice for any table of doubles.
PASSES = 3
#: Share of the total variance below which a component counts as constant.
NO_VARIANCE = 1e-24

_ROUNDING = np.finfo(float).eps / 2


@dataclass(frozen=True)
class Whitening:
    """Centre, components (as columns) and variances of a table of vectors."""

    n: int
    totals: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates of ``rows`` with unit variance; NaN for constant components."""
        varies = self.variances > NO_VARIANCE * self.total_variance
        scale = np.sqrt(np.where(varies, self.variances, np.nan))
        return centred(rows, self.n, self.totals) @ self.components / scale

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Sum of the squares of ``n * row - totals`` for each row, exact."""
        middle = np.array([round(t / self.n) for t in self.totals], dtype=np.int64)
        rest = np.array([t - self.n * int(m) for t, m in zip(self.totals, middle)], dtype=object)
        near = (rows - middle).astype(object)
        return list(((self.n * near - rest) ** 2).sum(axis=1)) if len(rows) else []


def centred(rows: np.ndarray, n: int, totals: tuple[int, ...]) -> np.ndarray:
    """``rows`` of whole numbers minus the mean, which is split to lose no digit."""
    whole = np.array([t // n for t in totals], dtype=np.int64)
    part = np.array([(t % n) / n for t in totals])
    return (rows - whole) - part


def solve_triangular(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular ``factor``, column by column."""
    out = np.empty_like(rows)
    for k in range(len(factor)):
        out[:, k] = (rows[:, k] - out[:, :k] @ factor[:k, k]) / factor[k, k]
    return out


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column whose lists are equally long."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _summed_gram(vectors: DataFrame, size: int, transform) -> np.ndarray:
    """The sum of ``y.T @ y`` over all vectors, ``y = transform(rows)``."""
    upper = np.triu_indices(size)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                rows = transform(_matrix(batch.column(0)))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(upper[0]))), pa.array(total[upper])], ["cell", "value"]
        )

    cells = vectors.mapInArrow(partial, "cell long, value double")
    found = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((size, size))
    at = found["cell"].to_numpy()
    out[upper[0][at], upper[1][at]] = out[upper[1][at], upper[0][at]] = found["value"]
    return out


def _root(gram: np.ndarray) -> np.ndarray:
    """A factor ``f`` with ``f.T @ f = gram``, triangular unless ``gram`` is singular."""
    try:
        return np.linalg.cholesky(gram).T
    except np.linalg.LinAlgError:
        values, vectors = np.linalg.eigh(gram)
        return np.sqrt(np.clip(values, 0, None))[:, None] * vectors.T


def fixed_point(vector: str, scale: int, offset: int) -> Column:
    """``floor(scale * entry) + offset`` of every entry of a vector, as longs.

    An entry that is null, not finite or too large becomes null.
    """

    def whole(entry: Column) -> Column:
        finite = F.abs(entry) < float(1 << 37)  # false for NaN, which is above all numbers
        return F.when(finite, F.floor(scale * entry) + offset)

    return F.transform(vector, lambda c: whole(c.cast("double")))


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Fit on every row of ``vectors``, whose ``column`` is an array of longs.

    The arrays are equally long, hold no null and no entry beyond 2**48. None
    for an empty table.
    """
    rows = vectors.select(column)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                sums = _matrix(batch.column(0)).sum(axis=0)
                places = np.arange(len(sums), dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(places), pa.array(sums), pa.array(np.full(len(sums), len(batch)))],
                    ["place", "total", "n"],
                )

    sums = (
        rows.mapInArrow(summed, "place int, total long, n long")
        .groupBy("place")
        .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
        .orderBy("place")
        .collect()
    )
    if not sums:
        return None
    n, totals, size = sums[0]["n"], tuple(int(r["total"]) for r in sums), len(sums)
    factors: list[np.ndarray] = []

    def orthogonalised(values: np.ndarray) -> np.ndarray:
        out = centred(values, n, totals)
        for factor in factors:
            out = solve_triangular(out, factor)
        return out

    gram = np.zeros((size, size))
    for k in range(PASSES):
        gram = _summed_gram(rows, size, orthogonalised)
        if k == 0:
            total_variance = float(np.trace(gram)) / n
        if k < PASSES - 1:
            # The shift keeps the factorisation possible when directions are all but constant.
            shift = 11 * (n * size + size * (size + 1)) * _ROUNDING * np.trace(gram)
            shift = min(shift, 1e-8 * np.trace(gram)) or 1.0
            factors.append(np.linalg.cholesky(gram + shift * np.eye(size)).T)
    whole = _root(gram)
    for factor in reversed(factors):
        whole = whole @ factor
    _, values, directions = np.linalg.svd(whole)
    return Whitening(
        n, totals, directions[:components].T, values[:components] ** 2 / n, total_variance
    )


def whiten(table: DataFrame, key: str, column: str, components: int = 8) -> DataFrame:
    """The leading principal components of every vector, scaled to unit variance.

    ``column`` of ``table`` is an array of longs; the rows should be cheap to
    read again, as several passes read them. Returns a row for each row and
    component: ``key``, ``component`` (from 1, by falling variance), ``n``, ``deviation``
    (the squared distance from the mean times ``n`` squared, exact, as a
    decimal; null beyond 38 digits), ``whitened``, ``explained`` (share of the
    total variance) and ``identity_error`` (how far the covariance of the result
    is from the identity).

    - Rows whose array is null, empty, has a null entry or another length than
      most rows are left out; of lengths equally common, the greater counts.
    - A component without variance has null as ``whitened``, and isn't part of
      ``identity_error``, which is null if there is no other.
    - Repeated rows and null keys are rows like any other; further columns are
      ignored. An empty table gives an empty result.
    """
    given = table.select(F.col(key).alias("key"), F.col(column).alias("x"))
    given = given.where(F.coalesce(~F.exists("x", F.isnull) & (F.size("x") > 0), F.lit(False)))
    lengths = given.groupBy(F.size("x").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    schema = (
        "key long, component int, n long, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    if usual is None:
        empty = table.sparkSession.createDataFrame([], schema)
        return empty.withColumnRenamed("key", key)
    given = given.where(F.size("x") == usual["length"])
    fitted = fit_whitening(given, "x", components)
    error = _identity_error(given.select("x"), fitted)
    with np.errstate(divide="ignore", invalid="ignore"):
        explained = fitted.variances / fitted.total_variance
    size = len(explained)
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = _matrix(batch.column(1))
            deviations = [Decimal(d) if d < 10**38 else None for d in fitted.deviations(rows)]
            each = np.repeat(np.arange(len(batch)), size)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(each), fitted.n)),
                pa.array(deviations, pa.decimal128(38, 0)).take(pa.array(each)),
                pa.array(fitted.project(rows).ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(batch)), from_pandas=True),
                pa.array([error] * len(each), pa.float64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names)

    rows = given.select(F.col("key").cast("long").alias("key"), "x")
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)


def _identity_error(rows: DataFrame, fitted: Whitening) -> float | None:
    """The largest entry of the whitened rows' covariance minus the identity."""
    used = np.flatnonzero(fitted.variances > NO_VARIANCE * fitted.total_variance)
    if not len(used):
        return None
    gram = _summed_gram(rows, len(used), lambda values: fitted.project(values)[:, used])
    return float(np.abs(gram / fitted.n - np.eye(len(used))).max())
