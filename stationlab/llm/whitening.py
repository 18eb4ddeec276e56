"""Whitened embeddings: incremental eigendecomposition of their covariance.

Each task keeps the eigenvalues and eigenvectors of what it has read and adds one
vector after the other by a rank-one update, which solves the secular equation. The
spectra of the tasks are joined by such updates, too. A last pass over the vectors
projects their covariance on the result (Rayleigh-Ritz) and takes away what
rounding errors have added up to.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlab.llm.tables import stored, table_of
from stationlab.llm.topk_search import scaled_terms
from stationlab.runtime import load_table, spread

#: Spectra that one task joins.
FAN_IN = 16
SPECTRUM = "n long, mean array<double>, eigenvalues array<double>, eigenvectors array<double>"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of 1 + sum(weights / (poles - x)), one above each of the ascending poles.

    Each root comes as the pole next to it and its distance from there, which
    keeps its digits where the two nearly meet.
    """
    k = len(poles)
    upper = np.append(poles[1:], poles[-1] + weights.sum())
    gap = upper - poles
    middle = 1 + (weights / (poles - (poles + gap / 2)[:, None])).sum(axis=1)
    right = middle < 0
    low, high = np.where(right, gap / 2, 0), np.where(right, gap, gap / 2)
    right[-1] = False  # the upper end of the last gap is no pole
    near = np.where(right, upper, poles)
    low, high = low - np.where(right, gap, 0), high - np.where(right, gap, 0)
    from_near, above, own = poles - near[:, None], upper - near, poles - near
    lower_poles, at = np.tri(k, dtype=bool), (low + high) / 2
    with np.errstate(all="ignore"):
        for _ in range(60):
            parts = weights / (from_near - at[:, None])
            value = 1 + parts.sum(axis=1)
            slopes = parts / (from_near - at[:, None])
            below = np.where(lower_poles, slopes, 0).sum(axis=1)
            rest = slopes.sum(axis=1) - below
            low, high = np.where(value < 0, at, low), np.where(value > 0, at, high)
            # The step to the root of a function with the two poles around it and the same value and slopes.
            d1, d2 = own - at, above - at
            c = value - d1 * below - d2 * rest
            a, b = (d1 + d2) * value - d1 * d2 * (below + rest), d1 * d2 * value
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
            step[-1] = d1[-1] * value[-1] / (value[-1] - d1[-1] * below[-1])
            step[value == 0] = 0
            new = at + step
            new = np.where((new >= low) & (new <= high), new, (low + high) / 2)
            moved, at = np.abs(new - at), new
            if (moved <= 1e-15 * np.abs(at)).all():
                break
    return near, at


def rank_one_update(values: np.ndarray, vectors: np.ndarray, added: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (ascending) and eigenvectors (columns) of a matrix after the outer product of ``added`` joins it."""
    z = added @ vectors
    most = max(values[-1], z @ z)
    tiny = 1e-15 * most
    if most == 0:
        return values, vectors
    # Equal eigenvalues: turn their vectors so that only the last of them has a part in the update.
    close = np.flatnonzero(np.diff(values) <= tiny)
    vectors = vectors.copy()
    for run in np.split(close, np.flatnonzero(np.diff(close) > 1) + 1):
        if len(run):
            block = slice(run[0], run[-1] + 2)
            mirror = z[block].copy()
            length = np.sqrt(mirror @ mirror)
            mirror[-1] += length if mirror[-1] >= 0 else -length
            if size := mirror @ mirror:
                vectors[:, block] -= np.outer(vectors[:, block] @ mirror, mirror * (2 / size))
                z[block] = np.append(np.zeros(len(run)), -length if mirror[-1] >= 0 else length)
    live = np.flatnonzero(np.abs(z) * np.sqrt(z @ z) > tiny)
    if not len(live):
        return values, vectors
    poles, part = values[live], z[live]
    near, at = secular_roots(poles, part * part)
    # apart[i, j]: root j less pole i. From it, the update that has exactly these roots, and its eigenvectors.
    apart = (near - poles[:, None]) + at
    gaps = poles - poles[:, None]
    np.fill_diagonal(gaps, 1)
    refined = np.copysign(np.sqrt(np.abs((apart / gaps).prod(axis=1))), part)
    turned = refined[:, None] / -apart
    turned /= np.sqrt((turned * turned).sum(axis=0))
    vectors[:, live] = vectors[:, live] @ turned
    values = values.copy()
    values[live] = near + at
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum:
    """Count, mean and eigendecomposition of the scatter (sum of centred outer products) of vectors."""

    def __init__(self, n: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray) -> None:
        self.n, self.mean, self.values, self.vectors = n, mean, values, vectors

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def join(self, other: Spectrum) -> None:
        """Add what ``other`` holds: its eigenvectors one by one, then the distance of the means."""
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                self.values, self.vectors = rank_one_update(self.values, self.vectors, np.sqrt(value) * vector)
        self._move(other.n, other.mean)

    def add(self, x: np.ndarray) -> None:
        self._move(1, x)

    def _move(self, n: int, mean: np.ndarray) -> None:
        total, apart = self.n + n, mean - self.mean
        if self.n and n:
            self.values, self.vectors = rank_one_update(self.values, self.vectors, np.sqrt(self.n * n / total) * apart)
        self.mean = self.mean + apart * (n / total)
        self.n = total

    def batch(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"n": [self.n], "mean": [self.mean.tolist()], "eigenvalues": [self.values.tolist()],
                                           "eigenvectors": [self.vectors.ravel().tolist()]})

    @classmethod
    def read(cls, n: int, mean: list, values: list, vectors: list) -> Spectrum:
        return cls(n, np.array(mean), np.array(values), np.array(vectors).reshape(len(values), -1))


def joined_spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all ``vectors`` (a column of integer arrays), joined in rounds of ``FAN_IN`` at most."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            for x in table_of(batch.column(0), size).astype(float):
                spectrum.add(x)
        if spectrum.n:
            yield spectrum.batch()

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = Spectrum.empty(size)
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                spectrum.join(Spectrum.read(*row))
        if spectrum.n:
            yield spectrum.batch()

    parts = stored(spread(vectors).mapInArrow(read, SPECTRUM), "spectra")
    while (n := parts.count()) > 1:
        parts = stored(parts.repartition(-(-n // FAN_IN)).mapInArrow(join, SPECTRUM), "spectra")
    return Spectrum.read(*parts.first())


def summed(vectors: DataFrame, size: int, sums_of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all vectors of what ``sums_of`` returns for a table of some of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = sums_of(table_of(batch.column(0), size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(total.size, dtype=np.int32)), "value": pa.array(total.ravel())})

    rows = vectors.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).collect()
    return np.array([r["value"] for r in sorted(rows)])


def whitened_components(vectors: DataFrame, components: int = 4) -> DataFrame:
    """Return vec_id, component, n, deviation, whitened, explained and identity_error.

    ``vectors`` has vec_id and terms (array<bigint>, null where a row takes no
    part); other columns are left out. The covariance is that of the ``n`` different
    vectors, however often each one occurs. Components are its eigenvectors, numbered from 1 by falling
    eigenvalue; each one's largest entry is positive. Every row has its own vector projected on them, scaled to a
    variance of 1. ``deviation`` is the squared distance of n times the vector from
    the sum of all, exact, or null where 64 bits can't hold it. ``explained`` is the component's
    share of the variance and ``identity_error`` the largest entry by which the
    covariance of the whitened vectors differs from the identity.

    Shorter vectors are filled up with zeros. A component without variance has a
    null in ``whitened``; vectors of fewer dimensions than ``components`` have
    fewer components. Sums over a dimension must fit in 64 bits. The number of dimensions must allow a square matrix of
    them in memory.
    """
    rows = vectors.where("terms is not null").select("vec_id", "terms")
    result = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    size = rows.agg(F.max(F.size("terms"))).first()[0]
    if not size:
        return vectors.sparkSession.createDataFrame([], result)
    filled = F.concat("terms", F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("terms")))
    different = stored(rows.select(filled.alias("terms")).distinct(), "different-vectors")
    n = different.count()
    sums = summed(different, size, lambda x: x.sum(axis=0), "long")
    mean = sums / n

    basis, _ = np.linalg.qr(joined_spectrum(different, size).vectors)

    def scatter(x: np.ndarray) -> np.ndarray:
        projected = (x - mean) @ basis
        return projected.T @ projected

    covariance = summed(different, size, scatter).reshape(size, size) / n
    values, turns = np.linalg.eigh((covariance + covariance.T) / 2)
    values, turns = values[::-1][:components], turns[:, ::-1][:, :components]
    variance = np.trace(covariance)
    axes = basis @ turns
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    varied = values > 1e-13 * max(variance, 1e-300)
    scaled = axes[:, varied] / np.sqrt(values[varied])

    error = None
    if used := int(varied.sum()):
        centre = summed(different, size, lambda x: ((x - mean) @ scaled).sum(axis=0)) / n

        def spread_out(x: np.ndarray) -> np.ndarray:
            centred = (x - mean) @ scaled - centre
            return centred.T @ centred

        error = float(np.abs(summed(different, size, spread_out).reshape(used, used) / n - np.eye(used)).max())
    explained = [float(v / variance) if variance > 0 else None for v in values]

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(explained)
        for batch in batches:
            x = table_of(batch.column(1), size)
            whitened = np.full((len(x), k), np.nan)
            whitened[:, varied] = (x - mean) @ scaled
            reach = n * max(int(x.max(initial=0)), -int(x.min(initial=0))) + int(np.abs(sums).max())
            if size * reach * reach < 2**63:
                deviation = ((n * x - sums) ** 2).sum(axis=1).tolist()
            else:
                exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
                deviation = [d if d < 2**63 else None for d in exact]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), k))), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array([n] * (k * len(x)), pa.int64()), pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), k))),
                 pa.array(whitened.ravel(), from_pandas=True), pa.array(explained * len(x), pa.float64()),
                 pa.array([error] * (k * len(x)), pa.float64())],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(whiten, result)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first four whitened components of every embedding, its entries taken as 256ths."""
    vectors = load_table(spark, data_dir, "embeddings")
    return whitened_components(vectors.select("vec_id", scaled_terms(F.col("embedding"), 256).alias("terms")))
