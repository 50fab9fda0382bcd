"""Whitening of embeddings by incremental eigendecomposition.

Every task keeps the eigenvectors and eigenvalues of the vectors that it has read, and
updates them for each new vector: its centred part adds a matrix of rank one, so the
new eigenvalues solve a secular equation with one root between each two old ones.
Vectors that hardly change an eigenvalue, and pairs of equal eigenvalues, are deflated.
The spectra of the tasks are combined in a tree, again by rank-one updates, so no task
and not the driver ever holds more than a few of them.

The combined basis is exact up to rounding.  A last pass over all vectors removes that
error too: it projects the covariance on the basis (Rayleigh-Ritz) and solves what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.tables import stored

#: Vectors that one task takes in, one after another.
ROWS_PER_TASK = 5_000

#: Spectra that are combined at once.
FAN_IN = 16

#: Eigenvalues below this share of the total count as zero, as rounding can make them.
NO_VARIANCE = 1e-12

_EPS = np.finfo(float).eps
_SPECTRUM = "part long, n long, sums array<{kind}>, basis array<double>, spectrum array<double>"


@dataclass
class Whitening:
    """``n`` vectors with the sums ``sums`` by dimension; eigenvectors (columns) and eigenvalues of their covariance, and its trace."""

    n: int
    sums: list
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])


def secular_roots(d: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Distance of each eigenvalue of ``diag(d) + z zT`` from its ``d``, which ascend strictly; no ``z`` is 0.

    Both sides of a root are fitted by a simple pole each, which gives the next guess;
    a guess outside the known bounds is replaced by their middle.
    """
    squares, apart = (z * z)[:, None], d[:, None] - d[None, :]
    below = np.triu(np.ones_like(apart))
    gap = np.append(np.diff(d), z @ z)
    low, high = np.zeros_like(d), gap.copy()
    root = gap / 2
    for _ in range(60):
        distance = apart - root
        terms = squares / distance
        slopes = terms / distance
        value, slope = 1 + terms.sum(0), slopes.sum(0)
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        left, right, left_slope = -root, gap - root, (slopes * below).sum(0)
        a = (left + right) * value - left * right * slope
        b = left * right * value
        c = value - left * left_slope - right * np.maximum(slope - left_slope, 0)
        with np.errstate(all="ignore"):
            spread = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
            step = np.where(a <= 0, (a - spread) / (2 * c), 2 * b / (a + spread))
            step[-1] = left[-1] + left[-1] ** 2 * slope[-1] / (value[-1] - left[-1] * slope[-1])
        guess = root + step
        guess = np.where((guess > low) & (guess < high), guess, (low + high) / 2)
        exact = np.abs(value) <= 8 * _EPS * (1 + np.abs(terms).sum(0))
        if exact.all():
            break
        root = np.where(exact, root, guess)
    return root


def add_rank_one(basis: np.ndarray, spectrum: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvectors and ascending eigenvalues of ``basis diag(spectrum) basisT + v vT``."""
    size = np.sqrt(v @ v)
    if size == 0:
        return basis, spectrum
    z = v @ basis
    if basis.shape[1] < len(v):
        rest = v - basis @ z
        more = rest @ basis
        rest, z = rest - basis @ more, z + more
        new = np.sqrt(rest @ rest)
        if new > 1e-10 * size:
            basis, spectrum, z = np.column_stack((rest / new, basis)), np.append(0.0, spectrum), np.append(new, z)
    tiny = 8 * _EPS * (spectrum[-1] + size * size)
    for i in np.flatnonzero(np.diff(spectrum) <= tiny):
        both = np.hypot(z[i], z[i + 1])
        if both > 0:
            turn = np.array([[z[i + 1], z[i]], [-z[i], z[i + 1]]]) / both
            basis = basis.copy()
            basis[:, i:i + 2] = basis[:, i:i + 2] @ turn
            z[i], z[i + 1] = 0, both
    live = np.abs(z) * size > tiny
    d, z = spectrum[live], z[live]
    if not len(d):
        return basis, spectrum
    root = secular_roots(d, z)
    apart = d[:, None] - d[None, :]
    distance = apart - root
    np.fill_diagonal(apart, -1)
    # The z for which these roots are exact: with it, eigenvectors stay orthogonal even where roots are close.
    exact = np.copysign(np.sqrt(np.abs(np.prod(distance / apart, axis=1))), z)
    turn = exact[:, None] / distance
    turn /= np.sqrt((turn * turn).sum(0))
    if live.all():
        return basis @ turn, d + root
    basis, spectrum = basis.copy(), spectrum.copy()
    basis[:, live], spectrum[live] = basis[:, live] @ turn, d + root
    order = np.argsort(spectrum, kind="stable")
    return basis[:, order], spectrum[order]


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def _row(part: int, n: int, sums: np.ndarray, basis: np.ndarray, spectrum: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "n": [n], "sums": [sums], "basis": [basis.ravel()], "spectrum": [spectrum]})


def _task_spectrum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One spectrum for all vectors of a task."""
    n = part = 0
    for batch in batches:
        vectors = _stacked(batch["vector"])
        if not n:
            part, sums, mean = int(batch["part"].iloc[0]), np.zeros_like(vectors[0]), np.zeros(vectors.shape[1])
            basis, spectrum = np.empty((vectors.shape[1], 0)), np.empty(0)
        for x in vectors:
            v = x - mean
            if n:
                basis, spectrum = add_rank_one(basis, spectrum, v * np.sqrt(n / (n + 1)))
            n += 1
            mean = mean + v / n
        sums = sums + vectors.sum(0)
    if n:
        yield _row(part, n, sums, basis, spectrum)


def _combined(spectra: pd.DataFrame) -> pd.DataFrame:
    """One spectrum for several, taken in by task number."""
    n = 0
    for row in spectra.sort_values("part").itertuples():
        other = np.asarray(row.basis).reshape(len(row.sums), -1)
        if not n:
            part, n, sums, basis, spectrum = row.part, row.n, np.asarray(row.sums), other, np.asarray(row.spectrum)
            continue
        between = np.asarray(row.sums) / row.n - sums / n
        basis, spectrum = add_rank_one(basis, spectrum, between * np.sqrt(n * row.n / (n + row.n)))
        for direction, value in zip(other.T, row.spectrum):
            basis, spectrum = add_rank_one(basis, spectrum, direction * np.sqrt(value))
        n, sums = n + row.n, sums + np.asarray(row.sums)
    return _row(part // FAN_IN, n, sums, basis, spectrum)


def _covariance(vectors: DataFrame, n: int, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors' coordinates in ``basis``; tasks send sums of products, which are added by cell."""
    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            at = (_stacked(batch["vector"]) - mean) @ basis
            total = total + at.T @ at
        if np.ndim(total):
            yield pd.DataFrame({"cell": np.arange(total.size), "total": total.ravel()})

    size = basis.shape[1]
    cells = vectors.select("vector").mapInPandas(products, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).toPandas()
    matrix = np.zeros(size * size)
    matrix[cells["cell"].to_numpy()] = cells["total"].to_numpy() / n
    return matrix.reshape(size, size)


def usable_vectors(table: DataFrame, column: str) -> DataFrame:
    """``table`` without rows whose vector is null or empty, has null or non-finite entries, or not the commonest length (on ties the greatest)."""
    plain = F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    kept = table.where(plain & (F.size(column) > 0))
    length = kept.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return kept.where(F.size(column) == (length["length"] if length else 0))


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening | None:
    """Mean and leading eigenvectors of all vectors of ``column``, as ``usable_vectors`` leaves them; None if there are none.

    Sums of whole numbers are exact.  Components without variance are left out, so one
    vector, or many equal ones, have no component.
    """
    vectors = vectors.select(F.col(column).alias("vector"))
    kind = "long" if vectors.schema["vector"].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint") else "double"
    vectors = vectors.select(F.col("vector").cast(f"array<{kind}>"))
    tasks = max(1, -(-vectors.count() // ROWS_PER_TASK))
    spectra = vectors.repartition(tasks).withColumn("part", F.spark_partition_id())
    spectra = stored(spectra.mapInPandas(_task_spectrum, _SPECTRUM.format(kind=kind)), "spectra")
    while tasks > 1:
        spectra = stored(spectra.groupBy(F.floor(F.col("part") / FAN_IN)).applyInPandas(_combined, _SPECTRUM.format(kind=kind)), "spectra")
        tasks = -(-tasks // FAN_IN)
    whole = spectra.first()
    if whole is None:
        return None
    model = Whitening(whole["n"], whole["sums"], np.empty((len(whole["sums"]), 0)), np.empty(0), 0.0)
    if not whole["spectrum"]:
        return model
    basis = np.linalg.qr(np.array(whole["basis"]).reshape(len(whole["sums"]), -1))[0]
    projected = _covariance(vectors, model.n, model.mean, basis)
    values, turn = np.linalg.eigh(projected)
    model.trace = float(np.trace(projected))
    leading = [i for i in np.argsort(-values)[:components] if values[i] > NO_VARIANCE * model.trace]
    model.components, model.eigenvalues = basis @ turn[:, leading], values[leading]
    return model


def whitened(vector: Column, model: Whitening) -> Column:
    """Centred coordinates of ``vector`` along the components, each with variance 1: an array of doubles."""
    mean, scaled = model.mean, model.components / np.sqrt(model.eigenvalues)

    @F.pandas_udf("array<double>")
    def project(column: pd.Series) -> pd.Series:
        return pd.Series(list((_stacked(column) - mean) @ scaled)) if len(column) else pd.Series([], dtype=object)

    return project(vector)


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of all whitened vectors is from the identity: the largest difference of an entry."""
    if not len(model.eigenvalues):
        return 0.0
    covariance = _covariance(vectors.select(F.col(column).alias("vector")), model.n, model.mean, model.components / np.sqrt(model.eigenvalues))
    return float(np.abs(covariance - np.eye(len(covariance))).max())
