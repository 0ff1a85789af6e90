"""Whitening of vectors along the principal components of their covariance.

The components come from spectral divide and conquer: the polar decomposition
of the shifted covariance tells the subspace of eigenvalues above the shift
from that below, and each part is split again until single components remain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epitally.session import table_path

EPS = float(np.finfo(np.float64).eps)
#: Vectors are put on a whole-number grid, so that sums are exact whatever the partitioning.
GRID, ORIGIN = 64, 1_000_000
#: Entries of this size or more do not fit the grid.
TOO_LARGE = float(1 << 40)
#: Partial matrices that one task adds up at a time.
FAN_IN = 64


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix, by the dynamically weighted Halley iteration.

    Every step is a QR decomposition, so no inverse of an ill-conditioned
    matrix is formed; seven steps reach double precision.
    """
    x = matrix / np.linalg.norm(matrix)
    unit, low = np.eye(len(x)), EPS
    for _ in range(20):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square**2)
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, unit]))
        new = b / c * x + (a - b / c) / np.sqrt(c) * q[:len(x)] @ q[len(x):].T
        low = min(1.0, low * (a + b * square) / (1 + c * square))
        moved, x = np.linalg.norm(new - x), new
        if 1 - low < 10 * EPS and moved < EPS ** (1 / 3):
            break
    return x


def _split(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the subspaces above and below a shift, or None if no shift parts them."""
    size = len(matrix)
    unit, diagonal = np.eye(size), np.diag(matrix)
    middle = diagonal.mean()
    spread = np.linalg.norm(matrix - middle * unit) / size**0.5
    for shift in (np.median(diagonal), *(middle + step * spread for step in (0, 0.01, -0.01, 0.1, -0.1, 0.5, -0.5))):
        projector = (polar_factor(matrix - shift * unit) + unit) / 2
        above = round(np.trace(projector))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            basis = np.random.default_rng(size).standard_normal((size, above))
            for _ in range(2):
                basis, _ = np.linalg.qr(projector @ basis)
            full, _ = np.linalg.qr(basis, mode="complete")
            return full[:, :above], full[:, above:]
    return None


def principal_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Only subspaces that can hold a wanted component are split further.
    """
    noise = EPS * np.linalg.norm(matrix)

    def descend(block: np.ndarray, basis: np.ndarray, wanted: int) -> list[np.ndarray]:
        parts = None
        if len(block) > 1 and np.abs(block - np.diag(np.diag(block))).max() > noise:
            parts = _split(block)
        if parts is None:
            return [basis[:, i] for i in np.argsort(-np.diag(block), kind="stable")[:wanted]]
        found = []
        for part in parts:
            if len(found) < wanted:
                inner = part.T @ block @ part
                found += descend((inner + inner.T) / 2, basis @ part, wanted - len(found))
        return found

    columns = np.stack(descend(matrix, np.eye(len(matrix)), min(most, len(matrix))), axis=1)
    values = np.einsum("ij,ik,kj->j", columns, matrix, columns)
    order = np.argsort(-values, kind="stable")
    return values[order], columns[:, order]


def _on_grid(batch: pa.RecordBatch, width: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Usable rows of each vector width, or of one, with their vectors as whole numbers."""
    lists = batch.column("embedding")
    widths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(widths) if width is None else [width]:
        rows = batch.take(pa.array(np.flatnonzero((widths == size) & (size > 0))))
        if rows.num_rows:
            entries = pc.fill_null(rows.column("embedding").flatten().cast(pa.float64()), np.nan)
            matrix = entries.to_numpy(zero_copy_only=False).reshape(-1, size)
            sound = (np.abs(matrix) < TOO_LARGE).all(axis=1)
            yield rows.filter(pa.array(sound)), np.floor(GRID * matrix[sound]).astype(np.int64) + ORIGIN


def _moments(vectors: DataFrame, points: Callable[[pa.RecordBatch], Iterator[np.ndarray]], width: int) -> np.ndarray:
    """The sum of the outer products of all points, and below it the sum of the points.

    Each task adds up its own rows, then tasks add up the matrices row by row.
    """
    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        for batch in batches:
            for rows in points(batch):
                total[:-1] += rows.T @ rows
                total[-1] += rows.sum(axis=0)
        task = np.full(width + 1, TaskContext.get().partitionId() // FAN_IN)
        yield pa.RecordBatch.from_pydict({"line": np.arange(width + 1), "task": task, "sums": list(total)})

    def add(table: pa.Table) -> pa.Table:
        sums = np.stack(table.column("sums").to_numpy()).sum(axis=0)
        return pa.table({"line": table.column("line")[:1], "task": pa.array([0]), "sums": [sums]})

    kind = "line long, task long, sums array<double>"
    partial = vectors.mapInArrow(gather, kind).groupBy("line", "task").applyInArrow(add, kind)
    lines = partial.groupBy("line").applyInArrow(add, kind).collect()
    return np.array([row["sums"] for row in sorted(lines, key=lambda row: row["line"])]).reshape(len(lines), width)


@dataclass(frozen=True)
class Whitening:
    """How vectors of one width are centred, turned and scaled.

    ``directions`` has one column per component, ``values`` the variance along
    each, ``variance`` that of all dimensions together.
    """

    rows: int
    sums: np.ndarray
    directions: np.ndarray
    values: np.ndarray
    variance: float

    @property
    def width(self) -> int:
        return len(self.sums)

    def apply(self, grid: np.ndarray) -> np.ndarray:
        # Whole numbers are centred before they are divided, so nothing is lost to their common size.
        return self.centred(grid) @ self.directions / np.sqrt(self.values)

    def centred(self, grid: np.ndarray) -> np.ndarray:
        whole, rest = np.divmod(self.sums, self.rows)
        return (grid - whole) - rest / self.rows


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit the first principal components of all usable vectors; None if there is no usable vector.

    Usable vectors are not null or empty and hold finite numbers only.  If widths
    differ, the most frequent one counts, the larger of two.  Components without
    variance are left out, as nothing can be scaled to one along them.
    """
    def gather(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[int, np.ndarray]] = {}
        for batch in batches:
            for _, grid in _on_grid(batch):
                rows, sums = found.get(grid.shape[1], (0, 0))
                found[grid.shape[1]] = rows + len(grid), sums + grid.sum(axis=0)
        for width, (rows, sums) in found.items():
            yield pa.RecordBatch.from_pydict({"width": [width], "n": [rows], "sums": [sums]})

    lists = vectors.select("embedding")
    totals = lists.mapInArrow(gather, "width long, n long, sums array<long>").select(
        "width", "n", F.posexplode("sums").alias("place", "part"))
    totals = totals.groupBy("width", "place").agg(F.sum("n").alias("n"), F.sum("part").alias("total"))
    best = totals.where("n > 0 and place = 0").orderBy(F.desc("n"), F.desc("width")).first()
    if best is None:
        return None
    width, rows = best["width"], best["n"]
    sums = np.array([row["total"] for row in totals.where(F.col("width") == width).orderBy("place").collect()])
    centre = Whitening(rows, sums, np.eye(width), np.ones(width), 0.0)
    moments = _moments(lists, lambda batch: (centre.centred(grid) for _, grid in _on_grid(batch, width)), width)
    covariance = moments[:-1] / rows
    values, directions = principal_components((covariance + covariance.T) / 2, components)
    spread = values > width * EPS * max(values[0], 0.0)
    return Whitening(rows, sums, directions[:, spread], values[spread], float(np.trace(covariance)))


def whitened(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """Every usable vector along the fitted components, each with mean 0 and variance 1 over the fitted rows.

    Returns ``vec_id``, ``whitened`` (one double per component) and
    ``deviation``: the sum over dimensions of (rows * x - sum)^2 on the grid,
    exact, null where it passes 64 bits.  Null, empty and non-finite vectors and
    those of another width are left out; repeated rows are kept.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def turn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, grid in _on_grid(batch, fit.width):
                # Products wrap at 64 bits, so a sum that fits is exact; the double tells whether it does.
                exact = ((fit.rows * grid - fit.sums) ** 2).sum(axis=1)
                fits = (fit.centred(grid) ** 2).sum(axis=1) * float(fit.rows) ** 2 < 2.0**63 * (1 - 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("vec_id"), pa.array(list(fit.apply(grid)), pa.list_(pa.float64())),
                     pa.array(exact, mask=~fits)], names=["vec_id", "whitened", "deviation"])

    return vectors.select("vec_id", "embedding").mapInArrow(
        turn, f"vec_id {kind}, whitened array<double>, deviation long")


def identity_error(vectors: DataFrame, fit: Whitening) -> float:
    """The largest entry by which the whitened vectors' own covariance differs from the identity."""
    size = len(fit.values)
    moments = _moments(vectors.select("embedding"),
                       lambda batch: (fit.apply(grid) for _, grid in _on_grid(batch, fit.width)), size) / fit.rows
    return float(np.abs(moments[:-1] - np.outer(moments[-1], moments[-1]) - np.eye(size)).max(initial=0.0))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their first 32 principal components, one row per vector and component."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    fit = fit_whitening(vectors)
    if fit is None or not len(fit.values):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    shares = F.array(*(F.lit(float(value / fit.variance)) for value in fit.values))
    return whitened(vectors, fit).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.rows).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(identity_error(vectors, fit)).alias("identity_error"))
