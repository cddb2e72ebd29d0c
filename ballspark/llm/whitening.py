"""PCA whitening of embeddings: centre them, project onto the principal components and scale to unit variance.

Values are first quantized to integers. The covariance is then accumulated exactly (see ``scatter``) and centred
in integer arithmetic, so the only rounding before the eigendecomposition is the final conversion to floats.

A vector is *valid* if it matches the model's dimension and all its values are finite and fit in 64 bits after
quantization. Rows with invalid vectors, including null and empty ones, are always dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ballspark.arguments import require_integer
from ballspark.functions.vectors import is_finite_vector
from ballspark.kernels.arrays import iter_blocks, to_axes, to_vectors
from ballspark.llm.documents import with_struct_fields
from ballspark.llm.scatter import exact_moments

# The covariance matrix is collected to the driver, so its dimension is capped.
MAX_DIMENSION = 4096
DECIMAL_DIGITS = 38


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a value c, cast to double, to the integer ``floor(scale * c) + offset``."""

    scale: int = 1024
    offset: int = 0

    def __post_init__(self):
        require_integer("scale", self.scale, 1)
        require_integer("offset", self.offset)

    def integers(self, values: np.ndarray) -> np.ndarray:
        """Quantize the values of valid vectors."""
        return (
            np.floor(values.astype(np.float64) * self.scale).astype(np.int64)
            + self.offset
        )

    def holds(self, vector: Column) -> Column:
        """Check that a vector is non-empty and that all its values are finite and fit in 64 bits when quantized."""
        max_abs = F.greatest(
            F.array_max(vector).cast("double"), -F.array_min(vector).cast("double")
        )
        return is_finite_vector(vector) & (
            max_abs * self.scale + abs(self.offset) < float(2**63)
        )


DEFAULT_GRID = QuantizationGrid()


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening model.

    Attributes:
        count: the number of training vectors.
        sums: the per-dimension sums of the quantized vectors, as Python integers.
        components: unit eigenvectors of the covariance matrix, one per row, in descending eigenvalue order.
        variances: the corresponding eigenvalues.
        total_variance: the trace of the covariance matrix.
    """

    grid: QuantizationGrid
    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def apply(self, axes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the whitened coordinates and exact sum of ``(count * x - sums) ** 2`` for each vector in a block."""
        floor_mean = self.sums // self.count
        remainder = self.sums % self.count
        quantized = self.grid.integers(axes)
        max_delta = np.abs(
            [quantized.min(axis=1) - floor_mean, quantized.max(axis=1) - floor_mean]
        ).max()
        exact_dtype = (
            np.int64
            if len(axes) * max_delta * max(max_delta, self.count) < 2**63
            else object
        )
        deltas = quantized.astype(exact_dtype) - floor_mean.astype(exact_dtype)[:, None]
        centred = (
            deltas.astype(np.float64)
            - (remainder / self.count).astype(np.float64)[:, None]
        )
        squared_norms = (deltas * deltas).sum(axis=0).astype(object)
        cross_terms = (remainder.astype(exact_dtype) @ deltas).astype(object)
        deviations = (
            self.count**2 * squared_norms
            - 2 * self.count * cross_terms
            + remainder @ remainder
        )
        return self.components @ centred / np.sqrt(self.variances)[:, None], deviations


def fit_whitening(
    vectors: DataFrame,
    components: int,
    column: str = "embedding",
    dimension: int | None = None,
    grid: QuantizationGrid = DEFAULT_GRID,
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors in ``column``, including duplicates.

    ``dimension`` defaults to the most common vector length (the largest on ties), which costs an extra scan.
    Zero-variance directions cannot be whitened, so the model has fewer than ``components`` components if the data
    has lower rank, and none for empty input. Each component's sign is chosen so that its largest-magnitude entry
    is positive. For repeated eigenvalues, the eigenspace basis is arbitrary but depends only on the input vectors.
    """
    require_integer("components", components, 1)
    vectors = vectors.select(F.col(column).alias("vector")).filter(
        grid.holds(F.col("vector"))
    )
    if dimension is None:
        length_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        (dimension,) = length_counts.orderBy(F.desc("count"), F.desc("length")).select(
            "length"
        ).first() or (1,)
    require_integer("dimension", dimension, 1)
    if dimension > MAX_DIMENSION:
        raise ValueError(f"dimension must be at most {MAX_DIMENSION}, not {dimension}")
    moments = exact_moments(
        vectors.filter(F.size("vector") == dimension), dimension, grid.integers
    )

    scatter = moments.scatter()
    divisor = max(moments.count, 1) ** 2
    variances, eigenvectors = np.linalg.eigh((scatter / divisor).astype(np.float64))
    above_tolerance = variances > dimension * np.finfo(np.float64).eps * variances[-1]
    top_indices = np.flatnonzero(above_tolerance)[::-1][:components]
    eigenvectors = eigenvectors.T[top_indices]
    eigenvectors *= np.sign(
        np.take_along_axis(
            eigenvectors, np.abs(eigenvectors).argmax(axis=1)[:, None], axis=1
        )
    )
    return WhiteningModel(
        grid,
        moments.count,
        moments.sums,
        eigenvectors,
        variances[top_indices],
        scatter.trace() / divisor,
    )


def whiten(
    vectors: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Keep the rows with a valid vector, and add ``whitened`` (one value per component) and ``deviation``.

    ``deviation`` is the quantized vector's squared distance from the mean, multiplied by ``count ** 2`` to make it
    an exact integer; it is null if it exceeds 38 digits. A model fitted on empty input returns no rows. Duplicate
    rows are preserved, and other columns pass through unless a new column of the same name overwrites them.
    """

    @F.arrow_udf(f"whitened array<double>, deviation decimal({DECIMAL_DIGITS}, 0)")
    def project(batch: pa.Array) -> pa.Array:
        whitened, deviations = model.apply(to_axes(batch))
        decimals = [
            Decimal(value) if value < 10**DECIMAL_DIGITS else None
            for value in deviations
        ]
        fields = [
            to_vectors(whitened),
            pa.array(decimals, pa.decimal128(DECIMAL_DIGITS)),
        ]
        return pa.StructArray.from_arrays(fields, ["whitened", "deviation"])

    vector = F.col(column)
    is_valid = (
        model.grid.holds(vector)
        & (F.size(vector) == len(model.sums))
        & F.lit(model.count > 0)
    )
    return with_struct_fields(vectors.filter(is_valid), project(vector))


def identity_error(whitened: DataFrame, model: WhiteningModel) -> float:
    """Return the maximum absolute difference between the covariance of ``whitened`` and the identity matrix.

    This measures rounding error on the training vectors, and drift on any others. Empty input returns 0.
    """
    gram_size = len(model.variances) + 1

    def accumulate_gram_matrix(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_gram = np.zeros((gram_size, gram_size))
        for block in iter_blocks(batches):
            augmented = np.vstack([np.ones(block.num_rows), to_axes(block["whitened"])])
            partial_gram += augmented @ augmented.T
        yield pa.record_batch(
            {"cell": np.arange(partial_gram.size), "product": partial_gram.ravel()}
        )

    partial_sums = (
        whitened.select("whitened")
        .filter(F.size("whitened") > 0)
        .mapInArrow(accumulate_gram_matrix, "cell long, product double")
    )
    cells, sums = partial_sums.groupBy("cell").sum("product").toArrow().columns
    gram = np.zeros((gram_size, gram_size))
    gram.flat[cells.to_numpy()] = sums.to_numpy()
    if not gram[0, 0]:
        return 0.0
    moments = gram / gram[0, 0]
    return float(
        np.abs(
            moments[1:, 1:]
            - np.outer(moments[0, 1:], moments[0, 1:])
            - np.eye(gram_size - 1)
        ).max()
    )
