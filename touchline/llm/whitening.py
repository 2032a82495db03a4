"""PCA whitening of embeddings on their leading components, without materializing the covariance matrix."""

import logging
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    get,
    lit,
    posexplode,
    size,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, IntegralType

from touchline.llm.batches import Batches, to_matrix, get_bytes_and_offsets
from touchline.llm.eigenpairs import compute_leading_eigenpairs
from touchline.llm.frames import is_finite_vector
from touchline.runtime import materialize_iteration_state

log = logging.getLogger(__name__)

# Maximum number of values a task multiplies at once, and minimum number that justifies a separate task.
SLICE_VALUES = 1 << 20
TASK_VALUES = 1 << 19
# Variance below this fraction of the largest is rounding noise and cannot be whitened.
NOISE_TOLERANCE = 1e-11


class Whitening(NamedTuple):
    """A fitted transform from vectors to uncorrelated, unit-variance coordinates.

    The mean is stored as `origin` plus `shift` to preserve precision for vectors far from zero. `identity_error` is
    the largest absolute entry of the whitened covariance minus the identity, measured over all `n` fitted vectors.
    """

    n: int
    origin: np.ndarray
    shift: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    def explained(self) -> list[float]:
        """Return the explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Project the rows of a matrix to whitened coordinates."""
        return (
            (vectors - self.origin - self.shift)
            @ self.components
            / np.sqrt(self.variances)
        )

    def whiten(self, vector_col: str = "embedding") -> Column:
        """Whiten a vector column, returning null for vectors that fail `is_finite_vector`.

        Vectors are truncated or padded to the fitted length.
        """

        def whiten(vectors: pa.Array) -> pa.Array:
            return _to_list_array(
                self.project(to_matrix(vectors, len(self.origin))), vectors.is_null()
            )

        return arrow_udf(whiten, ArrayType(DoubleType()))(
            when(is_finite_vector(vector_col), col(vector_col))
        )


def distinct_vectors(
    embeddings: DataFrame, vector_col: str = "embedding", grid: "Grid | None" = None
) -> "VectorTable":
    """Zero-pad valid vectors to the maximum length, deduplicate them and materialize them for repeated passes.

    If `grid` is given, vectors are quantized to it before deduplication.
    """
    valid_df = embeddings.select(col(vector_col).alias("vector")).filter(
        is_finite_vector("vector")
    )
    width = valid_df.agg(F.max(size("vector"))).first()[0] or 0
    dtype = (
        np.int64
        if grid
        or isinstance(valid_df.schema["vector"].dataType.elementType, IntegralType)
        else np.float64
    )

    @arrow_udf(BinaryType())
    def pack(vectors: pa.Array) -> pa.Array:
        matrix = (
            grid.points(vectors, width) if grid else to_matrix(vectors, width, dtype)
        )
        # Adding zero turns -0.0 into 0.0, so that equal vectors have equal bytes.
        data = pa.py_buffer((matrix + 0).tobytes())
        offsets = pa.py_buffer(
            np.arange(len(vectors) + 1, dtype=np.int32) * (8 * width)
        )
        return pa.Array.from_buffers(pa.binary(), len(vectors), [None, offsets, data])

    observation = Observation()
    table = materialize_iteration_state(
        valid_df.select(pack("vector").alias("vector"))
        .distinct()
        .observe(observation, count("*"))
    )
    (n,) = observation.get.values()
    return VectorTable(
        table.coalesce(max(1, n * width // TASK_VALUES)), n, width, dtype
    )


class Grid(NamedTuple):
    """An integer quantization grid, floor(scale * entry) + offset. Scaled entries beyond 62 bits are clipped."""

    scale: int
    offset: int

    def points(self, vectors: pa.Array, width: int) -> np.ndarray:
        """Zero-pad the vectors to `width` and quantize them to a matrix of grid points."""
        limit = 2.0**62 / self.scale
        return (
            np.floor(
                np.clip(to_matrix(vectors, width), -limit, limit) * self.scale
            ).astype(np.int64)
            + self.offset
        )


class VectorTable(NamedTuple):
    """A table of `n` vectors, each packing `width` numbers into a binary `vector` column.

    Packing transfers a vector to a task in a single copy rather than element by element.
    """

    table: DataFrame
    n: int
    width: int
    dtype: type

    def sum_of(self, agg_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply `agg_fn` to slices of rows and return the flattened sum of the results, in a single pass.

        Each task emits one partial sum. These are aggregated by slot in a shuffle, so only the total is collected.
        """
        width = self.width
        dtype = self.dtype
        step = max(1, SLICE_VALUES // self.width)

        def sum_partition(batches: Batches) -> Batches:
            chunks = (
                batch["vector"].slice(start, step)
                for batch in batches
                for start in range(0, len(batch), step)
            )
            matrices = (
                get_bytes_and_offsets(chunk)[0].view(dtype).reshape(-1, width)
                for chunk in chunks
            )
            total = np.ravel(sum(map(agg_fn, matrices))).astype(float)
            yield pa.record_batch(
                [np.arange(len(total)), total], names=["slot", "value"]
            )

        sums = (
            self.table.mapInArrow(sum_partition, "slot long, value double")
            .groupBy("slot")
            .agg(F.sum("value"))
        )
        return sums.toArrow().sort_by("slot")[1].to_numpy()

    def mean_of(self, agg_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Compute `sum_of` over the rows cast to doubles, divided by `n`."""
        return self.sum_of(lambda rows: agg_fn(rows.astype(float, copy=False))) / self.n

    def exact_sums(self) -> list[int]:
        """Sum integer vectors per dimension. Values are added byte by byte to avoid rounding and overflow."""
        if not self.width:
            return []
        int64_min = -(1 << 63)
        byte_sums = self.sum_of(
            lambda rows: (rows ^ int64_min).astype("<i8").view(np.uint8).sum(axis=0)
        ).reshape(-1, 8)
        return [
            self.n * int64_min + sum(int(total) << 8 * i for i, total in enumerate(row))
            for row in byte_sums
        ]


def fit_whitening(
    vectors: VectorTable, components: int = 16, tolerance: float = 1e-13
) -> Whitening:
    """Fit the leading `components` on the output of `distinct_vectors`, using the population covariance (divisor n).

    Each pass centres the rows X and then sums Xᵀ(XQ) for a tall, skinny block Q, so memory is linear rather than
    quadratic in the width. The fit converges once every residual is within `tolerance` relative to the largest
    variance. Each component's sign is chosen so its largest entry is positive. Equal variances get an arbitrary
    orthonormal basis of their eigenspace. Zero-variance directions are dropped, so fewer than two vectors yield no
    components.
    """
    n, width = vectors.n, vectors.width
    if n < 2:
        return Whitening(
            n, np.zeros(width), np.zeros(width), np.zeros((width, 0)), np.zeros(0), 1.0
        )

    origin = vectors.mean_of(lambda rows: rows.sum(axis=0))
    moments = vectors.mean_of(
        lambda rows: np.append(
            (rows - origin).sum(axis=0), np.square(rows - origin).sum()
        )
    )
    shift = moments[:-1]
    total_variance = moments[-1] - moments[:-1] @ moments[:-1]

    def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
        def compute_partial_product(rows: np.ndarray) -> np.ndarray:
            centred = rows - origin - shift
            return centred.T @ (centred @ block)

        return vectors.mean_of(compute_partial_product).reshape(block.shape)

    eigenpairs = compute_leading_eigenpairs(
        multiply_by_covariance, width, components, tolerance
    )
    above_noise = eigenpairs.values > NOISE_TOLERANCE * eigenpairs.values[0]
    model = Whitening(
        n,
        origin,
        shift,
        eigenpairs.vectors[:, above_noise],
        eigenpairs.values[above_noise],
        total_variance,
    )

    def compute_scatter(rows: np.ndarray) -> np.ndarray:
        whitened = model.project(rows)
        return whitened.T @ whitened

    error = (
        float(
            np.abs(
                vectors.mean_of(compute_scatter) - np.eye(above_noise.sum()).ravel()
            ).max()
        )
        if above_noise.any()
        else 0.0
    )
    log.info(
        "Whitening: %d passes, residual %.1e, identity error %.1e",
        eigenpairs.passes,
        eigenpairs.residuals.max(),
        error,
    )
    return model._replace(identity_error=error)


def whiten_embeddings(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Replace each `embedding` with its whitened coordinates, using a model fitted on the distinct vectors.

    All rows, including duplicates, and other columns are preserved. A vector that is null or contains a null or
    non-finite entry becomes null. Empty or shorter vectors are zero-padded. An empty input returns no rows.
    """
    return embeddings.withColumn(
        "embedding", fit_whitening(distinct_vectors(embeddings), components).whiten()
    )


def whitening_report(
    embeddings: DataFrame, components: int = 16, scale: int = 64, offset: int = 10**6
) -> DataFrame:
    """Whiten embeddings quantized to x = floor(scale * entry) + offset, so the centring can be verified exactly.

    Returns the `whitened` value for each valid (`vec_id`, `embedding`) row and 1-based `component`. Given n distinct
    quantized vectors with sum S, `deviation` is the sum of (n * x - S)², or null if it overflows 64 bits.
    See `Whitening` for `explained` and `identity_error`. Rows are handled as in `whiten_embeddings`, except that
    invalid vectors are dropped. Entries outside the grid's 62-bit range are clipped.
    """
    grid = Grid(scale, offset)
    vectors = distinct_vectors(embeddings, grid=grid)
    model = fit_whitening(vectors, components)
    sums = vectors.exact_sums()

    @arrow_udf("deviation long, coordinates array<double>")
    def compute_report_fields(embedding: pa.Array) -> pa.Array:
        points = grid.points(embedding, len(sums))
        fields = _exact_squared_deviations(points, model.n, sums), _to_list_array(
            model.project(points)
        )
        return pa.StructArray.from_arrays(fields, ["deviation", "coordinates"])

    whitened = (
        embeddings.filter(is_finite_vector())
        .select("vec_id", compute_report_fields("embedding").alias("own"))
        .select("*", "own.*")
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("coordinates").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained()).cast("array<double>"), "place").alias("explained"),
        lit(model.identity_error).alias("identity_error"),
    )


def _exact_squared_deviations(points: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Return the exact sum of (n * x - S)² for each row x, or null if it overflows 64 bits."""
    quotients, remainders = (
        np.array([divmod(total, n)[i] for total in sums], np.int64) for i in (0, 1)
    )
    deltas = points - quotients
    overflows = np.square(deltas * float(n) - remainders).sum(axis=1) >= 2.0**63 * (
        1 - 1e-9
    )
    return pa.array(np.square(deltas * n - remainders).sum(axis=1), mask=overflows)


def _to_list_array(matrix: np.ndarray, is_null: pa.Array | None = None) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=is_null)
