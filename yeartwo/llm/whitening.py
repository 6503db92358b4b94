"""PCA whitening of embeddings using incremental eigendecomposition.

1. Each task maintains the spectrum of its partition with centred rank-one updates.
2. The partial spectra are merged by tree aggregation, using further rank-one updates.
3. A second pass computes the covariance in the subspace of the leading axes. Its eigenpairs (Rayleigh-Ritz) are the
   result, free of the rounding error accumulated by the updates.

Vectors are never shuffled, and each pass collects only one dimension-by-dimension matrix. A model retains its full
spectrum, so it can be saved and later updated with new vectors without rereading the old ones.

A vector is valid if it has the most common length (the shorter one on a tie) and no null or non-finite entries.
Invalid vectors, including null and empty ones, are ignored when fitting and whitened to null. Rows are not
deduplicated.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    arrow_udf,
    col,
    desc,
    size,
    spark_partition_id,
    when,
)

from yeartwo.errors import YearTwoError
from yeartwo.llm.spectra import Spectrum, iter_blocks

# A block's updates cost O(dimension^4) regardless of its row count, and its memory use is constant.
BLOCK_ROWS = 1 << 18
# A matrix of this dimension takes 128 MB, which bounds the size of collects and broadcasts.
MAX_DIMENSION = 4096

_PARTS_PER_MERGE = 8
_OVERSAMPLING_AXES = 8
# Variance below this fraction of the leading axis's variance is indistinguishable from rounding error.
_MIN_VARIANCE = 1e-11


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    The columns of ``axes`` are unit vectors in descending order of variance, each with its largest-magnitude entry
    positive. Variances are population variances.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    spectrum: Spectrum

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    @property
    def projection(self) -> np.ndarray:
        return self.axes / np.sqrt(self.variances)


def filter_valid_vectors(df: DataFrame, vector_col: str = "embedding") -> DataFrame:
    """Return the rows whose vectors are valid for fitting."""
    return df.where(_is_valid_vector(vector_col, _infer_dimension(df, vector_col)))


def fit_whitening(
    df: DataFrame,
    vector_col: str = "embedding",
    n_axes: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> WhiteningModel:
    """Fit a model to the valid vectors, keeping the top ``n_axes`` principal axes (all by default).

    Zero-variance axes are dropped, so an empty DataFrame or a single point yields none. Axes of equal variance form
    an arbitrary orthonormal basis of their subspace. Each block of ``block_rows`` rows takes one update per
    dimension; with ``block_rows=1`` each row is a separate update. The result is the same either way.
    """
    dimension = _infer_dimension(df, vector_col)
    if not dimension:
        return WhiteningModel(
            0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, Spectrum.empty(0)
        )
    vectors_df = _select_vectors(df, vector_col, dimension)
    return _refine_axes(
        vectors_df,
        _compute_spectrum(vectors_df, dimension, block_rows),
        n_axes or dimension,
    )


def update_whitening(
    model: WhiteningModel,
    df: DataFrame,
    vector_col: str = "embedding",
    n_axes: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> WhiteningModel:
    """Update a model in one pass over ``df``, equivalent to ``fit_whitening`` on the old and new vectors combined.

    Only vectors matching the model's dimension are valid. The old vectors are not reread, so the axes are not refined
    and retain the updates' rounding error. Every axis shifts slightly, so only compare vectors whitened with the same
    model.
    """
    if not model.count:
        return fit_whitening(df, vector_col, n_axes, block_rows)
    dimension = len(model.mean)
    increment = _compute_spectrum(
        _select_vectors(df, vector_col, dimension), dimension, block_rows
    )
    merged = (
        replace(model.spectrum).merge(increment) if increment.count else model.spectrum
    )
    variances = merged.values / merged.count
    full_model = WhiteningModel(
        merged.count,
        merged.mean,
        merged.vectors,
        variances,
        float(variances.sum()),
        merged,
    )
    return _select_top_axes(full_model, n_axes or dimension)


def save_whitening(spark: SparkSession, model: WhiteningModel, path: str) -> None:
    """Write a model to a new Parquet directory, with one row per vector in each part of the model."""
    parts = {
        "totals": [[model.count, model.total_variance]],
        "means": [model.mean, model.spectrum.mean],
        "axes": [model.variances, *model.axes.T],
        "spectrum": [model.spectrum.values, *model.spectrum.vectors.T],
    }
    rows = [
        {"part": part, "place": position, "numbers": np.asarray(values, float)}
        for part, vectors in parts.items()
        for position, values in enumerate(vectors)
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows)).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> WhiteningModel:
    """Load a model written by ``save_whitening``. The round trip is bit-exact."""
    model_pdf = spark.read.parquet(path).toArrow().to_pandas().sort_values("place")
    parts = {
        part: list(part_pdf.numbers) for part, part_pdf in model_pdf.groupby("part")
    }
    [(count, total_variance)], (mean, spectrum_mean) = parts["totals"], parts["means"]

    def unpack_eigenpairs(part: str) -> tuple[np.ndarray, np.ndarray]:
        values, *vectors = parts[part]
        return values, np.reshape(vectors, (len(values), len(mean))).T

    variances, axes = unpack_eigenpairs("axes")
    spectrum = Spectrum(int(count), spectrum_mean, *unpack_eigenpairs("spectrum"))
    return WhiteningModel(
        int(count), mean, axes, variances, float(total_variance), spectrum
    )


def whiten(
    df: DataFrame,
    model: WhiteningModel,
    vector_col: str = "embedding",
    output_col: str = "whitened",
) -> DataFrame:
    """Add or replace ``output_col`` with each centred vector's projection onto the axes, in standard deviations."""
    dimension, n_axes = model.axes.shape
    broadcast_params = df.sparkSession.sparkContext.broadcast(
        (model.mean, model.projection)
    )

    @arrow_udf("array<double>")
    def whitened(vectors: pa.Array) -> pa.Array:
        mean, projection = broadcast_params.value
        offsets = n_axes * np.cumsum(
            [0, *np.asarray(vectors.is_valid())], dtype=np.int32
        )
        coordinates = (_to_matrix(vectors, dimension) - mean) @ projection
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=vectors.is_null()
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    valid_vector = when(
        _is_valid_vector(vector_col, dimension), col(vector_col).cast("array<double>")
    )
    return df.withColumn(output_col, whitened.asNondeterministic()(valid_vector))


def identity_error(
    df: DataFrame, model: WhiteningModel, vector_col: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    On the training data this checks numerical accuracy; on later data it measures drift. Returns 0 if there are no
    axes or no rows.
    """
    moments = _compute_moments(
        _select_vectors(df, vector_col, len(model.mean)), model.mean, model.projection
    )
    return (
        0.0
        if moments is None
        else float(np.abs(moments[1] - np.eye(len(model.variances))).max(initial=0))
    )


def _compute_spectrum(
    vectors_df: DataFrame, dimension: int, block_rows: int
) -> Spectrum:
    def compute_partition_spectrum(batches: Iterator[np.ndarray]) -> np.ndarray:
        return reduce(
            Spectrum.add, iter_blocks(batches, block_rows), Spectrum.empty(dimension)
        ).flat()

    def merge_spectra(partials: Iterator[np.ndarray]) -> np.ndarray:
        return reduce(Spectrum.merge, map(Spectrum.from_flat, partials)).flat()

    flat_spectrum = _tree_aggregate(
        vectors_df, compute_partition_spectrum, merge_spectra
    )
    return (
        Spectrum.empty(dimension)
        if flat_spectrum is None
        else Spectrum.from_flat(flat_spectrum)
    )


def _refine_axes(
    vectors_df: DataFrame, spectrum: Spectrum, n_axes: int
) -> WhiteningModel:
    basis = spectrum.vectors[:, ::-1][:, : n_axes + _OVERSAMPLING_AXES]
    mean, covariance, total_variance = _compute_moments(
        vectors_df, spectrum.mean, basis
    )
    variances, rotation = np.linalg.eigh(covariance)
    return _select_top_axes(
        WhiteningModel(
            spectrum.count, mean, basis @ rotation, variances, total_variance, spectrum
        ),
        n_axes,
    )


def _select_top_axes(model: WhiteningModel, n_axes: int) -> WhiteningModel:
    """Keep the top ``n_axes`` axes with non-negligible variance, in descending order and with normalised signs.

    The input axes must be in ascending order of variance.
    """
    tolerance = max(
        _MIN_VARIANCE * model.variances[-1],
        np.finfo(float).eps ** 2 * (model.mean @ model.mean),
    )
    top_indices = np.flatnonzero(model.variances > tolerance)[::-1][:n_axes]
    axes = model.axes[:, top_indices]
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(top_indices))])
    return replace(model, axes=axes, variances=model.variances[top_indices])


def _compute_moments(
    vectors_df: DataFrame, centre: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float] | None:
    """Return the mean, the covariance projected onto ``basis``, and the total variance, summing about ``centre``."""
    broadcast_basis = vectors_df.sparkSession.sparkContext.broadcast(basis)

    def compute_block_sums(block: np.ndarray) -> np.ndarray:
        centred = block - centre
        projected = centred @ broadcast_basis.value
        return np.concatenate(
            [
                [len(block), (centred**2).sum()],
                centred.sum(axis=0),
                (projected.T @ projected).ravel(),
            ]
        )

    sums = _tree_aggregate(
        vectors_df, lambda blocks: sum(map(compute_block_sums, blocks)), sum
    )
    if sums is None:
        return None
    [mean_squared_norm], shift, products = np.split(
        sums[1:] / sums[0], [1, 1 + len(centre)]
    )
    correction = np.outer(shift @ basis, shift @ basis)
    return (
        centre + shift,
        products.reshape(correction.shape) - correction,
        float(mean_squared_norm - shift @ shift),
    )


def _tree_aggregate(
    vectors_df: DataFrame,
    partition_fn: Callable[[Iterator[np.ndarray]], np.ndarray],
    merge_fn: Callable[[Iterator[np.ndarray]], np.ndarray],
) -> np.ndarray | None:
    """Reduce each partition to an array and merge the arrays eight at a time. Return None if there are no vectors."""
    schema = "part int, numbers binary"

    def to_record_batch(partition_id: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"part": np.int32([partition_id]), "numbers": [values.tobytes()]}
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            dimension = len(first_batch["vector"][0])
            blocks = (
                _to_matrix(batch["vector"], dimension)
                for batch in chain([first_batch], batches)
            )
            yield to_record_batch(first_batch["part"][0].as_py(), partition_fn(blocks))

    def merge_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partials = (
            np.frombuffer(payload.as_py())
            for batch in batches
            for payload in batch["numbers"]
        )
        yield to_record_batch(key[0].as_py(), merge_fn(partials))

    n_partitions = vectors_df.rdd.getNumPartitions()
    partials_df = vectors_df.withColumn("part", spark_partition_id()).mapInArrow(
        aggregate_partition, schema
    )
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _PARTS_PER_MERGE)
        shuffled_df = partials_df.withColumn(
            "part", col("part") % n_partitions
        ).repartitionById(n_partitions, "part")
        partials_df = shuffled_df.groupBy("part").applyInArrow(merge_partials, schema)
    return next((np.frombuffer(row.numbers) for row in partials_df.collect()), None)


def _infer_dimension(df: DataFrame, vector_col: str) -> int:
    length_counts_df = (
        df.where(_is_finite(vector_col))
        .groupBy(size(vector_col).alias("length"))
        .count()
    )
    most_common = length_counts_df.orderBy(desc("count"), "length").first()
    if most_common and most_common.length > MAX_DIMENSION:
        raise YearTwoError(
            f"Vectors of {most_common.length:,} entries are longer than {MAX_DIMENSION:,}."
        )
    return most_common.length if most_common else 0


def _is_finite(vector_col: str) -> Column:
    """Check that a vector is non-empty and has no null or non-finite entries.

    Spark orders NaN above all other values, so checking the minimum and maximum is enough.
    """
    is_complete = (size(vector_col) > 0) & (
        size(array_compact(vector_col)) == size(vector_col)
    )
    return (
        is_complete
        & (array_min(vector_col) > -math.inf)
        & (array_max(vector_col) < math.inf)
    )


def _is_valid_vector(vector_col: str, dimension: int) -> Column:
    return _is_finite(vector_col) & (size(vector_col) == dimension)


def _select_vectors(df: DataFrame, vector_col: str, dimension: int) -> DataFrame:
    return df.where(_is_valid_vector(vector_col, dimension)).select(
        col(vector_col).cast("array<double>").alias("vector")
    )


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Return a matrix with one row per non-null vector."""
    return (
        vectors.flatten()
        .to_numpy()
        .reshape(len(vectors) - vectors.null_count, dimension)
    )
