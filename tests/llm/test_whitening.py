import math
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import untouched, with_conflicting_columns
from yeartwo.llm.queries import whitened_embeddings
from yeartwo.llm.spectra import Block, Spectrum, iter_blocks, rank_one_update
from yeartwo.llm.whitening import (
    fit_whitening,
    identity_error,
    load_whitening,
    save_whitening,
    update_whitening,
    whiten,
)
from yeartwo.sources.literals import local_table

INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 0.0],
    [0.0, math.inf, 0.0],
    [0.0, 0.0, -math.inf],
    [1.0, 2.0],
]


def table(spark, vectors):
    return local_table(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def make_correlated_vectors(seed: int, n_rows: int, dimension: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n_rows, dimension)) @ rng.normal(
        size=(dimension, dimension)
    )


def write_embeddings(folder, vectors) -> str:
    embeddings = pa.table(
        {
            "vec_id": np.arange(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    pq.write_table(embeddings, folder / "embeddings.parquet")
    return str(folder)


def test_rank_one_update_matches_dense_solver_on_repeated_clustered_and_unperturbed_eigenvalues():
    rng = np.random.default_rng(1)
    for _ in range(600):
        size = rng.integers(1, 20)
        eigvals = rng.choice([0, 1e-9, 1, 1, 2, 1e6], size)
        eigvals += rng.choice([0, 0, 1e-15, 1e-12, 1], size) * rng.random(size)
        eigvals = np.sort(eigvals)
        eigvecs = np.linalg.qr(rng.normal(size=(size, size)))[0]
        update_vector = eigvecs @ (
            rng.normal(size=size) * rng.choice([0, 1e-14, 1e-7, 1, 1, 1e3], size)
        )
        matrix = eigvecs * eigvals @ eigvecs.T + np.outer(update_vector, update_vector)
        new_eigvals, new_eigvecs = rank_one_update(eigvals, eigvecs, update_vector)
        assert (
            np.abs(new_eigvals - np.linalg.eigvalsh(matrix)).max()
            <= 1e-13 * new_eigvals[-1]
        )
        assert (
            np.abs(new_eigvecs * new_eigvals @ new_eigvecs.T - matrix).max()
            <= 1e-13 * new_eigvals[-1]
        )
        assert np.abs(new_eigvecs.T @ new_eigvecs - np.eye(size)).max() < 1e-13


@pytest.mark.parametrize("block_rows", [1, 5, 300])
def test_updated_and_merged_spectra_are_accurate_without_refinement(block_rows):
    points = make_correlated_vectors(2, 900, 12) + 1000
    spectra = [Spectrum.empty(12) for _ in range(3)]
    for start in range(0, 900, block_rows):
        spectra[start // 300].add(Block.of(points[start : start + block_rows]))
    merged = spectra[0].merge(Spectrum.from_flat(spectra[1].merge(spectra[2]).flat()))
    assert merged.count == 900 and merged.mean == pytest.approx(
        points.mean(axis=0), rel=1e-13
    )
    assert merged.vectors * merged.values @ merged.vectors.T == pytest.approx(
        899 * np.cov(points.T), abs=1e-7
    )


@pytest.mark.parametrize(
    ("block_rows", "sizes"), [(1, [1] * 300), (100, [103, 100, 97]), (10**6, [300])]
)
def test_blocks_span_batches_stay_bounded_and_preserve_scatter_under_mean_drift(
    block_rows, sizes
):
    points = make_correlated_vectors(6, 300, 8) + 1e6 + np.arange(300)[:, None]
    blocks = list(iter_blocks(np.split(points, [1, 3, 3, 103]), block_rows))
    spectrum = Spectrum.empty(8)
    assert [block.count for block in blocks] == sizes and all(
        len(block.directions) <= 8 for block in blocks
    )
    for block in blocks:
        spectrum.add(block)
    assert spectrum.mean == pytest.approx(points.mean(axis=0), rel=1e-13)
    assert spectrum.values == pytest.approx(
        np.linalg.eigvalsh(299 * np.cov(points.T)), rel=1e-8
    )


def test_components_match_dense_pca_with_large_mean_and_many_partitions(spark):
    points = make_correlated_vectors(3, 700, 20) + 1e7
    df = table(spark, points.tolist()).repartition(19)
    model = fit_whitening(df, n_axes=3)
    variances, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    assert model.count == 700 and model.variances == pytest.approx(
        variances[:-4:-1], rel=1e-12
    )
    assert model.explained == pytest.approx(
        variances[:-4:-1] / variances.sum(), rel=1e-12
    )
    assert np.abs(model.axes.T @ axes[:, :-4:-1]) == pytest.approx(np.eye(3), abs=1e-9)
    assert identity_error(df, model) < 1e-12
    assert identity_error(table(spark, (2 * points).tolist()), model) == pytest.approx(
        3, abs=0.01
    )


def test_incremental_updates_to_saved_model_match_full_fit(spark, tmp_path):
    shards = [
        make_correlated_vectors(seed, n_rows, 6) + 100 * seed
        for seed, n_rows in enumerate([2, 300, 1, 90])
    ]
    model = fit_whitening(table(spark, []))
    for index, vectors in enumerate(
        [*(shard.tolist() for shard in shards), INVALID_VECTORS]
    ):
        save_whitening(spark, model, path := str(tmp_path / str(index)))
        loaded_model = load_whitening(spark, path)
        previous_model = model
        model = update_whitening(loaded_model, table(spark, vectors), n_axes=index + 1)
        np.testing.assert_equal(astuple(loaded_model), astuple(previous_model))

    points = np.concatenate(shards)
    variances, axes = np.linalg.eigh(np.cov(points.T, bias=True))
    assert model.count == 393 and model.explained == pytest.approx(
        variances[:0:-1] / variances.sum(), rel=1e-9
    )
    assert np.abs(model.axes.T @ axes[:, :0:-1]) == pytest.approx(np.eye(5), abs=1e-9)
    assert identity_error(table(spark, points.tolist()), model) < 1e-9
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_whitening(spark, model, path)


def test_whitening_nulls_invalid_vectors_counts_duplicates_and_preserves_other_columns(
    spark,
):
    points = make_correlated_vectors(4, 30, 3)[[*range(30), 0, 0, 0]]
    df = with_conflicting_columns(
        table(spark, [*INVALID_VECTORS, *points.tolist()]).selectExpr(
            "*", "1 AS whitened", "2 AS part"
        )
    )
    rows = whiten(df, fit_whitening(df, block_rows=1)).orderBy("vec_id").collect()
    assert [row.whitened for row in rows[: len(INVALID_VECTORS)]] == [None] * len(
        INVALID_VECTORS
    ) and all(map(untouched, rows))
    whitened = np.array([row.whitened for row in rows[len(INVALID_VECTORS) :]])
    assert whitened.T @ whitened / len(points) == pytest.approx(np.eye(3), abs=1e-12)


def test_tied_components_are_orthonormal_and_zero_variance_components_are_dropped(
    spark,
):
    square = [[x, y, x + y, x - y] for x in (-1.0, 1.0) for y in (-1.0, 1.0)]
    model = fit_whitening(table(spark, square))
    assert model.variances == pytest.approx(
        [3, 3]
    ) and model.axes.T @ model.axes == pytest.approx(np.eye(2))
    assert fit_whitening(table(spark, [[0.1, 0.7]] * 30)).axes.shape == (2, 0)


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS[:-1], [[0.5, 0.25]] * 3])
def test_report_is_empty_with_fewer_than_two_distinct_points(spark, tmp_path, vectors):
    assert (
        whitened_embeddings(spark, write_embeddings(tmp_path, vectors)).collect() == []
    )


@pytest.mark.parametrize("is_odd", [False, True])
def test_report_matches_dense_pca_on_distinct_quantized_points(
    spark, small, tmp_path, is_odd
):
    edge_case_vectors = [
        *make_correlated_vectors(5, 40, 3).tolist(),
        *[[1e-4, -0.0, -1e-4]] * 20,
        [2e-4, 0.0, -2e-4],
        *INVALID_VECTORS,
    ]
    folder = write_embeddings(tmp_path, edge_case_vectors) if is_odd else small
    embeddings = pq.read_table(f"{folder}/embeddings.parquet").sort_by("vec_id")[
        : 61 if is_odd else None
    ]
    quantized = np.floor(256 * np.array(embeddings["embedding"].to_pylist())).astype(
        np.int64
    )
    points = np.unique(quantized, axis=0)
    variances, axes = np.linalg.eigh(np.cov(points.T, bias=True))

    report = (
        whitened_embeddings(spark, folder).toArrow().to_pandas().sort_values("vec_id")
    )
    assert set(report.component) == set(range(1, min(quantized.shape[1], 4) + 1))
    assert set(report.n) == {len(points)} and report.identity_error.max() < 1e-12
    for component, rows in report.groupby("component"):
        expected = (
            (quantized - points.mean(axis=0))
            @ axes[:, -component]
            / math.sqrt(variances[-component])
        )
        assert list(rows.vec_id) == embeddings["vec_id"].to_pylist()
        assert (
            list(rows.deviation)
            == ((len(points) * quantized - points.sum(axis=0)) ** 2)
            .sum(axis=1)
            .tolist()
        )
        assert list(rows.whitened) == pytest.approx(
            expected * np.sign(expected @ rows.whitened), abs=1e-9
        )
        assert list(set(rows.explained)) == pytest.approx(
            [variances[-component] / variances.sum()], rel=1e-12
        )
