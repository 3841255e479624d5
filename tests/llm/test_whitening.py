import numpy as np
import pytest
from pyspark.sql import functions as F

from tallybeam.llm.jacobi_davidson import compute_leading_eigenpairs, minres
from tallybeam.llm.queries import read_table, whitened_embeddings
from tallybeam.llm.whitening import fit_whitening, identity_error, whiten
from tests.frames import create_df, collect_sorted_tuples

SPECTRA = {
    "decaying": 1 / np.arange(1, 401),
    "crowded": np.linspace(1, 0.9, 400),
    "tied": np.repeat([3.0, 2.0, 1.0], [3, 30, 67]),
    "graded": 10.0 ** -np.arange(0, 40, 2),
    "flat": np.ones(50),
    "narrow": np.array([2.0, 1.0]),
    "of rank three": np.append([5.0, 4.0, 1e-6], np.zeros(60)),
    "zero": np.zeros(20),
}


def vectors(spark, rows):
    return create_df(spark, "vec_id long, embedding array<double>", rows)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    spectrum = SPECTRA[name]
    rotation, _ = np.linalg.qr(
        np.random.default_rng(1).normal(size=(len(spectrum),) * 2)
    )
    data = np.sqrt(spectrum)[:, None] * rotation
    eigenvalues, eigenvectors = compute_leading_eigenpairs(
        lambda block: data.T @ (data @ block), len(spectrum), 8
    )
    assert eigenvalues == pytest.approx(spectrum[spectrum > 0][:8], rel=1e-8, abs=0)
    assert (
        abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max(initial=0)
        < 1e-13
    )
    assert (
        np.linalg.norm(
            data.T @ (data @ eigenvectors) - eigenvectors * eigenvalues, axis=0
        ).max(initial=0)
        <= 3e-14 * spectrum[0]
    )


@pytest.mark.parametrize("steps", [1, 3, 12])
def test_minres_minimizes_residual_over_krylov_subspace_of_indefinite_matrix(steps):
    rng = np.random.default_rng(0)
    matrix = np.diag([-3.0, -1, 0.5, 1, 2, 4])
    targets = np.column_stack([rng.normal(size=(6, 2)), np.zeros(6)])
    for target, solution in zip(
        targets.T, minres(lambda block: matrix @ block, targets, steps).T
    ):
        basis = np.column_stack(
            [
                np.linalg.matrix_power(matrix, power) @ target
                for power in range(min(steps, 6))
            ]
        )
        assert solution == pytest.approx(
            basis @ np.linalg.lstsq(matrix @ basis, target)[0], abs=1e-9
        )


def test_sample_whitening_matches_dense_eigendecomposition(spark, sample_dir):
    rows = collect_sorted_tuples(
        read_table(spark, sample_dir, "embeddings"), "vec_id", "embedding"
    )
    x = np.floor(1024 * np.array([vector for _, vector in rows])).astype(int) + 100_000
    scaled = len(x) * x - x.sum(axis=0)
    eigenvalues, components = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = scaled / len(x) @ components[:, :-9:-1] / np.sqrt(eigenvalues[:-9:-1])

    actual = (
        whitened_embeddings(spark, sample_dir)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    whitened = actual.whitened.to_numpy().reshape(-1, 8)
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-10
    )
    assert actual.component.tolist() == list(range(1, 9)) * len(x) and set(
        actual.n
    ) == {len(x)}
    assert actual.deviation[::8].tolist() == (scaled**2).sum(axis=1).tolist()
    assert actual.explained[:8].tolist() == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-12


@pytest.mark.parametrize("size", [1, 1e200])
def test_whitening_handles_edge_case_vectors_of_any_magnitude(spark, size):
    valid_rows = [
        (0, [size, 0]),
        (0, [size, 0]),
        (1, [-size]),
        (None, [-size, 0]),
        (2, [0, size]),
        (3, [0, -size]),
    ]
    invalid_rows = [(5, None), (6, [1, None]), (7, [np.nan, 1]), (8, [np.inf, 1])]
    conflicting_columns = {
        name: F.lit("own") for name in ("vector", "whitened", "cell")
    }
    df = vectors(spark, [*valid_rows, (4, []), *invalid_rows]).withColumns(
        conflicting_columns
    )
    whitening = fit_whitening(df)
    result = whiten(df, whitening)
    assert whitening.explained == pytest.approx([2 / 3, 1 / 3])
    assert result.columns == df.columns and identity_error(result, 2) < 1e-14
    ids, whitened, passthrough_values = zip(
        *collect_sorted_tuples(result, "vec_id", "whitened", "vector")
    )
    assert ids == (0, 0, 1, 2, 3, 4, None) and set(passthrough_values) == {"own"}
    signs = [[1, 0], [1, 0], [-1, 0], [0, 1], [0, -1], [0, 0], [-1, 0]]
    assert np.array(whitened) == pytest.approx(signs * np.sqrt([7 / 4, 7 / 2]))


def test_large_offset_does_not_reduce_precision(spark):
    matrix = np.random.default_rng(0).integers(-9, 10, (300, 5)) * np.arange(1, 6)
    whitening = fit_whitening(
        vectors(spark, enumerate((matrix + 1e12).tolist())).repartition(3), components=3
    )
    assert whitening.eigenvalues == pytest.approx(
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[:1:-1], rel=1e-13
    )


@pytest.mark.parametrize(
    ("embeddings", "expected"),
    [
        ([], []),
        ([[0.1, 0.7]] * 3, []),
        (
            [[0, 1], [1 / 1024, 1], None, [1, None]],
            [(0, 1, 2, 1, -1, 1), (1, 1, 2, 1, 1, 1)],
        ),
        ([[0], [1e9], [1e30]], [(0, 1, 2, None, -1, 1), (1, 1, 2, None, 1, 1)]),
    ],
)
def test_omits_zero_variance_components(spark, tmp_path, embeddings, expected):
    vectors(spark, enumerate(embeddings)).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = collect_sorted_tuples(
        whitened_embeddings(spark, str(tmp_path)).drop("identity_error")
    )
    assert actual == [pytest.approx(row) for row in expected]
