"""Tests for embedding whitening against a single-machine NumPy reference."""

from __future__ import annotations

import math
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from termgrove.llm import queries
from termgrove.llm.whitening import Mean, fit_whitening
from tests.llm.support import table, with_clashing_columns

SCHEMA = "vec_id long, embedding array<double>"


def vectors(spark, rows: np.ndarray):
    return table(spark, enumerate(rows.tolist()), SCHEMA)


def test_stored_embeddings_match_covariance_eigendecomposition(spark, data_dirs):
    embeddings = pq.read_table(f"{data_dirs['medium']}/embeddings.parquet").sort_by(
        "vec_id"
    )
    quantized = (
        np.floor(1024 * np.array(embeddings["embedding"].to_pylist())).astype(np.int64)
        + 100_000
    )
    count = len(quantized)
    centred = quantized - quantized.mean(axis=0)
    variances, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / count)
    )
    expected = centred @ eigenvectors[:, :8] / np.sqrt(variances[:8])

    result = (
        queries.whitened_embeddings(spark, data_dirs["medium"])
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(count, 8) for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == count
    ).all()
    assert (
        actual["deviation"].T
        == ((count * quantized - quantized.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    assert (
        np.abs(
            actual["whitened"]
            - expected * np.sign((expected * actual["whitened"]).sum(axis=0))
        ).max()
        < 1e-8
    )
    assert np.allclose(
        actual["explained"], variances[:8] / variances.sum(), rtol=1e-10, atol=0
    )
    assert actual["identity_error"].max() < 1e-12


def test_recovers_small_variances_when_covariance_is_ill_conditioned(spark):
    rng = np.random.default_rng(0)
    noise = rng.normal(size=(3000, 10))
    singular_values = np.logspace(0, -9, 10)
    rotation = np.linalg.qr(rng.normal(size=(10, 10)))[0]
    rows = np.linalg.qr(noise - noise.mean(axis=0))[0] * singular_values @ rotation
    embeddings = vectors(spark, rows).repartition(5)
    whitening = fit_whitening(embeddings)
    assert np.allclose(
        whitening.variances, singular_values**2 / 3000, rtol=1e-5, atol=0
    )
    assert whitening.identity_error(embeddings) < 1e-5
    assert not np.allclose(
        np.linalg.eigvalsh(rows.T @ rows)[::-1], singular_values**2, rtol=0.1, atol=0
    )


@pytest.mark.parametrize(("weakest", "passes"), [(-1, 2), (-5, 2), (-8, 3)])
def test_third_cholesky_pass_runs_only_when_shift_masks_small_singular_values(
    spark, weakest, passes
):
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(500, 6))
    singular_values = 1e9 * np.logspace(0, weakest, 6)
    rotation = np.linalg.qr(rng.normal(size=(6, 6)))[0]
    embeddings = vectors(
        spark, np.linalg.qr(noise - noise.mean(axis=0))[0] * singular_values @ rotation
    )
    with mock.patch("numpy.linalg.cholesky", wraps=np.linalg.cholesky) as cholesky_spy:
        whitening = fit_whitening(embeddings)
    assert cholesky_spy.call_count == passes
    assert np.allclose(
        whitening.variances,
        singular_values**2 / 500,
        rtol=10.0 ** (-13 - weakest),
        atol=0,
    )


@pytest.mark.parametrize(("count", "rank"), [(300, 3), (3, 2), (1, 0)])
def test_drops_zero_variance_components(spark, count, rank):
    rng = np.random.default_rng(count)
    rows = np.column_stack(
        [
            rng.integers(-9, 9, (count, 3)) @ rng.integers(-9, 9, (3, 11)),
            np.full(count, 7),
        ]
    )
    embeddings = table(
        spark, enumerate((rows + 10**12).tolist()), "vec_id long, embedding array<long>"
    )
    whitening = fit_whitening(embeddings, components=8)
    assert (
        len(whitening.variances) == rank and whitening.identity_error(embeddings) < 1e-8
    )
    assert whitening.total_variance == pytest.approx(rows.var(axis=0).sum())
    assert [len(row.whitened) for row in whitening.transform(embeddings).collect()] == [
        rank
    ] * count


def test_drops_invalid_embeddings_and_preserves_other_columns(spark):
    valid_rows = list(enumerate(np.random.default_rng(1).normal(size=(40, 3)).tolist()))
    valid_rows += [valid_rows[0], valid_rows[0], (None, [0.0, 0.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        [math.nan] * 3,
        [0.0, math.inf, 0.0],
        [-math.inf, 0.0, 0.0],
    ]
    embeddings = with_clashing_columns(
        table(spark, valid_rows + list(enumerate(invalid_vectors, 900)), SCHEMA)
    )
    whitening = fit_whitening(embeddings)
    result = whitening.transform(embeddings).collect()
    assert sorted(map(str, (row[:2] for row in result))) == sorted(map(str, valid_rows))
    assert {row.vector for row in result} == {"own vector"}
    assert np.allclose(
        np.cov(np.array([row.whitened for row in result]).T, ddof=0), np.eye(3)
    )


def test_identity_error_is_computed_on_evaluation_data(spark):
    rows = np.random.default_rng(2).normal(size=(50, 2))
    assert fit_whitening(vectors(spark, rows)).identity_error(
        vectors(spark, 2 * rows + 5)
    ) == pytest.approx(3)


def test_identical_vectors_yield_no_components_despite_rounding_error(spark):
    assert not len(
        fit_whitening(vectors(spark, np.tile([0.1, 0.7, 1 / 3], (37, 1)))).variances
    )


def test_deviations_stay_exact_beyond_64_bits():
    mean = Mean(10**11, np.array([5, -3]), np.array([1, 10**11 - 1]))
    expected = (10**11 * 995 - 1) ** 2 + (10**11 * 3 - (10**11 - 1)) ** 2
    assert mean.deviations(np.array([[1000, 0]])).tolist() == [expected]


def test_handles_empty_table(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
