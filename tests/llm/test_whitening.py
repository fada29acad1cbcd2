import math

import numpy as np
import pytest

from tests.llm.odd_documents import with_conflicting_columns
from tests.support.compare import to_pandas
from txnrisk.llm import whitening
from txnrisk.llm.audits import build_whitening_report
from txnrisk.llm.whitening import Whitening, solve_triangular
from txnrisk.runtime import create_small_dataframe

INVALID_VECTORS = [None, [1, None, 3], [math.nan, 0, 0], [0, -math.inf, 0]]


def create_embeddings_df(spark, vectors):
    return create_small_dataframe(
        spark, enumerate(vectors), "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def test_solve_triangular_inverts_matrix_multiplication():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(5, 7))
    upper = np.triu(rng.normal(size=(7, 7))) + 3 * np.eye(7)
    np.testing.assert_allclose(solve_triangular(matrix @ upper, upper), matrix)


def test_whitens_low_variance_directions_when_covariance_is_ill_conditioned(spark):
    rng = np.random.default_rng(1)
    rotation, _ = np.linalg.qr(rng.normal(size=(6, 6)))
    vectors = (rng.normal(size=(400, 6)) * np.logspace(0, -10, 6)) @ rotation
    embeddings_df = create_embeddings_df(spark, vectors.tolist())
    model = Whitening.fit(embeddings_df)

    _, singular_values, principal_axes = np.linalg.svd(
        vectors - vectors.mean(0), full_matrices=False
    )
    np.testing.assert_allclose(model.variances, singular_values**2 / 400, rtol=1e-4)
    np.testing.assert_allclose(
        np.abs(model.components @ principal_axes.T), np.eye(6), atol=1e-6
    )
    assert model.identity_error(embeddings_df) < 1e-4
    assert np.linalg.eigvalsh(np.cov(vectors.T, bias=True))[0] != pytest.approx(
        model.variances[-1], rel=0.5, abs=0
    )


def test_many_small_partitions_emit_one_triangular_matrix_per_core(spark, monkeypatch):
    original_total = whitening._total
    emitted_entry_counts = []

    def spy_total(df, *args):
        entries = original_total(df, *args)
        emitted_entry_counts.append(
            len(entries) * df.selectExpr("spark_partition_id()").distinct().count()
        )
        return entries

    monkeypatch.setattr(whitening, "_total", spy_total)
    embedding_expr = (
        "transform(sequence(1, 20), no -> no * (hash(id, no) % 100)) AS embedding"
    )
    embeddings_df = spark.range(0, 600, numPartitions=60).selectExpr(embedding_expr)
    model = Whitening.fit(embeddings_df)
    assert (
        max(emitted_entry_counts)
        == spark.sparkContext.defaultParallelism * 20 * 21 // 2
    )
    covariance = np.cov(
        [row.embedding for row in embeddings_df.collect()], rowvar=False, bias=True
    )
    np.testing.assert_allclose(model.variances, np.linalg.eigvalsh(covariance)[::-1])


def test_reloaded_model_pads_short_vectors_and_drops_zero_variance_directions(
    spark, tmp_path
):
    valid_vectors = [
        [1, 2, 0, 3],
        [4, 0, 0, 4],
        [4, 0, 0, 4],
        [-2, 2],
        [],
        [0, 7, 0, 7],
    ]
    embeddings_df = with_conflicting_columns(
        create_embeddings_df(spark, valid_vectors + INVALID_VECTORS),
        "whitened",
        "vector",
    )
    Whitening.fit(embeddings_df).save(spark, str(tmp_path / "model.json"))
    model = Whitening.load(spark, str(tmp_path / "model.json"))
    assert (
        model.n_rows == 6
        and model.components.shape == (2, 4)
        and model.explained.sum() == pytest.approx(1)
    )

    actual = sorted(model.transform(embeddings_df).collect())
    covariance = np.cov([row.whitened for row in actual[:6]], rowvar=False, bias=True)
    np.testing.assert_allclose(covariance, np.eye(2), atol=1e-12)
    assert [(row.whitened, row.vector) for row in actual[6:]] == [(None, "mine")] * 4
    with pytest.raises(Exception, match="has 5 entries"):
        model.transform(create_embeddings_df(spark, [[1] * 5])).collect()


@pytest.mark.parametrize("vectors", [[], [[5, 6]] * 3 + INVALID_VECTORS])
def test_fewer_than_two_distinct_vectors_have_no_components(spark, vectors):
    assert (
        build_whitening_report(create_embeddings_df(spark, vectors), 16).collect() == []
    )


def test_report_fits_on_deduplicated_vectors_with_large_offset(spark):
    distinct = (
        np.random.default_rng(2).integers(-20, 20, (90, 5)) * [1, 2, 3, 4, 5] + 10**12
    )
    vectors = np.r_[distinct, [distinct[0]] * 45]
    report = to_pandas(
        build_whitening_report(
            create_embeddings_df(spark, vectors.tolist() + INVALID_VECTORS), 3
        )
    )
    report = report.sort_values(["vec_id", "component"])

    scaled_deviations = 90 * vectors - distinct.sum(0)
    variances, principal_axes = np.linalg.eigh(
        np.cov(scaled_deviations[:90].T / 90, bias=True)
    )
    expected = (scaled_deviations / 90 @ principal_axes / np.sqrt(variances))[:, :1:-1]
    actual = report.whitened.to_numpy().reshape(135, 3)
    np.testing.assert_allclose(
        actual * np.sign(actual[0] * expected[0]), expected, atol=1e-12
    )
    np.testing.assert_allclose(report.explained[:3], variances[:1:-1] / variances.sum())
    assert list(report.deviation[::3]) == list((scaled_deviations**2).sum(1)) and set(
        report.n
    ) == {90}
    assert (
        list(report.component[:3]) == [1, 2, 3] and report.identity_error.max() < 1e-13
    )
