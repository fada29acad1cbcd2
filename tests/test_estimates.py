"""Check that sketch-based queries match the exact results within their stated error bounds."""

import numpy as np
import pytest

from tests.support.brute_force import BruteForceReference, quality
from tests.support.compare import to_pandas
from txnrisk.operators.sketches import approx_ranking_metrics
from txnrisk.queries import drift, evaluation
from txnrisk.runtime import create_small_dataframe


@pytest.fixture(scope="module", params=["odd_dir", "medium_dir"])
def data(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, BruteForceReference(data_dir)


def assert_near_rank(values, estimate, quantile):
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_time_bin_counts_are_exact_given_approximate_edges(spark, data):
    data_dir, reference = data
    txns = reference.select("SELECT transaction_dt AS time, is_fraud FROM txns")
    lower_bound = -np.inf
    for row in sorted(drift.approx_target_drift(spark, data_dir).collect()):
        assert_near_rank(txns.time, row.upper_dt, (row.time_bin + 1) / 10)
        bin_txns = txns[(txns.time > lower_bound) & (txns.time <= row.upper_dt)]
        assert (row.row_count, row.fraud_rows) == (
            len(bin_txns),
            bin_txns.is_fraud.sum(),
        )
        lower_bound = row.upper_dt
    assert lower_bound == txns.time.max()


def test_ranking_metrics(spark, data):
    data_dir, reference = data
    estimates = {
        row.model_name: row
        for row in evaluation.approx_ranking_metrics(spark, data_dir).collect()
    }
    for name, group in reference.sql("labelled_scores").groupby("model_name"):
        exact = quality(group.is_fraud, group.score)
        assert (estimates[name].row_count, estimates[name].fraud_rows) == (
            len(group),
            group.is_fraud.sum(),
        )
        assert estimates[name].auc_estimate == pytest.approx(exact["auc"], abs=0.0005)
        assert estimates[name].ap_estimate == pytest.approx(
            exact["average_precision"], abs=0.01
        )


def test_ranking_metrics_with_clustered_scores_and_more_positives_than_bins(spark):
    rng = np.random.default_rng(1)
    labels = (rng.random(30_000) < 0.3).astype(int)
    scores = 0.5 + 1e-9 * rng.normal(labels)
    rows = [*(("crowded", *row) for row in zip(labels, scores)), ("no fraud", 0, 0.2)]
    estimates_df = approx_ranking_metrics(
        create_small_dataframe(spark, rows, "model string, is_fraud int, score double"),
        ["model"],
    )
    clustered, no_fraud = sorted(estimates_df.collect())
    exact = quality(labels, scores)
    assert clustered.auc_estimate == pytest.approx(exact["auc"], abs=0.0005)
    assert clustered.ap_estimate == pytest.approx(exact["average_precision"], abs=0.01)
    assert tuple(no_fraud) == ("no fraud", 1, 0, None, None)
