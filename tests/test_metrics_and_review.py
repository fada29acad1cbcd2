import math

import pytest

from txnrisk.operators import metrics, review
from txnrisk.operators.entities import compute_degree_histogram
from txnrisk.operators.profiling import compute_class_weights, compute_volume_histogram
from txnrisk.plans import reports
from txnrisk.runtime import create_small_dataframe
from txnrisk.schema import Features


def create_scores_df(spark, labels, scores):
    return create_small_dataframe(
        spark, zip(labels, scores), "is_fraud int, score double"
    )


def create_model_scores_df(spark, tree_scores, graph_scores):
    rows = [
        (i, 1, 1_000 + 90 * i, 1234.125, *pair)
        for i, pair in enumerate(zip(tree_scores, graph_scores))
    ]
    schema = "transaction_id bigint, is_fraud int, transaction_dt bigint, transaction_amt double"
    return create_small_dataframe(
        spark, rows, f"{schema}, tree_score double, graph_score double"
    )


def test_tied_scores_get_half_credit_and_threshold_is_exclusive(spark):
    df = create_scores_df(
        spark,
        [1, 0, 1, 0, 1, 0, 1, None],
        [0.9, 0.8, 0.8, 0.5, 0.4, 0.1, math.nan, 0.7],
    )
    result = metrics.evaluate(df).first()
    assert (result.tp, result.fp, result.fn, result.tn) == (2, 1, 1, 2)
    assert (result.auc, result.average_precision) == pytest.approx((13 / 18, 34 / 45))


@pytest.mark.parametrize("labels", [[0, 0], [1, 1], []])
def test_ranking_metrics_are_null_without_both_classes(spark, labels):
    result = metrics.evaluate(create_scores_df(spark, labels, [0.2, 0.3])).first()
    assert (
        result.row_count,
        result.auc,
        result.average_precision,
        result.f1_fraud,
    ) == (len(labels), None, None, 0)


def test_class_weights(spark):
    assert compute_class_weights(
        create_scores_df(spark, [0, 0, 0, 1], [0.0] * 4)
    ) == pytest.approx((2 / 3, 2))
    assert compute_class_weights(create_scores_df(spark, [0, 0], [0.0] * 2)) == (1, 1)


@pytest.mark.parametrize(
    ("tree", "graph", "expected"),
    [
        ([0.1, 0.3, 0.5, None], [0.4, 0.5, 0.6, None], [0.1, 0.3, 0.5, None]),
        (
            [0.1] * 7,
            [0.4, 0.5, 1.6, 0.1, 0.1, 0.1, 0.1],
            [0.4, 0.5, 1.6, 0.1, 0.1, 0.1, 0.1],
        ),
        ([-1.0, 0.5, 2.0], [0.4, 0.5, 0.6], [0.0, 0.5, 1.0]),
    ],
)
def test_calibration_rescales_and_clips_only_if_both_models_have_nonzero_variance(
    spark, tree, graph, expected
):
    calibrated = review.calibrate(create_model_scores_df(spark, tree, graph)).collect()
    assert [row.calibrated_score for row in calibrated] == pytest.approx(expected)


def test_threshold_sweep_handles_boundary_scores(spark):
    scores = [
        score
        for pct in range(101)
        for score in (
            math.nextafter(pct / 100, -1),
            pct / 100,
            math.nextafter(pct / 100, 2),
        )
    ]
    confusion_matrices = review.sweep_thresholds(
        review.calibrate(create_model_scores_df(spark, scores, [None] * len(scores)))
    ).collect()
    true_positives = {
        row.threshold_pct: row.tp
        for row in confusion_matrices
        if row.model_name == "tree"
    }
    assert true_positives == {
        pct: sum(score > pct / 100 for score in scores) for pct in range(1, 100)
    }
    assert [
        row.tp + row.fn for row in confusion_matrices if row.model_name == "graph"
    ] == [0] * 99


def test_review_queue_is_written_in_time_order_regardless_of_session_time_zone(
    spark, spark_conf, tmp_path
):
    spark_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    calibrated_df = review.calibrate(
        create_model_scores_df(spark, [0.25] * 4, [0.6, 0.51, None, 0.12345])
    )
    reports.write_review_queue(calibrated_df, str(tmp_path / "queue"), size=2)
    lines = [
        line
        for part in sorted(tmp_path.glob("queue/*.csv"))
        for line in part.read_text().splitlines()[1:]
    ]
    assert lines == [
        '0,1,2024-03-15 08:00,"$ 1,234.12",fraud,0.250,0.600,0.350,graph_only',
        '3,2,2024-03-15 08:04,"$ 1,234.12",fraud,0.250,0.123,0.127,both_clear',
    ]


def test_histograms_with_single_distinct_value(spark):
    volume_df = compute_volume_histogram(
        create_small_dataframe(spark, [(5,), (5,)], "transaction_dt bigint"), buckets=3
    )
    assert sorted(map(tuple, volume_df.collect())) == [
        (0, 0, 0, 2),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
    ]
    degrees_df = compute_degree_histogram(
        create_small_dataframe(
            spark, [(3, 0), (3, 0)], "degree bigint, fraud_rows bigint"
        ),
        all_buckets=2,
    )
    assert sorted(map(tuple, degrees_df.collect())) == [
        ("all", 0, 2.5, 3, 0),
        ("all", 1, 3, 3.5, 2),
    ]


def test_drift_report_skips_monitored_features_missing_from_input(spark, tmp_path):
    history_df = spark.range(40).selectExpr(
        "id AS transaction_dt", "int(id > 35) AS is_fraud", "true AS has_identity"
    )
    summary = reports.write_drift_report(
        history_df, str(tmp_path), Features(("c1",), ("m1",))
    ).collect()
    assert list(map(tuple, summary)) == [("fraud_rate", "is_fraud", "", 10, 0, 1, 0, 1)]
