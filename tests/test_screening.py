import numpy as np
import pandas as pd

from tests.support.brute_force import compute_reference_screening
from tests.support.compare import assert_same_rows
from txnrisk.operators.screening import ScreeningLimits, screen_columns


def test_correlations_avoid_catastrophic_cancellation(spark):
    rng = np.random.default_rng(3)
    row_idx = np.arange(200)
    signal, noise = rng.normal(size=(2, 200))
    input_pdf = pd.DataFrame(
        {
            "late": np.where(row_idx >= 120, signal, np.nan),
            "far_from_its_mode": np.where(row_idx >= 120, 1e7 + signal.round(1), 0),
            "constant_beside_late": np.where(
                row_idx >= 120, 0.1, np.where(row_idx < 30, noise, 7)
            ),
            "never_beside_late": np.where(row_idx < 70, -noise, np.nan),
            "huge": 1e200 * noise.round(),
            "barely_filled": np.where(row_idx < 30, row_idx % 3, np.nan),
            "sparse": np.where(row_idx < 29, row_idx, np.nan),
            "zeros": np.where(row_idx % 2, 0.0, -0.0),
            "empty": np.nan,
        }
    )
    results_pdf = pd.DataFrame(
        screen_columns(spark.createDataFrame(input_pdf).repartition(3), list(input_pdf))
    )
    assert_same_rows(results_pdf, compute_reference_screening(input_pdf))
    assert (
        results_pdf.set_index("column_name").covered_by["far_from_its_mode"] == "late"
    )


def test_empty_input_keeps_no_columns_and_thresholds_are_exclusive(spark):
    df = spark.range(10).selectExpr("id AS a", "-2 * id AS b")
    assert [result.status for result in screen_columns(df.limit(0), ["a", "b"])] == [
        "constant"
    ] * 2
    result_a, result_b = screen_columns(df, ["a", "b"])
    assert (result_a[3:], result_b[3:]) == (
        ("kept", None, None),
        ("redundant", "a", -1),
    )
    assert {
        result.status
        for result in screen_columns(df, ["a", "b"], ScreeningLimits(0, 1))
    } == {"kept"}
