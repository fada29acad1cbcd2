import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def to_pandas(rows: DataFrame) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


def assert_same_rows(
    actual: DataFrame | pd.DataFrame, expected: DataFrame | pd.DataFrame
) -> None:
    """Assert that columns and rows match, ignoring row order. Non-ID float columns are compared with a tolerance."""
    actual, expected = (
        to_pandas(df) if isinstance(df, DataFrame) else df for df in (actual, expected)
    )
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    exact_cols = [
        name
        for name in actual.columns
        if actual[name].dtype.kind != "f" or name.endswith("_id")
    ]
    approx_cols = [name for name in actual.columns if name not in exact_cols]
    actual, expected = (
        df.sort_values(exact_cols + approx_cols).reset_index(drop=True)
        for df in (actual, expected)
    )
    for name in exact_cols:
        assert _to_nullable_list(actual[name]) == _to_nullable_list(
            expected[name]
        ), name
    for name in approx_cols:
        np.testing.assert_allclose(
            actual[name],
            expected[name].astype(float),
            rtol=1e-8,
            atol=1e-10,
            err_msg=name,
        )


def _to_nullable_list(column: pd.Series) -> list:
    return column.astype(object).where(column.notna(), None).tolist()
