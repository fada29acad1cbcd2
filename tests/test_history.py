"""Tests for point-in-time entity features."""

import numpy as np
import pytest

from txnrisk.operators.history import compute_entity_history_features
from txnrisk.runtime import create_small_dataframe

SCHEMA = "transaction_id bigint, transaction_dt bigint, transaction_amt double, card_id string"
PAYMENTS = [(i, i * i % 61 - 9, float(i), "ab"[i % 2]) for i in range(50)]


@pytest.mark.parametrize(("day", "week"), [(3, 10), (12, 5)])
def test_all_windows_share_one_shuffle_of_per_timestamp_rows(spark, capsys, day, week):
    features_df = compute_entity_history_features(
        create_small_dataframe(spark, PAYMENTS, SCHEMA), day, week
    )
    features_df.explain()
    # The windows share one exchange; the other two shuffle only one row per entity and day.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3

    for row, (_, current_time, _, card) in zip(
        sorted(features_df.collect()), PAYMENTS, strict=True
    ):
        history = [
            (current_time - time, amount)
            for _, time, amount, other_card in PAYMENTS
            if other_card == card and time < current_time
        ]
        ages, amounts = np.reshape(history, (-1, 2)).T
        assert (row.past_rows, row.day_rows, row.week_rows) == (
            len(ages),
            sum(ages <= day),
            sum(ages <= week),
        )
        assert row.seconds_since_last == min(ages, default=None)
        for mean, window_amounts in (
            (row.past_mean_amount, amounts),
            (row.week_mean_amount, amounts[ages <= week]),
        ):
            assert mean == (
                pytest.approx(window_amounts.mean()) if len(window_amounts) else None
            )
