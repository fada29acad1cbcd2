import pytest

from txnrisk.operators.timeline import (
    SPLITS,
    TimeSplit,
    assign_splits_by_rank,
    select_recent_transactions,
    time_bin_columns,
)
from txnrisk.runtime import create_small_dataframe


def create_transactions_df(spark, times):
    return create_small_dataframe(
        spark, enumerate(times, 1), "transaction_id bigint, transaction_dt bigint"
    )


def column(df, name):
    return [row[name] for row in df.orderBy("transaction_id").collect()]


def test_split_orders_by_time_and_breaks_ties_by_id(spark):
    df = create_transactions_df(spark, [9, 5, 5, 5, 5, 5, 5, 5, 5, -1])
    expected = ["test", *["train"] * 6, "val", "test", "train"]
    split = TimeSplit.of(df)
    assert column(split.assign(df), "split") == expected
    assert column(assign_splits_by_rank(df), "split") == expected
    assert [split.only(df, name).count() for name in SPLITS] == [7, 1, 2]


def test_split_fractions_are_configurable(spark):
    df = create_transactions_df(spark, range(8))
    assert (
        column(TimeSplit.of(df, 0.5, 0.25).assign(df), "split")
        == ["train"] * 2 + ["val"] * 2 + ["test"] * 4
    )
    assert (
        column(TimeSplit.without_test(df, 0.25).assign(df), "split")
        == ["train"] * 6 + ["val"] * 2
    )


@pytest.mark.parametrize("size", [0, 6])
def test_empty_split_raises(spark, size):
    with pytest.raises(ValueError, match="empty"):
        TimeSplit.of(create_transactions_df(spark, range(size)))


@pytest.mark.parametrize(
    ("times", "expected"),
    [
        ([0, 0, 0, 0, 1, 2, 3, 4, 5, 10], [0, 0, 0, 0, 0, 1, 1, 2, 2, 2]),
        ([7, 7, 7], [0, 0, 0]),
        ([0, 1], [0, 3]),
    ],
)
def test_time_bins_are_right_closed_and_merge_duplicate_edges(spark, times, expected):
    df = create_transactions_df(spark, times)
    assert column(df.withColumns(time_bin_columns(df, bins=4)), "time_bin") == expected


@pytest.mark.parametrize(
    ("size", "kept"),
    [(4, range(4, 8)), (9, range(2, 11)), (12, range(1, 11)), (None, range(1, 11))],
)
def test_select_recent_transactions_skips_fewer_rows_for_small_input(spark, size, kept):
    recent_df = select_recent_transactions(
        create_transactions_df(spark, [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]), size, skip=3
    )
    assert column(recent_df, "transaction_id") == list(kept)
