"""Check quantiles, row numbers, running totals and salted joins against NumPy and pandas."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, to_pandas
from txnrisk.operators import joins, quantiles
from txnrisk.operators.joins import HotKeys
from txnrisk.operators.ordering import with_row_index, with_running_totals
from txnrisk.operators.quantiles import compute_distributions, percentile_ranks
from txnrisk.runtime import create_small_dataframe


@pytest.mark.parametrize("cells", [16, quantiles.REFINED_CELLS])
def test_percentiles_are_exact_regardless_of_bucket_count(spark, monkeypatch, cells):
    monkeypatch.setattr(quantiles, "REFINED_CELLS", cells)
    monkeypatch.setattr(quantiles, "MIN_REFINED_CELLS", 16)
    rng = np.random.default_rng(0)
    columns = {
        "wide": rng.standard_cauchy(600) * 10.0 ** rng.integers(-60, 60, 600),
        "crowded": 5e9 + rng.random(600) * 1e-3,
        "tied": np.where(rng.random(600) < 0.6, 0.0, rng.integers(-3, 3, 600)),
        "gappy": np.where(
            rng.random(600) < 0.5, rng.choice([np.nan, np.inf], 600), rng.random(600)
        ),
        "empty": np.full(600, np.nan),
    }
    df = create_small_dataframe(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    fractions = [Fraction(percent, 100) for percent in (0, 1, 25, 50, 99, 100)]
    distributions = compute_distributions(
        df, list(columns), percentile_ranks(fractions)
    )

    assert set(distributions) == {("wide",), ("crowded",), ("tied",), ("gappy",)}
    for (name,), summary in distributions.items():
        values = np.sort(columns[name][np.isfinite(columns[name])])
        assert summary.at_rank == {
            rank: (values[rank], (values < values[rank]).sum())
            for rank in summary.at_rank
        }
        assert (summary.size, summary.low, summary.high) == (
            len(values),
            values[0],
            values[-1],
        )
        assert summary.mean == pytest.approx(values.mean())
        np.testing.assert_allclose(
            [float(summary.percentile(f)) for f in fractions],
            np.quantile(values, np.float64(fractions)),
        )


def test_integers_beyond_double_precision_stay_exact(spark):
    values = [-(2**63), -1, *(2**62 + offset for offset in range(9)), 2**63 - 1]
    distributions = compute_distributions(
        create_small_dataframe(spark, zip(values), "x bigint"),
        ["x"],
        range,
        value_type="bigint",
    )
    assert [
        distributions["x",].at_rank[rank].value for rank in range(len(values))
    ] == values


def test_rows_are_numbered_per_group_across_partitions(spark):
    df = spark.range(500).selectExpr(
        "if(id < 400, 'big', string(id % 3)) AS kind", "md5(string(id)) AS name"
    )
    expected = to_pandas(df).sort_values("name")
    expected["no"] = expected.groupby("kind").cumcount()
    assert_same_rows(with_row_index(df, ["name"], "no", by=["kind"]), expected)


def test_running_totals_across_partitions(spark):
    df = spark.range(300).selectExpr("int(id < 250) AS kind", "id", "id % 7 AS size")
    expected = to_pandas(df).sort_values("id", ascending=False)
    sizes = expected.groupby("kind")["size"]
    expected = expected.assign(
        running_size=sizes.cumsum(), total_size=sizes.transform("sum")
    )
    assert_same_rows(
        with_running_totals(df, ["kind"], [F.desc("id")], ["size"]), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_splits_hot_key(
    spark, spark_conf, monkeypatch, how
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(900).selectExpr(
        "id AS transaction_id", "if(id < 600, 0, id) AS key"
    )
    lookup_df = spark.range(0, 900, 2).selectExpr("id AS key", "id * 10 AS value")
    joined = to_pandas(
        HotKeys.of(df, ["key"])
        .join(df, lookup_df, how)
        .withColumn("task", F.spark_partition_id())
    )

    assert_same_rows(joined.drop(columns="task"), df.join(lookup_df, "key", how))
    assert joined.task.value_counts().max() < 450
