"""Tests for physical plan properties that affect performance at scale."""

import re
from pathlib import Path

import pytest

from txnrisk.operators.ordering import with_running_totals
from txnrisk.queries import (
    common,
    drift,
    evaluation,
    exploration,
    graph,
    preparation,
    review,
)
from txnrisk.schema import ID
from txnrisk.sources.tables import SourceTables


@pytest.fixture
def plan_of(spark_conf, capsys):
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_split_pushes_down_filter_prunes_columns_and_eliminates_unused_join(
    spark, small_dir, plan_of
):
    tables = SourceTables(spark, small_dir)
    plan = plan_of(
        common.time_split(tables).only(tables.history(), "train").select(ID, "c1")
    )
    assert "LessThan(transaction_dt" in plan
    assert (
        "ReadSchema: struct<transaction_id:bigint,transaction_dt:bigint,c1:double>"
        in plan
    )
    assert "Join" not in plan


def test_feed_deduplicates_before_single_shuffle_per_join_side(
    spark, small_dir, plan_of
):
    plan = plan_of(SourceTables(spark, small_dir).feed(["c1", "id_01"]))
    assert len(re.findall(r"\) Exchange", plan)) == 2
    assert "row_number(), 1, Partial" in plan and "partial_first" in plan


def test_encoding_uses_no_shuffle_or_python_udf(spark, small_dir, tmp_path, plan_of):
    tables = SourceTables(spark, small_dir)
    preprocessor = common.fit_preprocessor(tables)
    tables.history(preprocessor.features.columns).write.parquet(
        str(tmp_path / "joined")
    )
    plan = plan_of(
        preprocessor.tree_view(spark.read.parquet(str(tmp_path / "joined")), ID)
    )
    assert not re.search("Exchange|Python", plan)


def test_linked_history_is_not_rejoined_after_fitting(spark, small_dir, plan_of):
    linked_df, _ = common.load_linked_history(SourceTables(spark, small_dir))
    assert not re.search("Exchange|Join", plan_of(linked_df))


def test_running_totals_shuffle_only_offsets_after_sort(spark, plan_of):
    df = spark.range(99).selectExpr("id % 2 AS kind", "id", "1 AS n")
    plan = plan_of(with_running_totals(df, ["kind"], ["id"], ["n"]))
    streamed_side = plan[: plan.index("BroadcastExchange")]
    assert "Scan ExistingRDD" in streamed_side and "Exchange" not in streamed_side


@pytest.mark.parametrize(
    "query",
    [
        preparation.time_split,
        exploration.entity_profile,
        exploration.top_categories,
        drift.feature_shift,
        drift.density_drift,
        graph.graph_edges,
        evaluation.ranking_curves,
        review.analyze_thresholds,
    ],
)
def test_no_cross_join_single_partition_or_row_udf(spark, small_dir, plan_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BatchEvalPython",
        plan_of(query(spark, small_dir)),
    )
