import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.functions.dictionary import index_of_sql
from txnrisk.operators import fitting, preprocessing
from txnrisk.operators.fitting import fit_numeric
from txnrisk.operators.preprocessing import Preprocessor
from txnrisk.plans.preprocess import PreprocessedStore, preprocess_history
from txnrisk.runtime import create_small_dataframe
from txnrisk.schema import Features

SCHEMA = "transaction_id bigint, x double, zone double, flag string"
FEATURES = Features(("x",), ("zone", "flag"))
TRAIN_ROWS = [
    (1, 1.0, 100.0, "T"),
    (2, 2.0, 9.0, "t"),
    (3, 3.0, -300.0, "missing"),
    (4, None, float("nan"), None),
]
INFERENCE_ROWS = [
    (5, 4.0, 9.0, "t"),
    (6, float("inf"), 7.0, "new"),
    (7, None, None, None),
]


@pytest.fixture(scope="module")
def state(spark):
    return Preprocessor.fit(
        create_small_dataframe(spark, TRAIN_ROWS, SCHEMA), FEATURES, max_one_hot=3
    )


@pytest.mark.parametrize(
    ("strategy", "fill"),
    [("median", 2.5), ("mean", 3.0), ("most_frequent", 1.0), ("constant", 0.0)],
)
def test_mean_and_scale_are_computed_after_imputation(spark, strategy, fill):
    values = [1.0, 1.0, 2.0, 3.0, 3.0, 8.0]
    (fitted,) = fit_numeric(
        create_small_dataframe(spark, zip([*values, None, np.nan]), "x double"),
        ["x"],
        strategy,
    )
    imputed = np.array([*values, fill, fill])
    assert (fitted.missing_count, fitted.fill_value) == (2, fill)
    assert (fitted.mean_value, fitted.scale_value) == pytest.approx(
        (imputed.mean(), imputed.std())
    )


def test_all_null_and_constant_features_get_unit_scale(spark):
    df = create_small_dataframe(
        spark, [(None, 0.1)] * 7 + [(None, None)], "empty double, constant double"
    )
    fitted = fit_numeric(df, df.columns)
    assert [(s.fill_value, s.mean_value, s.scale_value) for s in fitted] == [
        (0, 0, 1),
        (0.1, 0.1, 1),
    ]


def test_numeric_categories_sort_by_value_and_strings_by_code_point(state):
    assert [s.categories for s in state.categorical] == [
        ["-300.0", "9.0", "100.0", "missing"],
        ["T", "missing", "t"],
    ]
    assert state.tree_columns == ["x", "zone", "flag_T", "flag_missing", "flag_t"]


def test_unseen_categories_encode_as_minus_one_or_all_zero_one_hot(spark, state):
    rows = state.tree_view(
        create_small_dataframe(spark, INFERENCE_ROWS, SCHEMA)
    ).collect()
    np.testing.assert_allclose(
        [row.features for row in rows],
        [[8**0.5, 1, 0, 0, 1], [0, -1, 0, 0, 0], [0, 3, 0, 1, 0]],
    )


def test_save_and_load_preserves_encoding(spark, state, tmp_path):
    state.save(str(tmp_path))
    df = create_small_dataframe(spark, INFERENCE_ROWS, SCHEMA)
    assert (
        Preprocessor.load(spark, str(tmp_path)).transform(df).collect()
        == state.transform(df).collect()
    )


@pytest.mark.parametrize("dictionary_bytes", [0, 400, 10_000])
def test_large_vocabulary_lookup_and_join_match_inline_encoding(
    spark, state, monkeypatch, dictionary_bytes
):
    monkeypatch.setattr(preprocessing, "MAX_DICTIONARY_BYTES", dictionary_bytes)
    monkeypatch.setattr(fitting, "MAX_INLINE_CATEGORIES", 2)
    monkeypatch.setattr(fitting, "MAX_INLINE_BYTES", 0)
    join_state = Preprocessor.fit(
        create_small_dataframe(spark, TRAIN_ROWS, SCHEMA), FEATURES, max_one_hot=2
    )
    inference_df = create_small_dataframe(spark, INFERENCE_ROWS, SCHEMA)
    assert [s.categories for s in join_state.categorical] == [None, None]
    assert (
        sorted(join_state.transform(inference_df).collect())
        == state.transform(inference_df).collect()
    )


@pytest.mark.parametrize("padding", [0, 3_000])
def test_index_of_sql_handles_arbitrary_strings_in_short_and_long_lists(spark, padding):
    edge_cases = [
        "",
        " ",
        "a",
        "A",
        "a ",
        "null",
        "it's",
        '"',
        "\\",
        "${x}",
        "\n\t\x00",
        "é",
        "\U0001f600",
        "long " * 20_000,
    ]
    vocabulary = edge_cases + [f"card {i}" for i in range(padding)]
    input_df = create_small_dataframe(
        spark, zip([*vocabulary, "absent", "É", None]), "text string"
    )
    actual = (
        input_df.repartition(2)
        .selectExpr("text", f"{index_of_sql(vocabulary, 'text')} AS place")
        .collect()
    )
    assert dict(actual) == {text: i for i, text in enumerate(vocabulary)} | {
        "absent": -1,
        "É": -1,
        None: None,
    }


def test_encoding_ten_thousand_categories_adds_no_job_join_or_shuffle(
    spark, tmp_path, capsys
):
    df = spark.range(12_000).selectExpr(
        "id AS transaction_id", "'card ' || id AS card", "double(-1 - id) AS device"
    )
    Preprocessor.fit(
        df.filter("transaction_id < 10000"), Features((), ("card", "device"))
    ).save(str(tmp_path))
    preprocessor = Preprocessor.load(spark, str(tmp_path))
    tracker = spark.sparkContext.statusTracker()

    jobs_before = set(tracker.getJobIdsForGroup())
    encoded_df = preprocessor.transform(df)
    card_codes = {
        card: code for code, card in enumerate(sorted(range(10_000), key=str))
    }
    assert encoded_df.collect() == [
        (i, card_codes.get(i, -1), max(9_999 - i, -1)) for i in range(12_000)
    ]
    assert len(set(tracker.getJobIdsForGroup()) - jobs_before) <= 1
    encoded_df.explain()
    plan = capsys.readouterr().out
    assert "*(1) Project" in plan and not any(
        node in plan for node in ("Exchange", "Join", "from_json")
    )


def test_smallest_vocabularies_are_inlined_within_byte_limit(spark):
    df = spark.range(600).selectExpr(
        "lpad(id, 3, '0') AS short", "lpad(id, 2000, '0') AS long"
    )
    preprocessor = Preprocessor.fit(df, Features((), ("long", "short")))
    assert [s.categories is not None for s in preprocessor.categorical] == [False, True]
    assert sorted(preprocessor.transform(df).collect()) == [(i, i) for i in range(600)]


def test_non_inlined_vocabularies_share_one_broadcast_without_shuffle(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(fitting, "MAX_INLINE_BYTES", 0)
    df = spark.range(12_000).selectExpr(
        "id AS transaction_id", "'card ' || id AS card", "double(-1 - id) AS device"
    )
    Preprocessor.fit(
        df.filter("transaction_id < 10000"), Features((), ("card", "device"))
    ).save(str(tmp_path))
    preprocessor = Preprocessor.load(spark, str(tmp_path))
    tracker = spark.sparkContext.statusTracker()

    jobs_before = set(tracker.getJobIdsForGroup())
    encoded_df = preprocessor.transform(df)
    assert set(tracker.getJobIdsForGroup()) <= jobs_before
    card_codes = {
        card: code for code, card in enumerate(sorted(range(10_000), key=str))
    }
    assert sorted(encoded_df.collect()) == [
        (i, card_codes.get(i, -1), max(9_999 - i, -1)) for i in range(12_000)
    ]
    encoded_df.explain()
    plan = capsys.readouterr().out.split("Initial Plan")[0]
    assert (
        plan.count("- BroadcastExchange") == plan.count("ReusedExchange") == 1
        and "partitioning" not in plan
    )


def test_invalid_inputs_are_rejected(spark, state, tmp_path):
    inference_df = create_small_dataframe(spark, INFERENCE_ROWS, SCHEMA)
    with pytest.raises(ValueError, match="lacks"):
        state.transform(inference_df.drop("x"))
    with pytest.raises(TypeError):
        state.transform(inference_df.withColumn("x", F.lit("text")))
    with pytest.raises(ValueError, match="empty"):
        Preprocessor.fit(inference_df.limit(0), FEATURES)
    with pytest.raises(FileNotFoundError):
        Preprocessor.load(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        PreprocessedStore(spark, str(tmp_path)).view("tree", "train")
    with pytest.raises(ValueError, match="is_fraud"):
        preprocess_history(inference_df, str(tmp_path))
