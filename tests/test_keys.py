import logging

import pytest

from txnrisk.functions.keys import (
    CARD,
    DEVICE,
    LENIENT_KEYS,
    LOCALITY,
    NETWORK,
    KeyDefinition,
    with_entity_keys,
)
from txnrisk.functions.values import to_string_sql
from txnrisk.runtime import create_small_dataframe

DEVICE_SCHEMA = "id_30 string, id_31 string, id_32 double, id_33 string, device_type string, device_info string"


def collect_entity_keys(spark, key_def, schema, rows):
    return [
        row[key_def.name]
        for row in with_entity_keys(
            create_small_dataframe(spark, rows, schema), [key_def]
        ).collect()
    ]


def test_device_key_treats_null_and_nan_as_missing_but_not_empty_string(spark):
    cases = {
        ("os", "br", 24.0, "800x600", "mobile", "m1"): "os_br_24.0_800x600_mobile_m1",
        ("os", "br", None, None, "mobile", "m1"): "os_br_nan_nan_mobile_m1",
        ("nan", "br", float("nan"), None, "mobile", "m1"): "missing_device",
        ("", "", None, "", "", ""): "__nan___",
        ("NaN", " nan", float("inf"), "x", "Ü", "a_b"): "NaN_ nan_nan_x_Ü_a_b",
    }
    assert collect_entity_keys(spark, DEVICE, DEVICE_SCHEMA, cases) == list(
        cases.values()
    )


def test_lenient_device_key_requires_only_two_fields(spark):
    rows = [("os", "br", None, None, None, None), ("os", None, None, None, None, None)]
    assert collect_entity_keys(spark, LENIENT_KEYS[1], DEVICE_SCHEMA, rows) == [
        "os_br_nan_nan_nan_nan",
        "missing_device",
    ]


def test_network_and_locality_sentinels(spark):
    network_keys = collect_entity_keys(
        spark,
        NETWORK,
        "id_17 double, id_19 double, id_20 double",
        [(1.0, None, 3.0), (1.0, None, None)],
    )
    locality_keys = collect_entity_keys(
        spark, LOCALITY, "addr1 double, addr2 double", [(None, 87.0), (None, None)]
    )
    assert network_keys == ["1.0_nan_3.0", "missing_network"]
    assert locality_keys == ["nan_87.0", "missing_locality"]


def test_card_anchor_day_is_truncated_toward_zero(spark):
    schema = "card1 bigint, addr1 double, card2 double, card5 double, card6 string, transaction_dt bigint, d1 double"
    anchor_days = {
        0.0: "-1",
        1.0: "0",
        2.0: "0",
        None: "-9999",
        float("nan"): "-9999",
        1e20: "1" + "0" * 20,
    }
    rows = [(1000, 315.0, None, 226.0, "debit", 129_600, age) for age in anchor_days]
    assert collect_entity_keys(spark, CARD, schema, rows) == [
        f"1000_315.0_nan_226.0_debit_{day}" for day in anchor_days.values()
    ]


def test_key_with_missing_source_column_is_skipped_with_warning(spark, caplog):
    df = create_small_dataframe(spark, [(1.0, 2.0)], "addr1 double, addr2 double")
    with caplog.at_level(logging.WARNING):
        assert with_entity_keys(df).columns == ["addr1", "addr2", "locality_id"]
    assert "card_id" in caplog.text


def test_sentinel_requires_missing_value_threshold():
    with pytest.raises(ValueError):
        KeyDefinition("mail", ("p_emaildomain",), sentinel="missing_mail")


def test_doubles_are_formatted_without_scientific_notation(spark):
    cases = {
        315.0: "315.0",
        -45.0: "-45.0",
        0.0: "0.0",
        0.1: "0.1",
        1e7: "10000000.0",
        -1.25e-5: "-0.0000125",
    }
    formatted_df = create_small_dataframe(spark, zip(cases), "x double").selectExpr(
        to_string_sql("x", "double")
    )
    assert [text for (text,) in formatted_df.collect()] == list(cases.values())
