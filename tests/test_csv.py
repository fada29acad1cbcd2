"""Tests for raw CSV ingestion. All file contents are synthetic, and many are deliberately malformed."""

import csv
import gzip
import io
import math
import re
from itertools import chain, pairwise

import pytest
from hypothesis import settings
from pyspark.sql.types import StructType
from txnrisk.plans import ingest
from txnrisk.schema import ID

HEADER = "TransactionID,isFraud,card1,TransactionAmt,card4"
MALFORMED_LINES = {
    '2,0,1,1.5,"unclosed': "bad_shape",
    '3,0,1,1.5,7" tab': "bad_shape",
    "4,0,1": "bad_shape",
    "5,0,1,1.5,a,b": "bad_shape",
    " ": "bad_shape",
    "x2,0,1,1.5,a": "bad_key",
    "x3,0,1,oops,a": "bad_key",
    ",0,1,1.5,a": "bad_key",
    "6.5,0,1,1.5,a": "bad_key",
    "7,0.5,1,1.5,a": "bad_number",
    "8,0,99999999999999999999,1.5,a": "bad_number",
    "9,0,1,1f,a": "bad_number",
}
CSV_FRAGMENTS = ['1,"', '"', '1,"a', 'a"', "1,a", "a", '""', '",', "", '1,""']


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(*lines, name="raw.csv", line_ending="\n"):
        (tmp_path / "in").mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(
            "".join(line + line_ending for line in lines).encode()
        )
        return str(tmp_path / "in" / name)

    return write_csv


def format_csv(*records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue()


def join_lines_across_splits(joiner, lines, split_offsets):
    """Join lines into records within each input split, then make a second pass over the unresolved lines."""
    bounds = sorted(
        {0, len(lines), *(offset % (len(lines) + 1) for offset in split_offsets)}
    )
    first_pass = list(
        chain.from_iterable(
            joiner.join(iter(lines[start:end]), at_start=start == 0)
            for start, end in pairwise(bounds)
        )
    )
    unresolved = [text for text, resolved in first_pass if not resolved]
    records = [text for text, resolved in first_pass if resolved] + [
        text for text, _ in joiner.join(iter(unresolved), True)
    ]
    return sorted(filter(None, records))


def test_infers_narrowest_lossless_type_for_undeclared_columns(
    spark, csv_file, tmp_path
):
    path = csv_file(
        f"whole,{ID},mixed,huge,wordy,empty,,a.b",
        " 7 ,1,1,9223372036854775808,1,NA,1e999,x",
        "-8,2,2e1,1,inf,,2,y",
        "word,x3,1,1,1,1,1,z",
    )
    valid_df, quarantine_df = ingest.ingest_csv(
        spark, path, str(tmp_path / "out"), StructType.fromDDL("`a.b` string")
    )
    assert valid_df.columns == [
        ID,
        "a.b",
        "whole",
        "mixed",
        "huge",
        "wordy",
        "empty",
        "column_6",
    ]
    assert [dtype for _, dtype in valid_df.dtypes[2:]] == [
        "bigint",
        "double",
        "double",
        "string",
        "double",
        "string",
    ]
    assert sorted(valid_df.collect())[0] == (
        1,
        "x",
        7,
        1.0,
        2.0**63,
        "1",
        None,
        "1e999",
    )
    assert quarantine_df.count() == 1


def test_normalizes_headers_keeps_extra_columns_and_allows_missing_label(
    spark, csv_file, tmp_path
):
    paths = (
        csv_file(
            "TransactionAmt,TransactionID,Score,C1",
            "N/A,1,5,2",
            "2.5,2,6,NA",
            "2.5,2,6,NA",
            "1,x,1,1",
            name="t",
        ),
        csv_file("TransactionID,id-01,DeviceType", "2,-5,mobile", "3,0,desk", name="i"),
    )
    joined_df = ingest.read_csv_sources(
        spark, *paths, ingest.LoadOptions(quarantine=str(tmp_path / "aside"))
    )
    actual_df = joined_df.select(
        ID,
        "transaction_amt",
        "c1",
        "Score",
        "is_fraud",
        "id_01",
        "device_type",
        "has_identity",
    )
    assert sorted(actual_df.collect()) == [
        (1, None, 2, 5, None, None, None, False),
        (2, 2.5, None, 6, None, -5, "mobile", True),
    ]
    assert spark.read.parquet(str(tmp_path / "aside/v000001/transactions")).count() == 1
