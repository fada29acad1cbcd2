"""Tests for document quality rules. All texts are synthetic."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.odd_documents import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    sort_rows,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, to_pandas
from txnrisk.llm import quality_rules
from txnrisk.llm.quality_rules import (
    RELATIVE_ERROR,
    QualityRules,
    merge_sketches,
    sketch_quantiles,
)
from txnrisk.llm.queries import QUALITY_RULE_VERDICTS_SQL, quality_rule_verdicts
from txnrisk.runtime import materialize, create_small_dataframe

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
GROUPED_DOCUMENT_SCHEMA = "doc_id bigint, lang string, source string, text string"
RULES = QualityRules(min_docs=20)


def compute_reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map(text.count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_text(word_length, n_symbols=0):
    return " ".join(
        f"{i:0{word_length - (i < n_symbols)}}" + "#" * (i < n_symbols)
        for i in range(60)
    )


@pytest.fixture(scope="module")
def mixed(spark):
    """Return three groups of typical documents (negative IDs), plus outlier texts repeated across groups."""
    typical = (
        [("en", "web", generate_text(4))] * 60
        + [("en", "code", generate_text(4, 30))] * 25
        + [(None, None, generate_text(9))] * 25
    )
    outliers = [
        ("en", "web", generate_text(9)),
        ("en", "web", generate_text(4, 30)),
        (None, None, generate_text(4)),
        ("en", "rare", generate_text(9)),
        ("en", "rare", generate_text(4, 30)),
        ("rare", "rare", generate_text(9)),
    ]
    rows = [
        *((-1 - i, *row) for i, row in enumerate(typical)),
        *((i, *row) for i, row in enumerate(outliers)),
    ]
    return materialize(
        create_small_dataframe(
            spark, [*rows, (6, "en", "web", None)], GROUPED_DOCUMENT_SCHEMA
        )
    )


def test_counts_match_reference_on_edge_case_and_repetitive_texts(spark):
    rng = np.random.default_rng(0)
    fragments = [
        "a ",
        "b\t",
        "é\U0001f600 ",
        "<#> ",
        "\n",
        "\r\n",
        "a b\n",
        "\N{NO-BREAK SPACE}",
    ]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choice(fragments, rng.integers(0, 90)))) for i in range(200)
    ]
    rows += [
        (0, " ".join(map(str, [*range(13), *range(n_words - 13)])))
        for n_words in (49, 51, 52)
    ]
    metrics_df = RULES.measure(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, DOCUMENT_SCHEMA),
            "N_WORDS",
            "_words",
            "_counts",
        )
    )
    expected = [
        (text, "mine", *compute_reference_counts(text or "")) for _, text in rows
    ]
    assert sort_rows(
        metrics_df.select("text", "_words", *COUNT_COLUMNS).collect()
    ) == sort_rows(expected)


def test_sketches_merge_exactly_and_stay_within_error_bound(spark):
    symbol_counts = np.r_[
        np.zeros(300), np.random.default_rng(1).lognormal(6, 2, 1700).round()
    ]
    constant_exprs = (
        "1000 AS n_words",
        "1 AS word_chars",
        "0 AS n_capitals",
        "1 AS n_lines",
        "0 AS n_dup_lines",
    )
    metrics_df = create_small_dataframe(
        spark, enumerate(symbol_counts), "doc_id int, n_symbols double"
    )
    metrics_df = metrics_df.selectExpr(
        "*", *constant_exprs, "0 AS n_repeat_words", "false AS base_failed"
    )
    rules = QualityRules(by=())
    probabilities = [0.1, 0.25, 0.5, 0.99, 1.0]
    merged_df = merge_sketches(
        *(rules.sketch(metrics_df.where(f"doc_id % 3 = {shard}")) for shard in range(3))
    )
    assert sort_rows(merged_df.collect()) == sort_rows(
        rules.sketch(metrics_df).collect()
    )
    actual = (
        sketch_quantiles(merged_df, probabilities)
        .where("rule = 'symbols'")
        .first()
        .quantiles
    )
    np.testing.assert_allclose(
        actual,
        np.quantile(symbol_counts / 1000, probabilities, method="inverted_cdf"),
        RELATIVE_ERROR,
    )


@pytest.mark.parametrize("broadcast_groups", [1, 100])
def test_thresholds_are_per_group_and_small_groups_are_pooled(
    mixed, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_GROUPS", broadcast_groups)
    verdicts = RULES.verdicts(mixed).collect()
    assert sorted(row.doc_id for row in verdicts) == list(range(-110, 7))
    assert {row.doc_id: row.failed_rules for row in verdicts if not row.kept} == {
        0: ["word_length"],
        1: ["symbols"],
        2: ["word_length"],
        3: ["word_length"],
        6: [],
    }


def test_select_preserves_rows_and_computes_metrics_once_without_udf_or_shuffle(
    mixed, capsys
):
    docs_df = with_conflicting_columns(
        mixed, "kept", "n_words", "_row", "_group", "_limits"
    )
    selected_df = RULES.select(docs_df)
    selected_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("sort_array") == 1 and not re.search(
        "Python|Arrow|partitioning", plan
    )
    assert sort_rows(selected_df.collect()) == sort_rows(
        docs_df.where("doc_id < 0 OR doc_id IN (4, 5)").collect()
    )


def test_handles_duplicate_rows_missing_thresholds_and_empty_input(odd_docs):
    docs_df = with_conflicting_columns(
        odd_docs.selectExpr("*", "string(NULL) AS lang", "7 AS source"),
        "group",
        "limits",
        "KEPT",
    )
    assert [row.kept for row in RULES.verdicts(docs_df).collect()] == [False] * len(
        EDGE_CASE_ROWS
    )
    assert RULES.verdicts(docs_df.limit(0)).collect() == []


def test_query_matches_reference_sql_and_retains_clean_documents(
    spark, medium_dir, medium_sql
):
    verdicts = to_pandas(quality_rule_verdicts(spark, medium_dir))
    assert_same_rows(verdicts, medium_sql(QUALITY_RULE_VERDICTS_SQL))
    pass_rates = (
        verdicts[~verdicts.base_failed]
        .merge(medium_sql("FROM labels"))
        .groupby("quality")
        .kept.mean()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1


def test_documents_without_language_or_source_form_one_group(spark):
    # Synthetic texts of distinct words; the last text has symbols inserted between its words.
    texts = [" ".join(f"w{doc_id}x{i}" for i in range(60)) for doc_id in range(30)]
    texts.append(texts[0].replace(" ", "#$% "))
    docs_df = create_small_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    )
    rules = QualityRules()
    assert sorted(rules.select(docs_df).collect()) == list(enumerate(texts[:-1]))
    assert [
        row.doc_id for row in rules.verdicts(docs_df).where("NOT kept").collect()
    ] == [30]
