import math
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.odd_documents import (
    EDGE_CASE_ROWS,
    SENTENCE,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.brute_force import auc
from tests.support.compare import to_pandas
from txnrisk.llm import count_exchange, cross_entropy
from txnrisk.llm.count_exchange import ShardRouter
from txnrisk.llm.cross_entropy import (
    OUTER_PUNCTUATION,
    compute_cross_entropy_difference,
)
from txnrisk.llm.packing import pack_integers, unpack_integers
from txnrisk.llm.queries import cross_entropy_scores, held_out


def compute_reference_scores(rows, target_texts, order, min_count, prior):
    def tokenize(text):
        return [
            word.lower().strip(OUTER_PUNCTUATION)
            for word in re.findall(r"[^ \t-\r]+", text or "")
        ]

    word_counts = Counter(word for text in target_texts for word in tokenize(text))
    vocabulary = {word for word, count in word_counts.items() if count >= min_count}

    def extract_ngrams(text):
        tokens = (
            [" start"] * (order - 1)
            + [w if w in vocabulary else " unknown" for w in tokenize(text)]
            + [" end"]
        )
        return [
            tuple(tokens[start : start + order])
            for start in range(len(tokens) - order + 1)
        ]

    def fit_model(texts, n_left_out):
        events = [
            ngram[offset:]
            for text in texts
            for ngram in extract_ngrams(text)
            for offset in range(order)
        ]
        counts = Counter(events)
        context_counts = Counter(event[:-1] for event in events)

        def compute_surprisal(ngram):
            prob = (counts[ngram[-1:]] - n_left_out + 1) / (
                context_counts[()] - n_left_out + len(vocabulary) + 2
            )
            for size in range(2, order + 1):
                event = ngram[-size:]
                prob = (counts[event] - n_left_out + prior * prob) / (
                    context_counts[event[:-1]] - n_left_out + prior
                )
            return -math.log2(prob)

        return lambda text: np.mean(
            [compute_surprisal(ngram) for ngram in extract_ngrams(text)]
        )

    target_loss = fit_model(target_texts, 0)
    background_loss = fit_model([text for _, text in rows], 1)
    for doc_id, text in rows:
        losses = target_loss(text), background_loss(text)
        n_unknown = sum(word not in vocabulary for word in tokenize(text))
        yield doc_id, len(tokenize(text)) + 1, n_unknown, *losses, losses[0] - losses[1]


@pytest.mark.parametrize(
    ("order", "target", "fan_out"),
    [
        (2, [], 256),
        (2, [SENTENCE, None, "", "the old dog, ha ha"], 2),
        (3, [SENTENCE, SENTENCE, "word1 " * 3], 256),
    ],
)
def test_losses_from_sharded_counts_match_reference(
    spark, odd_docs, monkeypatch, order, target, fan_out
):
    monkeypatch.setattr(count_exchange, "MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 60)
    monkeypatch.setattr(cross_entropy, "KEYS_PER_SHARD", 9000)
    docs = with_conflicting_columns(odd_docs, "score", "block", "is_target")
    actual = compute_cross_entropy_difference(
        docs, create_documents_df(spark, target), order, min_count=2, prior=3.0
    ).collect()
    expected = compute_reference_scores(EDGE_CASE_ROWS, target, order, 2, 3.0)
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: repr(row[:3]))
        for rows in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    np.testing.assert_allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], atol=1e-9
    )


def test_empty_input_returns_no_rows(odd_docs):
    assert compute_cross_entropy_difference(odd_docs.limit(0), odd_docs).collect() == []
    assert (
        compute_cross_entropy_difference(odd_docs.limit(0), odd_docs.limit(0)).collect()
        == []
    )


@pytest.mark.parametrize("shards", [40, 400, 40_000, 4_000_000])
def test_request_fan_out_per_block_is_bounded(shards):
    router = ShardRouter.to(shards, mixer=0x9E3779B97F4A7C15)
    keys = np.arange(100_000)
    assert shards <= router.shards < 1.1 * shards
    assert len(router.requests(0, False, keys, keys)) <= count_exchange.MAX_FAN_OUT


def test_rejects_ngram_order_that_would_cause_key_collisions(odd_docs):
    with pytest.raises(ValueError, match="too many to number"):
        compute_cross_entropy_difference(odd_docs, odd_docs, order=7)


def test_query_matches_reference_and_scores_low_quality_docs_further_from_target(
    spark, medium_dir, medium_sql
):
    scores = to_pandas(
        cross_entropy_scores(spark, medium_dir).withColumn("held_out", held_out())
    )
    rows = scores.merge(medium_sql("FROM documents LEFT JOIN labels USING (doc_id)"))
    target_texts = rows.text[(rows.quality == 1) & ~rows.held_out]
    expected = list(
        compute_reference_scores(
            rows[["doc_id", "text"]].values, target_texts, 2, 2, 500.0
        )
    )
    np.testing.assert_allclose(rows[scores.columns[:6]], expected, atol=1e-9)
    holdout = rows[rows.held_out].dropna(subset="quality")
    assert auc(holdout.quality, -holdout.score) > 0.8


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-(2**63), 2**63 - 1)) | st.lists(st.integers(0, 300)))
def test_integer_packing_round_trips(values):
    assert unpack_integers(pack_integers(np.array(values, np.int64))).tolist() == values
