"""Tests for spelling variant grouping. The data is synthetic, and many words are deliberately misspelled."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.llm.odd_documents import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    sort_rows,
    with_conflicting_columns,
)
from txnrisk.llm import spelling
from txnrisk.llm.spelling import group_variants, extract_words
from txnrisk.operators import joins
from txnrisk.runtime import create_small_dataframe


def compute_reference_groups(counts, dominance=10):
    """Compute the expected variant groups by enumerating every single-character edit of each word."""
    alphabet = set("".join(counts))

    def find_neighbors(word):
        splits = [
            (word[:i], word[i + n_deleted :])
            for i in range(len(word) + 1)
            for n_deleted in (0, 1)
        ]
        return {
            prefix + char + suffix
            for (prefix, suffix), char in product(splits, ["", *alphabet])
        } & counts.keys() - {word}

    def find_dominant_form(word):
        best = min(
            find_neighbors(word),
            key=lambda neighbor: (-counts[neighbor], neighbor),
            default=None,
        )
        return best if best and counts[best] >= dominance * counts[word] else None

    def find_root(word):
        return find_root(forms[word]) if forms[word] else word

    forms = {word: find_dominant_form(word) for word in counts}
    return [
        (
            word,
            forms[word],
            find_root(word),
            n,
            len(find_neighbors(word)),
            counts.get(forms[word]),
        )
        for word, n in counts.items()
    ]


def create_occurrences_df(spark, counts):
    counts_df = create_small_dataframe(spark, counts.items(), "word string, n int")
    return with_conflicting_columns(
        counts_df.selectExpr("explode(array_repeat(word, n)) AS word"),
        "n",
        "form",
        "rest",
    )


@pytest.mark.parametrize(
    ("words_per_chunk", "broadcast_rows"), [(10**6, 10**6), (3, 10**6), (40, 0)]
)
def test_splitting_oversized_chunks_preserves_all_pairs(
    spark, monkeypatch, words_per_chunk, broadcast_rows
):
    monkeypatch.setattr(spelling, "MAX_WORDS_PER_CHUNK", words_per_chunk)
    monkeypatch.setattr(spelling, "MAX_BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    rng = np.random.default_rng(0)
    words = [
        "".join(rng.choice(list("aé\U0001f600"), rng.integers(1, 8)))
        for _ in range(900)
    ]
    counts = {
        word: int(2 ** rng.integers(0, 6))
        for word in words + ["common" + word for word in words[:400]]
    }
    actual_df = group_variants(
        create_occurrences_df(spark, counts), min_length=1, min_count=1, dominance=3
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        compute_reference_groups(counts, 3)
    )


def test_dominant_forms_require_10x_frequency_and_resolve_to_root(spark):
    counts = {
        "necessary": 2000,
        "necessery": 200,
        "necesery": 20,
        "nesesery": 2,
        "neccessery": 21,
    }
    counts |= {"tiedwor": 3, "tiedworé": 30, "tiedworz": 30, "lonesome": 2}
    ignored = {"necesssary": 1, "tiedwo": 900, None: 5}
    actual = {
        row.word: row[1:]
        for row in group_variants(
            create_occurrences_df(spark, counts | ignored)
        ).collect()
    }
    assert actual == {
        word: tuple(rest) for word, *rest in compute_reference_groups(counts)
    }
    assert actual["nesesery"] == ("necesery", "necessary", 2, 1, 20)
    assert (
        actual["neccessery"][:2] == (None, "neccessery")
        and actual["tiedwor"][0] == "tiedworz"
    )


def test_iterations_are_bounded_by_longest_chain_when_dominance_is_near_one(spark):
    counts = {"b" * i + "a" * (14 - i): 2 + i for i in range(15)} | {
        "frequent": 5_000,
        "frequemt": 2,
    }
    actual = group_variants(
        create_occurrences_df(spark, counts), dominance=1.001
    ).collect()
    assert sort_rows(actual) == sort_rows(compute_reference_groups(counts, 1.001))
    assert {row.root for row in actual} == {"b" * 14, "frequent"}


def test_handles_edge_case_documents_and_very_long_words(spark):
    extra_rows = [
        (20, " ".join(["x" * 600] * 20 + ["x" * 599] * 2)),
        (21, "ÉCLAIRAGE, Éclairage; éclairage l'éclairage"),
    ]
    words_df = extract_words(
        with_conflicting_columns(
            create_small_dataframe(spark, EDGE_CASE_ROWS + extra_rows, DOCUMENT_SCHEMA),
            "word",
            "run",
        )
    )
    short_word_counts = {
        "another": 1,
        "document": 1,
        "numbered": 1,
        "endoftext": 1,
        "Éclairage": 2,
        "éclairage": 2,
    }
    assert Counter(row.word for row in words_df.collect()) == short_word_counts | {
        "x" * 5000: 1,
        "x" * 600: 20,
        "x" * 599: 2,
    }
    assert sort_rows(group_variants(words_df).collect()) == sort_rows(
        [
            ("x" * 600, None, "x" * 600, 20, 1, None),
            ("x" * 599, "x" * 600, "x" * 600, 2, 1, 20),
            *((word, None, word, 2, 1, None) for word in ("Éclairage", "éclairage")),
        ]
    )


def test_empty_input_returns_no_groups(odd_docs):
    assert group_variants(extract_words(odd_docs.limit(0))).collect() == []
