from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from tests.llm.odd_documents import (
    EDGE_CASE_ROWS,
    sort_rows,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.brute_force import auc
from tests.support.compare import to_pandas
from txnrisk.llm.documents import sample_labelled_documents
from txnrisk.llm.quality import HASH_BUCKETS, QualityModel
from txnrisk.llm.queries import fit_quality_model, quality_grades
from txnrisk.llm.regression import SparseRows, cumulative_link_loss, fit_cumulative_link
from txnrisk.runtime import create_small_dataframe
from txnrisk.sources.tables import SourceTables

RATING_SCHEMA = "doc_id bigint, grade int"


@pytest.fixture(scope="module")
def graded(spark):
    """Return synthetic documents, their grades, and a model fitted on the first 300.

    The frequency of the word "careful" increases with the grade.
    """
    rng = np.random.default_rng(0)
    grades = rng.choice([1, 2, 3, 5], 400)
    texts = [
        " ".join(rng.choice(["careful", "sloppy"], 120, p=[grade / 6, 1 - grade / 6]))
        for grade in grades
    ]
    docs = create_documents_df(spark, texts)
    return (
        docs,
        grades,
        QualityModel.fit(
            docs,
            create_small_dataframe(spark, enumerate(grades[:300]), RATING_SCHEMA),
            buckets=64,
        ),
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    rows = SparseRows(np.full(40, 3), rng.integers(0, 5, 120), rng.normal(size=120))
    point = rng.normal(size=8)
    ranks = np.arange(40) % 4

    def objective(params):
        return cumulative_link_loss(params, rows, ranks, 5, 0.3)

    numerical_gradient = [
        (objective(point + step)[0] - objective(point - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    np.testing.assert_allclose(objective(point)[1], numerical_gradient, rtol=1e-6)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(20_000, 2))
    ranks = np.searchsorted(
        [-1.0, 0.5, 2.0], features @ [1.5, -0.5] + rng.logistic(size=len(features))
    )
    rows = SparseRows(
        np.full(len(features), 2), np.tile([0, 1], len(features)), features.ravel()
    )
    np.testing.assert_allclose(
        np.r_[fit_cumulative_link(rows, ranks, 2, 0.0)],
        [1.5, -0.5, -1, 0.5, 2],
        atol=0.07,
    )


def test_predicts_held_out_grades_on_training_scale(graded):
    docs, grades, model = graded
    holdout = to_pandas(model.score(docs, min_grade=3)).sort_values("doc_id")[300:]
    assert (
        model.grades.tolist() == [1, 2, 3, 5] and (np.diff(model.thresholds) > 0).all()
    )
    assert np.abs(holdout.expected_grade - grades[300:]).mean() < 0.4
    assert (holdout.keep == (grades[300:] >= 3)).mean() > 0.9


def test_reloaded_model_handles_edge_cases(spark, graded, odd_docs, tmp_path):
    graded[2].save(spark, str(tmp_path / "model.json"))
    model = QualityModel.load(spark, str(tmp_path / "model.json"))
    docs = with_conflicting_columns(odd_docs, "keep")
    scored = model.score(docs, min_grade=3).collect()
    assert scored == graded[2].score(docs, min_grade=3).collect() and len(
        scored
    ) == len(EDGE_CASE_ROWS)
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        for row in scored
    )
    assert scored[0].expected_grade == scored[1].expected_grade
    selected_df = model.select(docs, min_grade=3).select(
        "doc_id", "text", "keep", "_keep"
    )
    assert sort_rows(selected_df.collect()) == sort_rows(
        (row.doc_id, row.text, "mine", "mine") for row in scored if row.keep
    )
    assert model.score(docs.limit(0), min_grade=3).collect() == []


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, 1.0)),
        ([(4, None), (None, 1)], (None, 1.0)),
        ([(4, 1), (1, 1)], (1.0, 0.0)),
    ],
)
def test_too_few_distinct_grades_produce_constant_model(
    spark, odd_docs, ratings, expected
):
    model = QualityModel.fit(
        odd_docs, create_small_dataframe(spark, ratings, RATING_SCHEMA)
    )
    assert set(
        model.score(odd_docs, min_grade=2)
        .select("expected_grade", "tail_probability")
        .collect()
    ) == {expected}


def test_labelled_sample_is_bounded_and_deduplicated(spark):
    docs = spark.range(500).selectExpr(
        "id doc_id", "if(id < 250, 'copy', string(id)) text", "int(id < 9) grade"
    )
    assert sample_labelled_documents(docs, docs, "grade", 40).count() < 40
    assert sample_labelled_documents(docs, docs, "grade", 500).where(
        F.col("text") == "copy"
    ).collect() == [("copy", 0.0)]


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir, medium_sql):
    holdout = to_pandas(quality_grades(spark, medium_dir).where("held_out")).merge(
        medium_sql("FROM labels")
    )
    assert holdout.keep[holdout.quality == 1].mean() > 0.98
    assert holdout.keep[holdout.quality == 0].mean() < 0.15
    assert auc(holdout.quality, holdout.expected_grade) > 0.97


def test_fit_logs_non_convergence_at_max_steps(caplog):
    ones = np.ones(4, np.int64)
    fit_cumulative_link(
        SparseRows(ones, ones - 1, np.arange(4.0)),
        np.array([0, 0, 1, 1]),
        1,
        0.1,
        max_steps=1,
    )
    assert "not converged in 1 steps" in caplog.text


def test_query_matches_reference_scorer(spark, small_dir):
    tables = SourceTables(spark, small_dir)
    model = fit_quality_model(tables)

    def get_word_shape(word):
        return regex.sub(
            r"\pN+",
            "9",
            regex.sub(r"\p{Lu}+", "A", regex.sub(r"[\p{Ll}\p{Lo}\pM]+", "a", word)),
        )

    def compute_margin(words):
        shapes = list(map(get_word_shape, words))
        bigrams = list(pairwise(words))
        counts = Counter(
            xxhash.xxh3_64_intdigest(word.lower().encode()) % HASH_BUCKETS
            for word in words
        )
        counts.update(
            ~xxhash.xxh3_64_intdigest(shape.encode()) % 2**64 % HASH_BUCKETS
            for shape in shapes
        )
        dense_features = [
            sum("a" not in shape and "A" not in shape for shape in shapes),
            sum("a" not in shape and "A" in shape for shape in shapes),
            sum(bool(regex.search("[^aA9]{2}", shape)) for shape in shapes),
            sum(first == second for first, second in bigrams),
            len(bigrams) - len(set(bigrams)),
            1,
        ]
        counts.update(dict(enumerate(dense_features, HASH_BUCKETS)))
        return sum(
            model.weights[index] * (n / max(len(words), 1)) ** 0.5
            for index, n in counts.items()
        )

    for row in (
        quality_grades(spark, small_dir).join(tables["documents"], "doc_id").collect()
    ):
        tail_probs = 1 / (
            1
            + np.exp(
                model.thresholds
                - compute_margin(regex.findall(r"[^ \t-\r]+", row.text))
            )
        )
        assert (row.expected_grade, row.tail_probability) == pytest.approx(
            (tail_probs.sum(), tail_probs[0]), abs=1e-5
        )
