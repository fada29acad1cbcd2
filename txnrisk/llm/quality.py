"""Document quality classifier: ordinal regression on hashed text features.

All grades share one weight vector and are separated by ordered thresholds on the linear score. Each document gets an
expected grade for ranking, and the probability of reaching a minimum grade for filtering.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.documents import (
    TEXT,
    sample_labelled_documents,
    filter_by_text,
    with_text_results,
)
from txnrisk.llm.regression import MAX_STEPS, SparseRows, fit_cumulative_link, sigmoid
from txnrisk.llm.words import TokenizedTexts, hash_strings, to_list_array
from txnrisk.sources import files

MAX_TRAINING_ROWS = 10_000
HASH_BUCKETS = 2**16

# Word shape substitutions: "Hello," becomes "Aa," and "B2B!!" becomes "A9A!!".
_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\pM]+", "a"), (r"\p{Lu}+", "A"), (r"\pN+", "9"))
_SHAPE_FEATURE_PATTERNS = ("^[^aA]*$", "^[^a]*A[^a]*$", "[^aA9]{2}")
_NUM_TEXT_FEATURES = len(_SHAPE_FEATURE_PATTERNS) + 3


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model: P(grade > grades[k]) = sigmoid(features . weights - thresholds[k])."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        grade_col: str = "grade",
        max_rows: int = MAX_TRAINING_ROWS,
        buckets: int = HASH_BUCKETS,
        penalty: float = 0.1,
        max_steps: int = MAX_STEPS,
    ) -> QualityModel:
        """Fit on a sample of at most `max_rows` documents, labelled by doc_id with the numeric `grade_col` of `ratings`.

        The grades in the sample define the model's scale. If there is only one, it is predicted for every document.
        """

        def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for batch in batches:
                features = extract_hashed_features(batch[TEXT], buckets)
                yield {
                    "columns": to_list_array(features.columns, features.lengths),
                    "values": to_list_array(features.values, features.lengths),
                }

        sample = sample_labelled_documents(docs, ratings, grade_col, max_rows)
        sample = with_text_results(
            sample, extract_features, "columns array<int>, values array<float>"
        )
        sample = (
            sample.selectExpr("label", "columns", "values", f"xxhash64({TEXT}) AS key")
            .toArrow()
            .sort_by("key")
        )
        grades, ranks = np.unique_inverse(sample["label"].to_numpy())
        if len(grades) < 2:
            return cls(grades, np.zeros(0), np.zeros(buckets + _NUM_TEXT_FEATURES))
        lengths = pc.list_value_length(sample["columns"]).to_numpy()
        features = SparseRows(
            lengths,
            *(
                pc.list_flatten(sample[name]).to_numpy()
                for name in ("columns", "values")
            ),
        )
        weights, thresholds = fit_cumulative_link(
            features, ranks, buckets + _NUM_TEXT_FEATURES, penalty, max_steps
        )
        return cls(grades, thresholds, weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        return cls(
            **{
                name: np.array(values)
                for name, values in files.read_json(spark, path).items()
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(
            spark, path, {name: values.tolist() for name, values in vars(self).items()}
        )

    def score(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Add `expected_grade`, `tail_probability` = P(grade >= `min_grade`), and `keep` (P >= `min_probability`).

        Existing columns with these names are replaced. Null text is scored as empty, using only the length feature. A
        model trained without ratings keeps every row, with a null grade and probability 1. Texts are never truncated;
        scoring uses about 140 bytes of memory per word.
        """
        return with_text_results(
            docs,
            lambda batches: self._judge(batches, min_grade, min_probability),
            "expected_grade double, tail_probability double, keep boolean",
        )

    def select(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that `score` would flag as `keep`, without adding columns."""
        return filter_by_text(
            docs, lambda batches: self._judge(batches, min_grade, min_probability)
        )

    def _judge(
        self,
        batches: Iterator[pa.RecordBatch],
        min_grade: float,
        min_probability: float,
    ) -> Iterator[dict]:
        for batch in batches:
            margins = extract_hashed_features(
                batch[TEXT], len(self.weights) - _NUM_TEXT_FEATURES
            ).times(self.weights)
            prob_at_least = sigmoid(
                margins[:, None] - np.r_[-np.inf, self.thresholds, np.inf]
            )
            expected_grades = (
                -np.diff(prob_at_least) @ self.grades
                if len(self.grades)
                else [None] * len(batch)
            )
            tail_probs = prob_at_least[:, np.searchsorted(self.grades, min_grade)]
            yield {
                "expected_grade": expected_grades,
                "tail_probability": tail_probs,
                "keep": tail_probs >= min_probability,
            }


def extract_hashed_features(texts: pa.Array, buckets: int) -> SparseRows:
    """Build a sparse feature row per text, normalised for text length as sqrt(count / number of words).

    Lowercased words and word shapes are hashed into the first `buckets` columns. The remaining columns count words
    without letters, all-caps words, words with consecutive symbols, consecutive duplicate words and repeated bigrams.
    The last column has a constant count of 1, which after normalisation identifies very short texts.
    """
    words = TokenizedTexts.between_spaces(texts)
    num_features = buckets + _NUM_TEXT_FEATURES
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = shapes.dictionary_encode()
    shape_codes = shapes.indices.to_numpy()[words.codes]
    hashed_terms = (
        (hash_strings(pc.utf8_lower(words.vocabulary)), words.codes),
        (~hash_strings(shapes.dictionary), shape_codes),
    )
    flat_indices = [
        words.owners * num_features + (hashes % buckets).astype(np.int64)[codes]
        for hashes, codes in hashed_terms
    ]

    shape_masks = (
        np.asarray(pc.match_substring_regex(shapes.dictionary, regex))
        for regex in _SHAPE_FEATURE_PATTERNS
    )
    occurrences = [
        *(words.owners[mask[shape_codes]] for mask in shape_masks),
        *_find_repeats(words),
        np.arange(len(texts)),
    ]
    flat_indices += [
        text_indices * num_features + column
        for column, text_indices in enumerate(occurrences, buckets)
    ]

    flat_indices, counts = np.unique_counts(np.concatenate(flat_indices))
    text_indices, columns = np.divmod(flat_indices, num_features)
    values = np.sqrt(counts / np.maximum(words.lengths, 1)[text_indices])
    return SparseRows(
        np.bincount(text_indices), columns.astype(np.int32), values.astype(np.float32)
    )


def _find_repeats(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index of each consecutive duplicate word and of each repeated bigram."""
    same_text = words.owners[:-1] == words.owners[1:]
    text_indices = words.owners[1:][same_text]
    prev_codes = words.codes[:-1][same_text]
    next_codes = words.codes[1:][same_text]
    vocab_size = len(words.vocabulary)
    bigrams = np.sort(
        (text_indices * vocab_size + prev_codes) * vocab_size + next_codes
    )
    return (
        text_indices[prev_codes == next_codes],
        text_indices[1:][bigrams[:-1] == bigrams[1:]],
    )
