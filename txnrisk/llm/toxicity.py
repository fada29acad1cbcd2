"""Score toxicity by matching a weighted lexicon against normalised, deobfuscated text with Aho-Corasick.

A text's `density` is the total weight of its matches per hundred words, excluding matches inside exception phrases.
A logistic curve maps the density to a score. The lexicon and curve can be specified manually or learned from labels,
which extend and correct a seed list of insults.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from functools import lru_cache, partial
from itertools import product
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.arrays import to_list_array, to_matrix
from txnrisk.llm.documents import (
    TEXT,
    iter_chunks,
    sample_labelled_documents,
    filter_by_text,
    with_text_results,
)
from txnrisk.llm.regression import SparseRows, fit_cumulative_link, sigmoid
from txnrisk.runtime import materialize, create_small_dataframe
from txnrisk.sources import files

MAX_TRAINING_ROWS = 20_000
THRESHOLD = 0.3

# Common English insults that seed the lexicon. Training labels can override them.
INSULTS = tuple("""
    asshole* bastard* bitch* brainless buffoon* clown clowns cretin* dickhead* dimwit* disgusting dumb dumbass* fool
    fools fuck* garbage halfwit* idiot* imbecil* jackass* jerk jerks loser losers lowlife* moron* nitwit* numbskull
    pathetic scum scumbag* shithead* stupid* trash vermin wanker* worthless
    """.split())

# Allowlist of harmless phrases containing words that are insults in other contexts.
EXCEPTIONS = (
    "trash can",
    "trash bag",
    "trash bin",
    "take out the trash",
    "garbage collection",
    "garbage collector",
    "pond scum",
    "soap scum",
    "clown fish",
    "circus clown",
    "idiot proof",
    "pathetic fallacy",
    "keep it simple stupid",
    "dumb terminal",
    "guinea pig",
    "kill switch",
)

# Latin letters mapped to their Cyrillic, Greek and phonetic homoglyphs.
_LOOKALIKES = {
    "a": "аАαΑɑ",
    "b": "ВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "Ν",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
_HOMOGLYPHS = {
    ord(glyph): letter for letter, glyphs in _LOOKALIKES.items() for glyph in glyphs
}
_LEETSPEAK_TABLE = str.maketrans("0345789@$!|", "oeastbgasil")
_INVISIBLE = regex.compile(r"\p{Cf}")
_WORD = regex.compile(
    r"\$?[\p{L}\p{M}\p{N}]+(?:[@$!|]{1,2}[\p{L}\p{M}\p{N}]+)*(?:\${1,2}(?!\$))?"
)

# Added to each text's word count so that a single match in a short text does not produce an extreme density.
_SMOOTHING_WORDS = 50
_STEM_LENGTHS = range(3, 9)
# Added to the toxic document count of each seed term.
_SEED_PSEUDOCOUNT = 4
_WORD_CACHE_SIZE = 2**18


class _TermSelectionRule(NamedTuple):
    """Minimum precision (toxic share of a term's documents) and log-likelihood ratio needed to select a term."""

    min_precision: float
    min_evidence: float


# Candidate rules evaluated during fitting, strictest first.
_TERM_SELECTION_RULES = [
    _TermSelectionRule(*limits) for limits in product((0.9, 0.7, 0.5), (12.0, 9.0, 6.0))
]


def fold(text: str, one: str = "i") -> str:
    """Normalise text to lowercase words separated by single spaces.

    Removes invisible characters and converts width variants, homoglyphs and leetspeak to plain letters. Within a word,
    the digit 1 is replaced with `one`. Numbers are preserved, as are accents, which distinguish words.
    """
    if not text.isascii():
        text = _INVISIBLE.sub("", unicodedata.normalize("NFKC", text)).translate(
            _HOMOGLYPHS
        )
    words = _WORD.findall(text.lower())
    return " ".join(
        [
            (
                word
                if word.isdigit()
                else word.replace("1", one).translate(_LEETSPEAK_TABLE)
            )
            for word in words
        ]
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases. A term ending in `*` is a stem and matches any word with that prefix."""

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    slope: float = 6.0
    intercept: float = -4.0

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        exceptions: Sequence[str] = EXCEPTIONS,
        max_rows: int = MAX_TRAINING_ROWS,
        seed_terms: Sequence[str] = INSULTS,
    ) -> Lexicon:
        """Fit a lexicon on a sample of at most `max_rows` documents, using 0/1 `labels` keyed by doc_id.

        A word or stem is selected if most documents containing it are toxic, significantly above the base rate, and is
        weighted by its precision. The selection thresholds are tuned by leave-one-out cross-validation on the sample:
        each document's density is computed with its own contribution removed from the weights, a logistic curve is
        fitted to these densities for each rule, and the rule with the lowest log loss is chosen.

        `seed_terms` skip the significance test, but a word, or a stem of 3 to 8 letters, is dropped if it is common in
        clean documents. If either class is missing, returns only `seed_terms`, with weights of 1 and the default curve.
        """
        sample = materialize(
            sample_labelled_documents(docs, labels, label_col, max_rows).withColumn(
                "label", F.col("label") > 0
            )
        )
        toxic_rows, total_rows = sample.agg(F.count_if("label"), F.count("*")).first()
        if not 0 < toxic_rows < total_rows:
            return cls(dict.fromkeys(seed_terms, 1.0), exceptions)

        counts_schema = "term string, toxic bigint, clean bigint"
        normalised_seeds = [
            fold(term) + "*" * term.endswith("*") for term in seed_terms
        ]
        compute_weight = partial(
            _compute_term_weight,
            listed=F.col("term").isin(normalised_seeds),
            base_rate=toxic_rows / total_rows,
        )
        toxic, clean = F.col("toxic"), F.col("clean")
        # Full counts, counts with one clean document left out, and counts with one toxic document left out.
        count_pairs = (
            (toxic, clean),
            (toxic, F.greatest(clean - 1, F.lit(0))),
            (F.greatest(toxic - 1, F.lit(0)), clean),
        )
        term_table = (
            sample.mapInArrow(_count_terms, counts_schema)
            .union(
                create_small_dataframe(
                    docs.sparkSession,
                    ((term, 0, 0) for term in normalised_seeds),
                    counts_schema,
                )
            )
            .groupBy("term")
            .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
            .filter(compute_weight(*count_pairs[1], _TERM_SELECTION_RULES[-1]) > 0)
            .select(
                "term",
                F.array(
                    *(
                        compute_weight(*pair, rule)
                        for pair in count_pairs
                        for rule in _TERM_SELECTION_RULES
                    )
                ).alias("weights"),
            )
            .toArrow()
            .sort_by("term")
        )
        terms, (weights, *leave_one_out_weights) = term_table[
            "term"
        ].to_pylist(), np.hsplit(to_matrix(term_table["weights"]), len(count_pairs))
        densities, is_toxic = _compute_leave_one_out_densities(
            sample, terms, leave_one_out_weights, exceptions
        )
        _, rule_index, slope, intercept = min(
            _fit_logistic_curve(i, rule_densities, is_toxic)
            for i, rule_densities in enumerate(densities.T)
        )
        term_weights = zip(terms, weights[:, rule_index].tolist(), strict=True)
        lexicon = cls(
            {term: weight for term, weight in term_weights if weight}, exceptions
        )
        # With very few labels the fitted slope may not be positive, so fall back to the default curve.
        return (
            replace(lexicon, slope=slope, intercept=intercept) if slope > 0 else lexicon
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Lexicon:
        return cls(**files.read_json(spark, path))

    def save(self, spark: SparkSession, path: str) -> None:
        files.write_json(spark, path, asdict(self))

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add the columns `matches` (match count), `density`, `score` (0 to 1) and `keep` (score below `threshold`).

        Input columns with these names are replaced. If several terms match at the same word, only the highest weight
        counts. Null and empty texts are scored as having no matches. Texts are never truncated and need about 100 bytes
        of memory per word.
        """
        result_schema = "matches bigint, density double, score double, keep boolean"
        return with_text_results(
            docs, lambda batches: self._judge(batches, threshold), result_schema
        )

    def select(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        return filter_by_text(docs, lambda batches: self._judge(batches, threshold))

    def _judge(
        self, batches: Iterator[pa.RecordBatch], threshold: float
    ) -> Iterator[dict]:
        matcher = _LexiconMatcher(self.weights, self.exceptions)
        for batch in batches:
            density, match_counts = np.array(
                [matcher.measure(text) for text in batch[TEXT].to_pylist()]
            ).T
            score = sigmoid(self.intercept + self.slope * density)
            yield {
                "matches": match_counts.astype(np.int64),
                "density": density,
                "score": score,
                "keep": score < threshold,
            }


class _TextNormaliser(dict):
    """Text normaliser that caches the result of `fold` for each whitespace-separated token."""

    def __call__(self, text: str) -> str:
        return " ".join(filter(None, map(self.__getitem__, text.split())))

    def __missing__(self, token: str) -> str:
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        return self.setdefault(token, fold(token))


class _LexiconMatcher:
    """Aho-Corasick matcher for lexicon terms and exceptions. Patterns are space-padded to enforce word boundaries."""

    def __init__(self, weights: Mapping[str, float], exceptions: Sequence[str]) -> None:
        self._fold = _TextNormaliser()
        self._automaton = ahocorasick.Automaton()
        sorted_entries = sorted(weights.items(), key=lambda entry: entry[1])
        for term, weight in [
            *sorted_entries,
            *((phrase, None) for phrase in exceptions),
        ]:
            if normalised := fold(term):
                pattern = f" {normalised}" if term.endswith("*") else f" {normalised} "
                self._automaton.add_word(
                    pattern, (len(pattern), len(normalised), weight)
                )
        self._automaton.make_automaton()

    def measure(self, text: str) -> tuple[float, int]:
        """Return the density and match count. The digit 1 is read as i or l, whichever gives the higher weight."""
        matches, word_count = self.find(text)
        max_weights = {start: weight for weight, start in sorted(matches)}
        return 100 * sum(max_weights.values()) / word_count, len(max_weights)

    def find(self, text: str) -> tuple[list[tuple[float, int]], int]:
        """Return the matches with 1 read as both i and l, and the smoothed word count.

        Word offsets are identical in both variants.
        """
        normalised = self._fold(text)
        variants = {normalised}
        if "1" in text:
            tokens = (
                fold(token, one="l") if "1" in token else self._fold[token]
                for token in text.split()
            )
            variants.add(" ".join(filter(None, tokens)))
        return [
            match for text in variants for match in self._matches(text)
        ], normalised.count(" ") + 1 + _SMOOTHING_WORDS

    def _matches(self, normalised: str) -> list[tuple[float, int]]:
        """Return the weight and start offset of each match that is not inside an exception phrase."""
        matches, excluded_offsets = [], set()
        for end, (pattern_length, term_length, weight) in (
            self._automaton.iter(f" {normalised} ") if len(self._automaton) else ()
        ):
            span = range(end - pattern_length, end - pattern_length + term_length)
            if weight is None:
                excluded_offsets.update(span)
            else:
                matches.append((weight, span))
        return [
            (weight, span.start)
            for weight, span in matches
            if not excluded_offsets.issuperset(span)
        ]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the toxic and clean document frequencies of every word and stem in each chunk."""
    normaliser = _TextNormaliser()
    for chunk in iter_chunks(batches):
        clean, toxic, get_terms = (
            Counter(),
            Counter(),
            lru_cache(None)(_get_word_and_stems),
        )
        for row in chunk.to_pylist():
            (toxic if row["label"] else clean).update(
                set().union(*map(get_terms, set(normaliser(row[TEXT]).split())))
            )
        terms = list(toxic.keys() | clean.keys())
        counts = (
            pa.array([counter.get(term, 0) for term in terms], pa.int64())
            for counter in (toxic, clean)
        )
        yield pa.record_batch(
            [pa.array(terms, pa.string()), *counts], ["term", "toxic", "clean"]
        )


def _compute_leave_one_out_densities(
    sample: DataFrame,
    terms: Sequence[str],
    weights: Sequence[np.ndarray],
    exceptions: Sequence[str],
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's density under every rule, and its label. `weights[label]` is a terms-by-rules matrix."""

    def compute_densities(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        matcher = _LexiconMatcher(
            {term: term_index for term_index, term in enumerate(terms)}, exceptions
        )
        for chunk in iter_chunks(batches):
            densities = np.zeros((len(chunk), len(_TERM_SELECTION_RULES)))
            for row_densities, row in zip(densities, chunk.to_pylist(), strict=True):
                (matches, word_count), max_weights = matcher.find(row[TEXT]), {}
                for term_index, start in sorted(matches):
                    max_weights[start] = np.maximum(
                        max_weights.get(start, 0), weights[row["label"]][term_index]
                    )
                row_densities += 100 * sum(max_weights.values()) / word_count
            yield chunk.drop_columns(TEXT).append_column(
                "densities", to_list_array(densities)
            )

    keyed = sample.select(TEXT, "label", F.xxhash64(TEXT).alias("key"))
    density_table = (
        keyed.mapInArrow(
            compute_densities, "label boolean, key bigint, densities array<double>"
        )
        .toArrow()
        .sort_by("key")
    )
    return to_matrix(density_table["densities"]), density_table["label"].to_numpy()


def _fit_logistic_curve(
    rule_index: int, densities: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, int, float, float]:
    """Fit a logistic curve to one rule's densities and return (log loss, rule index, slope, intercept)."""
    ones = np.ones(len(densities), np.int64)
    (slope,), (cutpoint,) = fit_cumulative_link(
        SparseRows(ones, ones - 1, densities), 1 * is_toxic, 1, penalty=0.01
    )
    loss = np.logaddexp(
        0, np.where(is_toxic, -1, 1) * (slope * densities - cutpoint)
    ).sum()
    return (
        float(loss) if slope > 0 else np.inf,
        rule_index,
        float(slope),
        -float(cutpoint),
    )


def _get_word_and_stems(word: str) -> list[str]:
    return [
        word,
        *(f"{word[:length]}*" for length in _STEM_LENGTHS if length <= len(word)),
    ]


def _compute_term_weight(
    toxic: Column,
    clean: Column,
    rule: _TermSelectionRule,
    listed: Column,
    base_rate: float,
) -> Column:
    """Return a term's squared, smoothed precision, or 0 if it does not satisfy `rule`.

    Seed terms (`listed`) must meet the precision threshold but skip the likelihood-ratio test.
    """
    toxic += F.when(listed, _SEED_PSEUDOCOUNT).otherwise(0)
    precision = F.try_divide(toxic, toxic + clean)
    log_likelihood_ratio = toxic * F.log(precision / base_rate) + F.zeroifnull(
        clean * F.log((1 - precision) / (1 - base_rate))
    )
    is_significant = (
        (precision > base_rate)
        & (toxic >= 2)
        & (log_likelihood_ratio >= rule.min_evidence)
    )
    is_selected = (precision >= rule.min_precision) & (listed | is_significant)
    return F.when(is_selected, F.pow(toxic / (toxic + clean + 2), 2)).otherwise(0.0)
