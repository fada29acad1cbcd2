"""Licence detection: match passages of normalised text to templates by the Dice coefficient of their word bigrams.

A notice is usually a small part of its document, so every contiguous word sequence is a candidate passage. For the
bigram multisets A of a passage and T of a template, Dice = 2 |A & T| / (|A| + |T|). It can reach the threshold t only
if they share at least |T| t / (2 - t) bigrams and the passage has at most |T| (2 - t) / t. These size bounds prune the
larger templates for most texts, and most start positions for the remaining templates, with no false negatives.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from txnrisk.llm.documents import TEXT, with_text_results
from txnrisk.llm.licence_templates import TEMPLATES
from txnrisk.llm.words import TokenizedTexts

_MATCH_TYPE = (
    "struct<licence string, dice double, first_word int, words int, evidence int>"
)
_RESULT_SCHEMA = f"licence string, dice double, licence_matches array<{_MATCH_TYPE}>"
_ROUNDING_TOLERANCE = 1e-9


def scan_licences(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.9,
) -> DataFrame:
    """Add `licence_matches`, the passages that match one of the (licence, text) `templates`, best first.

    Case, punctuation, line breaks and the spelling of "licence" are ignored. Matches are ranked by `evidence`: the
    number of shared bigrams minus the number found only in the passage or only in the template. A full licence
    therefore outranks the notices and phrases it contains, and an exact template outranks a longer, similar one. Ties
    are broken by higher Dice coefficient, then earlier position, then licence name. Where matches overlap, only the
    best is kept.

    `licence` and `dice` come from the top match, and are null if there is none, as for a null or empty text. All rows
    are preserved, and input columns with these three names are replaced. Each text is scanned whole regardless of
    length, using about 80 bytes of memory per word.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    template_index = _TemplateIndex(templates, threshold)

    def scan_chunks(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in chunks:
            matches_by_text = template_index.scan(chunk[TEXT])
            top_match_cols = {
                name: [
                    matches[0][name] if matches else None for matches in matches_by_text
                ]
                for name in ("licence", "dice")
            }
            yield {**top_match_cols, "licence_matches": matches_by_text}

    return with_text_results(docs_df, scan_chunks, _RESULT_SCHEMA)


def extract_normalised_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric words, normalising "licence" to its American spelling."""
    normalised_texts = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pN\x00-\x7f]", " "
    )
    return TokenizedTexts.alphanumeric(
        pc.replace_substring(normalised_texts, "licenc", "licens")
    )


@dataclass(frozen=True)
class _Template:
    licence: str
    bigrams: np.ndarray
    repeats: np.ndarray
    size: int
    fewest_shared: int
    longest_passage: int

    def best_passages(
        self, positions: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Return (start position, bigram count, Dice) for the best passage at each start that meets the size bounds."""
        in_template = np.isin(bigrams, self.bigrams)
        positions = positions[in_template]
        bigrams = bigrams[in_template]
        max_shared = np.searchsorted(
            positions, positions + self.longest_passage
        ) - np.arange(len(positions))
        starts = np.flatnonzero(max_shared >= self.fewest_shared)
        last_saturated_start = self._used_up_by(bigrams)
        n_shared, best_size, best_dice = np.zeros((3, len(starts)))
        for step in range(max_shared[starts].max(initial=0)):
            in_bounds = step < max_shared[starts]
            last_indices = np.where(in_bounds, starts + step, starts)
            n_shared += last_saturated_start[last_indices] < starts
            size = positions[last_indices] - positions[starts] + 1
            dice = 2 * n_shared / (size + self.size)
            is_best = in_bounds & (dice >= best_dice)
            best_size[is_best], best_dice[is_best] = size[is_best], dice[is_best]
        return zip(
            positions[starts].tolist(),
            best_size.astype(int).tolist(),
            best_dice.tolist(),
            strict=True,
        )

    def _used_up_by(self, bigrams: np.ndarray) -> np.ndarray:
        """For each bigram occurrence, return the last start index from which it exceeds the template's count, or -1.

        A passage starting at or before that index already contains the bigram as often as the template does, so the
        occurrence does not add to the multiset intersection.
        """
        order = np.argsort(bigrams, kind="stable")
        sorted_bigrams = bigrams[order]
        lag_indices = (
            np.arange(len(order))
            - self.repeats[np.searchsorted(self.bigrams, sorted_bigrams)]
        )
        in_group = lag_indices >= np.searchsorted(sorted_bigrams, sorted_bigrams)
        last_saturated_start = np.full(len(order), -1)
        last_saturated_start[order[in_group]] = order[lag_indices[in_group]]
        return last_saturated_start


class _TemplateIndex:
    """Licence templates stored as multisets of integer-encoded bigrams, in ascending order of size."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float) -> None:
        words = extract_normalised_words(
            pa.array([text for _, text in templates], pa.string())
        )
        if not templates or (words.lengths < 2).any():
            raise ValueError(
                "there must be a licence template, and each needs at least two words"
            )
        self._vocabulary = words.vocabulary
        self._threshold = threshold
        positions, bigrams = self._known_bigrams(words)
        min_shared_ratio = threshold / (2 - threshold)
        self._templates = [
            _Template(
                templates[i][0],
                *np.unique_counts(bigrams[words.owners[positions] == i]),
                size=int(words.lengths[i]) - 1,
                fewest_shared=math.ceil(
                    (words.lengths[i] - 1) * min_shared_ratio - _ROUNDING_TOLERANCE
                ),
                longest_passage=math.floor(
                    (words.lengths[i] - 1) / min_shared_ratio + _ROUNDING_TOLERANCE
                ),
            )
            for i in np.argsort(words.lengths)
        ]
        self._bigrams, self._bigram_numbers = np.unique_inverse(bigrams)
        self._holders = np.argsort(np.argsort(words.lengths))[words.owners[positions]]

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        words = extract_normalised_words(texts)
        positions, bigrams = self._known_bigrams(words)
        bigram_indices = np.searchsorted(self._bigrams[:-1], bigrams)
        in_templates = self._bigrams[bigram_indices] == bigrams
        is_present = (
            np.bincount(bigram_indices[in_templates], minlength=len(self._bigrams)) > 0
        )
        max_shared_by_template = np.bincount(
            self._holders, is_present[self._bigram_numbers]
        )
        positions = positions[in_templates]
        bigrams = bigrams[in_templates]
        text_indices = words.owners[positions]
        # Pack the text index into the high 32 bits so that no passage can span two texts.
        packed_positions = (text_indices << 32) + positions - words.starts[text_indices]
        text_bigram_counts = np.bincount(text_indices)[text_indices]

        matches_by_text = defaultdict(list)
        for template, max_shared in zip(
            self._templates, max_shared_by_template, strict=True
        ):
            if max_shared < template.fewest_shared:
                continue
            is_candidate = text_bigram_counts >= template.fewest_shared
            for packed_position, size, dice in template.best_passages(
                packed_positions[is_candidate], bigrams[is_candidate]
            ):
                if dice >= self._threshold - _ROUNDING_TOLERANCE:
                    text_idx, first_word = divmod(packed_position, 2**32)
                    match = {
                        "licence": template.licence,
                        "dice": dice,
                        "first_word": first_word,
                        "words": size + 1,
                    }
                    matches_by_text[text_idx].append(
                        match
                        | {"evidence": round((size + template.size) * (1.5 * dice - 1))}
                    )
        return [
            _remove_overlapping_matches(matches_by_text[text_idx])
            for text_idx in range(len(texts))
        ]

    def _known_bigrams(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and integer codes of the bigrams whose words are both in the template vocabulary."""
        codes = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        positions = np.flatnonzero(
            (codes[:-1] >= 0)
            & (codes[1:] >= 0)
            & (words.owners[:-1] == words.owners[1:])
        )
        return (
            positions,
            codes[positions].astype(np.int64) * len(self._vocabulary)
            + codes[positions + 1],
        )


def _remove_overlapping_matches(matches: list[dict]) -> list[dict]:
    selected_matches, covered_positions = [], set()
    for match in sorted(
        matches,
        key=lambda m: (-m["evidence"], -m["dice"], m["first_word"], m["licence"]),
    ):
        passage = range(match["first_word"], match["first_word"] + match["words"])
        if covered_positions.isdisjoint(passage):
            selected_matches.append(match)
            covered_positions.update(passage)
    return selected_matches
