"""Benchmark decontamination: find the passages of test items in training documents, and take them out.

Each task cuts its documents into shards, builds an FM-index of every shard and searches it for the benchmark's windows.
The documents are read once, and never shuffled or copied. The benchmark travels to the tasks in parts of a checked
size, which stream past each index one at a time.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.documents import (
    TEXT,
    get_unused_column_name,
    sanitise_text,
    with_text_results,
)
from txnrisk.llm.fm_index import FMIndex
from txnrisk.llm.parts import BroadcastParts, broadcast_in_parts
from txnrisk.llm.words import TokenizedTexts, concat_ranges

WINDOW_WORDS = 13
MIN_PERCENT = 5
# Every shard meets the whole benchmark, so shards grow with it, within these bounds.
MIN_SHARD_BYTES = 2 * 2**20
MAX_SHARD_BYTES = 16 * 2**20
PART_BYTES = 4 * 2**20

_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")
_SPANS_TYPE = (
    "array<struct<first_word int, end_word int, first_char int, end_char int>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: float = MIN_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add or replace `item_ids`, `spans`, `n_words`, `n_hit` and `contaminated`, for a `benchmark` of (item_id, text).

    Words are split at ASCII characters other than letters and digits, with A-Z in lower case; null has none. Any
    `window` consecutive words of an item are a window; a shorter item is one window, unless it has no words. `item_ids`
    are the distinct items with a window in the text, in order; an item with a null id hits words but is not listed.
    `spans` are the occurrences, merged where they overlap or touch, as half-open ranges of words and of characters from
    0. A text is contaminated if they cover `n_hit` > 0 words, and at least `min_percent` percent of all.

    A text longer than a shard is indexed whole, in about 120 bytes of memory per word.
    """
    parts = _broadcast_benchmark(benchmark, window, part_bytes)
    schema = f"n_words bigint, n_hit bigint, item_ids array<{benchmark.select('item_id').dtypes[0][1]}>, spans {_SPANS_TYPE}"

    def search(shards: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (_search_shard(shard[TEXT], parts)._asdict() for shard in shards)

    found = with_text_results(docs, search, schema, _compute_shard_bytes(parts))
    return found.withColumn(
        "contaminated", _is_contaminated(F.col("n_hit"), F.col("n_words"), min_percent)
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: float = MIN_PERCENT,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Drop the contaminated documents, and cut the spans out of those that merely quote a benchmark in passing.

    A cut brings together words that may form a window themselves, so cut texts are searched again until nothing is hit;
    all words cut count towards contamination. Texts without a span, null ones included, and all other columns stay as
    they are.
    """
    parts = _broadcast_benchmark(benchmark, window, part_bytes)
    keep = get_unused_column_name(docs, "keep")
    cut = get_unused_column_name(docs, "cut")

    def clean(shards: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            dict(
                zip(
                    (keep, cut),
                    _decontaminate_shard(shard[TEXT], parts, min_percent),
                    strict=True,
                )
            )
            for shard in shards
        )

    found = with_text_results(
        docs, clean, f"{keep} boolean, {cut} string", _compute_shard_bytes(parts)
    )
    # Exploding keeps or drops each row after one search; a filter would be planned as a second search.
    return found.withColumn(
        TEXT, F.explode(F.when(F.col(keep), F.array(F.coalesce(cut, TEXT))))
    ).drop(keep, cut)


class _ContaminationResults(NamedTuple):
    """The results of `find_contamination` for each text of a shard."""

    n_words: np.ndarray
    n_hit: np.ndarray
    item_ids: list[list]
    spans: list[list[dict]]


class _WindowIndex:
    """The distinct windows of some benchmark items, grouped by their number of words."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words = TokenizedTexts.alphanumeric(items[TEXT].combine_chunks())
        self._vocabulary = words.vocabulary
        self._codes = words.codes
        self._item_ids = items["item_ids"].combine_chunks()
        self._groups = []
        widths = np.minimum(words.lengths, window)
        for width in np.unique(widths[widths > 0]):
            starts = concat_ranges(
                words.starts[widths == width],
                words.lengths[widths == width] - width + 1,
            )
            phrases = words.codes[starts[:, None] + np.arange(width)]
            _, firsts, numbers = np.unique(
                phrases, axis=0, return_index=True, return_inverse=True
            )
            held, holders = np.unique(np.c_[numbers, words.owners[starts]], axis=0).T
            group = starts[firsts], holders, np.r_[0, np.bincount(held).cumsum()]
            self._groups.append((width, *(values.astype(np.int32) for values in group)))

    def search(
        self,
        words: TokenizedTexts,
        index: FMIndex,
        changes: np.ndarray,
        item_ids: defaultdict[int, set],
    ) -> None:
        """Add 1 to `changes` where an occurrence begins and -1 where it ends, and its items to those of its text."""
        symbols = (
            pc.index_in(self._vocabulary, words.vocabulary)
            .fill_null(-1)
            .to_numpy()[self._codes]
        )
        unknown_before = np.r_[0, (symbols < 0).cumsum()]
        for width, starts, holders, first_holder in self._groups:
            possible = np.flatnonzero(
                unknown_before[starts] == unknown_before[starts + width]
            )
            numbers, positions = index.find(
                symbols[starts[possible, None] + np.arange(width)]
            )
            texts = np.searchsorted(
                (words.lengths + 1).cumsum(), positions, side="right"
            )
            changes[positions - texts] += 1
            changes[positions - texts + width] -= 1
            occurring = set(
                zip(texts.tolist(), possible[numbers].tolist(), strict=True)
            )
            held = {
                (text, item)
                for text, no in occurring
                for item in holders[first_holder[no] : first_holder[no + 1]]
            }
            for text, item in held:
                item_ids[text].update(self._item_ids[item].as_py())


def _broadcast_benchmark(
    benchmark: DataFrame, window: int, part_bytes: int
) -> BroadcastParts:
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = (
        benchmark.select("item_id", sanitise_text())
        .groupBy(TEXT)
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    size = F.octet_length(TEXT) + 8 * F.size("item_ids")
    return broadcast_in_parts(
        items, TEXT, size, part_bytes, partial(_WindowIndex, window=window)
    )


def _compute_shard_bytes(parts: BroadcastParts) -> int:
    return min(max(parts.total_bytes, MIN_SHARD_BYTES), MAX_SHARD_BYTES)


def _is_contaminated(n_hit, n_words, min_percent: float):
    """For columns and arrays alike."""
    return (n_hit > 0) & (100 * n_hit >= min_percent * n_words)


def _search_shard(
    texts: pa.Array, parts: Iterable[_WindowIndex]
) -> _ContaminationResults:
    words = TokenizedTexts.alphanumeric(texts)
    # Every text ends in a symbol of its own, so no occurrence runs on into the next.
    end_marks = len(words.vocabulary) + np.arange(len(texts))
    index = FMIndex(np.insert(words.codes, words.lengths.cumsum(), end_marks))
    changes = np.zeros(len(words.codes) + 1, np.int32)
    item_ids = defaultdict(set)
    for windows in parts:
        windows.search(words, index, changes, item_ids)

    hit = changes.cumsum()[:-1] > 0
    spans = {
        no: _find_hit_spans(
            texts[no].as_py(), hit[words.starts[no] :][: words.lengths[no]]
        )
        for no in item_ids
    }
    return _ContaminationResults(
        words.lengths,
        np.bincount(words.owners[hit], minlength=len(texts)),
        [sorted(item_ids.get(no, ())) for no in range(len(texts))],
        [spans.get(no, []) for no in range(len(texts))],
    )


def _decontaminate_shard(
    texts: pa.Array, parts: Iterable[_WindowIndex], min_percent: float
) -> tuple[np.ndarray, list[str | None]]:
    """Whether each text of a shard stays, and what is left of it if anything was cut."""
    found, searched, left = _search_shard(texts, parts), np.arange(len(texts)), {}
    n_words, n_cut = found.n_words, found.n_hit.copy()
    while True:
        stays = ~_is_contaminated(n_cut, n_words, min_percent)
        if not len(again := np.flatnonzero((found.n_hit > 0) & stays[searched])):
            return stays, [left.get(no) for no in range(len(stays))]
        texts = pa.array(
            [_remove_spans(texts[no].as_py(), found.spans[no]) for no in again],
            pa.string(),
        )
        found, searched = _search_shard(texts, parts), searched[again]
        left.update(zip(searched.tolist(), texts.to_pylist(), strict=True))
        n_cut[searched] += found.n_hit


def _remove_spans(text: str, spans: list[dict]) -> str:
    starts = [0, *(span["end_char"] for span in spans)]
    ends = [*(span["first_char"] for span in spans), None]
    return "".join(text[start:end] for start, end in zip(starts, ends, strict=True))


def _find_hit_spans(text: str, hit: np.ndarray) -> list[dict]:
    """The runs of hit words, each with its range of characters."""
    runs = (
        np.flatnonzero(np.diff(hit, prepend=False, append=False))
        .reshape(-1, 2)
        .tolist()
    )
    places = [word.span() for word in islice(_WORD.finditer(text), runs[-1][1])]
    return [
        {
            "first_word": first,
            "end_word": end,
            "first_char": places[first][0],
            "end_char": places[end - 1][1],
        }
        for first, end in runs
    ]
