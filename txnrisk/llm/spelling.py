"""Group spelling variants with an asymmetric q-chunk similarity join (Qin, Wang, Lu, Xiao and Lin, 2011).

For two words at edit distance 1, the shorter word (or the lexicographically smaller, if lengths are equal) is split
into two disjoint chunks. Halves are used because longer chunks are more selective. The edit can affect only one chunk,
so the other matches a positional q-gram of the second word, shifted by at most one. Chunks are joined to these q-grams
and the candidate pairs are verified. Q-grams at other positions cannot match, so they are never shuffled.

Common prefixes and suffixes would make that join quadratic. When two words share a chunk, however, the edit must be in
the remainder, so oversized buckets are recursively split on the two chunks of that remainder. No pairs are lost.
"""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.documents import ID, sanitise_text
from txnrisk.operators.joins import MAX_BROADCAST_ROWS, HotKeys
from txnrisk.operators.reshape import union_all
from txnrisk.runtime import materialize, temporarily_materialized

LETTER = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10

# A shared chunk is split again if its word count or the length left to verify exceeds these limits.
MAX_WORDS_PER_CHUNK = 64
MAX_VERIFIED_LENGTH = 256
# Root resolution materializes its results at this step interval and stops early if no longer chain remains.
STEPS_PER_PLAN = 6

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Join key for candidate pairs: the prefix and suffix around the edit, and the length of the shorter word's remainder.
_SIGNATURE_COLUMNS = ["head", "tail", "width"]


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTER
) -> DataFrame:
    """Return (doc_id, word) for every maximal run of at least `min_length` letters, lowercasing only A-Z.

    Texts are never truncated and rows are not deduplicated. Null and empty texts produce no rows, and other columns
    are ignored.
    """
    runs = F.regexp_extract_all(
        sanitise_text(), F.lit(f"{letter_pattern}{{{max(min_length, 1)},}}"), 0
    )
    lowercased = F.when(
        F.col("run").rlike("[A-Z]"),
        F.translate("run", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
    )
    return docs.select(ID, F.explode(runs).alias("run")).select(
        ID, F.coalesce(lowercased, "run").alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each distinct `word` that meets `min_length` and `min_count`.

    `n` is the word's frequency and `n_near` is its number of neighbours at edit distance 1. `form` is its preferred
    spelling: the most frequent neighbour, with ties going to the smallest in code-point order, provided its frequency
    `form_n` >= `dominance` * n. Otherwise `form` and `form_n` are null. `root` is the end of the chain of `form` links
    and identifies the group. Null words and other columns are ignored, and empty input produces no rows.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, so dominance must exceed 1"
        )
    counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = materialize(counts.filter(F.col("n") >= min_count))
    top_neighbour = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    is_dominant = -top_neighbour.rank >= dominance * F.col("n")
    neighbours = materialize(
        find_single_edit_pairs(words)
        .selectExpr(
            "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
        )
        .groupBy("word", "n")
        .agg(
            F.count("*").alias("n_near"),
            F.when(is_dominant, top_neighbour.other).alias("form"),
            F.when(is_dominant, -top_neighbour.rank).alias("form_n"),
        )
    )
    return (
        words.join(neighbours.drop("n"), "word", "left")
        .join(
            _resolve_roots(neighbours.filter("form IS NOT NULL"), dominance),
            "word",
            "left",
        )
        .selectExpr(
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "zeroifnull(n_near) AS n_near",
            "form_n",
        )
    )


def find_single_edit_pairs(words: DataFrame) -> DataFrame:
    """Return (word, n, other, other_n) once for each pair at edit distance 1, given distinct (word, n) rows.

    An edit inserts, deletes or replaces one code point. The result is materialized eagerly.
    """
    initial_exprs = "'' AS head", "'' AS tail", "word AS rest", "n"
    pending = words.selectExpr(
        *initial_exprs, "explode(array(length(word), length(word) - 1)) AS width"
    ).filter("width >= 0")
    completed = []
    with ExitStack() as stack:
        while True:
            entries = _split_entries(pending).withColumn(
                "bucket", F.xxhash64(*_SIGNATURE_COLUMNS)
            )
            oversized = stack.enter_context(
                temporarily_materialized(_find_oversized_buckets(entries))
            )
            if not (oversized_count := oversized.count()):
                return materialize(
                    _find_verified_pairs(union_all([*completed, entries]))
                )
            if oversized_count <= MAX_BROADCAST_ROWS:
                entries = entries.join(F.broadcast(oversized), "bucket", "left")
            else:
                entries = HotKeys(oversized, ["bucket"], "sharers").join(
                    entries, oversized, "left", row_id="rest"
                )
            needs_split = F.isnotnull("sharers") & (F.col("width") > 1)
            completed.append(entries.filter(~needs_split).drop("sharers"))
            pending = stack.enter_context(
                temporarily_materialized(
                    entries.filter(needs_split).select(*pending.columns)
                )
            )


def _split_entries(entries: DataFrame) -> DataFrame:
    """Split each entry in two: one with its first chunk moved to `head`, and one with its second moved to `tail`.

    An entry represents the word head + rest + tail, to be matched against words whose `rest` has length `width`. If its
    own `rest` has that length, the chunks are its halves, which are also its q-grams at shift 0. If it is one longer,
    they are the q-grams aligned with the shorter word's halves: the first unshifted, the second shifted by one.
    """
    half = (F.col("width") / 2).cast("int")
    shift = F.length("rest") - F.col("width")

    def build_entry(head: Column, tail: Column, rest: Column, width: Column) -> Column:
        return F.struct(
            head.alias("head"),
            tail.alias("tail"),
            rest.alias("rest"),
            "n",
            width.alias("width"),
        )

    first_chunk = F.left("rest", half)
    after_first = F.substr("rest", half + 1)
    before_second = F.left("rest", half + shift)
    second_chunk = F.substr("rest", half + shift + 1)
    prefix_entry = build_entry(
        F.concat("head", first_chunk), F.col("tail"), after_first, F.col("width") - half
    )
    suffix_entry = build_entry(
        F.col("head"), F.concat(second_chunk, "tail"), before_second, half
    )
    return entries.select(F.inline(F.array(prefix_entry, suffix_entry)))


def _find_oversized_buckets(entries: DataFrame) -> DataFrame:
    """Return (bucket, sharers) for buckets that need another split.

    A remainder of one code point cannot be split, but its bucket size is bounded by the size of the alphabet.
    """
    is_too_long = (F.col("longest") > MAX_VERIFIED_LENGTH) & (F.col("sharers") > 1)
    return (
        entries.filter("width > 1")
        .groupBy("bucket")
        .agg(F.count("*").alias("sharers"), F.max("width").alias("longest"))
        .filter((F.col("sharers") > MAX_WORDS_PER_CHUNK) | is_too_long)
        .drop("longest")
    )


def _find_verified_pairs(entries: DataFrame) -> DataFrame:
    """Join chunks to q-grams and return the distinct pairs at edit distance 1.

    Deduplication is needed because inserting a letter into a run of the same letter can preserve both chunks.
    """
    grams = entries.select(
        *_SIGNATURE_COLUMNS,
        F.col("rest").alias("other_rest"),
        F.col("n").alias("other_n"),
    )
    chunks = entries.filter(F.length("rest") == F.col("width")).select(
        *_SIGNATURE_COLUMNS, "rest", "n"
    )
    is_ordered = (F.length("other_rest") > F.col("width")) | (
        F.col("rest") < F.col("other_rest")
    )
    return (
        grams.join(chunks.hint("merge"), _SIGNATURE_COLUMNS)
        .filter(is_ordered & (F.levenshtein("rest", "other_rest", 1) == 1))
        .selectExpr(
            "head || rest || tail AS word",
            "n",
            "head || other_rest || tail AS other",
            "other_n",
        )
        .distinct()
    )


def _resolve_roots(variants: DataFrame, dominance: float) -> DataFrame:
    """Follow `form` links and return (word, root) for each word that has a form.

    Counts grow by at least a factor of `dominance` per step, which bounds the number of iterations. To avoid skew, the
    join key is always a word's direct form, shared only by that form's neighbours, and never the root of a large group.
    """
    count, max_count = variants.agg(F.min("form_n"), F.max("form_n")).first()
    roots = variants.selectExpr("word", "form AS root", "1 AS steps")
    steps = 1
    while count and (count := count * dominance) <= max_count:
        if steps % STEPS_PER_PLAN == 0:
            roots = materialize(roots)
            if roots.filter(F.col("steps") == steps).isEmpty():
                break
        joined = variants.join(roots.withColumnRenamed("word", "form"), "form", "left")
        roots = joined.selectExpr(
            "word", "coalesce(root, form) AS root", "zeroifnull(steps) + 1 AS steps"
        )
        steps += 1
    return roots.drop("steps")
