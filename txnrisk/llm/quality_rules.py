"""Quality rules whose limits adapt to each language and source, in built-in functions only.

A fixed cutoff that suits English prose rejects German for its long words, and code for its symbols. So each rule's
ratio is summarised per group in a quantile sketch, the limits are fences around the group's own quantiles, and the
documents are joined to their group's limits.

The sketch is a DDSketch (Masson, Rim and Lee, 2019): counts in buckets of exponentially growing width, here one row
per bucket. Sketches merge exactly, by adding counts. Limits therefore do not depend on partitioning or retries, small
groups can pool with their language, and the sketches of separate crawls can be stored and combined later.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.values import quote_identifier
from txnrisk.llm.documents import TEXT, get_unused_column_name, sanitise_text
from txnrisk.operators.reshape import union_all
from txnrisk.runtime import materialize, temporarily_materialized

# A quantile read from a sketch is within this share of the true one.
RELATIVE_ERROR = 0.01
# The limits of this many groups take about 25 MB.
MAX_BROADCAST_GROUPS = 50_000

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# In the JVM's patterns, white space is ASCII only.
_WORD = r"\S+"
_SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = ("first", "second", "third")


@dataclass(frozen=True)
class Rule:
    """A ratio of two counts of `QualityRules.measure` that should not be unusually high, or, if `two_sided`, low.

    `min_spread` stands in for the spread of a group that has next to none, such as prose without any symbols.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    two_sided: bool = False

    @property
    def ratio(self) -> Column:
        return F.try_divide(self.part, self.whole)


RULES = (
    Rule("word_length", "word_chars", "n_words", min_spread=0.4, two_sided=True),
    Rule("symbols", "n_symbols", "n_words", min_spread=0.03),
    Rule("capitals", "n_capitals", "word_chars", min_spread=0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.1),
    Rule("repeated_words", "n_repeat_words", "n_words", min_spread=0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Groups are the values of the columns `by`, broadest first. Null is a value, and that of any absent column.

    A group's upper limit lies `reach` spreads above its quantile 1 - `tail`, where the spread is the distance from the
    median to that quantile; the lower limit mirrors it. Unlike a cut at a quantile, this rejects nothing in a group
    without outliers. A group of fewer than `min_docs` documents takes the limits of the next broader one.

    The base rules hold in every group: at least `min_words` words, and at most `max_repeat_percent` of them repeated.
    """

    by: Sequence[str] = ("lang", "source")
    rules: Sequence[Rule] = RULES
    tail: float = 0.1
    reach: float = 3.0
    min_docs: int = 100
    min_words: int = 50
    max_repeat_percent: int = 50

    def __post_init__(self) -> None:
        if not (self.rules and 0 < self.tail < 0.5 and self.reach >= 0):
            raise ValueError(
                "there must be a rule, tail must lie between 0 and 0.5, and reach must not be negative"
            )

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """`judge` every document by the limits of this very corpus. The texts are read once, and not returned."""
        measured = materialize(self.measure(docs).drop(TEXT))
        return self.judge(measured, self.limits(self.sketch(measured)))

    def select(self, docs: DataFrame, limits: DataFrame | None = None) -> DataFrame:
        """The rows that are kept, unchanged, by the given `limits` or by those of this very corpus."""
        limits = (
            self.limits(self.sketch(self.measure(docs))) if limits is None else limits
        )
        row = get_unused_column_name(docs, "row")
        wrapped = docs.select(TEXT, *self._keys(docs), F.struct("*").alias(row))
        return (
            self.judge(self.measure(wrapped), limits).filter("kept").select(f"{row}.*")
        )

    def measure(self, docs: DataFrame) -> DataFrame:
        """Add or replace the counts below and `base_failed` in every row. A null or empty text counts 0 and fails.

        Words lie between ASCII white space: `n_words`, and their code points, `word_chars`. `n_symbols` counts the
        characters #*$%&|<> and `n_capitals` upper-case letters. `n_lines` counts lines with a word, `n_dup_lines` those
        that equal an earlier one. `n_repeat_words` counts the words in any run of three that occurs more than once.

        A text of any length is measured whole, in memory proportional to its n words and in time n log n.
        """
        text = sanitise_text()
        words, lines, windows = (
            get_unused_column_name(docs, stem) for stem in ("words", "lines", "windows")
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(F.col(windows)),
        }
        # Filters cannot pass a generator, so none of them is ever planned as a second measurement.
        once = F.explode(
            F.array(
                F.struct(
                    *(
                        count.cast("bigint").alias(name)
                        for name, count in counts.items()
                    )
                )
            )
        )
        result = get_unused_column_name(docs, "counts")
        too_repetitive = 100 * F.col(
            "n_repeat_words"
        ) > self.max_repeat_percent * F.col("n_words")
        return (
            docs.withColumn(words, F.regexp_extract_all(text, F.lit(_WORD), 0))
            .withColumn(windows, _build_sorted_trigrams(F.col(words)))
            .withColumn(
                lines, F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
            )
            .withColumn(result, once)
            .withColumns({name: F.col(result)[name] for name in counts})
            .withColumn(
                "base_failed", (F.col("n_words") < self.min_words) | too_repetitive
            )
            .drop(words, lines, windows, result)
        )

    def sketch(self, measured: DataFrame) -> DataFrame:
        """(group, rule, bucket, n_docs) over the documents that pass the base rules, repeated rows included.

        Bucket i holds the ratios up to the i-th power of the growth factor, and bucket null those that are 0. Every
        task forwards one row per bucket, so a source of any size costs a few hundred rows.
        """
        buckets = [
            F.ceil(F.log(rule.ratio) / math.log(_BUCKET_GROWTH_FACTOR)).cast("int")
            for rule in self.rules
        ]
        by_rule = F.map_from_arrays(
            F.lit([rule.name for rule in self.rules]), F.array(*buckets)
        )
        return (
            measured.filter("NOT base_failed")
            .select(
                self._group(measured).alias("group"),
                F.explode(by_rule).alias("rule", "bucket"),
            )
            .groupBy("group", "rule", "bucket")
            .agg(F.count("*").alias("n_docs"))
        )

    def limits(self, sketches: DataFrame) -> DataFrame:
        """A stored table of each `group`, its `n_docs`, the `pool` that it is judged by, and (low, high) by rule."""
        broader = F.transform(
            F.sequence(F.lit(0), F.size("group")),
            lambda depth: F.slice("group", 1, depth),
        )
        with temporarily_materialized(
            sketches.withColumn("pool", F.explode(broader))
        ) as pooled:
            fences = self._fences(
                merge_sketches(pooled.withColumn("group", F.col("pool")))
            )
            large_enough = (F.col("n_docs") >= self.min_docs) | (F.size("group") == 0)
            groups = pooled.filter(F.col("rule") == self.rules[0].name).groupBy(
                "group", "pool"
            )
            with temporarily_materialized(
                fences.filter(large_enough).withColumnRenamed("group", "pool")
            ) as pools:
                offered = _left_join_skewed(
                    groups.agg(F.sum("n_docs").alias("own_docs")),
                    pools,
                    "pool",
                    "n_docs",
                )
                narrowest = F.max_by(
                    F.struct(F.col("own_docs").alias("n_docs"), "pool", "limits"),
                    F.size("pool"),
                )
                chosen = (
                    offered.filter("limits IS NOT NULL")
                    .groupBy("group")
                    .agg(narrowest.alias("chosen"))
                )
                return materialize(chosen.select("group", "chosen.*"))

    def judge(self, measured: DataFrame, limits: DataFrame) -> DataFrame:
        """Add or replace `failed_rules`, the rules whose limits a document is beyond, and `kept`.

        A document is kept if it passes the base rules and fails no other. A ratio that equals its limit passes. Those
        that fail the base rules, and those of a group without limits, are not judged further.
        """
        key, size, own = (
            get_unused_column_name(measured, stem)
            for stem in ("group", "size", "limits")
        )
        table = limits.select(
            F.col("group").alias(key),
            F.col("n_docs").alias(size),
            F.col("limits").alias(own),
        )
        keyed = measured.withColumn(key, self._group(measured))
        joined = _left_join_skewed(keyed, table, key, size, F.col("base_failed"))
        failures = (
            F.when(
                ~F.col("base_failed") & ~rule.ratio.between(limit.low, limit.high),
                rule.name,
            )
            for rule in self.rules
            for limit in [F.col(own)[rule.name]]
        )
        return (
            joined.withColumn("failed_rules", F.array_compact(F.array(*failures)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop(key, size, own)
        )

    def _keys(self, docs: DataFrame) -> list[Column]:
        present = {name.lower(): F.col(quote_identifier(name)) for name in docs.columns}
        return [
            present.get(name.lower(), F.lit(None)).cast("string").alias(name)
            for name in self.by
        ]

    def _group(self, docs: DataFrame) -> Column:
        return F.array(*self._keys(docs)).cast("array<string>")

    def _fences(self, sketches: DataFrame) -> DataFrame:
        low, median, high = (F.col("quantiles")[no] for no in range(3))
        spreads = median - low, high - median

        def fence(rule: Rule) -> Column:
            below, above = (
                self.reach * F.greatest(spread, F.lit(rule.min_spread))
                for spread in spreads
            )
            lowest = low - below if rule.two_sided else F.lit(0.0)
            return F.when(
                F.col("rule") == rule.name,
                F.struct(lowest.alias("low"), (high + above).alias("high")),
            )

        entries = F.collect_list(F.struct("rule", F.coalesce(*map(fence, self.rules))))
        return (
            sketch_quantiles(sketches, [self.tail, 0.5, 1 - self.tail])
            .groupBy("group")
            .agg(
                F.max("n_docs").alias("n_docs"),
                F.map_from_entries(entries).alias("limits"),
            )
        )


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """The sketches that all the documents behind the given ones would have made together."""
    return (
        union_all(sketches)
        .groupBy("group", "rule", "bucket")
        .agg(F.sum("n_docs").alias("n_docs"))
    )


def sketch_quantiles(sketches: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """(group, rule, n_docs, quantiles): for each fraction, the least ratio that so many documents do not exceed."""
    sketch = Window.partitionBy("group", "rule").orderBy(F.asc_nulls_first("bucket"))
    whole = sketch.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    middle = F.zeroifnull(
        2 * F.pow(F.lit(_BUCKET_GROWTH_FACTOR), "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantiles = (
        F.min(F.when(F.col("reached") >= fraction, middle)) for fraction in fractions
    )
    return (
        sketches.withColumn(
            "reached", F.sum("n_docs").over(sketch) / F.sum("n_docs").over(whole)
        )
        .groupBy("group", "rule")
        .agg(F.sum("n_docs").alias("n_docs"), F.array(*quantiles).alias("quantiles"))
    )


def _build_sorted_trigrams(words: Column) -> Column:
    """Each run of three words with its start, sorted so that equal runs are neighbours. Nulls pad the last two."""
    shifted = (
        F.slice(words, first, F.size(words)).alias(name)
        for first, name in enumerate(_WINDOW_WORDS, 1)
    )
    return F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), F.size(words)).alias("start"))
    )


def _count_repeated_words(windows: Column) -> Column:
    def like_the_one_before(no: Column) -> Column:
        # Sorted neighbours mostly differ in their last word, so that is compared first.
        return reduce(
            and_,
            (
                F.get(windows, no)[name] == F.get(windows, no - 1)[name]
                for name in _WINDOW_WORDS[::-1]
            ),
        )

    def words_of_both(no: Column) -> Column:
        return F.array(
            *(
                F.get(windows, no - back).start + step
                for back in (0, 1)
                for step in range(3)
            )
        )

    repeats = F.filter(F.sequence(F.lit(1), F.size(windows)), like_the_one_before)
    return F.size(F.array_distinct(F.flatten(F.transform(repeats, words_of_both))))


def _left_join_skewed(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    size: str,
    optional: Column | None = None,
) -> DataFrame:
    """Left-join a stored table with one row per key. The largest keys are broadcast, so only small ones are shuffled.

    Rows for which a match is `optional` are not shuffled either.
    """
    if table.count() <= MAX_BROADCAST_GROUPS:
        return rows.join(F.broadcast(table), key, "left")
    largest = table.orderBy(F.desc(size), key).limit(MAX_BROADCAST_GROUPS)
    tried = rows.join(F.broadcast(largest), key, "left")
    settled = F.isnotnull(size) if optional is None else F.isnotnull(size) | optional
    others = (
        tried.filter(~settled).drop(*table.drop(key).columns).join(table, key, "left")
    )
    return tried.filter(settled).union(others)
