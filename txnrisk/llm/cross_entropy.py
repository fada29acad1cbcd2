"""Data selection by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models with the same order, smoothing and vocabulary are built from exact counts: one on a target corpus and
one on the documents being scored. Both grow with the data, so neither is broadcast or held in memory in full. Texts are
materialised once as blocks of dictionary-encoded words. Each block sends its distinct words, and then its distinct
n-grams, with their counts to hash-partitioned shards, which sum them and return the totals in request order. A hot key
therefore costs only one entry per block, and each shard holds a bounded share of the counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.count_exchange import (
    ADDRESS_SCHEMA,
    REQUEST_SCHEMA,
    ShardRouter,
    KeyCounts,
    answered,
    group_round_robin,
)
from txnrisk.llm.documents import ID, TEXT, iter_chunks, sanitise_text
from txnrisk.llm.packing import pack_integers, unpack_integers
from txnrisk.llm.words import TokenizedTexts, hash_strings, to_list_array
from txnrisk.runtime import ddl_to_arrow_schema, materialize

BLOCK_BYTES = 6 * 2**20
KEYS_PER_SHARD = 2_000_000
OUTER_PUNCTUATION = ".,;:?\"'()"

# Reserved token IDs precede the vocabulary. ID 0 pads the context at the start of a text.
_END, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_TOTAL_COLUMNS = ("target", "background")
_RESPONSE_SCHEMA = f"{ADDRESS_SCHEMA}, target binary, background binary"
_SCORE_SCHEMA = (
    "n_tokens bigint, n_unknown bigint, target_loss double, background_loss double"
)


def compute_cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    order: int = 2,
    min_count: int = 2,
    prior: float = 500.0,
) -> DataFrame:
    """Return (doc_id, n_tokens, n_unknown, target_loss, background_loss, score) for every row of `docs`.

    Losses are in bits per token, and `score` is `target_loss` minus `background_loss`. The lower the score, the more a
    document resembles the `text` column of `target` rather than the average document.

    Text is split on whitespace, lowercased and stripped of leading and trailing punctuation per word. Each text gets an
    end marker, so null and empty texts are scored too. The vocabulary is the words that occur at least `min_count`
    times in the target; both models map all others to a single unknown token. Unigrams use add-one smoothing, and each
    higher order adds `prior` pseudo-counts distributed according to the next lower order. The background model uses
    leave-one-out counts for each token, since it would otherwise memorise every text. Duplicate rows are counted each
    time, other columns are ignored, and an empty target gives a uniform model. A text larger than the block size gets
    its own block, and that task's memory grows with its length.

    Counts are exact, so this raises ValueError if the n-gram keys for this order and vocabulary exceed 63 bits.
    """
    if order < 2 or min_count < 1 or prior <= 0:
        raise ValueError(
            "the order must be at least 2, and min_count and prior positive"
        )
    id_type = docs.select(ID).schema[0].dataType.simpleString()
    block_schema = (
        f"is_target boolean, ids array<{id_type}>, lengths binary, codes binary, words binary, word_counts binary, "
        "n_words bigint, n_distinct bigint"
    )
    target = target.select(F.lit(None).cast(id_type).alias(ID), TEXT)
    background_blocks, target_blocks = (
        corpus.select(ID, sanitise_text()).mapInArrow(
            partial(_build_blocks, is_target=is_target), block_schema
        )
        for corpus, is_target in ((docs, False), (target, True))
    )
    blocks, n_blocks = _assign_block_ids(background_blocks.union(target_blocks))
    group_by_block = partial(group_round_robin, number="block", groups=n_blocks)
    n_texts, n_words, n_distinct = _sum_measures(
        blocks, "size(ids)", "n_words", "n_distinct"
    )

    # Word keys are already hashes, so they need no further mixing.
    word_router = ShardRouter.to(_estimate_num_shards(docs, n_distinct.sum()), mixer=1)
    word_counts = blocks.select("block", "is_target", "words", "word_counts")
    requests, route_responses = word_router.deliver(
        word_counts.mapInArrow(
            partial(_request_word_counts, route=word_router), REQUEST_SCHEMA
        )
    )
    word_responses = materialize(
        group_round_robin(requests, "shard", word_router.shards).applyInArrow(
            lambda shard_requests: _serve_word_counts(
                shard_requests, word_router.shards, min_count
            ),
            f"{_RESPONSE_SCHEMA}, tokens binary, n_unknown bigint, n_known bigint",
        )
    )
    n_unknown, n_known = _sum_measures(word_responses, "n_unknown", "n_known")
    models = _LanguageModelParams(
        order=order,
        prior=prior,
        route=ShardRouter.to(
            _estimate_num_shards(docs, (n_words + n_texts).sum() * (order - 1)),
            _HASH_MULTIPLIER,
        ),
        token_limit=_FIRST_WORD
        + word_router.shards * (word_responses.agg(F.max("n_known")).first()[0] or 0),
        vocabulary_size=int(n_known.sum()) + 2,
        n_texts=n_texts,
        n_unknown=n_unknown,
        n_tokens=n_words + n_texts,
    )
    word_responses = route_responses(word_responses, [*_TOTAL_COLUMNS, "tokens"])

    # Both cogroups below reuse the same shuffle of the blocks.
    grouped_blocks = group_by_block(blocks.drop("words"))
    requests, route_responses = models.route.deliver(
        grouped_blocks.cogroup(
            group_by_block(word_responses.select("block", "shard", "tokens"))
        ).applyInArrow(
            lambda block, responses: models.ask_for_ngrams(block, responses),
            REQUEST_SCHEMA,
        )
    )
    shards = group_round_robin(requests, "shard", models.route.shards)
    ngram_responses = route_responses(
        shards.applyInArrow(_serve_ngram_counts, _RESPONSE_SCHEMA), _TOTAL_COLUMNS
    )
    responses = word_responses.filter("NOT is_target").unionByName(
        ngram_responses, allowMissingColumns=True
    )
    schema = f"{ID} {id_type}, {_SCORE_SCHEMA}"
    empty_scores = ddl_to_arrow_schema(schema).empty_table()
    return (
        grouped_blocks.cogroup(group_by_block(responses))
        .applyInArrow(
            lambda block, responses: (
                models.score(block, responses) if len(responses) else empty_scores
            ),
            schema,
        )
        .withColumn("score", F.col("target_loss") - F.col("background_loss"))
    )


@dataclass(frozen=True)
class _LanguageModelParams:
    """Global parameters of both models, used with a block's counts to score it. Arrays hold (target, background)."""

    order: int
    prior: float
    route: ShardRouter
    token_limit: int
    vocabulary_size: int
    n_texts: np.ndarray
    n_unknown: np.ndarray
    n_tokens: np.ndarray

    def __post_init__(self) -> None:
        if (self.token_limit | 1) ** self.order * (self.order + 1) >= 2**63:
            raise ValueError(
                f"n-grams of order {self.order} over {self.vocabulary_size} words are too many to number"
            )

    def ask_for_ngrams(self, block: pa.Table, word_responses: pa.Table) -> pa.Table:
        codes, text_offsets = _get_codes_with_end_markers(block)
        keys, counts = np.unique_counts(
            self._ngrams(_tokens(word_responses)[codes], text_offsets)
        )
        return self.route.requests(
            block["block"][0].as_py(), block["is_target"][0].as_py(), keys, counts
        )

    def score(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        is_word_response = pc.is_valid(responses["tokens"])
        word_responses = responses.filter(is_word_response)
        ngram_responses = responses.filter(pc.invert(is_word_response))
        codes, text_offsets = _get_codes_with_end_markers(block)
        tokens = _tokens(word_responses)
        keys, key_indices = np.unique_inverse(self._ngrams(tokens[codes], text_offsets))
        lengths = np.diff(text_offsets, append=len(codes))
        scores = {
            ID: pc.list_flatten(block["ids"]),
            "n_tokens": lengths,
            "n_unknown": np.add.reduceat(
                (tokens == _UNKNOWN)[codes], text_offsets, dtype=np.int64
            ),
        }
        response_indices = np.argsort(self.route.mailing_order(keys))[key_indices]
        for model_index, name in enumerate(_TOTAL_COLUMNS):
            n_held_out = int(name == "background")
            ngram_counts = answered(ngram_responses, name)
            counts = np.append(
                answered(word_responses, name), self.n_texts[model_index]
            )
            counts = (
                np.where(tokens == _UNKNOWN, self.n_unknown[model_index], counts)[codes]
                - n_held_out
            )
            probs = (counts + 1) / (
                self.n_tokens[model_index] - n_held_out + self.vocabulary_size
            )
            for indices in response_indices:
                context_counts = _lag_within_text(
                    counts, text_offsets, self.n_texts[model_index] - n_held_out
                )
                counts = ngram_counts[indices] - n_held_out
                probs = (counts + self.prior * probs) / (context_counts + self.prior)
            scores[f"{name}_loss"] = (
                -np.add.reduceat(np.log2(probs), text_offsets) / lengths
            )
        return pa.table(scores)

    def _ngrams(self, tokens: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the key of the n-gram ending at each token, for each order from 2.

        A key encodes the token IDs and the order as the digits of a mixed-radix integer.
        """
        packed_tokens, keys = tokens, []
        for order in range(2, self.order + 1):
            packed_tokens = (
                _lag_within_text(packed_tokens, text_offsets, 0)
                * (self.token_limit | 1)
                + tokens
            )
            keys.append(packed_tokens * ((self.order - 1) | 1) + order)
        return np.stack(keys)


def _assign_block_ids(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialised blocks, with `block` IDs interleaved across partitions, and the block count."""
    indexed_df = materialize(
        blocks.withColumn("block", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("block", 33)
    row_index = F.col("block") % 2**33
    max_partition_id, n_blocks = indexed_df.agg(
        F.max(partition_id), F.count("*")
    ).first()
    return (
        indexed_df.withColumn(
            "block", partition_id + row_index * ((max_partition_id or 0) + 1)
        ),
        n_blocks,
    )


def _sum_measures(rows: DataFrame, *measures: str) -> np.ndarray:
    """Return the (target, background) sums of each measure."""
    sum_exprs = [
        f"sum({measure}) FILTER (WHERE is_target = {flag})"
        for measure in measures
        for flag in ("true", "false")
    ]
    return np.array(
        [total or 0 for total in rows.selectExpr(*sum_exprs).first()]
    ).reshape(-1, 2)


def _estimate_num_shards(docs: DataFrame, keys: int) -> int:
    return max(
        math.ceil(keys / KEYS_PER_SHARD),
        docs.sparkSession.sparkContext.defaultParallelism,
    )


def _build_blocks(
    batches: Iterator[pa.RecordBatch], is_target: bool
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, BLOCK_BYTES):
        words = TokenizedTexts.between_spaces(chunk[TEXT])
        unique_hashes, hash_indices = np.unique_inverse(
            hash_strings(
                pc.utf8_trim(pc.utf8_lower(words.vocabulary), OUTER_PUNCTUATION)
            )
        )
        counts = np.bincount(hash_indices[words.codes], minlength=len(unique_hashes))
        columns_to_pack = {
            "lengths": words.lengths,
            "codes": np.argsort(_order_by_frequency(counts))[hash_indices][words.codes],
            "words": np.diff(unique_hashes.view(np.int64), prepend=0),
            "word_counts": counts,
        }
        yield pa.record_batch(
            {
                "is_target": [is_target],
                "ids": to_list_array(chunk[ID], np.array([len(chunk)])),
                **{
                    name: [pack_integers(values)]
                    for name, values in columns_to_pack.items()
                },
                "n_words": [len(words.codes)],
                "n_distinct": [len(unique_hashes)],
            }
        )


def _request_word_counts(
    batches: Iterator[pa.RecordBatch], route: ShardRouter
) -> Iterator[pa.RecordBatch]:
    """Yield word count requests for each block. Words are sorted by hash, so they are already in request order."""
    for batch in batches:
        for block in batch.to_pylist():
            word_hashes = unpack_integers(block["words"]).cumsum()
            counts = unpack_integers(block["word_counts"])
            yield from route.requests(
                block["block"], block["is_target"], word_hashes, counts
            ).to_batches()


def _serve_word_counts(requests: pa.Table, n_shards: int, min_count: int) -> pa.Table:
    """Respond with word counts and token IDs, plus unknown-word counts and this shard's vocabulary size."""
    key_counts = KeyCounts(requests)
    in_vocab = key_counts.target >= min_count
    tokens = np.where(
        in_vocab,
        _FIRST_WORD + (in_vocab.cumsum() - 1) * n_shards + requests["shard"][0].as_py(),
        _UNKNOWN,
    )
    n_unknown = [
        counts[~in_vocab[indices]].sum()
        for indices, counts in zip(
            key_counts.asked, key_counts.sent_counts, strict=True
        )
    ]
    return (
        key_counts.answer(key_counts.totals() | {"tokens": tokens})
        .append_column("n_unknown", [n_unknown])
        .append_column(
            "n_known", [np.where(np.arange(len(requests)) == 0, in_vocab.sum(), 0)]
        )
    )


def _serve_ngram_counts(requests: pa.Table) -> pa.Table:
    key_counts = KeyCounts(requests)
    return key_counts.answer(key_counts.totals(), background_only=True)


def _tokens(word_responses: pa.Table) -> np.ndarray:
    """Return the token IDs of a block's distinct words, followed by the end marker's ID."""
    return np.append(answered(word_responses, "tokens"), _END)


def _order_by_frequency(counts: np.ndarray) -> np.ndarray:
    """Return indices by descending count. Word codes are assigned in this order because small integers pack best."""
    return np.argsort(-counts, kind="stable")


def _get_codes_with_end_markers(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return indices into the block's distinct words, with -1 after each text, and each text's start offset."""
    lengths, codes, counts = (
        unpack_integers(block[name][0].as_py())
        for name in ("lengths", "codes", "word_counts")
    )
    return (
        np.insert(_order_by_frequency(counts)[codes], lengths.cumsum(), -1),
        (lengths + 1).cumsum() - lengths - 1,
    )


def _lag_within_text(
    values: np.ndarray, text_offsets: np.ndarray, at_start: int
) -> np.ndarray:
    """Lag `values` by one token within each text, filling each text's first position with `at_start`."""
    shifted = np.roll(values, 1)
    shifted[text_offsets] = at_start
    return shifted
