import base64
import hashlib
import sys
import tracemalloc
from itertools import batched

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.odd_documents import (
    EDGE_CASE_ROWS,
    sort_rows,
    create_documents_df,
    with_conflicting_columns,
)
from txnrisk.llm.bpe import SPLIT_PATTERN, BytePairCodec
from txnrisk.llm.perfect_hash import MinimalPerfectHash
from txnrisk.llm.queries import RANK_FILE, bpe_round_trip
from txnrisk.runtime import create_small_dataframe

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def create_tiktoken_encoder(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return BytePairCodec.from_rank_file(tokenizer_dir / RANK_FILE)


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = map(bytes.split, (tokenizer_dir / RANK_FILE).read_bytes().splitlines())
    return create_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=6), min_size=1, max_size=300, unique=True))
def test_hash_is_minimal_and_perfect(keys):
    assert sorted(MinimalPerfectHash(keys).slots(keys)) == list(range(len(keys)))


def test_edge_case_rows_match_tiktoken_and_round_trip(codec, expected_ids, odd_docs):
    actual = codec.decode(
        codec.encode(with_conflicting_columns(odd_docs, "token_ids", "decoded"))
    ).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    for row in actual:
        assert row.token_ids == expected_ids(row.text or "") and row.n_tokens == len(
            row.token_ids
        )
        assert row.decoded == (row.text or "").encode()
    assert codec.decode(codec.encode(odd_docs.limit(0))).collect() == []


def test_pretokenization_matches_tiktoken_across_code_points(spark):
    # This vocabulary merges each byte with the preceding letter or digit, so token IDs reveal the split boundaries.
    ranks = BYTE_RANKS | {
        bytes([prefix, byte]): 256 * prefix + byte
        for prefix in b"a1"
        for byte in range(256)
    }
    characters = [
        chr(code) for code in range(sys.maxunicode // 4) if not 0xD800 <= code < 0xE000
    ]
    texts = [
        separator.join(batch)
        for separator in "a1"
        for batch in batched(characters, 20_000)
    ]
    actual = (
        BytePairCodec(ranks)
        .encode(create_documents_df(spark, texts))
        .toArrow()
        .sort_by("doc_id")["token_ids"]
    )
    for ids, text in zip(actual, texts, strict=True):
        np.testing.assert_array_equal(ids.values, create_tiktoken_encoder(ranks)(text))


@pytest.mark.parametrize("seed", range(3))
def test_merges_follow_rank_order_for_random_vocabularies(spark, seed):
    rng = np.random.default_rng(seed)
    pattern = r"(\S)+|\s"
    tokens = dict.fromkeys(
        "".join(rng.choice(list("ab"), rng.integers(2, 7))).encode() for _ in range(60)
    )
    ranks = BYTE_RANKS | {token: 300 + 2 * index for index, token in enumerate(tokens)}
    texts = ["".join(rng.choice(list("aaabbb "), 200)) for _ in range(50)]
    texts += ["".join(rng.choice(list("ab"), 3000)) for _ in range(10)]
    for row in (
        BytePairCodec(ranks, pattern)
        .encode(create_documents_df(spark, texts))
        .collect()
    ):
        assert row.token_ids == create_tiktoken_encoder(ranks, pattern)(row.text)


def test_merging_long_text_without_spaces_stays_within_memory_budget(
    codec, expected_ids
):
    text = "".join(np.random.default_rng(0).choice(list("etaoinshrdlué"), 50_000))
    tracemalloc.start()
    ranks = codec._merger.merge_long(text.encode())
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert np.frombuffer(ranks, np.int32).tolist() == expected_ids(
        text
    ) and peak_bytes < 60 * len(text)


def test_invalid_ids_and_bytes_decode_to_replacement_characters(spark, codec):
    encoded_df = create_small_dataframe(
        spark, [(None,), ([],), ([-1, None, 10**6],)], "token_ids array<int>"
    )
    assert [row.decoded for row in codec.decode(encoded_df).collect()] == [
        None,
        b"",
        "�".encode() * 3,
    ]
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert (
        codec.decode(codec.encode(invalid_utf8_df)).select("decoded").first().decoded
        == "a�".encode()
    )


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        BytePairCodec({b"a": 0})


def test_round_trip_query_digests_match_tiktoken(
    spark, medium_dir, medium_sql, expected_ids
):
    def compute_digests(doc_id, text):
        ids = expected_ids(text)
        serialized_ids = ",".join(map(str, ids))
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(part.encode()).hexdigest()
                for part in (serialized_ids, text)
            ),
        )

    expected = [
        compute_digests(*row)
        for row in medium_sql("SELECT doc_id, text FROM documents").values.tolist()
    ]
    assert sort_rows(bpe_round_trip(spark, medium_dir).collect()) == sort_rows(expected)
