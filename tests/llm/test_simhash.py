import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.odd_documents import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    sort_rows,
    with_conflicting_columns,
)
from tests.support.brute_force import components
from txnrisk.llm.queries import simhash_groups
from txnrisk.llm.simhash import (
    _PopcountGrid,
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from txnrisk.operators import joins
from txnrisk.runtime import create_small_dataframe


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def compute_reference_components(fingerprints, radius):
    distinct = set(fingerprints)
    edges = [
        (left, right)
        for left, right in combinations(distinct, 2)
        if (left ^ right).bit_count() <= radius
    ]
    return components([*zip(distinct, distinct), *edges])


def groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    component_by_fp = compute_reference_components(fingerprints, 2)
    min_doc_ids = {}
    for doc_id, fp in sorted(
        (
            (doc_id, fp)
            for (doc_id, _), fp in zip(rows, fingerprints)
            if doc_id is not None
        )
    ):
        min_doc_ids.setdefault(component_by_fp[fp], doc_id)
    return [
        (doc_id, fp, min_doc_ids.get(component_by_fp[fp]))
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


def test_query_matches_brute_force_on_sample_corpus(spark, medium_dir, medium_sql):
    expected = groups(medium_sql("SELECT doc_id, text FROM documents").values.tolist())
    actual = (
        simhash_groups(spark, medium_dir)
        .select("doc_id", "fingerprint", "component_id")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )
    assert len({component_id for _, _, component_id in expected}) < len(expected)


def test_near_duplicates_are_grouped_transitively(spark):
    words = [f"word{i}" for i in range(3000)]
    rows = list(enumerate(" ".join(words[start:]) for start in range(0, 200, 2)))
    actual = find_near_duplicate_groups(
        create_small_dataframe(spark, rows, DOCUMENT_SCHEMA)
    ).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sort_rows(groups(rows))
    first_group = {row.fingerprint % 2**64 for row in actual if row.component_id == 0}
    assert (
        max((left ^ right).bit_count() for left, right in combinations(first_group, 2))
        > 2
    )


def test_groups_edge_case_rows_with_salted_join(odd_docs, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    actual = find_near_duplicate_groups(
        with_conflicting_columns(odd_docs, "fingerprint", "component_id")
    ).collect()
    assert sort_rows(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == sort_rows(groups(EDGE_CASE_ROWS))
    assert {row.group_size for row in actual if row.doc_id == 6} == {4}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    docs_df = with_conflicting_columns(odd_docs, "fingerprint", "component", "count")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [EDGE_CASE_ROWS[i] for i in (0, 3, 4, 5, 8, 10, 11, 12, 13, 14)]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_deduplication_shuffles_text_column_once(odd_docs, spark_conf, capsys):
    spark_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    drop_near_duplicates(odd_docs).explain("formatted")
    assert len(re.findall(r"\) Exchange\nInput.* text#", capsys.readouterr().out)) == 1


@pytest.mark.parametrize(("radius", "segments"), [(2, 1), (2, 5), (2, 16), (4, 3)])
def test_tiled_search_matches_brute_force_components(spark, radius, segments):
    rng = np.random.default_rng(0)
    fingerprints = set()
    for fp in [0, 2**64 - 1, 2**63, *rng.integers(0, 2**64, 12, np.uint64).tolist()]:
        for _ in range(40):
            fingerprints.add(fp)
            fp ^= sum(
                1 << int(bit)
                for bit in rng.choice(64, rng.integers(1, radius + 2), replace=False)
            )
    fingerprints_df = create_small_dataframe(
        spark,
        zip(np.array(list(fingerprints), np.uint64).view(np.int64)),
        "fingerprint bigint",
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in find_near_duplicate_edges(
            fingerprints_df, radius, segments, 4
        ).collect()
    ]
    assert components(
        [*zip(fingerprints, fingerprints), *edges]
    ) == compute_reference_components(fingerprints, radius)


def test_dense_cluster_yields_spanning_forests_instead_of_all_pairs(spark):
    cluster = [1 << i | 1 << j for i, j in combinations(range(60), 2)]
    assert find_near_duplicate_edges(
        create_small_dataframe(spark, zip(cluster), "fingerprint bigint"), 2
    ).count() < 5 * len(cluster)


def test_cost_per_fingerprint_grows_slowly_with_corpus_size():
    small_cost, large_cost = (
        _PopcountGrid.cheapest(size, 2)._cost(size, 2) for size in (10**6, 10**10)
    )
    assert large_cost < 15 * small_cost


def test_empty_input_returns_no_groups(odd_docs):
    assert find_near_duplicate_groups(odd_docs.limit(0)).collect() == []
