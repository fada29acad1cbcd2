import re
import textwrap
from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import numpy as np
import pytest

from tests.llm.odd_documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    with_conflicting_columns,
)
from txnrisk.llm.licence_templates import TEMPLATES
from txnrisk.llm.licences import scan_licences
from txnrisk.llm.queries import licence_scan


def collect_licence_results(spark, texts, **options):
    return (
        scan_licences(create_documents_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )


def find_best_match(text, templates, threshold=0.9):
    """Return the best match's licence and Dice coefficient by brute force over all passages and templates."""

    def tokenize(raw_text):
        return re.findall(r"[^\W_]+", raw_text.lower().replace("licenc", "licens"))

    tokens, matches = tokenize(text), []
    for licence, template_text in templates:
        template_bigrams = Counter(pairwise(tokenize(template_text)))
        for start, end in (
            combinations(range(len(tokens) + 1), 2)
            if template_bigrams.keys() & pairwise(tokens)
            else ()
        ):
            span_bigrams = Counter(pairwise(tokens[start:end]))
            overlap = (span_bigrams & template_bigrams).total()
            total = span_bigrams.total() + template_bigrams.total()
            if 2 * overlap / total >= threshold:
                matches.append(
                    (start, licence, 2 * overlap / total, end, 3 * overlap - total)
                )
    candidates = {match[:2]: match for match in sorted(matches)}.values()
    return min(
        candidates,
        key=lambda match: (-match[4], -match[2], *match[:2]),
        default=(None,) * 3,
    )[1:3]


@pytest.mark.skipif(
    not Path("/usr/share/common-licenses").is_dir(),
    reason="needs the system's licence texts",
)
def test_identifies_full_licence_texts_in_source_comments(spark):
    names = {
        "GPL-1": "GPL-1.0",
        "GPL-2": "GPL-2.0",
        "GPL-3": "GPL-3.0",
        "LGPL-2": "LGPL-2.0",
        "LGPL-3": "LGPL-3.0",
    }
    names |= {
        name: name
        for name in "LGPL-2.1 GFDL-1.2 GFDL-1.3 MPL-1.1 MPL-2.0 CC0-1.0 Apache-2.0".split()
    }
    names |= {"BSD": "BSD-3-Clause", "Artistic": "Artistic-1.0-Perl"}

    def format_as_comment(name):
        licence_text = (
            Path("/usr/share/common-licenses", name).read_text().split("APPENDIX")[0]
        )
        return "# Copyright 2020 Someone. All rights reserved.\n" + textwrap.indent(
            textwrap.fill(licence_text), "# "
        )

    assert [
        row.licence
        for row in collect_licence_results(spark, map(format_as_comment, names))
    ] == list(names.values())


def test_identifies_licence_family_and_version_from_notices(spark):
    header = (
        "Frob is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License "
        "as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
        "later version. Frob is distributed in the hope that it will be useful."
    )
    notices = {
        header.format("Affero General", 3): "AGPL-3.0-or-later",
        header.format("Lesser General", 3): "LGPL-3.0-or-later",
        header.format("Lesser General", 2.1): "LGPL-2.1-or-later",
        header.format("General", 2): "GPL-2.0-or-later",
        "// SPDX-License-Identifier: Apache-2.0\nint x;": "Apache-2.0",
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": "GPL-2.0-or-later",
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0": "CC-BY-NC-ND-3.0",
        '<a href="https://creativecommons.org/licenses/by/2.5/">': "CC-BY-2.5",
    }
    assert [row.licence for row in collect_licence_results(spark, notices)] == list(
        notices.values()
    )


def test_every_template_is_recognised_inside_other_text(spark):
    actual = collect_licence_results(
        spark, [f"Some words before.\n{text}\nAnd some after." for _, text in TEMPLATES]
    )
    assert [(row.licence, row.dice) for row in actual] == [
        (licence, 1.0) for licence, _ in TEMPLATES
    ]


def test_layout_spelling_and_small_edits_are_tolerated(spark):
    # Synthetic notices, deliberately altered.
    edited = (
        TEMPLATES[0][1]
        .replace("AUTHORS", "MAKERS")
        .replace('"', "“")
        .replace("\n", "\n * ")
        .swapcase()
    )
    two_notices = (
        f"RELEASED under the\nMIT licence! {LONG_TEXT} Licensed under CC BY‑NC 4.0"
    )
    edited_row, two_notices_row, unknown_row = collect_licence_results(
        spark, [edited, two_notices, "Released under the Imaginary License."]
    )
    assert edited_row.licence == "MIT" and 0.95 < edited_row.dice < 1
    assert [match[:4] for match in two_notices_row.licence_matches] == [
        ("CC-BY-NC-4.0", 1, 70_005, 7),
        ("MIT", 1, 0, 5),
    ]
    assert unknown_row.licence is None


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_length_pruning_preserves_best_match(spark, threshold):
    rng = np.random.default_rng(1)
    template_texts = [
        " ".join(rng.choice(list("abcd"), size)) for size in (5, 7, 10, 16)
    ]
    texts = [
        " ".join(rng.choice(list("abcde"), rng.integers(0, 30))) for _ in range(150)
    ] + template_texts

    templates = list(zip(template_texts, template_texts))
    actual = collect_licence_results(
        spark, texts, templates=templates, threshold=threshold
    )
    assert [(row.licence, row.dice) for row in actual] == [
        find_best_match(text, templates, threshold) for text in texts
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    fragments_df = create_documents_df(
        spark, ["all rights", "rights reserved", "all rights", "reserved"]
    ).coalesce(1)
    assert scan_licences(fragments_df).filter("licence IS NOT NULL").isEmpty()


def test_scan_handles_edge_cases_and_empty_input(odd_docs):
    actual = scan_licences(
        with_conflicting_columns(odd_docs, "LICENCE", "dice")
    ).collect()
    assert [
        (row.licence, row.dice, row.licence_matches, row._result) for row in actual
    ] == [(None, None, [], "mine")] * len(EDGE_CASE_ROWS)
    assert scan_licences(odd_docs.limit(0)).collect() == []


def test_query_detects_notices_in_sample_corpus(spark, medium_dir, medium_sql):
    notices = medium_sql(
        "SELECT doc_id, array_to_string(regexp_extract_all(text, '(?i).{0,30}(sed under|rights reserved).{0,70}'), ' ')"
        " AS notice FROM documents WHERE notice != ''"
    )
    short_templates = [
        (licence, text) for licence, text in TEMPLATES if len(text) < 300
    ]
    actual = licence_scan(spark, medium_dir).filter("licence IS NOT NULL").collect()
    expected = {
        notice: find_best_match(notice, short_templates)
        for notice in set(notices.notice)
    }
    assert {row.doc_id: (row.licence, row.dice) for row in actual} == {
        doc_id: expected[text] for doc_id, text in notices.values
    }
    assert len({row.licence for row in actual}) > 3
