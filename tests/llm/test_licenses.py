"""Test license detection using injected notices and a brute-force search."""

import random
import re
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df,
    prose,
    load_test_table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_folder
from wardline.llm import queries
from wardline.llm.license_notices import LICENSE_NOTICES
from wardline.llm.licenses import ROWS_PER_BAND, LicenseScanner, band_count


def scan(texts: list[str], *templates) -> list[list]:
    return LicenseScanner(*templates).scan_texts(pa.array(texts))


def test_licenses_match_substring_search_on_sample_corpus(spark):
    expected = [
        (
            row["doc_id"],
            sorted({name for name, text in LICENSE_NOTICES if text in row["text"]}),
        )
        for row in load_test_table("documents")
    ]
    assert sum(bool(names) for _, names in expected) > 20
    assert_rows_equal(
        queries.license_notices(spark, data_folder("sf0.01")).drop("matches"), expected
    )


@pytest.mark.parametrize("name, notice", LICENSE_NOTICES)
def test_each_notice_yields_one_match_at_any_offset(name, notice):
    reformatted = notice.upper().replace(" ", "\n * ", 2)
    results = scan(
        [
            f"{prose(offset, offset)} {reformatted} {prose(offset, 3 * offset)}"
            for offset in range(35)
        ]
    )
    assert [
        [(m.license, m.first_word, m.containment) for m in matches]
        for matches in results
    ] == [[(name, offset, 1.0)] for offset in range(35)]


@pytest.mark.parametrize(
    "name, text",
    [
        ("CC-BY-NC-ND-4.0", "Photo licensed under CC BY-NC-ND 4.0."),
        (
            "CC-BY-NC-SA-3.0",
            "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported",
        ),
        ("GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-only"),
        (
            "LGPL-2.1",
            "It is licensed under the GNU Lesser General Public License, version 2.1.",
        ),
        (
            "AGPL-3.0",
            "modify it under the terms of the GNU Affero General Public License as published by "
            "the Free Software Foundation, either version 3 of the License, or any later version",
        ),
    ],
)
def test_distinguishes_licenses_in_same_family(name, text):
    assert [match.license for match in scan([text])[0]] == [name]


APACHE = ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", 1.0)
GNU_TERMS = (
    "under the terms of the GNU {}General Public License as published by the Free Software "
    "Foundation, either version {} of the License"
)


# These notice pairs, including the reworded variants, are synthetic test data.
@pytest.mark.parametrize(
    "pair",
    [
        [
            ("MIT", "SPDX-License-Identifier: MIT", 1.0),
            ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0", 1.0),
        ],
        [
            APACHE,
            (
                "GPL-3.0",
                "licensed under the GNU General Public License, version 3.",
                1.0,
            ),
        ],
        [
            APACHE,
            ("GPL-3.0", "under the GNU General Public License, version 3.", 6 / 7),
        ],
        [
            (
                "GPL-2.0",
                "licensed under the GNU General Public License, version 2.",
                1.0,
            ),
            (
                "LGPL-3.0",
                "licensed under the GNU Lesser General Public License, version 3.",
                1.0,
            ),
        ],
        [
            ("GPL-3.0", GNU_TERMS.format("", "3"), 1.0),
            ("LGPL-2.1", GNU_TERMS.format("Lesser ", "2.1"), 1.0),
        ],
        [
            (
                "GPL-3.0",
                GNU_TERMS.format("", "3").replace("published", "issued"),
                17 / 20,
            ),
            (
                "LGPL-2.1",
                GNU_TERMS.format("Lesser ", "2.1").replace("Free", "Libre"),
                19 / 22,
            ),
        ],
        [("MIT", "SPDX-License-Identifier: MIT", 1.0)] * 2,
        [
            (
                "GPL-2.0",
                GNU_TERMS.format("", "2").replace("published", "issued"),
                17 / 20,
            ),
            ("GPL-2.0", GNU_TERMS.format("", "2").replace("Free", "Libre"), 17 / 20),
        ],
    ],
)
def test_adjacent_notices_have_correct_spans_at_any_offset(pair):
    texts, expected = [], []
    for notices, offset, gap in product(
        (pair, pair[::-1]), range(48), (0, 1, 3, 8, 14)
    ):
        text, matches = prose(offset, offset), []
        for name, notice, containment in notices:
            start, n_words = (len(re.findall(r"\w+", part)) for part in (text, notice))
            matches.append((name, start, start + n_words, containment))
            text += f" {notice} {prose(gap, gap)}"
        texts.append(text)
        expected.append(matches)
    assert scan(texts) == expected


def test_detects_edited_template_and_its_nested_templates():
    first = prose(1, 6, "ro")
    second = prose(2, 6, "ro")
    whole = f"{first} {prose(3, 20, 'ro')} old {prose(4, 20, 'ro')} {second}"
    templates = [("first", first), ("second", second), ("whole", whole)]
    [matches] = scan([whole.replace(" old ", " new ")], templates)
    assert {match.license for match in matches} == {"first", "second", "whole"}


def test_edited_templates_match_iff_containment_meets_threshold():
    def shingles(text: str) -> set:
        words = text.split()
        return set(zip(words, words[1:], words[2:]))

    rng = random.Random(1)
    templates = [
        (f"terms-{size}", prose(size, size, "ro")) for size in (9, 20, 45, 130, 700)
    ]
    texts = [
        f"{prose(i, rng.randrange(300))} {replace_random_words(text, len(text.split()) * (i % 5) // 40, i)} end"
        for i in range(40)
        for _, text in templates
    ]
    for text, matches in zip(texts, scan(texts, templates)):
        containments = {
            n: len(shingles(t) & shingles(text)) / len(shingles(t))
            for n, t in templates
        }
        assert {m.license: m.containment for m in matches} == {
            name: containment
            for name, containment in containments.items()
            if containment >= 0.8
        }


def test_distant_notice_fragments_do_not_match():
    assert scan([f"Released under the MIT {prose(1, 200)} under the MIT License"]) == [
        []
    ]


def test_band_count_is_minimal_for_target_false_negative_rate():
    band_miss_rate = 1 - 0.2**ROWS_PER_BAND
    n_bands = band_count(0.2, 1e-6)
    assert band_miss_rate**n_bands <= 1e-6 < band_miss_rate ** (n_bands - 1)


def test_scanner_handles_edge_case_rows(spark):
    two_notice_text = (
        f"All rights reserved. {prose(1, 60_000)} Released under the “MIT” License."
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, two_notice_text),
        (None, two_notice_text),
    ]
    licenses_col = LicenseScanner().matches(F.col("text")).license
    result = (
        with_conflicting_columns(create_df(spark, rows)).select(licenses_col).collect()
    )
    expected = [[]] * len(EDGE_CASE_TEXTS) + [
        ["LicenseRef-All-Rights-Reserved", "MIT"]
    ] * 2
    assert [row[0] for row in result] == expected
    assert create_df(spark, []).select(licenses_col).collect() == []
