"""Test license scanning against known license texts and a brute-force containment reference."""

import re

import pytest

from caudal.llm.license_texts import TEMPLATE_SCHEMA, TEMPLATES
from caudal.llm.licenses import ROWS_PER_BAND, num_bands_for_containment, scan_licenses
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    create_df,
    generate_prose,
    with_conflicting_columns,
)

TEMPLATE_TEXTS = {template.template: template.text for template in TEMPLATES}
MIT_WORDS = TEMPLATE_TEXTS["MIT grant"].split()

# Deliberately reformatted, edited or truncated license texts, mapped to their expected licenses.
MODIFIED_LICENSE_CASES = {
    "\n * ".join(MIT_WORDS).upper(): ["MIT"],
    replace_words(TEMPLATE_TEXTS["MIT grant"], 0, 4): ["MIT"],
    " ".join([*MIT_WORDS[:40], "(see below)", *MIT_WORDS[40:]]): ["MIT"],
    " ".join(MIT_WORDS[:50]): [],
    f"All rights reserved. {TEMPLATE_TEXTS['BSD-3-Clause grant']}": [
        "BSD-3-Clause",
        "LicenseRef-All-Rights-Reserved",
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "GNU General Public License, version 7. All rights are reserved.": [],
    f"{generate_prose(9, 100_000)} Released under the MIT License.": ["MIT"],
}
EMBEDDED_LICENSE_CASES = {
    f"{generate_prose(n, n)} {template.text} {generate_prose(-n, 9)}": [
        template.license
    ]
    for n, template in enumerate(TEMPLATES)
}
CASES = dict(enumerate((MODIFIED_LICENSE_CASES | EMBEDDED_LICENSE_CASES).items(), 100))


def shingles(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        *((doc_id, text) for doc_id, (text, _) in CASES.items()),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows += [
        (3, "All rights reserved."),
        (3, "All rights reserved."),
        (None, "CC BY 4.0"),
    ]
    return {
        row.doc_id: row
        for row in scan_licenses(
            with_conflicting_columns(create_df(spark, rows))
        ).collect()
    }


def test_band_count_bounds_false_negative_rate_for_least_similar_window():
    assert (1 - (1 / 3) ** ROWS_PER_BAND) ** num_bands_for_containment(
        0.8, 1e-4
    ) <= 1e-4


def test_detects_licenses_at_any_offset_and_distinguishes_variants(scanned):
    assert {doc_id: scanned[doc_id].licenses for doc_id in CASES} == {
        doc_id: case[1] for doc_id, case in CASES.items()
    }


def test_containment_matches_brute_force(scanned):
    for doc_id, (text, _) in CASES.items():
        doc_shingles = shingles(text)
        containments = {
            name: len(shingles(template_text) & doc_shingles)
            / len(shingles(template_text))
            for name, template_text in TEMPLATE_TEXTS.items()
        }
        expected = {
            name: containment
            for name, containment in containments.items()
            if containment >= 0.8
        }
        assert {
            match.template: match.containment for match in scanned[doc_id].matches
        } == expected


def test_edge_case_documents_return_one_row_per_id(scanned):
    licenses_by_id = {
        doc_id: row.licenses for doc_id, row in scanned.items() if doc_id not in CASES
    }
    assert licenses_by_id == {doc_id: [] for doc_id, _ in EDGE_CASE_DOCUMENTS} | {
        3: [TEMPLATES[0].license],
        None: ["CC-BY-4.0"],
    }


def test_locates_custom_templates_and_ignores_invalid_ones(spark, as_on_a_cluster):
    templates = [("house", "Own", "share it, with thanks")] * 2 + [
        ("short", "Own", "share it"),
        ("none", "Own", None),
    ]
    docs = create_df(spark, [(1, "You may Share it with thanks.")])
    result_df = scan_licenses(docs, create_df(spark, templates, TEMPLATE_SCHEMA))
    assert collect_sorted_tuples(result_df) == [
        (1, ["Own"], [("house", "Own", 1.0, 2, 5)])
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_df(spark, [])).collect() == []
