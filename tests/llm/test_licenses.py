"""Tests for license scanning: injected notices, the LSH collision guarantee and parity with brute-force search."""

import re
from random import Random

import pyarrow as pa
import pytest

from salesmart.llm.license_templates import TEMPLATES, LicenseTemplate
from salesmart.llm.licenses import (
    BAND_ROWS,
    LicenseIndex,
    compute_min_bands,
    compute_block_length,
    scan_licenses,
)
from salesmart.llm.queries import document_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    assert_preserves_extra_columns,
    replace_random_words,
    make_edge_case_documents_df,
    generate_text,
    read_pandas_table,
    texts,
)
from tests.support import values


def matches(contents, templates=TEMPLATES):
    return LicenseIndex(templates, 0.8, 1e-6).matches(pa.array(contents, pa.string()))


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return list(zip(words, words[1:], words[2:]))


@pytest.mark.parametrize("similarity", [0.1, 0.3, 0.8])
def test_band_count_is_minimal_for_false_negative_rate(similarity):
    bands = compute_min_bands(similarity, 1e-6)
    band_miss_probability = 1 - similarity**BAND_ROWS
    assert band_miss_probability**bands <= 1e-6 < band_miss_probability ** (bands - 1)


def test_each_template_matches_its_license_at_any_offset():
    contents = [
        f"{generate_text(n, n)}\n{template.text.upper()} {generate_text(-n, n % 7)}"
        for n, template in enumerate(TEMPLATES)
    ]
    actual = [
        [(match.license, match.containment) for match in doc_matches]
        for doc_matches in matches(contents)
    ]
    assert actual == [[(template.license, 1.0)] for template in TEMPLATES]


def test_retrieval_matches_brute_force_window_scan():
    license_text = generate_text("terms", 60)
    rng = Random(0)
    contents = [
        f"{generate_text(n, rng.randrange(300))} {replace_random_words(license_text, n, n % 9)} {generate_text(-n, 40)}"
        for n in range(300)
    ]
    template_shingles = set(shingles(license_text))
    block_length = compute_block_length(58)

    def compute_max_containment(text):
        doc_shingles = shingles(text)
        return max(
            len(
                template_shingles.intersection(
                    doc_shingles[start : start + 2 * block_length]
                )
            )
            / 58
            for start in range(0, len(doc_shingles), block_length)
        )

    expected = [
        [containment] * (containment >= 0.8)
        for containment in map(compute_max_containment, contents)
    ]
    assert 50 < sum(map(len, expected)) < 250
    actual = matches(contents, [LicenseTemplate("Own", "proprietary", license_text)])
    assert [
        [match.containment for match in doc_matches] for doc_matches in actual
    ] == expected


def test_distinguishes_older_license_versions_and_deed_urls():
    notices = {
        "Text is available under CC BY-SA 3.0 unless noted.": "CC-BY-SA-3.0",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 2.5 License.": "CC-BY-NC-ND-2.5",
        "Photo: https://creativecommons.org/licenses/by-nc/2.0/deed.en": "CC-BY-NC-2.0",
        """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
        General Public License as published by the Free Software Foundation; either version 2.1 of the License, or
        (at your option) any later version.""": "LGPL-2.1",
    }
    assert [
        [match.license for match in doc_matches]
        for doc_matches in matches(list(notices))
    ] == [[license_id] for license_id in notices.values()]


def test_matches_do_not_cross_document_boundaries():
    assert (
        matches(["with all", "rights reserved", "all rights", "reserved"]) == [[]] * 4
    )


def test_rejects_template_below_minimum_length():
    with pytest.raises(ValueError, match="3 words"):
        matches([""], [LicenseTemplate("Own", "permissive", "too short")])


def test_reports_spans_and_strictest_category_for_very_long_text(spark):
    text = f"Ünï 🙂 Released under the MIT License.\n{VERY_LONG_TEXT} (Licensed under CC BY-NC 4.0)"
    row = scan_licenses(texts(spark, [text])).first()
    assert (row.licenses, row.license_category) == (
        ["CC-BY-NC-4.0", "MIT"],
        "non_commercial",
    )
    passages = [text[match.start : match.end] for match in row.license_matches]
    assert passages == ["Released under the MIT License", "Licensed under CC BY-NC 4.0"]


def test_finds_no_licenses_in_edge_cases_or_empty_input(spark):
    result_df = scan_licenses(make_edge_case_documents_df(spark))
    assert values(result_df, "licenses", "license_category", "license_matches") == [
        ([], None, [])
    ] * len(EDGE_CASE_ROWS)
    assert_preserves_extra_columns(result_df, "licenses")
    assert scan_licenses(texts(spark, [])).collect() == []


def test_document_licenses_query_finds_known_notices(spark, medium_data):
    notices = {
        "MIT": "under the MIT License",
        "GPL-3.0": "GNU General Public License, version 3",
    }
    documents_pdf = read_pandas_table(medium_data, "documents")
    actual = values(document_licenses(spark, medium_data), "doc_id", "licenses")
    for license_id, notice in notices.items():
        expected = list(documents_pdf.doc_id[documents_pdf.text.str.contains(notice)])
        assert (
            expected
            and [doc_id for doc_id, licenses in actual if license_id in licenses]
            == expected
        )
