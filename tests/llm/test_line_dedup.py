"""Tests for removing boilerplate lines shared by many sites."""

import hashlib

from salesmart.llm.line_dedup import find_boilerplate_lines, remove_boilerplate
from salesmart.llm.queries import texts_without_boilerplate
from salesmart.specs import render_spec_sql
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_equals_sql,
    assert_preserves_extra_columns,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import values


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    rows = [
        (
            n,
            f"own {n}\n\n  three sites\r\ntwo sites" if n < 2 else "three sites",
            None,
            f"s{n}",
        )
        for n in range(3)
    ]
    rows += [(n, "one site\none site", None, "s0") for n in range(3, 30)]
    rows += [(30, "two sites\nthree sites\n", None, None), (31, None, None, "s4")]
    assert values(
        remove_boilerplate(make_documents_df(spark, rows), min_sites=3),
        "doc_id",
        "text",
        "n_removed_lines",
    ) == [
        *[(n, f"own {n}\n\ntwo sites", 1) for n in range(2)],
        (2, "", 1),
        *[(n, "one site\none site", 0) for n in range(3, 30)],
        (30, "two sites\n", 1),
        (31, None, 0),
    ]


def test_falls_back_to_exact_counts_when_sketch_is_inconclusive(spark):
    site_counts = [*range(190, 211), 20, 900]
    rows = [
        (
            n,
            "\n".join(f"on {n_sites}" for n_sites in site_counts if n < n_sites),
            None,
            f"site {n}",
        )
        for n in range(900)
    ]
    boilerplate_df = find_boilerplate_lines(
        make_documents_df(spark, rows), min_sites=200, sketch_bits=7
    )
    expected = sorted(
        (hashlib.md5(f"on {n_sites}".encode()).digest(), n_sites)
        for n_sites in range(200, 211)
    )
    assert values(boilerplate_df.filter("exact"), "line", "n_sites") == expected
    assert values(boilerplate_df.filter("NOT exact"), "n_occurrences") == [900]


def test_can_preserve_original_of_syndicated_text(spark):
    article = "a first long paragraph\nand a second long paragraph"
    rows = [(0, "menu\nsomething else altogether", None, "s0")]
    rows += [(n, f"menu\n{article}", None, f"s{n}") for n in (1, 1, 2, 3)]
    cleaned_df = remove_boilerplate(
        make_documents_df(spark, rows), min_sites=3, spare_originals=True
    )
    expected = [
        (0, "something else altogether"),
        (1, article),
        (1, article),
        (2, ""),
        (3, ""),
    ]
    assert values(cleaned_df, "doc_id", "text") == expected


def test_handles_edge_cases_and_empty_input(spark):
    many_lines = "\n".join(f"line {i}" for i in range(100_000))
    rows = [
        (doc_id, text and f"{text}\nfooter", *rest)
        for doc_id, text, *rest in EDGE_CASE_ROWS
    ]
    rows.append((7, many_lines.replace("\n", "\nfooter\n"), None, "e"))
    cleaned_df = remove_boilerplate(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert values(cleaned_df, "doc_id", "text") == values(
        make_documents_df(spark, [*EDGE_CASE_ROWS, (7, many_lines)]), "doc_id", "text"
    )
    assert_preserves_extra_columns(cleaned_df, "n_removed_lines")
    assert remove_boilerplate(make_documents_df(spark, [])).collect() == []


def test_texts_without_boilerplate_query_matches_sql_spec(spark, medium_data):
    assert_equals_sql(
        texts_without_boilerplate(spark, medium_data),
        medium_data,
        render_spec_sql("texts_without_boilerplate"),
    )
