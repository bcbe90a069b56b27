"""Per-stage and end-to-end tests for the corpus pipeline. The insults are synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from salesmart.llm.corpus import DOCUMENT_COLUMNS
from salesmart.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    make_edge_case_documents_df,
    read_pandas_table,
    write_corpus,
)
from tests.support import values


def collect_stage_results(spark, docs_df, data_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df)
    assert all(result.columns == list(DOCUMENT_COLUMNS) for result in results[:-1])
    return results


def test_each_stage_applies_expected_transformation(spark, small_data, library_ids):
    corpus = (
        read_pandas_table(small_data, "documents")
        .merge(read_pandas_table(small_data, "labels"))
        .query("toxic == 0 and quality == 1")
    )
    articles = [" ".join(text.split()) for text in corpus.text if len(text) > 1500]
    articles = list({text[-200:]: text for text in articles}.values())[:20]
    rows = [
        (n, f"Accept all cookies\n{text}", "xx", f"site {n}", 0)
        for n, text in enumerate(articles)
    ]
    rows += [
        (100, "you idiot, you m0ron", "en", "a"),
        (101, replace_random_words(articles[0], 0, 2), "xx", "b"),
    ]

    non_toxic_df, stripped_df, deduplicated_df, mixed_df, packed_df = (
        collect_stage_results(spark, make_documents_df(spark, rows), small_data)
    )
    assert values(non_toxic_df, "doc_id") == [*range(20), 101]
    assert values(stripped_df, "doc_id", "text", "n_chars")[:20] == [
        (n, text, len(text)) for n, text in enumerate(articles)
    ]
    assert values(deduplicated_df, "doc_id") == list(range(20))
    copy_counts = Counter(values(mixed_df, "doc_id"))
    assert set(copy_counts) < set(range(20)) and max(copy_counts.values()) > 1
    expected_token_counts = {
        doc_id: count * len(library_ids(articles[doc_id]))
        for doc_id, count in copy_counts.items()
    }
    assert (
        dict(packed_df.groupBy("doc_id").sum("n_tokens").collect())
        == expected_token_counts
    )


def test_every_stage_handles_edge_case_rows(spark, tmp_path):
    *filtered_dfs, packed_df = collect_stage_results(
        spark,
        make_edge_case_documents_df(spark),
        write_corpus(tmp_path, EDGE_CASE_ROWS, [(6, 1, 0)]),
    )
    all_doc_ids = [None, None, 1, 2, 3, 4, 4, 5, 5, 6]
    expected = [
        all_doc_ids,
        all_doc_ids,
        [None, 1, 2, 3, 4, 5, 5, 6],
        [None, 4, 5, 5, 6],
    ]
    assert [values(df, "doc_id") for df in filtered_dfs] == expected
    assert values(packed_df.where("start = 0"), "doc_id") == expected[-1]


@pytest.mark.parametrize(
    "rows",
    [[], [(7, "Some words", "en", "a", 10), (8, "some  words")]],
    ids=["empty", "two"],
)
def test_pipeline_runs_end_to_end(spark, tmp_path, rows):
    assert values(
        corpus_pipeline.run(spark, write_corpus(tmp_path, rows)), "doc_id"
    ) == [row[0] for row in rows[:1]]
