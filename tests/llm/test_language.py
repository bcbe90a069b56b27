"""Tests for language identification: Viterbi against a naive reference, mixed-language spans and held-out accuracy."""

import zlib

import numpy as np
import pytest

from salesmart.llm.arrays import lengths_to_offsets
from salesmart.llm.language import LanguageModel
from salesmart.llm.queries import document_languages
from salesmart.llm.viterbi import decode_spans
from tests.llm.support import (
    assert_preserves_extra_columns,
    make_documents_df,
    make_edge_case_documents_df,
    read_pandas_table,
    texts,
    write_corpus,
)
from tests.support import values

SENTENCES = {
    "en": "the weather was thought to be rather rough through the whole night with showers which would follow",
    "de": "das Wetter ist während der ganzen Nacht ziemlich stürmisch geblieben und es folgten kräftige Schauer",
    "ru": "погода всю ночь оставалась довольно бурной и потом прошли сильные ливни",
}


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.train(
        make_documents_df(spark, [(0, text, lang) for lang, text in SENTENCES.items()])
    )


def best_path_score(scores, penalty):
    path_scores = np.zeros(scores.shape[1], int)
    for row in scores:
        path_scores = row + np.maximum(path_scores, path_scores.max() - penalty)
    return path_scores.max()


@pytest.mark.parametrize("penalty", [1, 9, 400])
def test_decoded_spans_have_optimal_score(penalty):
    offsets = lengths_to_offsets([0, 1, 127, 128, 0, 129, 3000, 2, 0])
    scores = np.random.default_rng(penalty).integers(
        -6, 1, (offsets[-1], 3), dtype=np.int32
    )
    starts, labels = decode_spans(scores, offsets, penalty)
    path = np.repeat(labels, np.diff([*starts, len(scores)]))
    for doc_scores, doc_path in zip(
        np.split(scores, offsets[1:-1]), np.split(path, offsets[1:-1])
    ):
        total = doc_scores[
            np.arange(len(doc_scores)), doc_path
        ].sum() - penalty * np.count_nonzero(np.diff(doc_path))
        assert total == best_path_score(doc_scores, penalty)


def test_splits_spans_on_foreign_passages_but_not_loanwords(spark, model):
    english, german = SENTENCES["en"], SENTENCES["de"]
    contents = [
        f"🙂 {english}. {german}! {english}",
        f"{english} stürmisch {english}",
        f"{english} ночь {english}",
    ]
    predictions = model.identify(texts(spark, contents)).orderBy("doc_id").collect()
    assert [
        [(row.text[span.start : span.end], span.lang) for span in row.spans]
        for row in predictions
    ] == [
        [(english, "en"), (german, "de"), (english, "en")],
        [(contents[1], "en")],
        # A single word in a different script is enough to start a new span.
        [(english, "en"), ("ночь", "ru"), (english, "en")],
    ]
    assert [row.lang_pred for row in predictions] == ["en"] * 3
    assert 0.6 < predictions[0].score < 0.7 and predictions[1].score > 0.99


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    result_df = model.identify(
        texts(spark, [None, "", "12 + 3 🙂 ́", "ελληνικά", "ー", "Nacht"])
    )
    assert [
        row[1:] for row in values(result_df, "doc_id", "lang_pred", "score")[:5]
    ] == [("und", 0)] * 3 + [("de", 0)] * 2


def test_handles_edge_cases_and_empty_input(spark):
    edge_case_df = make_edge_case_documents_df(spark)
    result_df = LanguageModel.train(edge_case_df).identify(edge_case_df)
    assert values(result_df.where("lang_pred = 'und'"), "doc_id") == [1, 2, 3]
    assert result_df.where("score BETWEEN 0 AND 1").count() == edge_case_df.count()
    assert_preserves_extra_columns(result_df, "score", "spans")

    untrained = LanguageModel.train(texts(spark, []))
    assert values(
        untrained.identify(texts(spark, ["words"])), "lang_pred", "score"
    ) == [("und", 0.0)]
    assert untrained.identify(texts(spark, [])).collect() == []


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_data, tmp_path
):
    documents_pdf = read_pandas_table(medium_data, "documents")
    result_df = document_languages(spark, medium_data)
    joined_pdf = result_df.toPandas().merge(documents_pdf)
    assert list(joined_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in joined_pdf.doc_id
    ]
    assert (joined_pdf.lang_pred == joined_pdf.lang)[joined_pdf.held_out].mean() >= 0.98

    relabelled_dir = write_corpus(
        tmp_path,
        zip(
            joined_pdf.doc_id,
            joined_pdf.text,
            joined_pdf.lang.mask(joined_pdf.held_out, "xx"),
        ),
    )
    assert values(document_languages(spark, relabelled_dir)) == values(result_df)
