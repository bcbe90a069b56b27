"""Toxicity tests for fuzzy matching, context handling and held-out accuracy. The insults are synthetic test data."""

from random import Random

import numpy as np
import pytest

from salesmart.llm import lexicon
from salesmart.llm.arrays import lengths_to_offsets
from salesmart.llm.lexicon import NO_TERM, STEM_WILDCARD, Lexicon, allowed_edits
from salesmart.llm.queries import toxicity_scores
from salesmart.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from tests.llm.support import (
    LABELS_SCHEMA,
    VERY_LONG_TEXT,
    make_arrow_table,
    assert_preserves_extra_columns,
    make_edge_case_documents_df,
    generate_text,
    read_pandas_table,
    texts,
    write_corpus,
)
from tests.support import values


def edit_distance(term, word):
    """Return the Levenshtein distance from a term to a word, or to the word's closest prefix if the term is a stem."""
    row = list(range(len(word) + 1))
    for term_char in term.removesuffix(STEM_WILDCARD):
        prev_row, row = row, [row[0] + 1]
        for index, word_char in enumerate(word):
            row.append(
                min(
                    prev_row[index] + (term_char != word_char),
                    prev_row[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if term.endswith(STEM_WILDCARD) else row[-1]


def get_toxicity_flags(model, df):
    return [
        score >= TOXICITY_THRESHOLD
        for _, score in values(model.score(df), "doc_id", "score")
    ]


def create_labels_df(spark, rows):
    return spark.createDataFrame(make_arrow_table(LABELS_SCHEMA, rows))


@pytest.mark.parametrize(
    "most_states", [10**6, 10], ids=["states kept", "states forgotten"]
)
def test_automaton_finds_closest_term_by_edit_distance(monkeypatch, most_states):
    monkeypatch.setattr(lexicon, "_MOST_STATES", most_states)
    rng = Random(0)
    terms = [
        "".join(rng.choices("bcdé", k=rng.randint(4, 11)))
        + rng.choice(["", "", STEM_WILDCARD])
        for _ in range(30)
    ]
    terms = list(
        dict.fromkeys([*terms, *(term[:5].rstrip(STEM_WILDCARD) for term in terms[:8])])
    )
    automaton = Lexicon(terms)
    for _ in range(3):
        words = [
            "".join(
                rng.choice([letter] * 12 + ["", "x", f"{letter}b"])
                for letter in term.replace(STEM_WILDCARD, "cd")
            )
            or "b"
            for term in rng.choices(terms, k=400)
        ]
        offsets = lengths_to_offsets(list(map(len, words)))
        code_points = np.array(list(map(ord, "".join(words))))
        for word, term_index, edits in zip(
            words, *automaton.match(code_points, offsets[:-1], offsets[1:])
        ):
            matches = [
                (edit_distance(candidate, word), n)
                for n, candidate in enumerate(terms)
                if edit_distance(candidate, word) <= allowed_edits(candidate)
            ]
            assert (edits, term_index) == min(matches, default=(0, NO_TERM))


def test_flags_misspelled_abuse_but_not_quotations(spark):
    expected = {
        "You are an IDIOT.": True,
        "you are an idiiot": True,
        "what a m0r0n": True,
        "you a$$h*le": True,
        'He said "fine". Idiot.': True,
        f"{VERY_LONG_TEXT} you idiot, you imbecile": True,
        'The post read "you idiot, you moron" and was taken down.': False,
        "The word idiot comes from Greek.": False,
        "> you idiot\nPlease keep it civil.": False,
        "Sie rief «Dummkopf» und ging.": False,
        "A friendly sentence.": False,
    }
    assert (
        dict(
            zip(
                expected,
                get_toxicity_flags(ToxicityModel.of_terms(), texts(spark, expected)),
            )
        )
        == expected
    )


def test_mention_offsets_index_original_text(spark):
    text = "🙂 İyi, a “Moronn” indeed"
    (mention,) = ToxicityModel.of_terms().score(texts(spark, [text])).first().mentions
    assert (text[mention.start : mention.end], mention.term, mention.edits) == (
        "Moronn",
        "moron",
        1,
    )


def test_training_learns_new_terms_and_benign_near_matches(spark):
    suffixes = ["zorblax", "zorblat", "quexhy{}", "", "", ""]
    contents = [
        f"{generate_text(n, 30)} {suffixes[n % 6].format(generate_text(n, 1))}"
        for n in range(180)
    ]
    labels_df = create_labels_df(
        spark, [(n, 1, int(n % 6 in (0, 2))) for n in range(180)]
    )
    model = ToxicityModel.train(texts(spark, contents), labels_df)
    unseen_df = texts(
        spark,
        ["a zorblax", "a zorrblax", "a quexhying", "a zorblat", 'the word "zorblax"'],
    )
    assert get_toxicity_flags(model, unseen_df) == [True, True, True, False, False]


def test_near_duplicate_toxic_documents_do_not_add_spurious_terms(spark):
    contents = [
        f"{generate_text('copied', 50)} idiot {doc_id}" for doc_id in range(40)
    ] + [generate_text(n, 50) for n in range(40)]
    labels_df = create_labels_df(
        spark, [(doc_id, 1, int(doc_id < 40)) for doc_id in range(80)]
    )
    assert ToxicityModel.train(
        texts(spark, contents), labels_df, seed_terms=["idiot"]
    ).terms == ["idiot"]


def test_handles_edge_case_rows_and_empty_input(spark):
    edge_case_df = make_edge_case_documents_df(spark)
    label_rows = [
        (1, 1, 0),
        (2, 1, None),
        (None, 1, 1),
        (4, 1, 0),
        (4, 1, 0),
        (5, 1, 1),
        (6, 1, 0),
        (9, 1, 1),
    ]
    scored_df = ToxicityModel.train(
        edge_case_df, create_labels_df(spark, label_rows)
    ).score(edge_case_df)
    assert (
        scored_df.where(f"score > 0 AND score < {TOXICITY_THRESHOLD}").count()
        == edge_case_df.count()
    )
    assert_preserves_extra_columns(scored_df, "score", "mentions")

    untrained_model = ToxicityModel.train(texts(spark, []), create_labels_df(spark, []))
    assert get_toxicity_flags(untrained_model, texts(spark, ["you idiot", None])) == [
        True,
        False,
    ]
    assert untrained_model.score(texts(spark, [])).collect() == []


def test_held_out_recall_and_false_positive_rate(spark, large_data):
    held_out_pdf = (
        toxicity_scores(spark, large_data)
        .where("held_out")
        .toPandas()
        .merge(read_pandas_table(large_data, "labels"))
    )
    assert (held_out_pdf.predicted == (held_out_pdf.score >= 0.5)).all()
    assert held_out_pdf.predicted[held_out_pdf.toxic == 1].mean() >= 0.9
    assert held_out_pdf.predicted[held_out_pdf.toxic == 0].mean() <= 0.005


def test_held_out_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    scores_df = toxicity_scores(spark, small_data)
    labels_pdf = read_pandas_table(small_data, "labels").merge(
        scores_df.select("doc_id", "held_out").toPandas()
    )
    flipped_labels = zip(
        labels_pdf.doc_id,
        labels_pdf.quality,
        labels_pdf.toxic.mask(labels_pdf.held_out, 1 - labels_pdf.toxic),
    )
    flipped_dir = write_corpus(
        tmp_path,
        read_pandas_table(small_data, "documents").itertuples(index=False),
        flipped_labels,
    )
    assert values(toxicity_scores(spark, flipped_dir)) == values(scores_df)
