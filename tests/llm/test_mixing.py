"""Tests for domain memberships, and for sampling rates against an exact least-squares solution."""

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesmart.llm.corpus import LOW_QUALITY
from salesmart.llm.domains import DomainClassifier
from salesmart.llm.mixing import Mixture, compute_temperature_weights
from salesmart.llm.queries import mixing_rates
from tests.llm.support import (
    assert_preserves_extra_columns,
    make_edge_case_documents_df,
    read_pandas_table,
    texts,
)
from tests.support import get_executed_plan, create_df, values

VOCABULARY = {
    "code": "def return import class",
    "law": "court appeal statute judge",
    "sport": "goal match team cup",
}


def generate_domain_text(seed, n_words, *domains):
    return " ".join(
        Random(seed).choices(
            " ".join(VOCABULARY[domain] for domain in domains).split(), k=n_words
        )
    )


def token_totals(plan_df, uses):
    posteriors_df = plan_df.selectExpr(
        f"{uses} * n_tokens AS tokens", "inline(posteriors)"
    )
    return dict(
        values(posteriors_df.groupBy("domain").agg(F.expr("sum(tokens * posterior)")))
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        *((words, domain) for domain, words in VOCABULARY.items()),
        (None, "law"),
        ("unlabelled", None),
        ("", "void"),
    ]
    return DomainClassifier.train(create_df(spark, "text string, domain string", rows))


@pytest.fixture(scope="module")
def corpus(spark):
    domain_mixes = [["code"]] * 6 + [
        ["law"],
        ["sport"],
        ["code", "law"],
        ["code", "sport"],
    ]
    return texts(
        spark,
        [
            generate_domain_text(i, 10 + i % 31, *domain_mixes[i % 10])
            for i in range(2000)
        ],
    )


def test_expected_and_sampled_token_totals_meet_targets(classifier, corpus):
    mixture = Mixture.fit(
        corpus, classifier, {"code": 1, "law": 6, "sport": 3}, total_tokens=40_000
    )
    plan_df = mixture.plan()
    assert mixture.wanted == {"code": 4_000, "law": 24_000, "sport": 12_000}
    assert token_totals(plan_df, "rate") == pytest.approx(mixture.expected)
    assert mixture.expected == pytest.approx(mixture.wanted, abs=40)
    assert token_totals(plan_df, "copies") == pytest.approx(mixture.wanted, rel=0.1)
    assert plan_df.where("rate < 0 OR abs(copies - rate) >= 1").isEmpty()
    assert (
        not plan_df.select(F.inline("posteriors"))
        .where("domain = 'law' AND posterior BETWEEN 0.2 AND 0.8")
        .isEmpty()
    )

    resampled_df = mixture.resample(corpus)
    assert Counter(values(resampled_df, "doc_id")) == dict(
        values(plan_df.where("copies > 0"), "doc_id", "copies")
    )
    assert "Python" not in get_executed_plan(resampled_df) + get_executed_plan(
        classifier.memberships(corpus)
    )


def test_infeasible_targets_match_non_negative_least_squares(spark, classifier):
    contents = ["def court", "def goal", "def def court goal", "court", "def"]
    mixture = Mixture.fit(
        texts(spark, contents), classifier, {"law": 1, "sport": 4}, tolerance=1e-4
    )
    posteriors = np.array(values(mixture.plan(), "posteriors.posterior")).T
    scale = np.array(list(token_totals(mixture.plan(), uses=1).values())) ** -0.5
    targets = np.array(list(mixture.wanted.values()))

    feasible_totals = []
    for submatrix in (
        posteriors[:, list(subset)]
        for size in (1, 2, 3)
        for subset in combinations(range(len(contents)), size)
    ):
        coefficients = np.linalg.lstsq(submatrix * scale[:, None], targets * scale)[0]
        feasible_totals += [submatrix @ coefficients] * bool((coefficients >= 0).all())
    optimal_totals = min(
        feasible_totals, key=lambda totals: np.linalg.norm((totals - targets) * scale)
    )
    assert abs(optimal_totals - targets).max() > 1
    assert list(mixture.expected.values()) == pytest.approx(optimal_totals, abs=0.01)


def test_rates_are_capped_at_max_rate(classifier, corpus):
    rates = values(
        Mixture.fit(corpus, classifier, {"law": 1}, max_rate=2, max_steps=5).plan(),
        "rate",
    )
    assert (min(rates), max(rates)) == (0, 2)


def test_computes_temperature_weights_and_rejects_invalid_weights(classifier, corpus):
    assert compute_temperature_weights(
        classifier, 1, {"code": 0.1, "unknown": 0.5}
    ) == pytest.approx({"code": 0.1, "law": 0.6, "sport": 0.3})
    for weights in ({"cooking": 1}, {"law": -1, "code": 2}, {"law": 0}):
        with pytest.raises(ValueError, match="weights must"):
            Mixture.fit(corpus, classifier, weights)


def test_handles_edge_cases_and_empty_input(spark, classifier):
    edge_case_df = make_edge_case_documents_df(spark)
    untrained = DomainClassifier.train(
        create_df(spark, "text string, domain string", [])
    )
    for model in (classifier, untrained):
        mixture = Mixture.fit(
            edge_case_df, model, compute_temperature_weights(model, temperature=1)
        )
        actual = values(mixture.plan(), "doc_id", "n_tokens", "copies", "repeats")
        assert actual[2:6] == [(1, 0, 0, 1), (2, 0, 0, 1), (3, 0, 0, 1), (4, 4, 1, 2)]
        assert values(mixture.resample(edge_case_df), "doc_id") == [
            None,
            None,
            4,
            4,
            5,
            5,
            6,
        ]
    assert_preserves_extra_columns(mixture.resample(edge_case_df), "copy")
    assert Mixture.fit(texts(spark, []), classifier, {"law": 1}).plan().collect() == []


def test_mixing_rates_query_classifies_domains_and_downsamples_low_quality_text(
    spark, medium_data
):
    plan_df = mixing_rates(spark, medium_data)
    totals = token_totals(plan_df, "rate")
    assert totals[LOW_QUALITY] / sum(totals.values()) == pytest.approx(0.05, abs=0.002)
    joined_pdf = plan_df.toPandas().merge(read_pandas_table(medium_data, "documents"))
    held_out_pdf = joined_pdf[
        ~joined_pdf.doc_id.isin(read_pandas_table(medium_data, "labels").doc_id)
        & (joined_pdf.domain != LOW_QUALITY)
    ]
    assert (held_out_pdf.domain == held_out_pdf.lang).mean() >= 0.98
