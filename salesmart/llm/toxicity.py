"""Score toxicity from fuzzy matches against a lexicon of abusive terms, weighted by their context.

A mention is abusive if the word is a true match for the term and its context is abusive rather than a quotation.
A logistic model scores each text from the expected abuse in its worst passage and the abuse density of the whole text,
so false matches do not accumulate in long texts. Training mines more terms and updates all parameters from their priors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.lexicon import MAX_EDIT_DISTANCE, Lexicon
from salesmart.llm.mentions import Context, Mention, find_mentions
from salesmart.llm.relational import (
    DOC_ID_SQL,
    select_id_and_text,
    sample_labelled_documents,
)
from salesmart.llm.tasks import Columns, annotate
from salesmart.llm.term_mining import mine_terms
from salesmart.sources.scratch import materialize, create_work_folder

TOXICITY_THRESHOLD = 0.5

# Common English, German, French and Spanish insults that seed the lexicon before training.
SEED_TERMS = tuple(
    """asshole bastard cretin dickhead dumbass fuck* idiot imbecile jackass moron scumbag shithead
    arschloch dummkopf hurensohn abruti connard salaud cabrón gilipollas pendejo""".split()
)

# Prior probability that a term is abusive in each context.
_ABUSE_BY_CONTEXT = {
    Context.PLAIN: 0.9,
    Context.ADDRESSED: 1.0,
    Context.REPORTED: 0.25,
    Context.REPORTED | Context.ADDRESSED: 0.7,
    Context.QUOTED: 0.1,
    Context.QUOTED | Context.ADDRESSED: 0.12,
    Context.QUOTED | Context.REPORTED: 0.04,
    Context.QUOTED | Context.REPORTED | Context.ADDRESSED: 0.06,
}
# Default intercept, peak abuse coefficient and abuse density coefficient.
_DEFAULT_LOGISTIC_COEFFICIENTS = (-4.0, 4.5, 1.0)
_PASSAGE_CHARACTERS = 2_000
# Density is abuse per this many words. A quarter of this is added to each word count to smooth short texts.
_DENSITY_WORDS = 200
# Pseudo-count (in labelled words) of the prior probabilities, and variance of the prior on the coefficients.
_PRIOR_WEIGHT = 2.0
_PRIOR_VARIANCE = 4.0
_NEWTON_STEPS = 40

_SCHEMA = """score double, peak_abuse double, abuse_density double, mentions array<struct<
    word: string, start: long, end: long, term: string, edits: int, context: int, abuse: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Lexicon-based toxicity classifier.

    Holds term `strengths` by edit distance, `abuse` probabilities by context, an allowlist of false-positive words
    (`innocent`), and the logistic regression coefficients (`curve`).
    """

    terms: list[str]
    strengths: np.ndarray
    abuse: np.ndarray
    innocent: frozenset[str] = frozenset()
    curve: tuple[float, ...] = _DEFAULT_LOGISTIC_COEFFICIENTS

    @classmethod
    def of_terms(cls, terms: Sequence[str] = SEED_TERMS) -> ToxicityModel:
        """Build an untrained model in which match strength decreases with edit distance relative to term length."""
        terms = list(dict.fromkeys(term.lower() for term in terms))
        edit_ratios = (
            np.arange(MAX_EDIT_DISTANCE + 1) / np.array(list(map(len, terms)))[:, None]
        )
        abuse_priors = np.array(
            [_ABUSE_BY_CONTEXT[context] for context in sorted(_ABUSE_BY_CONTEXT)]
        )
        return cls(terms, np.maximum(0.95 - 1.25 * edit_ratios, 0.0), abuse_priors)

    @classmethod
    def train(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        seed_terms: Sequence[str] = SEED_TERMS,
        max_examples: int = 30_000,
        max_terms: int = 2_000,
    ) -> ToxicityModel:
        """Train on the full text of up to `max_examples` documents listed in `labels` (`doc_id`, `toxic` 0 or 1).

        Null labels and labels with no matching document are ignored. Examples are deduplicated by id and by
        (text, label). With no labels, the model contains only the seed terms.
        """
        valid_labels = labels.selectExpr(
            f"{DOC_ID_SQL} AS doc_id", "CAST(toxic AS INT) > 0 AS toxic"
        ).dropna()
        sample = (
            sample_labelled_documents(
                select_id_and_text(documents), valid_labels, max_examples
            )
            .select("text", "toxic")
            .distinct()
        )
        with create_work_folder(documents.sparkSession, "toxicity") as scratch:
            examples = materialize(
                sample.withColumn("example", F.xxhash64("text", "toxic")), scratch
            )
            untrained = cls.of_terms(
                [*mine_terms(examples, max_terms, scratch), *seed_terms]
            )
            return untrained._with_mentions_weighed(examples)._with_curve_fitted(
                examples
            )

    def score(self, documents: DataFrame) -> DataFrame:
        """Score each `text` in full, adding `score` (0 to 1), `peak_abuse`, `abuse_density` and `mentions` columns.

        A null or empty text gets the same low score as a text with no mentions. Rows are scored independently, so
        there is no shuffle, and duplicate rows, null ids and empty input need no special handling. Other columns
        pass through unless their names collide with an output column.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)
        return annotate(
            documents, lambda texts: broadcast_model.value._describe(texts), _SCHEMA
        )

    def _describe(self, texts: pa.Array) -> Columns:
        mentions_by_text, n_words = find_mentions(texts, self._lexicon, self.innocent)
        probs = [
            [self.strengths[m.term, m.edits] * self.abuse[m.context] for m in mentions]
            for mentions in mentions_by_text
        ]
        peaks = np.array(list(map(_max_passage_score, mentions_by_text, probs)), float)
        densities = np.array(list(map(sum, probs)), float) / (
            n_words / _DENSITY_WORDS + 0.25
        )
        return {
            "score": _sigmoid(_build_feature_matrix(peaks, densities) @ self.curve),
            "peak_abuse": peaks,
            "abuse_density": densities,
            "mentions": [
                [(*m._replace(term=self.terms[m.term]), prob) for m, prob in zip(*pair)]
                for pair in zip(mentions_by_text, probs)
            ],
        }

    @cached_property
    def _lexicon(self) -> Lexicon:
        return Lexicon(self.terms)

    def _with_mentions_weighed(self, examples: DataFrame) -> ToxicityModel:
        """Estimate term strengths, context probabilities and the allowlist from the label counts of matched words."""
        mentions = (
            self.score(examples)
            .select("example", "toxic", F.inline("mentions"))
            .drop("start", "end")
            .distinct()
        )
        group_keys = ["word", "term", "edits", "context"]
        counts_df = mentions.groupBy(*group_keys).agg(
            F.count_if("toxic").alias("toxic"), F.count("*").alias("uses")
        )
        counts = counts_df.toArrow().to_pandas().sort_values(group_keys)
        counts["term"] = counts.term.map(
            {term: index for index, term in enumerate(self.terms)}
        ).astype(int)
        word_counts = counts.groupby(["word", "term", "edits"], as_index=False)[
            ["toxic", "uses"]
        ].sum()
        is_benign = (2 * word_counts.toxic < word_counts.uses) & ~word_counts.word.isin(
            self.terms
        )

        # Allowlisted words are skipped when scoring. Keep those seen only once as a proxy for unseen benign words.
        trials = word_counts[~is_benign | (word_counts.uses == 1)]
        # Count each misspelling as one trial, regardless of how many duplicate texts contain it.
        weights = np.where(trials.edits > 0, 1.0, trials.uses)
        successes = _PRIOR_WEIGHT * self.strengths
        totals = np.full(self.strengths.shape, _PRIOR_WEIGHT)
        np.add.at(
            successes,
            (trials.term, trials.edits),
            weights * (trials.toxic / trials.uses).to_numpy(),
        )
        np.add.at(totals, (trials.term, trials.edits), weights)
        strengths = successes / totals
        allowlist = frozenset(word_counts.word[is_benign])

        counts = counts[~counts.word.isin(allowlist)]
        observed = np.bincount(counts.context, counts.toxic, len(self.abuse))
        expected = np.bincount(
            counts.context,
            counts.uses * strengths[counts.term, counts.edits],
            len(self.abuse),
        )
        abuse_probs = np.minimum(
            (observed + _PRIOR_WEIGHT * self.abuse) / (expected + _PRIOR_WEIGHT), 1.0
        )
        return replace(self, strengths=strengths, abuse=abuse_probs, innocent=allowlist)

    def _with_curve_fitted(self, examples: DataFrame) -> ToxicityModel:
        """Fit the logistic regression by damped Newton steps, with a Gaussian prior around the default coefficients."""
        scored = (
            self.score(examples)
            .select("example", "toxic", "peak_abuse", "abuse_density")
            .toArrow()
        )
        _, labels, peaks, densities = (
            column.to_numpy() for column in scored.sort_by("example").columns
        )
        features = _build_feature_matrix(peaks, densities)
        coefficients = np.array(self.curve)
        for _ in range(_NEWTON_STEPS):
            probs = _sigmoid(features @ coefficients)
            gradient = (
                features.T @ (probs - labels)
                + (coefficients - self.curve) / _PRIOR_VARIANCE
            )
            hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(
                len(coefficients)
            ) / _PRIOR_VARIANCE
            step = np.linalg.solve(hessian, gradient)
            coefficients -= step / max(np.linalg.norm(step), 1.0)
        return replace(self, curve=tuple(coefficients))


def _max_passage_score(mentions: list[Mention], chances: list[float]) -> float:
    if not mentions:
        return 0.0
    starts = np.array([mention.start for mention in mentions])
    prefix_sums = np.cumsum([0.0, *chances])
    return (
        prefix_sums[np.searchsorted(starts, starts + _PASSAGE_CHARACTERS)]
        - prefix_sums[:-1]
    ).max()


def _build_feature_matrix(peaks: np.ndarray, densities: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(peaks)), np.log1p(2 * peaks), np.log1p(densities)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
