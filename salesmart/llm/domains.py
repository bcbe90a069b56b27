"""Soft domain memberships from a naive Bayes classifier over hashed words, trained and applied entirely in Spark SQL."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.relational import TEXT, WHITESPACE_PATTERN, row_key
from salesmart.sources.scratch import materialize, materialized

# Together these limit the broadcast model to 4 million weights.
_N_FEATURES = 2**16
_MAX_DOMAINS = 64
# Interpolation weight of the overall word frequencies when smoothing each domain's frequencies.
_SMOOTHING = 0.1
# Words are far from independent, so cap a text's evidence at this many average words. Mixed texts then keep soft posteriors.
_EVIDENCE_WORDS = 16


@dataclass(frozen=True)
class DomainClassifier:
    """A naive Bayes model: sorted domains, their log priors, and materialized log-likelihood ratios per `feature`."""

    domains: list[str]
    log_priors: list[float]
    weights: DataFrame

    @classmethod
    def train(cls, examples: DataFrame) -> DomainClassifier:
        """Train on a materialized table of `text` and `domain`. Rows with no domain or no words add no word counts."""
        labelled = examples.select(F.col("domain").cast("string"), "text").filter(
            F.isnotnull("domain")
        )
        counts = (
            labelled.select("domain", F.explode(_split_words()).alias("word"))
            .filter(F.col("word") != "")
            .groupBy("domain", _hash_word_feature().alias("feature"))
            .count()
        )
        with materialized(counts) as counts:
            n_words = dict(counts.groupBy("domain").sum("count").take(_MAX_DOMAINS + 1))
            if len(n_words) > _MAX_DOMAINS:
                raise ValueError(
                    f"a classifier tells at most {_MAX_DOMAINS} domains apart"
                )
            domains = sorted(n_words)
            domain_freqs = [
                F.sum(F.when(F.col("domain") == name, F.col("count")).otherwise(0))
                / n_words[name]
                for name in domains
            ]
            overall_freq = F.sum("count") / max(sum(n_words.values()), 1)
            log_ratios = [
                F.log(_SMOOTHING + (1 - _SMOOTHING) * freq / overall_freq)
                for freq in domain_freqs
            ]
            weights = materialize(
                counts.groupBy("feature").agg(
                    F.array(*log_ratios).cast("array<double>").alias("ratios")
                )
            )

        n_examples = dict(
            labelled.filter(F.col("domain").isin(domains))
            .groupBy("domain")
            .count()
            .collect()
        )
        return cls(
            domains,
            [math.log(n_examples[name] / sum(n_examples.values())) for name in domains],
            weights,
        )

    def memberships(self, documents: DataFrame) -> DataFrame:
        """Return `repeats` (row count), `n_tokens` (word count) and domain `posteriors` for each distinct `row_key`.

        A text with no known words gets the priors. Word weights are aggregated map-side.
        """
        keyed = documents.select(row_key().alias("row_key"), "text").select(
            "row_key.*", "text"
        )
        key_columns = keyed.columns[:-1]
        words = keyed.select(
            *key_columns, F.posexplode(_split_words()).alias("position", "word")
        )
        weighted_words = words.withColumn(
            "feature", F.when(F.col("word") != "", _hash_word_feature())
        ).join(F.broadcast(self.weights), "feature", "left")
        sum_columns = [f"sum_{index}" for index in range(len(self.domains))]
        totals = weighted_words.groupBy(*key_columns).agg(
            F.count_if(F.col("position") == 0).alias("repeats"),
            F.count("feature").alias("words"),
            *[
                F.sum(F.coalesce(F.col("ratios")[index], F.lit(0.0))).alias(name)
                for index, name in enumerate(sum_columns)
            ],
        )
        temperature = F.greatest(F.col("words") / _EVIDENCE_WORDS, F.col("repeats"))
        logits = F.array(
            *[
                log_prior + F.col(name) / temperature
                for log_prior, name in zip(self.log_priors, sum_columns)
            ]
        )
        return (
            totals.withColumn("logits", logits.cast("array<double>"))
            .withColumn(
                "odds",
                F.expr("transform(logits, logit -> exp(logit - array_max(logits)))"),
            )
            .select(
                F.struct(*key_columns).alias("row_key"),
                "repeats",
                F.expr("words DIV repeats AS n_tokens"),
                F.expr(
                    "transform(odds, one -> one / aggregate(odds, 0D, (a, b) -> a + b)) AS posteriors"
                ),
            )
        )


def _split_words() -> Column:
    """Split `text` into words. Consecutive whitespace yields empty strings, and the array is never empty."""
    return F.split(F.coalesce(F.expr(TEXT), F.lit("")), WHITESPACE_PATTERN)


def _hash_word_feature() -> Column:
    return F.xxhash64("word").bitwiseAND(_N_FEATURES - 1)
