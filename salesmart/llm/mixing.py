"""Resample a corpus to target domain weights under soft domain membership, using only Spark SQL.

Document i has t[i] tokens and posterior p[i][k] for domain k. With sampling rate r[i], the expected token count of
domain k is sum_i r[i] t[i] p[i][k]. The rates r >= 0 minimise the squared errors against the targets, each divided by
the domain's available tokens. Measured per token, that loss has curvature of at most 1, so a step size of 1 is safe.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.domains import DomainClassifier
from salesmart.llm.relational import join_on_row_key, lot
from salesmart.sources.files import Location, WorkFolder
from salesmart.sources.scratch import materialize, create_work_folder

_CHECKPOINT_INTERVAL = 8


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the target (`wanted`) and `expected` token totals for each domain."""

    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        total_tokens: float | None = None,
        max_rate: float | None = None,
        tolerance: float = 1e-3,
        max_steps: int = 100,
    ) -> Mixture:
        """Fit sampling rates that split `total_tokens` (default: the corpus size) in proportion to `weights`.

        Tokens are words. Missing weights default to 0, and a weight for an unknown domain raises `ValueError`.
        Fitting stops when all targets are met within `tolerance` of the total. If some are infeasible, it stops once
        it no longer improves, and `expected` holds the totals achieved. If there are no domains, rates are uniform.

        Null, empty and blank texts get rate 0. Duplicate rows are all counted and share a rate. Null ids are allowed,
        other columns are ignored, and empty input produces no rates.
        """
        domains = classifier.domains
        is_valid = min(weights.values(), default=0) >= 0 and (
            any(weights.values()) or not domains
        )
        if not is_valid or set(weights) - set(domains):
            raise ValueError(
                f"weights must be non-negative, not all zero, and for domains among {domains}"
            )
        with create_work_folder(documents.sparkSession, "mixing") as scratch:
            memberships = materialize(classifier.memberships(documents), scratch)
            available = memberships.agg(F.sum(_tokens())).first()[0] or 0
            total = available if total_tokens is None else total_tokens
            targets = [
                total * weights.get(name, 0.0) / sum(weights.values())
                for name in domains
            ]
            uniform = memberships.withColumn(
                "rate", _clip_rate(F.lit(total / max(available, 1)), max_rate)
            )
            fitted, expected = _run_gradient_descent(
                uniform, targets, max_rate, tolerance * total, max_steps, scratch
            )
            return cls(
                materialize(fitted),
                dict(zip(domains, targets)),
                dict(zip(domains, expected)),
            )

    def plan(self, seed: int = 0) -> DataFrame:
        """Return `doc_id`, `n_tokens`, top `domain`, `posteriors`, `rate` and sampled `copies` for each distinct row.

        `repeats` is the number of input rows it represents; each of them is used `copies` times.
        """
        names = F.array(*map(F.lit, self.wanted)).cast("array<string>")
        top_domain = F.get(
            names,
            F.array_position("posteriors", F.array_max("posteriors")).cast("int") - 1,
        )
        return self.rates.select(
            "row_key.doc_id",
            "n_tokens",
            top_domain.alias("domain"),
            F.arrays_zip(
                names.alias("domain"), F.col("posteriors").alias("posterior")
            ).alias("posteriors"),
            "rate",
            _sample_copy_count(seed).alias("copies"),
            "repeats",
        )

    def resample(self, documents: DataFrame, seed: int = 0) -> DataFrame:
        """Replicate each fitted document according to `plan`, adding or overwriting a `copy` number column."""
        with_counts = join_on_row_key(
            documents,
            self.rates.select("row_key", _sample_copy_count(seed).alias("copy")),
        )
        return with_counts.withColumn(
            "copy", F.explode(F.when(F.col("copy") > 0, F.sequence(F.lit(1), "copy")))
        )


def compute_temperature_weights(
    classifier: DomainClassifier,
    temperature: float = 2.0,
    fixed: Mapping[str, float] | None = None,
) -> dict[str, float]:
    """Compute temperature-scaled domain weights, ranging from the priors (temperature 1) to uniform.

    Known domains in `fixed` keep their given weights, and the other domains share the remainder.
    """
    fixed = {
        name: weight
        for name, weight in (fixed or {}).items()
        if name in classifier.domains
    }
    priors = zip(classifier.domains, classifier.log_priors)
    scaled = {
        name: math.exp(prior / temperature)
        for name, prior in priors
        if name not in fixed
    }
    return {
        name: (1 - sum(fixed.values())) * share / sum(scaled.values())
        for name, share in scaled.items()
    } | fixed


def _run_gradient_descent(
    initial: DataFrame,
    targets: list[float],
    max_rate: float | None,
    abs_tol: float,
    max_steps: int,
    scratch: Location,
) -> tuple[DataFrame, list[float]]:
    """Run projected gradient descent with Nesterov momentum, restarting the momentum whenever the loss increases.

    Each step adds a projection to the rates DataFrame and aggregates by domain. Only those sums reach the driver.
    """
    available = _sum_tokens_by_domain(initial, F.lit(1.0), len(targets))

    def compute_residuals(totals: list[float]) -> list[float]:
        return [
            (total - target) / size if size else 0.0
            for total, target, size in zip(totals, targets, available)
        ]

    def compute_loss(totals: list[float]) -> float:
        return sum(
            size * residual**2
            for size, residual in zip(available, compute_residuals(totals))
        )

    rates = initial.withColumn("before", F.col("rate"))
    checkpoint = None
    totals = prev_totals = _sum_tokens_by_domain(rates, F.col("rate"), len(targets))
    momentum_steps = 0
    for step in range(1, max_steps + 1):
        if _max_abs_difference(totals, targets) <= abs_tol or (
            momentum_steps > 3
            and _max_abs_difference(totals, prev_totals) <= abs_tol / 50
        ):
            break
        momentum = momentum_steps / (momentum_steps + 3)
        # Totals are linear in the rates, so the lookahead totals need no extra pass over the data.
        gradient = compute_residuals(
            [curr + momentum * (curr - prev) for curr, prev in zip(totals, prev_totals)]
        )
        gradient_sql = " + ".join(
            f"posteriors[{index}] * {value!r}D" for index, value in enumerate(gradient)
        )
        updated_rate = F.expr(
            f"rate + {momentum!r}D * (rate - before) - ({gradient_sql})"
        )
        rates = rates.withColumns(
            {"before": F.col("rate"), "rate": _clip_rate(updated_rate, max_rate)}
        )
        if step % _CHECKPOINT_INTERVAL == 0:
            prev_checkpoint = checkpoint
            checkpoint = WorkFolder(scratch, "rates")
            rates = materialize(rates, checkpoint)
            if prev_checkpoint:
                prev_checkpoint.discard()
        prev_totals, totals = totals, _sum_tokens_by_domain(
            rates, F.col("rate"), len(targets)
        )
        momentum_steps = (
            momentum_steps + 1
            if compute_loss(totals) <= compute_loss(prev_totals)
            else 0
        )
    return rates.drop("before"), totals


def _sum_tokens_by_domain(
    memberships: DataFrame, rate: Column, n_domains: int
) -> list[float]:
    sums = [
        F.sum(rate * _tokens() * F.col("posteriors")[index])
        for index in range(n_domains)
    ]
    return [total or 0.0 for total in memberships.agg(*sums).first()] if sums else []


def _max_abs_difference(left: list[float], right: list[float]) -> float:
    return max((abs(a - b) for a, b in zip(left, right)), default=0.0)


def _tokens() -> Column:
    return F.col("n_tokens") * F.col("repeats")


def _clip_rate(rate: Column, max_rate: float | None) -> Column:
    clipped = F.least(F.greatest(rate, F.lit(0.0)), F.lit(max_rate))
    return F.when(F.col("n_tokens") > 0, clipped).otherwise(0.0)


def _sample_copy_count(seed: int) -> Column:
    """Stochastically round the rate, so that the expected copy count equals the rate."""
    return F.floor(F.col("rate") + lot(f"mixing {seed}", "row_key"))
