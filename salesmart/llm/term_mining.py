"""Mine a lexicon from labelled texts: a small set of words and stems that covers the toxic examples."""

import heapq
import math
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.lexicon import STEM_WILDCARD
from salesmart.llm.mentions import extract_distinct_words
from salesmart.llm.relational import salted_join
from salesmart.llm.tasks import annotate
from salesmart.sources.files import Location
from salesmart.sources.scratch import materialize

_SHORTEST_STEM, _LONGEST_STEM = 4, 10
_MAX_WORD_LENGTH = 40
# Top candidates kept per toxic text. Together with the sample size, this bounds the rows collected to the driver.
_N_CANDIDATES = 64
# A toxic text with k matched words adds log(1 + k) to the objective. In the same units: the penalty per occurrence in
# a clean text, and the minimum net gain required to select a term.
_FALSE_POSITIVE_COST = 0.25
_MIN_GAIN = 1.4


def mine_terms(examples: DataFrame, max_terms: int, scratch: Location) -> list[str]:
    """Return up to `max_terms` terms that indicate toxicity, in descending order of gain.

    `examples` must be a materialized, bounded sample with an `example` id, `text` and boolean `toxic`. Spark counts
    every word and stem by label. Many occur only in toxic texts by chance, so terms are then selected greedily by
    their marginal gain in coverage.
    """
    tokenized = annotate(
        examples,
        lambda texts: {"words": extract_distinct_words(texts)},
        "words array<string>",
    )
    occurrences = materialize(tokenized.drop("text"), scratch).select(
        "*", F.posexplode("words").alias("place", "word")
    )
    occurrences = occurrences.filter(F.length("word") <= _MAX_WORD_LENGTH)
    # Deduplicate by bigram: repeats indicate copies of the same text, which should count as one observation.
    bigrams = occurrences.filter("toxic").groupBy(
        "word", F.get("words", F.col("place") - 1)
    )
    toxic_words = materialize(
        bigrams.agg(F.min("example").alias("example")).select("example", "word"),
        scratch,
    )

    labelled = (
        occurrences.filter("NOT toxic")
        .select("word", "toxic")
        .union(toxic_words.select("word", F.lit(True)))
    )
    vocabulary = labelled.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.expr("count_if(NOT toxic) clean")
    )
    by_term = vocabulary.withColumn("term", _explode_candidate_terms("word")).groupBy(
        "term"
    )
    term_counts = by_term.agg(
        F.sum("toxic").alias("toxic_uses"), F.sum("clean").alias("clean_uses")
    )
    candidates = materialize(
        term_counts.filter(F.col("toxic_uses") > 2 * F.col("clean_uses") + 2), scratch
    )

    toxic_terms = toxic_words.withColumn("term", _explode_candidate_terms("word"))
    rank_order = [
        F.desc(F.col("toxic_uses") - 2 * F.col("clean_uses")),
        F.desc(F.length("term")),
        "term",
        "word",
    ]
    top_candidates = (
        salted_join(toxic_terms, candidates, "term", "toxic_uses", "example")
        .withColumn(
            "rank",
            F.row_number().over(Window.partitionBy("example").orderBy(*rank_order)),
        )
        .filter(F.col("rank") <= _N_CANDIDATES)
    )
    return _greedy_set_cover(
        top_candidates.select("term", "clean_uses", "example", "word").toArrow(),
        max_terms,
    )


def _explode_candidate_terms(word: str) -> Column:
    lengths = F.sequence(
        F.lit(_SHORTEST_STEM), F.least(F.length(word), F.lit(_LONGEST_STEM))
    )
    stems = F.transform(
        lengths, lambda length: F.concat(F.left(word, length), F.lit(STEM_WILDCARD))
    )
    return F.explode(
        F.when(F.length(word) < _SHORTEST_STEM, F.array(word)).otherwise(
            F.concat(F.array(word), stems)
        )
    )


def _greedy_set_cover(candidates: pa.Table, max_terms: int) -> list[str]:
    """Select terms by lazy greedy set cover. Gains never increase, so only the top of the heap is re-evaluated."""
    matches, clean_counts = defaultdict(set), {}
    for term, clean_count, example, word in zip(*candidates.to_pydict().values()):
        matches[term].add((example, word))
        clean_counts[term] = clean_count
    covered, n_covered = set(), Counter()

    def count_uncovered(term: str) -> Counter:
        return Counter(example for example, _ in matches[term] - covered)

    def heap_key(term: str) -> tuple:
        """Order by descending net gain. Ties prefer whole words to stems, then longer terms."""
        gain = sum(
            math.log1p(n_new / (1 + n_covered[example]))
            for example, n_new in count_uncovered(term).items()
        )
        return (
            round(_FALSE_POSITIVE_COST * clean_counts[term] - gain, 6),
            term.endswith(STEM_WILDCARD),
            -len(term),
            term,
        )

    selected = []
    heap = sorted(map(heap_key, matches))
    while heap and len(selected) < max_terms and -heap[0][0] >= _MIN_GAIN:
        term = heap[0][-1]
        if (current_key := heap_key(term)) != heap[0]:
            heapq.heapreplace(heap, current_key)
            continue
        selected.append(heapq.heappop(heap)[-1])
        n_covered.update(count_uncovered(term))
        covered |= matches[term]
    return selected
