"""Bloom filter pruning of a large table, so that only rows that may match a set of keys are shuffled.

The filter is a broadcast table of 64-bit words, built from the key hashes and capped at a fixed size. It has no
false negatives and a false positive rate of about 1%, which rises beyond roughly five million keys. An exact join
or comparison always follows, so false positives only affect performance.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.operators.sizing import is_large

_KEYS_PER_WORD = 4
_MOST_WORDS = 2**20
_HASH_MASK = 2**40 - 1


def short_hash(keys: Sequence[str]) -> Column:
    """Return the low 40 bits of the keys' `xxhash64`, which suffice for `split_by_hashes` and reduce shuffle size."""
    return F.xxhash64(*keys).bitwiseAND(_HASH_MASK)


def split_by_hashes(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and non-matches, given a materialized one-column table of key `xxhash64`s."""
    num_words = min(hashes.count() // _KEYS_PER_WORD + 1, _MOST_WORDS)
    word_index = F.pmod(
        F.shiftright(F.col("_hash").bitwiseAND(_HASH_MASK), 18), F.lit(num_words)
    )
    bit_mask = F.expr(
        " | ".join(
            f"shiftleft(1L, INT(shiftright(_hash, {offset}) & 63))"
            for offset in (0, 6, 12)
        )
    )
    bloom = (
        hashes.toDF("_hash")
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bit_mask).alias("_bits"))
    )
    probed = rows.withColumn("_hash", F.xxhash64(*keys)).join(
        F.broadcast(bloom), word_index == F.col("_word"), "left"
    )
    might_match = F.zeroifnull("_bits").bitwiseAND(bit_mask) == bit_mask
    return probed.filter(might_match).drop("_hash", *bloom.columns), probed.filter(
        ~might_match
    ).drop("_hash", *bloom.columns)


def candidates(rows: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Return a superset of the rows that match the materialized table `included_keys` on all its columns."""
    return (
        split_by_keys(rows, included_keys)[0]
        if can_split_by_keys(rows, included_keys)
        else rows
    )


def without(rows: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Anti join on all columns of `excluded_keys`. Both inputs may be read several times, so materialize them."""
    if not can_split_by_keys(rows, excluded_keys):
        return rows.join(excluded_keys, excluded_keys.columns, "left_anti")
    possible_matches, non_matches = split_by_keys(rows, excluded_keys)
    return possible_matches.join(
        excluded_keys, excluded_keys.columns, "left_anti"
    ).unionByName(non_matches)


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply `split_by_hashes` using the hashes of a materialized table of keys."""
    return split_by_hashes(rows, keys.columns, keys.select(F.xxhash64(*keys.columns)))


def can_split_by_keys(rows: DataFrame, keys: DataFrame) -> bool:
    """Return whether `split_by_keys` is worthwhile and safe. Equal values of different types hash differently."""
    return is_large(rows) and set(keys.dtypes) <= set(rows.dtypes)
