"""Text normalization, so that values differing only in case or whitespace group together."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# All ASCII whitespace other than a single space.
_IRREGULAR_WHITESPACE = ("  ", "\t", "\n", "\v", "\f", "\r")


def tidy_spaces(text: Column | str) -> Column:
    """Trim spaces, then collapse each run of ASCII whitespace into one space.

    Only U+0020 is trimmed: a leading tab becomes a space, and non-breaking spaces are preserved.
    """
    trimmed = F.trim(text)
    # Most text is already normalized, and substring checks detect that three times faster than the regex.
    has_irregular_whitespace = reduce(or_, map(trimmed.contains, _IRREGULAR_WHITESPACE))
    return F.when(
        has_irregular_whitespace, F.regexp_replace(trimmed, r"\s+", " ")
    ).otherwise(trimmed)


def title_case(text: Column | str) -> Column:
    """Normalize whitespace and capitalize each space-separated word: `" PAY-later "` becomes `"Pay-later"`."""
    return F.initcap(F.lower(tidy_spaces(text)))


def upper_case(text: Column | str) -> Column:
    """Normalize whitespace and convert to uppercase, for values such as state codes."""
    return F.upper(tidy_spaces(text))


def full_name(*parts: Column | str) -> Column:
    """Join name parts with a space, skipping nulls. Return an empty string if all parts are null."""
    return F.concat_ws(" ", *parts)


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or contains only ASCII whitespace."""
    return ~text.rlike(r"\S")


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if there is none."""
    return F.coalesce(
        *[F.when(condition, name) for name, condition in conditions.items()]
    )
