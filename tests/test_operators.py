"""Tests comparing the generic operators with brute-force results on skewed data."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from salesmart.operators.as_of import as_of_join
from salesmart.operators.dedup import flag_first_per_key
from salesmart.operators.ranking import with_dense_rank
from salesmart.operators.sequences import (
    lead_value,
    with_running_columns,
    lag_value,
    running_sum,
)
from salesmart.operators.sessions import summarize_sessions
from salesmart.operators.skew import SLICE_COLUMN, SkewedGroups
from tests.support import create_df, values

EVENTS_SCHEMA = "key string, at timestamp, id int, amount int"


def make_timestamp(seconds):
    return (
        None if seconds is None else datetime(2024, 1, 1) + timedelta(seconds=seconds)
    )


@pytest.fixture(scope="module")
def events():
    rng = Random(3)
    keys = [rng.choice(["hot", f"k{rng.randrange(400)}"]) for _ in range(3000)]
    return sorted(
        (key, make_timestamp(rng.randrange(2000) * 10), n, rng.randint(-5, 9))
        for n, key in enumerate(keys)
    )


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, lambda row: row[0])]


def test_hot_key_is_split_into_small_contiguous_slices(spark, events):
    df = create_df(spark, EVENTS_SCHEMA, events)
    sliced_df = (
        SkewedGroups.of(df, ["key"], ["at", "id"]).sliced(df).filter("key = 'hot'")
    )
    slice_ids = [
        slice_id for *_, slice_id in values(sliced_df, "at", "id", SLICE_COLUMN)
    ]
    assert slice_ids == sorted(slice_ids)
    assert max(Counter(slice_ids).values()) < len(events) / 10


def test_skew_join_matches_regular_join(spark, events):
    df = create_df(spark, EVENTS_SCHEMA, events)
    lookup_df = create_df(
        spark,
        "key string, label int",
        [("hot", 1), ("hot", 2), ("k1", 3), ("unused", 4)],
    )
    assert values(SkewedGroups.of(df, ["key"], ["id"]).join(df, lookup_df)) == values(
        df.join(lookup_df, "key")
    )


@pytest.mark.parametrize("step", [1, 1000], ids=["with large groups", "without"])
def test_running_calculations_continue_across_slices(spark, events, step):
    amount, rows = F.col("amount"), events[::step]
    calculations = {
        "total": running_sum(amount),
        "before": lag_value(amount),
        "after": lead_value(amount),
    }
    expected = []
    for group in group_by_key(rows):
        amounts = [row[3] for row in group]
        results = zip(accumulate(amounts), [None, *amounts], [*amounts[1:], None])
        expected += [row + result for row, result in zip(group, results)]
    assert (
        values(
            with_running_columns(
                create_df(spark, EVENTS_SCHEMA, rows),
                ["key"],
                ["at", "id"],
                **calculations,
            )
        )
        == expected
    )


def test_flags_exactly_one_row_per_key_among_duplicates(spark):
    df = create_df(
        spark,
        "key string, value int",
        [("hot", n % 3 or None) for n in range(900)] + [("rare", 5)] * 2,
    )
    flagged_df = flag_first_per_key(df, ["key"], ["value"], "least")
    assert flagged_df.count() == 902
    assert values(flagged_df.filter("least"), "key", "value") == [
        ("hot", 1),
        ("rare", 5),
    ]


def test_dense_ranks_continue_across_value_ranges(spark):
    amounts = [number * 30_011 for number in Random(1).choices(range(-50, 50), k=300)]
    amounts_desc = sorted(set(amounts), reverse=True)
    ranked_df = with_dense_rank(
        create_df(spark, "amount bigint", zip(amounts)), F.col("amount"), "rank"
    )
    assert values(ranked_df) == sorted(
        (amount, amounts_desc.index(amount) + 1) for amount in amounts
    )


def test_session_ends_only_when_inactivity_exceeds_gap(spark, events):
    expected = Counter()
    for group in group_by_key(events):
        session_start = prev_ts = group[0][1]
        for key, ts, *_ in group:
            session_start = (
                ts if ts - prev_ts > timedelta(seconds=30) else session_start
            )
            prev_ts = ts
            expected[key, session_start] += 1
    sessions = summarize_sessions(
        create_df(spark, EVENTS_SCHEMA, events),
        ["key"],
        "at",
        30,
        [F.min("at"), F.count("*")],
    )
    assert values(sessions) == sorted(
        (*session, event_count) for session, event_count in expected.items()
    )


@pytest.mark.parametrize("few", [2, 1000], ids=["by timeline", "by comparison"])
def test_as_of_join_matches_version_valid_at_event_time(spark, events, few):
    start_seconds_by_key = {
        "hot": list(range(500, 20_000, 100)),
        "k1": [None, 10_000],
        "k2": [None, 50, 9000],
    }
    versions = [
        (key, make_timestamp(start), make_timestamp(end), version)
        for key, seconds in start_seconds_by_key.items()
        for version, (start, end) in enumerate(zip(seconds, [*seconds[1:], None]))
    ]

    def get_version_as_of(key, ts):
        return max(
            (
                version
                for version_key, start, _, version in versions
                if version_key == key and (start or ts) <= ts
            ),
            default=None,
        )

    versions_df = create_df(
        spark,
        "key string, valid_from timestamp, valid_to timestamp, version int",
        versions,
    )
    joined_df = as_of_join(
        create_df(spark, EVENTS_SCHEMA, events), versions_df, "key", "id", "at", few
    )
    assert values(joined_df) == [(*row, get_version_as_of(*row[:2])) for row in events]
