"""Test SCD2 histories and as-of joins against pure Python reference implementations."""

import random
from datetime import timedelta
from itertools import groupby

import pytest

from tests.support import parse_utc_timestamp, create_df, sort_rows, rows_of
from tillhouse.operators.history import as_of_join, build_scd2_history, collapse_history

pytestmark = pytest.mark.usefixtures("either_way")

HISTORY_SCHEMA = "key int, colour string, effective_start timestamp, effective_end timestamp, is_current boolean"
KEYS = [1] * 20 + [None] * 10 + list(range(2, 30))
COLOURS = ["red", "red", "blue", None]
TIMESTAMPS = [
    None,
    *[
        parse_utc_timestamp("2026-01-01") + timedelta(hours=hours)
        for hours in range(150)
    ],
]


def generate_random_states() -> list[tuple]:
    rng = random.Random(5)
    return [
        (rng.choice(KEYS), rng.choice(TIMESTAMPS), rng.choice(COLOURS))
        for _ in range(500)
    ]


def compute_expected_versions(states: list[tuple]) -> list[tuple]:
    versions = []
    for key, key_states in groupby(sort_rows(states), lambda state: state[0]):
        deduped_states = [
            (time, min((colour for *_, colour in tied_states if colour), default=None))
            for time, tied_states in groupby(key_states, lambda state: state[1])
        ]
        end_times = [time for time, _ in deduped_states[1:]] + [None]
        versions += [
            (key, colour, time, end, end is None)
            for (time, colour), end in zip(deduped_states, end_times, strict=True)
        ]
    return versions


def test_scd2_history_has_one_version_per_key_and_timestamp(spark):
    states = generate_random_states()
    history_df = build_scd2_history(
        create_df(spark, states, "key int, time timestamp, colour string"),
        "key",
        "time",
    )
    assert rows_of(history_df) == sort_rows(compute_expected_versions(states))


def test_collapse_history_merges_consecutive_identical_versions(spark):
    versions = compute_expected_versions(generate_random_states())
    runs = [list(run) for _, run in groupby(versions, lambda version: version[:2])]
    expected = [(*run[0][:3], *run[-1][3:], len(run)) for run in runs]
    assert rows_of(
        collapse_history(create_df(spark, versions, HISTORY_SCHEMA), "key", ["colour"])
    ) == sort_rows(expected)


@pytest.mark.parametrize("kept_states", [500, 40])
def test_as_of_join_matches_version_effective_at_event_time(spark, kept_states):
    rng = random.Random(6)
    versions_with_gaps = [
        version
        for version in compute_expected_versions(generate_random_states()[:kept_states])
        if rng.random() < 0.8
    ]
    events = [
        (event_id, rng.choice([*KEYS, 99]), rng.choice(TIMESTAMPS))
        for event_id in [None, *range(600)]
    ]

    def find_effective_version(key, time) -> tuple:
        for version_key, colour, start, end, _ in versions_with_gaps:
            if (
                key
                and time
                and start
                and key == version_key
                and start <= time
                and (end is None or time < end)
            ):
                return colour, start
        return None, None

    joined_df = as_of_join(
        create_df(spark, events, "number int, key int, time timestamp"),
        create_df(spark, versions_with_gaps, HISTORY_SCHEMA),
        "key",
        "time",
        ["colour", "effective_start"],
        event_id="number",
    )
    assert rows_of(joined_df) == sort_rows(
        (event_id, key, time, *find_effective_version(key, time))
        for event_id, key, time in events
    )
