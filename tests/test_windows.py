import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor

from earshot.operators.windows import (
    STEPS_PER_BLOCK,
    accumulate,
    as_of_join,
    peak_counts,
    top_per_group,
    trailing_sums,
    with_streak,
)
from tests.support import timestamp_at, to_multiset, make_df, collect_as_dict, rows


@pytest.fixture(scope="module")
def steps() -> list[tuple]:
    """Return (key, step, value) rows clustered around block boundaries."""
    rng = random.Random(3)
    boundary_steps = [
        block * STEPS_PER_BLOCK + offset
        for block in (0, 1, 4)
        for offset in range(-6, 6)
    ]
    return [
        (key, step, rng.randint(-9, 9))
        for key in ("a", "b", None)
        for step in boundary_steps
        if rng.random() < 0.7
    ]


def make_steps_df(spark, steps):
    return make_df(spark, "key STRING, step BIGINT, value BIGINT", steps)


@pytest.mark.parametrize("combine, plain", [(F.sum, sum), (F.min, min), (F.max, max)])
def test_accumulate_aggregates_preceding_rows_across_blocks(
    spark, steps, combine, plain
):
    result_df = accumulate(
        make_steps_df(spark, steps),
        combine,
        col("value"),
        into="earlier",
        keys=["key"],
        order="step",
        block=floor(col("step") / 4),
    )
    expected = Counter()
    for key, step, _ in steps:
        preceding_values = [
            value
            for row_key, row_step, value in steps
            if row_key == key and row_step < step
        ]
        expected[key, step, plain(preceding_values) if preceding_values else None] += 1
    assert rows(result_df, "key", "step", "earlier") == expected


def test_trailing_sums_include_rows_from_previous_block(spark, steps):
    window_sizes = {"short": 1, "long": 5}
    result_df = trailing_sums(
        make_steps_df(spark, steps), "value", window_sizes, keys=["key"], step="step"
    )

    def compute_trailing_sum(key, step, window_size):
        return sum(
            row[2]
            for row in steps
            if row[0] == key and 1 <= step - row[1] <= window_size
        )

    expected = [
        (*row, *(compute_trailing_sum(*row[:2], n) for n in window_sizes.values()))
        for row in steps
    ]
    assert rows(result_df) == Counter(expected)


def test_streak_continues_across_blocks(spark):
    boundary = STEPS_PER_BLOCK
    input_df = make_steps_df(
        spark, [("a", step) for step in (1, 2, 4, boundary - 1, boundary, boundary + 1)]
    )
    streaks = with_streak(input_df, keys=["key"], step="step").groupBy("streak")
    spans_df = streaks.agg(F.min("step"), F.max("step")).drop("streak")
    assert rows(spans_df) == to_multiset((1, 2), (4, 4), (boundary - 1, boundary + 1))


def test_peak_counts_use_sliding_window(spark):
    rng = random.Random(4)
    seconds_by_key = {
        key: [rng.randrange(0, 400, 5) for _ in range(key)] for key in (1, 7, 60)
    }
    seconds_by_key |= {100: [0, 60], 101: [0, 59.999999]}
    events = [
        (key, timestamp_at(second))
        for key, times in seconds_by_key.items()
        for second in times
    ]
    input_df = make_df(spark, "key BIGINT, time TIMESTAMP", events)
    expected = {
        key: max(
            sum(start <= second < start + 60 for second in times) for start in times
        )
        for key, times in seconds_by_key.items()
    }
    assert (
        collect_as_dict(
            peak_counts(input_df, key="key", time="time", seconds=60), "key", "peak"
        )
        == expected
    )


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_nearest_event(spark, forward):
    rng = random.Random(5)
    events = [
        (rng.randrange(3), timestamp_at(rng.randrange(0, 90, 6)), label)
        for label in range(25)
    ]
    probes = [
        (rng.randrange(4), timestamp_at(rng.randrange(-9, 99, 3))) for _ in range(80)
    ]
    result_df = as_of_join(
        make_df(spark, "key BIGINT, time TIMESTAMP", probes),
        make_df(spark, "key BIGINT, time TIMESTAMP, label BIGINT", events),
        key="key",
        time="time",
        forward=forward,
    )

    def find_nearest_label(key, time):
        key_events = sorted(
            (event_time, label)
            for event_key, event_time, label in events
            if event_key == key
        )
        if forward:
            return next(
                (label for event_time, label in key_events if event_time >= time), None
            )
        return next(
            (label for event_time, label in reversed(key_events) if event_time <= time),
            None,
        )

    expected = Counter((*probe, find_nearest_label(*probe)) for probe in set(probes))
    assert rows(result_df.select("key", "time", "event.label")) == expected


def test_top_per_group_breaks_ties_by_the_given_order(spark):
    input_df = make_steps_df(
        spark, [("a", 1, 5), ("a", 2, 9), ("a", 3, 5), ("b", 4, 0)]
    )
    top_df = top_per_group(input_df, 2, keys=["key"], order=[desc("value"), "step"])
    assert rows(top_df, "step", "place") == to_multiset((2, 1), (1, 2), (4, 1))
