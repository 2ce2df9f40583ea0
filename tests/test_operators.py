"""Compare operators with brute-force references on random rows with key skew, nulls and ties."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    floor,
    lit,
    spark_partition_id,
    unix_micros,
)

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import make_timestamp
from weirhouse.functions.times import HOUR, MINUTE, QUARTER_HOUR
from weirhouse.operators.clipping import ClippingRule, clip_outliers
from weirhouse.operators.merging import merge
from weirhouse.operators.ordered import (
    preceding_max,
    find_new_highs,
    running_sum,
    with_running_aggregates,
)
from weirhouse.operators.parallelism import repartition_if_small
from weirhouse.operators.projection import with_scaled_column
from weirhouse.operators.proximity import join_within_tolerance
from weirhouse.operators.ranking import (
    get_latest_per_key,
    get_top_n,
    get_top_n_per_group,
)
from weirhouse.operators.sessions import aggregate_partial_sessions, with_session_start
from weirhouse.operators.windows import Windows, aggregate_windows
from weirhouse.session import overridden

KEYS = ["hot", "hot", "hot", "a", "A", "", None]
TIMESERIES_SCHEMA = "key string, time timestamp, value double"
TOTALS_SCHEMA = "id string, total double"
EPOCH = datetime(1970, 1, 1)


def generate_timeseries_rows(seed: int, n_rows: int = 250) -> list[tuple]:
    """Generate unique (key, time) rows near the epoch, within a microsecond of whole minutes."""
    rng = random.Random(seed)

    def generate_timestamp() -> datetime:
        minute = EPOCH + 5 * rng.randint(-40, 40) * MINUTE
        return minute + timedelta(microseconds=rng.randint(-1, 1))

    values = {
        (rng.choice(KEYS), generate_timestamp()): float(rng.randint(-9, 9))
        for _ in range(n_rows)
    }
    return [(key, timestamp, value) for (key, timestamp), value in values.items()]


@pytest.mark.parametrize("block_micros", [1, 3_600_000_000, 10**15])
def test_running_aggregates_are_independent_of_block_size(frame, block_micros):
    rows = generate_timeseries_rows(1)
    block = floor(unix_micros("time") / block_micros)
    aggregates = {"total": running_sum("value"), "record": preceding_max("value")}
    expected = []
    for key, time, value in rows:
        prior_values = [
            other[2] for other in rows if other[0] == key and other[1] < time
        ]
        expected.append(
            (
                key,
                time,
                value,
                sum(prior_values) + value,
                max(prior_values, default=None),
            )
        )
    assert_rows_equal(
        with_running_aggregates(
            frame(rows, TIMESERIES_SCHEMA), ["key"], "time", block, **aggregates
        ),
        expected,
    )


@pytest.mark.parametrize("min_rise", [-100.0, 0.0, 3.0])
def test_new_highs_respect_lookback_window_bounds(frame, min_rise):
    rows = generate_timeseries_rows(2)
    expected = []
    for key, time, value in rows:
        prior_values = [
            row[2]
            for row in rows
            if row[0] == key and time - QUARTER_HOUR <= row[1] < time
        ]
        if prior_values and value - max(prior_values) >= min_rise:
            expected.append((key, time, value, max(prior_values)))
    assert expected
    result_df = find_new_highs(
        frame(rows, TIMESERIES_SCHEMA), ["key"], "time", "value", QUARTER_HOUR, min_rise
    )
    assert_rows_equal(result_df, expected)


def test_range_join_splits_skewed_bucket_across_tasks(spark):
    def make_join_input(name):
        return spark.range(2000).select(
            col("id").alias(f"{name}_id"), lit(EPOCH).alias(name)
        )

    pairs_df = join_within_tolerance(
        make_join_input("one"), make_join_input("other"), [], "one", "other", MINUTE
    )
    partition_sizes = [
        n for _, n in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2000**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("pairs_per_task", [250_000, 50])
def test_range_join_emits_each_pair_within_tolerance_once(frame, pairs_per_task):
    left = generate_timeseries_rows(3)
    right = generate_timeseries_rows(4)
    tolerance = 5 * MINUTE
    expected = [
        (key, time, other_time)
        for key, time, _ in left
        for other_key, other_time, _ in right
        if key is not None and key == other_key and abs(time - other_time) <= tolerance
    ]
    right_df = frame(right, "key string, other_time timestamp, other_value double")
    pairs_df = join_within_tolerance(
        frame(left, TIMESERIES_SCHEMA),
        right_df,
        ["key"],
        "time",
        "other_time",
        tolerance,
        pairs_per_task,
    )
    assert_rows_equal(pairs_df.select("key", "time", "other_time"), expected)


def test_sessionization_groups_consecutive_rows_within_gap(frame):
    rows = generate_timeseries_rows(5)
    sessions = defaultdict(list)
    for key, time, _ in sorted(rows, key=lambda row: row[1]):
        if not sessions[key] or time - sessions[key][-1][-1] > QUARTER_HOUR:
            sessions[key].append([])
        sessions[key][-1].append(time)
    expected = [
        (key, times[0], times[-1], len(times))
        for key in sessions
        for times in sessions[key]
    ]

    row_count = count("*").alias("n_rows")
    partial_sessions_df = aggregate_partial_sessions(
        frame(rows, TIMESERIES_SCHEMA), ["key"], "time", QUARTER_HOUR, row_count
    )
    grouped = with_session_start(partial_sessions_df, ["key"], QUARTER_HOUR).groupBy(
        "key", "session_start"
    )
    assert_rows_equal(grouped.agg(F.max("last_time"), F.sum("n_rows")), expected)


def brute_force_sigma_clip(values: list[float]) -> tuple:
    remaining, n_passes = values, 0
    while True:
        mean, threshold = (
            statistics.fmean(remaining),
            3 * statistics.pstdev(remaining) + 0.000001,
        )
        inliers = [value for value in remaining if abs(value - mean) <= threshold]
        if len(inliers) == len(remaining):
            return (
                len(values),
                len(remaining),
                min(remaining),
                mean,
                max(remaining),
                n_passes,
            )
        remaining, n_passes = inliers, n_passes + 1


@pytest.mark.parametrize(
    "max_values_per_task", [1000, 5], ids=["in_task", "across_cluster"]
)
def test_sigma_clipping_iterates_until_convergence(spark, frame, max_values_per_task):
    rng = random.Random(6)
    values_by_key = {
        "layered": [round(rng.gauss(20, 1), 1) for _ in range(150)]
        + [-999.0, 90.0, 31.0],
        "stuck": [0.1] * 40,
        "one_spike": [5.0] * 30 + [500.0],
        "": [7.0],
    }
    rows = [(key, value) for key in values_by_key for value in values_by_key[key]] + [
        (None, 1.0),
        ("x", None),
    ]
    expected = [
        (key, *brute_force_sigma_clip(values)) for key, values in values_by_key.items()
    ]
    assert max(row[-1] for row in expected) >= 3
    # Use a small Arrow batch size so that a key's values span multiple batches.
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        readings_df = frame(rows, "key string, value double")
        stats_df = clip_outliers(
            readings_df, "key", "value", max_values_per_task=max_values_per_task
        )
        columns = ["key", "n_values", "n_kept", "low", "mean", "high", "n_passes"]
        assert_rows_equal(stats_df.select(columns), expected)


def test_rejects_clipping_rule_that_could_remove_all_values():
    with pytest.raises(ValueError, match="every value"):
        ClippingRule(deviations=0.5)


def test_merge_upserts_and_preserves_unmatched_target_rows(frame):
    target_df = frame([("a", 1.0), ("a", 2.0), ("b", 3.0), (None, 4.0)], TOTALS_SCHEMA)
    source_df = frame([("a", None), ("A", 5.0), (None, 6.0)], TOTALS_SCHEMA)
    common_rows = [
        *2 * [("a", None, "updated")],
        ("b", 3.0, "kept"),
        ("A", 5.0, "inserted"),
    ]

    merged_df = merge(target_df, source_df, ["id"])
    assert_rows_equal(merged_df, [*common_rows, (None, 6.0, "updated")])
    assert_rows_equal(
        merge(merged_df, source_df, ["id"]).drop("action"),
        collect_sorted_rows(merged_df.drop("action")),
    )
    null_unsafe_df = merge(target_df, source_df, ["id"], null_safe=False)
    assert_rows_equal(
        null_unsafe_df, [*common_rows, (None, 4.0, "kept"), (None, 6.0, "inserted")]
    )


@pytest.mark.parametrize("key", ["matched", "new", None])
def test_merge_rejects_duplicate_source_keys(frame, key):
    merged_df = merge(
        frame([("matched", 1.0)], TOTALS_SCHEMA),
        frame(2 * [(key, 2.0)], TOTALS_SCHEMA),
        ["id"],
    )
    with pytest.raises(SparkRuntimeException, match="holds a key twice"):
        merged_df.collect()


def test_rankings_break_ties_by_sort_order(frame):
    scores = [("g", "b", 2), ("g", "a", 2), ("g", "c", 1), (None, "d", 3)]
    df = frame(scores, "g string, id string, n int")
    order = [desc("n"), asc("id")]
    assert_rows_equal(
        get_top_n(df, order, 2).select("place", "id"), [(1, "d"), (2, "a")]
    )
    per_group_df = get_top_n_per_group(df, ["g"], order, 2).select("g", "place", "id")
    assert_rows_equal(per_group_df, [("g", 1, "a"), ("g", 2, "b"), (None, 1, "d")])


def test_latest_per_key_preserves_null_values(frame):
    rows = [
        ("a", make_timestamp("12:00"), 1.0),
        ("a", make_timestamp("13:00"), None),
        (None, make_timestamp("09:00"), 2.0),
    ]
    latest_df = get_latest_per_key(
        frame(rows, TIMESERIES_SCHEMA), ["key"], ["time"], ["value"], count("*")
    )
    assert_rows_equal(
        latest_df,
        [
            ("a", make_timestamp("13:00"), None, 2),
            (None, make_timestamp("09:00"), 2.0, 1),
        ],
    )


@pytest.mark.parametrize("size, slide", [(15, 15), (15, 5), (25, 10)])
def test_windows_are_half_open_and_epoch_aligned(frame, size, slide):
    rows = [*generate_timeseries_rows(7), ("a", None, 100.0)]
    expected = []
    for start in (EPOCH + step * slide * MINUTE for step in range(-50, 50)):
        end = start + size * MINUTE
        if window_values := [
            value for _, time, value in rows if time and start <= time < end
        ]:
            expected.append((start, end, sum(window_values)))
    windows = Windows(size * MINUTE, slide * MINUTE)
    assert_rows_equal(
        aggregate_windows(
            frame(rows, TIMESERIES_SCHEMA), "time", windows, F.sum("value")
        ),
        expected,
    )


def test_windows_reject_slide_larger_than_size():
    with pytest.raises(ValueError, match="slide"):
        Windows(size=QUARTER_HOUR, slide=HOUR)


def test_scaling_widens_integers_and_parses_strings(frame):
    df = frame([(2**31 - 1, "1.5"), (None, "n/a")], "`a.b` int, text string")
    scaled_df = with_scaled_column(
        with_scaled_column(df, "a.b", 2, "x"), "text", 2, "y"
    )
    assert_rows_equal(scaled_df.select("x", "y"), [(2**32 - 2, 3.0), (None, None)])


@pytest.mark.parametrize("n_bytes", [1 << 10, 1 << 40])
def test_tiny_and_large_tables_are_not_shuffled_for_parsing(frame, n_bytes):
    df = frame([("a",)], "value string")
    assert repartition_if_small(df, "value", n_bytes) is df
