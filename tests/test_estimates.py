"""Tests that check sketch estimates against exact results and the forecast against a holdout day."""

import random
from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest

from tests.compare import run_duckdb_query, collect_sorted_rows
from tests.odd_data import write_history
from tests.reports import REPORTS_WITH_SQL
from tests.samples import RAW_MESSAGE_SCHEMA, make_timestamp, make_reading, make_trade
from weirhouse.plans.customers.duckdb_sql import EXACT_BILLED_CUSTOMERS
from weirhouse.plans.customers.statements import billed_customers_approx
from weirhouse.plans.monitoring.duckdb_sql import EXACT_KEY_COUNTS
from weirhouse.plans.monitoring.load import hot_keys_approx
from weirhouse.plans.reports import REPORTS
from weirhouse.plans.sensors.duckdb_sql import EXACT_ACTIVE_SENSORS
from weirhouse.plans.sensors.summary import active_sensors_approx
from weirhouse.plans.trades.duckdb_sql import SORTED_AMOUNTS
from weirhouse.plans.trades.forecast import (
    compute_forecast_errors,
    publish_forecast,
    trade_count_forecast,
)
from weirhouse.plans.trades.summary import (
    QUANTILE_LEVELS,
    trade_amount_quantiles_approx,
)
from weirhouse.session import overridden
from weirhouse.sources.base import MAX_BATCH_BYTES_KEY


@pytest.fixture(scope="module")
def crowded_history(tmp_path_factory):
    """Write data with cardinality far above any sketch's capacity and a hot key in a third of rows."""
    rng = random.Random(1)
    keys = [f"k{index}" for index in range(40_000)] + 20_000 * ["hot"]
    keys += 700 * ["warm"] + 280 * ["mild"]
    rng.shuffle(keys)
    tables = {
        "sensor_messages": [
            make_reading(make_timestamp("12:00"), 1, key) for key in keys
        ],
        "trade_messages": [
            make_trade(
                make_timestamp("12:00"), "BUY", rng.lognormvariate(5, 2), broker=key
            )
            for key in keys
        ],
        "invoice_archive": [
            (
                key,
                {"customer_id": key},
                "invoices",
                make_timestamp("12:00", rng.choice([1, 30])),
            )
            for key in keys
        ],
    }
    return write_history(tmp_path_factory.mktemp("crowded"), tables, n_files=3)


@pytest.fixture(params=["recorded", "odd_history", "crowded_history", "empty_history"])
def history(request, spark, data_root):
    """Yield a data directory, limiting streams to one file per batch so stored sketches are merged."""
    is_recorded = request.param == "recorded"
    data_dir = (
        data_root / "sf0.01" if is_recorded else request.getfixturevalue(request.param)
    )
    with overridden(spark, {MAX_BATCH_BYTES_KEY: "1"}):
        yield str(data_dir)


def pair_with_exact_values(result_df, sql: str, data_dir: str, n_key_columns: int):
    """Return (estimated, exact) value pairs, matching rows on their first `n_key_columns` columns."""
    estimated, exact = (
        {row[:n_key_columns]: row[n_key_columns:] for row in collect_sorted_rows(rows)}
        for rows in (result_df, run_duckdb_query(sql, data_dir))
    )
    assert estimated.keys() == exact.keys() and len(exact) == result_df.count()
    return [(estimated[key], exact[key]) for key in exact]


def is_close_count(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_only_approximate_reports_lack_reference_sql():
    assert set(REPORTS.values()) - set(REPORTS_WITH_SQL) == {
        active_sensors_approx,
        billed_customers_approx,
        trade_amount_quantiles_approx,
        hot_keys_approx,
    }


def test_active_sensor_counts_are_within_five_percent(spark, history):
    result_df = active_sensors_approx(spark, history)
    for estimates, exact_counts in pair_with_exact_values(
        result_df, EXACT_ACTIVE_SENSORS, history, 3
    ):
        assert all(map(is_close_count, estimates, exact_counts)), (
            estimates,
            exact_counts,
        )


def test_billed_customer_counts_are_within_five_percent(spark, history):
    result_df = billed_customers_approx(spark, history)
    for estimates, exact_counts in pair_with_exact_values(
        result_df, EXACT_BILLED_CUSTOMERS, history, 2
    ):
        assert all(map(is_close_count, estimates, exact_counts)), (
            estimates,
            exact_counts,
        )


def test_quantiles_are_observed_amounts_within_one_percent_rank_error(spark, history):
    result_df = trade_amount_quantiles_approx(spark, history)
    for estimates, (amounts,) in pair_with_exact_values(
        result_df, SORTED_AMOUNTS, history, 4
    ):
        assert list(estimates) == sorted(estimates)
        for level, estimate in zip(QUANTILE_LEVELS.values(), estimates, strict=True):
            assert estimate in amounts
            assert bisect_left(amounts, estimate) <= (level + 0.01) * len(amounts)
            assert bisect_right(amounts, estimate) >= (level - 0.01) * len(amounts)


def test_reports_all_hot_keys_and_no_infrequent_keys(spark, history):
    reported = {
        row[:2]: row[2:] for row in collect_sorted_rows(hot_keys_approx(spark, history))
    }
    exact = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(run_duckdb_query(EXACT_KEY_COUNTS, history))
    }
    hot_keys = {
        key
        for key, (n_rows, n_feed_rows) in exact.items()
        if n_rows >= 0.01 * n_feed_rows
    }
    assert hot_keys <= reported.keys()
    for key, (estimate, n_feed_rows) in reported.items():
        n_rows, expected_n_feed_rows = exact[key]
        assert n_feed_rows == expected_n_feed_rows and n_rows >= 0.005 * n_feed_rows
        assert abs(estimate - n_rows) <= max(1, 0.001 * n_feed_rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_error_is_within_tolerance_of_previous_day_baseline(
    spark, data_root, scale
):
    forecast_df = trade_count_forecast(spark, str(data_root / scale))
    assert forecast_df.filter("forecast >= 0").count() == 96
    forecast_error, baseline_error = compute_forecast_errors(forecast_df).first()
    assert forecast_error <= 1.1 * baseline_error + 1


def test_forecast_ignores_bursts_outlier_dates_and_target_day(workspace, frame):
    window_offsets = [timedelta(minutes=15 * step) for step in range(8)]
    event_times = [
        make_timestamp("09:00", day) + offset
        for day in (2, 3, 4)
        for offset in 5 * window_offsets
    ]
    event_times += (
        60 * [make_timestamp("10:00", 4)]
        + 90 * [make_timestamp("10:00", 5)]
        + [make_timestamp("10:00", 1)]
    )
    messages_df = frame(
        [make_trade(event_time, "BUY", 1) for event_time in event_times],
        RAW_MESSAGE_SCHEMA,
    )
    windows = {
        row[0]: row[2:]
        for row in collect_sorted_rows(publish_forecast(workspace, messages_df))
    }
    assert (windows[make_timestamp("10:00")], windows[make_timestamp("03:00")]) == (
        (90, 65, 5.0),
        (0, 0, 0.0),
    )
