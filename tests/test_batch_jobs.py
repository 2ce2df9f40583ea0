"""Tests for batch job guarantees not covered by the report result checks."""

import json
from datetime import date, timedelta

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import RAW_MESSAGE_SCHEMA, make_timestamp, make_trade
from weirhouse.functions.times import utc_day
from weirhouse.plans.invoices.log import audit_partitions
from weirhouse.plans.sensors.anomalies import detect_spikes
from weirhouse.plans.sensors.feed import READINGS_SCHEMA
from weirhouse.plans.trades.backfill import backfill, decode_trades_for_days
from weirhouse.plans.trades.forecast import publish_forecast
from weirhouse.sources.recorded import open_recorded_source
from weirhouse.sources.replay import Replay


def test_backfill_overwrites_only_requested_days(workspace, frame):
    initial_trades = [
        make_trade(make_timestamp("09:00", day), "BUY", 1) for day in (5, 6)
    ]
    late_trades = [
        make_trade(make_timestamp("09:01", day), "BUY", 10) for day in (5, 6)
    ]
    backfill(workspace, frame(initial_trades, RAW_MESSAGE_SCHEMA))
    table = backfill(
        workspace,
        frame(initial_trades + late_trades, RAW_MESSAGE_SCHEMA),
        [date(2025, 4, 6)],
    )
    daily_totals_df = table.read().groupBy("trade_day").agg({"TotalBuy": "sum"})
    assert_rows_equal(
        daily_totals_df, [(date(2025, 4, 5), 1.0), (date(2025, 4, 6), 11.0)]
    )
    assert table.read().count() == 2 * 96


def test_day_filter_handles_utc_offsets_and_payload_layouts(frame):
    payloads = {
        "day_before": {"CreatedTime": "2025-04-04T23:00:00-03:30"},
        "day_after": {"CreatedTime": "2025-04-06T01:00:00+05:45"},
        "reordered": {"Type": "BUY", "CreatedTime": "2025-04-05 12:00:00"},
        "nested": {
            "x": {"CreatedTime": "2020-01-01 00:00:00"},
            "CreatedTime": str(make_timestamp("12:00")),
        },
        "near_miss": {"CreatedTime": "2025-04-06 00:00:00"},
        "far_off": {"CreatedTime": "2025-04-08 12:00:00"},
    }
    messages_df = frame(
        [(key, json.dumps(payloads[key]), make_timestamp("12:00")) for key in payloads],
        RAW_MESSAGE_SCHEMA,
    )
    matched_df = decode_trades_for_days(messages_df, [date(2025, 4, 5)]).select("key")
    assert_rows_equal(
        matched_df, [("day_before",), ("day_after",), ("reordered",), ("nested",)]
    )


@pytest.mark.parametrize("block_bits", [0, 3])
def test_partition_audit_is_independent_of_block_size(spark, odd_history, block_bits):
    messages_df = open_recorded_source(spark, odd_history, "invoice_messages").read()
    single_block_rows = collect_sorted_rows(
        audit_partitions(messages_df, block_bits=62)
    )
    assert_rows_equal(audit_partitions(messages_df, block_bits), single_block_rows)


def test_replay_emits_unchanged_rows_day_by_day(frame):
    rows = [
        ("a", None, make_timestamp("23:59:59.999999", 4)),
        *2 * [(None, "", make_timestamp("00:00", 7))],
    ]
    with Replay(frame(rows, RAW_MESSAGE_SCHEMA), utc_day("arrived_at")) as replay:
        snapshots = {
            day: collect_sorted_rows(replay.read()) for day in replay.day_by_day()
        }
    assert snapshots == {date(2025, 4, 4): rows[:1], date(2025, 4, 7): rows}


def test_forecast_uses_history_of_any_age(workspace, frame):
    history = [
        make_trade(make_timestamp("09:00") - timedelta(days), "BUY", 1)
        for days in (32, 33, 400)
    ]
    messages_df = frame(
        [*history, make_trade(make_timestamp("20:00"), "BUY", 1)], RAW_MESSAGE_SCHEMA
    )
    forecast_df = publish_forecast(workspace, messages_df)
    assert_rows_equal(
        forecast_df.filter("forecast > 0").select("start"), [(make_timestamp("09:00"),)]
    )


def test_spike_detection_rounds_rise_half_up_to_two_decimals(frame):
    rises = {"short": 20.0049996, "half": 20.005}
    readings = [(sensor, make_timestamp("09:00"), 1.1) for sensor in rises]
    readings += [
        (sensor, make_timestamp("09:01"), 1.1 + rise) for sensor, rise in rises.items()
    ]
    assert_rows_equal(
        detect_spikes(frame(readings, READINGS_SCHEMA)).select("ID", "rise"),
        [("half", 20.01)],
    )
