"""Tests for each late-data policy on sensor readings. The job is restarted for every batch."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import FileStreamSource, make_timestamp, make_reading
from weirhouse import StreamGroup
from weirhouse.plans.sensors import lateness, summary

# The first batch advances the watermark to 13:30. In the second, 12:01 is late for all its windows,
# 13:24 is late for those ending at 13:25 and 13:30, and 13:30 is on time.
BATCHES = [
    [
        make_reading(make_timestamp("12:00"), 1),
        make_reading(make_timestamp("14:00"), 2),
    ],
    [
        make_reading(make_timestamp("12:01"), 99),
        make_reading(make_timestamp("13:24"), 7),
        make_reading(make_timestamp("13:30"), 3),
    ],
]


@pytest.fixture
def inbox(workspace):
    return FileStreamSource(workspace)


@pytest.fixture
def played(workspace, inbox):
    def run_batches(job_factory):
        job = job_factory(workspace, inbox)
        for batch in BATCHES:
            inbox.add(*batch)
            job.catch_up()
        return job

    return run_batches


def get_max_by_window_end(df: DataFrame) -> dict[str, float]:
    return {
        f"{end:%H:%M}": value
        for end, value in collect_sorted_rows(df.select("end", "MaxReading"))
    }


def test_complete_mode_includes_late_readings(played):
    maxima = get_max_by_window_end(played(summary.summary_job).table.read())
    assert (maxima["12:15"], maxima["13:30"]) == (99.0, 7.0)


def test_upsert_drops_late_readings_and_evicts_closed_window_state(spark, played):
    job = played(lateness.drop_late_job)
    maxima = get_max_by_window_end(job.table.read())
    assert (maxima["12:15"], maxima.get("13:30"), maxima["13:35"]) == (1.0, None, 7.0)

    state_df = spark.read.format("statestore").load(job.table.checkpoint.path)
    assert_rows_equal(
        state_df.agg(F.min("key.closes_at"), count("*")), [(make_timestamp("13:35"), 6)]
    )


def test_window_is_appended_once_when_closed(played, inbox):
    job = played(lateness.closed_windows_job)
    closed_windows = {"12:05": 1.0, "12:10": 1.0, "12:15": 1.0}
    assert get_max_by_window_end(job.table.read()) == closed_windows
    inbox.add(make_reading(make_timestamp("14:05"), 4))
    assert get_max_by_window_end(job.run()) == closed_windows | {"13:35": 7.0}
    assert job.run().count() == 4


def test_late_readings_are_audited_with_missed_window_count(played):
    late_df = played(lateness.audited_drop_late_job).side_tables[0].read()
    expected = [
        (make_timestamp("12:01"), make_timestamp("13:30"), 3),
        (make_timestamp("13:24"), make_timestamp("13:30"), 2),
    ]
    assert_rows_equal(
        late_df.select("CreatedTime", "watermark", "windows_missed"), expected
    )


def test_progress_table_records_watermark_metrics(played):
    progress_df = played(lateness.audited_drop_late_job).side_tables[1].read()
    columns = ["watermark", "n_rows", "n_lost", "n_open_windows"]
    assert_rows_equal(
        progress_df.select(columns),
        [(None, 2, 0, 3), (make_timestamp("13:30"), 3, 1, 6)],
    )


def test_counted_and_missed_windows_reconcile_with_input(workspace, inbox):
    job, rng, n_readings = (
        lateness.audited_drop_late_job(workspace, inbox),
        random.Random(1),
        0,
    )
    for load_sizes in ([3, 40], [1], [25, 2, 9]):
        # The running stream determines how the loads are grouped into micro-batches.
        with StreamGroup([job]) as group:
            for size in load_sizes:
                n_readings += size
                delays = (
                    timedelta(minutes=rng.randrange(90) - n_readings)
                    for _ in range(size)
                )
                inbox.add(
                    *(
                        make_reading(make_timestamp("12:00") - delay, 1)
                        for delay in delays
                    )
                )
            group.wait_until_caught_up()

    late_df, progress_df = (table.read() for table in job.side_tables)
    windows_missed = col("windows_missed")
    (n_counted,) = job.table.read().agg(F.sum("n_rows")).first()
    n_missed, n_dropped = late_df.agg(
        F.sum(windows_missed), count_if(windows_missed == 3)
    ).first()
    assert n_dropped > 0 and n_counted + n_missed == 3 * n_readings
    assert_rows_equal(
        progress_df.agg(F.sum("n_rows"), F.sum("n_lost")), [(n_readings, n_dropped)]
    )


def test_repair_restores_full_summary_and_is_idempotent(played, inbox):
    table = played(lateness.drop_late_job).table
    repairs_df = lateness.repair_summary(table, inbox.read())
    assert_rows_equal(
        repairs_df.groupBy("action").count(), [("inserted", 2), ("updated", 3)]
    )
    assert get_max_by_window_end(table.read()) == get_max_by_window_end(
        summary.max_readings(inbox.read())
    )
    assert lateness.repair_summary(table, inbox.read()).isEmpty()


def test_future_dated_reading_does_not_advance_watermark(workspace, inbox):
    job = lateness.guarded_summary_job(workspace, inbox)
    future_reading = make_reading(
        make_timestamp("18:00"), 50, arrived=make_timestamp("12:00")
    )
    inbox.add(
        future_reading,
        make_reading(
            make_timestamp("12:00") + timedelta(minutes=5),
            1,
            arrived=make_timestamp("12:00"),
        ),
    )
    job.catch_up()
    inbox.add(make_reading(make_timestamp("12:06"), 2))
    assert get_max_by_window_end(job.run()) == {
        "12:10": 2.0,
        "12:15": 2.0,
        "12:20": 2.0,
    }
    assert_rows_equal(
        lateness.clock_quarantine_job(workspace, inbox).run(), [future_reading]
    )
