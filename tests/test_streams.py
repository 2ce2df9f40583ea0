"""Tests for starting, stopping, resetting and recovering streams."""

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_seconds, udf

from tests.compare import assert_rows_equal
from tests.samples import (
    TOPIC_MESSAGE_SCHEMA,
    FileStreamSource,
    make_timestamp,
    make_invoice,
    make_reading,
    make_trade,
)
from weirhouse import StreamGroup
from weirhouse.functions.times import HOUR
from weirhouse.operators.windows import Windows
from weirhouse.plans.customers.history import continued_totals_job
from weirhouse.plans.customers.totals import (
    corrected_totals_job,
    top_customers_job,
    totals_pipeline,
)
from weirhouse.plans.invoices.cleaning import deduplication_job, validation_job
from weirhouse.plans.invoices.ingestion import BRONZE_SCHEMA, to_bronze
from weirhouse.plans.invoices.ledger import crash_between_writes, ledger_job
from weirhouse.plans.invoices.upgrades import upgradable_ingestion_job
from weirhouse.plans.sensors import summary as sensor_summary
from weirhouse.plans.sensors.activity import sessions_job
from weirhouse.plans.trades import summary as trade_summary
from weirhouse.plans.trades.feed import raw_trade_table
from weirhouse.plans.trades.recovery import (
    DAY_FIRST_FORMAT,
    recover_trades,
    trade_parsing_job,
)
from weirhouse.plans.trades.round_trips import round_trip_job
from weirhouse.plans.trades.sided import SideTotalsSummary
from weirhouse.session import overridden
from weirhouse.streaming.group import StreamFailure


@pytest.fixture
def inbox(workspace):
    return FileStreamSource(workspace)


@pytest.fixture
def topic(workspace):
    return FileStreamSource(workspace, TOPIC_MESSAGE_SCHEMA, "topic")


def fail(*_):
    raise RuntimeError("this step is broken")


def test_running_summary_processes_sql_inserts(spark, workspace):
    job = trade_summary.summary_job(workspace)
    assert not spark.streams.active and not spark.catalog.listTables(workspace.database)

    trades = [("09:00", "BUY", 40), ("09:07", "SELL", 25), ("09:14", "BUY", 2)]
    with StreamGroup([job]) as group:
        for event_time, side, amount in trades:
            key, value, _ = make_trade(make_timestamp(event_time), side, amount)
            spark.sql(
                f"INSERT INTO {workspace.database}.trade_raw VALUES (?, ?)",
                [key, value],
            )
            group.wait_until_caught_up()
        summary_df = spark.sql(f"SELECT * FROM {workspace.database}.trade_summary")
        assert summary_df.columns == ["start", "end", "TotalBuy", "TotalSell"]
        assert_rows_equal(
            summary_df, [(make_timestamp("09:00"), make_timestamp("09:15"), 42.0, 25.0)]
        )
    assert not spark.streams.active


def test_reading_is_assigned_to_three_sliding_windows(workspace, inbox):
    inbox.add(
        make_reading(make_timestamp("09:00"), 3),
        make_reading(make_timestamp("09:04:59"), 7),
        make_reading(make_timestamp("09:05"), 5),
    )
    expected = [
        (make_timestamp("08:50"), make_timestamp("09:05"), 7.0),
        (make_timestamp("08:55"), make_timestamp("09:10"), 7.0),
        (make_timestamp("09:00"), make_timestamp("09:15"), 7.0),
        (make_timestamp("09:05"), make_timestamp("09:20"), 5.0),
    ]
    assert_rows_equal(sensor_summary.summary_job(workspace, inbox).run(), expected)
    assert_rows_equal(sensor_summary.max_readings(inbox.read()), expected)


def test_side_totals_summary_parses_string_timestamps(workspace):
    votes = FileStreamSource(workspace, "cast_at string, choice string, weight double")
    votes.add(
        ("05.04.2025 09:30", "yes", 2.0),
        ("05.04.2025 09:40", "?", 1.0),
        ("soon", "no", 4.0),
    )
    hourly = Windows.tumbling(HOUR)
    summary = SideTotalsSummary(
        "cast_at", "choice", "weight", ["yes", "no"], hourly, "dd.MM.yyyy HH:mm"
    )
    expected = [(make_timestamp("09:00"), make_timestamp("10:00"), 2.0, 0.0)]
    assert_rows_equal(summary.job(workspace, votes, "votes").run(), expected)


def test_start_rejects_already_active_query_name(workspace, inbox):
    job = trade_summary.summary_job(workspace, inbox)
    with StreamGroup([job]):
        for start in (job.start, StreamGroup([job]).start):
            with pytest.raises(RuntimeError, match="already running"):
                start()
        assert job.query.isActive


def test_stream_preserves_session_config(spark, workspace, topic):
    original_conf = spark.conf.getAll
    deduplication_job(workspace, topic).catch_up()
    assert spark.conf.getAll == original_conf


def test_reset_stops_stream_and_clears_tables_and_state(workspace, frame):
    job = trade_summary.summary_job(workspace)
    raw_table = raw_trade_table(workspace)
    raw_table.append(
        frame([make_trade(make_timestamp("09:00"), "BUY", 1)[:2]], raw_table.schema)
    )
    query = job.start()
    query.processAllAvailable()

    job.reset()
    assert (
        not query.isActive and raw_table.read().isEmpty() and job.table.read().isEmpty()
    )
    raw_table.append(
        frame([make_trade(make_timestamp("10:00"), "SELL", 2)[:2]], raw_table.schema)
    )
    assert_rows_equal(
        job.run(), [(make_timestamp("10:00"), make_timestamp("10:15"), 0.0, 2.0)]
    )


def test_gold_requires_reset_after_bronze_rebuild(workspace, topic):
    topic.add(make_invoice(1, "i1", "a", 1.0))
    pipeline = totals_pipeline(workspace, topic)
    ingestion, aggregation = pipeline.jobs
    pipeline.catch_up()

    ingestion.reset()
    with pytest.raises(RuntimeError, match="reset stream invoice-aggregation"):
        pipeline.catch_up()
    aggregation.reset()
    assert_rows_equal(aggregation.run(), [("a", 1.0)])


def test_checkpoint_cannot_resume_with_different_output_mode(workspace, inbox):
    job = trade_summary.summary_job(workspace, inbox)
    job.catch_up()
    with pytest.raises(RuntimeError, match="reset stream trade-summary"):
        replace(job, output_mode="update").catch_up()


def test_stream_failure_reports_query_name_and_stops_group(spark, workspace, inbox):
    inbox.add(make_reading(make_timestamp("09:00"), 1))
    failing_job = replace(sensor_summary.summary_job(workspace, inbox), on_batch=fail)
    group = StreamGroup([trade_summary.summary_job(workspace, inbox), failing_job])

    with pytest.raises(StreamFailure, match="sensor-summary"), group:
        group.wait_until_caught_up()
    assert not spark.streams.active
    with pytest.raises(StreamFailure, match="sensor-summary"):
        group.serve(poll_seconds=0.1)
    assert not spark.streams.active


def test_upsert_writes_only_customers_in_current_batch(workspace, topic):
    pipeline = totals_pipeline(workspace, topic)
    topic.add(
        make_invoice(1, "i1", "a", 1.0),
        make_invoice(2, "i2", "b", 2.0),
        make_invoice(3, "i3", None, 4.0),
    )
    pipeline.catch_up()
    topic.add(make_invoice(4, "i4", "a", 8.0), make_invoice(5, "i5", None, None))
    pipeline.catch_up()

    gold_table = pipeline.jobs[-1].table
    assert_rows_equal(gold_table.read(), [("a", 9.0), ("b", 2.0), (None, 4.0)])
    assert_rows_equal(gold_table.last_write().select("customer_id"), [("a",), (None,)])


def test_task_retries_do_not_duplicate_rows(workspace, topic):
    @udf("boolean", useArrow=False)
    def fail_once(offset):
        if offset == 50 and TaskContext.get().attemptNumber() == 0:
            raise OSError("this executor is lost")
        return True

    topic.add(*(make_invoice(offset, f"i{offset}", "a", 1.0) for offset in range(100)))
    ingestion, aggregation = totals_pipeline(workspace, topic).jobs
    flaky_job = replace(
        ingestion, transform=lambda df: to_bronze(df.filter(fail_once("offset")))
    )
    assert flaky_job.run().count() == 100
    assert_rows_equal(aggregation.run(), [("a", 100.0)])


def test_customer_can_leave_and_reenter_top_n(workspace, topic):
    job = top_customers_job(workspace, topic, places=1)
    topic.add(make_invoice(0, "i0", "b", 5.0))
    expected_leaders = {9.0: ("a", 9.0), -6.0: ("b", 5.0), 2.0: ("a", 5.0)}
    for offset, (amount, leader) in enumerate(expected_leaders.items(), start=1):
        topic.add(make_invoice(offset, f"i{offset}", "a", amount))
        assert_rows_equal(job.run(), [(1, *leader)])


def test_deduplicates_across_restarts(workspace, topic):
    job = deduplication_job(workspace, topic)
    topic.add(make_invoice(1, "i1", None, 1.0), make_invoice(2, "i1", None, 1.0))
    job.catch_up()
    topic.add(make_invoice(3, "i1", None, 1.0), make_invoice(4, "i1", None, 2.0))
    assert_rows_equal(
        job.run().select("invoice_id", "amount"), [("i1", 1.0), ("i1", 2.0)]
    )


def test_quarantine_preserves_original_bytes(workspace, topic):
    # The key and value bytes are deliberately corrupted.
    corrupt_message = (b"\xfe", b"\x00\xff{", "invoices", 0, 2, make_timestamp("12:00"))
    topic.add(make_invoice(1, "i1", "a", 1.0), corrupt_message)
    job = validation_job(workspace, topic)
    assert_rows_equal(job.run().select("offset", "due_date"), [(1, date(2025, 5, 1))])
    quarantined_df = job.side_tables[0].read().select("key", "value", "verdict")
    assert_rows_equal(quarantined_df, [(*corrupt_message[:2], "not_json")])


def test_restart_recovers_from_crash_between_writes(workspace, topic):
    job = ledger_job(workspace, topic)
    topic.add(make_invoice(1, "i1", "a", 1.0), make_invoice(2, "i2", "a", 2.0))
    crash_between_writes(workspace, topic)
    (detail_table,) = job.side_tables
    assert (detail_table.read().count(), job.table.read().count()) == (2, 0)
    assert_rows_equal(job.run(), [(make_timestamp("12:00").date(), 2, 1, 3.0)])
    assert detail_table.read().count() == 2


@pytest.mark.parametrize(
    "failing", [0, 1], ids=["before the totals", "after the totals"]
)
def test_correction_is_applied_after_crash_recovery(
    workspace, topic, monkeypatch, failing
):
    job = corrected_totals_job(workspace, topic)
    topic.add(
        make_invoice(5, "i1", "a", 1e15),
        make_invoice(6, "i2", "b", 0.1),
        make_invoice(7, "i3", "b", 1e15),
    )
    job.catch_up()
    topic.add(
        make_invoice(8, "i1", "c", 2.0),
        make_invoice(1, "i2", "b", 99.0),
        make_invoice(9, "i3", "b", 0.2),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr([job.table, *job.side_tables][failing], "write", fail)
        job.catch_up()
    totals_df = job.run().select("customer_id", "n_invoices", "total_amount")
    assert_rows_equal(totals_df, [("b", 2, 0.3), ("c", 1, 2.0)])


def test_replayed_correction_can_be_superseded_in_same_run(
    workspace, topic, monkeypatch
):
    job = corrected_totals_job(workspace, topic)
    topic.add(make_invoice(1, "i1", "a", 1.0))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job.table, "write", fail)
        job.catch_up()
    topic.add(make_invoice(2, "i1", "b", 2.0))
    assert_rows_equal(job.run(), [("b", 1, 2.0)])


def test_running_stream_applies_successive_corrections(workspace, topic):
    job = corrected_totals_job(workspace, topic)
    with StreamGroup([job]) as group:
        for offset, customer in enumerate("abacbc"):
            topic.add(
                make_invoice(offset, "i1", customer, 1.0),
                make_invoice(offset, f"x{offset}", "a", 2.0),
            )
        group.wait_until_caught_up()
    assert_rows_equal(job.table.read(), [("a", 6, 12.0), ("c", 1, 1.0)])


def test_amendments_reassign_windows_and_null_keys_are_not_deduplicated(
    workspace, inbox
):
    job = trade_summary.amended_summary_job(workspace, inbox)
    null_key_trade = make_trade(make_timestamp("08:00"), "SELL", 1, key=None)
    for event_time in ("09:00", "11:00", "10:00"):
        inbox.add(
            make_trade(make_timestamp(event_time), "BUY", 5),
            null_key_trade,
            null_key_trade,
        )
        job.catch_up()
    assert_rows_equal(
        job.run().drop("end"),
        [
            (make_timestamp("08:00"), 6, 0.0, 6.0),
            (make_timestamp("11:00"), 1, 5.0, 0.0),
        ],
    )


@pytest.mark.parametrize("kind, total", [("corrected", 204.0), ("continued", 205.0)])
def test_batch_does_not_scan_existing_table_files(workspace, topic, frame, kind, total):
    make_continued_job = partial(continued_totals_job, archive=frame([], BRONZE_SCHEMA))
    job = (corrected_totals_job if kind == "corrected" else make_continued_job)(
        workspace, topic
    )
    topic.add(
        *(
            make_invoice(offset, f"i{offset}", f"c{offset}", 1.0)
            for offset in range(200)
        )
    )
    with StreamGroup([job]) as group:
        group.wait_until_caught_up()

    # Deliberately corrupt the existing files for one batch so that any read of them fails.
    table_dirs = (
        Path(urlparse(table.data.uri).path) for table in (job.table, *job.side_tables)
    )
    backups = {
        file: file.read_bytes()
        for table_dir in table_dirs
        for file in table_dir.rglob("*.parquet")
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    topic.add(make_invoice(200, "i7", "c9", 5.0))
    job.catch_up()
    for file, content in backups.items():
        file.write_bytes(content)
    assert backups and job.table.read().agg(F.sum("total_amount")).first() == (total,)


def test_buffered_trade_is_matched_after_restart(workspace, inbox):
    job = round_trip_job(workspace, inbox)
    buy = make_trade(make_timestamp("09:00"), "BUY", 5, key="1")
    sell = make_trade(make_timestamp("09:05"), "SELL", 5, key="2")
    for batch, n_pairs in [([buy], 0), ([sell], 1), ([buy, sell], 1)]:
        inbox.add(*batch)
        assert_rows_equal(
            job.run(),
            n_pairs
            * [("b", 5.0, "1", make_timestamp("09:00"), "2", make_timestamp("09:05"))],
        )


def test_late_reading_merges_two_sessions(workspace, inbox):
    job = sessions_job(workspace, inbox)
    inbox.add(
        make_reading(make_timestamp("09:00"), 1),
        make_reading(make_timestamp("09:30"), 3),
        make_reading(make_timestamp("11:00"), 9),
    )
    assert job.run().count() == 3
    inbox.add(make_reading(make_timestamp("09:15"), 2))
    expected = [
        ("s", make_timestamp("09:00"), make_timestamp("09:30"), 3, 3.0),
        ("s", make_timestamp("11:00"), make_timestamp("11:00"), 1, 9.0),
    ]
    assert_rows_equal(job.run(), expected)


def test_session_scan_stays_bounded_as_table_grows(spark, workspace, inbox, frame):
    def count_scanned_rows() -> int:
        with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
            candidates_df = job.on_batch.sessions_in_reach(partial_sessions_df)
            assert candidates_df.collect()
        leaves = candidates_df._jdf.queryExecution().executedPlan().collectLeaves()
        return leaves.head().metrics().apply("numOutputRows").value()

    job = sessions_job(workspace, inbox)
    scanned_row_counts = []
    session_starts = [("s", make_timestamp("12:00", day)) for day in (1, 5)]
    partial_sessions_df = frame(session_starts, "ID string, first_time timestamp")
    for hours_ago in (range(1), range(1, 300_000)):
        session_time = timestamp_seconds(1_743_854_400 - 3600 * col("id"))
        sessions_df = spark.range(
            hours_ago.start, hours_ago.stop, numPartitions=1
        ).select(lit("s"), session_time, session_time, col("id"), lit(1.0))
        with overridden(
            spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
        ):
            job.table.write(sessions_df.toDF(*job.table.schema.names))
        scanned_row_counts.append(count_scanned_rows())
    assert scanned_row_counts[0] == 1 and scanned_row_counts[1] <= 20_001


def test_quarantined_trades_are_recovered_exactly_once_after_crash(
    workspace, inbox, monkeypatch
):
    day_first_trade = (
        *make_trade("05/04/2025 09:00:00", "BUY", 1)[:2],
        make_timestamp("09:00"),
    )
    unrecoverable_trade = (None, '{"CreatedTime": "12:30:00"}', make_timestamp("09:00"))
    inbox.add(
        make_trade(make_timestamp("08:00"), "BUY", 1),
        day_first_trade,
        day_first_trade,
        unrecoverable_trade,
    )
    job = trade_parsing_job(workspace, inbox)
    job.catch_up()
    (quarantine_table,) = job.side_tables
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(quarantine_table, "rewrite", fail)
        recover_trades(workspace, [DAY_FIRST_FORMAT])

    inbox.add(day_first_trade)
    job.catch_up()
    assert [recover_trades(workspace, [DAY_FIRST_FORMAT]) for _ in range(2)] == [3, 0]
    expected = [
        ("accepted", make_timestamp("08:00"), 1.0),
        *3 * [("recovered", make_timestamp("09:00"), 1.0)],
    ]
    assert_rows_equal(job.run().select("status", "CreatedTime", "Amount"), expected)
    assert_rows_equal(
        quarantine_table.read().select("key", "value", "arrived_at"),
        [unrecoverable_trade],
    )


def test_schema_evolution_preserves_files_and_rejects_downgrade(workspace, topic):
    def make_message(offset):
        return (
            None,
            b'{"amount": 1, "channel": 3}',
            *make_invoice(offset, "", "", 0)[2:],
        )

    topic.add(make_message(1))
    original_files = set(upgradable_ingestion_job(workspace, topic).run().inputFiles())
    topic.add(make_message(2))
    bronze_df = upgradable_ingestion_job(workspace, topic, ["channel string"]).run()
    actual_df = bronze_df.select(
        "offset", "schema_version", "value.amount", "value.channel"
    )
    assert_rows_equal(actual_df, [(1, 1, 1.0, None), (2, 2, 1.0, "3")])
    assert original_files < set(bronze_df.inputFiles())
    with pytest.raises(ValueError, match="drops or retypes"):
        upgradable_ingestion_job(workspace, topic).catch_up()
