"""End-to-end tests for every application stream and the CLI."""

import json
import re
import uuid
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.samples import RAW_MESSAGE_SCHEMA, make_timestamp, make_reading, make_trade
from weirhouse.application import STREAMS, Application
from weirhouse.cli import main
from weirhouse.plans.reports import REPORTS
from weirhouse.session import overridden
from weirhouse.settings import load_settings
from weirhouse.sources.base import MAX_BATCH_BYTES_KEY
from weirhouse.sources.recorded import open_recorded_source

UPSTREAM_JOBS = {
    "invoice-aggregation": ["invoice-ingestion"],
    "segment-totals": ["order-enrichment"],
}
BATCH_SENSITIVE_STREAMS = [
    "invoice-plain-aggregation",
    "sensor-summary-closed",
    "sensor-summary-guarded",
    "sensor-summary-live",
    "trade-summary-watermarked",
]


def make_workspace_settings(base_dir: Path) -> dict[str, str]:
    return {"root": str(base_dir / "workspace"), "database": f"app_{uuid.uuid4().hex}"}


@pytest.fixture(scope="module")
def odd_inputs(spark, odd_history, tmp_path_factory):
    """Return settings for a topic and catalog tables of edge-case data, plus a landing directory."""
    tables = {
        "trades": "trade_messages",
        "sensors": "sensor_messages",
        "archive": "invoice_archive",
        "orders": "orders",
        "customers": "customer",
        "nations": "nation",
    }
    for name in tables.values():
        open_recorded_source(spark, odd_history, name).read().write.saveAsTable(name)
    landing_dir = tmp_path_factory.mktemp("landing")
    (landing_dir / "data1.csv").write_text("id,existing_column\n1,2\n")
    return {
        "topic": {"folder": f"{odd_history}/invoice_messages.parquet"},
        "inputs": tables | {"numbers": str(landing_dir)},
    }


@pytest.mark.parametrize("name", STREAMS)
def test_batch_replay_is_idempotent(spark, odd_inputs, tmp_path, name):
    def run_stream():
        application = Application(spark, odd_inputs | {"workspace": workspace_settings})
        streams = application.streams([name, *UPSTREAM_JOBS.get(name, [])])
        streams.catch_up()
        job = streams.jobs[-1]
        return job, [
            collect_sorted_rows(table.read()) for table in (job.table, *job.side_tables)
        ]

    workspace_settings = make_workspace_settings(tmp_path)
    job, snapshots = run_stream()
    assert job.name == name and any(snapshots)

    # Simulate a crash after the batch was written but before Spark committed it to the checkpoint.
    commits_dir = Path(urlparse(job.table.checkpoint.uri).path) / "commits"
    last_commit = max(commits_dir.glob("[0-9]*"))
    last_commit.unlink()
    assert run_stream()[1] == snapshots and last_commit.exists()


@pytest.mark.parametrize("name", BATCH_SENSITIVE_STREAMS)
def test_batch_size_limit_does_not_change_results(spark, odd_inputs, tmp_path, name):
    def run_with_conf(conf):
        application = Application(
            spark, odd_inputs | {"workspace": make_workspace_settings(tmp_path)}
        )
        (job,) = application.streams([name]).jobs
        job.reset()
        with overridden(spark, conf):
            return job.run().toArrow()

    assert_rows_equal(
        run_with_conf({MAX_BATCH_BYTES_KEY: "1"}),
        collect_sorted_rows(run_with_conf({})),
    )


@pytest.fixture
def installation(spark, tmp_path):
    sections = {
        "workspace": make_workspace_settings(tmp_path),
        "topic": {"folder": str(tmp_path / "topic")},
        "destination": {"name": "copies", "folder": str(tmp_path / "destination")},
        "double": {
            "source_path": f"{tmp_path}/*.csv",
            "destination_path": f"{tmp_path}/doubled",
        },
    }
    lines = [
        f"{section}.{name} = {json.dumps(value)}"
        for section, settings in sections.items()
        for name, value in settings.items()
    ]
    (tmp_path / "settings.toml").write_text("\n".join(lines))
    return str(tmp_path / "settings.toml")


@pytest.fixture
def command(installation, capsys):
    def run_cli(*args) -> str:
        main(["--config", installation, *map(str, args)])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def table(spark, installation):
    def read_table(name: str):
        qualified_name = (
            f"{load_settings(installation)['workspace']['database']}.{name}"
        )
        spark.catalog.refreshTable(qualified_name)
        return spark.table(qualified_name)

    return read_table


@pytest.fixture
def load(command, frame, tmp_path):
    def load_messages(feed: str, *messages: tuple) -> None:
        input_dir = tmp_path / uuid.uuid4().hex
        frame(messages, RAW_MESSAGE_SCHEMA).write.parquet(str(input_dir))
        command("load", feed, input_dir)

    return load_messages


def test_double_command_prints_doubled_values(command, tmp_path):
    (tmp_path / "data.csv").write_text("id,existing_column\n1,21\n")
    assert "42|" in command("double")


def test_invoice_files_are_ingested_and_aggregated(command, table, tmp_path):
    command("run", "--once", "invoice-ingestion", "invoice-aggregation")
    (tmp_path / "first.json").write_text('[\n  {"customer_id": "a", "amount": 1.5}\n]')
    (tmp_path / "second.json").write_text("{}")
    assert "second.json" in command("publish", tmp_path / "*.json")
    assert "invoices[" in command("peek")

    command("run", "--once", "invoice-aggregation", "invoice-ingestion")
    assert_rows_equal(table("invoice_gl"), [("a", 1.5)])
    assert "3.0|" in command("publish", "--and-total", tmp_path / "first.json")

    command("reset", "invoice-aggregation")
    assert "3.0|" not in command("show", "invoice-aggregation")
    command("run", "--once", "--fresh", "invoice-ingestion", "invoice-aggregation")
    assert_rows_equal(table("invoice_gl"), [("a", 3.0)])


def test_published_invoices_are_transferred_and_archived(command, table, tmp_path):
    (tmp_path / "invoices.json").write_text('[{"customer_id": "a", "amount": 1.5}]')
    for _ in range(2):
        command("publish", "--and-total", tmp_path / "invoices.json")
    assert re.search(r"topic\| +2\| +\d+\| +2\|copies", command("transfer"))

    command("archive")
    assert_rows_equal(
        table("invoice_archive"), collect_sorted_rows(table("invoice_bz"))
    )
    assert len(table("invoice_archive").inputFiles()) < len(
        table("invoice_bz").inputFiles()
    )


def test_loaded_trades_are_processed_by_streams_and_backfills(command, load, table):
    load(
        "trades",
        make_trade(make_timestamp("09:00"), "BUY", 2),
        make_trade(make_timestamp("09:00", 6), "SELL", 4, key="other"),
    )
    load("trades", make_trade(make_timestamp("09:00"), "BUY", 1))
    command("run", "--once", "trade-summary", "trade-amendments")
    assert_rows_equal(table("trade_summary").select("TotalBuy"), [(3.0,), (0.0,)])
    assert_rows_equal(
        table("trade_summary_amended").select("TotalBuy"), [(1.0,), (0.0,)]
    )

    command("backfill", "2025-04-06")
    assert_rows_equal(
        table("trade_summary_daily").selectExpr("count(*)", "sum(TotalSell)"),
        [(96, 4.0)],
    )


def test_quarantined_trades_are_recovered_once_time_pattern_is_configured(
    command, load, monkeypatch
):
    load(
        "trades",
        make_trade("05.04.2025 09:30", "BUY", 1)[:2] + (make_timestamp("09:31"),),
    )
    command("run", "--once", "trade-typing")
    assert command("recover").startswith("0 trades")
    monkeypatch.setenv("WEIRHOUSE_PAYLOADS_TIME_PATTERNS", "yyyyMMdd; dd.MM.yyyy HH:mm")
    assert command("recover").startswith("1 trades")
    assert "recovered" in command("show", "trade-typing")


def test_loaded_readings_are_repaired_and_exported(spark, command, load, tmp_path):
    for time_of_day in ("14:00", "09:00"):
        load("sensors", make_reading(make_timestamp(time_of_day), 1))
        command("run", "--once", "sensor-summary-live")
    assert command("repair").count("inserted") == 3
    command("export", tmp_path / "export")
    assert spark.read.csv(str(tmp_path / "export"), header=True).count() == 6


def test_report_command_writes_output_and_drops_temporary_tables(
    spark, command, odd_history, tmp_path
):
    n_databases = spark.sql("SHOW DATABASES").count()
    command(
        "report",
        "archive_customer_totals",
        odd_history,
        "--output",
        tmp_path / "result",
    )
    assert spark.sql("SHOW DATABASES").count() == n_databases
    expected = collect_sorted_rows(
        REPORTS["archive_customer_totals"](spark, odd_history)
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), expected)


def test_cli_exits_with_error_naming_missing_setting(spark, capsys):
    with pytest.raises(SystemExit):
        main(["run", "trade-summary"])
    assert "root is missing" in capsys.readouterr().err
