"""Layered table pipelines on Spark. Settings come from --config and from WEIRHOUSE_* variables."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from weirhouse.application import STREAMS, Application
from weirhouse.plans.customers.totals import publish_and_aggregate
from weirhouse.plans.invoices.archive import archive_table, compact_by_month
from weirhouse.plans.invoices.ingestion import bronze_table
from weirhouse.plans.invoices.log import preview_messages
from weirhouse.plans.invoices.publishing import publish_files, rejected_files_table
from weirhouse.plans.invoices.transfer import transfer_messages
from weirhouse.plans.numbers.doubling import DoublingJob, DoublingSettings
from weirhouse.plans.reports import REPORTS
from weirhouse.plans.sensors.feed import raw_sensor_table
from weirhouse.plans.sensors.lateness import drop_late_job, repair_summary
from weirhouse.plans.sensors.summary import export_summary
from weirhouse.plans.trades.backfill import backfill
from weirhouse.plans.trades.feed import raw_trade_table
from weirhouse.plans.trades.recovery import recover_trades
from weirhouse.settings import SettingsError, load_settings
from weirhouse.sources.files import read_whole_files
from weirhouse.sources.recorded import CONNECTOR_COLUMN_NAMES
from weirhouse.sources.topics import TopicSettings, open_topic
from weirhouse.storage import scratch_scope

Arguments = argparse.Namespace
Command = Callable[[Application, Arguments], None]

_RAW_TABLES = {"trades": raw_trade_table, "sensors": raw_sensor_table}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the Spark session configured by ``spark-submit``, or in a local one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("weirhouse").setLevel(logging.INFO)
    settings = load_settings(args.config)
    try:
        args.command(Application(SparkSession.builder.getOrCreate(), settings), args)
    except SettingsError as error:
        parser.error(str(error))


def _double(app: Application, args: Arguments) -> None:
    """Add a doubled column to the CSV input set in [double] and overwrite the output folder."""
    _show_rows(
        DoublingJob(app.spark, app.section("double", DoublingSettings)).run(), args
    )


def _publish(app: Application, args: Arguments) -> None:
    """Publish invoices to the topic from files that each contain a JSON array."""
    files_df = read_whole_files(app.spark, args.files)
    exact = args.exact
    if args.and_total:
        totals_df = publish_and_aggregate(
            app.workspace, files_df, app.invoices, app.upserts_totals, exact
        )
        _show_rows(totals_df, args)
    elif publish_files(app.workspace, files_df, app.invoices, exact).n_rejected_files:
        _show_rows(rejected_files_table(app.workspace).read(), args)


def _peek(app: Application, args: Arguments) -> None:
    """Show the first raw messages of the topic, without consuming them."""
    print(preview_messages(app.invoices.read(), args.rows))


def _transfer(app: Application, args: Arguments) -> None:
    """Copy the topic's messages to the topic configured in [destination] and confirm delivery."""
    destination = open_topic(app.spark, app.section("destination", TopicSettings))
    with scratch_scope():
        _show_rows(transfer_messages({"topic": app.invoices.read()}, destination), args)


def _archive(app: Application, args: Arguments) -> None:
    """Overwrite the invoice_archive table with the rows of invoice_bz, compacted by month."""
    bronze = bronze_table(app.workspace)
    archive = archive_table(app.workspace)
    with scratch_scope():
        _show_rows(compact_by_month(bronze.read(), archive), args)


def _load(app: Application, args: Arguments) -> None:
    """Append key/value Parquet files to a raw table, creating the table if needed."""
    messages_df = app.spark.read.parquet(args.files).withColumnsRenamed(
        CONNECTOR_COLUMN_NAMES
    )
    _RAW_TABLES[args.feed](app.workspace).append(messages_df)


def _run(app: Application, args: Arguments) -> None:
    """Run streams from their checkpoints until one fails or the application is stopped."""
    streams = app.streams(args.streams)
    if args.fresh:
        streams.reset()
    if args.once:
        streams.catch_up()
    else:
        streams.serve(args.every)


def _reset(app: Application, args: Arguments) -> None:
    """Drop the output tables and checkpoints of the given streams."""
    app.streams(args.streams).reset()


def _show(app: Application, args: Arguments) -> None:
    """Show the first rows of each stream's output table."""
    for job in app.streams(args.streams).jobs:
        _show_rows(job.table.read(), args)


def _leftovers(app: Application, args: Arguments) -> None:
    """List stream folders orphaned by resets or superseded by newer versions, one per line."""
    for job in app.streams(args.streams).jobs:
        for table in (job.table, *job.side_tables):
            for folder in table.leftovers():
                print(folder.uri)


def _backfill(app: Application, args: Arguments) -> None:
    """Recompute the trade summary in batch for the given days, overwriting only those days."""
    backfill(app.workspace, app.trades.read(), args.days or None)


def _recover(app: Application, args: Arguments) -> None:
    """Move trades that now fit a time pattern out of the stopped trade-typing's quarantine."""
    print(f"{recover_trades(app.workspace, app.time_patterns)} trades are recovered")


def _repair(app: Application, args: Arguments) -> None:
    """Mend the windows of the stopped stream sensor-summary-live that late readings missed."""
    summary_table = drop_late_job(app.workspace, app.sensors).table
    with scratch_scope():
        _show_rows(repair_summary(summary_table, app.sensors.read()), args)


def _export(app: Application, args: Arguments) -> None:
    """Export the sliding-window sensor summary as CSV in window order, overwriting the folder."""
    export_summary(app.sensors.read(), args.folder)


def _report(app: Application, args: Arguments) -> None:
    """Run a report on a folder of historical data, and show or save the result."""
    with scratch_scope():
        result_df = REPORTS[args.name](app.spark, args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            _show_rows(result_df, args)


def _show_rows(df: DataFrame, args: Arguments) -> None:
    df.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="weirhouse", description=__doc__)
    parser.add_argument("--config", help="a TOML file of settings")
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    def add_stream_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = add_command(name, command)
        streams_kwargs = {
            "choices": STREAMS,
            "metavar": "stream",
            "help": "%(choices)s",
        }
        subparser.add_argument("streams", nargs="+", **streams_kwargs)
        return subparser

    add_command("double", _double)

    publish_parser = add_command("publish", _publish)
    publish_parser.add_argument("files", help="a path or pattern")
    publish_parser.add_argument(
        "--and-total", action="store_true", help="go on to bronze and gold"
    )
    publish_parser.add_argument(
        "--exact", action="store_true", help="mind case, and refuse null elements"
    )

    add_command("peek", _peek)
    add_command("transfer", _transfer)
    add_command("archive", _archive)

    load_parser = add_command("load", _load)
    load_parser.add_argument("feed", choices=_RAW_TABLES)
    load_parser.add_argument("files", help="a path or pattern")

    run_parser = add_stream_command("run", _run)
    run_parser.add_argument(
        "--once", action="store_true", help="take what has arrived, and end"
    )
    run_parser.add_argument(
        "--fresh", action="store_true", help="reset the streams first"
    )
    run_parser.add_argument(
        "--every", default="10 seconds", help="how often to look for new input"
    )

    add_stream_command("reset", _reset)
    add_stream_command("show", _show)
    add_stream_command("leftovers", _leftovers)

    days_kwargs = {
        "nargs": "*",
        "type": date.fromisoformat,
        "help": "yyyy-MM-dd; all if none is given",
    }
    add_command("backfill", _backfill).add_argument("days", **days_kwargs)
    add_command("recover", _recover)
    add_command("repair", _repair)
    add_command("export", _export).add_argument("folder")

    report_parser = add_command("report", _report)
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="%(choices)s"
    )
    report_parser.add_argument("data_dir")
    report_parser.add_argument(
        "--output", help="a new folder for the result as Parquet"
    )
    return parser
