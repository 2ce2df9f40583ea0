"""Helpers for building small test inputs. All invoices, trades and readings are synthetic."""

import json
from datetime import datetime

from pyspark.sql import DataFrame

from weirhouse import Workspace
from weirhouse.session import create_report_df

RAW_MESSAGE_SCHEMA = "key string, value string, arrived_at timestamp"
TOPIC_MESSAGE_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"


def make_timestamp(time_of_day: str, day: int = 5) -> datetime:
    """Return a naive datetime representing a UTC time in April 2025."""
    return datetime.fromisoformat(f"2025-04-{day:02d} {time_of_day}")


def make_trade(
    event_time: datetime, side: str, amount: float, key: str = "t", broker: str = "b"
) -> tuple:
    fields = {
        "CreatedTime": str(event_time),
        "Type": side,
        "Amount": amount,
        "BrokerCode": broker,
    }
    return key, json.dumps(fields), event_time


def make_reading(
    event_time: datetime, value: float, key: str = "s", arrived: datetime | None = None
):
    return (
        key,
        json.dumps({"CreatedTime": str(event_time), "Reading": value}),
        arrived or event_time,
    )


def make_invoice(
    offset: int, invoice_id: str, customer_id: str | None, amount: float | None
) -> tuple:
    fields = {"invoice_id": invoice_id, "customer_id": customer_id, "amount": amount}
    dates = {"invoice_date": "2025-04-01", "due_date": "2025-05-01"}
    key = None if customer_id is None else customer_id.encode()
    return (
        key,
        json.dumps(fields | dates).encode(),
        "invoices",
        0,
        offset,
        make_timestamp("12:00"),
    )


class FileStreamSource:
    """A file-backed test source that appends one file per call to `add`."""

    def __init__(
        self,
        workspace: Workspace,
        schema: str = RAW_MESSAGE_SCHEMA,
        name: str = "inbox",
    ):
        self._table = workspace.append_table(name, schema)

    def add(self, *rows: tuple) -> None:
        self._table.append(
            create_report_df(self._table.spark, rows, self._table.schema).coalesce(1)
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def read_stream(self) -> DataFrame:
        return self._table.read_stream()
