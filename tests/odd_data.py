"""Generate a small recorded history in which nearly every row is an edge case. All data is
synthetic, and the malformed text is intentional.

Values are sampled from short lists, so ties, duplicates and boundary cases are common. Each table
is shuffled across several files, so a stream reading one file per batch gets rows out of order.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
INVOICE_TYPE = pa.struct(
    {
        "invoice_id": pa.string(),
        "customer_id": pa.string(),
        "amount": pa.float64(),
        "invoice_date": pa.string(),
        "due_date": pa.string(),
    }
)
FILE_COLUMNS = {
    "file_name": pa.string(),
    "landed_at": TIMESTAMP_TYPE,
    "content": pa.string(),
}
MESSAGE_COLUMNS = {
    "msg_key": pa.string(),
    "msg_value": pa.string(),
    "arrived_at": TIMESTAMP_TYPE,
}
TABLE_COLUMNS = {
    "number_files": FILE_COLUMNS,
    "invoice_files": FILE_COLUMNS,
    "invoice_messages": {
        "msg_key": pa.binary(),
        "msg_value": pa.binary(),
        "topic": pa.string(),
        "msg_partition": pa.int32(),
        "msg_offset": pa.int64(),
        "msg_timestamp": TIMESTAMP_TYPE,
        "timestamp_type": pa.int32(),
    },
    "invoice_archive": {
        "msg_key": pa.string(),
        "msg_value": INVOICE_TYPE,
        "topic": pa.string(),
        "msg_timestamp": TIMESTAMP_TYPE,
    },
    "prior_totals": {"customer_id": pa.string(), "total_amount": pa.float64()},
    "trade_messages": MESSAGE_COLUMNS,
    "sensor_messages": MESSAGE_COLUMNS,
    "orders": {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_totalprice": pa.float64(),
    },
    "customer": {
        "c_custkey": pa.int64(),
        "c_nationkey": pa.int32(),
        "c_mktsegment": pa.string(),
    },
    "nation": {"n_nationkey": pa.int32(), "n_name": pa.string()},
    "events": {
        "event_id": pa.int64(),
        "ts": pa.timestamp("us"),
        "event_type": pa.string(),
        "value": pa.float64(),
    },
}

# Daylight saving time ends within this range in the test session's time zone. One day has no data.
DAYS = [datetime(2025, 4, day, tzinfo=UTC) for day in (4, 5, 7)]

CUSTOMERS = [
    *("a", "a", "a", "A", "a ", "", None),
    *("\u00e9", "e\u0301", "\uff5e", "\U0001f600", 'q"\\\n'),
]
INVOICE_IDS = [f"i{index}" for index in range(25)] + ["", None, "I1"]
AMOUNTS = [10.0, 10.0, 0.1, 0.2, -10.0, 0.0, 123456789.25, None]
READINGS = 9 * [20.0, 21.5, 19.25] + [40.0, 40.01, 41.5, 300, -999, 0.0, None, None]
DATES = [
    "2025-01-31",
    "2025-02-28",
    "2025-03-08",
    "2025-04-07",
    "2025-04-06",
    "2025-02-06",
]
BAD_DATES = [
    *(
        "2025-02-29",
        "2025-4-7",
        "2025-04-07 ",
        "2025-04-07\n",
        "20250407",
        "0000-01-01",
    ),
    *("", None),
]
NON_RECORD_PAYLOADS = [
    None,
    "",
    " \t",
    "{}",
    "[]",
    "null",
    "7",
    '"text"',
    "plain",
    '[{"amount": 1}]',
]
BAD_TIMES = [
    *("", "unset", "now", "12:30:00", "2025", 1741000000000, "7/04/2025 10:00:00"),
    *("07/04/2025 10:00:00", "2025-02-30 10:00:00", "2025-04-04 25:00:00", None),
]
CSV_FIELDS = [
    *(
        "1",
        "-7",
        "+3",
        "007",
        "",
        '""',
        '"12"',
        "2147483647",
        "2147483648",
        "-2147483649",
    ),
    *("1.50", "-0.25", '"8,869"', "n/a", "#ERR", "-", "99999999999999999999", "\u0663"),
]
FILE_NAMES = [
    "data_{}.csv",
    "data {}+%.csv",
    "DATA_{}.CSV",
    "old_data_{}.csv",
    "data_{}.csv.tmp",
]


def write_history(
    output_dir: Path, tables: dict[str, list[tuple]], n_files: int = 1
) -> str:
    """Write every table as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in TABLE_COLUMNS.items():
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(n_files):
            rows = [
                dict(zip(columns, row)) for row in tables.get(name, [])[part::n_files]
            ]
            table = pa.Table.from_pylist(rows, pa.schema(columns))
            pq.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)


class EdgeCaseGenerator(random.Random):
    """Generates random rows for all tables from a single seed."""

    def tables(self) -> dict[str, list[tuple]]:
        offsets = self.sample(range(2**32 - 200, 2**32 + 200), 300)
        tables = {
            "number_files": [self._number_file(index) for index in range(40)],
            "invoice_files": [self._invoice_file(index) for index in range(40)],
            "invoice_messages": [self._invoice_message(offset) for offset in offsets],
            "invoice_archive": self._with_repeats(
                [self._archived() for _ in range(200)]
            ),
            "prior_totals": [
                (customer_id, self.choice(AMOUNTS))
                for customer_id in ("a", "a", None, None, "", "z")
            ],
            "trade_messages": self._with_repeats([self._trade() for _ in range(500)]),
            "sensor_messages": self._with_repeats(
                [self._reading() for _ in range(500)]
            ),
            "events": self._with_repeats([self._event() for _ in range(100)]),
            "orders": [
                (key, self.choice([None, *range(14)]), self.choice(AMOUNTS))
                for key in range(60)
            ],
            "customer": [
                (key, self.choice([None, 0, 1, 9]), segment)
                for key, segment in enumerate(CUSTOMERS)
            ],
            "nation": [(0, "north"), (1, "North")],
        }
        for rows in tables.values():
            self.shuffle(rows)
        return tables

    def _with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=len(rows) // 5)

    def _arrival(self) -> datetime:
        minutes = self.choice(
            [0, 5, 10, 15, 30, 835, 840, 1400, 1410, 1425, 1435, 1439]
        )
        return self.choice(DAYS) + timedelta(minutes=minutes)

    def _created(self, arrival_time: datetime) -> str | int | None:
        if self.random() < 0.08:
            return self.choice(BAD_TIMES)
        if self.random() < 0.03:
            return self.choice(["1969-12-31 23:41:00", "1970-01-01 00:00:00"])
        delay = self.choice([0, 0, 0, 1, 5, 5, 15, 30, 35, 45, 60, 1440, 4000, -5, -30])
        event_time = arrival_time - timedelta(
            minutes=delay, microseconds=self.choice([0, 0, 0, 1, -1])
        )
        offset_tz = timezone(timedelta(minutes=self.choice([345, -210])))
        return self.choice(
            [
                event_time.replace(tzinfo=None).isoformat(" "),
                event_time.replace(tzinfo=None).isoformat() + "Z",
                event_time.astimezone(offset_tz).isoformat(),
            ]
        )

    def _damaged(self, record: dict, corruption_rate: float = 0.05) -> dict:
        """Randomly drop fields, alter their names or types, and occasionally add an extra field."""
        result = {}
        for name, value in record.items():
            if self.random() >= corruption_rate:
                result[name] = value
            elif self.random() < 0.5:
                result[self.choice([name.upper(), f"{name} ", f"x.{name}"])] = value
            elif name != "CreatedTime":
                result[name] = self.choice([str(value), 7, True, [1], {"k": 1}])
        if self.random() < corruption_rate:
            result["extra"] = self.choice([record, [record], None, 1.5])
        return result

    def _payload(self, record: dict) -> str | None:
        if self.random() < 0.06:
            return self.choice(NON_RECORD_PAYLOADS)
        text = json.dumps(self._damaged(record), ensure_ascii=self.random() < 0.5)
        return text[: self.randrange(len(text))] if self.random() < 0.04 else text

    def _invoice(self) -> dict:
        return {
            "invoice_id": self.choice(INVOICE_IDS),
            "customer_id": self.choice(CUSTOMERS),
            "amount": self.choice(AMOUNTS),
            "invoice_date": self.choice(3 * DATES + BAD_DATES),
            "due_date": self.choice(3 * DATES + BAD_DATES),
        }

    def _number_file(self, index: int) -> tuple:
        fields = CSV_FIELDS[: self.randint(5, len(CSV_FIELDS))]
        lines = [
            ",".join(self.choices(fields, k=self.choice([0, 1, 2, 2, 2, 2, 2, 3])))
            for _ in range(self.choice([0, 1, 12]))
        ]
        blank_lines = self.choice([[], ["", " "]])
        header = blank_lines + ["id,existing_column"] * self.choice([1, 1, 1, 1, 2])
        newline = self.choice(["\n", "\r\n"])
        content = (
            newline.join(header + lines) + self.choice(["", newline]) if index else ""
        )
        return (
            FILE_NAMES[index % len(FILE_NAMES)].format(index),
            self._arrival(),
            content,
        )

    def _invoice_file(self, index: int) -> tuple:
        items = [self._damaged(self._invoice()) for _ in range(self.randrange(6))]
        if index % 7 == 0:
            items.append(
                self.choice([None, 5, json.dumps(self._invoice()), [self._invoice()]])
            )
        text = json.dumps(items, indent=self.choice([None, 2]))
        if index % 9 == 0:
            text = self.choice(
                [text[:-1], text[: len(text) // 2], "", json.dumps(self._invoice())]
            )
        return f"invoices_{index}.json", self._arrival(), text

    def _invoice_message(self, offset: int) -> tuple:
        key = self.choice(CUSTOMERS)
        payload = self._payload(self._invoice())
        value = None if payload is None or self.random() < 0.1 else payload.encode()
        return (
            None if key is None else key.encode(),
            b"\x01\xff\xfe" if self.random() < 0.02 else value,
            self.choice(9 * ["invoices"] + ["invoices_test"]),
            self.choice([0, 0, 0, 1, 11]),
            offset,
            self._arrival(),
            0,
        )

    def _archived(self) -> tuple:
        value = self.choice(18 * [self._invoice()] + [None, {}])
        age = timedelta(
            days=self.choice([0, 6, 7, 29, 30, 70]), hours=self.choice([0, 1])
        )
        return self.choice(CUSTOMERS), value, "invoices", DAYS[-1] - age

    def _trade(self) -> tuple:
        arrival_time = self._arrival()
        trade = {
            "CreatedTime": self._created(arrival_time),
            "Type": self.choice(5 * ["BUY", "SELL"] + ["buy", "BUY ", "", None]),
            "Amount": self.choice(AMOUNTS),
            "BrokerCode": self.choice(CUSTOMERS),
        }
        key = (
            self.choice([None, ""]) if self.random() < 0.1 else str(self.randrange(150))
        )
        return key, self._payload(trade), arrival_time

    def _reading(self) -> tuple:
        arrival_time = self._arrival()
        value = self.choice(READINGS)
        reading = {"CreatedTime": self._created(arrival_time), "Reading": value}
        return self.choice(CUSTOMERS), self._payload(reading), arrival_time

    def _event(self) -> tuple:
        event_time = self.choice(9 * [self._arrival().replace(tzinfo=None)] + [None])
        event_type = self.choice(["purchase", "click", "Click", "view", None])
        return self.randrange(50), event_time, event_type, self.choice(AMOUNTS)
