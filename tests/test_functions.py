"""Tests for column expressions, using synthetic and often deliberately malformed input."""

import json
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import array, col, lit, struct, to_json
from pyspark.sql.types import DoubleType, LongType

from tests.compare import assert_rows_equal
from weirhouse.functions.json import (
    format_record,
    parse_record,
    utf8_text,
    validate_record,
)
from weirhouse.functions.numbers import (
    amount_if,
    checked_multiply,
    parse_as,
    to_hundredths,
    get_type_name,
    infer_type_rank,
)
from weirhouse.functions.times import (
    QUARTER_HOUR,
    floor_timestamp,
    parse_date,
    parse_timestamp,
    utc_day,
)
from weirhouse.schemas import INVOICE_SCHEMA, SENSOR_SCHEMA
from weirhouse.session import overridden

GIVEN = "given"


def decode_record(text, schema):
    return validate_record(parse_record(text, schema), schema)


@pytest.fixture
def check(frame):
    """Assert that a single-column expression maps each key of ``cases`` to its expected value."""

    def assert_cases(expression, cases: dict, input_type: str = "string") -> None:
        df = frame([(value,) for value in cases], f"{GIVEN} {input_type}")
        assert_rows_equal(df.select(GIVEN, expression(col(GIVEN))), list(cases.items()))

    return assert_cases


def test_only_blank_payloads_decode_to_null(check):
    blank = [None, "", " \n"]
    malformed = ["plain", "[]", '{"amount": 1', "{}", "null"]
    cases = dict.fromkeys(blank, True) | dict.fromkeys(malformed, False)
    check(lambda text: decode_record(text, INVOICE_SCHEMA).isNull(), cases)


def test_invalid_field_does_not_affect_other_fields(check):
    def extract_id_and_amount(text):
        record = decode_record(text, INVOICE_SCHEMA)
        return to_json(array(record["invoice_id"], record["amount"].cast("string")))

    cases = {
        '{"amount": "1.5", "invoice_id": "a"}': '["a",null]',
        '{"invoice_id": 7, "amount": 2}': '["7","2.0"]',
        '{"Invoice_ID": "a", "amount": 2, "extra": {"invoice_id": "b"}}': '[null,"2.0"]',
        '{"invoice_id": "a", "amount": 2': "[null,null]",
        '[{"invoice_id": "a", "amount": 2}]': "[null,null]",
        '{"invoice_id": "a", "due_date": {"e"}': "[null,null]",
        '{"due_date": "e\t, "amount": 2}': "[null,null]",
    }
    check(extract_id_and_amount, cases)


def test_payload_timestamps_without_offset_default_to_utc(check):
    timestamps = {
        "2025-04-05 12:00:00": datetime(2025, 4, 5, 12),
        "2025-04-05T12:00:00.000001Z": datetime(2025, 4, 5, 12, 0, 0, 1),
        "2025-04-05T12:00:00+05:45": datetime(2025, 4, 5, 6, 15),
        "2025-02-30 12:00:00": None,
        "05/04/2025 12:00:00": None,
        "2025-04-05 12:00:00.9999999999": datetime(2025, 4, 5, 12, 0, 0, 999999),
        **dict.fromkeys(["now", "12:30:00", "2025", "2025-04-05", 1741000000000]),
        **dict.fromkeys(
            [" 2025-04-05 12:00:00", "2025-4-5 12:00:00", "2025-04-05 24:00:00"]
        ),
    }
    cases = {
        json.dumps({"CreatedTime": text}): timestamp
        for text, timestamp in timestamps.items()
    }
    check(lambda text: decode_record(text, SENSOR_SCHEMA)["CreatedTime"], cases)


def test_record_round_trips_through_json(frame):
    invoices = [
        ('q"\\\n', " \U0001f600 ", 0.1 + 0.2, "", None),
        (None, None, None, None, "x"),
    ]
    json_df = frame(invoices, INVOICE_SCHEMA).select(
        format_record(struct("*")).alias("text")
    )
    assert all(
        list(json.loads(row.text)) == INVOICE_SCHEMA.names for row in json_df.collect()
    )
    parsed_df = json_df.select(
        decode_record(col("text"), INVOICE_SCHEMA).alias("record")
    )
    assert_rows_equal(parsed_df.select("record.*"), invoices)


def test_invalid_utf8_decodes_to_replacement_character(check):
    check(utf8_text, {"é".encode(): "é", b"a\xff": "a�", None: None}, "binary")


def test_numeric_parsing_accepts_only_plain_ascii_numbers(check):
    invalid_cases = dict.fromkeys(["", "1.", "1d", "0x1", "٣", "1\n", None])
    integer_cases = {"+3": 3, "-007": -7, "1.5": None, str(2**63): None}
    check(lambda text: parse_as(text, LongType()), integer_cases | invalid_cases)
    check(
        lambda text: parse_as(text, DoubleType()),
        {"-1.5": -1.5, str(2**63): 2.0**63} | invalid_cases,
    )


def test_type_inference_selects_narrowest_type(check):
    cases = {
        str(-(2**31)): "int",
        str(2**31): "bigint",
        str(2**63): "double",
        "1.0": "double",
        "n/a": "string",
        None: "string",
    }
    check(lambda text: get_type_name(infer_type_rank(text)), cases)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_multiply_raises_on_overflow(spark, check, ansi):
    with overridden(spark, {"spark.sql.ansi.enabled": ansi}):
        check(
            lambda value: checked_multiply(value, 2),
            {-(2**62): -(2**63), None: None},
            "bigint",
        )
        with pytest.raises(SparkRuntimeException, match="overflows"):
            spark.range(2**62, 2**62 + 1).select(
                checked_multiply(col("id"), 2)
            ).collect()


def test_rounds_half_up_despite_floating_point_error(check):
    cases = {
        22.005 - 1e-12: 22.01,
        -0.125: -0.13,
        0.0049: 0.0,
        1e300: 1e300,
        None: None,
    }
    check(to_hundredths, cases, "double")


def test_amount_if_requires_exact_label_match(check):
    cases = {"BUY": 5.0, "buy": 0.0, "BUY ": 0.0, None: 0.0}
    check(lambda label: amount_if(label, "BUY", lit(5.0)), cases)


def test_interval_and_day_flooring_handle_pre_epoch_timestamps(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999999)
    interval_cases = {pre_epoch: datetime(1969, 12, 31, 23, 45), None: None}
    check(lambda time: floor_timestamp(time, QUARTER_HOUR), interval_cases, "timestamp")
    day_cases = {
        pre_epoch: date(1969, 12, 31),
        datetime(2025, 4, 5, 23, 59): date(2025, 4, 5),
    }
    check(utc_day, day_cases, "timestamp")


def test_parse_date_requires_exact_format_and_valid_date(check):
    invalid_cases = dict.fromkeys(
        ["2025-02-29", "2025-4-7", "2025-04-07 ", "2025-04-07T00", "2025", ""]
    )
    check(parse_date, {"2024-02-29": date(2024, 2, 29)} | invalid_cases)


def test_parse_timestamp_with_pattern_returns_utc_or_null(check):
    cases = {
        "05.04.2025 12:01": datetime(2025, 4, 5, 12, 1),
        "31.04.2025 12:01": None,
        None: None,
    }
    cases |= dict.fromkeys(
        ["5.04.2025 12:01", "05.04.+20255 12:01", "05.04.0000 12:01"]
    )
    check(lambda text: parse_timestamp(text, "dd.MM.yyyy HH:mm"), cases)
