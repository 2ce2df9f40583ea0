import json

from tests.compare import assert_rows_equal
from weirhouse.schemas import INVOICE_SCHEMA
from weirhouse.sources.files import explode_records, parse_strictly


def test_strict_parsing_ignores_field_order_and_case(frame):
    base_invoice = dict(
        zip(
            INVOICE_SCHEMA.names,
            ["i", "c", 1.5, "2025-01-01", "2025-02-01"],
            strict=True,
        )
    )
    accepted = {"whole": base_invoice, "nulls": dict.fromkeys(base_invoice)}
    rejected = {
        "quoted": base_invoice | {"amount": "1.5"},
        "numbered": base_invoice | {"invoice_id": 7},
    }
    files = [
        (name, json.dumps([dict(fields)]))
        for name, invoice in (accepted | rejected).items()
        for fields in (
            invoice.items(),
            reversed(invoice.items()),
            zip(map(str.upper, invoice), invoice.values()),
        )
    ]
    parsed_df = parse_strictly(
        frame(files, "file_name string, content string"), INVOICE_SCHEMA
    )
    expected_records = [
        (name, 1, *invoice.values()) for name, invoice in accepted.items()
    ]
    assert_rows_equal(explode_records(parsed_df), 3 * expected_records)
    reasons_df = parsed_df.select("file_name", "reason").dropna()
    assert_rows_equal(reasons_df, 3 * [(name, "wrong_type") for name in rejected])
