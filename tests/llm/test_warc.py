import gzip
import random
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from weirhouse.llm.warc import read_warc, write_warc
from weirhouse.llm.warc_records import WarcReader, encode_record

PAGES_SCHEMA = "page_id long, url string, html string"


def make_resource_record(block):
    return encode_record({"WARC-Type": "resource"}, block)


def read_blocks_by_range(data, split_bytes):
    reader = WarcReader(pa.BufferReader(data), "test")
    splits = (
        reader.records(start, start + split_bytes)
        for start in range(0, len(data), split_bytes)
    )
    return [record.block for records in splits for record in records]


@pytest.mark.parametrize("split_bytes", [2, 97, 20_000, 10**9])
def test_each_record_is_read_once_despite_embedded_gzip_members(split_bytes):
    # At compression level 0, gzip members embedded in a record appear verbatim in the file.
    random_bytes = random.Random(9).randbytes
    nested_records = make_resource_record(b"inner") + make_resource_record(b"inner too")
    ambiguous_block = (
        random_bytes(30_000)
        + b"\x1f\x8b\x08"
        + gzip.compress(b"no record")
        + nested_records
        + random_bytes(30_000)
    )
    blocks = [
        b"",
        b"WARC/1.1\r\n\r\n",
        ambiguous_block,
        random_bytes(40_000),
        ambiguous_block,
        b"last",
    ]
    data = b"".join(
        gzip.compress(gzip.decompress(make_resource_record(block)), 0)
        for block in blocks
    )
    assert nested_records in data and read_blocks_by_range(data, split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [700, 10**9])
@pytest.mark.parametrize("place", [5, 100_000, -5])
def test_corrupt_archive_raises(place, split_bytes):
    # The archive is corrupted on purpose.
    data = bytearray(
        b"".join(
            make_resource_record(random.Random(seed).randbytes(2000))
            for seed in range(100)
        )
    )
    data[place : place + 20 if place > 0 else None] = b""
    with pytest.raises(ValueError, match="damaged"):
        read_blocks_by_range(bytes(data), split_bytes)


def test_pages_round_trip_with_duplicates_as_revisits(spark, frame, tmp_path):
    duplicate_html, small_html = "é" * 500, "e" * 999
    htmls = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000),
        "\r\n\r\nWARC/1.1\r\n",
        small_html,
        small_html,
    ]
    rows = [(page_id, None, html) for page_id, html in enumerate(htmls)]
    rows += [
        (page_id, "http://a.example/é\r\nX: y", duplicate_html)
        for page_id in (-7, -7, 90, 90, None)
    ]
    output_dir = str(tmp_path / "a folder 100%")
    write_warc(
        with_conflicting_columns(frame(rows, PAGES_SCHEMA), "payload"),
        output_dir,
        file_bytes=2000,
    )
    # Simulate a partial file left by a failed task attempt.
    (tmp_path / "a folder 100%" / "part-lost.warc.gz").write_bytes(
        make_resource_record(b"stray")[:-3]
    )

    records = read_warc(spark, output_dir, split_bytes=333).collect()
    actual = Counter(
        (str(row.headers.get("warc-page-id")), row.payload) for row in records
    )
    assert actual == Counter(
        (str(page_id), None if page_id == -7 else (html or "").encode())
        for page_id, _, html in rows
    )
    revisit = next(row for row in records if row.record_type == "revisit")
    response = next(row for row in records if row.headers.get("warc-page-id") == "90")
    assert revisit.headers["warc-refers-to"] == response.headers["warc-record-id"]
    assert (revisit.payload_bytes, revisit.url) == (
        1000,
        "http://a.example/%C3%A9%0D%0AX:%20y",
    )


def test_distinct_page_sharing_id_with_revisit_is_not_deduplicated(
    spark, frame, tmp_path
):
    duplicate_html = generate_text(1, 400)
    unique_html = generate_text(2, 400)
    rows = [(page_id, None, duplicate_html) for page_id in range(500)] + [
        (1, None, unique_html),
        (1, None, ""),
    ]
    write_warc(frame(rows, PAGES_SCHEMA).repartition(3), str(tmp_path / "crawl"))
    records = read_warc(spark, str(tmp_path / "crawl")).collect()
    actual = Counter(
        (row.payload, row.headers.get("warc-refers-to-page-id")) for row in records
    )
    expected_responses = {
        (html.encode(), None): 1 for html in (duplicate_html, unique_html, "")
    }
    assert actual == {(None, "499"): 499, **expected_responses}


def test_reads_third_party_archives_without_manifest(spark, tmp_path):
    assert read_warc(spark, str(tmp_path)).isEmpty()
    (tmp_path / "a crawl").mkdir()
    (tmp_path / "a crawl" / "one.warc.gz").write_bytes(
        make_resource_record(b"a") + make_resource_record(b"b")
    )
    (tmp_path / "empty.warc.gz").touch()
    records = read_warc(spark, str(tmp_path), 10).collect()
    assert sorted(row.payload for row in records) == [b"a", b"b"]
