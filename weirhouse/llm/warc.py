"""WARC I/O: a writer that deduplicates payloads and a reader that splits large files.

Tasks access the archives through ``pyarrow.fs``, so they can be stored on a shared mount, HDFS or
an object store.
"""

import hashlib
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    sequence,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from weirhouse.llm.frames import (
    maybe_among,
    surely_not_among,
    text_or_empty,
    with_group_aggregates,
)
from weirhouse.llm.warc_records import (
    WarcReader,
    WarcRecord,
    encode_record,
    split_message,
)
from weirhouse.llm.workers import resolve_filesystem, prepare_workers
from weirhouse.storage import Folder, materialize

_MANIFEST = "manifest"
_FILES_SCHEMA = "name string, n_bytes long"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MAX_BATCH_BYTES = 8 << 20
_ROWS_PER_BATCH = 256

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id becomes the response record and the rest become revisit records. Ids are stored in the
    ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID`` headers. Files roll over at ``file_bytes``.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. Duplicate
    rows each get a record. A page with a null id is always a response and is never referenced.
    Pages are never split, empty input gives an empty manifest, and other columns are ignored.

    Each task attempt writes its own files. Only files from committed attempts are listed in the
    manifest, so a lost executor at worst leaves orphan files that ``read_warc`` ignores.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    normalised = pages.select(
        col("page_id").cast("long"),
        text_or_empty("url").cast("binary").alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    )
    resolved = _with_response_ids(normalised, min_revisit_bytes)

    target = Folder(spark, folder).make()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_files, target.uri, date, file_bytes)
    resolved.mapInArrow(write_partition, _FILES_SCHEMA).write.parquet(
        (target / _MANIFEST).path
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = 64 << 20
) -> DataFrame:
    """Read WARC files as one row per record, in splits of ``split_bytes``. No index is required.

    Reads the files in the folder's manifest or, if there is none, all ``*.warc.gz`` recursively.
    Columns are ``path``, ``offset``, ``record_type``, ``url``, ``headers`` (with lowercase keys),
    ``payload`` (the raw HTTP body, or the whole block for non-HTTP records) and ``payload_bytes``.
    Revisit records have a null payload and take their size from the HTTP ``Content-Length``. An
    empty folder returns no rows, and a corrupt archive fails the job.
    """
    prepare_workers(spark)
    files = _list_archives(Folder(spark, folder)).where(col("n_bytes") > 0)
    total_bytes = files.agg(F.sum("n_bytes")).first()[0] or 0
    bytes_per_task = max(split_bytes, _MAX_BATCH_BYTES)
    n_tasks = max(spark.sparkContext.defaultParallelism, total_bytes // bytes_per_task)
    step = lit(split_bytes).cast("long")
    split_offsets = sequence(lit(0).cast("long"), col("n_bytes") - 1, step)
    return (
        files.select("path", explode(split_offsets).alias("start"))
        .repartition(n_tasks)
        .mapInArrow(
            partial(_read_ranges, split_bytes), from_arrow_schema(_RECORD_SCHEMA)
        )
    )


def _with_response_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``response``, the id of the page that stores each row's payload (usually its own id).

    Duplicates are detected by digest alone. Only candidate revisits are shuffled for the join;
    all other pages are written by the tasks that read them.
    """
    is_eligible = (length("payload") >= min_revisit_bytes) & col("page_id").isNotNull()
    digest = unhex(sha2("payload", 256)).alias("digest")
    digests = materialize(
        pages.where(is_eligible).select("page_id", digest), "payload-digests"
    )
    resolved = with_group_aggregates(
        digests, ["digest"], "page_id", {"response": (F.max, "page_id")}
    )
    revisits = materialize(resolved.where("response != page_id").distinct(), "revisits")
    return (
        maybe_among(pages, revisits, "page_id")
        .select("*", digest)
        .join(revisits, ["page_id", "digest"], "left")
        .drop("digest")
        .unionByName(
            surely_not_among(pages, revisits, "page_id"), allowMissingColumns=True
        )
        .withColumn("response", coalesce("response", "page_id"))
    )


def _list_archives(folder: Folder) -> DataFrame:
    reader = folder.spark.read
    if (folder / _MANIFEST).exists():
        manifest = reader.schema(_FILES_SCHEMA).parquet((folder / _MANIFEST).path)
        return manifest.select(
            concat(lit(f"{folder.uri}/"), "name").alias("path"), "n_bytes"
        )
    reader = reader.format("binaryFile").options(pathGlobFilter="*.warc.gz")
    files = reader.load(folder.path, recursiveFileLookup=True)
    return files.select("path", col("length").alias("n_bytes"))


def _write_files(
    uri: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_filesystem(uri)
    records = (
        _encode_page(date, **page)
        for batch in batches
        for offset in range(0, len(batch), _ROWS_PER_BATCH)
        for page in batch.slice(offset, _ROWS_PER_BATCH).to_pylist()
    )
    for first_record in records:
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        with filesystem.open_output_stream(
            f"{root}/{name}", None, _MAX_BATCH_BYTES
        ) as file:
            n_bytes = file.write(first_record)
            while n_bytes < file_bytes and (record := next(records, None)):
                n_bytes += file.write(record)
        yield pa.record_batch({"name": [name], "n_bytes": [n_bytes]})


def _encode_page(
    date: str, page_id: int | None, url: bytes, payload: bytes, response: int | None
) -> bytes:
    digest = hashlib.sha1(payload).hexdigest()

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{date} {record_page_id} {digest}').urn}>"

    headers = {
        "WARC-Type": "response" if response == page_id else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["WARC-Page-ID"] = str(page_id)
    if response == page_id:
        return encode_record(headers, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(response),
        "WARC-Refers-To-Page-ID": str(response),
    }
    return encode_record(
        headers | revisit_headers, _HTTP_HEADER_TEMPLATE % len(payload)
    )


def _read_ranges(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        path, start = split["path"], split["start"]
        filesystem, fs_path = resolve_filesystem(path)
        with filesystem.open_input_file(fs_path) as file:
            for record in WarcReader(file, path).records(start, start + split_bytes):
                rows.append(_record_to_row(path, record))
                if (n_bytes := n_bytes + len(record.block) + 1024) >= _MAX_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: WarcRecord) -> dict:
    headers = record.headers
    http_headers = {}
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = split_message(payload)
    n_bytes = len(payload)
    if headers["warc-type"] == "revisit":
        content_length = http_headers.get("content-length", "")
        payload = None
        n_bytes = int(content_length) if content_length.isdecimal() else None
    return {
        "path": path,
        "offset": record.start,
        "record_type": headers["warc-type"],
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": n_bytes,
    }
