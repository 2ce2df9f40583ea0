"""Encode WARC records as gzip members and read the records that start in a byte range."""

import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_VERSION_PREFIX = b"WARC/1."
_DOUBLE_CRLF = b"\r\n\r\n"
_COMPRESSION_LEVEL = 3

_READ_BYTES = 1 << 20
_DECOMPRESS_CHUNK_BYTES = 1 << 14
# Maximum size of a stored (uncompressed) DEFLATE block.
_MAX_STORED_BLOCK_BYTES = 65_535


class WarcRecord(NamedTuple):
    """A parsed record with lowercase header names and its byte range in the file."""

    headers: dict[str, str]
    block: bytes
    start: int
    end: int


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as one gzip member. Header values must not contain line breaks."""
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        head + _DOUBLE_CRLF + block + _DOUBLE_CRLF, _COMPRESSION_LEVEL, _GZIP_WBITS
    )


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into headers and body, skipping the start line."""
    head, _, body = message.partition(_DOUBLE_CRLF)
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.strip().lower(): value.strip() for name, _, value in fields}, body


class WarcReader:
    """Reads a WARC file with one gzip member per record, starting from any byte offset."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer = memoryview(b"")
        self._buffer_start = 0

    def records(self, start: int, end: int) -> Iterator[WarcRecord]:
        """Yield the records that start in ``[start, end)``. Raise ``ValueError`` on corrupt data.

        Validation continues slightly past ``end``. The next split skips a record that is closely
        followed by corruption, which would otherwise cause silent data loss.
        """
        offset = self._first_record(start, end) if start else 0
        while offset is not None and offset < self._size:
            record = self._record_at(offset)
            if record is None or (offset >= end and not self._begins_chain(offset)):
                raise ValueError(
                    f"{self._name} is damaged at or soon after byte {offset}"
                )
            if offset >= end:
                return
            yield record
            offset = record.end

    def _first_record(self, start: int, end: int) -> int | None:
        for chunk_start in range(start, end, _DECOMPRESS_CHUNK_BYTES):
            scan_bytes = min(_DECOMPRESS_CHUNK_BYTES, end - chunk_start)
            chunk = bytes(self._read(chunk_start, scan_bytes + len(_GZIP_MAGIC) - 1))
            index = -1
            while (index := chunk.find(_GZIP_MAGIC, index + 1)) >= 0:
                if self._begins_chain(chunk_start + index):
                    return chunk_start + index
        return None

    def _begins_chain(self, offset: int) -> bool:
        """Check that valid records run from ``offset`` to EOF or for more than one stored block.

        The gzip magic bytes can occur by chance, and a payload may itself be an archive. Nested
        members only appear verbatim within one stored block, so they soon fail to parse.
        """
        lookahead_end = min(self._size, offset + _MAX_STORED_BLOCK_BYTES + 1)
        while offset < lookahead_end:
            if (record := self._record_at(offset)) is None:
                return False
            offset = record.end
        return True

    def _record_at(self, start: int) -> WarcRecord | None:
        """Return the record at ``start`` if its checksum, version line and length are valid."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        offset = start
        while not decompressor.eof:
            chunk = self._read(offset, _DECOMPRESS_CHUNK_BYTES)
            try:
                content += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _WARC_VERSION_PREFIX.startswith(
                content[: len(_WARC_VERSION_PREFIX)]
            ):
                return None
            offset += len(chunk)
        headers, body = split_message(bytes(content))
        block = body.removesuffix(_DOUBLE_CRLF)
        if (
            headers.get("content-length") != str(len(block))
            or "warc-type" not in headers
        ):
            return None
        return WarcRecord(headers, block, start, offset - len(decompressor.unused_data))

    def _read(self, offset: int, n_bytes: int) -> memoryview:
        n_bytes = min(n_bytes, self._size - offset)
        if not 0 <= offset - self._buffer_start <= len(self._buffer) - n_bytes:
            self._buffer, self._buffer_start = (
                memoryview(self._file.read_at(_READ_BYTES, offset)),
                offset,
            )
        return self._buffer[offset - self._buffer_start :][:n_bytes]
