"""Write pages to web archives (WARC, ISO 28500) and parse their record boundaries."""

import re
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fjordtally.sources.files import list_files

MAX_RECORD_BYTES = 64 << 20

_PLAIN_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_RECORD_START = re.compile(re.escape(_PLAIN_MAGIC) + b"|" + _GZIP_MAGIC)
_CONTENT_LENGTH = re.compile(
    rb"\r\nContent-Length:[ \t]*([0-9]{1,18})[ \t]*\r\n", re.IGNORECASE
)
_MAX_HEADER_BYTES = 1 << 20
_INFLATE_CHUNK_BYTES = 1 << 14


def format_resource_record(
    record_key: Column, url: Column, html: Column, fetched_at: str
) -> Column:
    """Format a page as a WARC resource record. A null URL or HTML body is written as empty."""
    digest = F.md5(F.coalesce(record_key.cast("string"), F.lit("")))
    return F.concat_ws(
        "",
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"),
        F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"),
        F.lit(f">\r\nWARC-Date: {fetched_at}\r\nWARC-Target-URI: "),
        F.translate(url, "\r\n", ""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.coalesce(F.octet_length(html), F.lit(0)),
        F.lit("\r\n\r\n"),
        html,
        F.lit("\r\n\r\n"),
    )


def write_archives(pages: DataFrame, n_archives: int, fetched_at: str) -> DataFrame:
    """Hash-partition pages (``page_id``, ``url``, ``html``) into files (``archive``, ``content``).

    Records in a file are deduplicated and sorted by id. Choose ``n_archives`` so that each file
    fits in a task's memory. ``fetched_at`` is a timestamp such as ``2025-01-31T00:00:00Z``.
    """
    record = format_resource_record(
        F.col("page_id"), F.col("url"), F.col("html"), fetched_at
    )
    records = pages.select("page_id", record.alias("record"))
    file_name = F.format_string(
        "pages-%05d.warc", F.pmod(F.xxhash64("record"), F.lit(n_archives))
    )
    sorted_records = F.sort_array(F.collect_set(F.struct("page_id", "record")))
    content = F.concat_ws("", sorted_records["record"]).cast("binary")
    return records.groupBy(file_name.alias("archive")).agg(content.alias("content"))


def read_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """List each replica's .warc and .warc.gz files as ``replica``, ``archive``, ``file_path``."""

    def list_archives(replica: str, folder: str) -> DataFrame:
        files = list_files(spark, folder).where(
            F.col("file_path").rlike(r"\.warc(\.gz)?\z")
        )
        return files.select(F.lit(replica), "relative_path", "file_path")

    listings = (list_archives(replica, folder) for replica, folder in replicas.items())
    return reduce(DataFrame.union, listings).toDF("replica", "archive", "file_path")


def stream_records(
    stream: BinaryIO, window: int = MAX_RECORD_BYTES
) -> Iterator[tuple[int, memoryview, bool]]:
    """Run :func:`iter_record_ranges` over a file of any size, yielding offset, bytes and validity.

    At most two windows are buffered, so a record longer than ``window`` may be reported as invalid.
    """
    buffer, offset, at_eof = b"", 0, False
    while not at_eof:
        chunk = stream.read(window)
        buffer = buffer + chunk
        at_eof = not chunk
        consumed = 0
        for start, end, is_valid in iter_record_ranges(buffer):
            if not (is_valid or at_eof or len(buffer) - start > window):
                break
            yield offset + start, memoryview(buffer)[start:end], is_valid
            consumed = end
        buffer = buffer[consumed:]
        offset = offset + consumed


def iter_record_ranges(content: bytes) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(start, end, is_valid)`` for consecutive byte ranges that cover the whole file.

    A valid range is a plain record or a gzip member. An invalid range extends to the next possible
    record start, so corrupt framing in one record does not prevent reading later records.
    """
    start = 0
    while start < len(content):
        end = _find_record_end(content, start)
        if not (is_valid := end is not None):
            next_match = _RECORD_START.search(content, start + 1)
            end = next_match.start() if next_match else len(content)
        yield start, end, is_valid
        start = end


def _find_record_end(content: bytes, start: int) -> int | None:
    if content.startswith(_GZIP_MAGIC, start):
        return _find_gzip_member_end(content, start)
    if not content.startswith(_PLAIN_MAGIC, start):
        return None
    body_start = content.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES) + len(
        _BLANK_LINE
    )
    length_match = _CONTENT_LENGTH.search(content, start, body_start)
    if length_match and content.startswith(
        _BLANK_LINE, body_start + int(length_match[1])
    ):
        return body_start + int(length_match[1]) + len(_BLANK_LINE)
    return None


def _find_gzip_member_end(content: bytes, start: int) -> int | None:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    for offset in range(start, len(content), _INFLATE_CHUNK_BYTES):
        chunk = content[offset : offset + _INFLATE_CHUNK_BYTES]
        try:
            decompressor.decompress(chunk)
        except zlib.error:
            return None
        if decompressor.eof:
            return offset + len(chunk) - len(decompressor.unused_data)
    return None
