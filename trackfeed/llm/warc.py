"""Read and write WARC 1.1 archives (ISO 28500) with one gzip member per record."""

from __future__ import annotations

import base64
import hashlib
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trackfeed.llm.arrays import Batches, iter_rows
from trackfeed.llm.corpus import deduplicate_by_key, stored
from trackfeed.operators.partitioning import shuffle_partition_count
from trackfeed.storage import make_folder, qualify_path, task_filesystem

ARCHIVE_BYTES = 2**30
SUFFIX = ".warc.gz"

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 2**20
_DECOMPRESS_CHUNK_BYTES = 2**13
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
_TARGET_URI = re.compile(rb"\r\nWARC-Target-URI: ?([^\r]*)", re.IGNORECASE)
_SPLIT_SCHEMA = "path string, archive string, due long, start long, end long"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "sha256": pa.binary(),
        "readable": pa.bool_(),
        "url": pa.string(),
        "content": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as response records, dated ``captured_at`` in UTC.

    Returns an index of ``page_id``, ``archive``, ``offset`` and ``length``. Each task writes its
    own partition and rolls over to a new file after ``archive_bytes``. Files are named after their
    first page and moved into place only when complete, so task retries are idempotent.

    Null HTML is written as empty, and a null URL omits the target URI header. Pages with a null id
    are dropped, and the rest are deduplicated by id, keeping the maximum HTML value. Other columns
    are ignored, and empty input produces an empty folder.
    """
    make_folder(pages.sparkSession, folder)
    write_partition = partial(
        _write_archives,
        folder=qualify_path(pages.sparkSession, folder),
        date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        archive_bytes=archive_bytes,
    )
    unique_pages = deduplicate_by_key(pages, "page_id", "html").selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(string(url)) AS url",
        "binary(coalesce(string(html), '')) AS html",
    )
    index_schema = "page_id long, archive string, offset long, length long"
    return stored(
        unique_pages.sortWithinPartitions("page_id").mapInArrow(
            write_partition, index_schema
        )
    )


def _response_record(page_id: int, url: str | None, html: bytes, date: str) -> bytes:
    block = _HTTP_HEADERS + _BLANK_LINE + html
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {date} {url}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub("[\x00-\x20]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1{header}".encode() + _BLANK_LINE + block + _BLANK_LINE


def _write_archives(
    batches: Batches, folder: str, date: str, archive_bytes: int
) -> Batches:
    filesystem, root = task_filesystem(folder)
    pages = iter_rows(batches)
    for first_page in pages:
        archive_name = f"pages-{first_page[0]}{SUFFIX}"
        index_rows = []
        temp_path = posixpath.join(root, f".{uuid.uuid4().hex}")
        with filesystem.open_output_stream(temp_path, None, _READ_BYTES) as file:
            for page in chain([first_page], pages):
                member = zlib.compress(_response_record(*page, date), 1, _GZIP)
                index_rows.append(
                    (page[0], archive_name, file.tell(), file.write(member))
                )
                if file.tell() >= archive_bytes:
                    break
        filesystem.move(temp_path, posixpath.join(root, archive_name))
        yield pa.record_batch(
            list(zip(*index_rows)), ["page_id", "archive", "offset", "length"]
        )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List each archive's ``path``, ``length`` and name relative to ``folder`` (``archive``)."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    relative_path = F.substr("path", F.lit(len(qualify_path(spark, folder)) + 2)).alias(
        "archive"
    )
    return reader.load(folder).select("path", relative_path, "length")


def read_warc(
    spark: SparkSession,
    folder: str,
    with_content: bool = True,
    split_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Read the records of all archives under ``folder``, streaming each file.

    Returns ``archive``, the ``offset``, ``length`` and ``sha256`` of the stored bytes, a
    ``readable`` flag, the target ``url`` and the record's ``content`` block. Corrupt data does not
    fail the read: the bytes up to the next valid record become one unreadable row, so an archive's
    rows always cover the whole file.

    Files of at least twice ``split_bytes`` are split across tasks, without changing the result.
    """
    schema = (
        _RECORD_SCHEMA
        if with_content
        else _RECORD_SCHEMA.remove(_RECORD_SCHEMA.get_field_index("content"))
    )

    def read_partition(batches: Batches) -> Batches:
        for split, reader in _open_splits(batches):
            split_records = _records(reader, split["start"], split["end"])
            records = (
                {"archive": split["archive"], **record} for record in split_records
            )
            while batch_rows := list(islice(records, 256)):
                yield pa.RecordBatch.from_pylist(batch_rows, schema)

    archives = list_archives(spark, folder)
    is_large = F.col("length") >= 2 * split_bytes
    splits = archives.where(~is_large).selectExpr(
        "path", "archive", "0L AS start", "length AS end"
    )
    if archives.where(is_large).count():
        splits = splits.unionByName(_plan_splits(archives.where(is_large), split_bytes))
    return _dealt_out(splits).mapInArrow(read_partition, from_arrow_schema(schema))


def _plan_splits(archives: DataFrame, split_bytes: int) -> DataFrame:
    """Compute ``start`` and ``end`` offsets for record-aligned splits of about ``split_bytes``.

    Each split tentatively starts at the first valid record in its byte range and is scanned to its
    nominal end, ``due``. A record containing a nested archive can produce a false boundary, so any
    split not starting at the previous split's end is rescanned from there until all are contiguous.
    """
    start_offsets = F.sequence(
        F.lit(0), F.col("length") - 1, F.lit(split_bytes).cast("long")
    )
    candidates = archives.select(
        "path", "archive", F.explode(start_offsets).alias("start")
    )
    candidates = candidates.withColumn("due", F.col("start") + split_bytes)
    splits = stored(
        _dealt_out(candidates).mapInArrow(_scan_split_boundaries, _SPLIT_SCHEMA)
    )
    previous_end = F.lag("end", 1, 0).over(Window.partitionBy("path").orderBy("due"))
    while True:
        with_previous_end = splits.withColumn("reached", previous_end)
        misaligned = with_previous_end.where("start <> reached").withColumn(
            "start", F.col("reached")
        )
        if misaligned.isEmpty():
            return splits.drop("due")
        realigned = _dealt_out(misaligned).mapInArrow(
            _scan_split_boundaries, _SPLIT_SCHEMA
        )
        splits = stored(
            with_previous_end.where("start = reached")
            .drop("reached")
            .unionByName(realigned)
        )


def _scan_split_boundaries(batches: Batches) -> Batches:
    for split, reader in _open_splits(batches):
        start = end = split["start"] and _find_next_member(reader, split["start"])
        while end < min(split["due"], reader.size):
            end = (
                member[0]
                if (member := _read_gzip_member(reader, end))
                else _find_next_member(reader, end + 1)
            )
        row = [
            split["path"],
            split["archive"],
            split["due"],
            start,
            _find_next_member(reader, end),
        ]
        yield pa.record_batch(
            [[v] for v in row], ["path", "archive", "due", "start", "end"]
        )


def _dealt_out(splits: DataFrame) -> DataFrame:
    return splits.repartition(shuffle_partition_count(splits), "path", "start")


def _open_splits(batches: Batches) -> Iterator[tuple[dict, _BufferedReader]]:
    for batch in batches:
        for split in batch.to_pylist():
            filesystem, path = task_filesystem(split["path"])
            with filesystem.open_input_file(path) as file:
                yield split, _BufferedReader(file)


class _BufferedReader:
    """Random-access file reader that serves small reads from a single read-ahead buffer."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.size = file.size()
        self._file, self._start, self._held = file, 0, b""

    def read(self, start: int, end: int) -> bytes:
        end = min(end, self.size)
        if start < self._start or end > self._start + len(self._held):
            self._start, self._held = start, self._file.read_at(_READ_BYTES, start)
        return self._held[start - self._start : end - self._start]

    def pieces(self, start: int, end: int) -> Iterator[bytes]:
        for offset in range(start, end, _DECOMPRESS_CHUNK_BYTES):
            yield self.read(offset, min(offset + _DECOMPRESS_CHUNK_BYTES, end))


def _records(reader: _BufferedReader, offset: int, stop: int) -> Iterator[dict]:
    while offset < min(stop, reader.size):
        if member := _read_gzip_member(reader, offset):
            end, (header, _, body) = member[0], member[1].partition(_BLANK_LINE)
            uri_match = _TARGET_URI.search(header)
            url = uri_match and uri_match[1].decode(errors="replace")
            record = {
                "readable": True,
                "url": url,
                "content": body.removesuffix(_BLANK_LINE),
            }
        else:
            end = _find_next_member(reader, offset + 1)
            record = {"readable": False}
        digest = hashlib.sha256()
        for chunk in reader.pieces(offset, end):
            digest.update(chunk)
        yield {
            "offset": offset,
            "length": end - offset,
            "sha256": digest.digest(),
            **record,
        }
        offset = end


def _read_gzip_member(reader: _BufferedReader, offset: int) -> tuple[int, bytes] | None:
    """Return (end offset, decompressed bytes) for the record at ``offset``, or None if invalid."""
    decompressor = zlib.decompressobj(_GZIP)
    parts = []
    for chunk in reader.pieces(offset, reader.size):
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            return None
        offset += len(chunk)
        if decompressor.eof:
            data = b"".join(parts)
            return (
                (offset - len(decompressor.unused_data), data)
                if data[:5] == b"WARC/"
                else None
            )
    return None


def _find_next_member(reader: _BufferedReader, start: int) -> int:
    """Return the offset of the first valid record at or after ``start``, else the file size."""
    for offset in range(start, reader.size, _DECOMPRESS_CHUNK_BYTES):
        chunk = reader.read(
            offset, offset + _DECOMPRESS_CHUNK_BYTES + len(_GZIP_MAGIC) - 1
        )
        for match in re.finditer(_GZIP_MAGIC, chunk):
            if _read_gzip_member(reader, offset + match.start()):
                return offset + match.start()
    return reader.size
