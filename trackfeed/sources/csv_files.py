"""Read and write folders of CSV files that each have their own header.

Files are read as rows of ``(file_name, csv_text)`` for :mod:`trackfeed.feeds.exports` to parse.
"""

from __future__ import annotations

import hashlib
import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackfeed.functions.times import to_utc_ntz
from trackfeed.operators.partitioning import shuffle_partition_count
from trackfeed.schemas import BINARY_FILE, BOOLEAN, LONG, STRING, build_schema
from trackfeed.storage import (
    create_local_dataframe,
    make_folder,
    qualify_path,
    task_filesystem,
    tasks_can_open,
    generate_unique_name,
)

CHUNK_BYTES = 4 * 2**20
_SCAN_BYTES = 2**16
_RANGE_PROBE_SCHEMA = build_schema(
    path=STRING, start=LONG, end=LONG, opens=BOOLEAN, stays=BOOLEAN
)
# Matches text in which every quoted field is closed. As in the parser, a quote opens a quoted
# field only at the start of the field and is a literal character anywhere else.
_BALANCED_QUOTES_RE = re.compile(rb'(?:[^"]++|(?<=[^,\r\n])"|"(?:[^"]++|"")*+")*+')
_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,\r\n]*+'
_HEADER_RE = re.compile(
    rb"(?:%b)?+[\r\n]*+%b(?:,%b)*+[\r\n]" % (BOM_UTF8, _FIELD_PATTERN, _FIELD_PATTERN)
)


def read_csv_texts(
    spark: SparkSession, folder: str, piece_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read a folder's UTF-8 files, including empty ones, as ``file_name`` and ``csv_text``.

    Files larger than ``piece_bytes`` are read in parallel as one row per chunk. Each chunk holds
    the header followed by complete records, so the chunks parse to the same records as the whole
    file. Files are not split on a filesystem that only Spark itself can access.
    """
    files_df = spark.read.format("binaryFile").load(folder)
    file_name = F.substring_index("path", "/", -1).alias("file_name")
    is_large = F.col("length") > piece_bytes
    texts_df = files_df.selectExpr("path", "string(content) AS csv_text")
    scanned_count, large_file_path = files_df.agg(
        F.count("*"), F.max(F.when(is_large, F.col("path")))
    ).first()
    if large_file_path and tasks_can_open(large_file_path):
        chunks_df = split_csv_files(
            files_df.filter(is_large).select("path", "length"), piece_bytes
        )
        texts_df = texts_df.filter(~is_large).unionByName(chunks_df)
    texts_df = texts_df.select(file_name, "csv_text")
    # Spark lists zero-byte files but returns no rows for them.
    if len(input_paths := files_df.inputFiles()) > scanned_count:
        names = [
            {"file_name": unquote(path.rpartition("/")[2])} for path in input_paths
        ]
        empty_files_df = create_local_dataframe(
            spark, names, build_schema(file_name=STRING)
        ).exceptAll(files_df.select(file_name))
        texts_df = texts_df.unionByName(
            empty_files_df.withColumn("csv_text", F.lit(""))
        )
    return texts_df


def read_csv_stream(
    spark: SparkSession, folder: str, piece_bytes: int = CHUNK_BYTES, **options: str
) -> DataFrame:
    """Stream the files landing in a folder, one row per file, with a path hash as ``file_id``.

    Files larger than ``piece_bytes`` have a null ``csv_text``, unless only Spark itself can access
    the filesystem. :func:`compute_file_digests` and :func:`load_file_texts` read those files
    using their ``path`` and ``length``.
    """
    reader = (
        spark.readStream.format("binaryFile").schema(BINARY_FILE).options(**options)
    )
    files_df = reader.load(folder).select(
        F.xxhash64("path").alias("file_id"),
        F.substring_index("path", "/", -1).alias("file_name"),
        to_utc_ntz("modificationTime").alias("landed_at"),
        F.expr("string(content) AS csv_text"),
        "path",
        "length",
    )
    if not tasks_can_open(qualify_path(spark, folder)):
        return files_df
    is_large = F.col("length") > piece_bytes
    deferred_df = files_df.filter(is_large).drop("csv_text")
    return files_df.filter(~is_large).unionByName(deferred_df, allowMissingColumns=True)


def compute_file_digests(files_df: DataFrame) -> DataFrame:
    """Return each file's ``file_id``, ``landed_at`` and SHA-256 ``digest``."""
    loaded_df, deferred_df = _split_by_text_presence(files_df)
    digests_df = loaded_df.select(
        "file_id", "landed_at", F.sha2("csv_text", 256).alias("digest")
    )
    if deferred_df is None:
        return digests_df
    repartitioned_df = deferred_df.repartition(
        shuffle_partition_count(files_df), "path"
    )
    return digests_df.union(
        repartitioned_df.mapInArrow(_digest_files, digests_df.schema)
    )


def load_file_texts(files_df: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Return ``file_id`` and ``csv_text``, reading files not yet loaded as one row per chunk."""
    loaded_df, deferred_df = _split_by_text_presence(files_df)
    texts_df = loaded_df.select("file_id", "csv_text")
    if deferred_df is None:
        return texts_df
    return texts_df.union(
        split_csv_files(deferred_df, piece_bytes).select(F.xxhash64("path"), "csv_text")
    )


def _split_by_text_presence(files_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    if "path" not in files_df.columns:
        return files_df, None
    return files_df.filter("csv_text IS NOT NULL"), files_df.filter("csv_text IS NULL")


def _digest_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, file in _iter_open_files(batches):
        digest = hashlib.sha256()
        while block := file.read(CHUNK_BYTES):
            digest.update(block)
        values = [row["file_id"], row["landed_at"], digest.hexdigest()]
        yield pa.record_batch(
            [[value] for value in values], ["file_id", "landed_at", "digest"]
        )


def write_csv_texts(texts_df: DataFrame, folder: str) -> None:
    """Write each row's ``csv_text`` byte for byte to a file named ``file_name`` in ``folder``."""
    make_folder(texts_df.sparkSession, folder)
    location = qualify_path(texts_df.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = task_filesystem(location)
        for batch in batches:
            for file_name, text in zip(
                batch["file_name"].to_pylist(), batch["csv_text"]
            ):
                if "/" in file_name:
                    raise ValueError(f"{file_name!r} is not a plain file name")
                # Readers skip dot-prefixed files, so a failed task never exposes a partial file.
                temp_path = f"{path}/.{generate_unique_name('landing')}"
                with filesystem.open_output_stream(temp_path, compression=None) as file:
                    file.write(text.as_buffer())
                filesystem.move(temp_path, f"{path}/{file_name}")
            yield batch.select(["file_name"])

    written_df = texts_df.select("file_name", "csv_text").mapInArrow(
        write_files, "file_name string"
    )
    written_df.write.format("noop").mode("append").save()


def split_csv_files(files_df: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split files (``path``, ``length``) at record boundaries without shuffling their content.

    A line break ends a record only outside quotes, so this takes two passes. The first computes
    each line-aligned byte range's ending quote state for both possible starting states. Chaining
    those results gives the second pass the actual quote state at each range's start and end.
    """
    start_offsets = F.sequence(
        F.lit(0), F.col("length") - 1, F.lit(piece_bytes).cast(LONG)
    )
    num_partitions = shuffle_partition_count(files_df)
    # Assign each file's ranges round-robin; hash partitioning a few large ranges leaves tasks idle.
    partition_id = F.expr(
        f"int(pmod(hash(path) + start DIV {piece_bytes}, {num_partitions}))"
    )
    # A range whose ending quote state is independent of its starting state begins a new chain.
    # Every other range either preserves or toggles the state.
    file_window = Window.partitionBy("path").orderBy("start", "end")
    chain_window = Window.partitionBy("path", "chain").orderBy("start", "end")
    return (
        files_df.select("path", F.explode(start_offsets).alias("start"))
        .withColumn("end", F.col("start") + piece_bytes)
        .repartitionById(num_partitions, partition_id)
        .mapInArrow(_probe_ranges, _RANGE_PROBE_SCHEMA)
        .withColumn(
            "chain", F.count_if(F.col("opens") == F.col("stays")).over(file_window)
        )
        .withColumn("ends_quoted", F.count_if("opens").over(chain_window) % 2 == 1)
        .withColumn("starts_quoted", F.lag("ends_quoted", 1, False).over(file_window))
        .repartitionById(num_partitions, partition_id)
        .mapInArrow(_read_chunks, "path string, csv_text binary")
        .withColumn("csv_text", F.col("csv_text").cast(STRING))
    )


def _probe_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Align each byte range to line boundaries and check whether it ends inside quotes.

    ``opens`` is the result if the range starts outside quotes, and ``stays`` if it starts inside.
    """
    for chunk, file in _iter_open_files(batches):
        start = _find_line_start(file, chunk["start"])
        end = _find_line_start(file, chunk["end"])
        lines = file.read_at(end - start, start)
        lines = lines if start else lines.removeprefix(BOM_UTF8)
        values = [
            chunk["path"],
            start,
            end,
            _ends_in_quotes(lines, False),
            _ends_in_quotes(lines, True),
        ]
        yield pa.record_batch([[value] for value in values], _RANGE_PROBE_SCHEMA.names)


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk, file in _iter_open_files(batches):
        header_end = _find_header_end(file)
        start = max(
            _find_record_start(file, chunk["start"], chunk["starts_quoted"]), header_end
        )
        end = max(
            _find_record_start(file, chunk["end"], chunk["ends_quoted"]), header_end
        )
        text = file.read_at(header_end, 0) + file.read_at(end - start, start)
        yield pa.record_batch({"path": [chunk["path"]], "csv_text": [text]})


def _iter_open_files(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.NativeFile]]:
    for batch in batches:
        for row in batch.to_pylist():
            filesystem, path = task_filesystem(row["path"])
            with filesystem.open_input_file(path) as file:
                yield row, file


def _ends_in_quotes(lines: bytes, starts_quoted: bool) -> bool:
    return not _BALANCED_QUOTES_RE.fullmatch(b'"' + lines if starts_quoted else lines)


def _iter_lines(file: pa.NativeFile, position: int) -> Iterator[bytes]:
    parts = []
    for offset in range(position, file.size(), _SCAN_BYTES):
        *terminated_parts, remainder = file.read_at(_SCAN_BYTES, offset).split(b"\n")
        for part in terminated_parts:
            yield b"".join([*parts, part, b"\n"])
            parts = []
        parts.append(remainder)
    yield b"".join(parts)


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line starting at or after ``position``, or the file size."""
    return position and min(
        position - 1 + len(next(_iter_lines(file, position - 1))), file.size()
    )


def _find_record_start(file: pa.NativeFile, line_start: int, in_quotes: bool) -> int:
    """Return the first line start outside quotes at or after ``line_start``, or the file size."""
    lines = _iter_lines(file, line_start)
    while in_quotes and (line := next(lines, b"")):
        line_start = line_start + len(line)
        in_quotes = _ends_in_quotes(line, True)
    return line_start


def _find_header_end(file: pa.NativeFile) -> int:
    size = _SCAN_BYTES
    while (
        not (header := _HEADER_RE.match(file.read_at(size, 0))) and size < file.size()
    ):
        size *= 2
    return header.end() if header else file.size()
