"""Read and write WARC 1.1 archives (ISO 28500) as DataFrames of records.

Each task streams one archive at a time, so archives can be any size. Python only handles record framing;
headers are built and parsed with Spark expressions.
"""

import io
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    concat,
    concat_ws,
    get,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    transform,
    when,
)

from tillstar.llm.ragged import Ragged
from tillstar.llm.tasks import SHARD_BYTES, Batches, Columns, map_batches
from tillstar.sources.blobs import create_blob, open_blob
from tillstar.sources.files import qualify_path, exists, make_folder, write_text_file

_RAW_RECORD_SCHEMA = "archive string, record_offset long, header string, http_header string, payload binary, damage string"
_GZIP_MAGIC = b"\x1f\x8b"
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24
_CONTENT_LENGTH = re.compile(rb"\ncontent-length:[ \t]*(\d+)[ \t\r]*\n")
_HTTP_CONTENT_TYPE = re.compile(rb"\ncontent-type:[ \t]*application/http")
_BLANK_LINE = re.compile(rb"\n\r?\n")
_FOLDED_LINE = re.compile(rb"\n[ \t]+")
_LINE_ENDS = re.compile(rb"[\r\n]*")


def record(fields: dict[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes, omitting null header fields."""
    lines = [concat(lit(f"{name}: "), value) for name, value in fields.items()]
    length_line = concat(lit("Content-Length: "), octet_length(block))
    header = concat_ws("\r\n", lit("WARC/1.1"), *lines, length_line, lit("\r\n"))
    return concat(header.cast("binary"), block, lit(b"\r\n\r\n"))


def write_records(df: DataFrame, folder: str, level: int = 3) -> None:
    """Write one ``.warc.gz`` per partition, compressing each record as a separate gzip member.

    Each column of ``df`` is a ``record``, and a row's records are written consecutively. Partitioning must
    be deterministic, because a retried task overwrites the previous attempt's archive.
    """
    spark = df.sparkSession
    if exists(spark, folder):
        raise FileExistsError(f"{folder} already exists")
    make_folder(spark, folder)
    archives = map_batches(
        df,
        partial(_write_archive, qualify_path(spark, folder), level),
        "archive string",
    )
    archives.write.format("noop").mode("overwrite").save()
    write_text_file(spark, f"{folder}/_SUCCESS", "")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder, returning one row per record.

    ``payload`` is the raw block without any HTTP header. ``headers`` holds the name/value pairs of the record
    header and ``fields`` holds those of a metadata block, with lowercase names.

    A truncated or corrupt archive yields its readable records followed by one row of type
    ``damaged`` with the error message in ``damage``. Other archives are unaffected.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true"
    )
    raw_records = map_batches(
        reader.load(folder).select("path"), _read_archives, _RAW_RECORD_SCHEMA
    )

    def get_header_values(name: str, column: str = "headers") -> Column:
        matching_fields = F.filter(column, lambda field: field["name"] == name)
        return transform(
            matching_fields, lambda field: btrim(field["value"], lit("<>"))
        )

    def get_header(name: str, column: str = "headers") -> Column:
        return get(get_header_values(name, column), 0)

    has_warc_fields = get_header("content-type").startswith("application/warc-fields")
    return raw_records.withColumns(
        {
            "headers": _parse_header_fields("header"),
            "http": _parse_header_fields("http_header"),
        }
    ).select(
        get_header("warc-record-id").alias("record_id"),
        when(col("damage").isNull(), lower(get_header("warc-type")))
        .otherwise("damaged")
        .alias("record_type"),
        get_header("warc-target-uri").alias("target_uri"),
        get_header("warc-date").try_cast("timestamp").alias("date"),
        get_header_values("warc-concurrent-to").alias("concurrent_to"),
        get_header("warc-refers-to").alias("refers_to"),
        "headers",
        regexp_extract("http_header", r"^HTTP/\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        get_header("content-type", "http").alias("media_type"),
        "http_header",
        when(
            has_warc_fields,
            _parse_header_fields(make_valid_utf8(col("payload").cast("string"))),
        ).alias("fields"),
        "payload",
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
        "archive",
        "record_offset",
        "damage",
    )


def _parse_header_fields(text: Column | str) -> Column:
    """Parse ``Name: value`` lines into an array of structs with lowercase names."""
    pairs = transform(split(text, "\n"), lambda line: split(line, ":", 2))
    return transform(
        F.filter(pairs, lambda pair: size(pair) == 2),
        lambda pair: struct(
            lower(pair[0]).alias("name"), btrim(pair[1], lit(" \t\r")).alias("value")
        ),
    )


def _write_archive(folder: str, level: int, batches: Batches) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    archive_path = f"{folder}/part-{TaskContext.get().partitionId():06d}.warc.gz"
    with create_blob(archive_path) as blob:
        for batch in chain([first_batch], batches):
            for records in zip(*map(Ragged.of_binary, batch.columns)):
                blob.write(
                    b"".join(
                        zlib.compress(content, level, wbits=31) for content in records
                    )
                )
    yield {"archive": [archive_path]}


def _read_archives(batches: Batches) -> Iterator[Columns]:
    column_names = [field.split()[0] for field in _RAW_RECORD_SCHEMA.split(", ")]
    rows, buffered_bytes = [], 0
    for archive_path in (
        path for batch in batches for path in batch["path"].to_pylist()
    ):
        for offset, header, block, error in _iter_warc_records(archive_path):
            http_header = None
            if _HTTP_CONTENT_TYPE.search(header.lower()):
                head, *body = _BLANK_LINE.split(block, maxsplit=1)
                http_header = head.rstrip().decode("latin-1")
                block = b"".join(body)
            rows.append(
                (
                    archive_path,
                    offset,
                    header.decode(errors="replace"),
                    http_header,
                    block,
                    error,
                )
            )
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= SHARD_BYTES:
                yield dict(zip(column_names, zip(*rows)))
                rows, buffered_bytes = [], 0
    if rows:
        yield dict(zip(column_names, zip(*rows)))


def _iter_warc_records(
    archive_path: str,
) -> Iterator[tuple[int, bytes, bytes, str | None]]:
    """Yield (uncompressed offset, header, block, None) per record, then an error entry if the archive is corrupt."""
    buffer, offset = bytearray(), 0
    try:
        for chunk in _iter_decompressed_chunks(archive_path):
            buffer += chunk
            while buffer and (parsed := _parse_next_record(buffer)):
                start, header, block, end = parsed
                yield offset + start, header, block, None
                del buffer[:end]
                offset += end
        if buffer.strip():
            raise EOFError("a record is cut short")
    except (EOFError, ValueError, zlib.error) as error:
        yield offset, b"", b"", str(error)


def _iter_decompressed_chunks(archive_path: str) -> Iterator[bytes]:
    """Yield an archive's bytes in chunks, decompressing member by member if it is gzipped."""
    with io.BufferedReader(open_blob(archive_path), 1 << 20) as file:
        chunks = iter(partial(file.read, _CHUNK_BYTES), b"")
        if not file.peek(2).startswith(_GZIP_MAGIC):
            yield from chunks
        decompressor = None
        for chunk in chunks:
            while chunk:
                decompressor = decompressor or zlib.decompressobj(wbits=31)
                yield decompressor.decompress(chunk)
                chunk, decompressor = decompressor.unused_data, (
                    None if decompressor.eof else decompressor
                )
        if decompressor:
            raise EOFError("a gzip member is cut short")


def _parse_next_record(buffer: bytearray) -> tuple[int, bytes, bytes, int] | None:
    """Return (start, header, block, end) for the first record in the buffer, or None if more bytes are needed."""
    start = _LINE_ENDS.match(buffer).end()
    if not b"WARC/".startswith(buffer[start : start + 5]):
        raise ValueError("a record does not start with a WARC version")
    blank_line = _BLANK_LINE.search(buffer, start, start + _MAX_HEADER_BYTES)
    if not blank_line:
        if len(buffer) > start + _MAX_HEADER_BYTES:
            raise ValueError("a record's header does not end")
        return None
    header = bytes(buffer[start : blank_line.end()])
    length_match = _CONTENT_LENGTH.search(header.lower())
    if not length_match:
        raise ValueError("a record has no Content-Length")
    end = blank_line.end() + int(length_match[1])
    if end > len(buffer):
        return None
    unfolded_header = _FOLDED_LINE.sub(b" ", header.replace(b"\r\n", b"\n"))
    return (
        start,
        unfolded_header,
        bytes(buffer[blank_line.end() : end]),
        _LINE_ENDS.match(buffer, end).end(),
    )
