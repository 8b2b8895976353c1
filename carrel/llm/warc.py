"""Read and write WARC 1.1 records and files.

A DataFrame of records has two binary columns. ``header`` holds every byte before the payload: the WARC fields and, for
HTTP records, the status line and HTTP headers. ``payload`` holds the rest of the block.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.tasks import SLICE_BYTES, ship_package, iter_slices
from carrel.sources.folders import Folder

CRLF = "\r\n"
BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31
_FRAMING_FIELD_PATTERN = re.compile(
    rb"^(content-length|content-type):[ \t]*(\S+)", re.IGNORECASE | re.MULTILINE
)
_READ_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "header": pa.binary(),
        "payload": pa.binary(),
    }
)


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 digest in uppercase RFC 4648 base32, as WARC tools expect."""
    five_byte_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    digits = F.array_join(
        F.transform(
            five_byte_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
        ),
        "",
    )
    return F.translate(
        digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    )


def header_block(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header block from ``first_line``, the non-null fields and a terminating blank line."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(CRLF, F.lit(first_line), *lines, F.lit(CRLF))


def warc_field(header: Column, name: str) -> Column:
    """Extract the value of a WARC field, or null if it is missing."""
    fields = F.substring_index(header.cast("string"), 2 * CRLF, 1)
    return F.nullif(
        F.regexp_extract(fields, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r]*)", 1),
        F.lit(""),
    )


def parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield each record's header and payload. Records are length-delimited, so payloads may contain any bytes."""
    while first_line := stream.readline():
        if not first_line.strip():
            continue
        lines = [first_line]
        while lines[-1].strip():
            lines.append(stream.readline())
        header = b"".join(lines)
        framing = dict(_FRAMING_FIELD_PATTERN.findall(header.lower()))
        if (
            not first_line.startswith(b"WARC/")
            or not framing.get(b"content-length", b"").isdigit()
        ):
            raise ValueError(f"no record starts at {first_line[:40]!r}")
        block = stream.read(length := int(framing[b"content-length"]))
        if len(block) < length:
            raise ValueError("the last record is cut off")
        if framing.get(b"content-type", b"").startswith(b"application/http"):
            http_header, blank_line, block = block.partition(BLANK_LINE)
            header += http_header + blank_line
        yield header, block


def _parse_file(path: str, content: pa.Buffer) -> Iterator[pa.RecordBatch]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2).startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    rows, buffered_bytes = [], 0
    try:
        for position, (header, payload) in enumerate(parse_records(stream)):
            rows.append(
                {
                    "file": path,
                    "position": position,
                    "header": header,
                    "payload": payload,
                }
            )
            buffered_bytes += len(header) + len(payload)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)
                rows, buffered_bytes = [], 0
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"{path} is not a sound WARC file: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, _READ_SCHEMA)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield from _parse_file(path.as_py(), content.as_buffer())


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as records of ``file``, ``position``, ``header`` and ``payload``.

    Each task holds one raw file (at most 2 GB) in memory and decompresses it incrementally. Corrupt files raise errors.
    """
    ship_package(spark)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    schema = "file string, position long, header binary, payload binary"
    return files_df.select("path", "content").mapInArrow(_parse_files, schema)


def _compress_without_last_byte(records: pa.Array, compression_level: int) -> bytes:
    members = b"".join(
        zlib.compress(record, compression_level, _GZIP_WBITS)
        for record in records.to_pylist()
    )
    # The last byte is the high byte of the gzip size field. If it is nonzero (16 MiB or more), append an empty member.
    return (
        members + zlib.compress(b"", wbits=_GZIP_WBITS) if members[-1] else members
    )[:-1]


def write_warc(
    records_df: DataFrame,
    output_dir: str,
    compression_level: int = 3,
    packs_per_file: int = 256,
) -> None:
    """Write records to ``.warc.gz`` files in a new directory, with one gzip member per record.

    Records are batched into packs of about 1 MiB, or more if a single record is larger. Each task rolls over to a new
    file after ``packs_per_file`` packs, so files stay small enough for ``read_warc`` regardless of partition size.

    Output goes through Spark's text writer so that failed tasks leave no partial files on any file system. The writer
    appends a line separator to every pack, so the separator is set to the zero byte that ends a gzip member.
    """
    spark = records_df.sparkSession
    ship_package(spark)

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for row_slice in iter_slices(pc.binary_length(batch["record"])):
                yield pa.record_batch(
                    {
                        "pack": [
                            _compress_without_last_byte(
                                batch["record"][row_slice], compression_level
                            )
                        ]
                    }
                )

    record_bytes = F.concat(
        *(F.coalesce(part, F.lit(b"")) for part in ("header", "payload")),
        F.lit(BLANK_LINE),
    )
    packs_df = (
        records_df.select(record_bytes.alias("record"))
        .mapInArrow(compress_batches, "pack binary")
        .select(F.col("pack").cast("string"))
    )
    packs_df.write.option("maxRecordsPerFile", packs_per_file).text(
        output_dir, compression="none", lineSep="\0"
    )
    output_folder = Folder(spark, output_dir)
    for name in output_folder.names():
        if name.endswith(".txt"):
            output_folder.rename(name, name.removesuffix(".txt") + ".warc.gz")
