"""A content-addressed web archive: deduplicated payloads keyed by SHA-256, plus the exact record headers.

An archive is a directory with two Parquet tables. Joining them reconstructs the records byte for byte. Digests are
verified on write, by comparing the bytes of payloads that share a digest, and on read, by rehashing every payload.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carrel.llm.corpus import text_or_empty
from carrel.llm.warc import base32_sha1, header_block, warc_field, write_warc
from carrel.operators.joins import lookup
from carrel.sources.parquet import file_name, read_parquet
from carrel.sources.scratch import materialize, short_lived_shuffles

# Payloads are hash-partitioned by digest into this many subdirectories.
NUM_PAYLOAD_PARTITIONS = 4

_HEADERS, _PAYLOADS = "headers", "payloads"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _sha256(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _payload_partition(digest: Column) -> Column:
    return F.pmod(F.hash(digest), F.lit(NUM_PAYLOAD_PARTITIONS))


def _read_payloads(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema("sha256 binary, payload binary, shelf int").parquet(
        f"{location}/{file_name(_PAYLOADS)}"
    )


def _join_payloads(headers_df: DataFrame, payloads_df: DataFrame) -> DataFrame:
    digest = F.col("sha256")
    payload = F.col("payload")
    integrity_error = F.raise_error(
        F.concat(F.lit("The archive has no sound payload for "), F.hex(digest))
    )
    verified_payload = (
        F.when(digest.isNull(), F.lit(b""))
        .when(_sha256(payload) == digest, payload)
        .otherwise(integrity_error)
    )
    return (
        lookup(headers_df, payloads_df.drop("shelf"), "sha256")
        .withColumn("payload", verified_payload)
        .drop("sha256")
    )


class WebArchive:
    """Reader for the web archive stored at a given location."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.headers = read_parquet(spark, location, _HEADERS)
        self.payloads = _read_payloads(spark, location)

    def records(self) -> DataFrame:
        """Return the stored rows joined to their ``payload``. A missing or corrupt payload raises an error."""
        return _join_payloads(self.headers, self.payloads)

    def export(self, output_dir: str) -> None:
        """Write all ``records`` as WARC files, one payload partition at a time to limit the join's disk usage."""
        with short_lived_shuffles(self.headers.sparkSession):
            for partition in range(NUM_PAYLOAD_PARTITIONS):
                headers_df = self.headers.where(
                    _payload_partition(F.coalesce("sha256", "header")) == partition
                )
                write_warc(
                    _join_payloads(
                        headers_df, self.payloads.where(F.col("shelf") == partition)
                    ),
                    f"{output_dir}/{partition}",
                )


def _write_archive(
    headers_df: DataFrame, payloads_df: DataFrame, location: str
) -> WebArchive:
    """Write the deduplicated payloads first and the headers last, so any archive that can be opened is complete."""
    spark = headers_df.sparkSession
    deduplicated_df = payloads_df.distinct().withColumn(
        "sha256", _sha256(F.col("payload"))
    )
    with short_lived_shuffles(spark):
        partitioned_df = deduplicated_df.withColumn(
            "shelf", _payload_partition(F.col("sha256"))
        )
        partitioned_df.write.parquet(
            f"{location}/{file_name(_PAYLOADS)}",
            partitionBy="shelf",
            compression="zstd",
        )
    if (
        not _read_payloads(spark, location)
        .groupBy("sha256")
        .count()
        .where("count > 1")
        .isEmpty()
    ):
        raise ValueError(f"Different payloads in {location} have the same SHA-256")
    headers_df.write.parquet(f"{location}/{file_name(_HEADERS)}", compression="zstd")
    return WebArchive(spark, location)


def archive_records(records_df: DataFrame, location: str) -> WebArchive:
    """Archive records, such as those from ``warc.read_warc``, at a new location. Null payloads are treated as empty.

    ``file`` and ``position`` are preserved if present, so that the original files can be reconstructed.
    """
    payload = F.coalesce("payload", F.lit(b""))
    lineage_cols = [name for name in ("file", "position") if name in records_df.columns]
    headers_df = records_df.select(
        *lineage_cols, "header", _sha256(payload).alias("sha256")
    )
    return _write_archive(
        headers_df, records_df.select(payload.alias("payload")), location
    )


def _target_uri(url: Column) -> Column:
    """Percent-encode characters up to 0x20 to prevent header injection. An empty URL becomes ``about:blank``."""
    escaped = F.transform(
        F.split(url, ""),
        lambda char: F.when(
            F.ascii(char) <= 0x20, F.format_string("%%%02X", F.ascii(char))
        ).otherwise(char),
    )
    return (
        F.when(url == "", "about:blank")
        .when(url.rlike(r"[\x00-\x20]"), F.array_join(escaped, ""))
        .otherwise(url)
    )


def _record_id(*parts: Column) -> Column:
    """Build a name-based UUID, formatted as a URN."""
    digest = F.md5(F.concat_ws(" ", *parts))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _page_header(is_revisit: Column, date: Column) -> Column:
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    http_header = header_block("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("first.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(header_block("WARC/1.1", warc_fields), http_header).cast("binary")


def archive_pages(
    pages_df: DataFrame,
    location: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> WebArchive:
    """Archive one record per row at a new location, with the UTF-8 HTML as its payload and the id as ``Page-ID``.

    Among rows with identical payloads of at least ``min_revisit_bytes``, the row with the smallest id becomes the
    response and the rest, including duplicates of that row, become revisits of it. Null ids sort last, null HTML is
    treated as empty, a null URL becomes ``about:blank``, and empty input produces an empty archive.
    """
    date = F.lit(
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty(pages_df, html_col).cast("binary")
    uri = _target_uri(text_or_empty(pages_df, url_col))
    captures_df = materialize(
        pages_df.select(
            pages_df[id_col].alias("id"),
            uri.alias("uri"),
            _record_id(F.lit(location), date, F.monotonically_increasing_id()).alias(
                "record_id"
            ),
            F.length(payload).alias("size"),
            base32_sha1(payload).alias("sha1"),
            _sha256(payload).alias("sha256"),
        )
    )
    first_capture = F.min(
        F.struct(F.col("id").isNull().alias("unnamed"), "id", "record_id", "uri")
    ).alias("first")
    payload_groups_df = (
        captures_df.where(F.col("size") >= min_revisit_bytes)
        .groupBy("sha256")
        .agg(first_capture, F.count("*").alias("n"))
    )
    duplicate_groups_df = materialize(payload_groups_df.where("n > 1").drop("n"))
    is_revisit = F.coalesce(
        F.col("first.record_id") != F.col("record_id"), F.lit(False)
    )
    headers_df = lookup(captures_df, duplicate_groups_df, "sha256").select(
        _page_header(is_revisit, date).alias("header"),
        F.when(~is_revisit, F.col("sha256")).alias("sha256"),
    )
    return _write_archive(
        headers_df, pages_df.select(payload.alias("payload")), location
    )


def list_captures(records_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url`` for each
    response and revisit.

    Size and digest are computed from the payload. A revisit takes them from the response it references, whose page
    id is ``refers_to``. They are null if that response is not in the input.
    """
    header = F.col("header")
    payload = F.col("payload")
    metadata_df = materialize(
        records_df.select(
            warc_field(header, "Page-ID").try_cast("long").alias("page_id"),
            F.length(payload).cast("long").alias("payload_bytes"),
            base32_sha1(payload).alias("payload_digest"),
            warc_field(header, "WARC-Type").alias("record_type"),
            warc_field(header, "WARC-Target-URI").alias("url"),
            F.coalesce(
                warc_field(header, "WARC-Refers-To"),
                warc_field(header, "WARC-Record-ID"),
            ).alias("response"),
        )
    )
    responses_df = metadata_df.where(F.col("record_type") == "response")
    originals_df = responses_df.select(
        "response",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    revisits_df = metadata_df.where(F.col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    captures_df = responses_df.unionByName(
        lookup(revisits_df, originals_df, "response"), allowMissingColumns=True
    )
    return captures_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
