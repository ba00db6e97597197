"""Write web pages to WARC files with payload deduplication, and read them back."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from vanewatch.llm import storage, warc_format
from vanewatch.llm.tasks import (
    SLICE_BYTES,
    Batches,
    chunk_by_size,
    map_batches,
    slice_batches,
    text_or_empty,
)
from vanewatch.operators.skew import LookupTable
from vanewatch.sources.files import Location

MANIFEST_SCHEMA = "file string, records long, bytes long"

# Record metadata, excluding the payload. Size and digest describe the full payload, even for a revisit record.
CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class ArchiveConfig:
    """Writer settings. Payloads of at least `least_revisit_bytes` are deduplicated; files roll over at `file_bytes`."""

    least_revisit_bytes: int = 1_000
    file_bytes: int = 64 * 1024 * 1024
    compression_level: int = 4


def write_archives(
    pages: DataFrame,
    folder: str,
    archiving: ArchiveConfig = ArchiveConfig(),
    fetched_at: str | None = None,
) -> DataFrame:
    """Write one record per row of `pages(page_id, url, html)` to a new `folder` and return its manifest.

    Among pages with the same payload, the one with the largest `page_id` becomes a response record and the rest become
    revisit records. Null ids sort lowest, and rows tied for the largest id are all responses. Null html is written as
    an empty payload and a null URL as `about:blank`. `fetched_at` names a timestamp column; missing timestamps default
    to the Unix epoch.
    """
    folder = storage.create_output_folder(pages.sparkSession, folder)
    seconds = F.zeroifnull(F.unix_seconds(fetched_at)) if fetched_at else F.lit(0)
    page_col = (
        F.struct("page_id", "url", seconds)
        .cast("struct<page_id long, url string, seconds long>")
        .alias("page")
    )
    payloads_df = pages.select(
        page_col, F.encode(text_or_empty("html"), "UTF-8").alias("payload")
    )
    payloads_df = payloads_df.withColumn("digest", F.sha2("payload", 256))

    large_payloads_df = payloads_df.where(
        F.length("payload") >= archiving.least_revisit_bytes
    )
    digest_groups_df = large_payloads_df.groupBy("digest").agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    )
    originals_lookup = LookupTable(
        digest_groups_df.where(F.col("copies") > 1).drop("copies")
    )
    original_col = F.when(
        ~F.col("page.page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    ).alias("original")
    records_df = originals_lookup.attach(
        payloads_df, ["digest"], "page", "left"
    ).select("page", "payload", original_col)
    return storage.commit_manifest(
        map_batches(
            records_df, partial(_write_files, folder, archiving), MANIFEST_SCHEMA
        ),
        folder,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records as the `CAPTURE_SCHEMA` columns plus `payload` (null for revisits). Fails on corrupt data."""
    folder, schema = Location(spark, folder).qualified(), CAPTURE_SCHEMA.append(
        pa.field("payload", pa.binary())
    )

    def read_partition(batches: Batches) -> Batches:
        file_names = (
            file_name for batch in batches for file_name in batch["file"].to_pylist()
        )
        records = (
            record
            for file_name in file_names
            for record in iter_captures(folder, file_name)
        )
        for chunk in chunk_by_size(
            records,
            lambda record: record["length"] + len(record["payload"] or b""),
            SLICE_BYTES,
        ):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    return map_batches(
        storage.read_manifest(spark, folder, MANIFEST_SCHEMA),
        read_partition,
        from_arrow_schema(schema),
    )


def iter_captures(folder: str, file_name: str) -> Iterator[dict]:
    """Yield one file's records as rows, verifying each payload against its digest. Runs inside a Spark task."""
    with storage.open_file(folder, file_name) as file:
        content = file.read()
    for record in warc_format.read_records(content):
        headers = record.headers
        if (record_type := headers["warc-type"]) not in ("response", "revisit"):
            continue
        http_headers, payload = warc_format.split_message(record.block)
        if (
            record_type == "response"
            and warc_format.compute_labelled_digest(payload)
            != headers["warc-payload-digest"]
        ):
            raise ValueError(
                f"the payload at offset {record.offset} of {file_name} does not match its digest"
            )
        page_id, refers_to = (
            headers.get(field) for field in ("warc-page-id", "warc-refers-to-page-id")
        )
        yield {
            "page_id": page_id and int(page_id),
            "url": headers["warc-target-uri"],
            "date": headers["warc-date"],
            "record_type": record_type,
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": (
                len(payload)
                if record_type == "response"
                else int(http_headers["content-length"])
            ),
            "payload_digest": warc_format.digest_to_hex(headers["warc-payload-digest"]),
            "file": file_name,
            "offset": record.offset,
            "length": record.length,
            "payload": payload if record_type == "response" else None,
        }


def _write_files(folder: str, archiving: ArchiveConfig, batches: Batches) -> Batches:
    rows = (
        row
        for batch_slice in slice_batches(batches, "payload")
        for row in batch_slice.to_pylist()
    )
    records = (_build_page_record(archiving.compression_level, **row) for row in rows)
    for file_records in chunk_by_size(records, len, archiving.file_bytes):
        file_name = f"{xxhash.xxh3_128_hexdigest(b''.join(map(xxhash.xxh3_128_digest, file_records)))}.warc.gz"
        content = b"".join(
            [
                _build_warcinfo_record(archiving.compression_level, file_name),
                *file_records,
            ]
        )
        storage.write_file(folder, file_name, content)
        yield pa.record_batch(
            {
                "file": [file_name],
                "records": [len(file_records)],
                "bytes": [len(content)],
            }
        )


def _build_warcinfo_record(level: int, file_name: str) -> bytes:
    """Build the `warcinfo` record that starts a file. Its timestamp is fixed so that task retries are idempotent."""
    record_id, _, date = _build_record_identity(
        file_name, page_id=None, url=None, seconds=0
    )
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Filename": file_name,
    }
    fields = b"software: vanewatch\r\nformat: WARC File Format 1.1\r\n"
    return warc_format.serialize_record(
        headers | {"Content-Type": "application/warc-fields"}, fields, level
    )


def _build_page_record(
    level: int, page: dict, payload: bytes, original: dict | None
) -> bytes:
    """Build a response or revisit record. A revisit omits the payload but keeps the HTTP headers with its length."""
    digest = warc_format.compute_labelled_digest(payload)
    record_id, uri, date = _build_record_identity(digest, **page)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields = ("WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date")
        headers.update(
            zip(fields, _build_record_identity(digest, **original), strict=True)
        )
        headers.update(
            {
                "WARC-Refers-To-Page-ID": original["page_id"],
                "WARC-Profile": _REVISIT_PROFILE,
            }
        )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    header_bytes = warc_format.serialize_headers("HTTP/1.1 200 OK", http_headers)
    return warc_format.serialize_record(
        headers, header_bytes if original else header_bytes + payload, level
    )


def _build_record_identity(
    digest: str, page_id: int | None, url: str | None, seconds: int
) -> tuple[str, str, str]:
    """Return a record's id, URI and date. They are deterministic, so a revisit can refer to another task's record."""
    uri = warc_format.encode_target_uri(url)
    date = (datetime(1970, 1, 1) + timedelta(seconds=seconds)).isoformat() + "Z"
    return (
        f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{uri} {date} {page_id} {digest}').urn}>",
        uri,
        date,
    )
