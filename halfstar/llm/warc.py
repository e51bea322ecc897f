"""Read and write WARC files, deduplicate payloads into revisit records, and resolve revisits.

Deduplication never shuffles payloads. Only headers are grouped by payload digest to identify the
duplicate records in each archive, which a single task then streams into a new file.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, min_by, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from halfstar.llm.batches import SLICE_SIZE, limit_arrow_batch_size, sanitize_text
from halfstar.llm.warc_format import (
    IDENTICAL_PAYLOAD_PROFILE,
    PAGE_ID,
    Record,
    digest,
    read_file,
    write_file,
)
from halfstar.operators.lookup import Lookup
from halfstar.storage.files import FileSystem
from halfstar.storage.scratch import materialise

HTTP_RESPONSE = "application/http;msgtype=response"
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    captured_at: datetime | None = None,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> int:
    """Write one response record per page to a new directory and return the record count.

    Each partition becomes one `.warc.gz` file without a shuffle; empty input writes no files. Null
    HTML becomes an empty payload, a null or empty URL becomes `about:blank`, and a null id is
    omitted from the headers. Whitespace, control and non-ASCII characters in URLs are
    percent-encoded. Pages are never truncated, and duplicate rows each get a record. Other columns
    are ignored.
    """
    output_dir, date = FileSystem(pages.sparkSession, output_dir).create_folder(
        output_dir
    ), _format_warc_date(captured_at)
    limit_arrow_batch_size(pages.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        if (first_row := next(rows, None)) is None:
            return
        path = f"{output_dir}/pages-{TaskContext.get().partitionId():06d}.warc.gz"
        records = (
            _build_response_record(
                f"{path} {position}", date, *(value.as_py() for value in row)
            )
            for position, row in enumerate(chain([first_row], rows))
        )
        yield pa.record_batch({"n": [write_file(path, records, date)]})

    columns = (
        col(key).cast("bigint"),
        sanitize_text(url),
        sanitize_text(html).cast("binary"),
    )
    return _sum_counts(
        pages.select(*columns)
        .toDF("id", "url", "html")
        .mapInArrow(write_partition, "n BIGINT")
    )


def read_archives(
    spark: SparkSession, input_dir: str, *, payloads: bool = True
) -> DataFrame:
    """Read a directory's `.warc` and `.warc.gz` files into one `RECORD_SCHEMA` row per record.

    A response's digest and size are computed from its payload. A revisit uses its declared digest
    and has no size or payload until `resolve_revisits`. Digests are base32 SHA-1 without the
    algorithm prefix. Files are streamed, and a malformed file fails the job.
    """
    schema = RECORD_SCHEMA if payloads else RECORD_SCHEMA.remove(len(RECORD_SCHEMA) - 1)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (path for batch in batches for path in batch["file"].to_pylist()):
            rows = (
                _row(file, *indexed_record)
                for indexed_record in enumerate(read_file(file))
            )
            yield from (
                pa.RecordBatch.from_pylist(batch_rows, schema)
                for batch_rows in _iter_batches(rows)
            )

    return _list_archive_files(spark, input_dir).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def deduplicate_archives(
    spark: SparkSession, input_dir: str, output_dir: str, *, min_bytes: int = 0
) -> int:
    """Copy archives to a new directory, deduplicating payloads, and return the record count.

    Among responses sharing a payload of at least `min_bytes`, the one with the smallest page id is
    kept; ties and null ids are ordered by date, file and position. The rest, along with existing
    revisits of that payload, become revisit records with new headers that refer to it. All other
    records are copied.
    """
    headers_df = materialise(read_archives(spark, input_dir, payloads=False))
    duplicates_df = (
        _build_originals_lookup(
            headers_df,
            ["file", "position", "record_id", "url", "date", "payload_bytes"],
        )
        .join(headers_df, "original", how="inner")
        .where(col("original.payload_bytes") >= min_bytes)
        .where("file != original.file OR position != original.position")
        .select("file", "position", "payload_digest", "original")
    )
    output_dir, date = FileSystem(spark, output_dir).create_folder(
        output_dir
    ), _format_warc_date(None)

    def rewrite_archive(replacements: pa.Table) -> pa.Table:
        file = replacements["file"][0].as_py()
        by_position = {row["position"]: row for row in replacements.to_pylist()}
        records = (
            (
                _build_revisit_record(record, by_position[position])
                if position in by_position
                else record
            )
            for position, record in enumerate(read_file(file))
            if position or record.lookup().get("warc-type") != "warcinfo"
        )
        filename = file.rpartition("/")[2]
        filename = filename if filename.endswith(".gz") else f"{filename}.warc.gz"
        return pa.table({"n": [write_file(f"{output_dir}/{filename}", records, date)]})

    # The replacement rows are tiny but the files are large, so scale partitions by file count.
    files_df = _list_archive_files(spark, input_dir)
    replacements_df = duplicates_df.unionByName(files_df, allowMissingColumns=True)
    by_file = replacements_df.repartition(max(1, 2 * files_df.count()), "file").groupBy(
        "file"
    )
    return _sum_counts(by_file.applyInArrow(rewrite_archive, "n BIGINT"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the responses and revisits from `read_archives`, each with its full payload size.

    Each revisit is joined to its original response on payload digest. It takes that response's
    payload, if payloads were read, and its page id as `refers_to`; these stay null for unmatched
    revisits. `records` is read twice, so materialise it first.

    If several responses share a digest, the one with the smallest page id is used, with ties going
    to the earliest. Duplicate records are preserved, empty input yields empty output, and payloads
    may be of any size.
    """
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    revisits_df = records.where("record_type = 'revisit'")
    resolved_df = _build_originals_lookup(records, ["page_id", *payload_columns]).join(
        revisits_df, "original"
    )
    original_columns = {name: col("original")[name] for name in payload_columns}
    resolved_df = resolved_df.withColumns(
        original_columns | {"refers_to": col("original.page_id")}
    )
    responses_df = records.where("record_type = 'response'").withColumn(
        "refers_to", lit(None)
    )
    return responses_df.unionByName(resolved_df.drop("original"))


def _build_originals_lookup(records: DataFrame, columns: Sequence[str]) -> Lookup:
    """Map each duplicated payload digest to an `original` struct built from its first response."""
    sort_key = struct(isnull("page_id"), "page_id", "date", "file", "position")
    first_response = min_by(
        struct(*columns), when(col("record_type") == "response", sort_key)
    )
    by_digest = records.where("payload_digest IS NOT NULL").groupBy("payload_digest")
    originals_df = by_digest.agg(
        count("*").alias("n"), first_response.alias("original")
    ).where("n > 1")
    return Lookup.store(originals_df, ["payload_digest"]).shuffled()


def _list_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(input_dir).selectExpr("path AS file")


def _sum_counts(counts_df: DataFrame) -> int:
    return counts_df.agg(F.sum("n")).collect()[0][0] or 0


def _format_warc_date(timestamp: datetime | None) -> str:
    return (
        (timestamp or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )


def _build_response_record(
    name: str, date: str, page_id: int | None, url: str, payload: bytes
) -> Record:
    fields = {
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        PAGE_ID: page_id,
        "WARC-Payload-Digest": digest(payload),
        "Content-Type": HTTP_RESPONSE,
    }
    return Record.fresh("response", name, HTTP_HEADERS % len(payload) + payload, fields)


def _build_revisit_record(record: Record, replacement: dict) -> Record:
    old_fields = record.lookup()
    original = replacement["original"]
    fields = {
        **{
            field: old_fields.get(field.lower())
            for field in ("WARC-Date", "WARC-Target-URI", PAGE_ID)
        },
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
        "WARC-Payload-Digest": f"sha1:{replacement['payload_digest']}",
        "Content-Type": old_fields.get("content-type"),
    }
    http_headers, _ = record.split()
    return Record.fresh(
        "revisit",
        f"{replacement['file']} {replacement['position']}",
        http_headers,
        fields,
    )


def _row(file: str, position: int, record: Record) -> dict:
    fields = record.lookup()
    record_type = fields.get("warc-type")
    page_id = fields.get(PAGE_ID.lower())
    payload = record.split()[1] if record_type == "response" else None
    declared_digest = (
        fields.get("warc-payload-digest") if record_type == "revisit" else None
    )
    prefixed_digest = declared_digest if payload is None else digest(payload)
    return {
        "file": file,
        "position": position,
        "record_type": record_type,
        "record_id": fields.get("warc-record-id"),
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": prefixed_digest
        and prefixed_digest.rpartition(":")[2].upper(),
        "payload_bytes": None if payload is None else len(payload),
        "payload": payload,
    }


def _iter_batches(rows: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += 512 + (row["payload_bytes"] or 0)
        if batch_bytes >= SLICE_SIZE:
            yield batch
            batch, batch_bytes = [], 0
    yield batch
