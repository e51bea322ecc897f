from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from halfstar.llm import queries, warc
from halfstar.llm.corpus import read_corpus
from tests.llm.corpora import with_conflicting_columns
from tests.support import data_folder, create_df, sort_rows, rows_of

PAGE_SCHEMA = "page_id BIGINT, url STRING, html STRING"

# Synthetic pages. One payload mimics WARC record framing, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    (7, "http://example.org/a", "<p>same</p>"),
    (3, "http://example.org/b", "<p>same</p>"),
    (3, "http://example.org/b", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (5, "http://example.org/é \r\nWARC-Type: forged", None),
    (4, "", ""),
    (8, "http://example.org/c", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀\x00"),
    (9, "http://example.org/d", "long " * 1_000_000),
]


def digest(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_warc_records(folder: Path) -> list[tuple[dict[str, str], bytes]]:
    """Return each record's header fields and content block, reading one gzip member at a time."""
    records = []
    for path in sorted(folder.glob("*.warc.gz")):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
            records.append((dict(line.split(": ", 1) for line in lines), block[:-4]))
            remaining = decompressor.unused_data
    return records


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("web archives")
    pages = with_conflicting_columns(
        create_df(spark, EDGE_CASE_PAGES, PAGE_SCHEMA), "payload", "file"
    ).repartition(3)
    assert warc.write_archives(pages, str(folder / "raw")) == len(EDGE_CASE_PAGES)
    n_records = warc.deduplicate_archives(
        spark, str(folder / "raw"), str(folder / "lean")
    )
    assert n_records == len(EDGE_CASE_PAGES)
    return folder


def test_edge_case_pages_round_trip(spark, archives):
    records = warc.resolve_revisits(warc.read_archives(spark, str(archives / "lean")))
    original_ids = [3, None, 3, 3, 4, None, None, None]
    expected = [
        (
            page_id,
            "revisit" if original_id else "response",
            original_id,
            (html or "").encode(),
        )
        for (page_id, _, html), original_id in zip(
            EDGE_CASE_PAGES, original_ids, strict=True
        )
    ]
    actual = rows_of(records.select("page_id", "record_type", "refers_to", "payload"))
    assert actual == sort_rows(expected)


def test_files_conform_to_warc_spec(archives):
    records = read_warc_records(archives / "lean")
    fields_by_id = {fields["WARC-Record-ID"]: fields for fields, _ in records}
    assert (
        len(fields_by_id) == len(records) and records[0][0]["WARC-Type"] == "warcinfo"
    )
    assert sum(block.count(b"<p>same</p>") for _, block in records) == 1
    for fields, block in records:
        assert int(fields["Content-Length"]) == len(block)
        assert fields["WARC-Block-Digest"] == f"sha1:{digest(block)}"
        if fields["WARC-Type"] == "revisit":
            original = fields_by_id[fields["WARC-Refers-To"]]
            assert original["WARC-Type"] == "response"
            assert original["WARC-Payload-Digest"] == fields["WARC-Payload-Digest"]
            assert original["WARC-Target-URI"] == fields["WARC-Refers-To-Target-URI"]
            assert block.startswith(b"HTTP/1.1 200") and block.endswith(b"\r\n\r\n")


def test_deduplication_respects_min_bytes_and_is_idempotent(spark, archives):
    def get_revisit_page_ids(name: str) -> list[str]:
        revisits = [
            fields
            for fields, _ in read_warc_records(archives / name)
            if fields["WARC-Type"] == "revisit"
        ]
        return sorted(fields.get("Page-ID", "") for fields in revisits)

    warc.deduplicate_archives(
        spark, str(archives / "raw"), str(archives / "some"), min_bytes=11
    )
    warc.deduplicate_archives(spark, str(archives / "lean"), str(archives / "again"))
    assert get_revisit_page_ids("some") == ["", "3", "7"]
    assert (
        get_revisit_page_ids("again")
        == get_revisit_page_ids("lean")
        == ["", "3", "5", "7"]
    )


def test_empty_input_writes_no_records_and_existing_output_raises(spark, tmp_path):
    raw_dir = str(tmp_path / "raw")
    deduped_dir = str(tmp_path / "lean")
    pages = create_df(spark, [], PAGE_SCHEMA)
    assert (
        warc.write_archives(pages, raw_dir)
        == warc.deduplicate_archives(spark, raw_dir, deduped_dir)
        == 0
    )
    assert warc.resolve_revisits(warc.read_archives(spark, deduped_dir)).collect() == []
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, raw_dir)


def test_reads_third_party_archives_and_rejects_truncated_files(spark, tmp_path):
    record = (
        b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://example.org\r\n"
        b"Content-Length: 21\r\n\r\nHTTP/1.0 200 OK\r\n\r\nhi\r\n\r\n"
    )
    (tmp_path / "plain.warc").write_bytes(record)
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(record * 2))
    actual = warc.read_archives(spark, str(tmp_path)).select("url", "payload")
    assert rows_of(actual) == [("http://example.org", b"hi")] * 3
    (tmp_path / "cut.warc").write_bytes(record[:-8])
    with pytest.raises(PythonException, match="cut short"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_query_matches_reference_deduplication(spark):
    folder = data_folder("sf0.001")
    pages = sorted(
        read_corpus(spark, folder, "pages").select("page_id", "html").collect()
    )
    first_id_by_html, expected = {}, []
    for page_id, html in pages:
        first_id = first_id_by_html.setdefault(html, page_id)
        payload = html.encode()
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest(payload), *type_and_ref))
    assert rows_of(queries.archived_pages(spark, folder)) == expected
