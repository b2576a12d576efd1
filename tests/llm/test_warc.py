"""Tests for WARC archives: exact round trips and file layout. All pages are synthetic."""

import io
from base64 import b32encode
from hashlib import sha1

import pytest
import zstandard

from starwright.llm.queries import archived_pages
from starwright.llm.warc import read_warc, write_warc
from starwright.llm.warc_format import format_record, read_records
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, rows, table

PAGES_SCHEMA = "page_id long, url string, html string"


def test_deduplicates_payloads_keeping_smallest_page_id(spark, tmp_path):
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        prose("long", 60_000),
    ]
    pages = [
        (page_id, f"http://example.org/{page_id}", body)
        for page_id, body in enumerate(bodies * 2)
    ]
    pages += [pages[4], (4, None, "same id"), (None, "", "one"), (None, None, "no id")]
    expected, original_ids = [], {}
    for page_id, _, body in pages:
        payload = (body or "").encode()
        type_and_ref = (
            ("revisit", original_ids[payload])
            if payload in original_ids
            else ("response", None)
        )
        original_ids.setdefault(payload, page_id)
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    corpus_dir = write_corpus(tmp_path, {"pages": pages[::-1]})
    assert_same_rows(archived_pages(spark, corpus_dir), expected)


def test_reads_record_at_offset_using_embedded_dictionary(spark, tmp_path):
    template = f"<html><nav>{prose('menu', 150)}</nav><p>{{}}</p></html>"
    pages = [
        (n, f"http://example.org/{n}", template.format(prose(n % 300, 20)))
        for n in range(310)
    ]
    pages += [(400, "http://example.org/a b\r\né", "tiny"), (401, None, "tiny")]
    pages_df = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, pages), "payload", "original"
    )
    index = rows(
        write_warc(pages_df, str(tmp_path), revisit_bytes=5, file_bytes=30_000)
    )

    records = {}
    for file_name, offset, length, page_id, _ in index:
        content = (tmp_path / file_name).read_bytes()
        assert content[:4] == bytes.fromhex("5d2a4d18")
        assert zstandard.get_frame_parameters(content[offset:]).dict_id
        [records[page_id]] = read_records(
            io.BytesIO(content[: offset + length]), offset
        )
    assert records[305].fields["warc-refers-to"] == records[5].fields["warc-record-id"]
    assert len({record.fields["warc-record-id"] for record in records.values()}) == len(
        pages
    )
    size_without_dict = sum(
        len(zstandard.compress(record.block)) for record in records.values()
    )
    assert sum(row[2] for row in index) < 0.7 * size_without_dict

    stored_rows = rows(
        read_warc(spark, str(tmp_path)).select("page_id", "url", "payload")
    )
    assert stored_rows == [
        *((n, url, html.encode() if n < 300 else None) for n, url, html in pages[:310]),
        (400, "http://example.org/a%20b%0D%0A%C3%A9", b"tiny"),
        (401, "about:blank", b"tiny"),
    ]


def test_rejects_truncated_record():
    record = format_record({"WARC-Type": "resource"}, b"content")
    with pytest.raises(ValueError, match="cut off"):
        list(read_records(io.BytesIO(zstandard.compress(record[:-6]))))
