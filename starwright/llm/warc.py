"""Write and read web pages as dictionary-compressed WARC files.

A Zstandard dictionary is trained on a bounded sample of the records and embedded in every file, so
records compress well even though each is compressed independently. Each payload is stored once, and
duplicates become `revisit` records. Deduplication uses digests to avoid shuffling the payloads.
The Parquet table `index`, stored alongside the files, holds the location of each record.
"""

from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    substring,
    unhex,
    xxhash64,
)

from starwright.llm.files import (
    create_file,
    repartition_by_file,
    require_empty_folder,
    open_file,
    task_file_name,
)
from starwright.llm.rows import keep_canonical_rows, row_key
from starwright.llm.tasks import map_batches, map_partitions, slice_by_bytes
from starwright.llm.warc_format import (
    Record,
    dictionary_frame,
    digest,
    format_record,
    read_records,
)
from starwright.operators.lookups import Lookup
from starwright.operators.stacking import union_all
from starwright.storage.files import Folder
from starwright.storage.scratch import scratch_scope, materialize_to_parquet

# The WARC 1.1 profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_INDEX_SCHEMA = (
    "file string, offset long, length long, page_id long, record_type string"
)
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
    "payload_digest string, payload binary"
)
_ROW_BATCH_SIZE = 5000
_BYTES_AT_ONCE = 1 << 22
# A dictionary mostly helps at the start of a record, so training samples are truncated.
_MAX_SAMPLE_BYTES = 16_384


def write_warc(
    pages: DataFrame,
    path: str,
    revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    sample_records: int = 2000,
    dictionary_bytes: int = 112_640,
    level: int = 3,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per row (`page_id`, `url`, `html`) to a new or empty folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads of
    at least `revisit_bytes`, the smallest id (nulls last) becomes the `response` and the rest become
    revisits, including exact duplicates of that row. A null or empty URL is written as
    `about:blank`, and characters not allowed in a URI are percent-encoded. Other columns are
    ignored, and empty input produces no WARC files.

    The dictionary is trained on at most `sample_records` records and omitted if there are too few.
    Output rolls over to a new file once a file reaches `file_bytes`. Returns the index: each
    record's `file`, `offset`, `length`, `page_id` and `record_type`.
    """
    spark = pages.sparkSession
    uri = require_empty_folder(spark, path).uri
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    pages = pages.select(col("page_id").cast("long"), "url", payload)
    dictionary = _train_dictionary(
        pages, uri, date, sample_records, dictionary_bytes, level
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        zstd_dict = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compress = zstandard.ZstdCompressor(
            level, zstd_dict, write_checksum=True
        ).compress
        rows = (
            row
            for batch in batches
            for row_slice in slice_by_bytes(batch["payload"])
            for row in batch[row_slice].to_pylist()
        )
        for file_number, first_row in enumerate(rows):
            file_name = task_file_name(file_number, ".warc.zst")
            with create_file(uri, file_name) as stream:
                offset = stream.write(
                    dictionary_frame(dictionary)
                    + compress(_format_warcinfo_record(file_name, date))
                )
                for page in chain([first_row], rows):
                    length = stream.write(
                        compress(_format_page_record(page, uri, date))
                    )
                    record_type = "revisit" if page["original"] else "response"
                    yield file_name, offset, length, page["page_id"], record_type
                    offset += length
                    if offset >= file_bytes:
                        break

    with scratch_scope(spark):
        records = _deduplicate_payloads(pages, revisit_bytes)
        index = map_partitions(
            records,
            lambda batches: _to_columnar_batches(write_partition(batches)),
            _INDEX_SCHEMA,
        )
        index.write.parquet(f"{path}/index")
    return read_warc_index(spark, path)


def read_warc_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the record index of an archive written by `write_warc`."""
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the page records from the files listed in the archive's index.

    Returns `page_id`, `url`, `record_type`, `refers_to` (a revisit's original), `payload_bytes`
    and `payload_digest` of the full payload, and a response's `payload`. Fails on a corrupt file,
    a digest mismatch or a missing record.
    """
    uri = Folder(spark, path).uri

    def read_files(files: pa.RecordBatch) -> Iterator[tuple]:
        for entry in files.to_pylist():
            remaining = entry["count"]
            with open_file(uri, entry["file"]) as file:
                for record in read_records(file):
                    if record.fields["warc-type"] != "warcinfo":
                        remaining -= 1
                        yield _parse_page_record(record)
            if remaining:
                raise ValueError(f"{entry['file']} lacks {remaining} of its records")

    files = repartition_by_file(read_warc_index(spark, path).groupBy("file").count())
    return map_batches(
        files, lambda batch: _to_columnar_batches(read_files(batch)), _RECORD_SCHEMA
    )


def _deduplicate_payloads(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """Replace duplicate payloads with an `original` reference and flag the retained copy as `sole`.

    Payloads smaller than `revisit_bytes` are not deduplicated.
    """
    key = row_key("page_id", "payload")
    size = F.length("payload")
    large_pages = pages.filter(size >= revisit_bytes)
    sha1 = unhex(F.sha1("payload"))
    digests = large_pages.select(key, "url", sha1.alias("sha1"), size.alias("size"))
    digests = materialize_to_parquet(
        digests.withColumn("serial", monotonically_increasing_id())
    )
    canonical = F.min(struct("key", "serial", "url")).alias("earliest")
    duplicate_groups = (
        digests.groupBy("sha1")
        .agg(canonical, count("*").alias("pages"))
        .filter("pages > 1")
    )
    duplicates = (
        Lookup(duplicate_groups, "sha1")
        .join(digests)
        .withColumn("first", col("earliest.key"))
    )
    duplicates = materialize_to_parquet(duplicates)

    original_expr = (
        "struct(first.id AS page_id, earliest.url AS url, sha1, size) AS original"
    )
    revisits = duplicates.filter("serial != earliest.serial")
    revisits = revisits.selectExpr("key.id AS page_id", "url", original_expr)
    responses = keep_canonical_rows(large_pages, key, duplicates).withColumn(
        "sole", lit(True)
    )
    small_pages = [pages.filter(size < revisit_bytes)] if revisit_bytes > 0 else []
    return union_all([responses, revisits, *small_pages])


def _train_dictionary(
    pages: DataFrame,
    archive_uri: str,
    date: str,
    sample_records: int,
    max_bytes: int,
    level: int,
) -> bytes:
    stride = max(pages.count() // sample_records, 1)
    sample_hash = xxhash64("page_id", "url")
    sample = pages.filter(pmod(sample_hash, lit(stride)) == 0)
    sample = sample.withColumn("payload", substring("payload", 1, _MAX_SAMPLE_BYTES))
    sample = sample.orderBy(sample_hash).limit(sample_records).toArrow().to_pylist()
    records = [_format_page_record(page, archive_uri, date) for page in sample]
    # The dictionary is embedded in every file, so limit its size for small archives.
    max_bytes = min(max_bytes, sum(map(len, records)) // 20)
    try:
        return zstandard.train_dictionary(
            max_bytes, records, k=512, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _format_warcinfo_record(file_name: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return format_record(
        fields, b"software: starwright\r\nformat: WARC File Format 1.1\r\n"
    )


def _format_page_record(page: dict, archive_uri: str, date: str) -> bytes:
    original = page.get("original")
    payload = page["payload"] or b""
    payload_digest = (
        b32encode(original["sha1"]).decode() if original else digest(payload)
    )
    # The id is deterministic so that revisits written by other tasks can reference their original.
    canonical_id = (
        f"<{uuid5(NAMESPACE_URL, f'{archive_uri}#{date}#{payload_digest}').urn}>"
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": canonical_id if page.get("sole") else f"<{uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _to_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{payload_digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": canonical_id,
            "WARC-Refers-To-Target-URI": _to_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    size = original["size"] if original else len(payload)
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    return format_record(fields, f"{http_header}\r\n\r\n".encode() + payload)


def _to_target_uri(url: str | None) -> str:
    return quote(url, safe=punctuation) if url else NO_URL


def _parse_page_record(record: Record) -> tuple:
    fields, (http_headers, payload) = record.fields, record.http()
    record_type = fields["warc-type"]
    payload_digest = fields["warc-payload-digest"].removeprefix("sha1:")
    if record_type == "revisit":
        size = int(http_headers["content-length"])
        payload = None
    elif digest(payload) == payload_digest:
        size = len(payload)
    else:
        raise ValueError(
            f"the payload of {fields['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    return (
        page_id,
        fields["warc-target-uri"],
        record_type,
        refers_to,
        size,
        payload_digest,
        payload,
    )


def _to_columnar_batches(rows: Iterator[tuple]) -> Iterator[list[tuple]]:
    """Yield rows as columnar batches, limited by row count and the last column's size in bytes."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[-1] or b"")
        if len(buffer) == _ROW_BATCH_SIZE or buffered_bytes >= _BYTES_AT_ONCE:
            yield list(zip(*buffer, strict=True))
            buffer, buffered_bytes = [], 0
    if buffer:
        yield list(zip(*buffer, strict=True))
