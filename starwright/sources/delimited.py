"""Readers for delimited text files with a header line and no quoting."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    decode,
    get,
    lit,
    make_valid_utf8,
    nullif,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    substring,
    translate,
    unhex,
    upper,
    when,
)

from starwright.sources.tables import build_string_schema

WRONG_FIELD_COUNT = "wrong number of fields"
UNSUPPORTED_CHARSET = "unsupported charset"


def decode_delimited(
    files: DataFrame, columns: Sequence[str], separator: str
) -> DataFrame:
    """Parse each inbound file into one row per non-empty line, skipping the header.

    Values are kept verbatim and empty fields become null. A line with the wrong number of fields
    has null values, its raw text in `line` and the error in `reason`.
    """
    lines = files.select(
        "file_name",
        posexplode_outer(split(_decode_file_content(), r"\r\n|\n|\r")).alias(
            "position", "line"
        ),
    ).filter("line IS NULL OR (position > 0 AND line != '')")
    split_lines = lines.withColumn("fields", split("line", re.escape(separator)))
    return _parse_records(split_lines, columns)


def read_delimited(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    separator: str,
    charset: str = "UTF-8",
) -> DataFrame:
    """Read delimited files under `path`, with the same output columns as `decode_delimited`.

    Spark splits each file across tasks, so use this reader for files too large to fit in one row.
    """
    parsed = spark.read.csv(
        path,
        schema=build_string_schema((*columns, "line")),
        sep=separator,
        encoding=charset,
        header=True,
        quote="",
        columnNameOfCorruptRecord="line",
    )
    is_well_formed = col("line").isNull()
    return parsed.select(
        col("_metadata.file_path").alias("file_name"),
        *(when(is_well_formed, col(name)).alias(name) for name in columns),
        "line",
        when(~is_well_formed, WRONG_FIELD_COUNT).alias("reason"),
    )


def _decode_file_content() -> Column:
    """Decode `content`, replacing invalid bytes with U+FFFD. Unsupported charsets return null."""
    charset = upper(coalesce("charset", lit("UTF-8")))
    latin1_text = decode("content", "ISO-8859-1")
    # Spark does not support Windows-1252, which differs from ISO-8859-1 only in this byte range.
    c1_bytes = bytes(range(0x80, 0xA0))
    cp1252_text = translate(
        latin1_text, c1_bytes.decode("latin-1"), c1_bytes.decode("cp1252", "replace")
    )
    has_le_bom = substring("content", 1, 2) == lit(b"\xff\xfe")
    return (
        when(charset == "UTF-8", make_valid_utf8(col("content").cast("string")))
        .when(charset == "ISO-8859-1", latin1_text)
        .when(charset == "WINDOWS-1252", cp1252_text)
        .when(
            charset == "US-ASCII",
            regexp_replace(latin1_text, r"[^\x00-\x7F]", "\ufffd"),
        )
        .when(
            (charset == "UTF-16LE") | ((charset == "UTF-16") & has_le_bom),
            _decode_utf16("LE"),
        )
        .when(charset.isin("UTF-16", "UTF-16BE"), _decode_utf16("BE"))
    )


def _decode_utf16(byte_order: str) -> Column:
    """Decode `content` as UTF-16.

    Spark's decoder fails on invalid sequences, so they are first replaced with U+FFFD in hex form.
    """

    def format_code_unit(high: str, low: str = "..") -> str:
        return high + low if byte_order == "BE" else low + high

    valid_char = f"{format_code_unit('[^D].')}|{format_code_unit('D[0-7]')}|{format_code_unit('D[89AB]')}{format_code_unit('D[C-F]')}"
    next_invalid_pattern = rf"\G((?:{valid_char})*+)(?:....|..)"
    sanitized_hex = regexp_replace(
        F.hex("content"), next_invalid_pattern, "$1" + format_code_unit("FF", "FD")
    )
    return decode(unhex(sanitized_hex), f"UTF-16{byte_order}")


def _parse_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    is_well_formed = size("fields") == len(columns)
    values = [
        when(is_well_formed, nullif(get("fields", index), lit(""))).alias(name)
        for index, name in enumerate(columns)
    ]
    reason = when(col("line").isNull(), UNSUPPORTED_CHARSET).when(
        ~is_well_formed, WRONG_FIELD_COUNT
    )
    return lines.select(
        "file_name",
        *values,
        when(~is_well_formed, col("line")).alias("line"),
        reason.alias("reason"),
    )
