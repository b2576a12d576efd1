"""Tests for file and database readers. The corrupt files used here are synthetic."""

import sys
from contextlib import suppress
from unittest.mock import Mock
from uuid import uuid4

import pytest
from starwright.plans.refresh import load_warehouse_from_sources
from starwright.sources import feeds
from starwright.sources.delimited import read_delimited
from starwright.sources.deliveries import read_deliveries
from starwright.sources.tables import RAW_COLUMNS, SCHEMAS
from starwright.sources.workbooks import parse_first_sheet
from starwright.sources.xml_records import read_xml
from tests.support import (
    assert_same_rows,
    make_customer_file,
    rows,
    table,
    workbook,
)


def test_delimited_reader_matches_feed_decoder(spark, tmp_path):
    lines = [
        "H|E|A|D",
        ' Cañada |"NM|00501|',
        "",
        "short|line",
        "a|b|c|d|e",
        "cut|off|0|We",
    ]
    text = "\r\n".join(lines)
    (tmp_path / "regions.txt").write_bytes(text.encode("latin-1"))
    delimited_df = read_delimited(
        spark, str(tmp_path), RAW_COLUMNS["raw_geography"], "|", "ISO-8859-1"
    )
    feed_df = feeds.REGIONS.decode(
        read_deliveries(spark, str(tmp_path), "regions", "ISO-8859-1")
    )
    assert delimited_df.columns == feed_df.columns
    assert_same_rows(delimited_df.drop("file_name"), feed_df.drop("file_name"))
    assert feed_df.filter("reason IS NULL").count() == 2


def test_read_xml_preserves_leading_zeros(spark, tmp_path):
    records = [{"city": " Cañada ", "postal_code": "02134"}, {"city": ""}]
    (tmp_path / "customers.xml").write_bytes(
        make_customer_file(*records, encoding="ISO-8859-1")
    )
    actual_df = read_xml(
        spark, str(tmp_path), ["city", "postal_code"], "customer", "ISO-8859-1"
    )
    assert rows(actual_df) == [("Cañada", "02134"), (None, None)]


def test_legacy_workbook_is_parsed_only_when_xlrd_is_installed(monkeypatch):
    content = b"\xd0\xcf\x11\xe0 made up"
    monkeypatch.setitem(sys.modules, "xlrd", None)
    with pytest.raises(ValueError, match="needs the xlrd package"):
        parse_first_sheet(content, width=2)

    values = [["DATE", "NAME", "NOTE"], ["", ""], [40179.0, " é "], [40179.75]]
    mock_xlrd = Mock()
    sheet = mock_xlrd.open_workbook.return_value.sheet_by_index.return_value
    sheet.nrows, sheet.row_values = len(values), values.__getitem__
    monkeypatch.setitem(sys.modules, "xlrd", mock_xlrd)
    expected = [[1, "DATE", "NAME"], [3, "40179", " é "], [4, "40179.75", None]]
    assert parse_first_sheet(content, width=2) == expected


@pytest.fixture
def embedded_database(spark) -> str:
    """Return the JDBC URL of an in-memory Derby database in Spark's JVM. No port is opened."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:test_{uuid4().hex};create=true"


def test_rejects_source_dir_as_staging_dir(spark, small_dir):
    with pytest.raises(ValueError, match="location of its own"):
        load_warehouse_from_sources(spark, small_dir, staging_dir=small_dir)


def make_staff_workbook(*employees: tuple) -> bytes:
    cell = '<c t="inlineStr"><is><t>{}</t></is></c>'
    sheet = [RAW_COLUMNS["raw_employees"], *employees]
    return workbook(
        "".join(f"<row>{''.join(map(cell.format, row))}</row>" for row in sheet)
    )


def test_workbook_with_any_bit_flipped_parses_or_raises_value_error():
    content = make_staff_workbook(("E1", "Sam Roe"))
    for bit in range(8 * len(content)):
        corrupted = bytearray(content)
        corrupted[bit // 8] ^= 1 << bit % 8
        with suppress(ValueError):
            parse_first_sheet(bytes(corrupted), width=2)
