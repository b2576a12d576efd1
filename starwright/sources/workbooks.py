"""Read the first sheet of Excel workbooks, which Spark has no built-in reader for.

Parsing .xlsx uses only the standard library. Legacy .xls requires `xlrd` on the executors.
"""

import io
import posixpath
import sys
import zipfile
from collections.abc import Sequence
from functools import partial
from xml.etree import ElementTree

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starwright.sources.deliveries import parse_files
from starwright.sources.tables import build_string_schema

# Pickle the parser by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LAST_ROW = 2**31 - 1

_XLS_SIGNATURE = b"\xd0\xcf\x11\xe0"

_RELATION_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def decode_workbooks(
    files: DataFrame, columns: Sequence[str], skip_header: bool
) -> DataFrame:
    """Parse the non-empty rows of each workbook, mapping sheet columns A, B, ... to `columns`.

    An unreadable workbook produces a single row with the error in `reason`.
    """
    parser = partial(parse_first_sheet, width=len(columns))
    df = parse_files(files, parser, f"sheet_row int, {build_string_schema(columns)}")
    return df.filter(~col("sheet_row").eqNullSafe(1)) if skip_header else df


def parse_first_sheet(content: bytes, width: int) -> list[list[int | str | None]]:
    """Return the row number and first `width` cells of each non-empty row.

    Values are raw: text is not trimmed, and numbers stay numeric strings even if date-formatted.
    """
    if content.startswith(_XLS_SIGNATURE):
        return _parse_xls_sheet(content, width)
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet, shared_strings = _open_first_sheet(archive)
        rows, row_number = [], 0
        for row in sheet.iterfind("{*}sheetData/{*}row"):
            row_number = int(row.get("r", row_number + 1))
            if not 0 <= row_number <= _LAST_ROW:
                raise ValueError(f"no sheet has a row {row_number}")
            cells = _cells(row, shared_strings)
            if any(cells.values()):
                rows.append(
                    [row_number, *(cells.get(i + 1) or None for i in range(width))]
                )
        return rows
    except Exception as error:
        # Parsing is entirely in memory, so any exception indicates a bad file, not an I/O failure.
        raise ValueError(f"not a readable workbook: {error}") from error


def _parse_xls_sheet(content: bytes, width: int) -> list[list[int | str | None]]:
    try:
        import xlrd
    except ImportError as error:
        raise ValueError("a legacy .xls workbook needs the xlrd package") from error
    try:
        sheet = xlrd.open_workbook(file_contents=content).sheet_by_index(0)
    except Exception as error:
        # xlrd can raise arbitrary exception types on a corrupt file.
        raise ValueError(f"not a readable workbook: {error}") from error
    rows = []
    for index in range(sheet.nrows):
        values = sheet.row_values(index)
        cells = [
            value or None if isinstance(value, str) else f"{value:.15g}"
            for value in values
        ]
        if any(cells):
            rows.append([index + 1, *cells[:width], *[None] * (width - len(cells))])
    return rows


def _open_first_sheet(
    archive: zipfile.ZipFile,
) -> tuple[ElementTree.Element, list[str]]:
    def read_part(target: str) -> ElementTree.Element:
        path = posixpath.normpath(posixpath.join("/xl", target))
        return ElementTree.fromstring(archive.read(path.lstrip("/")))

    relationships = {
        rel.attrib["Id"]: rel.attrib for rel in read_part("_rels/workbook.xml.rels")
    }
    first_sheet = read_part("workbook.xml").findall("{*}sheets/{*}sheet")[0]
    shared_strings = [
        _extract_rich_text(item)
        for rel in relationships.values()
        if rel["Type"].endswith("/sharedStrings")
        for item in read_part(rel["Target"])
    ]
    return (
        read_part(relationships[first_sheet.attrib[_RELATION_ID]]["Target"]),
        shared_strings,
    )


def _cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> dict[int, str | None]:
    """Map column numbers to cell values. A cell without an address takes the next column."""
    cells, column = {}, 0
    for cell in row.iterfind("{*}c"):
        column = _parse_column_number(cell.get("r", "")) or column + 1
        value = cell.findtext("{*}v")
        if cell.get("t") == "inlineStr":
            value = "".join(map(_extract_rich_text, cell.iterfind("{*}is")))
        elif cell.get("t") == "s" and value:
            value = shared_strings[int(value)]
        cells[column] = value
    return cells


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_rich_text(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in (*item.iterfind("{*}t"), *item.iterfind("{*}r/{*}t"))
    )
