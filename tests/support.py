"""Helpers for building input tables and comparing results."""

import io
import math
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starwright.definitions import with_dependencies
from starwright.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_inputs(
    input_dir: Path,
    tables: Mapping[str, Sequence[tuple]],
    on_top_of: Path | None = None,
) -> str:
    """Write every input table as Parquet, prepending its rows from `on_top_of` if given."""
    input_dir.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        fields = (field.split() for field in ddl.split(", "))
        schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        arrow_table = pa.Table.from_pylist(records, schema)
        if on_top_of:
            arrow_table = pa.concat_tables(
                [pq.read_table(on_top_of / f"{name}.parquet"), arrow_table]
            )
        pq.write_table(arrow_table, input_dir / f"{name}.parquet")
    return str(input_dir)


def read_inputs(input_dir: str) -> dict[str, list[tuple]]:
    """Read the rows of every input table in a directory, keyed by table name."""
    return {
        name: _arrow_to_tuples(pq.read_table(f"{input_dir}/{name}.parquet"))
        for name in SCHEMAS
    }


def query(input_dir: str | Path, statement: str) -> duckdb.DuckDBPyRelation:
    """Query the input tables with DuckDB. The SQL may reference the library's SQL definitions."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{input_dir}/{name}.parquet'"
        )
    return connection.sql(with_dependencies(statement))


def table(spark: SparkSession, schema: str, records: Iterable[tuple]) -> DataFrame:
    """Create a small DataFrame spread over several partitions."""
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    row_dicts = [
        dict(zip(empty_table.column_names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, empty_table.schema), schema
    )


def rows(result: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as tuples in a canonical sort order."""
    records = (
        _arrow_to_tuples(result.toArrow())
        if isinstance(result, DataFrame)
        else map(tuple, result)
    )
    return sorted(records, key=_row_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows are equal, ignoring order and allowing a small floating-point tolerance."""
    actual, expected = rows(actual), rows(expected)
    mismatches = [
        pair for pair in zip(actual, expected) if not _rows_approx_equal(*pair)
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first {mismatches[0]}"
    assert len(actual) == len(expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark session config value for the duration of a `with` block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def delivery(
    name: str, feed: str, content: bytes, day: int = 1, charset: str | None = None
) -> tuple:
    """Build an `inbound_files` row delivered on the given day of September 2009."""
    return name, feed, datetime(2009, 9, day), charset, content


def make_customer_file(
    *records: Mapping[str, str | None], encoding: str = "UTF-8"
) -> bytes:
    """Build an XML file with one customer element per record, omitting fields that are None."""
    customers = ""
    for record in records:
        escaped_fields = {
            tag: escape(text) for tag, text in record.items() if text is not None
        }
        children = "".join(
            f"<{tag}>{text}</{tag}>" for tag, text in escaped_fields.items()
        )
        customers += f"<customer>{children}</customer>"
    text = (
        f'<?xml version="1.0" encoding="{encoding}"?><customers>{customers}</customers>'
    )
    return text.encode(encoding, "xmlcharrefreplace")


def make_stock_file(*lines: str) -> bytes:
    """Build a stock file with a header row followed by the given lines."""
    return "\n".join(["STOCK_TIME;PRODUCT_ID;VARIATION", *lines]).encode()


def workbook(sheet_rows: str, shared_strings: Sequence[str] = ()) -> bytes:
    """Build an XLSX file with the given row elements in its first sheet, stored as `sheet2.xml`."""
    schema_url = "http://schemas.openxmlformats.org"
    main_xmlns = f'xmlns="{schema_url}/spreadsheetml/2006/main"'
    rel_ns = f"{schema_url}/officeDocument/2006/relationships"
    string_items = "".join(f"<si>{item}</si>" for item in shared_strings)
    parts = {
        "xl/workbook.xml": (
            f'<workbook {main_xmlns} xmlns:r="{rel_ns}"><sheets>'
            '<sheet name="Data" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{schema_url}/package/2006/relationships">'
            f'<Relationship Id="a" Type="{rel_ns}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{rel_ns}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{rel_ns}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>"
        ),
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": (
            f"<worksheet {main_xmlns}><sheetData>{sheet_rows}</sheetData></worksheet>"
        ),
        "xl/sharedStrings.xml": f"<sst {main_xmlns}>{string_items}</sst>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def _arrow_to_tuples(arrow_table: pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _rows_approx_equal(left: tuple, right: tuple) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )
