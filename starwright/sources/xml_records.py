"""Read flat records from XML files."""

import sys
from collections.abc import Sequence
from functools import partial
from xml.etree import ElementTree

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from starwright.sources.deliveries import parse_files
from starwright.sources.tables import build_string_schema

# Pickle the parser by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_xml(files: DataFrame, columns: Sequence[str], row_tag: str) -> DataFrame:
    """Parse each `row_tag` element into a row, using the child elements named in `columns`.

    A malformed file is rejected entirely, including any valid leading records, and produces a
    single row with the error in `reason`.
    """
    parser = partial(parse_records, columns=columns, row_tag=row_tag)
    return parse_files(files, parser, build_string_schema(columns))


def read_xml(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    row_tag: str,
    charset: str = "UTF-8",
) -> DataFrame:
    """Read XML files under `path` that are too large for a single row. Fails on malformed input.

    Uses an all-string schema because inference would turn postal code 02134 into 2134.
    """
    reader = spark.read.options(rowTag=row_tag, encoding=charset, mode="FAILFAST")
    df = reader.schema(build_string_schema(columns)).xml(path)
    return df.select(*(nullif(col(name), lit("")).alias(name) for name in columns))


def parse_records(
    content: bytes, columns: Sequence[str], row_tag: str
) -> list[list[str | None]]:
    """Parse one file using its declared encoding, ignoring namespaces. Blank values become None."""
    try:
        root = ElementTree.fromstring(content)
    except (ElementTree.ParseError, LookupError) as error:
        raise ValueError(f"not well-formed XML: {error}") from error
    records = (
        element for element in root.iter() if element.tag.rpartition("}")[2] == row_tag
    )
    return [
        [_extract_text(record.find("{*}" + name)) for name in columns]
        for record in records
    ]


def _extract_text(element: ElementTree.Element | None) -> str | None:
    if element is None:
        return None
    return "".join(element.itertext()).strip(" \t\r\n") or None
