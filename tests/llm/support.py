"""Text and table helpers for the corpus tests. All prose is generated from random syllables."""

import os
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starwright.llm.queries import SCHEMAS, TOKENIZER_NAME
from tests.support import table

SYLLABLES = "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "!?",
    "one",
    "Two  WORDS",
    "É é ß 日本語 😀\x00 İ",
    "x" * 5000,
]

_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def words(seed: object, count: int, syllables: Sequence[str] = SYLLABLES) -> list[str]:
    """Generate random words, deterministically for a given seed."""
    rng = Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int = 60, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate a string of space-separated random words."""
    return " ".join(words(seed, count, syllables))


def documents(spark: SparkSession, records: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) records."""
    return table(spark, "doc_id long, text string", records)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns that collide with the operators' own, each with its name as its value."""
    return df.withColumns({name: lit(name) for name in ("key", "row", "node", *names)})


def write_corpus(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all corpus tables as Parquet. Those missing from `tables` are written empty."""
    for name, ddl in SCHEMAS.items():
        fields = (field.split() for field in ddl.split(", "))
        schema = pa.schema((column, _ARROW_TYPES[dtype]) for column, dtype in fields)
        records = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def column_by_id(folder: Path, name: str, column: str) -> dict:
    """Read one column of a sample table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(folder / f"{name}.parquet")
    return dict(
        zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist(), strict=True)
    )


def tokenizer_file(name: str = TOKENIZER_NAME) -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{row} for row in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
