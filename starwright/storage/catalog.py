"""Register stored tables and their schema metadata in the Spark catalog."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lit

from starwright.operators.stacking import aggregate_by_label
from starwright.storage.spec import Field, TableSpec
from starwright.storage.store import Store

_DECLARATION_PROPERTY = "starwright.declaration"
_NAMESPACES_DIR = "_catalog"


def register_table(store: Store, spec: TableSpec, namespace: str) -> str:
    """Register the table's current files as `<namespace>.<table>` and return that name.

    Parquet tables don't support constraints, so required columns and keys go in a table property.
    The table is external: re-registering replaces the catalog entry without modifying data files.
    """
    spark = store.spark
    name = f"{namespace}.{spec.name}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_sql_literal(store.location)}"
    )
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} already exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")

    declaration = {
        "store": store.location,
        "primary_key": spec.key,
        "required": [field.name for field in spec.fields if field.required],
        "parents": {field.name: field.parent for field in spec.foreign_keys},
    }
    location, partition_columns, partitions = _get_table_layout(store, spec.name)
    partitioning = (
        f"PARTITIONED BY ({', '.join(partition_columns)})" if partition_columns else ""
    )
    spark.sql(f"""
        CREATE TABLE {name} ({", ".join(map(_column_definition, spec.fields))})
        USING parquet {partitioning}
        LOCATION {_sql_literal(location)}
        TBLPROPERTIES ('{_DECLARATION_PROPERTY}' = {_sql_literal(json.dumps(declaration))})
        """)
    if partitions:
        spark.sql(
            f"ALTER TABLE {name} ADD {' '.join(map(_partition_clause, partitions))}"
        )
    if namespace not in (store.folder / _NAMESPACES_DIR).records():
        (store.folder / _NAMESPACES_DIR).add_record(namespace, {})
    return name


def find_namespaces(store: Store, tables: Collection[str]) -> list[str]:
    """Return the session catalog namespaces where any of this store's `tables` is registered."""

    def is_store_table(name: str) -> bool:
        exists = store.spark.catalog.tableExists(name)
        return (
            exists
            and _read_declaration(store.spark, name).get("store") == store.location
        )

    namespaces = (store.folder / _NAMESPACES_DIR).records()
    return [
        ns
        for ns in namespaces
        if any(is_store_table(f"{ns}.{table}") for table in tables)
    ]


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """Return the type, constraints and null count of each data column in a registered table."""
    declaration = _read_declaration(spark, name)
    df = spark.table(name)
    partition_columns = {
        col.name for col in spark.catalog.listColumns(name) if col.isPartition
    }
    exprs_by_column = {
        column: [
            lit(data_type).alias("data_type"),
            lit(column in declaration["required"]).alias("is_required"),
            lit(column == declaration["primary_key"]).alias("is_primary"),
            lit(declaration["parents"].get(column))
            .cast("string")
            .alias("parent_table"),
            count_if(F.col(column).isNull()).alias("null_rows"),
        ]
        for column, data_type in df.dtypes
        if column not in partition_columns
    }
    summary_df = aggregate_by_label(df, "column_name", exprs_by_column)
    return summary_df.select(lit(name.rpartition(".")[2]).alias("table_name"), "*")


def _read_declaration(spark: SparkSession, name: str) -> dict:
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
    return json.loads(properties.get(_DECLARATION_PROPERTY, "{}"))


def _get_table_layout(store: Store, name: str) -> tuple[str, list[str], list[str]]:
    """Return a stored table's location, partition columns and relative partition paths.

    `write` is added as a partition column unless all the data comes from a single write.
    """
    metadata = store.tables[name]
    root = f"{store.location}/{name}"
    dtypes = store.read(name).select(*metadata["partition_by"]).dtypes
    columns = [f"{column} {data_type}" for column, data_type in dtypes]
    split_paths = [folder.partition("/") for folder in metadata["folders"]]
    write_dirs = {write_dir for write_dir, _, _ in split_paths}
    if len(write_dirs) == 1:
        return (
            f"{root}/{write_dirs.pop()}",
            columns,
            [path for _, _, path in split_paths if path],
        )
    return root, ["write string", *columns], metadata["folders"]


def _column_definition(field: Field) -> str:
    return f"{field.name} {f'varchar({field.width})' if field.width else field.type}"


def _partition_clause(folder: str) -> str:
    pairs = (segment.split("=", 1) for segment in folder.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_sql_literal(value)}' for column, value in pairs)})"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
