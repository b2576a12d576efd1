"""Table schema definitions: column types, maximum lengths, nullability and keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from starwright.functions.text import clean_text


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, `parent` is the name of the referenced table."""

    name: str
    type: str = "string"
    width: int | None = None
    required: bool = True
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table schema. The first field is the primary key."""

    name: str
    fields: tuple[Field, ...]
    has_unknown_member: bool = False

    @property
    def key(self) -> str:
        """The primary key column name."""
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        """All column names, in schema order."""
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """All column names except the primary key."""
        return self.columns[1:]

    @property
    def foreign_keys(self) -> list[Field]:
        """The fields that reference another table."""
        return [field for field in self.fields if field.parent]

    @property
    def widths(self) -> dict[str, int]:
        """The maximum length of each string column that declares one."""
        return {field.name: field.width for field in self.fields if field.width}

    def clean(self, name: str, source: Column | str | None = None) -> Column:
        """Trim and truncate `source` (default: `name`) to the field's width, aliased as `name`."""
        return clean_text(name if source is None else source, self.widths[name]).alias(
            name
        )

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select the schema's columns in order, cast to their types, followed by `extra_cols`."""
        casts = (
            f"CAST({field.name} AS {field.type}) AS {field.name}"
            for field in self.fields
        )
        return df.selectExpr(*casts, *extra_cols)
