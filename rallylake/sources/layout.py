"""Table layout definitions and the mapping of source columns to them."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession

from rallylake.errors import DeliveryError
from rallylake.functions import reading

log = logging.getLogger(__name__)


class FieldKind(Enum):
    """The logical type of a column. Dates, months, numbers and codes arrive as strings."""

    ID = auto()
    INT = auto()
    DOUBLE = auto()
    TEXT = auto()
    CODE = auto()
    DATE = auto()
    MONTH = auto()
    NUMBER = auto()


_DATE_TYPES = ("string", "date", "timestamp", "timestamp_ntz")
_ALLOWED_TYPES = {
    FieldKind.ID: ("bigint", "int"),
    FieldKind.INT: ("int", "bigint"),
    FieldKind.DOUBLE: ("double",),
    FieldKind.DATE: _DATE_TYPES,
    FieldKind.MONTH: _DATE_TYPES,
}
_PARSERS = {
    FieldKind.DATE: reading.read_date,
    FieldKind.MONTH: reading.read_month,
    FieldKind.NUMBER: reading.read_number,
}


@dataclass(frozen=True, eq=False)
class Field:
    """A column definition. ``aliases`` are alternative source names, and ``read_as`` is its name after parsing."""

    name: str
    kind: FieldKind
    domain: reading.Domain | None = None
    read_as: str | None = None
    aliases: tuple[str, ...] = ()

    @property
    def read_name(self) -> str:
        return self.read_as or self.name

    @property
    def allowed_types(self) -> tuple[str, ...]:
        """The accepted source data types, with the canonical type first."""
        return _ALLOWED_TYPES.get(self.kind, ("string",))

    @property
    def tidy_sql(self) -> str:
        if self.kind in (FieldKind.ID, FieldKind.INT):
            return self.name
        if self.kind is FieldKind.DOUBLE:
            return reading.normalize_double(self.name)
        return (
            reading.tidy_code(self.name)
            if self.kind is FieldKind.CODE
            else reading.tidy_text(self.name)
        )

    @property
    def read_sql(self) -> str:
        """The SQL expression that parses the normalized column into a typed value."""
        if self.domain:
            return reading.parse_code(self.name, self.domain)
        return _PARSERS[self.kind](self.name) if self.kind in _PARSERS else self.name


@dataclass(frozen=True)
class ColumnMapping:
    """The source column mapped to each field, plus any missing fields and unexpected source columns."""

    chosen: Mapping[str, str]
    missing: tuple[str, ...]
    unexpected: tuple[str, ...]


@dataclass(frozen=True, eq=False)
class Layout:
    """The columns selected from the source table ``name``. The first column is the key.

    ``derived`` holds SQL expressions for values computed from multiple normalized columns.
    """

    name: str
    fields: tuple[Field, ...]
    derived: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def file_name(self) -> str:
        return f"{self.name}.parquet"

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column.name} {column.allowed_types[0]}" for column in self.fields
        )

    def match(self, source_columns: Sequence[str]) -> ColumnMapping:
        """Map each field to a source column by name, then by alias in order, comparing names in snake case."""
        available = {
            reading.to_snake_case(name): name for name in reversed(source_columns)
        }
        mapping = {}
        for column in self.fields:
            candidates = [
                available[name]
                for name in (column.name, *column.aliases)
                if name in available
            ]
            if candidates:
                mapping[column.name] = candidates[0]
        missing = tuple(name for name in self.columns if name not in mapping)
        return ColumnMapping(
            mapping,
            missing,
            tuple(name for name in source_columns if name not in mapping.values()),
        )

    def align(self, source_df: DataFrame) -> DataFrame:
        """Conform columns to their canonical names and types. The key is required; other missing columns are null."""
        source_types = dict(source_df.dtypes)
        mapping = self.match(list(source_types)).chosen
        if self.key not in mapping:
            raise DeliveryError(
                f"{self.name} has no column for its key {self.key}; found {', '.join(source_types)}"
            )

        def get_source_sql(column: Field) -> str:
            if column.name not in mapping:
                return "NULL"
            name = reading.quoted(mapping[column.name])
            return (
                f"to_date({name})"
                if source_types[mapping[column.name]].startswith("timestamp")
                else name
            )

        return source_df.selectExpr(
            *(
                f"try_cast({get_source_sql(column)} AS {column.allowed_types[0]}) AS {column.name}"
                for column in self.fields
            )
        )

    def tidy(self, aligned_df: DataFrame) -> DataFrame:
        return aligned_df.selectExpr(
            *(f"{column.tidy_sql} AS {column.name}" for column in self.fields)
        )

    def read(self, normalized_df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Parse fields into typed output columns and append ``extra_exprs``. Unparseable values become null."""
        exprs = {column.read_name: column.read_sql for column in self.fields} | dict(
            self.derived
        )
        return normalized_df.selectExpr(
            *(f"{sql} AS {name}" for name, sql in exprs.items()), *extra_exprs
        )


def read_export(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a Parquet export into typed canonical columns, tolerating schema drift (renamed, added or dropped columns)."""
    export_df = spark.read.parquet(path)
    mapping = layout.match(export_df.columns)
    if mapping.missing or mapping.unexpected:
        log.warning(
            "%s: missing columns %s, unexpected columns %s",
            path,
            mapping.missing,
            mapping.unexpected,
        )
    return layout.read(layout.tidy(layout.align(export_df)))
