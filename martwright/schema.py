"""Declarative table definitions: columns, defaults, keys and constraints.

Parquet enforces none of these. `operators.constraints` and `operators.cascade` read the
definitions and enforce them on whole DataFrames.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
MONEY = DecimalType(10, 2)
RATE = DecimalType(5, 2)
TEXT_LIST = ArrayType(TEXT)


class OnDelete(Enum):
    """The referential action applied to a child row when its parent is deleted."""

    CASCADE = "cascade"
    SET_NULL = "set null"
    RESTRICT = "restrict"


@dataclass(frozen=True)
class Field:
    """A column definition. `check` is a row-level CHECK constraint; as in SQL, null passes."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    check: str | None = None
    default: object = None


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key to `parent`. The referenced column is `named`, defaulting to `column`."""

    column: str
    parent: str
    on_delete: OnDelete
    named: str | None = None

    @property
    def parent_column(self) -> str:
        return self.named or self.column


@dataclass(frozen=True)
class Table:
    """A table definition with its primary key, unique keys, foreign keys and partition column.

    Sorting files by the `sort_by` date column enables data skipping within a partition.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partition_by: str | None = None
    sort_by: str | None = None

    @classmethod
    def from_schema(
        cls, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        """Define a table without keys or constraints, such as a report section."""
        fields = tuple(Field(field.name, field.dataType) for field in schema)
        return cls(name, fields, partition_by=partition_by)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def key_column(self) -> str:
        """The primary key column. Only valid for single-column keys."""
        (column,) = self.key
        return column

    @property
    def attributes(self) -> tuple[Field, ...]:
        """The fields that are not part of the primary key."""
        return tuple(field for field in self.fields if field.name not in self.key)

    def pick(self, *names: str) -> tuple[Field, ...]:
        """Return the named fields in the order given."""
        fields_by_name = {field.name: field for field in self.fields}
        return tuple(fields_by_name[name] for name in names)
