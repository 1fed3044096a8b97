"""Table specs: plain data that says how a delivered file becomes a typed, constrained table."""

from collections.abc import Callable
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)


class FieldType(Enum):
    """What a delivered text stands for; the value is its type in Silver."""

    TEXT = StringType()
    AMOUNT = DecimalType(10, 2)
    DATE = DateType()
    INTEGER = IntegerType()


@dataclass(frozen=True)
class Field:
    """One column of a delivered file.

    ``width`` limits the characters of a text. A ``required`` field may be empty but not null; in
    any other, empty becomes null. A field that is not ``kept`` stays in Raw and is never checked.
    """

    name: str
    width: int | None = None
    kind: FieldType = FieldType.TEXT
    required: bool = False
    non_negative: bool = False
    kept: bool = True


@dataclass(frozen=True)
class DerivedColumn:
    """A Silver column computed from the typed ones."""

    name: str
    data_type: DataType
    expression: Callable[[], Column]


@dataclass(frozen=True)
class TableSpec:
    """An entity with its file layout, its Raw table and its Silver table.

    ``link`` is the column that ties a parent to its children, ``unique`` the columns that no two
    rows may share, and ``row_id`` the generated key of a table whose file carries none.
    """

    entity: str
    fields: tuple[Field, ...]
    link: str
    unique: tuple[str, ...] = ()
    row_id: str | None = None
    derived: tuple[DerivedColumn, ...] = ()

    @property
    def raw_table(self) -> str:
        return f"raw_{self.entity}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.entity}"

    @property
    def quarantine_table(self) -> str:
        return f"quarantine_{self.entity}"

    @property
    def feed_table(self) -> str:
        return f"feed_{self.entity}"

    @property
    def raw_columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def kept_fields(self) -> list[Field]:
        return [field for field in self.fields if field.kept]

    @property
    def raw_schema(self) -> StructType:
        return StructType(
            [StructField(name, StringType()) for name in self.raw_columns]
        )

    @property
    def silver_schema(self) -> StructType:
        key = [StructField(self.row_id, LongType())] if self.row_id else []
        typed = [
            StructField(field.name, field.kind.value) for field in self.kept_fields
        ]
        derived = [
            StructField(column.name, column.data_type) for column in self.derived
        ]
        return StructType(key + typed + derived)

    def field(self, name: str) -> Field:
        """The field called ``name``."""
        return self.fields[self.raw_columns.index(name)]

    def file_name(self, year: int) -> str:
        """The name under which a year's file is delivered, such as ``2025_Viagem.csv``."""
        return f"{year}_{self.entity.capitalize()}.csv"
