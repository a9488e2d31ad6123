"""Types for declaring the schemas of provider JSON documents.

A Spark schema cannot express that a key must be present but may be null, or that a string has a
maximum length. These types carry such constraints and map to the corresponding Spark SQL types.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Text:
    """A JSON string of at most ``max_length`` characters; ``None`` allows any length."""

    max_length: int | None = 255
    sql = "STRING"


@dataclass(frozen=True)
class Number:
    """A JSON number that fits the SQL type after rounding (decimals) or truncation (integers)."""

    sql: str


@dataclass(frozen=True)
class Boolean:
    """A JSON boolean."""

    sql = "BOOLEAN"


@dataclass(frozen=True)
class Date:
    """A valid calendar date in ``yyyy-MM-dd`` format."""

    sql = "DATE"


@dataclass(frozen=True)
class Timestamp:
    """An ISO 8601 timestamp. The time zone designator is dropped."""

    sql = "TIMESTAMP_NTZ"


@dataclass(frozen=True)
class ListOf:
    """An array of non-null elements. ``max_joined_length`` limits its length when stored as a joined string."""

    element: JsonType
    max_joined_length: int | None = None

    @property
    def sql(self) -> str:
        return f"ARRAY<{self.element.sql}>"


@dataclass(frozen=True)
class Field:
    shape: JsonType
    may_be_missing: bool = True
    may_be_null: bool = True


class Record:
    """A JSON object. Unknown keys are ignored; types not wrapped in ``Field`` are optional and nullable."""

    def __init__(self, **fields: Field | JsonType):
        self.fields = {
            name: field if isinstance(field, Field) else Field(field)
            for name, field in fields.items()
        }

    @property
    def sql(self) -> str:
        return to_struct_type(self.types())

    def types(self) -> dict[str, str]:
        """Return the SQL type of each field, keyed by field name."""
        return {name: field.shape.sql for name, field in self.fields.items()}

    def scalar_types(self, prefix: str = "") -> dict[str, str]:
        """Return the SQL type of each scalar field, keyed by ``prefix`` plus the field name."""
        return {
            prefix + name: field.shape.sql
            for name, field in self.fields.items()
            if not isinstance(field.shape, ListOf | Record)
        }


JsonType = Text | Number | Boolean | Date | Timestamp | ListOf | Record


def required(json_type: JsonType) -> Field:
    """Declare a field that must be present and non-null."""
    return Field(json_type, may_be_missing=False, may_be_null=False)


def nullable(json_type: JsonType) -> Field:
    """Declare a field that must be present but may be null."""
    return Field(json_type, may_be_missing=False)


def optional_non_null(json_type: JsonType) -> Field:
    """Declare a field that may be missing but must be non-null if present."""
    return Field(json_type, may_be_null=False)


def to_struct_type(types: dict[str, str]) -> str:
    return (
        "STRUCT<"
        + ", ".join(f"`{name}`: {sql_type}" for name, sql_type in types.items())
        + ">"
    )


def to_ddl(types: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in types.items())
