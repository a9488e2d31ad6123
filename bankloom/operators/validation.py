"""Spark SQL expressions that validate JSON documents and typed records against their declared schemas.

Documents are variants, which preserve information that ``from_json`` discards: whether a key is
missing or null, and the JSON type of each value. A validation error is a message such as
``location.city is invalid``; valid values produce null.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bankloom.functions.json_values import NUMBER_TYPES
from bankloom.functions.text import CATEGORY_SEPARATOR
from bankloom.schema.shapes import (
    Date,
    Field,
    Boolean,
    ListOf,
    Number,
    Record,
    JsonType,
    Text,
    Timestamp,
    to_struct_type,
)

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)?"
# ISO 8601 basic format, which omits the date and time separators.
_COMPACT_TIMESTAMP_PATTERN = "^([0-9]{4})([0-9]{2})([0-9]{2})T([0-9]{2})([0-9]{2})"
_TIMEZONE_PATTERN = "(?:Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)?"


def first_validation_error(
    document_col: str, schema: JsonType, path: str = "$"
) -> Column:
    """Return the first validation error in a variant or variant array column, or null if the document is valid."""
    return F.expr(_value_error_sql(document_col, schema, path))


def record_validation_errors(document_col: str, record: Record) -> Column:
    """Return a ``(row_pos, field, reason, detail)`` struct for every invalid field of every array element.

    ``reason`` is ``missing``, ``null`` or ``invalid``. Non-object elements are reported with the field ``$``.
    """
    field_errors = ", ".join(
        f"named_struct('row_pos', pos, 'field', '{name}', 'reason', {_error_reason_sql(f'r.`{name}`')}, "
        f"'detail', {_field_error_sql(f'r.`{name}`', field, f'$.{name}')})"
        for name, field in record.fields.items()
    )
    non_object_error = "named_struct('row_pos', pos, 'field', '$', 'reason', 'invalid', 'detail', '$ is invalid')"
    return F.expr(
        f"flatten(transform(try_cast({document_col} AS ARRAY<{_variant_struct_type(record)}>), (r, pos) -> "
        f"IF(r IS NULL, array({non_object_error}), filter(array({field_errors}), f -> f.detail IS NOT NULL))))"
    )


def cast_document(document_col: str, schema: JsonType) -> Column:
    """Cast a valid document to the Spark type defined by its schema."""
    return F.expr(
        _parse_nested_timestamps_sql(
            f"try_cast({document_col} AS {_type_with_string_timestamps(schema)})",
            schema,
        )
    )


def first_constraint_violation(record: Record) -> Column:
    """Return the first violation of the not-null or length constraints of ``record`` in typed columns."""
    return F.expr(_first(_constraint_violations_sql(record, "")))


def is_valid_when_serialized(record: Record) -> Column:
    """Check whether typed columns would conform to ``record`` if serialized to JSON with all fields included."""
    return F.expr(_serialized_fields_valid_sql(record, ""))


def _serialized_fields_valid_sql(record: Record, prefix: str) -> str:
    fields = {f"{prefix}`{name}`": field for name, field in record.fields.items()}
    return " AND ".join(
        f"IF({path} IS NULL, {field.may_be_null}, {_written(path, field.shape)})"
        for path, field in fields.items()
    )


def _written(value: str, schema: JsonType) -> str:
    match schema:
        case Record():
            return _serialized_fields_valid_sql(schema, f"{value}.")
        case ListOf(element=element, max_joined_length=limit):
            length_check = (
                f" AND length(array_join({value}, '{CATEGORY_SEPARATOR}')) <= {limit}"
                if limit
                else ""
            )
            return f"forall({value}, e -> e IS NOT NULL AND {_written('e', element)}){length_check}"
        case Text(max_length=int(limit)):
            return f"length({value}) <= {limit}"
        case Date() | Timestamp():
            return f"year({value}) BETWEEN 1 AND 9999"
    return "true"


def _first(errors: Iterable[str]) -> str:
    return f"coalesce({', '.join(errors)})"


def _variant_struct_type(record: Record) -> str:
    """Return the record's struct type with every field typed as a variant. Missing keys become SQL nulls."""
    return to_struct_type(dict.fromkeys(record.fields, "VARIANT"))


def _error_reason_sql(value: str) -> str:
    return f"CASE WHEN {value} IS NULL THEN 'missing' WHEN is_variant_null({value}) THEN 'null' ELSE 'invalid' END"


def _field_error_sql(value: str, field: Field, path: str) -> str:
    missing_error = "NULL" if field.may_be_missing else f"'{path} is missing'"
    null_error = "NULL" if field.may_be_null else f"'{path} is null'"
    return (
        f"CASE WHEN {value} IS NULL THEN {missing_error} WHEN is_variant_null({value}) THEN {null_error} "
        f"ELSE {_value_error_sql(value, field.shape, path)} END"
    )


def _value_error_sql(value: str, schema: JsonType, path: str) -> str:
    invalid_error = f"'{path} is invalid'"
    match schema:
        case Record():
            return _first_record_error_sql(
                f"array(try_cast({value} AS {_variant_struct_type(schema)}))",
                schema,
                path,
            )
        case ListOf(element=Record() as record):
            records = f"coalesce(try_cast({value} AS ARRAY<{_variant_struct_type(record)}>), array(NULL))"
            return _first_record_error_sql(records, record, f"{path}[]")
        case _:
            return f"IF({_matches_type_sql(value, schema)}, NULL, {invalid_error})"


def _first_record_error_sql(records: str, record: Record, path: str) -> str:
    first_field_error = _first(
        _field_error_sql(f"r.`{name}`", field, f"{path}.{name}")
        for name, field in record.fields.items()
    )
    errors = f"transform({records}, r -> IF(r IS NULL, '{path} is invalid', {first_field_error}))"
    return f"get(filter({errors}, fault -> fault IS NOT NULL), 0)"


def _matches_type_sql(value: str, schema: JsonType) -> str:
    """Build a predicate that is true if a variant matches a scalar or scalar list type, and false or null otherwise."""
    json_type = f"schema_of_variant({value})"
    text = f"CAST({value} AS STRING)"
    match schema:
        case Text(max_length=None):
            return f"{json_type} = 'STRING'"
        case Text(max_length=limit):
            return f"{json_type} = 'STRING' AND length({text}) <= {limit}"
        case Number(sql=sql):
            return f"{json_type} RLIKE '{NUMBER_TYPES}' AND try_cast({value} AS {sql}) IS NOT NULL"
        case Boolean():
            return f"{json_type} = 'BOOLEAN'"
        case Date():
            return rf"{text} RLIKE r'^{_DATE_PATTERN}\z' AND try_cast({text} AS DATE) IS NOT NULL"
        case Timestamp():
            return f"{_parse_timestamp_sql(text)} IS NOT NULL"
        case ListOf(element=element, max_joined_length=None):
            return f"forall(try_cast({value} AS ARRAY<VARIANT>), e -> {_matches_type_sql('e', element)})"
        case ListOf(element=element, max_joined_length=limit):
            joined = f"array_join(try_cast({value} AS ARRAY<STRING>), '{CATEGORY_SEPARATOR}')"
            return f"{_matches_type_sql(value, ListOf(element))} AND length({joined}) <= {limit}"
    raise TypeError(f"Not a scalar shape: {schema!r}")


def _parse_timestamp_sql(text: str) -> str:
    for seconds_regex, seconds_repl in (("([0-9]{2})", ":$6"), ("(?!:)", "")):
        text = f"regexp_replace({text}, '{_COMPACT_TIMESTAMP_PATTERN}{seconds_regex}', '$1-$2-$3T$4:$5{seconds_repl}')"
    without_zone = rf"regexp_extract({text}, r'^({_DATE_PATTERN}[T ]{_TIME_PATTERN}){_TIMEZONE_PATTERN}\z', 1)"
    return f"try_cast(replace({without_zone}, ',', '.') AS TIMESTAMP_NTZ)"


def _type_with_string_timestamps(schema: JsonType) -> str:
    return schema.sql.replace(Timestamp.sql, Text.sql)


def _parse_nested_timestamps_sql(value: str, schema: JsonType) -> str:
    """Build SQL to parse the timestamps in ``value``. A plain cast rejects some ISO formats, such as ``10:30Z``."""
    match schema:
        case _ if Timestamp.sql not in schema.sql:
            return value
        case ListOf(element=Record() as record):
            fields = ", ".join(
                f"'{name}', {_parse_nested_timestamps_sql(f'r.`{name}`', field.shape)}"
                for name, field in record.fields.items()
            )
            return f"transform({value}, r -> named_struct({fields}))"
        case ListOf(element=element):
            return (
                f"transform({value}, e -> {_parse_nested_timestamps_sql('e', element)})"
            )
        case Record():
            return (
                f"{_parse_nested_timestamps_sql(f'array({value})', ListOf(schema))}[0]"
            )
        case _:
            return _parse_timestamp_sql(value)


def _constraint_violations_sql(record: Record, prefix: str) -> Iterable[str]:
    for name, field in record.fields.items():
        path = prefix + name
        value = ".".join(f"`{segment}`" for segment in path.split("."))
        if not field.may_be_null:
            yield f"IF({value} IS NULL, '{path} is null', NULL)"
        match field.shape:
            case Text(max_length=int(limit)):
                yield f"IF(length({value}) > {limit}, '{path} is too long', NULL)"
            case ListOf(element=Text(max_length=int(limit))):
                yield f"IF(exists({value}, e -> length(e) > {limit}), '{path} is too long', NULL)"
            case Record() as nested:
                yield from _constraint_violations_sql(nested, f"{path}.")
