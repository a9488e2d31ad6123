"""Validate and cast deeply nested documents one list element at a time, to support documents of any size."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankloom.operators.documents import (
    PROBLEM_RANK,
    TOO_LARGE,
    corruption_reason,
    parse_documents,
)
from bankloom.operators.json_chunks import extract_list_elements
from bankloom.operators.validation import first_validation_error, cast_document
from bankloom.schema.shapes import ListOf, Number, Record, JsonType
from bankloom.scratch import materialize

ROOT = "root"


class _SchemaNode(NamedTuple):
    """The schema of the root or of one list's elements, with the JSON path used in validation errors."""

    name: str
    path: str
    record: Record


@dataclass(frozen=True)
class NestedDocuments:
    """Materialized rows for the root and for each list's elements, keyed by list name."""

    levels: Mapping[str, DataFrame]

    def records(self, name: str) -> DataFrame:
        """Return a list's elements as the typed struct ``name``, with ``file_path``, ``position`` and inherited columns."""
        return self.levels[name].filter(F.col("part") == name)

    def problems(self) -> DataFrame:
        """Return the most severe ``problem`` and its ``detail`` for each invalid ``file_path``."""
        distinct_levels = {id(level): level for level in self.levels.values()}.values()
        level_results = (
            level.select("file_path", "position", "problem", "detail")
            for level in distinct_levels
        )
        most_severe = F.expr(
            f"min(({PROBLEM_RANK} AS rank, position, problem, detail)) AS worst"
        )
        by_file = (
            reduce(DataFrame.union, level_results)
            .filter("problem IS NOT NULL")
            .groupBy("file_path")
            .agg(most_severe)
        )
        return by_file.select("file_path", "worst.problem", "worst.detail")


def read_nested(
    chunks: DataFrame, schema: Record, inherited_fields: Mapping[str, str]
) -> NestedDocuments:
    """Parse each element once, level by level, and validate it against the matching node of ``schema``.

    Lists in the schema must contain records and have unique names. ``inherited_fields`` maps the root or a list
    to one field that all its descendants get as a column. Elements of undeclared lists only need to be well-formed.
    """
    elements = extract_list_elements(chunks).withColumnRenamed("element_at", "position")
    levels = {}
    nodes, nesting, inherited_cols = [_SchemaNode(ROOT, "$", schema)], 0, []
    tagged_elements = elements.filter("nesting = 0").withColumn("part", F.lit(ROOT))
    while True:
        level = materialize(
            _validate_elements(tagged_elements, nodes).drop(
                "body", "document", "records", "nesting", "list_at"
            )
        )
        levels |= dict.fromkeys((node.name for node in nodes), level)
        child_nodes = {
            f"{node.name}{path[len(node.path) :]}": child
            for node in nodes
            for path, child in _iter_list_fields(node)
        }
        if not child_nodes:
            return NestedDocuments(levels)
        list_refs = ", ".join(
            f"({list_col}[0] AS list_at, '{node.name}' AS part)"
            for list_col, node in child_nodes.items()
        )
        new_inherited_cols = (
            f"{node.name}.{inherited_fields[node.name]}"
            for node in nodes
            if node.name in inherited_fields
        )
        parents = level.selectExpr(
            "file_path",
            *inherited_cols,
            *new_inherited_cols,
            f"inline(array({list_refs}))",
        )
        nodes, nesting, inherited_cols = (
            list(child_nodes.values()),
            nesting + 1,
            parents.columns[1:-2],
        )
        is_leaf_level = not any(any(_iter_list_fields(node)) for node in nodes)
        child_elements = elements.filter(
            f"nesting {'>=' if is_leaf_level else '='} {nesting}"
        )
        tagged_elements = child_elements.join(parents, ["file_path", "list_at"], "left")


def _validate_elements(elements: DataFrame, nodes: list[_SchemaNode]) -> DataFrame:
    reason = corruption_reason(is_array_rooted=F.lit(False))
    element_problem = F.when(reason.isin("empty", "malformed"), "malformed").when(
        reason == TOO_LARGE, TOO_LARGE
    )
    problem = (
        F.when(F.isnull("body"), TOO_LARGE)
        .when(F.expr("nesting = 0"), reason)
        .otherwise(element_problem)
    )
    matches_node = {
        node: F.expr(f"part = '{node.name}' AND problem IS NULL") for node in nodes
    }
    errors = (
        F.when(
            matches_node[node],
            first_validation_error("document", _shallow_schema(node.record), node.path),
        )
        for node in nodes
    )
    typed_cols = {
        node.name: F.when(
            matches_node[node], cast_document("document", _shallow_schema(node.record))
        )
        for node in nodes
    }
    return (
        parse_documents(elements)
        .withColumn("problem", problem)
        .withColumn("detail", F.coalesce(*errors))
        .withColumn("problem", F.expr("IF(detail IS NULL, problem, 'invalid')"))
        .withColumns(typed_cols)
    )


def _iter_list_fields(node: _SchemaNode) -> Iterator[tuple[str, _SchemaNode]]:
    for name, field in node.record.fields.items():
        path = f"{node.path}.{name}"
        if isinstance(field.shape, ListOf):
            yield path, _SchemaNode(name, f"{path}[]", field.shape.element)
        elif isinstance(field.shape, Record):
            yield from _iter_list_fields(_SchemaNode(name, path, field.shape))


def _shallow_schema(schema: JsonType) -> JsonType:
    """Return the schema of an element whose nested lists have been replaced with offset placeholders."""
    match schema:
        case ListOf():
            return ListOf(Number("BIGINT"))
        case Record():
            return Record(
                **{
                    name: replace(field, shape=_shallow_schema(field.shape))
                    for name, field in schema.fields.items()
                }
            )
    return schema
