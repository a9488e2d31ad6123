"""Detect structural faults in conversations and repair them with minimum-cost edits.

Each conversation is processed as one row with an array of turns. Text stays in the JVM, and Python receives
one symbol per turn. Oversized conversations are split into segments that are repaired in parallel: a 4 x 4
cost matrix per segment is enough to derive each segment's start state and suffix costs.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from bankloom.llm.frames import column, digest, as_utf8_text
from bankloom.llm.turn_edits import (
    START,
    STATES,
    INVALID_SYMBOL,
    Edit,
    EditCosts,
    cheapest_edits,
    min_plus,
)
from bankloom.operators.lookup import lookup
from bankloom.operators.sequences import with_positions
from bankloom.scratch import materialize
from bankloom.session import distribute_package

# Target segment size. Each turn counts as its text size plus TURN_BYTES of overhead.
SEGMENT_BYTES = 1 << 20
TURN_BYTES = 256

FAULTS = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")

_ORDER_COLUMNS = ("turn", "role", "text")
_SYMBOL_EXPR = f"""CASE WHEN fault IN ('blank', 'duplicate') THEN '{INVALID_SYMBOL}'
                   WHEN fault = 'truncated' THEN upper(initial) ELSE initial END"""
_EDITS_SCHEMA = "array<struct<letter: string, place: int, role: string, cost: long>>"
_APPLY_EDITS_EXPR = """transform(plan, edit -> named_struct(
    'edit', edit.letter, 'cost', edit.cost, 'turn', turns[edit.place].turn, 'fault', turns[edit.place].fault,
    'old_role', turns[edit.place].role, 'role', coalesce(edit.role, turns[edit.place].role),
    'text', coalesce(turns[edit.place].text, '')
))"""

Row = dict[str, Any]


@dataclass(frozen=True)
class RepairResult:
    """Repaired segments, one per row: ``whole`` for unsplit conversations and ``split`` for oversized ones, if any."""

    whole: DataFrame
    split: DataFrame | None

    def edits(self) -> DataFrame:
        """Return one row per edit. ``segment`` and ``step`` define the order within each ``conv_id``.

        ``edit`` is K (keep), R (relabel), D (delete) or I (insert), with its ``cost``. ``turn``, ``fault`` and
        ``old_role`` describe the source row and are null for insertions; ``role`` and ``text`` are post-edit values.
        """
        segments = (
            self.whole if self.split is None else self.whole.unionByName(self.split)
        )
        steps = segments.selectExpr(
            "conv_id", "segment", "posexplode(edits) AS (step, own)"
        )
        return steps.select("conv_id", "segment", "step", "own.*")

    def turns(self) -> DataFrame:
        """Return ``conv_id``, ``role`` and ``text`` per repaired turn. ``segment`` and ``step`` define the order."""
        return (
            self.edits()
            .where("edit != 'D'")
            .select("conv_id", "segment", "step", "role", "text")
        )

    def report(self) -> DataFrame:
        """Return one row per ``conv_id`` with ``COUNT_COLUMNS``, the edit codes as ``audit``, and ``repaired_sha256``.

        The digest covers the repaired turns as ``role:text`` lines. SHA-256 cannot be parallelized, so the
        repaired segments of a large conversation are hashed incrementally, in order.
        """
        columns = (
            *("conv_id", "segment", *COUNT_COLUMNS),
            "array_join(edits.edit, '') AS audit",
            r"array_join(transform(filter(edits, e -> e.edit != 'D'), e -> e.role || ':' || e.text), '\n') AS lines",
        )
        hashed = self.whole.selectExpr(*columns).withColumn(
            "repaired_sha256", F.sha2("lines", 256)
        )
        unsplit = hashed.drop("segment", "lines")
        if self.split is None:
            return unsplit
        return unsplit.union(
            _scan_segments(
                self.split.selectExpr(*columns),
                F.asc("segment"),
                _summarize_segments,
                unsplit.schema,
            )
        )


def repair_conversations(
    turns: DataFrame,
    *,
    costs: EditCosts = EditCosts(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> RepairResult:
    """Repair each conversation so it is empty or has an optional system turn followed by user/assistant pairs.

    Rows are ordered by turn (nulls first), then role, then text. Each row gets the first fault that applies:
    ``blank`` if its text is all ASCII whitespace, ``duplicate`` if an earlier row has the same role and text, and
    ``truncated`` unless its text ends in ``.``, ``!`` or ``?``. Blank and duplicate rows are always deleted. Other
    rows are kept, deleted, or relabeled with the expected role, and empty turns may be inserted. Roles are
    compared by their first letter. Cost ties are broken by the lexicographic order of the edit codes.

    ``gaps`` counts skipped turn numbers (null on long overflow), and ``illegal`` counts adjacent row
    pairs whose role initials are not ``su``, ``ua`` or ``au``.

    Null roles and texts are treated as empty strings, and rows with a null id form one conversation. Repeated
    rows count as duplicates. Other columns are ignored, and empty input produces empty output.
    """
    rows = turns.select(
        column(id_col).alias("conv_id"),
        column(turn_col).cast("long").alias("turn"),
        as_utf8_text(role_col).alias("role"),
        as_utf8_text(text_col).alias("text"),
    )
    n_bytes = F.sum(F.octet_length("text") + TURN_BYTES)
    large_convs = materialize(
        rows.groupBy(F.col("conv_id").alias("large_id"))
        .agg(
            n_bytes.alias("n_bytes"),
            F.ceil(F.count("*") / n_bytes * SEGMENT_BYTES).alias("segment_rows"),
        )
        .where(F.col("n_bytes") > SEGMENT_BYTES)
    )
    if large_convs.isEmpty():
        return RepairResult(
            _repair_segments(_segment_small_conversations(rows), costs), None
        )
    join_condition = F.expr("conv_id <=> large_id")
    segments = _with_segment_context(
        _segment_large_conversations(rows.join(large_convs, join_condition)), costs
    )
    return RepairResult(
        _repair_segments(
            _segment_small_conversations(
                rows.join(large_convs, join_condition, "left_anti")
            ),
            costs,
        ),
        _repair_segments(segments, costs),
    )


def _segment_small_conversations(rows: DataFrame) -> DataFrame:
    """Build one segment per small conversation. Duplicate detection and grouping share a single shuffle."""
    dedup_window = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    flagged = rows.repartition("conv_id").withColumn(
        "is_repeat", F.row_number().over(dedup_window) > 1
    )
    return _aggregate_segments(
        flagged.withColumn("position", F.lit(0)), "conv_id"
    ).selectExpr(
        "*",
        f"{START} AS state",
        "CAST(NULL AS array<double>) AS onward",
        "IF(false, last_row, NULL) AS row_before",
    )


def _segment_large_conversations(rows: DataFrame) -> DataFrame:
    """Split large conversations into consecutive segments using a distributed sort and a partial aggregation."""
    indexed = with_positions(rows, ["conv_id", *_ORDER_COLUMNS], "position")
    indexed = indexed.withColumn(
        "content", F.struct("conv_id", "role", digest(F.col("text")).alias("text"))
    )
    first_positions = indexed.groupBy("content").agg(
        F.min("position").alias("first_position")
    )
    flagged = lookup(indexed, first_positions, ["content"]).withColumn(
        "is_repeat", F.expr("position > first_position")
    )
    return _aggregate_segments(
        flagged.withColumn("part", F.expr("position DIV segment_rows")),
        "conv_id",
        "part",
    ).drop("part")


def _aggregate_segments(rows: DataFrame, *key: str) -> DataFrame:
    last_character = r"right(rtrim(' \t\n\u000B\u000C\r', text), 1)"
    fault = """CASE WHEN last_character = '' THEN 'blank' WHEN is_repeat THEN 'duplicate'
                    WHEN last_character NOT IN ('.', '!', '?') THEN 'truncated' END"""
    initial = "IF(left(role, 1) IN ('s', 'u', 'a'), left(role, 1), 'o')"
    turn = F.struct(
        *_ORDER_COLUMNS,
        "is_repeat",
        "fault",
        "initial",
        F.expr(_SYMBOL_EXPR).alias("symbol"),
    )
    return (
        rows.selectExpr(
            "*", f"{last_character} AS last_character", f"{initial} AS initial"
        )
        .withColumn("fault", F.expr(fault))
        .groupBy(*key)
        .agg(
            F.min("position").cast("long").alias("segment"),
            F.sort_array(F.collect_list(turn)).alias("turns"),
        )
        .selectExpr(
            "*",
            "array_join(turns.symbol, '') AS symbols",
            "(element_at(turns, -1).turn AS turn, element_at(turns, -1).initial AS initial) AS last_row",
        )
    )


def _with_segment_context(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's suffix costs (``onward``) with a backward scan and its start ``state`` with a forward scan."""
    spark = segments.sparkSession
    segments = materialize(segments)
    transfer_udf = _make_row_udf(
        spark, lambda symbols: costs.transfer(symbols).tolist(), "array<array<double>>"
    )
    cost_matrices = segments.select(
        "conv_id", "segment", transfer_udf("symbols").alias("transfer")
    )
    suffix_costs_df = _scan_segments(
        cost_matrices,
        F.desc("segment"),
        partial(_compute_suffix_costs, costs),
        "segment long, onward array<double>",
    )

    def compute_end_states(symbols: str, suffix_costs: list[float] | None) -> list[int]:
        return [
            cheapest_edits(costs, symbols, state, suffix_costs and tuple(suffix_costs))[
                1
            ]
            for state in STATES
        ]

    end_states = _make_row_udf(spark, compute_end_states, "array<int>")(
        "symbols", "onward"
    ).alias("ends")
    transitions = segments.join(suffix_costs_df, "segment").select(
        "conv_id", "segment", "onward", "last_row", end_states
    )
    context_schema = "segment long, onward array<double>, state int, row_before struct<turn: long, initial: string>"
    return segments.join(
        _scan_segments(
            transitions, F.asc("segment"), _compute_start_states, context_schema
        ),
        "segment",
    )


def _compute_suffix_costs(costs: EditCosts, last_first: Iterator[Row]) -> Iterator[Row]:
    suffix_costs = None
    for segment in last_first:
        yield {**segment, "onward": suffix_costs}
        suffix_costs = (
            min_plus(
                np.array(segment["transfer"]),
                np.array(suffix_costs or costs.closing)[:, None],
            )
            .ravel()
            .tolist()
        )


def _compute_start_states(segments: Iterator[Row]) -> Iterator[Row]:
    state, prev_row = START, None
    for segment in segments:
        yield {**segment, "state": state, "row_before": prev_row}
        state = segment["ends"][state]
        prev_row = segment["last_row"]


def _summarize_segments(segments: Iterator[Row]) -> Iterator[Row]:
    totals, audit, hasher, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        io.StringIO(),
        sha256(),
        "",
    )
    for segment in segments:
        totals = {
            name: None if None in (n, segment[name]) else n + segment[name]
            for name, n in totals.items()
        }
        audit.write(segment["audit"])
        if segment["lines"]:
            hasher.update((separator + segment["lines"]).encode())
            separator = "\n"
    totals = {name: n if n is None or n < 2**63 else None for name, n in totals.items()}
    yield {
        **segment,
        **totals,
        "audit": audit.getvalue(),
        "repaired_sha256": hasher.hexdigest(),
    }


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    def plan_edits(
        symbols: str, state: int, suffix_costs: list[float] | None
    ) -> Sequence[Edit]:
        return cheapest_edits(
            costs, symbols, state, suffix_costs and tuple(suffix_costs)
        )[0]

    gap_size = "IF(turn > earlier, try_subtract(turn - 1, earlier), 0L)"
    gaps = f"zip_with(turns.turn, array_prepend(turns.turn, row_before.turn), (turn, earlier) -> {gap_size})"
    planned = segments.withColumn(
        "plan",
        _make_row_udf(segments.sparkSession, plan_edits, _EDITS_SCHEMA)(
            "symbols", "state", "onward"
        ),
    )
    return planned.selectExpr(
        "conv_id",
        "segment",
        f"aggregate({gaps}, 0L, (total, n) -> try_add(total, n)) AS gaps",
        *(
            f"bigint(size(filter(turns.fault, fault -> fault = '{fault}'))) AS {fault}"
            for fault in FAULTS
        ),
        "bigint(regexp_count(concat_ws('', row_before.initial, turns.initial), '(?!su|ua|au).(?=.)')) AS illegal",
        "aggregate(plan.cost, 0L, (total, cost) -> total + cost) AS cost",
        f"{_APPLY_EDITS_EXPR} AS edits",
    )


def _make_row_udf(
    spark: SparkSession, function: Callable[..., Any], return_type: str
) -> Callable[..., Column]:
    """Wrap a row-wise ``function`` in an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(values.to_pylist() for values in arrays))), arrow_type
        )

    distribute_package(spark)
    return F.arrow_udf(process_batch, return_type)


def _scan_segments(
    segments: DataFrame,
    order: Column,
    function: Callable[[Iterator[Row]], Iterator[Row]],
    schema: StructType | str,
) -> DataFrame:
    """Stream each conversation's ``segments`` through ``function`` in ``order``, without buffering them all."""
    distribute_package(segments.sparkSession)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        results = (
            result
            for _, group in groupby(rows, itemgetter("conv_id"))
            for result in function(group)
        )
        while chunk := list(islice(results, 64)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return (
        segments.repartition("conv_id")
        .sortWithinPartitions("conv_id", order)
        .mapInArrow(process_partition, schema)
    )
