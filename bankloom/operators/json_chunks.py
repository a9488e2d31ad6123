"""Split JSON documents of any size into their list elements, one byte chunk at a time.

Splitting a chunk requires its start state: whether it starts inside a string, and which brackets are open.
Each chunk is first summarized for all three possible start modes. A sequential pass over one narrow row per chunk
then resolves the actual start states, and the chunks are split in parallel. Nothing is parsed or validated here:
every byte except the commas between elements ends up in an element, so Spark's parser still sees every syntax error.

An element is identified by its byte offset. Each nested list is replaced with ``[<offset of that list>]``.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from bankloom.operators.lookup import lookup
from bankloom.scratch import materialize
from bankloom.session import distribute_package
from bankloom.sources.stored_files import with_content

CHUNK_BYTES = 2 * 1024 * 1024
# Spark's limits on JSON nesting depth and on the size of a variant value.
MAX_DEPTH = 1000
MAX_ELEMENT_BYTES = 128 * 1024 * 1024

_MODES = _OUTSIDE, _IN_STRING, _AFTER_BACKSLASH = range(3)
_COMMA, _QUOTE, _BACKSLASH, _LIST = b',"\\['
_IS_SPECIAL = np.isin(np.arange(256), list(b'"[]{},'))
_DEPTH_DELTA = np.isin(np.arange(256), list(b"[{")).astype(np.int8) - np.isin(
    np.arange(256), list(b"]}")
)

# The stack of unclosed brackets, each followed by its most recent comma.
_OPEN_DELIMITERS_TYPE = pa.list_(pa.struct({"mark": pa.int16(), "at": pa.int64()}))
_CHUNK_FIELDS = {"file_path": pa.string(), "start": pa.int64()}
_STATE_FIELDS = {"mode": pa.int8(), "open_marks": _OPEN_DELIMITERS_TYPE}
_SUMMARY_SCHEMA = pa.schema(
    {
        **_CHUNK_FIELDS,
        "end": pa.int64(),
        "by_mode": pa.list_(pa.struct({**_STATE_FIELDS, "n_closed": pa.int64()})),
    }
)
_START_STATE_SCHEMA = pa.schema({**_CHUNK_FIELDS, **_STATE_FIELDS})
_ELEMENT_KEY = ("file_path", "nesting", "list_at", "element_at")
_FRAGMENT_SCHEMA = """file_path STRING, nesting BIGINT, list_at BIGINT, element_at BIGINT, at BIGINT,
             is_whole BOOLEAN, ends_list BOOLEAN, child_at BIGINT, text BINARY"""


def read_file_chunks(files: DataFrame) -> DataFrame:
    """Split files into rows of ``start``, ``is_last`` and ``content``. Files without a ``body`` are read by byte range."""
    start_expr = (
        f"explode(sequence(0L, greatest(n_bytes - 1, 0), {CHUNK_BYTES}L)) AS start"
    )
    is_last_expr = f"start + {CHUNK_BYTES} >= n_bytes AS is_last"
    if "body" not in files.columns:
        ranges = files.selectExpr("*", start_expr).selectExpr("*", is_last_expr)
        return with_content(
            ranges, "start", f"least(n_bytes - start, {CHUNK_BYTES})"
        ).drop("stored_at", "n_bytes")
    file_bytes = files.selectExpr(
        "* EXCEPT (body)", "binary(coalesce(body, '')) AS bytes"
    )
    ranges = file_bytes.selectExpr(
        "*", start_expr.replace("n_bytes", "length(bytes)"), "length(bytes) AS n_bytes"
    )
    content_expr = f"substring(bytes, int(start) + 1, {CHUNK_BYTES}) AS content"
    return ranges.selectExpr("* EXCEPT (bytes, n_bytes)", is_last_expr, content_expr)


def extract_list_elements(chunks: DataFrame, max_nesting: int = MAX_DEPTH) -> DataFrame:
    """Return the root and every list element of each ``file_path`` as ``body``. ``chunks`` is scanned twice.

    ``nesting`` is the number of enclosing lists, ``list_at`` identifies the innermost one, and ``element_at``
    increases in document order. The body is null if the element is too large even without its nested lists.
    Elements at ``max_nesting`` are not split further and keep their lists inline.
    """
    distribute_package(chunks.sparkSession)
    chunks = chunks.select(*_CHUNK_FIELDS, "is_last", "content")
    summaries = chunks.where("NOT is_last").mapInArrow(
        _summarize_batches, from_arrow_schema(_SUMMARY_SCHEMA)
    )
    sorted_summaries = summaries.repartition("file_path").sortWithinPartitions(
        *_CHUNK_FIELDS
    )
    later_chunks = chunks.where("start > 0").join(
        sorted_summaries.mapInArrow(
            _resolve_start_state_batches, from_arrow_schema(_START_STATE_SCHEMA)
        ),
        [*_CHUNK_FIELDS],
    )
    chunks_with_state = later_chunks.unionByName(
        chunks.where("start = 0"), allowMissingColumns=True
    )
    text = F.expr("concat_ws('', string(text), nullif(child_at, -1))")
    raw_fragments = chunks_with_state.mapInArrow(
        partial(_split_batches, max_nesting=max_nesting), _FRAGMENT_SCHEMA
    )
    fragments = materialize(raw_fragments.withColumn("text", text).drop("child_at"))

    partial_elements = fragments.where("NOT is_whole")
    sizes = partial_elements.groupBy(*_ELEMENT_KEY).agg(
        F.expr(f"sum(octet_length(text)) > {MAX_ELEMENT_BYTES} AS is_too_large")
    )
    reassembled = (
        lookup(partial_elements, sizes.where("is_too_large"), _ELEMENT_KEY, "left")
        .selectExpr("* EXCEPT (text)", "IF(is_too_large, NULL, (at, text)) AS part")
        .groupBy(*_ELEMENT_KEY, "is_too_large")
        .agg(
            F.expr("any(ends_list) AS ends_list"),
            F.expr("sort_array(collect_list(part)).text AS texts"),
        )
        .selectExpr(
            *_ELEMENT_KEY,
            "ends_list",
            "IF(is_too_large, NULL, array_join(texts, '')) AS text",
        )
    )
    is_empty_list = (
        r"element_at = list_at AND ends_list AND text RLIKE r'^[ \t\r\n]*+\z'"
    )
    elements = reassembled.union(
        fragments.where("is_whole").select(reassembled.columns)
    )
    return elements.where(f"({is_empty_list}) IS NOT TRUE").selectExpr(
        *_ELEMENT_KEY, "text AS body"
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _find_delimiters(data: np.ndarray, mode: int) -> tuple[np.ndarray, int]:
    """Return the positions of brackets and commas outside strings, and the end mode, for a chunk starting in ``mode``."""
    backslashes = np.append(
        np.full(int(mode == _AFTER_BACKSLASH), -1), np.flatnonzero(data == _BACKSLASH)
    )
    run_starts = np.maximum.accumulate(
        np.where(np.diff(backslashes, prepend=-3) > 1, backslashes, -1)
    )
    is_unescaped = np.ones(len(data) + 1, bool)
    is_unescaped[backslashes[(backslashes - run_starts) % 2 == 0] + 1] = False
    special_positions = np.flatnonzero(_IS_SPECIAL[data] & is_unescaped[:-1])
    is_quote = data[special_positions] == _QUOTE
    in_string = np.logical_xor.accumulate(np.append(mode != _OUTSIDE, is_quote))
    end_mode = (
        (_IN_STRING if is_unescaped[-1] else _AFTER_BACKSLASH)
        if in_string[-1]
        else _OUTSIDE
    )
    return special_positions[~is_quote & ~in_string[1:]], end_mode


def _summarize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_rows(batches):
        data, start = np.frombuffer(chunk["content"], np.uint8), chunk["start"]
        by_mode = [_summarize_chunk(data, start, mode) for mode in _MODES]
        yield pa.RecordBatch.from_pylist(
            [{**chunk, "end": start + len(data), "by_mode": by_mode}], _SUMMARY_SCHEMA
        )


def _summarize_chunk(data: np.ndarray, start: int, mode: int) -> dict[str, Any]:
    """Return a chunk's end mode, the delimiters it leaves open, and the number of earlier brackets it closes."""
    positions, end_mode = _find_delimiters(data, mode)
    deltas = _DEPTH_DELTA[data[positions]]
    depth = np.cumsum(deltas)
    positions = positions[
        (deltas >= 0) & (depth == np.minimum.accumulate(depth[::-1])[::-1])
    ]
    is_comma = np.append(data[positions] == _COMMA, False)
    positions = positions[~(is_comma[:-1] & is_comma[1:])][: 2 * MAX_DEPTH + 1]
    open_marks = [{"mark": int(data[pos]), "at": start + int(pos)} for pos in positions]
    return {
        "mode": end_mode,
        "open_marks": open_marks,
        "n_closed": -int(depth.min(initial=0)),
    }


def _resolve_start_state_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    start_states = (
        row
        for _, summaries in groupby(_iter_rows(batches), itemgetter("file_path"))
        for row in _resolve_start_states(summaries)
    )
    while rows := list(islice(start_states, 1000)):
        yield pa.RecordBatch.from_pylist(rows, _START_STATE_SCHEMA)


def _resolve_start_states(
    summaries: Iterator[dict[str, Any]],
) -> Iterator[dict[str, Any]]:
    """For each of a document's chunk summaries, yield the start state of the next chunk."""
    mode, stack = _OUTSIDE, []
    for chunk in summaries:
        summary = chunk["by_mode"][mode]
        bracket_indices = [
            i for i, entry in enumerate(stack) if entry["mark"] != _COMMA
        ]
        stack = stack[
            : [*bracket_indices, len(stack)][
                max(len(bracket_indices) - summary["n_closed"], 0)
            ]
        ]
        if (
            stack
            and summary["open_marks"]
            and stack[-1]["mark"] == summary["open_marks"][0]["mark"] == _COMMA
        ):
            stack.pop()
        mode, stack = (
            summary["mode"],
            (stack + summary["open_marks"])[: 2 * MAX_DEPTH + 1],
        )
        yield {
            "file_path": chunk["file_path"],
            "start": chunk["end"],
            "mode": mode,
            "open_marks": stack,
        }


def _split_batches(
    batches: Iterator[pa.RecordBatch], max_nesting: int = MAX_DEPTH
) -> Iterator[pa.RecordBatch]:
    for chunk in _iter_rows(batches):
        data = np.frombuffer(chunk["content"], np.uint8).copy()
        fragments = _split_chunk(
            data,
            chunk["start"],
            chunk["mode"] or _OUTSIDE,
            chunk["open_marks"] or [],
            max_nesting,
        )
        yield pa.record_batch(
            {
                "file_path": pa.repeat(chunk["file_path"], len(fragments["at"])),
                **fragments,
            }
        )


def _split_chunk(
    data: np.ndarray,
    start: int,
    mode: int,
    open_marks: list[dict[str, int]],
    max_nesting: int = MAX_DEPTH,
) -> dict[str, Any]:
    """Split a chunk into text fragments at list brackets and commas, tagging each with the element it belongs to."""
    positions, _ = _find_delimiters(data, mode)
    delimiters = np.append(
        np.array([entry["mark"] for entry in open_marks], np.uint8), data[positions]
    )
    offsets = np.append(
        np.array([entry["at"] for entry in open_marks], np.int64), positions + start
    )
    deltas = _DEPTH_DELTA[delimiters]
    depth = np.cumsum(deltas) + (deltas < 0)
    if depth.min(initial=1) < 1 or depth.max(initial=1) > MAX_DEPTH:
        # The chunk is malformed or nested too deeply. Emit a NUL byte in the root instead, so parsing still fails.
        return _split_chunk(np.zeros(1, np.uint8), start, _OUTSIDE, [])
    open_bracket_idx = _last_match_at_level(depth, deltas > 0)
    is_list_delimiter = delimiters[open_bracket_idx] == _LIST
    is_list_delimiter &= (
        np.cumsum(deltas * is_list_delimiter) + (deltas < 0) <= max_nesting
    )
    data[offsets[is_list_delimiter & (deltas == 0) & (offsets >= start)] - start] = ord(
        " "
    )

    # Treat the root as an element that starts before the first byte.
    offsets, list_offsets, deltas = (
        np.append(-1, offsets[is_list_delimiter]),
        np.append(-2, offsets[open_bracket_idx[is_list_delimiter]]),
        np.append(0, deltas[is_list_delimiter]),
    )
    nesting = np.cumsum(deltas)
    element_start_idx = _last_match_at_level(nesting, deltas >= 0)
    next_deltas = np.append(deltas[1:], 2)
    fragment_starts = np.maximum(offsets + (deltas >= 0), start)
    fragments = {
        "nesting": nesting,
        "list_at": list_offsets[element_start_idx],
        "element_at": offsets[element_start_idx],
        "at": fragment_starts,
        "is_whole": (deltas >= 0) & (offsets >= start) & (next_deltas <= 0),
        "ends_list": next_deltas < 0,
        "child_at": np.where(next_deltas == 1, np.roll(offsets, -1), -1),
    }
    first_idx = np.searchsorted(offsets, start) - 1
    buffer_offsets = np.append(fragment_starts[first_idx:] - start, len(data)).astype(
        np.int32
    )
    texts = pa.Array.from_buffers(
        pa.binary(),
        len(buffer_offsets) - 1,
        [None, pa.py_buffer(buffer_offsets), pa.py_buffer(data)],
    )
    return {
        **{name: values[first_idx:] for name, values in fragments.items()},
        "text": texts,
    }


def _last_match_at_level(levels: np.ndarray, is_match: np.ndarray) -> np.ndarray:
    """For each delimiter, return the index of the last matching delimiter on the same level, at or before it."""
    order = np.argsort(levels.astype(np.int16), kind="stable")
    last_match = np.empty_like(order)
    last_match[order] = order[
        np.maximum.accumulate(np.arange(len(order)) * is_match[order])
    ]
    return last_match
