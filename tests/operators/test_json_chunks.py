"""Splitting JSON into list elements preserves its content and any syntax errors, regardless of chunk boundaries."""

import json
import random
from collections import defaultdict

import pytest

from bankloom.operators import json_chunks
from bankloom.scratch import materialize
from tests.support.frames import collect_sorted_tuples
from tests.support.model import MALFORMED, parse_json

TEXTS = ["", "\\", '"', '\\"', "\\\\", "],[", "{", "é🌿", '",', "a\\"]


def random_value(rng, depth):
    match rng.randrange(4) if depth else 0:
        case 0:
            return rng.choice([*TEXTS, None, True, -12])
        case 1:
            return {
                rng.choice(TEXTS): random_value(rng, depth - 1)
                for _ in range(rng.randrange(4))
            }
    return [random_value(rng, depth - 1) for _ in range(rng.randrange(4))]


def generate_json_bodies():
    # Each valid random document is followed by a deliberately corrupted copy.
    rng = random.Random(0)
    for _ in range(120):
        text = json.dumps(
            random_value(rng, 4), indent=rng.choice([None, None, 0]), ensure_ascii=False
        )
        offset = rng.randrange(len(text) + 1)
        yield from (
            text,
            text[:offset]
            + rng.choice([*'[]{},"\\', ""])
            + text[offset + rng.randrange(2) :],
        )
    yield from (
        "",
        "[ ]",
        "[,]",
        "[1,]",
        "[}",
        "{]",
        "[1]2",
        "1[2]",
        "[[1][2]]",
        "[1],[2]",
        '{"a":[1],"a":[2]}',
    )


def reassemble_document(lists_by_offset):
    def resolve_lists(value):
        match value:
            case [list_offset]:
                return [
                    resolve_lists(element) for element in lists_by_offset[list_offset]
                ]
            case dict():
                return {key: resolve_lists(child) for key, child in value.items()}
        return value

    (root,) = lists_by_offset[min(lists_by_offset)]
    return (
        MALFORMED
        if any(MALFORMED in elements for elements in lists_by_offset.values())
        else resolve_lists(root)
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, json_chunks.CHUNK_BYTES])
def test_extracted_elements_reassemble_into_original_document(
    spark, monkeypatch, chunk_bytes
):
    monkeypatch.setattr(json_chunks, "CHUNK_BYTES", chunk_bytes)
    documents_df = spark.createDataFrame(
        [(body, body) for body in set(generate_json_bodies())],
        "file_path STRING, body STRING",
    )
    elements_df = json_chunks.extract_list_elements(
        materialize(json_chunks.read_file_chunks(documents_df))
    )
    lists_by_body = defaultdict(lambda: defaultdict(list))
    for body, _, list_offset, element in collect_sorted_tuples(
        elements_df, "file_path", "element_at", "list_at", "body"
    ):
        lists_by_body[body][list_offset].append(parse_json(element))
    assert [
        body
        for body in generate_json_bodies()
        if reassemble_document(lists_by_body[body]) != parse_json(body)
    ] == []
