"""All chat turns here are made up for the tests, and broken on purpose."""

import random
from collections import defaultdict
from itertools import product

import pytest

from bankloom.llm import conversations, turn_edits
from bankloom.llm.conversations import repair_conversations
from bankloom.llm.turn_edits import EditCosts, cheapest_edits
from tests.llm.corpora import EDGE_CASE_TEXTS, make_dataframe, add_conflicting_columns
from tests.llm.plain_models import (
    conversation_report,
    brute_force_repair,
    repair_row_by_row,
)
from tests.support.frames import assert_same_rows, collect_sorted_tuples

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def make_turns(symbols):
    return [
        (
            turn,
            ROLES[symbol.lower()],
            "" if symbol == "x" else f"{turn}" if symbol.isupper() else f"{turn}.",
        )
        for turn, symbol in enumerate(symbols)
    ]


def summarize_repair(symbols):
    edits, _ = cheapest_edits(EditCosts(), symbols)
    return sum(edit.cost for edit in edits), "".join(edit.letter for edit in edits)


def expected_reports(rows):
    turns_by_conv_id = defaultdict(list)
    for conv_id, *row in rows:
        turns_by_conv_id[conv_id].append(row)
    return [
        {"conv_id": conv_id, **conversation_report(turns)}
        for conv_id, turns in turns_by_conv_id.items()
    ]


def random_turns(seed, sizes):
    rng = random.Random(seed)
    roles = [*["user", "assistant"] * 4, "system", "tool", "usher", "User", "", None]
    for conv_id, size in zip([None, *range(len(sizes))], sizes):
        role = "user"
        for turn in range(size):
            role = rng.choice([role, rng.choice(roles)])
            texts = [
                f"Turn {turn}.",
                f"Why {turn}? \n",
                f"cut {turn}",
                "Same!",
                rng.choice(EDGE_CASE_TEXTS[:9]),
            ]
            row = (
                conv_id,
                rng.choice([turn] * 6 + [turn + 2, None]),
                role,
                rng.choice(texts),
            )
            yield from [row] * rng.choice([1] * 9 + [2])


def test_short_conversation_repairs_match_brute_force():
    for symbols in map(
        "".join,
        (
            sequence
            for n in range(4)
            for sequence in product("suaoxSUA" if n < 3 else "suaU", repeat=n)
        ),
    ):
        assert (
            summarize_repair(symbols) == brute_force_repair(make_turns(symbols))[:2]
        ), symbols


def test_run_length_repair_matches_row_by_row_repair():
    rng = random.Random(0)
    for _ in range(150):
        symbols = "".join(
            rng.choice("suaoxSUAOua") * rng.choice([1, 1, 2, 3, 7, 12])
            for _ in range(6)
        )
        assert (
            summarize_repair(symbols) == repair_row_by_row(make_turns(symbols))[:2]
        ), symbols


def test_min_plus_product_count_is_logarithmic_in_run_length(monkeypatch):
    calls, original_min_plus = [], turn_edits.min_plus
    monkeypatch.setattr(
        turn_edits,
        "min_plus",
        lambda *matrices: calls.append(1) or original_min_plus(*matrices),
    )
    costs = EditCosts(rerole=2).transfer("u" * 1_000_000)
    assert (
        costs[turn_edits.START, turn_edits.AFTER_ASSISTANT] == 1_000_000
        and len(calls) < 40
    )


def test_repair_applies_and_reports_every_edit_type(spark):
    rows = [
        (0, "assistant", "Hello."),
        (1, "user", "Hi"),
        (2, "user", " "),
        (5, "tool", "42."),
        (5, "tool", "42."),
    ]
    repair = repair_conversations(
        add_conflicting_columns(
            make_dataframe(spark, [(7, *row) for row in rows], TURN_SCHEMA),
            "segment",
            "fault",
        )
    )
    assert collect_sorted_tuples(
        repair.edits(), "step", "edit", "cost", "turn", "fault", "old_role", "role"
    ) == [
        (0, "I", 3, None, None, None, "user"),
        (1, "K", 0, 0, None, "assistant", "assistant"),
        (2, "K", 3, 1, "truncated", "user", "user"),
        (3, "D", 4, 2, "blank", "user", "user"),
        (4, "R", 3, 5, None, "tool", "assistant"),
        (5, "D", 4, 5, "duplicate", "tool", "tool"),
    ]
    assert [
        row[1:] for row in collect_sorted_tuples(repair.turns(), "step", "role", "text")
    ] == [
        *[("user", ""), ("assistant", "Hello."), ("user", "Hi"), ("assistant", "42.")]
    ]
    assert collect_sorted_tuples(repair.report().drop("repaired_sha256")) == [
        (7, 2, 1, 1, 1, 3, 17, "IKKDRD")
    ]


@pytest.mark.parametrize("segment_bytes", [conversations.SEGMENT_BYTES, 3000, 1])
def test_reports_are_independent_of_segment_size(spark, monkeypatch, segment_bytes):
    monkeypatch.setattr(conversations, "SEGMENT_BYTES", segment_bytes)
    rows = [
        *random_turns(1, [40, 300, *range(1, 25)]),
        (99, 0, "user", "long " * 400_000),
    ]
    rows += [(98, None, None, None)] * 30
    repair = repair_conversations(make_dataframe(spark, rows, TURN_SCHEMA))
    assert_same_rows(repair.report(), expected_reports(rows))
    max_segment_turns = repair.split.selectExpr(
        "max(size(filter(edits, e -> e.edit != 'I')))"
    ).first()[0]
    assert max_segment_turns <= segment_bytes // conversations.TURN_BYTES + 1


def test_repaired_conversations_have_valid_role_sequences(spark, monkeypatch):
    monkeypatch.setattr(conversations, "SEGMENT_BYTES", 3000)
    turns_df = repair_conversations(
        make_dataframe(spark, random_turns(2, [5, 9, 120]), TURN_SCHEMA)
    ).turns()
    role_sequence_sql = "array_join(sort_array(collect_list((segment, step, left(role, 1) AS initial))).initial, '')"
    assert spark.sql(
        f"SELECT 1 FROM {{t}} GROUP BY conv_id HAVING {role_sequence_sql} NOT RLIKE '^s?(ua)+$'",
        t=turns_df,
    ).isEmpty()


def test_handles_extreme_turn_numbers_and_empty_input_and_rejects_zero_cost(spark):
    rows = [
        (conv_id, turn, "user", "A.")
        for conv_id, first_turn in ((1, -(2**63)), (2, 0))
        for turn in (first_turn, 2**63 - 1)
    ]
    report_df = repair_conversations(make_dataframe(spark, rows, TURN_SCHEMA)).report()
    assert collect_sorted_tuples(report_df, "conv_id", "gaps") == [
        (1, None),
        (2, 2**63 - 2),
    ]
    assert (
        repair_conversations(make_dataframe(spark, [], TURN_SCHEMA)).report().collect()
        == []
    )
    with pytest.raises(ValueError, match="must cost something"):
        EditCosts(insert=0)
