import random

from bankloom.operators import graphs
from bankloom.operators.graphs import find_chain_roots, connected_components
from bankloom.scratch import materialize
from tests.support.frames import collect_sorted_tuples


def test_connected_components_converges_quickly_on_long_chains_and_large_groups(
    spark, monkeypatch
):
    chain = random.Random(0).sample(range(500), 500)
    memberships = [
        (member, f"link {i + offset}")
        for i, member in enumerate(chain)
        for offset in (0, 1)
    ]
    memberships += [(member, "hub") for member in range(1000, 1500)] + [
        (2000, None),
        (2001, None),
        (2002, "alone"),
    ]
    materialize_calls = []
    monkeypatch.setattr(
        graphs,
        "materialize",
        lambda df: materialize_calls.append(df) or materialize(df),
    )

    components_df = connected_components(
        spark.createDataFrame(memberships, "member INT, shared STRING"),
        "member",
        "shared",
    )

    expected = (
        dict.fromkeys(chain, 0)
        | dict.fromkeys(range(1000, 1500), 1000)
        | {2000: 2000, 2001: 2001, 2002: 2002}
    )
    assert collect_sorted_tuples(components_df) == sorted(expected.items())
    assert len(materialize_calls) < 50


def test_finds_chain_roots_and_returns_null_for_nodes_reaching_a_cycle(spark):
    chain = [(node, node - 1) for node in range(1, 70)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101), (105, 104)]
    roots_df = find_chain_roots(
        spark.createDataFrame(chain + cycles, "node INT, parent INT")
    )
    assert collect_sorted_tuples(roots_df) == [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]
