"""Pure Python reference implementations of conversation repair and Merkle trees, used to check the operators."""

import re
from functools import cache
from hashlib import sha256
from itertools import pairwise, product

WHITE_SPACE = " \t\n\x0b\x0c\r"
VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
EDIT_COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}


def sha256_hex(text):
    return sha256(text.encode()).hexdigest()


def find_turn_faults(rows):
    seen = set()
    for _, role, text in rows:
        trimmed = text.rstrip(WHITE_SPACE)
        fault_flags = {
            "blank": not trimmed,
            "duplicate": (role, text) in seen,
            "truncated": trimmed[-1:] not in ".!?",
        }
        yield next(filter(fault_flags.get, fault_flags), None)
        seen.add((role, text))


def enumerate_row_edits(row, fault):
    """Yield each allowed edit of a row as (cost, edit code, resulting turns)."""
    _, role, text = row
    yield EDIT_COSTS["D"], "D", ()
    if fault not in ("blank", "duplicate"):
        for edit_code, new_role in (("K", role), ("R", "user"), ("R", "assistant")):
            yield EDIT_COSTS[edit_code] + 3 * (fault == "truncated"), edit_code, (
                (new_role, text),
            )


def encode_roles(turns):
    return "".join(role[:1] or "?" for role, _ in turns)


def brute_force_repair(rows):
    """Find the minimum-cost repair by trying every edit of every row, with up to two insertions per position."""
    insertions = [
        (EDIT_COSTS["I"] * n, "I" * n, tuple((role, "") for role in roles))
        for n in range(3)
        for roles in product(("user", "assistant"), repeat=n)
        if len(set(roles)) == n
    ]
    choices = [insertions]
    for row, fault in zip(rows, find_turn_faults(rows)):
        choices += [list(enumerate_row_edits(row, fault)), insertions]
    edit_scripts = (zip(*script) for script in product(*choices))
    repairs = (
        (sum(costs), "".join(edit_codes), sum(turns, ()))
        for costs, edit_codes, turns in edit_scripts
    )
    return min(
        repair
        for repair in repairs
        if VALID_ROLE_SEQUENCE.fullmatch(encode_roles(repair[2]))
    )


def repair_row_by_row(rows):
    """Find the minimum-cost repair by dynamic programming over each suffix and its preceding role."""
    faults = list(find_turn_faults(rows))

    @cache
    def repair_suffix(index, prev_role, n_inserted=0):
        repairs = (
            [(0, "", ())]
            if index == len(rows) and prev_role in ("", "a")
            else [(float("inf"), "", ())]
        )
        transitions = (
            [
                (*edit, index + 1, 0)
                for edit in enumerate_row_edits(rows[index], faults[index])
            ]
            if index < len(rows)
            else []
        )
        if n_inserted < 3:
            transitions += [
                (EDIT_COSTS["I"], "I", ((role, ""),), index, n_inserted + 1)
                for role in ("user", "assistant")
            ]
        for cost, edit_code, turns, next_index, next_n_inserted in transitions:
            if not turns or prev_role + encode_roles(turns) in (
                "s",
                "u",
                "su",
                "ua",
                "au",
            ):
                suffix_repair = repair_suffix(
                    next_index, encode_roles(turns) or prev_role, next_n_inserted
                )
                repairs.append(
                    (
                        cost + suffix_repair[0],
                        edit_code + suffix_repair[1],
                        turns + suffix_repair[2],
                    )
                )
        return min(repairs)

    for index, prev_role in product(reversed(range(len(rows))), ("", *"sua")):
        repair_suffix(index, prev_role, 0)
    return repair_suffix(0, "", 0)


def conversation_report(rows, repair=repair_row_by_row):
    """Build the repair report for one conversation's (turn, role, text) rows."""
    rows = sorted(
        ((t, r or "", x or "") for t, r, x in rows),
        key=lambda row: (row[0] is not None, row),
    )
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    faults = list(find_turn_faults(rows))
    role_sequence = encode_roles(row[1:] for row in rows)
    cost, audit, repaired = repair(rows)
    return {
        "gaps": (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(
            a + b not in ("su", "ua", "au") for a, b in pairwise(role_sequence)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": sha256_hex(
            "\n".join(f"{role}:{text}" for role, text in repaired)
        ),
    }


def compute_leaf_hash(*values):
    return sha256_hex(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(nodes, arity=3):
    """Return the root hash and each leaf's inclusion proof: its siblings (before, after) at every level."""
    proofs, positions = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, position in zip(proofs, positions):
            start = position - position % arity
            proof.append(
                {
                    "before": "".join(nodes[start:position]),
                    "after": "".join(nodes[position + 1 : start + arity]),
                }
            )
        nodes = [
            sha256_hex("".join(nodes[start : start + arity]))
            for start in range(0, len(nodes), arity)
        ]
        positions = [position // arity for position in positions]
    return nodes[0], proofs


def manifest_of(docs, arity=3):
    entries, subroots = [], []
    for source in sorted(
        {doc["source"] for doc in docs},
        key=lambda name: (name is not None, (name or "").encode()),
    ):
        source_docs = (doc for doc in docs if doc["source"] == source)
        fields = (
            [doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
            for doc in source_docs
        )
        leaves = sorted(
            (values[0] is not None, values[0], compute_leaf_hash(*values))
            for values in fields
        )
        subroot, proofs = build_merkle_tree([leaf for _, _, leaf in leaves], arity)
        entries += [
            (doc_id, source, leaf, len(subroots), proof)
            for (_, doc_id, leaf), proof in zip(leaves, proofs)
        ]
        subroots.append(subroot)
    root, subroot_proofs = build_merkle_tree(subroots, arity)
    return [
        dict(
            doc_id=doc_id,
            source=source,
            leaf=leaf,
            subroot=subroots[n],
            root=root,
            proof=proof + subroot_proofs[n],
        )
        for doc_id, source, leaf, n, proof in entries
    ]
