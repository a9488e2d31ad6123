"""Build Merkle trees by time-forward processing (Chiang et al., "External-Memory Graph Algorithms", 1995).

Nodes are labelled by (level, index), so children sort before their parents. Instead of doing lookups, each
node pops its input messages from a priority queue ordered by label and pushes its own output.
The forward sweep sends digests to parents, and the backward sweep sends proof suffixes to children.

The queue lives in external storage. Messages for the next band of levels are stored in Parquet, and Spark
groups them by label into subtrees of bounded size. A task holds only one such subtree as an in-memory heap.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from hashlib import sha256
from heapq import heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bankloom.llm.frames import as_lists
from bankloom.llm.words import lengths_to_offsets
from bankloom.scratch import materialize
from bankloom.session import distribute_package

# Maximum number of leaves per subtree, which bounds the messages a task holds in memory.
SUBTREE_NODES = 4096

# One entry per level from leaf to root: the concatenated sibling digests before and after the node on the path.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"

NodeLabel = tuple[int, int]


def sweep_forward(
    digests: Sequence[str], n_levels: int, arity: int
) -> tuple[str, dict[NodeLabel, list[str]]]:
    """Return the root digest ``n_levels`` above ``digests``, and the child digests of every internal node."""
    queue = [
        ((1, index // arity), index, digest) for index, digest in enumerate(digests)
    ]
    children_by_node: dict[NodeLabel, list[str]] = {}
    while (label := queue[0][0]) <= (n_levels, 0):
        children = children_by_node[label] = []
        while queue and queue[0][0] == label:
            children.append(heappop(queue)[2])
        level, index = label
        heappush(
            queue,
            (
                (level + 1, index // arity),
                index,
                sha256("".join(children).encode()).hexdigest(),
            ),
        )
    return queue[0][2], children_by_node


def sweep_backward(
    children_by_node: dict[NodeLabel, list[str]],
    n_levels: int,
    arity: int,
    root_proof: pa.Array,
) -> pa.Array:
    """Return each leaf's Merkle proof, ending with ``root_proof``. Labels are negated to reverse the queue order."""
    steps: list[tuple[str, str]] = []
    queue = [(-n_levels, 0, tuple(range(len(root_proof))))]
    while queue[0][0] < 0:
        level, index, suffix = heappop(queue)
        children = children_by_node[-level, -index]
        for child_index in range(len(children)):
            heappush(
                queue,
                (
                    level + 1,
                    index * arity - child_index,
                    (len(root_proof) + len(steps), *suffix),
                ),
            )
            steps.append(
                ("".join(children[:child_index]), "".join(children[child_index + 1 :]))
            )
    paths = [suffix for _, _, suffix in sorted(queue, reverse=True)]
    all_steps = pa.concat_arrays([root_proof, pa.array(steps, root_proof.type)])
    flat_proofs = all_steps.take(np.fromiter(chain.from_iterable(paths), np.int64))
    return as_lists(
        flat_proofs, lengths_to_offsets(np.full(len(paths), len(root_proof) + n_levels))
    )


@dataclass(frozen=True)
class _LevelBand:
    """The ``n_levels`` consecutive tree levels processed in one pass of a sweep."""

    arity: int
    n_levels: int

    @classmethod
    def of(cls, arity: int) -> _LevelBand:
        n_levels = 1
        while arity ** (n_levels + 1) <= SUBTREE_NODES:
            n_levels += 1
        return cls(arity, n_levels)

    @property
    def span(self) -> int:
        return self.arity**self.n_levels

    def addressed(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("subtree", F.expr(f"index DIV {self.span}"))

    def top(self, messages: pa.Table) -> pa.Table:
        """Reduce a subtree's messages to a single message containing its root digest."""
        width = messages["width"][0].as_py()
        digest, _ = sweep_forward(
            messages.sort_by("index")["digest"].to_pylist(),
            self._height(width),
            self.arity,
        )
        root_key = {"tree": messages["tree"][:1], "index": messages["subtree"][:1]}
        return pa.table(
            {**root_key, "width": [-(-width // self.span)], "digest": [digest]}
        )

    def base(self, messages: pa.Table, parent_message: pa.Table) -> pa.Table:
        """Return a subtree's leaves with their proofs and any passthrough columns from ``parent_message``."""
        messages, height = messages.sort_by("index"), self._height(
            messages["width"][0].as_py()
        )
        _, children_by_node = sweep_forward(
            messages["digest"].to_pylist(), height, self.arity
        )
        proofs = sweep_backward(
            children_by_node, height, self.arity, parent_message["proof"][0].values
        )
        leaves = messages.drop_columns(["width", "subtree"])
        passthrough = parent_message.drop_columns(["tree", "index", "proof"]).take(
            np.zeros(len(messages), np.int64)
        )
        names = [*leaves.column_names, "proof", *passthrough.column_names]
        return pa.table([*leaves.columns, proofs, *passthrough.columns], names)

    def _height(self, width: int) -> int:
        """Return the number of levels to process, which is below ``n_levels`` if the root lies inside this band."""
        return sum(self.arity**level < width for level in range(self.n_levels))


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees after the forward sweep. ``queues`` holds each band's materialized input messages, then the roots."""

    band: _LevelBand
    queues: tuple[DataFrame, ...]

    @classmethod
    def grow(cls, leaves: DataFrame, arity: int) -> MerkleForest:
        """Build the trees by running the forward sweep.

        ``leaves`` needs a long ``tree`` id, the tree's ``width``, a zero-based ``index``, a ``digest`` and a
        ``row`` payload of any type.
        """
        distribute_package(leaves.sparkSession)
        band = _LevelBand.of(arity)
        queues = [materialize(leaves.select("tree", "index", "width", "digest", "row"))]
        max_width = queues[0].agg(F.max("width")).first()[0] or 1
        while max_width > 1:
            subtrees = band.addressed(queues[-1].drop("row")).groupBy("tree", "subtree")
            subtree_roots = subtrees.applyInArrow(
                lambda group: band.top(group),
                "tree long, index long, width long, digest string",
            )
            queues.append(materialize(subtree_roots))
            max_width = -(-max_width // band.span)
        return cls(band, tuple(queues))

    @property
    def roots(self) -> DataFrame:
        return self.queues[-1].select("tree", "digest")

    def proofs(self, root_proofs: DataFrame) -> DataFrame:
        """Return every leaf's ``digest``, ``row`` and ``proof``.

        ``root_proofs`` has one row per ``tree``: the ``proof`` of its root, and any columns to propagate to its leaves.
        """
        band = self.band
        passthrough_schema = root_proofs.drop("tree", "proof").schema
        node_proofs = root_proofs.withColumn("index", F.lit(0).cast("long"))
        for messages in reversed(self.queues[:-1] or self.queues):
            # Re-alias the columns to avoid ambiguous references, as they may share lineage with the queue.
            parent_messages = node_proofs.select(
                *(
                    F.col(name).alias(name)
                    for name in ("tree", "index", "proof", *passthrough_schema.names)
                )
            )
            subtrees = (
                band.addressed(messages)
                .groupBy("tree", "subtree")
                .cogroup(parent_messages.groupBy("tree", "index"))
            )
            schema = StructType(
                [
                    *messages.drop("width").schema,
                    *StructType.fromDDL(f"proof {PROOF_SCHEMA}"),
                    *passthrough_schema,
                ]
            )
            node_proofs = subtrees.applyInArrow(
                lambda group, parent_message: band.base(group, parent_message), schema
            )
        return node_proofs.drop("tree", "index")
