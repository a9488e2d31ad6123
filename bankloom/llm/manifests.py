"""Merkle manifests for datasets: an overall root, a subroot per source and an inclusion proof per document.

All digests are lowercase hex SHA-256, and each parent node is the digest of its children's concatenated digests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.llm.frames import column
from bankloom.llm.time_forward import PROOF_SCHEMA, MerkleForest
from bankloom.operators.sequences import with_positions
from bankloom.scratch import materialize

TREE_ARITY = 3
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_RESULT_COLUMNS = ("leaf", "subroot", "root", "proof")


def leaf_digest(*values: Column) -> Column:
    """Hash a row's values, encoding nulls as ``-`` and all other values as ``<UTF-8 byte length>:<text>``."""
    texts = (value.cast("string") for value in values)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. It matches the manifest's root only for the original leaf."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: F.sha2(F.concat(step.before, digest, step.after), 256),
    )


def concat_proof_digests(proof: Column) -> Column:
    """Concatenate a proof's digests into one string, from leaf to root and left to right within each level."""
    return F.array_join(
        F.transform(proof, lambda step: F.concat(step.before, step.after)), ""
    )


def build_manifest(
    docs: DataFrame,
    *,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_col: str = "doc_id",
    source_col: str = "source",
    keep: Sequence[str] = (),
    arity: int = TREE_ARITY,
) -> DataFrame:
    """Return each row's id, source and ``keep`` columns, with its ``leaf``, ``subroot``, ``root`` and ``proof``.

    Each leaf is the digest of ``fields``. A source's leaves are sorted by id, and every ``arity`` consecutive
    nodes are hashed into a parent until only the subroot remains. The last parent in a level may have fewer
    children, or just one. The root is built the same way from the subroots, sorted by source in byte order.
    Texts are read once and never shuffled, and no single task handles all of a large source or of many sources.

    Null is a valid source, and null sources and ids sort first. Null and empty texts produce different leaves.
    Rows with equal ids are sorted by leaf digest, and duplicate rows are separate leaves. A single leaf is its
    own subroot, and a single subroot is the root. Empty input produces no rows and therefore no root. A ``keep``
    column with the same name as a result column is replaced, and all other columns are ignored.
    """
    if arity < 2:
        raise ValueError("A node needs room for at least two children.")
    passthrough_cols = [
        name
        for name in dict.fromkeys([id_col, source_col, *keep])
        if name.lower() not in _RESULT_COLUMNS
    ]
    leaves = docs.select(
        column(source_col).alias("source"),
        column(id_col).alias("id"),
        leaf_digest(*map(column, fields)).alias("digest"),
        F.struct(
            *(
                column(name).alias(f"kept_{i}")
                for i, name in enumerate(passthrough_cols)
            )
        ).alias("row"),
    )
    source_trees = MerkleForest.grow(_index_leaves(materialize(leaves)), arity)
    subroot_leaves = source_trees.roots.selectExpr(
        "0 AS source", "tree AS id", "digest", "tree AS row"
    )
    top_tree = MerkleForest.grow(_index_leaves(subroot_leaves), arity)

    subroots = top_tree.proofs(
        top_tree.roots.selectExpr(
            "tree", f"CAST(array() AS {PROOF_SCHEMA}) AS proof", "digest AS root"
        )
    )
    leaf_proofs = source_trees.proofs(
        materialize(
            subroots.selectExpr("row AS tree", "proof", "digest AS subroot", "root")
        )
    )
    return leaf_proofs.select("row.*", "digest", "subroot", "root", "proof").toDF(
        *passthrough_cols, *_RESULT_COLUMNS
    )


def verify_manifest(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    *,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Verify a dataset against its manifest and a trusted ``root``, returning a ``status`` for each id in either.

    The status is ``unlisted`` if the id is not in the manifest, ``forged`` if its proof does not match the root,
    ``missing`` if it is not in ``docs``, ``changed`` if its rows differ in content or count, and otherwise ``intact``.
    Null ids are treated as one id. Proofs are verified map-side, so only ids and leaves are shuffled.
    """
    doc_id = column(id_col).alias("id")
    is_forged = ~compute_root_from_proof(F.col("leaf"), F.col("proof")).eqNullSafe(root)
    expected = manifest.select(doc_id, "leaf", is_forged.alias("is_forged"))
    actual = docs.select(doc_id, leaf_digest(*map(column, fields)), F.lit(None))
    status_expr = """CASE WHEN sum(n_listed) = 0 THEN 'unlisted' WHEN any(is_forged) THEN 'forged'
                     WHEN sum(n_found) = 0 THEN 'missing' WHEN any(n_listed != n_found) THEN 'changed'
                     ELSE 'intact' END"""
    return (
        expected.union(actual)
        .groupBy("id", "leaf")
        .agg(
            F.expr("count(is_forged) AS n_listed"),
            F.expr("count_if(is_forged IS NULL) AS n_found"),
            F.expr("any(is_forged) AS is_forged"),
        )
        .groupBy("id")
        .agg(F.expr(status_expr))
        .toDF(id_col, "status")
    )


def _index_leaves(leaves: DataFrame) -> DataFrame:
    """Index each source's leaves using one distributed sort. A tree's id is the position of its first leaf."""
    positioned = with_positions(leaves, ["source", "id", "digest"], "position")
    trees = positioned.groupBy(F.col("source").alias("name")).agg(
        F.expr("min(position) tree"), F.expr("count(*) width")
    )
    return positioned.join(materialize(trees), F.expr("source <=> name")).withColumn(
        "index", F.expr("position - tree")
    )
