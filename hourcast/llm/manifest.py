"""A hash tree over a data set, by which single records can be verified.

The rows of a group (such as a source) are leaves in a fixed order. Every run
of 16 nodes is hashed into a parent until one node, the group's root, remains;
the roots of all groups are joined in the same way. A parent is hashed child by
child and keeps the hash state before each. To see what a changed child would
make of the root, the matching state is resumed with the new child and the
siblings to its right only; those to its left are never hashed again.

Tasks build subtrees of ``BLOCK`` leaves, and the tops of these are the leaves
of the next round, so no task holds more than one subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import running_totals, stored

#: Children of a node, levels that one task builds, and leaves below them.
RUN, LEVELS = 16, 3
BLOCK = RUN**LEVELS
#: Length of a digest in hexadecimal digits.
HEX = 64

NODES = "tree string, place long, total long, digest string"
PATHS = "tree string, place long, slots array<int>, runs array<string>, root string"
RESULT = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def leaf_hash(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and
    the text, or ``-`` for NULL."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Parent:
    """The hash of a run of child digests, with the state before each child."""

    def __init__(self, children: bytes):
        state = hashlib.sha256()
        self.children, self.states = children, []
        for start in range(0, len(children), HEX):
            self.states.append(state.copy())
            state.update(children[start : start + HEX])
        self.digest = state.hexdigest().encode()

    def folded(self, slot: int, child: bytes) -> bytes:
        """The digest if ``child`` stood in ``slot``."""
        state = self.states[slot].copy()
        state.update(child + self.children[(slot + 1) * HEX :])
        return state.hexdigest().encode()

    def siblings(self, slot: int) -> bytes:
        return self.children[: slot * HEX] + self.children[(slot + 1) * HEX :]


def subtree(digests: Iterable[str], total: int) -> tuple[list[list[Parent]], bytes]:
    """Up to ``LEVELS`` levels of parents over one block of a tree that has
    ``total`` nodes on this level, and the digest at their top."""
    row, levels = "".join(digests).encode(), []
    while total > 1 and len(levels) < LEVELS:
        levels.append([Parent(row[start : start + RUN * HEX]) for start in range(0, len(row), RUN * HEX)])
        row, total = b"".join(parent.digest for parent in levels[-1]), -(-total // RUN)
    return levels, row


def _tops(key: tuple, nodes: pd.DataFrame) -> pd.DataFrame:
    nodes, total = nodes.sort_values("place"), int(nodes["total"].iloc[0])
    digest = subtree(nodes["digest"], total)[1].decode()
    return pd.DataFrame({"tree": [key[0]], "place": [key[1]], "total": [-(-total // BLOCK)], "digest": [digest]})


def _lengthened(key: tuple, nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Path of each node of a block: through the block, then that of its top."""
    nodes, top = nodes.sort_values("place"), above.iloc[0]
    levels, _ = subtree(nodes["digest"], int(nodes["total"].iloc[0]))
    slots = [[i // RUN**depth % RUN for depth in range(len(levels))] + list(top["slots"]) for i in range(len(nodes))]
    runs = [[level[i // RUN ** (depth + 1)].children.decode() for depth, level in enumerate(levels)] + list(top["runs"]) for i in range(len(nodes))]
    return pd.DataFrame({"tree": key[0], "place": nodes["place"], "slots": slots, "runs": runs, "root": top["root"]})


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def paths_to_root(nodes: DataFrame) -> DataFrame:
    """For each node of ``NODES``, the runs it and its ancestors lie in, their
    slots there, and the root of its tree."""
    if (nodes.agg(F.max("total")).first()[0] or 0) <= 1:
        return nodes.select("tree", "place", F.array().cast("array<int>").alias("slots"), F.array().cast("array<string>").alias("runs"), F.col("digest").alias("root"))
    above = paths_to_root(tops(nodes))
    return nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "place")).applyInPandas(_lengthened, PATHS)


def tops(nodes: DataFrame) -> DataFrame:
    """The nodes that are left when every block is hashed into its top."""
    return stored(nodes.select("tree", "place", "total", "digest").groupBy("tree", _block()).applyInPandas(_tops, NODES), "tree")


def _verified(key: tuple, leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    """Proof and folded root of each leaf of a block."""
    leaves, top = leaves.sort_values("place"), above.iloc[0]
    levels, _ = subtree(leaves["digest"], int(leaves["total"].iloc[0]))
    higher = [(slot, Parent(run.encode())) for slot, run in zip(top["slots"], top["runs"], strict=True)]
    beside = b"".join(parent.siblings(slot) for slot, parent in higher)
    roots: dict[bytes, str] = {}
    proofs, folded = [], []
    for i, (leaf, replacement) in enumerate(zip(leaves["digest"], leaves["replacement"], strict=True)):
        proof, digest = hashlib.sha256(), (replacement or leaf).encode()
        for depth, level in enumerate(levels):
            parent, slot = level[i // RUN ** (depth + 1)], i // RUN**depth % RUN
            proof.update(parent.siblings(slot))
            digest = parent.folded(slot, digest)
        proof.update(beside)
        proofs.append(proof.hexdigest())
        if digest not in roots:
            root = digest
            for slot, parent in higher:
                root = parent.folded(slot, root)
            roots[digest] = root.decode()
        folded.append(roots[digest])
    return pd.DataFrame({
        "doc_id": leaves["doc_id"], "leaf": leaves["digest"], "subroot": top["subroot"], "root": top["root"], "proof_sha256": proofs, "folded_root": folded,
    })


def hash_tree(leaves: DataFrame, group: str, order: str) -> DataFrame:
    """Hashes ``leaves(<group>, <order>, leaf, replacement)`` into one root.

    Leaves of a group are ordered by ``order`` (NULL first, equal ones by
    hash), groups by their UTF-8 bytes (NULL first). ``replacement`` is NULL or
    the hash of a changed row, with which the root is folded anew.

    Returns per leaf: ``doc_id`` (the ``order`` column), ``leaf``, ``subroot``
    (root of its group), ``root``, ``proof_sha256`` (hash of all siblings on
    the way up), ``folded_root`` and ``verified`` (it equals the root). Rows
    that repeat are leaves of their own; an empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree")
    one = F.lit(1).cast("long").alias("one")
    leaves = stored(leaves.select(tree, F.col(order).cast("long").alias("doc_id"), F.col("leaf").alias("digest"), "replacement", one), "leaves")
    placed = running_totals(leaves, ["doc_id", "digest"], "one", ["tree"], total="total").withColumnRenamed("before", "place")
    blocks = tops(placed)
    in_group = stored(paths_to_root(blocks), "paths")

    groups = in_group.where("place = 0").select("tree", F.col("root").alias("digest"), one)
    ordered = running_totals(groups, ["tree"], "one", total="total").select(
        F.lit("").alias("tree"), F.col("before").alias("place"), "total", "digest", F.col("tree").alias("member")
    )
    over_groups = paths_to_root(ordered.select("tree", "place", "total", "digest")).join(ordered.select("place", "member"), "place")
    over_groups = over_groups.select(F.col("member").alias("tree"), F.col("slots").alias("_slots"), F.col("runs").alias("_runs"), F.col("root").alias("_root"))
    above = in_group.join(over_groups, "tree").select(
        "tree", "place", F.concat("slots", "_slots").alias("slots"), F.concat("runs", "_runs").alias("runs"), F.col("root").alias("subroot"), F.col("_root").alias("root")
    )
    checked = placed.groupBy("tree", _block()).cogroup(above.groupBy("tree", "place")).applyInPandas(_verified, RESULT)
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
