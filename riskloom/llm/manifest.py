"""Merkle manifest of a dataset: one root for all rows, and a proof for each.

Every row is a leaf, the SHA-256 of its fields. The leaves of a group, by key,
are hashed in runs of ``RUN`` nodes until one is left, the group's subroot;
subroots, by group, are hashed likewise until the root is left. A row's proof is
its siblings on the way up: with them and the row as it is now, anyone can
compute the root again and see whether the row was changed.

Trees are reduced in blocks of ``BLOCK`` nodes, so no task holds more, however
large a group is. On the way back, the nodes of each block meet the siblings
outside the block that their proofs need (one path per block) in a cogroup, which
reduces the block, joins the proofs and folds the leaves.

Edge cases: NULL fields count as ``-``; a NULL group comes first, as do NULL
keys within a group; equal keys are ordered by their leaves, and repeated rows
are leaves of their own; an empty table gives an empty result; columns that are
not named are not read.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.positions import with_positions
from riskloom.llm.staging import stage

RUN = 16
BLOCK_LEVELS = 3
BLOCK = RUN**BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

NODES = "tree string, position long, size long, digest string"
PATHS = "tree string, position long, before array<string>, after array<string>, subroot string, root string"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and itself, or ``-`` if NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def seal(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def reduce_block(digests: list[str], size: int) -> list[list[str]]:
    """The levels of a block's subtree, from its nodes up to its top; ``size`` counts the nodes of the whole tree."""
    levels = [digests]
    while len(levels) <= BLOCK_LEVELS and RUN ** (len(levels) - 1) < size:
        below = levels[-1]
        levels.append([seal(below[i : i + RUN]) for i in range(0, len(below), RUN)])
    return levels


def path_through(levels: list[list[str]], at: int) -> tuple[list[str], list[str]]:
    """The siblings before and after node ``at``, joined, for each level below the top."""
    before, after = [], []
    for level in levels[:-1]:
        run = at - at % RUN
        before.append("".join(level[run:at]))
        after.append("".join(level[at + 1 : run + RUN]))
        at //= RUN
    return before, after


def fold(digest: str, before: Sequence[str], after: Sequence[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for left, right in zip(before, after, strict=True):
        digest = seal((left, digest, right))
    return digest


def _block() -> Column:
    return F.floor(F.col("position") / BLOCK).alias("block")


def _top(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("position")
    first = nodes.iloc[0]
    top = reduce_block(nodes.digest.tolist(), first["size"])[-1][0]
    return pd.DataFrame({"tree": [first.tree], "position": [first.position // BLOCK], "size": [-(-first["size"] // BLOCK)], "digest": [top]})


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the tops of their blocks, and so on until each tree has one node."""
    levels, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        blocks = levels[-1].select("tree", "position", "size", "digest").groupBy("tree", _block())
        levels.append(stage(blocks.applyInPandas(_top, NODES), "manifest-nodes"))
        largest = -(-largest // BLOCK)
    return levels


def _paths(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes, above = nodes.sort_values("position"), outer.iloc[0]
    levels = reduce_block(nodes.digest.tolist(), nodes["size"].iloc[0])
    own = [path_through(levels, i) for i in range(len(nodes))]
    return pd.DataFrame({
        "tree": nodes.tree, "position": nodes.position,
        "before": [b + list(above.before) for b, _ in own], "after": [a + list(above.after) for _, a in own],
        "subroot": above.subroot, "root": above.root,
    })


def _prove(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    nodes, above = nodes.sort_values("position"), outer.iloc[0]
    levels = reduce_block(nodes.digest.tolist(), nodes["size"].iloc[0])
    proofs, folded = [], []
    for i, current in enumerate(nodes.current):
        before, after = path_through(levels, i)
        before += list(above.before)
        after += list(above.after)
        proofs.append(seal([s for pair in zip(before, after, strict=True) for s in pair]))
        folded.append(fold(current, before, after))
    return pd.DataFrame({
        "key": nodes.key, "leaf": nodes.digest, "subroot": above.subroot, "root": above.root,
        "proof_sha256": proofs, "folded_root": folded, "verified": [f == above.root for f in folded],
    })


def _meet(nodes: DataFrame, outer: DataFrame, function, schema: str) -> DataFrame:
    """Cogroup the nodes of each block with the path of the block's top."""
    return nodes.groupBy("tree", _block()).cogroup(outer.groupBy("tree", F.col("position").alias("block"))).applyInPandas(function, schema)


def verify_rows(
    rows: DataFrame, fields: Sequence[str] = FIELDS, group: str = "source", key: str = "doc_id", current: Mapping[str, str] | None = None
) -> DataFrame:
    """Build the manifest of ``rows`` and check every row's present state against it.

    ``current`` names, for each field that may have changed since, the column with its present value.
    Returns the key, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all siblings, upwards),
    ``folded_root`` (from the present row and the siblings) and ``verified``.
    """
    now = {f: f for f in fields} | dict(current or {})
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"),
        row_digest([F.col(f) for f in fields]).alias("digest"),
        row_digest([F.col(now[f]) for f in fields]).alias("current"),
        F.monotonically_increasing_id().alias("row"),
    )
    leaves = with_positions(stage(leaves, "manifest-leaves"), "tree", ["key", "digest", "row"])
    levels = _climb(leaves)
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    subroots = stage(with_positions(subroots, "tree", ["name"]), "manifest-subroots")
    upper = _climb(subroots)
    none = F.array().cast("array<string>")
    outer = upper[-1].select("tree", "position", none.alias("before"), none.alias("after"), F.lit("").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        outer = _meet(nodes, outer, _paths, PATHS)
    named = subroots.select("position", "name", "digest")
    outer = outer.join(named, "position").select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "before", "after", F.col("digest").alias("subroot"), "root"
    )
    for nodes in reversed(levels[1:-1]):
        outer = _meet(nodes, outer, _paths, PATHS)
    kind = leaves.schema["key"].dataType.simpleString()
    digests = "leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return _meet(leaves, outer, _prove, f"key {kind}, {digests}").withColumnRenamed("key", key)
