"""A manifest of a dataset that proves, row by row, that nothing has changed.

Each document is a leaf, the SHA-256 of its fields. Within a source, leaves stand by
``doc_id``, and every three neighbours are hashed together, level by level, until one
digest is left; the digests of the sources, in order, are joined to the root in the same
way. The digests beside a leaf's path to the root, its siblings, are its proof: with
them anyone can compute the root from the document alone.

Trees are cut into aligned blocks of seven levels at most. The blocks of a level are
built in parallel, and their roots are the leaves of the next level's blocks, so a source
of any size is never in one task. A block stores its digests in the van Emde Boas
layout: the tree is split at half its height, and the upper and all lower subtrees are
stored one after another, each in the same way. A walk from a leaf to the root then
stays within few cache lines or disk pages, whatever their size.

Rows with a NULL source are a source of their own, the first. Rows that share a
``doc_id`` within a source stand in the order of their digests. Numbers are hashed as decimals,
NULL as ``-``, and other values after their number of UTF-8 bytes and a colon.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.ranking import SortKey, global_positions
from tillroll.session import stored

ARITY = 3
BLOCK_HEIGHT = 7
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def _digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@lru_cache(maxsize=None)
def van_emde_boas(levels: int) -> list[np.ndarray]:
    """Where a full tree's nodes are stored, level by level from the root."""
    if levels == 1:
        return [np.zeros(1, np.int64)]
    upper, lower = van_emde_boas(levels // 2), van_emde_boas(levels - levels // 2)
    size = [sum(map(len, part)) for part in (upper, lower)]
    roots = size[0] + size[1] * np.arange(ARITY ** len(upper))
    return upper + [(roots[:, None] + level).ravel() for level in lower]


def build_block(leaves: list[str], height: int) -> list[str]:
    """All digests of a block in their layout; places without a node are empty."""
    places = van_emde_boas(height + 1)
    nodes = [""] * sum(map(len, places))
    for place, leaf in zip(places[height].tolist(), leaves):
        nodes[place] = leaf
    count = len(leaves)
    for depth in range(height, 0, -1):
        below, count = places[depth].tolist(), -(-count // ARITY)
        for i, place in enumerate(places[depth - 1][:count].tolist()):
            nodes[place] = _digest(*(nodes[at] for at in below[ARITY * i : ARITY * (i + 1)]))
    return nodes


def siblings(nodes: list[str], height: int, leaf: int) -> Iterator[tuple[str, str]]:
    """Digests left and right of a leaf's path within a block, from the leaf upwards."""
    places = van_emde_boas(height + 1)
    for depth in range(height, 0, -1):
        run = leaf - leaf % ARITY
        near = [nodes[at] for at in places[depth][run : run + ARITY].tolist()]
        yield "".join(near[: leaf - run]), "".join(near[leaf - run + 1 :])
        leaf //= ARITY


def _written(steps: Iterator[tuple[str, str]]) -> str:
    return "".join(f"{left}|{right}," for left, right in steps)


def fold(digest: str, proof: str) -> str:
    """The root that follows from a digest and its proof."""
    for step in proof.split(",")[:-1]:
        left, right = step.split("|")
        digest = _digest(left, digest, right)
    return digest


def _siblings_only(proof: str) -> str:
    return proof.replace("|", "").replace(",", "")


def leaf_digest(fields: list[str | Column]) -> Column:
    """SHA-256 of the fields, each with its length."""
    parts = []
    for field in fields:
        value = (F.col(field) if isinstance(field, str) else field).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


@F.arrow_udf(T.ArrayType(T.StringType()))
def _block_nodes(leaves: pa.Array, height: pa.Array) -> pa.Array:
    pairs = zip(leaves, height.to_pylist())
    return pa.array([build_block(found.as_py(), levels) for found, levels in pairs], pa.list_(pa.string()))


@F.arrow_udf(T.ArrayType(T.StringType()))
def _member_proofs(nodes: pa.Array, members: pa.Array, heights: pa.Array, above: pa.Array) -> pa.Array:
    """Proof of each member of a block, given the proof of the block's root."""
    found = []
    for stored_nodes, count, height, rest in zip(nodes, members.to_pylist(), heights.to_pylist(), above.to_pylist()):
        digests = stored_nodes.as_py()
        found.append([_written(siblings(digests, height, leaf)) + rest for leaf in range(count)])
    return pa.array(found, pa.list_(pa.string()))


@F.arrow_udf(T.ArrayType(T.StructType().add("proof_sha256", "string").add("folded_root", "string")))
def _folded(nodes: pa.Array, held: pa.Array, heights: pa.Array, above: pa.Array) -> pa.Array:
    """Digest of each leaf's proof, and the root that follows from the digest of what is held now."""
    found = []
    for stored_nodes, digests, height, rest in zip(nodes, held, heights.to_pylist(), above.to_pylist()):
        tree, rows = stored_nodes.as_py(), []
        for leaf, digest in enumerate(digests.as_py()):
            proof = _written(siblings(tree, height, leaf)) + rest
            rows.append({"proof_sha256": _digest(_siblings_only(proof)), "folded_root": fold(digest, proof)})
        found.append(rows)
    return pa.array(found, pa.list_(pa.struct([("proof_sha256", pa.string()), ("folded_root", pa.string())])))


def _blocks(nodes: DataFrame, block_height: int, *kept: str) -> DataFrame:
    """Blocks of one level from its nodes (tree, place, size, digest); ``kept`` columns stay with their node.

    ``size`` is the number of nodes of the tree on this level. ``single`` blocks hold all of
    them, and are no higher than these need.
    """
    width = ARITY**block_height
    # Dealt by block: the places of a large tree may come from a join that gathered the whole tree.
    dealt = nodes.withColumn("block", F.floor(F.col("place") / width)).repartition("tree", "block")
    gathered = dealt.groupBy("tree", "size", "block").agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", *kept))).alias("members")
    )
    height = sum(((F.col("size") > ARITY**below).cast("int") for below in range(block_height)), F.lit(0))
    built = gathered.withColumns({"single": F.col("size") <= width, "height": height})
    # The layout starts with the root.
    return stored(built.withColumn("nodes", _block_nodes("members.digest", "height")).withColumn("root", F.element_at("nodes", 1)))


def _build_trees(nodes: DataFrame, block_height: int, *kept: str) -> list[DataFrame]:
    """Levels of blocks from the leaves up; a tree ends on the level where it has a single block."""
    levels = [_blocks(nodes, block_height, *kept)]
    while not (below := levels[-1].where("NOT single")).isEmpty():
        size = F.ceil(F.col("size") / ARITY**block_height)
        roots = below.select("tree", F.col("block").alias("place"), size.alias("size"), F.col("root").alias("digest"))
        levels.append(_blocks(roots, block_height))
    return levels


def _tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``(tree, root)`` of all trees."""
    single = [level.where("single").select("tree", "root") for level in levels]
    found = single[0]
    for more in single[1:]:
        found = found.unionByName(more)
    return found


def _block_proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(tree, block, proof)`` for the blocks of the lowest level, from ``(tree, proof)`` of whole trees."""
    found = None
    for level in reversed(levels):
        single = level.where("single").select("tree", "block").join(above, "tree")
        found = single if found is None else found.unionByName(single)
        if level is not levels[0]:
            proofs = _member_proofs("nodes", F.size("members"), "height", "proof")
            within = level.join(found, ["tree", "block"]).select("tree", "members", proofs.alias("proofs"))
            each = within.select("tree", F.explode(F.arrays_zip(F.col("members.place").alias("place"), "proofs")).alias("x"))
            found = each.select("tree", F.col("x.place").alias("block"), F.col("x.proofs").alias("proof"))
    return found


def _placed(rows: DataFrame, keys: list[SortKey]) -> DataFrame:
    """Add each row's place within its tree and the tree's size, in the order of ``keys``; trees must not mix in it."""
    ranked = global_positions(rows, keys).frame
    sizes = ranked.groupBy("tree").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("size"))
    return ranked.join(sizes, "tree").withColumn("place", F.col("position") - F.col("first")).drop("position", "first")


def document_proofs(docs: DataFrame, held: str | Column = "text", block_height: int = BLOCK_HEIGHT) -> DataFrame:
    """Build the manifest of ``docs`` and check the texts ``held`` now against it.

    Returns for each document its leaf, the roots of its source and of the dataset, the digest
    of its proof, the root that follows from the text held now, and whether that is the
    dataset's root.
    """
    others, text = list(FIELDS[:-1]), FIELDS[-1]
    named = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("-"))
    leaves = docs.select(
        "doc_id", "source", named.alias("tree"), leaf_digest([*others, text]).alias("digest"), leaf_digest([*others, held]).alias("held")
    )
    order = [SortKey("source", nulls_first=True), SortKey("doc_id", nulls_first=True), SortKey("digest"), SortKey("held")]
    levels = _build_trees(_placed(leaves, order).drop("source"), block_height, "doc_id", "held")

    # The roots of the sources are the leaves of one more tree; "-" sorts before "=".
    sources = _tree_roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest"))
    top = _build_trees(_placed(sources, [SortKey("source")]), block_height, "source")
    whole = _tree_roots(top).select("tree", F.lit("").alias("proof"))
    subroots = (
        top[0].join(_block_proofs(top, whole), ["tree", "block"])
        .withColumn("proofs", _member_proofs("nodes", F.size("members"), "height", "proof"))
        .select(F.explode(F.arrays_zip(F.col("members.source").alias("source"), F.col("members.digest").alias("subroot"), "proofs")).alias("x"))
        .select(F.col("x.source").alias("tree"), F.col("x.subroot").alias("subroot"), F.col("x.proofs").alias("proof"))
    )
    subroots = stored(subroots.crossJoin(F.broadcast(_tree_roots(top).select("root"))))

    blocks = levels[0].drop("root").join(_block_proofs(levels, subroots.select("tree", "proof")), ["tree", "block"])
    proven = blocks.withColumn("proven", _folded("nodes", "members.held", "height", "proof"))
    each = proven.join(subroots.drop("proof"), "tree").select(
        "subroot", "root", F.explode(F.arrays_zip(F.col("members.doc_id").alias("doc_id"), F.col("members.digest").alias("leaf"), "proven")).alias("x")
    )
    return each.select(
        F.col("x.doc_id").alias("doc_id"),
        F.col("x.leaf").alias("leaf"),
        "subroot",
        "root",
        F.col("x.proven.proof_sha256").alias("proof_sha256"),
        F.col("x.proven.folded_root").alias("folded_root"),
        (F.col("x.proven.folded_root") == F.col("root")).alias("verified"),
    )
