"""A manifest of a document table: a hash tree by which anyone can check single documents.

Documents are the leaves of one tree per language, in ``doc_id`` order; the
languages' roots are the leaves of the table's tree. Trees are built in blocks
of consecutive leaves. To prove its documents, a block works out which nodes it
lacks, fetches them once, and takes every document's siblings from those and
from the nodes that its own leaves give.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.merkle_tree import climb, fold, height, missing_nodes, siblings
from erario.llm.tables import written

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Levels that one block of consecutive nodes spans: 1024 leaves.
_BLOCK_LEVELS = 10
_PLACES = pa.list_(pa.struct([("level", pa.int32()), ("number", pa.int64())]))
_TOPS = "tree string, level int, number bigint, node binary, leaves bigint, lacks array<struct<level:int,number:bigint>>"
_PATH = "array<struct<left:int,sibling:binary>>"


def leaf_hash(values: list[Column]) -> Column:
    """SHA-256 of the values, each written as its UTF-8 byte count, a colon and its text, or as ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.unhex(F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)), 256))


def _numbered(leaves: DataFrame, name: str) -> DataFrame:
    """``leaves`` with their ``number`` in their ``tree``, by ``place`` and then ``node``, and the tree's ``leaves``."""
    rows = written(leaves.withColumn("tie", F.monotonically_increasing_id()), name)
    order = ["tree", "place", "node", "tie"]
    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie", "place").withColumns(
        {"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), f"{name}-in-order")
    parts = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows")
    parts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("rows").over(tree).alias("leaves"))
    return placed.join(parts, ["tree", "part"]).withColumn("number", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("number", _BLOCK_LEVELS))


def _climbed(level: int) -> Callable[[pa.Table], pa.Table]:
    """A group's work: the nodes above a block of nodes of ``level``.

    A block of leaves gives its highest node alone, with the places of the nodes that it lacks.
    """
    def build(rows: pa.Table) -> pa.Table:
        tree, leaves = rows["tree"][0].as_py(), rows["leaves"][0].as_py()
        numbers = rows["number"].to_pylist()
        nodes = {(level, n): node for n, node in zip(numbers, rows["node"].to_pylist())}
        top = min(level + _BLOCK_LEVELS, height(leaves))
        climb(nodes, level, top, leaves)
        found = [(at, node) for at, node in nodes.items() if at[0] == top or level and at[0] > level]
        lacks = [] if level else [{"level": at, "number": n} for at, n in missing_nodes(numbers, 0, leaves)]
        return pa.table({
            "tree": pa.array([tree] * len(found), pa.string()), "level": pa.array([at for (at, _), _ in found], pa.int32()),
            "number": pa.array([n for (_, n), _ in found], pa.int64()), "node": pa.array([node for _, node in found], pa.binary()),
            "leaves": pa.array([leaves] * len(found), pa.int64()), "lacks": pa.array([lacks] * len(found), _PLACES)})
    return build


def _trees(numbered: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """The highest node of each block of leaves, and all nodes from there up to the roots."""
    def above(nodes: DataFrame, level: int) -> DataFrame:
        return written(_in_blocks(nodes.select("tree", "number", "node", "leaves")).groupBy("tree", "block").applyInArrow(
            _climbed(level), _TOPS), f"{name}-nodes")
    tops = above(numbered, 0)
    most = tops.agg(F.max("leaves")).first()[0] or 0
    nodes = tops
    for level in range(_BLOCK_LEVELS, height(most), _BLOCK_LEVELS):
        nodes = nodes.unionByName(above(nodes.where(F.col("level") == level).where(F.col("leaves") > 1 << level), level))
    return tops, nodes


def _fetched(tops: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each block of leaves with the ``nodes`` that it lacks."""
    blocks = tops.select("tree", _first_leaf_block().alias("block"), "lacks")
    found = blocks.select("tree", "block", F.explode("lacks").alias("lack")).select(
        "tree", "block", "lack.level", "lack.number").join(nodes.select("tree", "level", "number", "node"), ["tree", "level", "number"])
    return blocks.select("tree", "block").join(found.groupBy("tree", "block").agg(
        F.collect_list(F.struct("level", "number", "node")).alias("nodes")), ["tree", "block"], "left")


def _first_leaf_block() -> Column:
    """The number of the block of leaves under a top node; a tree of one block may end below the block's full height."""
    return F.when(F.col("level") < _BLOCK_LEVELS, F.lit(0).cast("bigint")).otherwise(F.col("number"))


def _paths(rows: pa.Table, block: pa.Table) -> list[list[tuple[int, bytes | None]]]:
    """The siblings of each of a block's leaves, up to its tree's root."""
    leaves, numbers = rows["leaves"][0].as_py(), rows["number"].to_pylist()
    nodes = {(0, n): node for n, node in zip(numbers, rows["node"].to_pylist())}
    nodes |= {(n["level"], n["number"]): n["node"] for n in block["nodes"][0].as_py() or []}
    climb(nodes, 0, height(leaves), leaves)
    return [siblings(nodes, n, 0, leaves) for n in numbers]


def _tree_paths(rows: pa.Table, block: pa.Table) -> pa.Table:
    """A group's work: the path from each language's root to the table's root, and that root."""
    paths = _paths(rows, block)
    nodes = rows["node"].to_pylist()
    return pa.table({
        "tree": rows["subtree"], "subroot": rows["node"],
        "root": pa.array([fold(node, path) for node, path in zip(nodes, paths)], pa.binary()),
        "path": pa.array([[{"left": left, "sibling": sibling} for left, sibling in path] for path in paths],
                         pa.list_(pa.struct([("left", pa.int32()), ("sibling", pa.binary())])))})


def _proofs(rows: pa.Table, block: pa.Table) -> pa.Table:
    """A group's work: each document's proof, and the root that follows from what was received."""
    above = [(step["left"], step["sibling"]) for step in block["path"][0].as_py()]
    paths = [path + above for path in _paths(rows, block)]
    root, count = block["root"][0].as_py(), len(paths)
    folded = [fold(node, path) for node, path in zip(rows["received"].to_pylist(), paths)]
    texts = ["".join(sibling.hex() for _, sibling in path if sibling) for path in paths]
    return pa.table({
        "doc_id": rows["doc_id"], "leaf": [node.hex() for node in rows["node"].to_pylist()],
        "subroot": [block["subroot"][0].as_py().hex()] * count, "root": [root.hex()] * count,
        "proof_sha256": [sha256(text.encode()).hexdigest() for text in texts],
        "folded_root": [node.hex() for node in folded], "verified": [node == root for node in folded]})


def prove_documents(docs: DataFrame, received: Mapping[str, str] | None = None) -> DataFrame:
    """Check every document, as it was received, against the manifest of ``docs``.

    ``received`` names, for each of ``LEAF_COLUMNS`` that may differ, the column
    with the value that was received. The result has ``doc_id``, the document's
    ``leaf``, its language's ``subroot``, the table's ``root``, the hash of the
    document's siblings from leaf to root, the root that follows from the
    received values and those siblings, and whether that is the table's root.
    Nulls are values of their own; documents without language form a tree that
    comes first. Repeated rows are leaves of their own. An empty table gives none.
    """
    received = received or {}
    tree = F.coalesce(F.concat(F.lit(":"), "lang"), F.lit(""))
    leaf = leaf_hash([F.col(c) for c in LEAF_COLUMNS])
    taken = [F.col(received.get(c, c)) for c in LEAF_COLUMNS]
    same = F.lit(True)
    for column, value in received.items():
        same = same & F.col(column).eqNullSafe(F.col(value))
    leaves = docs.select("doc_id", F.col("doc_id").alias("place"), tree.alias("tree"), leaf.alias("node"),
                         F.when(~same, leaf_hash(taken)).alias("changed"))
    numbered = _numbered(leaves, "leaves")
    tops, nodes = _trees(numbered, "documents")
    roots = nodes.where((F.col("number") == 0) & (F.expr("shiftleft(1L, level)") >= F.col("leaves"))).select(
        F.lit("").alias("tree"), F.col("tree").alias("place"), F.col("tree").alias("subtree"), "node")
    subroots = _numbered(roots, "subroots")
    above = _in_blocks(subroots).groupBy("tree", "block").cogroup(_fetched(*_trees(subroots, "languages")).groupBy(
        "tree", "block")).applyInArrow(_tree_paths, f"tree string, subroot binary, root binary, path {_PATH}")
    blocks = _fetched(tops, nodes).join(written(above, "language-paths"), "tree")
    return _in_blocks(numbered.withColumn("received", F.coalesce("changed", "node"))).groupBy("tree", "block").cogroup(
        blocks.groupBy("tree", "block")).applyInArrow(
        _proofs, "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
