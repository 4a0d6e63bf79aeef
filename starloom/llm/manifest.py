"""A Merkle tree over a table of texts, with a proof for every row.

Each row is a leaf. The leaves of a source form a tree, in the order of their
ids, and the roots of the sources form the last tree, whose root names the whole
dataset. Trees are cut into superblocks of three levels. Going up, a superblock
is reduced to its root. Going down, its nodes are cogrouped with the outer nodes
that their proofs need, so one call finishes the local levels, joins the proofs
and folds them. No task holds more than one superblock, however large a source is.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starloom.llm.tables import keep, read
from starloom.operators.ranking import dense_ids

#: Nodes that become one node of the next level, and levels of a superblock.
RUN, LEVELS = 16, 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

NODES = "tree bigint, size bigint, pos bigint, node string"
#: What is to the left and right of a node's ancestors in their runs, from the node's own run to the root.
PATHS = "tree bigint, pos bigint, subroot string, before array<string>, after array<string>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(values: dict[str, Column]) -> Column:
    """SHA-256 of the fields in order, each as its length in bytes and its value, or ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")), F.lit("-"))
             for v in values.values()]
    return F.sha2(F.concat(*parts), 256)


def _tiers(nodes: list[str], size: int, levels: int) -> list[list[str]]:
    """The tiers of one superblock from ``nodes`` up; ``size`` nodes are in the whole tree on their level."""
    tiers = [nodes]
    while size > 1 and len(tiers) <= levels:
        tiers.append([digest("".join(tiers[-1][i : i + RUN])) for i in range(0, len(tiers[-1]), RUN)])
        size = -(-size // RUN)
    return tiers


def _siblings(tiers: list[list[str]], i: int) -> tuple[list[str], list[str]]:
    """What stands before and after node ``i`` and its ancestors in their runs."""
    before, after = [], []
    for tier in tiers[:-1]:
        start = i - i % RUN
        before.append("".join(tier[start:i]))
        after.append("".join(tier[i + 1 : start + RUN]))
        i //= RUN
    return before, after


def _block(levels: int) -> Column:
    return F.expr(f"pos div {RUN**levels}").alias("block")


def _raised(nodes: DataFrame, levels: int) -> DataFrame:
    """Every superblock of ``nodes`` as one node."""

    def fold(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        tree, size, pos = (int(block[c].iloc[0]) for c in ("tree", "size", "pos"))
        root = _tiers(block["node"].tolist(), size, levels)[-1][0]
        return pd.DataFrame({"tree": [tree], "size": [-(-size // RUN**levels)], "pos": [pos // RUN**levels], "node": [root]})

    return nodes.select("tree", "size", "pos", "node").groupBy("tree", _block(levels)).applyInPandas(fold, NODES)


def _towers(nodes: DataFrame, levels: int, name: str) -> list[DataFrame]:
    """``nodes`` and what they are raised to, until every tree is one node."""
    towers = [nodes]
    while (towers[-1].agg(F.max("size")).first()[0] or 1) > 1:
        towers.append(keep(_raised(towers[-1], levels), name))
    return towers


def _lowered(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """The paths of ``nodes``, from those of the superblocks they are in."""

    def join(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        up = above.iloc[0]
        tiers = _tiers(block["node"].tolist(), int(block["size"].iloc[0]), levels)
        found = [_siblings(tiers, i) for i in range(len(block))]
        return pd.DataFrame({
            "tree": block["tree"], "pos": block["pos"], "subroot": up["subroot"],
            "before": [[*b, *up["before"]] for b, _ in found], "after": [[*a, *up["after"]] for _, a in found],
        })

    return nodes.groupBy("tree", _block(levels)).cogroup(outer.groupBy("tree", "pos")).applyInPandas(join, PATHS)


def manifest(docs: DataFrame, changed: dict[str, Column] | None = None, levels: int = LEVELS) -> DataFrame:
    """``doc_id, leaf, subroot, root, proof, folded_root, verified`` for every row of ``docs``.

    A leaf is the hash of a row's ``doc_id, source, lang, n_chars, text``.
    ``subroot`` is the root of its source, ``root`` that of all sources.
    ``proof`` is the hash of all siblings on the way from the leaf to the root.
    The row as it reads now is then folded with these siblings: ``changed`` gives
    the fields that read otherwise than when the tree was built, and ``verified``
    says whether ``root`` comes out. A superblock has ``levels`` levels; results
    don't depend on it.

    Null sources form a source of their own, which is first. Null ids are first
    in their source, and rows that repeat an id are ordered by their hashes, so
    equal tables have equal roots however they are stored. Null and empty texts
    differ. A row must fit in memory. An empty table gives no rows. Other
    columns are not read.
    """
    fields, changed = {c: F.col(c) for c in FIELDS}, changed or {}
    differs = reduce(or_, [~F.col(c).eqNullSafe(v) for c, v in changed.items()], F.lit(False))
    now = F.when(differs, leaf(fields | changed))  # null where nothing changed
    leaves = keep(docs.select("doc_id", "source", leaf(fields).alias("node"), now.alias("now")), "manifest-leaves")
    order = [(F.isnull("source"), True), ("source", False), (F.isnull("doc_id"), True), ("doc_id", False), ("node", False), ("now", False)]
    numbered = keep(dense_ids(leaves, order, "id"), "manifest-order")
    # A source is named by the number of its first row. The table has one row per source.
    sources = keep(numbered.groupBy("source").agg(F.min("id").alias("tree"), F.count("*").alias("size")), "manifest-sizes")
    placed = numbered.withColumnRenamed("source", "own").join(sources, F.col("own").eqNullSafe(F.col("source"))).select(
        "tree", "size", (F.col("id") - F.col("tree")).alias("pos"), "node", F.col("doc_id").cast("string").alias("doc_id"), "now"
    )
    towers = _towers(placed, levels, "manifest-nodes")
    every = W.partitionBy(F.lit(0))
    tops = keep(towers[-1].select(
        F.lit(0).cast("long").alias("tree"), F.count("*").over(every).alias("size"),
        (F.row_number().over(every.orderBy("tree")) - 1).cast("long").alias("pos"), "node", F.col("tree").alias("source_tree"),
    ), "manifest-sources")
    above = _towers(tops, levels, "manifest-nodes")
    root = (above[-1].select("node").first() or [""])[0]

    none = F.array().cast("array<string>")
    paths = above[-1].select("tree", "pos", F.lit("").alias("subroot"), none.alias("before"), none.alias("after"))
    for nodes in above[-2::-1]:
        paths = _lowered(nodes, paths, levels)
    paths = tops.select("pos", "source_tree", "node").join(paths.select("pos", "before", "after"), "pos").select(
        F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("node").alias("subroot"), "before", "after"
    )
    for nodes in towers[-2:0:-1]:
        paths = _lowered(nodes, paths, levels)

    def fold(block: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("pos")
        up = above.iloc[0]
        tiers = _tiers(block["node"].tolist(), int(block["size"].iloc[0]), levels)
        outer = list(zip(up["before"], up["after"]))
        rest = "".join(b + a for b, a in outer)
        proofs, folded = [], []
        for i, (node, now) in enumerate(zip(block["node"], block["now"])):
            node = now or node
            local = list(zip(*_siblings(tiers, i)))
            proofs.append(digest("".join(b + a for b, a in local) + rest))
            for b, a in (*local, *outer):
                node = digest(b + node + a)
            folded.append(node)
        return pd.DataFrame({"doc_id": block["doc_id"], "leaf": block["node"], "subroot": up["subroot"], "root": root,
                             "proof": proofs, "folded_root": folded, "verified": [f == root for f in folded]})

    found = placed.groupBy("tree", _block(levels)).cogroup(paths.groupBy("tree", "pos")).applyInPandas(
        fold, "doc_id string, leaf string, subroot string, root string, proof string, folded_root string, verified boolean"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents in ``folder``, checked against a copy in which a fifth of the texts lost their capitals."""
    hit = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    lowered = F.when(hit, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    found = manifest(read(spark, folder, "documents", list(FIELDS)), {"text": lowered})
    return found.withColumnRenamed("proof", "proof_sha256")
