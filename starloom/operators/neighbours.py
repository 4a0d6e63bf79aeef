"""Nearest neighbours of sparse vectors by cosine similarity.

Comparing all rows with all others grows with the square of their number.
Instead the rows are put in several random orders in which similar vectors tend
to lie together, and each order is cut into blocks of bounded size. Only rows
that share a block are compared, so the work grows with the rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.ranking import dense_ids, top_k_per_group

#: Rows of a block; the last ones of an order are shared out, so a block has less than twice as many.
BLOCK_ROWS = 4_000
#: Random orders. Of a million vectors with 3 to 20 of 35 features each, 16 orders find 92% of the nearest ten; of 200,000, 98%.
ORDERS = 16
#: Features drawn from each vector to place it in an order.
DRAWN = 4


def _drawn(vector: Column, order: Column) -> Column:
    """Features of ``vector`` in a random sequence in which heavy ones tend to come first.

    The draw of a feature is the same in all vectors, so two vectors start alike
    the more often, the more of their weight lies on the same features.
    """
    uniform = lambda name: (F.pmod(F.xxhash64(name, order), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    waits = F.transform(vector, lambda x: F.struct(
        (-F.log(uniform(x["feature"])) / (x["weight"] * x["weight"])).alias("wait"), x["feature"].alias("feature")
    ))
    return F.slice(F.array_sort(waits)["feature"], 1, DRAWN)


def _nearest_in_block(k: int):
    def compare(block: pa.Table) -> pa.Table:
        ids, vectors = block["id"].combine_chunks(), block["vector"].combine_chunks()
        entries = vectors.flatten()
        feature = entries.field("feature").dictionary_encode()
        row = np.repeat(np.arange(len(ids)), np.asarray(vectors.value_lengths()))
        dense = np.zeros((len(ids), len(feature.dictionary)))
        dense[row, np.asarray(feature.indices)] = np.asarray(entries.field("weight"))
        dense /= np.linalg.norm(dense, axis=1, keepdims=True)
        most, near, cosine = min(k, len(ids) - 1), [], []
        for start in range(0, len(ids), 500):
            found = dense[start : start + 500] @ dense.T
            here = np.arange(len(found))
            found[here, start + here] = -np.inf
            best = np.argpartition(-found, max(most - 1, 0), axis=1)[:, :most]
            near.append(best.ravel())
            cosine.append(np.take_along_axis(found, best, 1).ravel())
        return pa.table({
            "id": ids.take(pa.array(np.repeat(np.arange(len(ids)), most))), "other": ids.take(pa.array(np.concatenate(near))),
            "similarity": np.concatenate(cosine),
        })

    return compare


def nearest_vectors(vectors: DataFrame, k: int, orders: int = ORDERS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id, other, similarity``: the ``k`` rows found nearest to each row of ``vectors``.

    ``vectors`` has a unique ``id`` and ``vector``, a list of ``feature`` and a
    positive ``weight``, each feature once. Similarities are exact; now and then a
    nearer row is missed, but never where all rows fit into one block. A block is
    held as a dense matrix, so this suits features from a list of up to some
    thousands. ``vectors`` is read several times: pass a written table.
    """
    rows = vectors.count()
    blocks = max(1, rows // block_rows)
    placed = vectors.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(orders - 1 if blocks > 1 else 0))).alias("order_no"))
    numbered = dense_ids(
        placed.withColumn("drawn", _drawn(F.col("vector"), F.col("order_no"))),
        [("order_no", False), ("drawn", False), ("id", False)], id_col="place",
    )
    block = F.floor(F.pmod(F.col("place") - 1, F.lit(max(rows, 1))) * blocks / max(rows, 1))
    kind = vectors.schema["id"].dataType.simpleString()
    found = numbered.select("id", "vector", "order_no", block.alias("block")).groupBy("order_no", "block").applyInArrow(
        _nearest_in_block(k), f"id {kind}, other {kind}, similarity double"
    )
    # A pair can be found in several orders, with a difference in the last digits.
    pairs = found.groupBy("id", "other").agg(F.round(F.max("similarity"), 12).alias("similarity"))
    return top_k_per_group(pairs, ["id"], [("similarity", True), ("other", False)], k)
