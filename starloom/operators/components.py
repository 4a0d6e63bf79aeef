"""Connected components of a table of links, without gathering any component."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_dir


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``links``; the component is its smallest node.

    Each round first ties every node's larger neighbours to its smallest one,
    then does the same among its smaller neighbours, until each component is a
    star around its smallest node. The number of rounds grows with the
    logarithm of a component's size, and no round makes more links than it
    read. Links that are null at either end are ignored; a link from a node to
    itself makes a component of one. Works for any type with an order.
    """
    spark = links.sparkSession
    folder = f"{checkpoint_dir(spark)}/components-{uuid.uuid4().hex}"
    given = links.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    pairs = given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before = None
    for round_no in range(1_000):
        path = f"{folder}/{round_no}"
        pairs.write.parquet(path)
        pairs = spark.read.schema(pairs.schema).parquet(path)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("component"))
            ).distinct()
        before = now
        pairs = _tie_smaller(_tie_larger(pairs))
    raise RuntimeError("the components did not settle")


def _tie_larger(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min(F.least("u", "v")).alias("least"))
    return both.filter("v >= u").join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(
        least.select("u", F.col("least").alias("v"))
    ).distinct()


def _tie_smaller(pairs: DataFrame) -> DataFrame:
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    tied = pairs.join(least, "u").select(F.col("v").alias("u"), F.col("least").alias("v"))
    return tied.unionByName(least.select("u", F.col("least").alias("v"))).distinct()
