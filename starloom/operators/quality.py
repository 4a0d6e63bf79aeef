"""Data-quality gates and rule sets.

Row-level rules are fused into one aggregate per table (one scan); each gate
returns a small report DataFrame, never a driver-side dict.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share(cond: Column) -> Column:
    """Fraction of rows where ``cond`` holds (null counts as false); null on no rows."""
    return F.try_divide(F.count_if(F.coalesce(cond, F.lit(False))).cast("double"), F.count(F.lit(1)).cast("double"))


def null_share_report(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row per listed column: kind (foreign_key or measure), null count and share."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in list(keys) + list(measures):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n_{c}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(F.lit(k).alias("kind"), F.lit(c).alias("column"), F.col(f"_n_{c}").alias("nulls"))
        for k, cols in (("foreign_key", keys), ("measure", measures))
        for c in cols
    ]
    return wide.select("_rows", F.inline(F.array(*rows))).select(
        "kind",
        "column",
        F.col("_rows").alias("rows"),
        "nulls",
        F.try_divide(F.col("nulls").cast("double"), F.col("_rows").cast("double")).alias("null_share"),
    )


def star_validation(
    fact: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    max_key_null_share: float,
    max_measure_null_share: float,
) -> DataFrame:
    """Null foreign keys and null measures against their allowed shares."""
    rep = null_share_report(fact, keys, measures)
    limit = F.when(F.col("kind") == "foreign_key", F.lit(max_key_null_share)).otherwise(
        F.lit(max_measure_null_share)
    )
    ok = F.when(limit == 0, F.col("nulls") == 0).otherwise(F.coalesce(F.col("null_share"), F.lit(0.0)) < limit)
    return rep.withColumn("allowed_share", limit).withColumn("passed", ok)


def orphan_report(
    child: DataFrame,
    child_key: str,
    parent: DataFrame,
    parent_key: str,
    relation: str,
    samples: int = 10,
    threshold: float = 0.95,
) -> DataFrame:
    """Referential integrity of ``child.child_key`` against ``parent.parent_key``.

    Rows with a null or absent key are orphan rows; distinct absent non-null keys
    are orphan keys, of which the ``samples`` smallest are listed (a bounded
    top-k, never a collect of all orphans).
    """
    parents = parent.select(F.col(parent_key).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    # Aggregate child keys first: the join then sees one row per distinct key.
    per_key = child.groupBy(F.col(child_key).alias("_ck")).agg(F.count(F.lit(1)).alias("_rows"))
    marked = per_key.join(parents, per_key["_ck"] == parents["_pk"], "left").select(
        "_ck", "_rows", (F.col("_pk").isNull()).alias("_orphan")
    )
    counts = marked.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("_orphan"), F.col("_rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(F.col("_orphan") & F.col("_ck").isNotNull()).cast("bigint").alias("orphan_keys"),
    ).withColumn("samples", F.lit(None).cast("array<string>"))
    picked = (
        marked.where(F.col("_orphan") & F.col("_ck").isNotNull())
        .orderBy("_ck")
        .limit(samples)
        .agg(F.array_sort(F.collect_list(F.col("_ck").cast("string"))).alias("samples"))
    )
    both = counts.unionByName(picked, allowMissingColumns=True).agg(
        F.max("child_rows").alias("child_rows"),
        F.max("orphan_rows").alias("orphan_rows"),
        F.max("orphan_keys").alias("orphan_keys"),
        F.coalesce(F.max("samples"), F.array().cast("array<string>")).alias("samples"),
    )
    rate = F.coalesce(F.try_divide(F.col("orphan_rows").cast("double"), F.col("child_rows").cast("double")), F.lit(0.0))
    return both.select(
        F.lit(relation).alias("relation"),
        "child_rows",
        "orphan_rows",
        rate.alias("orphan_rate"),
        "orphan_keys",
        "samples",
        (1 - rate).alias("score"),
        ((1 - rate) >= threshold).alias("passed"),
    )


def weighted_score(gates: DataFrame, weights: dict[str, float], default_weight: float) -> DataFrame:
    """Weighted mean of gate scores; gates missing from ``weights`` get ``default_weight``."""
    items = []
    for k, v in weights.items():
        items += [F.lit(k), F.lit(float(v))]
    w = F.coalesce(F.try_element_at(F.create_map(*items), F.col("gate")), F.lit(float(default_weight)))
    return gates.agg(F.try_divide(F.sum(w * F.col("score")), F.sum(w)).alias("overall_score"))
