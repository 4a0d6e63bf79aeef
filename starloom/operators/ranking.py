"""Ranks, top-k and dense ids.

A window without ``partitionBy`` runs in a single task. These operators keep
global numbering distributed: they range-partition the rows, count each
partition, turn the counts (one row per partition, a bounded table) into
offsets and add them to per-partition positions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.session import output_dir

from starloom.operators.pick import OrderItem


def _sort_cols(order: Sequence[OrderItem]) -> list[Column]:
    out = []
    for item, desc in order:
        c = F.col(item) if isinstance(item, str) else item
        out.append(c.desc_nulls_last() if desc else c.asc_nulls_last())
    return out


def top_k_per_group(df: DataFrame, partition_by: Sequence[str], order: Sequence[OrderItem], k: int) -> DataFrame:
    """The first ``k`` rows of each group under a total ``order``.

    Spark plans ``row_number() <= k`` as a group limit before the shuffle, so each
    task forwards at most k rows per group.
    """
    w = Window.partitionBy(*partition_by).orderBy(*_sort_cols(order))
    return df.withColumn("_pos", F.row_number().over(w)).filter(F.col("_pos") <= k).drop("_pos")


def dense_ids(
    df: DataFrame,
    order: Sequence[OrderItem],
    id_col: str = "id",
    weight: str | None = None,
    before_col: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number the rows 1..n in ``order`` (which must be a total order) without a
    single-task window.

    Rows are range-partitioned on the order and sorted within partitions; each
    row's id is its partition's offset plus its position inside the partition.
    With ``weight``, ``before_col`` also receives the sum of ``weight`` over all
    rows that come earlier. The numbered table is checkpointed so that partition
    boundaries and positions come from one materialisation.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = _sort_cols(order)
    ranged = df.repartitionByRange(n, *sort_cols).sortWithinPartitions(*sort_cols)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    aggs = [F.count(F.lit(1)).alias("_n")]
    if weight:
        aggs.append(F.sum(weight).alias("_wn"))
        local = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
        tagged = tagged.withColumn("_wlocal", F.coalesce(F.sum(weight).over(local), F.lit(0)))
    counts = tagged.groupBy("_part").agg(*aggs)
    # One row per partition: a bounded table, so a single-task window is fine here.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    if weight:
        offsets = offsets.withColumn("_woffset", F.coalesce(F.sum("_wn").over(earlier), F.lit(0)))
    offsets = offsets.drop("_n", "_wn")
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_offset") + F.col("_pos") + 1).cast("bigint")
    )
    if weight:
        out = out.withColumn(before_col or "_before", F.col("_woffset") + F.col("_wlocal"))
    return out.drop("_mid", "_part", "_pos", "_offset", "_woffset", "_wlocal")


def rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    value: str,
    descending: bool = True,
    rank_col: str = "rank",
    method: str = "min",
) -> DataFrame:
    """Rank ``value`` within each group without a per-group single-task window.

    ``method`` is ``min`` (ties share the lowest rank), ``dense`` or ``average``
    (ties share the mean of their positions); nulls rank last. Distinct
    (group, value) pairs are counted, numbered in (group, value) order by
    :func:`dense_ids` with running row counts, and each group's starting count
    is subtracted; the ranks are joined back on (group, value), null-safe.
    """
    # Sums of doubles can differ in their last digits when computed again, so rank and join the saved rows.
    path = output_dir(df.sparkSession, "ranked-rows")
    df.write.parquet(path)
    df = df.sparkSession.read.schema(df.schema).parquet(path)
    keys = list(partition_by) + [value]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_cnt"))
    order = [(k, False) for k in partition_by] + [(value, descending)]
    numbered = dense_ids(counts, order, id_col="_dense", weight="_cnt", before_col="_before")
    if partition_by:
        # One row per group: where each group's numbering starts.
        starts = numbered.groupBy(*partition_by).agg(F.min("_before").alias("_start"), F.min("_dense").alias("_first"))
        starts = starts.withColumnsRenamed({k: f"_s_{k}" for k in partition_by})
        numbered = numbered.join(starts, _all_eq(numbered, partition_by), "inner")
    else:
        numbered = numbered.withColumn("_start", F.lit(0)).withColumn("_first", F.lit(1))
    before = F.col("_before") - F.col("_start")
    if method == "min":
        r = before + 1
    elif method == "dense":
        r = F.col("_dense") - F.col("_first") + 1
    elif method == "average":
        r = before + (F.col("_cnt") + 1) / 2.0
    else:
        raise ValueError(f"unknown rank method {method!r}")
    ranks = numbered.select(*[F.col(k).alias(f"_r_{k}") for k in keys], r.alias(rank_col))
    cond = None
    for k in keys:
        e = df[k].eqNullSafe(ranks[f"_r_{k}"])
        cond = e if cond is None else cond & e
    return df.join(ranks, cond, "left").drop(*[f"_r_{k}" for k in keys])


def _all_eq(numbered: DataFrame, partition_by: Sequence[str]) -> Column:
    cond = None
    for k in partition_by:
        e = numbered[k].eqNullSafe(F.col(f"_s_{k}"))
        cond = e if cond is None else cond & e
    return cond


def global_rank(
    df: DataFrame, value: str, descending: bool = True, method: str = "min", rank_col: str = "rank"
) -> DataFrame:
    """Rank all rows by one column without a single-task window; nulls rank last."""
    return rank_within(df, [], value, descending, rank_col, method)


def exact_percentiles(df: DataFrame, value: str, quantiles: Sequence[float]) -> list[float | None]:
    """Exact percentiles of a column (linear interpolation between order statistics).

    The values are numbered in sorted order by :func:`dense_ids`, so no task
    holds more than its range partition; only the few order statistics the
    quantiles need reach the driver.
    """
    import math

    vals = df.select(F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    n = vals.count()
    if n == 0:
        return [None for _ in quantiles]
    wanted = set()
    spots = []
    for q in quantiles:
        pos = q * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        spots.append((pos, lo, hi))
        wanted |= {lo + 1, hi + 1}
    # Count each distinct value first, so that no value fills a task, then number the counts.
    counts = vals.groupBy("_v").agg(F.count(F.lit(1)).alias("_n"))
    numbered = dense_ids(counts, [("_v", False)], id_col="_order", weight="_n", before_col="_before")
    spot = F.explode(F.array(*[F.lit(w) for w in sorted(wanted)])).alias("_spot")
    hit = F.exists(F.array(*[F.lit(w) for w in sorted(wanted)]), lambda w: (w > F.col("_before")) & (w <= F.col("_before") + F.col("_n")))
    few = numbered.where(hit).select("_v", "_before", "_n", spot)
    got = {r["_spot"]: r["_v"] for r in few.where("_spot > _before and _spot <= _before + _n").collect()}
    return [got[lo + 1] + (pos - lo) * (got[hi + 1] - got[lo + 1]) for pos, lo, hi in spots]


def percentiles_by_group(df: DataFrame, by: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Exact percentiles of ``value`` in every group, a column for each of ``quantiles``.

    One numbering of all (group, value) pairs serves all groups, so the number of
    jobs doesn't grow with them and no task holds a whole group. Nulls don't count;
    a group without values is left out. Percentiles lie between two order
    statistics, as in :func:`exact_percentiles`.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))
    numbered = dense_ids(counts, [(c, False) for c in by] + [(value, False)], id_col="_id", weight="_n", before_col="_before")
    groups = numbered.groupBy(*by).agg(F.min("_before").alias("_start"), F.sum("_n").alias("_size"))
    groups = groups.withColumnsRenamed({c: f"_s_{c}" for c in by})
    low = F.col("_before") - F.col("_start")

    def spot(name: str, q: float) -> Column:
        at = F.lit(float(q)) * (F.col("_size") - 1)
        covers = lambda place: (low <= place) & (place < low + F.col("_n"))
        return F.struct(
            F.lit(name).alias("name"), (at - F.floor(at)).alias("part"),
            F.when(covers(F.floor(at)), F.col(value)).alias("below"), F.when(covers(F.ceil(at)), F.col(value)).alias("above"),
        )

    met = F.filter(F.array(*[spot(*item) for item in quantiles.items()]), lambda s: s["below"].isNotNull() | s["above"].isNotNull())
    spots = numbered.join(groups, _all_eq(numbered, by)).select(*by, F.inline(met))

    def at(name: str) -> Column:
        below, above, part = (F.max(F.when(F.col("name") == name, F.col(c))) for c in ("below", "above", "part"))
        return (below + part * (above - below)).alias(name)

    return spots.groupBy(*by).agg(*[at(name) for name in quantiles])
