"""Table profiles and order-independent fingerprints.

A profile is one aggregate over the table (one scan) unpivoted to one row per
column. A fingerprint sums two independent 64-bit hashes of every row as
exact decimals, so it does not depend on row order or partitioning, counts
repeated rows, and changes when any row changes (up to hash collisions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.DecimalType)


def profile(df: DataFrame) -> DataFrame:
    """One row per column: type, rows, nulls, distinct text values, numeric min, max and mean."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(c.isNull()).alias(f"n__{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_distinct(c).alias(f"d__{f.name}"))
        elif isinstance(f.dataType, _NUMERIC):
            aggs += [F.min(c).cast("double").alias(f"lo__{f.name}"), F.max(c).cast("double").alias(f"hi__{f.name}"), F.avg(c).alias(f"mu__{f.name}")]
    wide = df.agg(*aggs)

    def stat(prefix: str, name: str, kind: str):
        col = f"{prefix}__{name}"
        return F.col(col).cast(kind) if col in wide.columns else F.lit(None).cast(kind)

    rows = [
        F.struct(
            F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"), F.col("_rows").alias("rows"),
            F.col(f"n__{f.name}").alias("nulls"), stat("d", f.name, "bigint").alias("distinct"),
            stat("lo", f.name, "double").alias("min"), stat("hi", f.name, "double").alias("max"), stat("mu", f.name, "double").alias("mean"),
        )
        for f in df.schema.fields
    ]
    return wide.select(F.inline(F.array(*rows)))


def _row_text(df: DataFrame):
    # Positional names keep equal values in different columns apart; nulls are written out.
    named = [F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(df.columns)]
    return F.to_json(F.struct(*named), {
        "ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    })


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: rows and a text fingerprint computed from every row."""
    t = _row_text(df)
    h1 = F.xxhash64(t).cast("decimal(38,0)")
    h2 = F.xxhash64(F.concat(F.lit("#"), t)).cast("decimal(38,0)")
    g = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(h1), F.lit(0)).alias("_a"), F.coalesce(F.sum(h2), F.lit(0)).alias("_b"))
    return g.select("rows", F.concat_ws("-", F.col("rows").cast("string"), F.col("_a").cast("string"), F.col("_b").cast("string")).alias("fingerprint"))
