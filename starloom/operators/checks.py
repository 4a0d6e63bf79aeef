"""Column checks with counts and bounded samples, and binning with empty bins.

Each check is one aggregate for its counts; samples are small ordered limits
(top-k), never collects of every offending value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Logical type names and the Spark types that satisfy them.
_LOGICAL = {
    "int": (T.IntegerType, T.LongType, T.ShortType, T.ByteType),
    "float": (T.DoubleType, T.FloatType, T.DecimalType),
    "str": (T.StringType,),
    "bool": (T.BooleanType,),
    "datetime": (T.TimestampType, T.TimestampNTZType, T.DateType),
}


def schema_check(df: DataFrame, spec: dict[str, dict]) -> DataFrame:
    """Check columns against ``{column: {type, required, nullable}}``.

    A missing required column is an error; a type mismatch is a warning; nulls in
    a non-nullable column are an error. One row per issue.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    issues: list[tuple] = []
    null_checks = []
    for col, rule in spec.items():
        if col not in fields:
            if rule.get("required", True):
                issues.append((col, "missing_column", "error", None))
            continue
        want = rule.get("type")
        if want and not isinstance(fields[col], _LOGICAL[want]):
            issues.append((col, "wrong_type", "warning", None))
        if not rule.get("nullable", True):
            null_checks.append(col)
    if null_checks:
        row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in null_checks]).first()
        issues += [(c, "nulls", "error", int(row[c])) for c in null_checks if row[c]]
    return df.sparkSession.createDataFrame(issues, "column string, issue string, severity string, affected bigint")


def range_check(df: DataFrame, col: str, lo: float | None, hi: float | None, samples: int = 3) -> DataFrame:
    """Rows below and above inclusive bounds, up to ``samples`` offending values, and the observed min and max."""
    c = F.col(col)
    below = c < lo if lo is not None else F.lit(False)
    above = c > hi if hi is not None else F.lit(False)
    counts = df.agg(
        F.count_if(below).alias("below"), F.count_if(above).alias("above"), F.min(c).cast("double").alias("min"),
        F.max(c).cast("double").alias("max"), F.count(c).alias("non_null"),
    ).first()
    picked = [r[0] for r in df.where(below | above).select(c.cast("double")).orderBy(c).limit(samples).collect()]
    return df.sparkSession.createDataFrame(
        [(col, None if lo is None else float(lo), None if hi is None else float(hi), counts["below"], counts["above"],
          picked, counts["min"], counts["max"],
          ((counts["non_null"] - counts["below"] - counts["above"]) / counts["non_null"]) if counts["non_null"] else None)],
        "column string, low double, high double, below bigint, above bigint, samples array<double>, min double, max double, "
        "in_range_share double",
    )


def allowed_values_check(df: DataFrame, col: str, allowed: Sequence, samples: int = 5) -> DataFrame:
    """Non-null values outside ``allowed``: their row count and up to ``samples`` distinct examples."""
    c = F.col(col)
    bad = c.isNotNull() & ~c.isin(list(allowed))
    n = df.agg(F.count_if(bad).alias("n")).first()["n"]
    examples = [r[0] for r in df.where(bad).select(c.cast("string")).distinct().orderBy(col).limit(samples).collect()]
    return df.sparkSession.createDataFrame([(col, n, examples)], "column string, invalid bigint, samples array<string>")


def bin_counts(df: DataFrame, col: str, edges: Sequence[float], labels: Sequence[str] | None = None, right: bool = True) -> DataFrame:
    """Counts per bin between consecutive ``edges``; every bin is listed, empty ones as 0.

    Right-closed bins (lo, hi] by default, left-closed [lo, hi) with ``right=False``;
    values outside the edges (and the lowest edge itself when right-closed) are not counted.
    """
    names = list(labels) if labels else [
        (f"({edges[i]}, {edges[i + 1]}]" if right else f"[{edges[i]}, {edges[i + 1]})") for i in range(len(edges) - 1)
    ]
    c = F.col(col)
    expr = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = (c > lo) & (c <= hi) if right else (c >= lo) & (c < hi)
        expr = F.when(cond, F.lit(i + 1)) if expr is None else expr.when(cond, F.lit(i + 1))
    counts = df.where(c.isNotNull()).groupBy(expr.alias("bin_order")).agg(F.count(F.lit(1)).alias("count"))
    bins = df.sparkSession.createDataFrame([(n, i + 1) for i, n in enumerate(names)], "bin string, bin_order int")
    return bins.join(counts, "bin_order", "left").select("bin", "bin_order", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
