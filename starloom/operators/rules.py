"""Declared rule sets evaluated in one pass.

A rule is (rule, column, severity, parameter). Row-level rules (not-null,
pattern, range, allowed values) become conditional counts in a single
aggregate; uniqueness groups by its key once. The score is
``max(0, 1 - 0.1 * (2 * failed errors + failed warnings) / (3 + value rules))``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    rule: str  # required, not_null, pattern, range, allowed, unique
    column: str  # a column, or columns joined by '+' for unique
    severity: str  # error or warning
    param: Any = None


def _violations(rule: Rule):
    c = F.col(rule.column)
    if rule.rule == "not_null":
        return c.isNull()
    if rule.rule == "pattern":
        # Anchored at the start only; a null value does not match.
        return F.coalesce(~c.cast("string").rlike("^(?:" + rule.param + ")"), F.lit(True))
    if rule.rule == "range":
        lo, hi = rule.param
        return c.isNotNull() & ((c < lo) | (c > hi))
    if rule.rule == "allowed":
        return c.isNotNull() & ~c.isin(list(rule.param))
    raise ValueError(rule.rule)


def validate(df: DataFrame, rules: list[Rule], value_rules: int | None = None) -> DataFrame:
    """Affected rows per rule with pass flags and the rule-set score."""
    spark = df.sparkSession
    present = set(df.columns)
    results: list[tuple[Rule, int]] = []
    row_rules = [r for r in rules if r.rule in ("not_null", "pattern", "range", "allowed") and r.column in present]
    if row_rules:
        counts = df.agg(*[F.count_if(_violations(r)).alias(f"r{i}") for i, r in enumerate(row_rules)]).first()
        results += [(r, int(counts[f"r{i}"])) for i, r in enumerate(row_rules)]
    for r in rules:
        if r.rule == "required":
            results.append((r, 0 if r.column in present else 1))
        elif r.rule == "unique":
            keys = r.column.split("+")
            if all(k in present for k in keys):
                # Null-safe grouping: nulls in a key are equal to each other.
                dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                results.append((r, int(dup.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])))
            else:
                results.append((r, 1))
        elif r.rule in ("not_null", "pattern", "range", "allowed") and r.column not in present:
            results.append((r, 1))
    order = {id(r): i for i, r in enumerate(rules)}
    results.sort(key=lambda x: order[id(x[0])])
    failed_err = sum(1 for r, a in results if a > 0 and r.severity == "error")
    failed_warn = sum(1 for r, a in results if a > 0 and r.severity == "warning")
    n_value = value_rules if value_rules is not None else sum(1 for r in rules if r.rule in ("pattern", "range", "allowed"))
    score = max(0.0, 1 - 0.1 * (2 * failed_err + failed_warn) / (3 + n_value))
    return spark.createDataFrame(
        [(r.rule, r.column, r.severity, a, a == 0, score) for r, a in results],
        "rule string, column string, severity string, affected bigint, passed boolean, score double",
    )
