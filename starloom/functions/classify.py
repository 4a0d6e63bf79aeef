"""Rule-based classification and code lookups as ordered ``CASE`` expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyword_classify(
    text: Column,
    rules: Sequence[tuple[Sequence[str], str]],
    default: str | None = "Other",
) -> Column:
    """Label of the first rule with a case-insensitive substring hit, else ``default``.

    ``rules`` is an ordered list of (keywords, label).
    """
    low = F.lower(text)
    expr = None
    for words, label in rules:
        cond = None
        for w in words:
            hit = low.contains(w.lower())
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def lookup(code: Column, table: dict, default=None) -> Column:
    """Map ``code`` through a small constant table; unknown or null codes give ``default``."""
    items = []
    for k, v in table.items():
        items += [F.lit(k), F.lit(v)]
    found = F.try_element_at(F.create_map(*items), code)
    return found if default is None else F.coalesce(found, F.lit(default))


def exact_lookup_rank(code: Column, table: Sequence[tuple[str, Sequence[str]]]) -> tuple[Column, Column]:
    """(label, alias rank) of ``code`` in an ordered table of label -> aliases.

    The rank is the alias's 0-based position in its label's list; both are null
    when the code is not listed.
    """
    label = None
    rank = None
    for name, aliases in table:
        for i, a in enumerate(aliases):
            cond = code == F.lit(a)
            label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
            rank = F.when(cond, F.lit(i)) if rank is None else rank.when(cond, F.lit(i))
    return label, rank
