"""Text cleaning expressions.

Spark's ``trim`` removes only spaces, so names padded with tabs or other
white space would split one entity into several. These helpers strip every
kind of white space at both ends.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of every kind (Unicode-aware) at either end of a text.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_all(c: Column) -> Column:
    """Remove white space of every kind at both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def folded(c: Column) -> Column:
    """Stripped and lower-cased, for case- and padding-insensitive matching."""
    return F.lower(strip_all(c))


def upper_name(c: Column) -> Column:
    """Stripped and upper-cased: the canonical form of an entity name."""
    return F.upper(strip_all(c))


def blank_to_null(c: Column, null_tokens: tuple[str, ...] = ()) -> Column:
    """Stripped text, with empty text and the given placeholder tokens as null."""
    s = strip_all(c)
    cond = s == ""
    for tok in null_tokens:
        cond = cond | (s == tok)
    return F.when(cond, F.lit(None).cast("string")).otherwise(s)


def acronym(c: Column, words: int = 3) -> Column:
    """Upper-cased first letters of the first ``words`` words."""
    parts = F.filter(F.split(strip_all(c), r"\s+"), lambda w: w != "")
    firsts = F.transform(F.slice(parts, 1, words), lambda w: F.substring(w, 1, 1))
    return F.upper(F.array_join(firsts, ""))


def split_tokens(c: Column, sep: str = ",") -> Column:
    """Split on ``sep``, strip each token and drop empty ones (order kept)."""
    return F.filter(F.transform(F.split(c, sep), strip_all), lambda t: t != "")
