"""Deterministic surrogate keys.

Keys are computed from natural keys with built-in expressions, so a fact can
derive its foreign key without joining the dimension (no shuffle), and a
rerun yields the same keys.

Two dialects exist:

* folded: each value null-tokenised, stripped and lower-cased, joined by ``|``;
  the first 16 hex digits of its MD5.
* tagged: an entity tag, then the values as they are, nulls skipped, joined by
  ``|``; the first 16 hex digits of its MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import strip_all

# Stand-in text for a null value inside a folded key.
NULL_TOKEN = "__NULL__"


def _as_text(c: Column) -> Column:
    # Dates print as ISO text, integers as digits; both match their Python str().
    return c.cast("string")


def folded_key(*cols: Column, length: int = 16) -> Column:
    """Case- and padding-insensitive hashed key; nulls are the token ``__NULL__``."""
    parts = [F.coalesce(F.lower(strip_all(_as_text(c))), F.lit(NULL_TOKEN)) for c in cols]
    return F.substring(F.md5(F.concat_ws("|", *parts)), 1, length)


def tagged_key(tag: str, *cols: Column, length: int = 16) -> Column:
    """Hashed key with an entity tag first; nulls are skipped, case kept."""
    parts = [F.lit(tag)] + [_as_text(c) for c in cols]
    return F.substring(F.md5(F.concat_ws("|", *parts)), 1, length)


def prefixed_key(prefix: str, *cols: Column, length: int = 16) -> Column:
    """``prefix`` followed by a folded hash, cut to ``length`` characters in total."""
    return F.substring(F.concat(F.lit(prefix), folded_key(*cols, length=32)), 1, length)


def is_valid_key(c: Column) -> Column:
    """True when ``c`` is exactly 16 lower-case hex digits."""
    return F.coalesce(c.rlike("^[0-9a-f]{16}$"), F.lit(False))


def record_hash(*cols: Column, sep: str = "", length: int = 16) -> Column:
    """MD5 of the values concatenated with ``sep`` (nulls as empty text)."""
    parts = [F.coalesce(_as_text(c), F.lit("")) for c in cols]
    return F.substring(F.md5(F.concat_ws(sep, *parts)), 1, length)


def exact_key(*cols: Column, length: int = 16) -> Column:
    """Hashed key of the values exactly as they are (case, padding and nulls kept).

    Each value is written as its character length, a colon and its text (``N``
    for null) and the parts are joined by ``|``, so different inputs give
    different text and, up to hash collisions, different keys.
    """
    parts = []
    for c in cols:
        t = _as_text(c)
        parts.append(F.when(t.isNull(), F.lit("N")).otherwise(F.concat(F.length(t).cast("string"), F.lit(":"), t)))
    return F.substring(F.md5(F.concat_ws("|", *parts)), 1, length)
