"""Pick one row per key by an explicit total order.

"Keep the first row" in row-position terms has no meaning on a distributed
table, so every pick names its order. The pick is the least of one struct per
key, which starts with the order and from which the row is read back, rather
than a ``row_number`` window: the aggregate combines map-side, so a key holding
a third of all rows shrinks to one candidate per input partition before the
shuffle instead of landing whole in one task, and each column travels once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# An order item is (column name or expression, descending?). Nulls always sort last.
OrderItem = tuple[str | Column, bool]


def _desc_text(c: Column) -> Column:
    # Negated code points plus a terminator above every negated value: ascending
    # order on these arrays is descending order on the text, longer-after-prefix first.
    chars = F.split(c, "")
    return F.concat(F.transform(chars, lambda ch: -F.ascii(ch)), F.array(F.lit(1)))


def order_key(df: DataFrame, order: Sequence[OrderItem]) -> Column:
    """A struct whose ascending order is ``order`` with nulls last in every item."""
    fields = []
    for i, (item, desc) in enumerate(order):
        c = F.col(item) if isinstance(item, str) else item
        dtype = df.schema[item].dataType if isinstance(item, str) else df.select(c.alias("_x")).schema[0].dataType
        if desc:
            if isinstance(dtype, T.StringType):
                v = _desc_text(c)
            elif isinstance(dtype, T.DateType):
                v = -F.unix_date(c)
            elif isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
                v = -F.unix_micros(c)
            elif isinstance(dtype, T.BooleanType):
                v = -c.cast("int")
            else:
                v = -c
        else:
            v = c
        fields += [c.isNull().alias(f"n{i}"), v.alias(f"v{i}")]
    return F.struct(*fields)


def pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[OrderItem],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row that sorts first under ``order``.

    ``columns`` (default: all) are carried from the chosen row. Rows that tie on
    the whole order are told apart by the other carried columns, so name only
    columns that are needed. Their types must have an order, as all but maps do.
    """
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    carried = [c for c in cols if c not in keys]
    in_order = {item: f"v{i}" for i, (item, desc) in enumerate(order) if isinstance(item, str) and not desc}
    others = [c for c in carried if c not in in_order]
    row = F.struct(order_key(df, order).alias("order"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)])
    picked = df.groupBy(*keys).agg(F.min(row).alias("_row"))
    place = {c: F.col("_row")["order"][v] for c, v in in_order.items()} | {c: F.col("_row")[f"c{i}"] for i, c in enumerate(others)}
    return picked.select(*keys, *[place[c].alias(c) for c in carried])


def latest_version(df: DataFrame, key: str = "award_id") -> DataFrame:
    """Current version of each award: latest ``last_modified``, then largest amount,
    then smallest description, then the remaining columns (nulls last throughout).

    Only columns that ``df`` has take part, so a report can select those it uses.
    """
    order: list[OrderItem] = [("last_modified", True), ("award_amount", True)]
    order += [("description", False)] if "description" in df.columns else []
    order += [(c, False) for c in df.columns if c not in (key, "last_modified", "award_amount", "description")]
    return pick_per_key(df, [key], order).select(*df.columns)
