"""Calendar expressions: fiscal calendar, date and time keys, free-text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fiscal_year(d: Column, start_month: int = 10) -> Column:
    """Fiscal year of a date when the fiscal year starts in ``start_month``.

    With an October start, 2023-10-01 falls in fiscal 2024 and 2023-09-30 in 2023.
    """
    return F.year(F.add_months(d, 13 - start_month)).cast("int")


def fiscal_quarter(d: Column, start_month: int = 10) -> Column:
    """Fiscal quarter 1..4 of a date; quarter 1 begins in ``start_month``."""
    return F.quarter(F.add_months(d, 13 - start_month)).cast("int")


def date_key(c: Column) -> Column:
    """Integer yyyyMMdd key of a date or timestamp."""
    return F.date_format(c, "yyyyMMdd").cast("int")


def time_key(c: Column) -> Column:
    """Integer HHmmss key of a timestamp."""
    return F.date_format(c, "HHmmss").cast("int")


def first_parsed_date(text: Column, formats: list[str]) -> Column:
    """The first format in ``formats`` that parses ``text``; null when none does."""
    s = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.coalesce(*[F.to_date(F.try_to_timestamp(s, F.lit(fmt))) for fmt in formats])
