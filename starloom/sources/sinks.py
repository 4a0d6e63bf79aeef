"""Table sinks: one Parquet dataset per named table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

#: Tables of one star that are written at the same time, so that small dimensions don't wait for large facts.
TABLES_AT_A_TIME = 4


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> str:
    """Write ``df`` as Snappy Parquet at ``path``, optionally partitioned.

    Rows of a partition are brought together first, so that it gets few files;
    adaptive execution still splits a partition that is too large for one task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode(mode).option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_tables(tables: Mapping[str, DataFrame], out_dir: str, partition_by: Mapping[str, Sequence[str]] | None = None) -> dict[str, str]:
    """Write each named table to ``out_dir/<name>``, some at a time; returns name -> path."""
    parts = partition_by or {}
    with ThreadPoolExecutor(TABLES_AT_A_TIME) as pool:
        paths = {name: pool.submit(write_table, df, f"{out_dir.rstrip('/')}/{name}", parts.get(name, ())) for name, df in tables.items()}
    return {name: path.result() for name, path in paths.items()}


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV with a header."""
    df.write.mode("overwrite").option("header", True).csv(path)
    return path


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write ``df`` as JSON Lines."""
    df.write.mode("overwrite").json(path)
    return path


def stage(df: DataFrame, out_dir: str, name: str = "_stage") -> DataFrame:
    """Write ``df`` once under ``out_dir`` and read it back.

    Several tables built from one prepared input (after a dedupe or a pick)
    then scan the staged copy, with column pruning, instead of recomputing the
    shuffle once per table; the written copy also cuts the lineage.
    """
    path = f"{out_dir.rstrip('/')}/{name}"
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
