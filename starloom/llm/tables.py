"""Reading the document tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import output_dir


def read(spark: SparkSession, folder: str, name: str, columns: list[str]) -> DataFrame:
    """The named columns of table ``name``; a column that the table lacks is an error."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared working folder and read it back.

    Later steps then read the written rows: costly work runs once, and a lost
    executor loses none of it.
    """
    path = output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
