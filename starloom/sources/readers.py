"""File readers for landed source files: delimited text and JSON record envelopes.

Network fetching is out of scope; these read files that have already landed,
always with a declared schema so that bad values become nulls instead of
changing column types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = True) -> DataFrame:
    """CSV with a header row; values that do not fit the schema become null."""
    return spark.read.option("header", header).option("mode", "PERMISSIVE").schema(schema).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str, null_token: str = "\\N") -> DataFrame:
    """Tab-separated text without quoting, ``\\N`` as null, short rows padded with nulls.

    Compressed single files arrive as one split; callers repartition after reading
    when later stages need parallelism.
    """
    return (
        spark.read.option("sep", "\t").option("header", True).option("quote", "").option("nullValue", null_token)
        .option("mode", "PERMISSIVE").schema(schema).csv(path)
    )


# Keys under which an envelope document may carry its record list, in order of preference.
ENVELOPE_KEYS = ("data", "results", "items", "records")


def records_from_envelopes(docs: DataFrame, record_schema: str, text_col: str = "value") -> DataFrame:
    """Records from JSON envelopes: a top-level list, else the first list under data, results, items
    or records, else the document itself as one record."""
    t = F.trim(F.col(text_col))
    as_list = F.from_json(t, f"array<struct<{record_schema}>>")
    wrapped = F.from_json(t, ", ".join(f"{k} array<struct<{record_schema}>>" for k in ENVELOPE_KEYS))
    single = F.from_json(t, f"struct<{record_schema}>")
    pick = F.when(t.startswith("["), as_list)
    for k in ENVELOPE_KEYS:
        pick = pick.when(wrapped[k].isNotNull(), wrapped[k])
    pick = pick.otherwise(F.array(single))
    return docs.select(F.explode(pick).alias("r")).select("r.*")


def read_json_records(spark: SparkSession, path: str, record_schema: str) -> DataFrame:
    """Records from a folder of JSON envelope files, one document per file."""
    docs = spark.read.option("wholetext", True).text(path)
    return records_from_envelopes(docs, record_schema)
