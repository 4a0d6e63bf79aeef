"""Loaders for the delimited files that providers publish."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import output_dir
from starloom.sources.sinks import write_tables

#: Columns of the yearly prescriber files, with our name and type for each.
PRESCRIPTION_COLUMNS = {
    "Prscrbr_NPI": "npi string", "Prscrbr_Last_Org_Name": "provider_last_name string", "Prscrbr_First_Name": "provider_first_name string",
    "Prscrbr_City": "city string", "Prscrbr_State_Abrvtn": "state string", "Prscrbr_Type": "specialty string",
    "Brnd_Name": "brand_name string", "Gnrc_Name": "generic_name string", "Tot_Clms": "total_claims bigint",
    "Tot_30day_Fills": "total_30day_fills double", "Tot_Day_Suply": "total_day_supply bigint", "Tot_Drug_Cst": "total_drug_cost double",
    "Tot_Benes": "total_beneficiaries bigint",
}


def prescription_files(spark: SparkSession, files: Mapping[int, str]) -> DataFrame:
    """Rows of the yearly prescriber-drug files; ``files`` names the file of each year.

    Every file's own header says which column is which; one that lacks a column is
    an error. Fields may hold commas, quotes and line breaks, so a file is read by
    one task; a year may also be a folder of files with one header. Empty fields
    and unreadable numbers are null. ``drug_name`` is the brand, or else the
    generic name.
    """

    def rows(year: int, path: str) -> DataFrame:
        columns = []
        for source, target in PRESCRIPTION_COLUMNS.items():
            name, kind = target.split()
            text = F.nullif(F.col(source), F.lit(""))
            columns.append((text if kind == "string" else text.try_cast(kind)).alias(name))
        raw = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
        return raw.select(*columns, F.lit(year).cast("int").alias("year"))

    every = reduce(DataFrame.unionByName, [rows(year, path) for year, path in files.items()])
    return every.withColumn("drug_name", F.coalesce("brand_name", "generic_name"))


#: Columns of the published title files in their order, with our name and type for each.
TITLE_FILES = {
    "titles": "tconst string, title_type string, primary_title string, original_title string, is_adult string, start_year int, "
              "end_year int, runtime_minutes int, genres string",
    "ratings": "tconst string, average_rating double, num_votes bigint",
    "principals": "tconst string, ordering int, nconst string, category string, job string, characters string",
}


def title_file(spark: SparkSession, path: str, columns: str) -> DataFrame:
    r"""A tab-separated file with a header: ``\N`` is null, quotes are ordinary characters, short lines end with nulls.

    Lines are read as text, since empty fields differ from null ones here.
    """
    fields = F.split("value", "\t", -1)
    typed = []
    for i, column in enumerate(columns.split(", ")):
        name, kind = column.split()
        text = F.nullif(F.get(fields, F.lit(i)), F.lit("\\N"))
        typed.append((text if kind == "string" else text.try_cast(kind)).alias(name))
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.filter(~F.startswith("value", F.lit("tconst\t"))).select(*typed)


def title_files(spark: SparkSession, titles: str, ratings: str, principals: str) -> DataFrame:
    """All titles with their ratings; also writes them and the credits of the principals file as tables."""
    paths = {"titles": titles, "ratings": ratings, "principals": principals}
    t, r, credits = (title_file(spark, paths[name], columns) for name, columns in TITLE_FILES.items())
    out = output_dir(spark, "title_files")
    rated = t.withColumn("is_adult", F.coalesce(F.col("is_adult") == "1", F.lit(False))).join(r, "tconst", "left")
    write_tables({"titles": rated, "credits": credits}, out)
    return spark.read.schema(rated.schema).parquet(f"{out}/titles")
