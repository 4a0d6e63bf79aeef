"""From raw documents to a training mix: quality, near duplicates, benchmark items, secrets, mixing.

Every stage takes ``(spark, docs, folder)`` and returns the documents it keeps
with the columns of ``docs``; the last returns the mix, a row for every copy of
a document that it takes. Documents are told apart by id and text together, so
missing or repeated ids neither merge nor multiply different texts. Exact
repeats of a row pass or fail together, but for near duplicates, of which one
stays.

An empty table stays empty. Whole texts are read, however long; each must fit in
memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starloom.llm import decontamination, mixing, quality, secrets, simhash
from starloom.llm.tables import keep, read


def _keyed(docs: DataFrame) -> DataFrame:
    """``doc_id`` as a key of id and text, the columns that operators read, and the whole row beside them."""
    key = F.struct(F.isnull("doc_id").alias("missing"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    return docs.select(key.alias("doc_id"), "text", "lang", "source", F.struct("*").alias("row"))


def _only(docs: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    return docs.select("doc_id", "row").join(keys.select("doc_id").distinct(), "doc_id", how)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    docs = _keyed(docs)
    return _only(docs, quality.judged(docs).filter("kept")).select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    docs = _keyed(docs)
    first = simhash.near_duplicates(docs).filter(F.col("doc_id") == F.col("component_id"))
    same = W.partitionBy("doc_id").orderBy("doc_id")
    return _only(docs, first).withColumn("copy", F.row_number().over(same)).filter("copy = 1").select("row.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no window of any benchmark item."""
    docs = _keyed(docs)
    found = decontamination.contamination(docs, read(spark, folder, "benchmark", ["item_id", "text"]))
    return _only(docs, found.filter("n_hit > 0"), "left_anti").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets masked and ``n_chars``, where present, counted anew."""
    ratios = secrets.pair_ratios(secrets.labelled_strings(docs))
    found = docs.select(F.struct("*").alias("row"), secrets.secret_spans(F.coalesce("text", F.lit("")), ratios).alias("spans"))
    masked = secrets.masked(F.col("row.text"), F.col("spans"))

    def value(name: str) -> Column:
        if name == "text":
            return masked
        if name == "n_chars":
            return F.when(F.size("spans") > 0, F.length(masked).cast(docs.schema[name].dataType)).otherwise(F.col("row.n_chars"))
        return F.col("row")[name]

    return found.select(*[value(c).alias(c) for c in docs.columns])


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of all sources: a row for each copy, numbered by ``mix_copy`` and ordered by ``mix_time`` if sorted."""
    docs = _keyed(docs)
    picks = mixing.mix_sources(keep(mixing.document_sizes(docs), "mixing-sizes")).filter("copies > 0")
    picks = picks.groupBy("doc_id").agg(F.max("copies").alias("copies"), F.min("finish_time").alias("finish_time"))
    rows = docs.select("doc_id", "row").join(picks, "doc_id")
    own = [c for c in docs.schema["row"].dataType.names if c not in ("mix_copy", "mix_time")]
    return rows.select(*[F.col("row")[c].alias(c) for c in own], F.explode(F.sequence(F.lit(1), "copies")).alias("mix_copy"), F.col("finish_time").alias("mix_time"))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("secret masking", without_secrets),
    ("source mixing", mixed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``folder``; each stage reads what the one before has written."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
