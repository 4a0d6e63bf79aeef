"""Partitioned tables get few files, however many tasks hold rows of a partition."""

from pathlib import Path

from pyspark.sql import functions as F

from starloom.sources.sinks import write_table


def test_partitions_get_few_files(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    rows = spark.range(0, 4_000, 1, 40).select("id", F.pmod(F.hash("id"), F.lit(5)).alias("day"))
    path = write_table(rows, str(tmp_path / "table"), ["day"])
    for day in Path(path).glob("day=*"):
        assert len(list(day.glob("*.parquet"))) <= 2
    assert spark.read.parquet(path).select("id", "day").exceptAll(rows.select("id", F.col("day").cast("int"))).isEmpty()
    assert spark.read.parquet(path).count() == 4_000


def test_a_large_partition_is_split(spark, tmp_path):
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    try:
        rows = spark.range(0, 200_000, 1, 20).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(1).alias("day"))
        path = write_table(rows, str(tmp_path / "table"), ["day"])
        assert len(list(Path(path).glob("day=1/*.parquet"))) > 3
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
