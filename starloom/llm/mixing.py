"""Mixing of sources to target weights by weighted fair queueing.

Every source is a flow whose documents wait in a shuffled order. A document's
virtual finish time is the number of words its source has sent up to and with
it, divided by the source's target. Taking documents by finish time until the
total budget is spent gives each source its share at any point of the stream.

All steps are DataFrame operations. No task handles a whole source: the
shuffled order is cut into small buckets, whose sums give each bucket's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starloom.llm.tables import keep, read

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
#: Documents in one bucket of the shuffled order, on average.
BUCKET_ROWS = 5_000
#: Equal rows that are numbered at a time.
EQUAL_ROWS = 100_000


def source_targets(sizes: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_COPIES) -> DataFrame:
    """Target words of each source, from a table with ``source`` and ``size``.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times its source's
    size; what is above goes to the other sources by weight, again and again.
    That ends at one common level for the sources below their limit: sources are
    filled in the order of limit per weight, until one isn't filled by what is left.
    The windows hold one row per source.
    """
    everything = W.partitionBy(F.lit(0))
    filled = W.partitionBy(F.lit(0)).orderBy("per_weight", "source_no").rowsBetween(W.unboundedPreceding, -1)
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), F.col("source_no") % len(weights) + 1)
    level = F.try_divide(
        F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filled), F.lit(0)),
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0)),
    )
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", turn)
        .withColumn("limit", F.col("source_size") * most)
        .withColumn("per_weight", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        .withColumn("open", F.when(F.col("level") < F.col("per_weight"), F.struct("per_weight", "source_no", "level")))
        .withColumn("level", F.min("open").over(everything)["level"])
        .select(
            "source", "source_no", "source_size",
            F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.lit(0.0)))
            .alias("target"),
        )
    )


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``equal_no``, which tells rows with the same id, source and size apart.

    Equal rows are counted and made anew, so that no task has to gather them.
    """
    first = F.col("block") * EQUAL_ROWS
    return (
        docs.groupBy("doc_id", "source", "size").agg(F.count("*").alias("n"))
        .select("*", F.explode(F.expr(f"sequence(0L, (n - 1) div {EQUAL_ROWS})")).alias("block"))
        .select("doc_id", "source", "size", F.explode(F.sequence(first, F.least("n", first + EQUAL_ROWS) - 1)).alias("equal_no"))
    )


def mix_sources(sizes: DataFrame, weights=WEIGHTS, share=SHARE, most=MOST_COPIES, seed=17) -> DataFrame:
    """How often the mix takes each document, from a table with ``doc_id``, ``source`` and ``size``.

    Returns ``doc_id, size, source_size, target, taken, copies, finish_time``:
    ``copies`` is how often the document is taken, ``taken`` its words times
    that, and ``finish_time`` the virtual time of its first copy, by which the
    mix can be ordered. Documents are taken whole. Documents without words have
    size 0 and no copies; a null ``source`` is a source of its own. The order
    depends on the rows and ``seed`` alone, so reruns agree. Rows that repeat a
    ``doc_id``, null ids too, are shuffled like any others. An empty table gives
    no rows. Other columns are not read. ``sizes`` is read several times: pass a written table.
    """
    docs = sizes.select("doc_id", "source", F.col("size").cast("long").alias("size"))
    targets = source_targets(docs, weights, share, most)
    rows, words = docs.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = rows // BUCKET_ROWS + 1
    order = F.xxhash64(F.lit(seed), "doc_id", "source", "size", "equal_no")
    queue = (
        _numbered(docs).withColumn("shuffled", order).withColumn("bucket", F.pmod("shuffled", F.lit(buckets)))
        .join(targets.withColumnRenamed("source", "target_source"), F.col("source").eqNullSafe(F.col("target_source")))
    )
    earlier = W.partitionBy("source_no").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    offsets = (
        queue.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size"))
        .select("source_no", "bucket", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)).alias("offset"))
    )
    within = (
        W.partitionBy("source_no", "bucket").orderBy("shuffled", "doc_id", "size", "equal_no")
        .rowsBetween(W.unboundedPreceding, W.currentRow)
    )
    queue = queue.join(offsets, ["source_no", "bucket"]).withColumn("sent", F.col("offset") + F.sum("size").over(within))

    def place(copy: Column | int) -> Column:
        """Where a copy stands in the stream: by finish time, ties by the shuffled order."""
        finish = F.try_divide(F.col("sent") + copy * F.col("source_size"), F.col("target"))
        return F.struct(finish.alias("finish"), F.col("shuffled"), F.col("sent"))

    last = _last_place(queue, place, words * share, buckets, most)
    taken = [F.when((F.col("size") > 0) & (place(c) <= last), 1).otherwise(0) for c in range(most)]
    copies = sum(taken[1:], taken[0]) if last is not None else F.lit(0)
    return queue.withColumn("copies", copies).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies",
        place(0)["finish"].alias("finish_time"),
    )


def _last_place(queue: DataFrame, place, budget: float, slices: int, most: int) -> Column | None:
    """The last place in the stream that the budget pays for.

    Words are summed by slices of virtual time; only the slice in which the
    budget runs out is sorted.
    """
    stream = (
        queue.filter("size > 0")
        .select("size", F.explode(F.array(*[place(c) for c in range(most)])).alias("place"))
        .withColumn("slice", F.floor(F.col("place.finish") * slices))
    )
    before = W.partitionBy(F.lit(0)).orderBy("slice").rowsBetween(W.unboundedPreceding, -1)
    cut = (
        stream.groupBy("slice").agg(F.sum("size").alias("words"))
        .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .filter(F.col("before") <= budget).agg(F.max(F.struct("slice", "before"))).first()[0]
    )
    if cut is None:
        return None
    upto = W.partitionBy("slice").orderBy("place").rowsBetween(W.unboundedPreceding, W.currentRow)
    paid = (
        stream.filter(F.col("slice") == cut["slice"]).withColumn("words", F.sum("size").over(upto) + cut["before"])
        .filter(F.col("words") <= budget).agg(F.max("place")).first()[0]
    )
    if paid is None:  # the slice starts with a document that is too long for the rest
        paid = stream.filter(F.col("slice") < cut["slice"]).agg(F.max("place")).first()[0]
    if paid is None:
        return None
    kinds = dict(stream.select("place.*").dtypes)
    return F.struct(*[F.lit(paid[k]).cast(kinds[k]).alias(k) for k in ("finish", "shuffled", "sent")])


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words of each whole text, however long, with its id and source; null and empty texts have none."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of ``folder`` to 150% of their words, sources weighing 3, 1 and 2 in turn."""
    sizes = keep(document_sizes(read(spark, folder, "documents", ["doc_id", "source", "text"])), "mixing-sizes")
    return mix_sources(sizes)
