"""Exact histogram of encoded lengths, and what it tells about every context limit."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starloom.llm.tables import keep, read
from starloom.llm.words import chunks

#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Lengths in one block of the running sums.
BLOCK = 4_096


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def encoded_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``length``, in tokens, of every whole text; ``vocabulary`` is a rank file that this process can read."""
    with open(vocabulary, "rb") as file:
        sent = docs.sparkSession.sparkContext.broadcast(file.read())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(sent.value)
        for batch in batches:
            for part in chunks(batch, "text"):
                texts = [t or "" for t in part["text"].to_pylist()]
                lengths = [len(ids) for ids in encoding.encode_ordinary_batch(texts, num_threads=1)]
                yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], ["length"])

    return docs.select("text").mapInArrow(scan, "length bigint")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """One row per ``length``, ascending, with exact sums over all longer texts.

    ``texts`` and ``tokens`` are of this length; ``texts_from`` and
    ``tokens_from`` of this length or more; ``share_up_to`` is the share of texts
    that fit into this length, so the q-quantile is the first length where it
    reaches q; ``truncated_tokens`` is what is left of all texts when each is cut
    to this length. For a limit between two rows, take the next longer row and
    subtract ``texts_from`` for each token less. Null texts have length 0. An
    empty table gives no rows. Suffix sums run within blocks of lengths, on top
    of the sums of the blocks above.
    """
    counts = keep(
        lengths.groupBy("length").agg(F.count("*").alias("texts")).withColumn("tokens", F.col("texts") * F.col("length"))
        .withColumn("block", F.floor(F.col("length") / BLOCK)),
        "length-counts",
    )
    above = W.partitionBy(F.lit(0)).orderBy(F.desc("block")).rowsBetween(W.unboundedPreceding, -1)
    longer = W.partitionBy("block").orderBy(F.desc("length")).rowsBetween(W.unboundedPreceding, W.currentRow)
    blocks = counts.groupBy("block").agg(F.sum("texts").alias("t"), F.sum("tokens").alias("k")).select(
        "block", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in ("t", "k")]
    )
    total = counts.agg(F.sum("texts"), F.sum("tokens")).first()
    texts_from = F.sum("texts").over(longer) + F.col("t_above")
    tokens_from = F.sum("tokens").over(longer) + F.col("k_above")
    return (
        counts.join(blocks, "block").withColumn("texts_from", texts_from).withColumn("tokens_from", tokens_from)
        .select(
            "length", "texts", "tokens", "texts_from", "tokens_from",
            ((F.lit(total[0]) - F.col("texts_from") + F.col("texts")) / F.lit(total[0])).alias("share_up_to"),
            (F.lit(total[1]) - F.col("tokens_from") + F.col("texts_from") * F.col("length")).alias("truncated_tokens"),
        )
    )


def document_lengths(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Length histogram of all documents in ``folder``; the vocabulary defaults to one in ``TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return length_histogram(encoded_lengths(read(spark, folder, "documents", ["text"]), vocabulary))
