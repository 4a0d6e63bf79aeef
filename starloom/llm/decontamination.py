"""Benchmark items in documents: an exact set join of word windows by their rarest shingle.

An item counts through its windows of consecutive words. A document contains a
window only if it contains all its shingles, so the rarest one is enough to
find every candidate: it is the whole prefix that a join for full containment
needs. Candidates whose window would not fit into the document are dropped by
position, and the rest are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.hash_filter import HashFilter
from starloom.llm.tables import keep, read
from starloom.llm.words import ALPHANUMERIC, LOWER, Substrings, Words, chunks, find_words, single_spaced, text_bytes

WINDOW_WORDS = 10
SHINGLE_WORDS = 5


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return single_spaced(find_words(LOWER[data], offsets, ALPHANUMERIC))


def _shingles(words: Words, hashes: Substrings, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words that stay within a text, and the words they start at."""
    at = np.arange(max(len(words.starts) - size + 1, 0))
    text_end = np.repeat(words.first[1:], np.diff(words.first))[: len(at)]
    at = at[at + size <= text_end]
    return hashes.hashes(words.starts[at], words.ends[at + size - 1]), at


def item_windows(items: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Distinct windows of all items: their words, size, items, and the hash of each shingle with its offset."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = _words(batch["text"])
            hashes, text, rows = Substrings(words.data), words.data.tobytes(), []
            for item, first, end in zip(batch["item_id"].to_pylist(), words.first.tolist(), words.first[1:].tolist()):
                size = min(window, end - first)
                run = min(shingle, size)
                for start in range(first, end - size + 1) if size else ():
                    at = np.arange(start, start + size - run + 1)
                    keys = hashes.hashes(words.starts[at], words.ends[at + run - 1]).view(np.int64).tolist()
                    whole = text[words.starts[start] : words.ends[start + size - 1]].decode("utf-8", "replace")
                    rows.append((item, whole, size, run, [{"key": k, "offset": i} for i, k in enumerate(keys)]))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["item_id", "window", "size", "run", "shingles"]
    types = [None, pa.string(), pa.int32(), pa.int32(), pa.list_(pa.struct([("key", pa.int64()), ("offset", pa.int32())]))]
    kind = items.schema["item_id"].dataType.simpleString()
    schema = f"item_id {kind}, window string, size int, run int, shingles array<struct<key: bigint, offset: int>>"
    return (
        items.select(F.col("item_id"), "text").mapInArrow(scan, schema)
        .groupBy("window", "size", "run").agg(F.collect_set("item_id").alias("items"), F.first("shingles").alias("shingles"))
    )


def _shingle_counts(docs: DataFrame, wanted: HashFilter, sizes: list[int]) -> DataFrame:
    """How often each wanted shingle occurs in all documents."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                words = _words(part["text"])
                hashes = Substrings(words.data)
                found = np.concatenate([_shingles(words, hashes, s)[0] for s in sizes])
                keys, counts = np.unique(found[sent.value.has(found)], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    return docs.select("text").mapInArrow(scan, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _scanned(docs: DataFrame, wanted: HashFilter, sizes: list[int], window: int) -> DataFrame:
    """Every row's id and number of words, with the words around each wanted shingle."""
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in chunks(batch, "text"):
                words = _words(part["text"])
                hashes, text, found = Substrings(words.data), words.data.tobytes(), []
                for size in sizes:
                    keys, at = _shingles(words, hashes, size)
                    hit = sent.value.has(keys)
                    found.append((keys[hit], at[hit]))
                keys, at = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                keys, at = keys[order], at[order]
                own = np.searchsorted(words.first, at, "right") - 1
                begin = np.maximum(at - window, words.first[own])
                end = np.minimum(at + window, words.first[own + 1]) - 1
                cut = lambda a, b: pa.array([text[x:y].decode() for x, y in zip(a.tolist(), b.tolist())], pa.string())
                hits = pa.StructArray.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array((at - words.first[own]).astype(np.int32)),
                     cut(words.starts[begin], np.where(at > begin, words.ends[at - 1], words.starts[begin])),
                     cut(words.starts[at], words.ends[end])],
                    ["key", "at", "before", "after"],
                )
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(at, words.first).astype(np.int32)), hits)
                rows = pa.array(np.arange(row, row + part.num_rows))
                row += part.num_rows
                yield pa.RecordBatch.from_arrays(
                    [rows, part["doc_id"], pa.array(np.diff(words.first)), lists], ["row", "doc_id", "n_words", "hits"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    hit = "struct<key: bigint, at: int, before: string, after: string>"
    return docs.select("doc_id", "text").mapInArrow(scan, f"row bigint, doc_id {kind}, n_words bigint, hits array<{hit}>")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_words, n_hit, items`` for every row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of an item's window, and
    ``items`` lists the ids of the items found, sorted as strings. A window is
    ``window`` consecutive words; an item of fewer words is one window. Words are
    runs of ASCII letters in either case, digits and any characters beyond
    ASCII. Null and empty texts have no words and no windows. Repeated rows are
    judged alike, repeated items count once per id, and items without an id find
    words but are not listed. An empty table gives no rows, an empty ``items`` no
    hits. Columns other than ``doc_id``, ``item_id`` and ``text`` are not read.
    Whole texts are read, however long; each must fit in memory.
    """
    windows = keep(item_windows(items, window, shingle), "benchmark-windows")
    sizes = [r.run for r in windows.select("run").distinct().collect()] or [shingle]
    shingles = windows.select("window", F.explode("shingles").alias("s")).select("window", "s.key", "s.offset")
    counts = _shingle_counts(docs, HashFilter(shingles.select("key").distinct(), "key"), sizes)
    rarest = (
        shingles.join(counts, "key").groupBy("window")
        .agg(F.min(F.struct("n", "key", "offset")).alias("s")).select("window", "s.key", "s.offset")
    )
    prefixes = keep(windows.select("window", "size", "items").join(rarest, "window"), "benchmark-prefixes")
    scanned = keep(_scanned(docs, HashFilter(prefixes.select("key").distinct(), "key"), sizes, window), "benchmark-candidates")
    left = F.expr("if(offset = 0, null, substring_index(before, ' ', -offset))")
    right = F.expr("substring_index(after, ' ', size - offset)")
    found = (
        scanned.select("row", "n_words", F.explode("hits").alias("hit")).select("row", "n_words", "hit.*")
        .join(prefixes, "key")
        .filter((F.col("at") >= F.col("offset")) & (F.col("at") - F.col("offset") + F.col("size") <= F.col("n_words")))
        .filter(F.concat_ws(" ", left, right) == F.col("window"))
        .groupBy("row").agg(
            F.collect_set(F.struct((F.col("at") - F.col("offset")).alias("start"), "size")).alias("spans"),
            F.collect_set("items").alias("items"),
        )
    )
    covered = F.expr("size(array_distinct(flatten(transform(spans, s -> sequence(s.start, s.start + s.size - 1)))))")
    listed = F.expr("array_sort(transform(array_distinct(flatten(items)), i -> cast(i as string)))")
    nothing = F.array().cast("array<string>")
    found = found.select("row", covered.cast("long").alias("n_hit"), listed.alias("items"))
    return scanned.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", nothing).alias("items")
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of benchmark items in every document of ``folder``."""
    docs = read(spark, folder, "documents", ["doc_id", "text"])
    found = contamination(docs, read(spark, folder, "benchmark", ["item_id", "text"]))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
