"""Long repeated strings in texts, found through a prefix-free parse of the corpus.

Rolling hashes choose triggers, which cut all texts into phrases. A phrase with
the bytes that its strings reach into is an entry of the dictionary. Strings of
a repeated entry are all repeated. Only where different entries share their core
are single strings compared, once per entry and not once per copy. Since the
question is which strings of one length are equal, entries and strings are
grouped by hash, and no order of suffixes is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starloom.llm.hash_filter import HashFilter
from starloom.llm.tables import keep, read
from starloom.llm.words import Substrings, chunks, text_bytes

LENGTH = 400
#: Neighbouring strings that are sent together; at most the bits of a long but one.
TOGETHER = 32
#: Dictionary entries that a task remembers, so as not to send their strings again.
REMEMBERED = 1_000_000
#: Bytes that a trigger's rolling hash covers.
TRIGGER_BYTES = 12


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values, from running minima within blocks."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, 1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(onward[:count], upto[width - 1 : width - 1 + count])


def trigger_room(length: int) -> int:
    return length * 5 // 8


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Parse a chunk: text, first and last start, and trigger of each phrase.

    The trigger of a start is the place of the least rolling hash in the first
    ``trigger_room(length)`` bytes from it. So equal strings have their trigger at
    the same place, whatever surrounds them. Starts with the same trigger form a
    phrase. Only starts from which ``length`` bytes are left in the text count.
    """
    room = np.maximum(np.diff(offsets) - length + 1, 0)
    own = np.repeat(np.arange(len(room)), room)
    if not len(own):
        return (np.zeros(0, np.int64),) * 4
    starts = np.arange(len(own)) + np.repeat(offsets[:-1] - np.r_[0, np.cumsum(room)[:-1]], room)
    places = np.arange(len(data) - TRIGGER_BYTES + 1)
    rolling = Substrings(data).hashes(places, places + TRIGGER_BYTES)
    least = sliding_minimum((rolling >> np.uint64(32) << np.uint64(32)) | places.astype(np.uint64), trigger_room(length))
    trigger = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edge = np.flatnonzero(np.r_[True, (trigger[1:] != trigger[:-1]) | (own[1:] != own[:-1]), True])
    return own[edge[:-1]], starts[edge[:-1]], starts[edge[1:] - 1], trigger[edge[:-1]]


def _entries(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The phrases of a chunk, each with a hash of its core and of its whole entry.

    The core is what all strings with the same trigger share from there on.
    """
    own, low, high, trigger = phrases(data, offsets, length)
    core = Substrings(data).hashes(trigger, trigger + length - trigger_room(length) + 1)
    text, digest = data.tobytes(), xxhash.xxh3_64_intdigest
    entry = np.array([digest(text[a:b]) for a, b in zip(low.tolist(), (high + length).tolist())], np.uint64)
    return own, low, high, trigger, core, entry


def _parsed(docs: DataFrame, length: int) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = text_bytes(part["text"])
                own, low, high, _, core, entry = _entries(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [part["key"].take(pa.array(own)), pa.array((low - offsets[own]).astype(np.int32)),
                     pa.array((high - offsets[own]).astype(np.int32)), pa.array(core.view(np.int64)), pa.array(entry.view(np.int64))],
                    ["key", "low", "high", "core", "entry"],
                )

    return docs.mapInArrow(scan, "key bigint, low int, high int, core bigint, entry bigint")


def _strings(docs: DataFrame, shared: HashFilter, length: int) -> DataFrame:
    """Hashes of the strings of every entry whose core is in ``shared``, some neighbours in a row.

    ``part`` is the distance from the trigger, in steps of ``TOGETHER``; string
    i of a row starts ``i`` bytes before ``base``, from ``first`` on. ``middle``
    is the hash of what all strings of a row have in common. Equal strings have
    equal ``middle``, ``part`` and i, so texts that share a core but not what is
    around it don't meet.
    """
    sent = docs.sparkSession.sparkContext.broadcast(shared)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for chunk in chunks(batch, "text"):
                data, offsets = text_bytes(chunk["text"])
                own, low, high, trigger, core, entry = _entries(data, offsets, length)
                _, one = np.unique(entry, return_index=True)
                one = one[sent.value.has(core[one])]
                new = [i for i, e in zip(one.tolist(), entry[one].tolist()) if e not in seen]
                seen = set() if len(seen) > REMEMBERED else seen
                seen.update(entry[new].tolist())
                new = np.array(sorted(new), np.int64)
                own, low, high, trigger, core, entry = (x[new] for x in (own, low, high, trigger, core, entry))
                near, far = (trigger - high) // TOGETHER, (trigger - low) // TOGETHER
                row = np.repeat(np.arange(len(new)), far - near + 1)
                part = np.arange(len(row)) - np.repeat(np.cumsum(far - near + 1) - far - 1, far - near + 1)
                base = trigger[row] - part * TOGETHER
                first = np.maximum(base - high[row], 0)
                count = np.minimum(base - low[row], TOGETHER - 1) - first + 1
                ends = np.r_[0, np.cumsum(count)]
                starts = np.repeat(base - first, count) - (np.arange(ends[-1]) - np.repeat(ends[:-1], count))
                hashes = Substrings(data)
                lists = pa.ListArray.from_arrays(
                    pa.array(ends.astype(np.int32)), pa.array(hashes.hashes(starts, starts + length).view(np.int64))
                )
                middle = hashes.hashes(base, base + max(length - TOGETHER + 1, 0))
                yield pa.RecordBatch.from_arrays(
                    [chunk["key"].take(pa.array(own[row])), pa.array(middle.view(np.int64)), pa.array(entry[row].view(np.int64)),
                     pa.array(part.astype(np.int32)), pa.array((base - offsets[own[row]]).astype(np.int32)),
                     pa.array(first.astype(np.int32)), lists],
                    ["key", "middle", "entry", "part", "base", "first", "strings"],
                )

    return docs.mapInArrow(scan, "key bigint, middle bigint, entry bigint, part int, base int, first int, strings array<bigint>")


def repeated_starts(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``key, low, high``: ranges of starts of repeated strings, from ``key, text``."""
    parsed = keep(_parsed(docs, length), "repeat-phrases")
    whole = parsed.groupBy("core", "entry").agg(F.count("*").alias("n")).filter("n > 1").select("core", "entry")
    # Joined from a written table, so that Spark can split an entry that very many texts hold.
    full = parsed.join(keep(whole, "repeat-entries").hint("merge"), ["core", "entry"], "left_semi").select("key", "low", "high")
    cores = parsed.groupBy("core").agg(F.min("entry").alias("a"), F.max("entry").alias("b")).filter("a <> b")
    differs = lambda *same: F.min("entry").over(W.partitionBy(*same)) != F.max("entry").over(W.partitionBy(*same))
    single = (
        _strings(docs, HashFilter(keep(cores.select("core"), "repeat-cores"), "core"), length).repartition("middle", "part")
        .withColumn("other", differs("middle", "part")).filter("other")
        .select("key", "middle", "entry", "part", "base", "first", F.posexplode("strings").alias("i", "string"))
        .withColumn("other", differs("middle", "part", "string")).filter("other")
        .groupBy("middle", "part", "key", "base").agg(F.bit_or(F.expr("shiftleft(1L, first + i)")).alias("found"))
        .select("key", "base", F.explode(F.expr(f"filter(sequence(0, {TOGETHER - 1}), i -> (shiftrightunsigned(found, i) & 1) = 1)")).alias("i"))
        .select("key", (F.col("base") - F.col("i")).alias("low"), (F.col("base") - F.col("i")).alias("high"))
    )
    return full.unionByName(single)


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``docs``.

    A byte of the UTF-8 text is removed if a string of ``length`` bytes covers it
    that also starts anywhere else in the texts of ``docs``, the same text
    included. ``removed`` lists the ranges as ``start, end``, and ``kept`` holds
    the other bytes, which may cut a character. Strings never cross texts. Null
    and short texts lose nothing. Repeated rows repeat each other's strings. An
    empty table gives no rows. Other columns are not read.
    Whole texts are read, however long; each must fit in memory.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    found = repeated_starts(texts.select("key", "text"), length).groupBy("key").agg(
        F.collect_list("low").alias("low"), F.collect_list("high").alias("high")
    )
    kind = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                data, offsets = text_bytes(part["text"])
                change = np.zeros(len(data) + 1, np.int32)
                shift = lambda c: np.repeat(offsets[:-1], np.asarray(part[c].value_lengths().fill_null(0)))
                np.add.at(change, np.asarray(part["low"].flatten(), np.int64) + shift("low"), 1)
                np.add.at(change, np.asarray(part["high"].flatten(), np.int64) + shift("high") + length, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept, removed = [], []
                for a, b in zip(offsets.tolist(), offsets[1:].tolist()):
                    own = gone[a:b]
                    edges = np.flatnonzero(np.diff(np.r_[False, own, False])).reshape(-1, 2)
                    removed.append([{"start": x, "end": y} for x, y in edges.tolist()])
                    kept.append(data[a:b][~own].tobytes())
                span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(offsets)), pa.array(removed, span), pa.array(kept, pa.binary())],
                    ["doc_id", "n_bytes", "removed", "kept"],
                )

    return texts.join(found, "key", "left").select("doc_id", "text", "low", "high").mapInArrow(
        cut, f"doc_id {kind}, n_bytes bigint, removed array<struct<start: int, end: int>>, kept binary"
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document in ``folder`` without strings of 400 bytes that occur again."""
    found = without_repeats(read(spark, folder, "documents", ["doc_id", "text"]))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
