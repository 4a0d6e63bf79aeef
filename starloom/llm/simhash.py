"""Near duplicates by SimHash: fingerprints of word shingles within a few bits of each other.

To find all pairs within 3 bits, a fingerprint is cut into two segments: in one
of them, such a pair differs by one bit at most. Every segment is indexed once
for each of its bits, with that bit left out, so that the pair meets in at
least one entry. Entries are joined by equality and the full distance is
checked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import keep, read
from starloom.llm.words import LOWER, NOT_SPACE, chunks, find_words, single_spaced, text_bytes
from starloom.operators.components import connected_components

SHINGLE_WORDS = 3
MOST_BITS = 3
HASH_SEED = 42
#: Fingerprints that are compared with each other at a time.
BLOCK = 1_024


def _majority_bits(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text, the bits set in over half of its hashes; zero if it has none."""
    out = np.zeros(len(first) - 1, np.uint64)
    some = np.flatnonzero(np.diff(first))
    if len(some):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts = np.add.reduceat(bits, first[some], axis=0, dtype=np.int32)
        major = counts * 2 > np.diff(first)[some][:, None]
        out[some] = np.packbits(major, axis=1).view(">u8").ravel()
    return out


def text_fingerprints(texts: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    data, offsets = text_bytes(texts)
    words = single_spaced(find_words(LOWER[data], offsets, NOT_SPACE))
    counts = np.diff(words.first)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(shingles)])
    begin = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], shingles)
    last = np.minimum(begin + shingle, np.repeat(words.first[1:], shingles)) - 1
    joined, digest = words.data.tobytes(), xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], HASH_SEED) for a, b in zip(words.starts[begin].tolist(), words.ends[last].tolist())]
    return _majority_bits(np.array(hashes, np.uint64), first)


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` (a long) for every row of ``docs``, from its whole ``text``."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                bits = text_fingerprints(part["text"], shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(bits)], ["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, bits bigint")


def _near_links(bits: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all fingerprints of one entry that are within ``most`` bits, directly or through others.

    A fingerprint is linked to the first of each group it touches, not to all its neighbours.
    """
    group = np.arange(len(bits))
    for i in range(0, len(bits), BLOCK):
        for j in range(i, len(bits), BLOCK):
            near = np.bitwise_count(bits[i : i + BLOCK, None] ^ bits[None, j : j + BLOCK]) <= most
            left, right = np.nonzero(near)
            left, right = left + i, right + j
            while len(left):
                low, high = np.minimum(group[left], group[right]), np.maximum(group[left], group[right])
                open_ = low < high
                left, right, low, high = left[open_], right[open_], low[open_], high[open_]
                if not len(left):
                    break
                _, one = np.unique(high, return_index=True)
                yield bits[left[one]], bits[right[one]]
                group[high[one]] = low[one]
                while not np.array_equal(above := group[group], group):
                    group = above


def near_fingerprints(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``bits`` of ``prints`` within ``most`` bits of each other.

    The index has ``most // 2 + 1`` segments: one of them differs by at most one
    bit. Entries are sorted within partitions and read as a stream. An
    entry's fingerprints are compared in blocks and yield fewer links than it
    has members.
    """
    segments = most // 2 + 1
    edges = [64 * i // segments for i in range(segments + 1)]
    masks = [((1 << (b - a)) - 1 << a) & ~(1 << bit) for a, b in zip(edges, edges[1:]) for bit in range(a, b)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    entries = prints.select("bits").distinct().select(
        "bits", F.posexplode(F.array(*[F.col("bits").bitwiseAND(F.lit(m)) for m in signed])).alias("variant", "rest")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def groups(last: bool) -> Iterator[pa.RecordBatch]:
            variant, rest, bits = (np.concatenate(x) for x in zip(*held))
            starts = np.flatnonzero(np.r_[True, (variant[1:] != variant[:-1]) | (rest[1:] != rest[:-1])])
            ends = np.r_[starts[1:], len(bits)]
            held.clear()
            if not last:  # the last entry may go on in the next batch
                held.append((variant[starts[-1] :], rest[starts[-1] :], bits[starts[-1] :]))
                starts, ends = starts[:-1], ends[:-1]
            two = starts[ends - starts == 2]
            near = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= most]
            found = [(bits[near], bits[near + 1])]
            for a, b in zip(starts[ends - starts > 2], ends[ends - starts > 2]):
                found.extend(_near_links(bits[a:b], most))
            a, b = (np.concatenate(x).view(np.int64) for x in zip(*found))
            if len(a):
                pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            if batch.num_rows:
                held.append(tuple(np.asarray(batch[c]).astype(t) for c, t in
                                  (("variant", np.int32), ("rest", np.int64), ("bits", np.int64))))
                held[-1] = (*held[-1][:2], held[-1][2].view(np.uint64))
                yield from groups(last=False)
        if held:
            yield from groups(last=True)

    return (
        entries.repartition("variant", "rest").sortWithinPartitions("variant", "rest")
        .mapInArrow(link, "a bigint, b bigint").distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """``doc_id, bits, component_id`` for every row of ``docs``.

    ``bits`` is the fingerprint of the whole text and ``component_id`` the
    smallest id that can be reached over fingerprints at most ``most`` bits
    apart. Upper-case ASCII letters count as lower case; a text shorter than a
    shingle is one shingle. Texts without words, null ones included, have
    fingerprint zero and link like any other. Rows that repeat an id stay;
    null ids are never a component's id unless all its ids are null. An empty
    table gives no rows. Other columns are not read.
    Whole texts are read, however long; each must fit in memory.
    """
    prints = keep(fingerprints(docs, shingle), "simhash-fingerprints")
    ids = prints.groupBy("bits").agg(F.min("doc_id").alias("least_id"))
    nodes = connected_components(near_fingerprints(prints, most)).withColumnRenamed("node", "bits")
    groups = ids.join(nodes, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    heads = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return prints.join(groups.join(heads, "component").select("bits", "component_id"), "bits").select(
        "doc_id", "bits", "component_id"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document in ``folder``."""
    found = near_duplicates(read(spark, folder, "documents", ["doc_id", "text"]))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
