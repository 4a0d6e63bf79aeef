"""Ranked lexical search by pipelined term partitioning.

The postings of all terms are owned by a few stages, rare terms first. Searched
items travel in bundles through these stages. A bundle carries the scores that
its items have gathered so far, for the documents met so far. Every stage adds
what its terms contribute, and the last one picks the best documents. Since the
frequent terms come last, few scores travel. Bundles and posting lists are cut
into slices of documents, so no frequent term fills a task.

All scores are integers, so they don't depend on the order of the stages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starloom.llm.hash_filter import HashFilter
from starloom.llm.tables import keep, read
from starloom.llm.words import ALPHANUMERIC, LOWER, Substrings, chunks, find_words, text_bytes

BEST = 50
#: Largest share of the documents that may hold a term of each stage; the last stage owns the rest.
OWNED_SHARES = (1 / 64, 1 / 8)
#: Documents and postings from which a slice is full, and items of a bundle on average.
SLICE_DOCUMENTS, SLICE_POSTINGS, BUNDLE_ITEMS = 4_096, 4_000_000, 200
BUNDLES = "bundle bigint, slice bigint, doc_ids array<{kind}>, sizes array<int>, keys array<int>, scores array<bigint>"


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts, and where the terms of each text start, with the end last."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    found = find_words(data, offsets, ALPHANUMERIC)
    return Substrings(data).hashes(found.starts, found.ends), found.first


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(values))


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term`` for every different term of the items' texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                terms, first = text_terms(part["text"])
                own = np.repeat(np.arange(part.num_rows), np.diff(first))
                yield pa.RecordBatch.from_arrays([part["item_id"].take(pa.array(own)), pa.array(terms.view(np.int64))], ["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(scan, f"item_id {kind}, term bigint").distinct()


def postings(docs: DataFrame, wanted: HashFilter) -> DataFrame:
    """Posting lists of the terms in ``wanted``, cut into slices of documents.

    A row has a ``term``, the ``places`` of the documents of ``slice`` that hold
    it, and how often they do (``counts``). One more row for each slice has no
    term: its ``counts`` are the terms of each document with repeats, and only it
    has ``doc_ids``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(wanted)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, sizes, terms, places, counts = [], [], [], [], []
        documents = found = 0

        def packed() -> pa.RecordBatch:
            term, place, count = (np.concatenate(x) for x in (terms, places, counts))
            order = np.lexsort((place, term))
            term, place, count = term[order], place[order], count[order]
            edges = np.flatnonzero(np.r_[True, term[1:] != term[:-1], True]) if len(term) else np.zeros(1, np.int64)
            lists, size = len(edges) - 1, np.concatenate(sizes)
            all_ids = pa.concat_arrays(ids)
            return pa.RecordBatch.from_arrays([
                pa.array(np.full(lists + 1, number)),
                pa.array(np.r_[term[edges[:-1]].view(np.int64), 0], mask=np.arange(lists + 1) == lists),
                _lists(place.astype(np.int32), np.r_[edges, edges[-1]]),
                _lists(np.r_[count, size].astype(np.int32), np.r_[edges, edges[-1] + len(size)]),
                pa.ListArray.from_arrays(pa.array(np.r_[np.zeros(lists + 1), len(all_ids)].astype(np.int32)), all_ids),
            ], ["slice", "term", "places", "counts", "doc_ids"])

        for batch in batches:
            for part in chunks(batch, "text"):
                hashes, first = text_terms(part["text"])
                own = np.repeat(np.arange(part.num_rows), np.diff(first))
                known = sent.value.has(hashes)
                hashes, own = hashes[known], own[known]
                order = np.lexsort((own, hashes))
                hashes, own = hashes[order], own[order]
                edges = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (own[1:] != own[:-1]), True]) if len(own) else np.zeros(1, np.int64)
                ids.append(part["doc_id"])
                sizes.append(np.diff(first))
                terms.append(hashes[edges[:-1]])
                places.append(own[edges[:-1]] + documents)
                counts.append(np.diff(edges))
                documents += part.num_rows
                found += len(edges) - 1
                if documents >= SLICE_DOCUMENTS or found >= SLICE_POSTINGS:
                    yield packed()
                    ids, sizes, terms, places, counts = [], [], [], [], []
                    number, documents, found = number + 1, 0, 0
        if ids:
            yield packed()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"slice bigint, term bigint, places array<int>, counts array<int>, doc_ids array<{kind}>"
    )


def ranked(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of ``docs`` for each item of ``items``.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, with ASCII capitals as small letters. A term weighs
    w = floor(1000 * ln((2N + 2) / (2 df + 1))), where df of N documents with any
    term hold it. It adds w * (10^9 tf div (1000 tf + 20 m)) to the score of a
    document that has it tf times, where m = 50 + 50 n N div L grows with the n
    terms of the document against all L. Only documents with a score above 0 are
    ranked, equal ones by ascending ``doc_id``, null last.

    Rows of ``items`` that share an ``item_id`` are one item with the terms of
    all. Repeated rows of ``docs`` are ranked one after another. Null and empty
    texts have no terms. Whole texts are read, however long. Empty tables give no
    rows. Other columns are not read.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    asked = keep(item_terms(items), "search-items")
    lists = keep(postings(docs, HashFilter(asked.select("term").distinct(), "term")), "search-postings")
    slices = lists.filter("term is null")
    sizes = slices.select(F.explode("counts").alias("n")).agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("terms"))
    total, length = (x or 0 for x in sizes.first())

    # Items are numbered within bundles, and each term names the items of the bundle that ask for it.
    bundles = asked.select("item_id").distinct().count() // BUNDLE_ITEMS + 1
    numbered = keep(
        asked.select("item_id").distinct().withColumn("bundle", F.pmod(F.xxhash64("item_id"), F.lit(bundles)))
        .withColumn("item", F.row_number().over(W.partitionBy("bundle").orderBy("item_id")) - 1), "search-bundles"
    )
    held = lists.filter("term is not null").groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(total) + 2) / (2 * F.col("df") + 1))).cast("long")
    stage = sum((F.col("df") > share * total).cast("int") for share in OWNED_SHARES)
    terms = keep(
        asked.withColumnRenamed("item_id", "asked_by").join(numbered, F.col("asked_by").eqNullSafe(F.col("item_id")))
        .groupBy("term", "bundle").agg(F.collect_list("item").alias("items")).join(held, "term")
        .select("term", "bundle", "items", weight.alias("weight"), stage.alias("stage")), "search-terms"
    )

    def add(bundle: pa.Table, owned: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Scores of all items (rows) and documents (columns) of a bundle's slice."""
        n = bundle["sizes"].combine_chunks().flatten().to_numpy().astype(np.int64)
        m = 50 + 50 * n * total // max(length, 1)
        items = owned["items"].combine_chunks().flatten()
        keys, before = (bundle[c].combine_chunks().flatten().to_numpy() for c in ("keys", "scores"))
        rows = max(pc.max(items).as_py() or 0, int(keys.max()) // len(n) if len(keys) else 0) + 1
        scores = np.zeros((rows, len(n)), np.int64)
        scores.ravel()[keys] = before
        columns = [owned[c].to_pylist() if c == "weight" else owned[c].combine_chunks() for c in ("weight", "items", "places", "counts")]
        for weight, who, places, counts in zip(*columns):
            at, tf = places.values.to_numpy(), counts.values.to_numpy().astype(np.int64)
            gain = weight * (1_000_000_000 * tf // (1000 * tf + 20 * m[at]))
            for item in who.values.to_numpy():
                scores[item, at] += gain
        return scores

    def carried(bundle: pa.Table, owned: pa.Table) -> pa.Table:
        if not (bundle.num_rows and owned.num_rows):
            return bundle
        scores = add(bundle, owned).ravel()
        keys = np.flatnonzero(scores)
        edge = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x))
        return pa.table([*(bundle[c] for c in ("bundle", "slice", "doc_ids", "sizes")), edge(keys.astype(np.int32)), edge(scores[keys])], names=bundle.column_names)

    def picked(bundle: pa.Table, owned: pa.Table) -> pa.Table:
        ids = bundle["doc_ids"].combine_chunks().flatten()
        scores = add(bundle, owned) if bundle.num_rows else np.zeros((0, 0), np.int64)
        least = np.maximum(-np.partition(-scores, best - 1, 1)[:, best - 1], 1) if scores.shape[1] > best else np.ones(len(scores), np.int64)
        item, at = np.nonzero(scores >= least[:, None])
        number = (bundle["bundle"][0].as_py() if bundle.num_rows else 0)
        return pa.table({"bundle": np.full(len(item), number, np.int64), "item": item.astype(np.int32), "doc_id": ids.take(pa.array(at)), "score": scores[item, at]})

    travelling = slices.selectExpr(
        f"explode(sequence(0L, {bundles - 1}L)) as bundle", "slice as slice", "doc_ids", "counts as sizes",
        "cast(array() as array<int>) as keys", "cast(array() as array<bigint>) as scores",
    )
    for number in range(len(OWNED_SHARES) + 1):
        owned = lists.join(terms.filter(F.col("stage") == number), "term").select("bundle", "slice", "weight", "items", "places", "counts")
        last = number == len(OWNED_SHARES)
        pair = travelling.groupBy("bundle", "slice").cogroup(owned.groupBy("bundle", "slice"))
        travelling = pair.applyInArrow(*((picked, f"bundle bigint, item int, doc_id {kind}, score bigint") if last else (carried, BUNDLES.format(kind=kind))))
    order = W.partitionBy("bundle", "item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = travelling.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return found.join(numbered, ["bundle", "item"]).select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents in ``folder`` that match each benchmark item best."""
    return ranked(read(spark, folder, "documents", ["doc_id", "text"]), read(spark, folder, "benchmark", ["item_id", "text"]))
