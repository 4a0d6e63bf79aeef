"""Texts scored by a Katz backoff model of word pairs with Good-Turing discounts.

Every pair seen in training has its discounted share of its first word's
count. What the discounts leave goes to all other words in proportion to their
own probability: log P(w|u) = backoff(u) + log P(w). So a text's score is a sum
of the words' own values and of what each word's predecessor adds to them.

Pairs are kept in a table that is partitioned by their first word. Words are
written as codes, the frequent ones as small numbers, and sorted, so that a pair
takes about three bytes. Texts to be scored send their pairs to the partitions in
the same form and get one sum back from each. Words that would fill a partition
are spread over all by both words of the pair; their number is bounded, so what
they leave to other words is sent to all partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.language import held_out
from starloom.llm.tables import keep, read
from starloom.llm.words import LOWER, NOT_SPACE, Substrings, chunks, find_words, mix, text_bytes

#: Counts above this are not discounted.
LARGE = 5
#: Share of all tokens from which every executor holds a word. There can't be more of them than one over the share,
#: whatever the size of the corpus. All others are joined.
WORD_SHARE = 2e-7
#: Tokens of a batch of texts before its pairs are sent, and tokens in one bucket of pairs.
BATCH_TOKENS, BUCKET_TOKENS = 1_500_000, 2_000_000
SMOOTHING = 0.1
#: Stand for the start and the end of a text among word hashes.
START, END = np.uint64(1), np.uint64(2)
#: Marks the hash of a word that isn't frequent; codes without it are numbers of frequent words.
RARE = np.uint64(1 << 63)
#: Sums travel as whole multiples of this, so that their order doesn't matter.
STEP = 1e-8


class Tokens(NamedTuple):
    """Word hashes of a chunk with an end after each text, the token before each, and the texts' first tokens."""

    words: np.ndarray
    before: np.ndarray
    first: np.ndarray


def text_tokens(texts: pa.Array) -> Tokens:
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    found = find_words(data, offsets, NOT_SPACE)
    first = found.first + np.arange(len(found.first))
    words = np.full(first[-1], END, np.uint64)
    inside = np.ones(len(words), bool)
    inside[first[1:] - 1] = False
    words[inside] = Substrings(data).hashes(found.starts, found.ends)
    before = np.r_[START, words[:-1]][: len(words)]
    before[first[:-1]] = START
    return Tokens(words, before, first)


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(mix(before) + words)


def word_counts(docs: DataFrame) -> DataFrame:
    """``w, c``: every token of the texts by hash, with its count."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            keys, at = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
            n = np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["w", "c"])

        for batch in batches:
            for part in chunks(batch, "text"):
                held.append(np.unique(text_tokens(part["text"]).words, return_counts=True))
                size += len(held[-1][0])
                if size > BATCH_TOKENS:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return docs.select("text").mapInArrow(scan, "w bigint, c bigint").groupBy("w").agg(F.sum("c").alias("c"))


def discounts(seen: dict[int, int]) -> list[float]:
    """Good-Turing discount of counts 1 to ``LARGE``, from how many things were seen how often.

    Where the numbers are too small or uneven to give a discount between 0 and
    1, half a count is taken off.
    """
    many = (LARGE + 1) * seen.get(LARGE + 1, 0) / max(seen.get(1, 0), 1)
    out = []
    for r in range(1, LARGE + 1):
        value = ((r + 1) * seen.get(r + 1, 0) / max(seen.get(r, 0), 1) / r - many) / (1 - many) if many < 1 else 0.0
        out.append(value if 0 < value < 1 else (r - 0.5) / r)
    return out


def _discounted(count: str, values: list[float]) -> Column:
    share = F.element_at(F.array(*map(F.lit, values)), F.least(F.col(count), F.lit(LARGE)).cast("int"))
    return F.when(F.col(count) <= LARGE, share * F.col(count)).otherwise(F.col(count).cast("double"))


def shrunk(values: np.ndarray) -> bytes:
    """Whole numbers in few bytes: differences of neighbours, byte by byte of all of them, compressed."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(len(steps), -1).T).tobytes())


def grown(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(kind).ravel(), dtype=kind)


class Vocabulary:
    """The frequent words, numbered by frequency, with their count, share and values over an unknown word."""

    def __init__(self, rows: pa.Table, texts: int, bucket_tokens: int):
        """``rows`` has ``w, c, p, base, score``, the most frequent first. The start of a text gets the last number."""
        hashes = np.r_[rows["w"].to_numpy().view(np.uint64), START]
        self.numbers = np.argsort(hashes)
        self.hashes = hashes[self.numbers]
        self.counts = np.r_[rows["c"].to_numpy(), texts]
        self.shares, self.base, self.score = (np.r_[rows[c].to_numpy(), 0.0] for c in ("p", "base", "score"))
        self.spread = self.counts > bucket_tokens // 4

    def codes(self, hashes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at].astype(np.uint64), hashes | RARE)

    def buckets(self, before: np.ndarray, words: np.ndarray, buckets: int) -> np.ndarray:
        spread = np.zeros(len(before), bool)
        known = before < RARE
        spread[known] = self.spread[before[known].astype(np.int64)]
        return (mix(np.where(spread, mix(before) + words, before)) % np.uint64(buckets)).astype(np.int64)


SENT = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("u", pa.binary()), ("w", pa.binary()), ("n", pa.binary())])
SPREAD = pa.struct([("u", pa.int64()), ("few", pa.list_(pa.int64())), ("large", pa.int64()), ("p", pa.float64())])


def _sent(vocabulary: Vocabulary, buckets: int, tokens: Tokens, texts: np.ndarray | None) -> Iterator[dict]:
    """The pairs of a batch for every bucket, sorted; with how often each occurs or, for ``texts``, where."""
    before, words = vocabulary.codes(tokens.before), vocabulary.codes(tokens.words)
    bucket = vocabulary.buckets(before, words, buckets)
    order = np.lexsort((words, before, bucket))
    bucket, before, words = bucket[order], before[order], words[order]
    if texts is None:
        first = np.flatnonzero(np.r_[True, (before[1:] != before[:-1]) | (words[1:] != words[:-1]) | (bucket[1:] != bucket[:-1])])
        extra = np.diff(np.r_[first, len(words)]).astype(np.uint32)
        bucket, before, words = bucket[first], before[first], words[first]
    else:
        extra = texts[order].astype(np.uint32)
    edges = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1], True])
    for a, b in zip(edges, edges[1:]):
        yield {"bucket": int(bucket[a]), "u": shrunk(before[a:b]), "w": shrunk(words[a:b]), "n": shrunk(extra[a:b])}


def sent_pairs(docs: DataFrame, vocabulary: Broadcast, buckets: int, placed: bool) -> DataFrame:
    """All pairs of ``docs`` for their buckets, packed: counted by batch or, if ``placed``, with the place of their text.

    ``block`` is the number of the batch's first text, counted from the partition's.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, texts, block = [], 0, 0, TaskContext.get().partitionId() << 40

        def packed() -> pa.RecordBatch:
            whole = Tokens(*(np.concatenate(x) for x in zip(*[(t.words, t.before) for t, _ in held])), None)
            places = np.concatenate([own for _, own in held]) if placed else None
            rows = list(_sent(vocabulary.value, buckets, whole, places))
            return pa.RecordBatch.from_pylist([r | {"block": block} for r in rows], SENT)

        for batch in batches:
            for part in chunks(batch, "text"):
                tokens = text_tokens(part["text"])
                held.append((tokens, np.repeat(np.arange(part.num_rows), np.diff(tokens.first)) + texts))
                texts, size = texts + part.num_rows, size + len(tokens.words)
                if size > BATCH_TOKENS:
                    yield packed()
                    held, size, texts, block = [], 0, 0, block + texts
        if held:
            yield packed()

    return docs.select("text").mapInArrow(scan, "bucket bigint, block bigint, u binary, w binary, n binary")


def _column(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([grown(x, kind) for x in rows[name].to_pylist()] or [np.zeros(0, kind)])


def pair_table(docs: DataFrame, vocabulary: Broadcast, buckets: int, least: int) -> DataFrame:
    """A row for each bucket with its pairs and their counts, packed, and what the discounts and shares need.

    ``seen`` tells how many pairs occur once, twice and so on. ``rare`` lists the
    words that aren't frequent, each with the frequent first word of the pair if
    that is spread over buckets, else null. ``spread`` sums the pairs of such a
    first word: how many occur once and so on, the total of larger counts, and the
    shares of their frequent words.
    """

    def total(rows: pa.Table) -> pa.Table:
        vocab = vocabulary.value
        u, w, n = _column(rows, "u", np.uint64), _column(rows, "w", np.uint64), _column(rows, "n", np.uint32)
        order = np.lexsort((w, u))
        u, w = u[order], w[order]
        first = np.flatnonzero(np.r_[True, (u[1:] != u[:-1]) | (w[1:] != w[:-1])])
        n = np.add.reduceat(n[order].astype(np.int64), first)
        u, w = u[first], w[first]
        kept, rare = n >= least, w >= RARE
        hot = np.zeros(len(u), bool)
        hot[u < RARE] = vocab.spread[u[u < RARE].astype(np.int64)]
        lone = np.unique(w[rare & kept])
        both = rare & kept & hot
        names = pa.StructArray.from_arrays([
            pa.array(np.r_[np.zeros(len(lone), np.int64), u[both].astype(np.int64)], mask=np.arange(len(lone) + both.sum()) < len(lone)),
            pa.array(np.r_[lone, w[both]].view(np.int64)),
        ], ["u", "w"])
        spread = []
        for a in np.unique(u[hot & kept]).tolist():
            own = slice(*np.searchsorted(u, np.array([a, a + 1], np.uint64)))
            counts, words = n[own][kept[own]], w[own][kept[own]]
            spread.append({
                "u": a, "few": np.bincount(counts[counts <= LARGE], minlength=LARGE + 1)[1:].tolist(), "large": int(counts[counts > LARGE].sum()),
                "p": float(vocab.shares[words[words < RARE].astype(np.int64)].sum()),
            })
        seen = np.bincount(n[n <= LARGE + 1], minlength=LARGE + 2)[1:]
        return pa.table({
            "bucket": rows["bucket"][:1], "u": [shrunk(u)], "w": [shrunk(w)], "n": [shrunk(n)], "seen": [seen.tolist()],
            "rare": pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names), "spread": pa.array([spread], pa.list_(SPREAD)),
        })

    return sent_pairs(docs, vocabulary, buckets, placed=False).groupBy("bucket").applyInArrow(
        total, "bucket bigint, u binary, w binary, n binary, seen array<bigint>, rare array<struct<u: bigint, w: bigint>>, "
               "spread array<struct<u: bigint, few: array<bigint>, large: bigint, p: double>>"
    )


class Model(NamedTuple):
    """``words``: key, c, base, score, values as gains over an unknown word; the pair table by bucket; and totals."""

    words: DataFrame
    vocabulary: Broadcast
    pairs: DataFrame
    rare: DataFrame
    spread: dict[int, float]
    discounts: list[float]
    buckets: int
    least: int
    tokens: int
    unknown_base: float
    unknown_score: float


def _backoff(kept: np.ndarray, shares: np.ndarray, count: np.ndarray) -> np.ndarray:
    """What a first word adds to the words it wasn't seen with, from the sums over those that it was seen with."""
    return np.log10((1 - kept / (count + 1)) / np.maximum(1 - shares, 1e-12))


def _kept(n: np.ndarray, values: list[float]) -> np.ndarray:
    return n * np.where(n <= LARGE, np.array(values)[np.minimum(n, LARGE) - 1], 1.0)


def train(docs: DataFrame, least: int = 1) -> Model:
    """Fit the model on all texts of ``docs``. Its tables are written to shared storage.

    Pairs seen fewer than ``least`` times are left to the backoff.
    """
    context = docs.sparkSession.sparkContext
    counts = keep(word_counts(docs), "model-words")
    tokens, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    texts = int((counts.filter(F.col("w") == int(END)).agg(F.sum("c")).first()[0]) or 0)
    few = {r.c: r.n for r in counts.filter(F.col("c") <= LARGE + 1).groupBy("c").agg(F.count("*").alias("n")).collect()}
    words = counts.withColumn("p", _discounted("c", discounts(few)) / F.lit(tokens + 1.0))
    unknown = log10(max(1.0 - (words.agg(F.sum("p")).first()[0] or 0.0), 1e-12))
    words = keep(words.select(
        "w", "c", "p", (F.log10(F.col("c") + SMOOTHING) - log10(SMOOTHING)).alias("base"), (F.log10("p") - unknown).alias("score")
    ), "model-word-scores")
    frequent = words.filter(F.col("c") >= F.lit(max(tokens * WORD_SHARE, 1.0))).orderBy(F.desc("c"), "w").toArrow()
    vocabulary = context.broadcast(Vocabulary(frequent, texts, BUCKET_TOKENS))

    buckets = tokens // BUCKET_TOKENS + 1
    pairs = keep(pair_table(docs, vocabulary, buckets, least), "model-pairs")
    seen = {r.c + 1: r.n for r in pairs.select(F.posexplode("seen").alias("c", "n")).groupBy("c").agg(F.sum("n").alias("n")).collect()}
    values = discounts(seen)
    code = F.col("w").bitwiseOR(F.lit(-(1 << 63)))
    rare = keep(pairs.select("bucket", F.inline("rare")).join(words.select(code.alias("w"), "p"), "w"), "model-rare-words")
    # A row for each word that fills a bucket.
    sums = pairs.select(F.inline("spread")).groupBy("u").agg(
        *[F.sum(F.col("few")[i]).alias(f"n{i + 1}") for i in range(LARGE)], F.sum("large").alias("large"), F.sum("p").alias("p")
    ).join(rare.filter("u is not null").groupBy("u").agg(F.sum("p").alias("more")), "u", "left").collect()
    kept = {r.u: r.large + sum(r[f"n{i}"] * i * d for i, d in enumerate(values, 1)) for r in sums}
    spread = {r.u: float(_backoff(kept[r.u], r.p + (r.more or 0.0), vocabulary.value.counts[r.u])) for r in sums}
    base_total = log10(tokens + SMOOTHING * (distinct + 1))
    return Model(words, vocabulary, pairs, rare.filter("u is null").drop("u"), spread, values, buckets, least, tokens,
                 log10(SMOOTHING) - base_total, unknown)


def pair_gains(docs: DataFrame, model: Model) -> DataFrame:
    """``row, gain``: what the words' predecessors add to the score of each text."""
    vocabulary, spread, values, least = model.vocabulary, model.spread, model.discounts, model.least

    def look_up(asked: pa.Table, held: pa.Table) -> pa.Table:
        vocab = vocabulary.value
        elsewhere = np.zeros(len(vocab.counts))
        elsewhere[list(spread)] = list(spread.values())
        packed = held.filter(pc.is_valid(held["u"]))
        names = held.filter(pc.is_null(held["u"]))
        order = np.argsort(names["rare"].to_numpy().view(np.uint64))
        rare, shares = names["rare"].to_numpy().view(np.uint64)[order], names["p"].to_numpy()[order]
        u, w, n = _column(packed, "u", np.uint64), _column(packed, "w", np.uint64), _column(packed, "n", np.int64)

        # Counts of all first words, of which the spread ones have their backoff from elsewhere.
        first = np.flatnonzero(np.r_[True, u[1:] != u[:-1]]) if len(u) else np.zeros(0, np.int64)
        count = np.add.reduceat(n, first) if len(u) else first
        own = np.repeat(np.arange(len(first)), np.diff(np.r_[first, len(u)]))
        known = u[first] < RARE
        count[known] = vocab.counts[u[first][known].astype(np.int64)]
        mask = n >= least
        first_words, count_of, u, w, n, own = u[first], count, u[mask], w[mask], n[mask], own[mask]
        p = np.zeros(len(w))
        common = w < RARE
        p[common] = vocab.shares[w[common].astype(np.int64)]
        p[~common] = shares[np.searchsorted(rare, w[~common])] if len(rare) else 0.0
        kept = _kept(n, values)
        backoff = _backoff(np.bincount(own, kept, len(count_of)), np.bincount(own, p, len(count_of)), count_of)
        hot = np.flatnonzero(known)
        hot = hot[vocab.spread[first_words[hot].astype(np.int64)]]
        backoff[hot] = elsewhere[first_words[hot].astype(np.int64)]
        gains = np.log10(kept / (count_of[own] + 1)) - np.log10(p)
        keys = pair_keys(u, w)
        order = np.argsort(keys)
        keys, gains = keys[order], gains[order]

        blocks, texts, sums = [], [], []
        for row in asked.to_pylist():
            u, w, text = grown(row["u"], np.uint64), grown(row["w"], np.uint64), grown(row["n"], np.uint32)
            at = np.minimum(np.searchsorted(first_words, u), max(len(first_words) - 1, 0))
            gain = np.where(first_words[at] == u, backoff[at], 0.0) if len(first_words) else np.zeros(len(u))
            hot = np.flatnonzero(u < RARE)
            hot = hot[vocab.spread[u[hot].astype(np.int64)]]
            gain[hot] = elsewhere[u[hot].astype(np.int64)]
            if len(keys):
                asked_keys = pair_keys(u, w)
                at = np.minimum(np.searchsorted(keys, asked_keys), len(keys) - 1)
                met = keys[at] == asked_keys
                gain[met] = gains[at[met]]
            places = np.unique(text)
            total = np.bincount(text, gain)[places]
            blocks.append(row["block"])
            texts.append(shrunk(places))
            sums.append(shrunk(np.rint(total / STEP).astype(np.int64)))
        return pa.table({"block": pa.array(blocks, pa.int64()), "texts": pa.array(texts, pa.binary()), "sums": pa.array(sums, pa.binary())})

    def add(rows: pa.Table) -> pa.Table:
        texts, sums = _column(rows, "texts", np.uint32), _column(rows, "sums", np.int64)
        total = np.zeros(int(texts.max()) + 1, np.int64)
        np.add.at(total, texts, sums)
        return pa.table({"row": np.arange(len(total)) + rows["block"][0].as_py(), "gain": total * STEP})

    none = F.lit(None)
    held = model.pairs.select("bucket", "u", "w", "n", none.cast("bigint").alias("rare"), none.cast("double").alias("p")).unionByName(
        model.rare.select("bucket", none.cast("binary").alias("u"), none.cast("binary").alias("w"), none.cast("binary").alias("n"), F.col("w").alias("rare"), "p")
    )
    asked = sent_pairs(docs, vocabulary, model.buckets, placed=True)
    found = asked.groupBy("bucket").cogroup(held.groupBy("bucket")).applyInArrow(look_up, "block bigint, texts binary, sums binary")
    return found.groupBy("block").applyInArrow(add, "row bigint, gain double")


def scored(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs``, from its whole ``text``.

    Tokens are words, upper-case ASCII letters as lower case, and one end for
    each text; null and empty texts have the end alone. ``score`` is the log10
    probability of the text. ``base_score`` adds a tenth to each word's count and
    knows no pairs. Words outside the model share one probability. A text must fit
    in memory. Repeated rows get equal results, an empty table no rows. Other
    columns are not read. ``docs`` is read twice and must give its rows in the same
    partitions and order, as a table does.
    """
    vocabulary, unknown_base, unknown_score = model.vocabulary, model.unknown_base, model.unknown_score

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, row = vocabulary.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in chunks(batch, "text"):
                tokens = text_tokens(part["text"])
                n, size = np.diff(tokens.first), part.num_rows
                own = np.repeat(np.arange(size), n)
                codes = vocab.codes(tokens.words)
                known = codes < RARE
                at, lost = codes[known].astype(np.int64), np.flatnonzero(~known)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(own[lost], np.arange(size + 1)).astype(np.int32)), pa.array(tokens.words[lost].view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + size)), part["doc_id"], pa.array(n), pa.array(np.bincount(own[known], minlength=size)),
                     pa.array(n * unknown_base + np.bincount(own[known], vocab.base[at], size)),
                     pa.array(n * unknown_score + np.bincount(own[known], vocab.score[at], size)), lists],
                    ["row", "doc_id", "n_tokens", "n_known", "base_score", "score", "rest"],
                )
                row += size

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = keep(docs.select("doc_id", "text").mapInArrow(
        scan, f"row bigint, doc_id {kind}, n_tokens bigint, n_known bigint, base_score double, score double, rest array<bigint>"
    ), "scored-tokens")
    more = found.select("row", F.explode("rest").alias("w")).join(model.words, "w").groupBy("row").agg(
        F.sum("base").alias("more_base"), F.sum("score").alias("more_score"), F.count("*").alias("more_known")
    )
    plus = lambda a, *b: sum((F.coalesce(F.col(x), F.lit(0)) for x in b), F.col(a)).alias(a)
    return found.drop("rest").join(more, "row", "left").join(pair_gains(docs, model), "row", "left").select(
        "doc_id", "n_tokens", plus("n_known", "more_known"), plus("base_score", "more_base"), plus("score", "more_score", "gain")
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document in ``folder``, by a model of nine tenths of them."""
    docs = read(spark, folder, "documents", ["doc_id", "text"])
    model = train(docs.filter(~held_out(parts=10)))
    return scored(docs, model).select(
        "doc_id", held_out(parts=10).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
