"""Language of a text: known words first, then ever shorter character n-grams for the others."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import keep, read
from starloom.llm.words import LOWER, Substrings, Words, chunks, find_words, mix, single_spaced, text_bytes

UNKNOWN = "und"
LETTERS = np.isin(np.arange(256), [*range(0x61, 0x7B), *range(0x80, 0x100)])
LONGEST_GRAM = 5
#: Labelled texts that the model is fitted on for each language, about. They bound its size.
SAMPLE_TEXTS = 5_000
UNSEEN = 0.5


def _words(texts: pa.Array) -> Words:
    data, offsets = text_bytes(texts)
    return single_spaced(find_words(LOWER[data], offsets, LETTERS))


def _grams(words: Words, hashes: Substrings, which: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` characters in the words ``which``, and the position in ``which`` they belong to."""
    characters = np.r_[np.flatnonzero((words.data & 0xC0) != 0x80), len(words.data)]
    first = np.searchsorted(characters, words.starts[which])
    runs = np.maximum(np.searchsorted(characters, words.ends[which]) - first - size + 1, 0)
    own = np.repeat(np.arange(len(which)), runs)
    at = np.arange(len(own)) + np.repeat(first - np.r_[0, np.cumsum(runs)[:-1]], runs)
    return mix(hashes.hashes(characters[at], characters[at + size]) + np.uint64(size)), own


class LanguageModel:
    """Log frequencies per language of words (order 0) and character n-grams (their length), by hash."""

    def __init__(self, languages: list[str], counts):
        """``counts`` has the columns order, key, lang and n."""
        self.languages = languages
        self.tables = {}
        for order, rows in counts.sort_values("key").groupby("order"):
            keys, first = np.unique(rows["key"].to_numpy(np.int64), return_index=True)
            lang, n = np.searchsorted(languages, rows["lang"].to_numpy(str)), rows["n"].to_numpy(float)
            total = np.bincount(lang, n - UNSEEN, len(languages)) + UNSEEN * len(keys)
            self.tables[order] = keys, np.r_[first, len(rows)], lang, np.log(n / total[lang]), np.log(UNSEEN / total)

    def _find(self, order: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if order not in self.tables:
            return np.zeros(len(hashes), bool), np.zeros((0, len(self.languages)))
        keys, first, lang, values, unseen = self.tables[order]
        hashes = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        at = at[known]
        runs = first[at + 1] - first[at]
        own = np.repeat(np.arange(len(at)), runs)
        held = np.arange(len(own)) + np.repeat(first[at] - np.r_[0, np.cumsum(runs)][:-1], runs)
        found = np.tile(unseen, (len(at), 1))
        found[own, lang[held]] = values[held]
        return known, found

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Log likelihood of each text (row) in each language (column)."""
        words = _words(texts)
        hashes = Substrings(words.data)
        keys, one, place = np.unique(hashes.hashes(words.starts, words.ends), return_index=True, return_inverse=True)
        values = np.zeros((len(keys), len(self.languages)))
        known, rows = self._find(0, keys)
        values[known] = rows
        rest = np.flatnonzero(~known)
        for size in range(LONGEST_GRAM, 0, -1):
            grams, own = _grams(words, hashes, one[rest], size)
            found, rows = self._find(size, grams)
            own = own[found]
            counts = np.bincount(own, minlength=len(rest))
            for i in range(len(self.languages)):
                values[rest, i] += np.bincount(own, rows[:, i], len(rest)) / np.maximum(counts, 1)
            rest = rest[counts == 0]
        total = np.concatenate([np.zeros((1, values.shape[1])), np.cumsum(values[place], 0)])
        return total[words.first[1:]] - total[words.first[:-1]]


def fit(labelled: DataFrame, texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """A model from ``doc_id, text, lang``, fitted on about ``texts`` rows of each language, chosen by a hash of the id.

    Every word and n-gram of these texts counts, also those seen once.
    """
    labelled = labelled.filter("lang is not null and text is not null")
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    chosen = F.lit(False)
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    for lang, n in sizes.items():
        chosen |= (F.col("lang") == lang) & (draw < 1_000_000 * min(1.0, texts / n))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                langs, own = np.unique(np.asarray(part["lang"].to_pylist(), object), return_inverse=True)
                words = _words(part["text"])
                hashes = Substrings(words.data)
                own = np.repeat(own, np.diff(words.first))
                for order in range(LONGEST_GRAM + 1):
                    if order:
                        keys, at = _grams(words, hashes, np.arange(len(words.starts)), order)
                        label = own[at]
                    else:
                        keys, label = hashes.hashes(words.starts, words.ends), own
                    for i, lang in enumerate(langs):
                        key, n = np.unique(keys[label == i], return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(key), order, np.int32)), pa.array(key.view(np.int64)),
                             pa.array([lang] * len(key), pa.string()), pa.array(n)], ["order", "key", "lang", "n"],
                        )

    counts = keep(
        labelled.filter(chosen).select("text", "lang").mapInArrow(scan, "order int, key bigint, lang string, n bigint")
        .groupBy("order", "key", "lang").agg(F.sum("n").alias("n")),
        "language-counts",
    )
    return LanguageModel(sorted(sizes), counts.toArrow().to_pandas())


def predicted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``, from its whole ``text`` alone.

    ``score`` is the probability of the language among those of the model.
    Null texts, texts without a letter, and all texts if the model has learnt no
    language, are ``und`` with score 0. Ties go to the first language by name.
    Repeated rows get equal results; an empty table gives no rows.
    Whole texts are read, however long; each must fit in memory.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            for part in chunks(batch, "text"):
                names, score = np.full(part.num_rows, UNKNOWN, object), np.zeros(part.num_rows)
                told = np.asarray(part["lettered"].to_pylist(), bool)
                if model.languages and told.any():
                    values = model.scores(part["text"])[told]
                    share = np.exp(values - values.max(1, keepdims=True))
                    names[told] = np.asarray(model.languages, object)[values.argmax(1)]
                    score[told] = 1 / share.sum(1)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(names, pa.string()), pa.array(score)], ["doc_id", "lang_pred", "score"]
                )

    lettered = F.coalesce(F.regexp_like("text", F.lit(r"\p{L}")), F.lit(False)).alias("lettered")
    return docs.select("doc_id", "text", lettered).mapInArrow(scan, f"doc_id {kind}, lang_pred string, score double")


def held_out(doc_id: str = "doc_id", parts: int = 5) -> Column:
    """Whether a document is kept from training: one part of ``parts``, by its id; a null id is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % parts == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document in ``folder``, learnt from the labels of four fifths of them."""
    docs = read(spark, folder, "documents", ["doc_id", "text", "lang"])
    found = predicted(docs, fit(docs.filter(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
