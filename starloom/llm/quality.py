"""Quality rules whose limits follow the data: thresholds from quantile sketches per language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import keep, read
from starloom.llm.words import NOT_SPACE, Substrings, chunks, find_words, single_spaced, text_bytes

SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
NOT_NEWLINE = np.arange(256) != 10
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _seen_before(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether it was met earlier, and whether it is met more than once."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    again[1:] = keys[order[1:]] == keys[order[:-1]]
    repeated = again.copy()
    repeated[:-1] |= again[1:]
    out = np.empty((2, len(keys)), bool)
    out[:, order] = again, repeated
    return out[0], out[1]


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The measures named in ``MEASURES`` for each whole text; all are 0 for null."""
    data, offsets = text_bytes(texts)
    totals = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
    words = find_words(data, offsets, NOT_SPACE)
    n_words = np.diff(words.first)
    characters = (data & 0xC0) != 0x80

    lines = find_words(data, offsets, NOT_NEWLINE)
    filled = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    own = np.repeat(np.arange(len(texts)), np.diff(lines.first))[filled]
    again, _ = _seen_before(Substrings(data).hashes(lines.starts[filled], lines.ends[filled]) + own.astype(np.uint64))

    spaced = single_spaced(words)
    windows = np.maximum(n_words - WINDOW + 1, 0)
    own_window = np.repeat(np.arange(len(texts)), windows)
    at = np.arange(len(own_window)) + np.repeat(words.first[:-1] - np.concatenate([[0], np.cumsum(windows)[:-1]]), windows)
    keys = Substrings(spaced.data).hashes(spaced.starts[at], spaced.ends[at + WINDOW - 1]) + own_window.astype(np.uint64)
    _, repeated = _seen_before(keys)
    cover = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(cover, at[repeated], 1)
    np.add.at(cover, at[repeated] + WINDOW, -1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
    return {
        "n_words": n_words,
        "word_chars": totals(characters & NOT_SPACE[data]),
        "n_symbols": totals(SYMBOLS[data]),
        "n_lines": np.bincount(own, minlength=len(texts)),
        "n_dup_lines": np.bincount(own[again], minlength=len(texts)),
        "n_repeat_words": np.diff(covered[words.first]),
    }


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the measures of every row of ``docs``."""
    keys = ["doc_id", "lang", "source"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                found = measure(part["text"])
                yield pa.RecordBatch.from_arrays(
                    [*(part[k] for k in keys), *(pa.array(found[m], pa.int64()) for m in MEASURES)], [*keys, *MEASURES]
                )

    schema = ", ".join([*(f"`{k}` {docs.schema[k].dataType.simpleString()}" for k in keys), *(f"{m} bigint" for m in MEASURES)])
    return docs.select(*keys, "text").mapInArrow(scan, schema)


#: Texts that a group needs for limits of its own; smaller groups use those of their language, then of all texts.
LEAST_TEXTS = 100
SKETCH_SIZE = 400
#: Quantiles of a source that stand for it where all sources weigh alike.
RANKS = [(i + 0.5) / 20 for i in range(20)]
#: Sources from which a language sets its own bounds on shares: one source is then no more than a fifth of them.
LEAST_SOURCES = 5
#: Distance of a limit from the quartile, in interquartile ranges, and what is always allowed beside it.
FENCE = 3.0
ALLOWED = {"symbol_share": 0.02, "duplicate_line_share": 0.35, "word_length": 0.5}
#: Word lengths differ by about two and a half characters, so the mean of n words strays by that over sqrt(n).
STRAY = 10.0
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
}


def _ratio(name: str) -> Column:
    over, under = RATIOS[name]
    return F.try_divide(F.col(over), F.col(under)).cast("double")


def limits(measures: DataFrame, least: int = LEAST_TEXTS) -> DataFrame:
    """Limits of each ratio per language and source, from mergeable quantile sketches.

    Each language and source has one sketch per ratio. Those of a language are
    merged for its small sources, and all are merged for small languages.

    A source full of junk would set itself a limit above the junk. So no limit is
    wider than that of its language in which all sources weigh alike, whatever
    their size. Shares of symbols and of repeated lines mean the same in any
    language, so languages of few sources are bounded there by all sources.
    """
    sketches = keep(measures.groupBy("lang", "source").agg(
        F.count("*").alias("texts"), *[F.kll_sketch_agg_double(_ratio(r), F.lit(SKETCH_SIZE)).alias(r) for r in RATIOS]
    ), "quality-sketches")

    merge = [F.kll_merge_agg_double(r, F.lit(SKETCH_SIZE)).alias(f"{r}_all") for r in RATIOS]
    languages = sketches.groupBy(F.col("lang").alias("lang_all")).agg(F.sum("texts").alias("texts_all"), F.count("*").alias("sources"), *merge)
    everything = sketches.agg(*merge).first()

    ranks = F.array(*map(F.lit, RANKS))
    points = sketches.select("lang", F.inline(F.arrays_zip(*[F.kll_sketch_get_quantile_double(r, ranks).alias(r) for r in RATIOS])))
    alike = [F.kll_sketch_agg_double(r, F.lit(SKETCH_SIZE)).alias(f"{r}_alike") for r in RATIOS]
    peers = points.groupBy(F.col("lang").alias("lang_alike")).agg(*alike)
    all_peers = points.agg(*alike).first()

    def fence(sketch: Column, ratio: str) -> tuple[Column, Column]:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        room = FENCE * (high - low) + ALLOWED[ratio]
        return low - room, high + room

    wide = sketches.join(languages, F.col("lang").eqNullSafe(F.col("lang_all"))).join(peers, F.col("lang").eqNullSafe(F.col("lang_alike")))
    columns = []
    for r in RATIOS:
        own = (
            F.when(F.col("texts") >= least, F.col(r)).when(F.col("texts_all") >= least, F.col(f"{r}_all"))
            .otherwise(F.lit(everything[f"{r}_all"]))
        )
        enough = (F.col("texts_all") >= least) & (F.col("sources") >= (1 if r == "word_length" else LEAST_SOURCES))
        bound = F.when(enough, F.col(f"{r}_alike")).otherwise(F.lit(all_peers[f"{r}_alike"]))
        (own_from, own_to), (bound_from, bound_to) = fence(own, r), fence(bound, r)
        columns += [F.greatest(own_from, bound_from).alias(r + "_from"), F.least(own_to, bound_to).alias(r + "_to")]
    return wide.select("lang", "source", *columns)


def judged(docs: DataFrame, least: int = LEAST_TEXTS) -> DataFrame:
    """The measures of every row of ``docs`` with ``base_failed`` and ``kept``.

    Base rules reject texts under 10 words or with over 20% of their words in
    repeated five-word windows. The limits are learnt from the texts that pass.
    A text is kept if its share of symbols and of repeated lines is not above,
    and its mean word length within, the limits of its language and source, which
    are never wider than those that its language's sources give together. A
    short text may stray further in word length. Null ``lang`` and ``source``
    form groups of their own; a null text has no words and fails. Repeated rows
    are judged alike. An empty table gives no rows. Other columns aren't read.
    Whole texts are read, however long; each must fit in memory.
    """
    measures = keep(
        measured(docs).withColumn(
            "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
        ),
        "quality-measures",
    )
    found = limits(measures.filter("not base_failed"), least)
    stray = STRAY / F.sqrt(F.greatest("n_words", F.lit(1)))
    within = (
        (_ratio("symbol_share") <= F.col("symbol_share_to"))
        & (_ratio("duplicate_line_share") <= F.col("duplicate_line_share_to"))
        & _ratio("word_length").between(F.col("word_length_from") - stray, F.col("word_length_to") + stray)
    )
    found = found.withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    same = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    return measures.join(found, same, "left").select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept")
    )


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document in ``folder``."""
    found = judged(read(spark, folder, "documents", ["doc_id", "lang", "source", "text"]))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "n_lines")
