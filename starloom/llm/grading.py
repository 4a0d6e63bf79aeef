"""Quality grades of texts by ordinal regression on graded ratings.

One set of hashed-text weights gives each text a score. Ordered thresholds turn
the score into the probability of every grade: a text is above grade k with
probability ``sigmoid(score - threshold[k])``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read
from starloom.llm.words import ALPHANUMERIC, LOWER, NOT_SPACE, Substrings, chunks, find_words, text_bytes

SLOTS_LOG2 = 18
#: Rated texts that the model is fitted on at most, chosen by a hash of their id.
SAMPLE_TEXTS = 12_000
STEPS = 300
RATE = 0.05
PENALTY = 2e-4


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text, one after another, and where each text's begin.

    Features are words, runs of punctuation, and tenths of the words that are distinct.
    """
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    hashes = Substrings(data)
    keys, owners = [], []
    for members in (ALPHANUMERIC, NOT_SPACE & ~ALPHANUMERIC):
        runs = find_words(data, offsets, members)
        keys.append(hashes.hashes(runs.starts, runs.ends) >> np.uint64(64 - SLOTS_LOG2))
        owners.append(np.repeat(np.arange(len(texts)), np.diff(runs.first)))
    words = np.bincount(owners[0], minlength=len(texts))
    pairs = np.unique((np.concatenate(owners) << SLOTS_LOG2) | np.concatenate(keys).astype(np.int64))
    distinct = np.bincount(np.unique((owners[0] << SLOTS_LOG2) | keys[0].astype(np.int64)) >> SLOTS_LOG2, minlength=len(texts))
    tenth = 10 * distinct // np.maximum(words, 1)
    pairs = np.sort(np.concatenate([pairs, (np.arange(len(texts)) << SLOTS_LOG2) | tenth]))
    return (pairs & ((1 << SLOTS_LOG2) - 1)).astype(np.int32), np.searchsorted(pairs >> SLOTS_LOG2, np.arange(len(texts) + 1))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class GradeModel:
    def __init__(self, weights: np.ndarray, thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds

    def above(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each text (row) is above each grade but the last (column)."""
        total = np.r_[0.0, np.cumsum(self.weights[features])]
        return _sigmoid((total[first[1:]] - total[first[:-1]])[:, None] - self.thresholds)


def fit_grades(features: np.ndarray, first: np.ndarray, grades: np.ndarray, levels: int) -> GradeModel:
    """Maximum likelihood with a quadratic penalty, by Adam; the gaps between thresholds stay positive."""
    own = np.repeat(np.arange(len(grades)), np.diff(first))
    weights, start, gaps = np.zeros(1 << SLOTS_LOG2), np.zeros(1), np.zeros(levels - 2)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (weights, start, gaps)]
    rows = np.arange(len(grades))
    for step in range(1, STEPS + 1):
        thresholds = start[0] + np.r_[0.0, np.cumsum(np.exp(gaps))]
        above = GradeModel(weights, thresholds).above(features, first)
        bounds = np.c_[np.ones(len(grades)), above, np.zeros(len(grades))]
        slopes = bounds * (1 - bounds)
        likely = np.maximum(bounds[rows, grades] - bounds[rows, grades + 1], 1e-9)
        by_score = -(slopes[rows, grades] - slopes[rows, grades + 1]) / likely / len(grades)
        by_bound = np.zeros_like(bounds)
        by_bound[rows, grades] += slopes[rows, grades] / likely / len(grades)
        by_bound[rows, grades + 1] -= slopes[rows, grades + 1] / likely / len(grades)
        by_threshold = by_bound[:, 1:-1].sum(0)
        slope = (
            np.bincount(features, by_score[own], len(weights)) + PENALTY * weights,
            np.array([by_threshold.sum()]),
            np.cumsum(by_threshold[::-1])[::-1][1:] * np.exp(gaps),
        )
        for value, g, moment in zip((weights, start, gaps), slope, moments):
            moment[0] += 0.1 * (g - moment[0])
            moment[1] += 0.01 * (g * g - moment[1])
            value -= RATE * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
    return GradeModel(weights, start[0] + np.r_[0.0, np.cumsum(np.exp(gaps))])


def drawn(rated: DataFrame, texts: int = SAMPLE_TEXTS) -> DataFrame:
    """At most ``texts`` rows that have a grade, the same ones in every run: the first by a hash of ``doc_id``, then by the other columns."""
    return rated.filter("grade is not null").orderBy(F.xxhash64("doc_id"), *rated.columns).limit(texts)


def fit(rated: DataFrame, levels: int, texts: int = SAMPLE_TEXTS) -> GradeModel:
    """A model from ``doc_id, text, grade``, grades from 0 to ``levels - 1``, fitted on at most ``texts`` rows.

    Only features go to the driver. Without any rated text all grades are about equally likely.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                features, first = text_features(part["text"])
                lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(features))
                yield pa.RecordBatch.from_arrays([part["grade"], lists], ["grade", "features"])

    sample = drawn(rated.select("doc_id", "text", F.col("grade").cast("int").alias("grade")), texts)
    rows = sample.select("text", "grade").mapInArrow(scan, "grade int, features array<int>").toArrow()
    lists = rows["features"].combine_chunks()
    lists = lists if isinstance(lists, pa.ListArray) else pa.concat_arrays(lists.chunks or [pa.array([], pa.list_(pa.int32()))])
    first = np.asarray(lists.offsets, np.int64)
    return fit_grades(np.asarray(lists.values)[first[0] : first[-1]], first - first[0], np.asarray(rows["grade"], np.int64), levels)


def graded(docs: DataFrame, model: GradeModel, least: int) -> DataFrame:
    """``doc_id, expected_grade, tail_probability, selected`` for every row of ``docs``.

    ``tail_probability`` is the probability of grade ``least`` or better, and
    ``selected`` whether it is at least one half. Null and empty texts are
    graded by the thresholds and the feature for no words. Repeated rows get
    equal results; an empty table gives no rows. Other columns are not read.
    Whole texts are read, however long; each must fit in memory.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                above = sent.value.above(*text_features(part["text"]))
                tail = above[:, least - 1]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(above.sum(1)), pa.array(tail), pa.array(tail >= 0.5)],
                    ["doc_id", "expected_grade", "tail_probability", "selected"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, expected_grade double, tail_probability double, selected boolean"
    )


def rating_grade() -> Column:
    """Grade of a rating with ``quality`` and ``toxic``: 0 toxic, 1 poor, 2 good; null if either is missing."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, F.when(F.col("quality") == 1, 2).when(F.col("quality") == 0, 1))


def graded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of every document in ``folder``, learnt from the rated ones; good documents are selected."""
    docs = read(spark, folder, "documents", ["doc_id", "text"])
    ratings = read(spark, folder, "labels", ["doc_id", "quality", "toxic"]).select("doc_id", rating_grade().alias("grade"))
    # The ratings are drawn first, so that few texts are read into the model, however many are rated.
    return graded(docs, fit(docs.join(F.broadcast(drawn(ratings)), "doc_id"), levels=3), least=2)
