"""Texts of several megabytes, longer than the pieces in which texts are read."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import decontamination, grading, language, language_model, mixing, quality, repeats, secrets, simhash

WORDS = 500_000


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(5)
    syllables = np.array(["ba", "ré", "ko", "lu", "ti", "ñol"])
    text = " ".join("".join(w) for w in rng.choice(syllables, (WORDS, 3)))
    passage = " ".join(f"item{i}" for i in range(12))
    # A made-up credential.
    rows = [(1, f"{text} {passage}", "aa"), (2, f"{text} secret=abcdefghijkl", "aa"), (3, "the short one", "bb")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("source", F.lit("web"))


def by_id(df, column):
    return {r.doc_id: r[column] for r in df.collect()}


def test_whole_texts_are_read(spark, docs):
    assert by_id(quality.judged(docs), "n_words") == {1: WORDS + 12, 2: WORDS + 1, 3: 3}
    assert by_id(mixing.document_sizes(docs), "size") == {1: WORDS + 12, 2: WORDS + 1, 3: 3}
    items = spark.createDataFrame([(7, " ".join(f"item{i}" for i in range(12)))], "item_id long, text string")
    assert by_id(decontamination.contamination(docs, items), "n_hit") == {1: 12, 2: 0, 3: 0}
    assert {i: len(s) for i, s in by_id(secrets.scanned(docs), "secret_spans").items()}[2] >= 1
    assert by_id(simhash.near_duplicates(docs), "component_id") == {1: 1, 2: 1, 3: 3}


def test_ends_of_long_texts_stay_when_the_rest_repeats(docs):
    kept = by_id(repeats.without_repeats(docs, 400), "kept")
    assert bytes(kept[1]).decode() == " ".join(f"item{i}" for i in range(12)) and bytes(kept[2]).decode() == "secret=abcdefghijkl" and bytes(kept[3]) == b"the short one"


def test_long_texts_are_scored_and_graded(docs):
    assert by_id(language.predicted(docs, language.fit(docs)), "lang_pred") == {1: "aa", 2: "aa", 3: "bb"}
    found = language_model.scored(docs, language_model.train(docs)).collect()
    assert {r.doc_id: r.n_tokens for r in found} == {1: WORDS + 13, 2: WORDS + 2, 3: 4} and all(-np.inf < r.score < 0 for r in found)
    rated = docs.withColumn("grade", F.when(F.col("doc_id") == 3, 0).otherwise(2))
    assert by_id(grading.graded(docs, grading.fit(rated, 3), 2), "selected") == {1: True, 2: True, 3: False}
