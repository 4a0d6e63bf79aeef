"""The stages of the corpus pipeline on small invented texts with odd rows among them."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

SYLLABLES = ["ba", "ré", "ko", "lu", "ße", "ti", "ñol", "en", "the", "a"]
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size int, kept string, row int, copies int, mix_time int"


def invented(seed, words):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(SYLLABLES, rng.integers(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def rows():
    # Made-up credentials.
    secret = invented(7, 60) + " password = hunter2hunter2 " + invented(8, 20)
    texts = [(i, invented(i, 60 + i)) for i in range(20, 60)] + [(None, invented(1, 80)), (None, invented(2, 80)), (1, secret), (2, invented(3, 200_000))]
    texts += [(3, invented(21, 81) + " end"), (60, invented(40, 100)), (61, invented(9, 30) + " " + invented(4, 14) + " " + invented(10, 30))]
    odd = [(4, None), (5, ""), (6, "short"), (7, "a b c d e " * 20)]
    return [(i, t, "en" if i != 20 else None, "web" if (i or 0) % 3 else None, len(t or ""), 1, "x", 2, 3, 4) for i, t in [*texts, *texts[:1], *odd]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, invented(4, 14)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def found(spark, stage, rows, folder):
    kept = dict(pipeline.STAGES)[stage](spark, spark.createDataFrame(rows, COLUMNS).repartition(3), folder)
    return kept, sorted((tuple(r) for r in kept.collect()), key=str)


def test_quality_drops_bad_rows_only(spark, rows, folder):
    kept, got = found(spark, "quality rules", rows, folder)
    assert kept.columns == [c.split()[0] for c in COLUMNS.split(", ")]
    assert got == sorted((r for r in rows if r[0] not in (4, 5, 6, 7)), key=str)


def test_one_row_of_each_group_stays(spark, rows, folder):
    _, got = found(spark, "near duplicates", rows, folder)
    ids = [r[0] for r in got]
    assert ids.count(20) == 1 and ids.count(None) == 2 and 60 not in ids and 40 in ids
    assert {4, 5} & set(ids) == {4}  # texts without words are alike
    assert set(got) <= set(rows)


def test_benchmark_passages_go(spark, rows, folder):
    _, got = found(spark, "benchmark decontamination", rows, folder)
    assert got == sorted((r for r in rows if r[0] != 61), key=str)


def test_secrets_are_masked_and_all_rows_stay(spark, rows, folder):
    _, got = found(spark, "secret masking", rows, folder)
    assert len(got) == len(rows) and not any("hunter2" in (r[1] or "") for r in got)
    masked = next(r for r in got if r[0] == 1)
    assert "[SECRET]" in masked[1] and masked[4] == len(masked[1])
    assert [r for r in got if r[0] != 1] == sorted((r for r in rows if r[0] != 1), key=str)


def test_the_mix_repeats_whole_rows(spark, rows, folder):
    kept, got = found(spark, "source mixing", rows, folder)
    assert kept.columns == [*[c.split()[0] for c in COLUMNS.split(", ")][:-1], "mix_copy", "mix_time"]
    assert {r[:9] for r in got} <= {r[:9] for r in rows} and {r[9] for r in got} == {1, 2}
    assert not {4, 5} & {r[0] for r in got}


@pytest.mark.parametrize("stage", [name for name, _ in pipeline.STAGES])
def test_empty_tables_stay_empty(spark, folder, stage):
    assert found(spark, stage, [], folder)[1] == []
