"""The corpus pipeline stage by stage.  All texts are made up for the tests."""

from __future__ import annotations

import random
import subprocess
import sys
from pathlib import Path

import pytest

import burstlens
import corpus_pipeline

#: The last columns have names that operators use for their own columns.
SCHEMA = "doc_id long, text string, source string, lang string, component_id string, rate double, lang_pred string, _row int, row string"
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(words))


CLEAN = [(k, prose(k), "web" if k % 3 else None, "en" if k % 2 else None) for k in range(1, 31)]
PASSAGE = prose(1000, 20)
COPIES = [(40, prose(5).upper(), "web", "en"), (41, prose(5), None, None), (42, prose(6), "books", "en")]
WITHOUT_LETTERS = [(50, None, "web", "en"), (51, "", None, "en"), (52, " 42 ½ ²!", "web", None)]
CONTAMINATED = [(60, f"{prose(60)} {PASSAGE.upper()} {prose(61)}", "books", "en")]
BARELY_TOUCHED = [(61, f"{prose(62, 300)} {PASSAGE} {prose(63, 300)}", "books", "en")]


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", 0.5, None, 7, "r") for row in rows], SCHEMA)


@pytest.fixture()
def folder(spark, scratch):
    benchmark = spark.createDataFrame([(1, PASSAGE), (2, None), (2, "")], "item_id long, text string")
    benchmark.write.parquet(f"{scratch}/benchmark.parquet")
    return scratch


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


@pytest.mark.parametrize(
    "stage, rejected",
    [
        ("language identification", WITHOUT_LETTERS),
        ("near-duplicate removal", COPIES),
        ("benchmark decontamination", CONTAMINATED),
    ],
)
def test_a_stage_drops_what_it_rejects_and_nothing_else(spark, folder, stage, rejected):
    docs = table(spark, CLEAN + BARELY_TOUCHED + rejected)
    kept = STAGES[stage](spark, docs, folder)
    assert kept.schema == docs.schema
    assert ids(kept) == [row[0] for row in CLEAN + BARELY_TOUCHED]
    texts = {row[0]: row[1] for row in CLEAN + BARELY_TOUCHED}
    assert all(r.text == texts[r.doc_id] for r in kept.collect())


def test_texts_stay_where_no_language_is_known(spark, folder):
    docs = table(spark, [(*row[:3], None) for row in CLEAN + WITHOUT_LETTERS])
    assert ids(STAGES["language identification"](spark, docs, folder)) == [row[0] for row in CLEAN]


@pytest.mark.parametrize("stage", STAGES)
def test_rows_that_share_an_id_or_have_none(spark, folder, stage):
    rows = [*CLEAN[:3], CLEAN[0], (None, prose(70), None, "en")]
    found = STAGES[stage](spark, table(spark, rows), folder).groupBy("doc_id").count().collect()
    counts = {r.doc_id: r["count"] for r in found}
    if stage == "source mixing":
        assert counts.get(1, 0) % 2 == 0
    else:
        copies = 1 if stage == "near-duplicate removal" else 2
        assert counts == {1: copies, 2: 1, 3: 1, None: 1}


@pytest.mark.parametrize(
    "stage, rejected",
    [
        ("language identification", [" 42 ½", None]),
        ("near-duplicate removal", [prose(1), prose(1).upper(), prose(71)]),
        ("benchmark decontamination", [CONTAMINATED[0][1]]),
    ],
)
def test_each_row_is_judged_by_itself(spark, folder, stage, rejected):
    """Rejected texts go without an id and under the id of a text that stays, and take no other row along."""
    good = [*CLEAN[:3], (None, prose(71), None, "en"), (None, prose(72), "web", "en")]
    bad = [(doc_id, text, "web", "en") for text in rejected for doc_id in (None, 2)]
    if stage == "near-duplicate removal":
        bad = [row for row in bad if row[0] is None or row[1] != prose(71)]
    found = STAGES[stage](spark, table(spark, good + bad), folder).collect()
    assert sorted(r.text for r in found) == sorted(row[1] for row in good)


def test_documents_without_an_id_are_mixed_one_by_one(spark, folder):
    rows = [(None, prose(k), "a" if k % 2 else "b", "en") for k in range(200)]
    found = STAGES["source mixing"](spark, table(spark, rows), folder).groupBy("source").count().collect()
    counts = {r.source: r["count"] for r in found}
    assert abs(counts["a"] - 143) < 10 and abs(counts["b"] - 57) < 10


@pytest.mark.parametrize("stage", STAGES)
def test_a_stage_takes_an_empty_table(spark, folder, stage):
    docs = table(spark, CLEAN).limit(0)
    found = STAGES[stage](spark, docs, folder)
    assert found.columns == docs.columns and found.count() == 0


def test_the_whole_pipeline(spark, folder):
    rows = CLEAN + COPIES + WITHOUT_LETTERS + CONTAMINATED + BARELY_TOUCHED
    table(spark, rows).write.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.run(spark, folder)
    assert set(ids(found)) <= {row[0] for row in CLEAN + BARELY_TOUCHED}
    assert ids(found) == ids(corpus_pipeline.run(spark, folder))
    assert 0.5 < sum(len(r.text.split()) for r in found.collect()) / sum(len(r[1].split()) for r in CLEAN + BARELY_TOUCHED) < 1.5


ELSEWHERE = """
import sys
sys.path.insert(0, sys.argv[1])  # only this process finds the library, not Spark's Python workers
from pyspark.sql import SparkSession
import corpus_pipeline
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").config("spark.checkpoint.dir", sys.argv[2] + "/runs").getOrCreate())
print("rows:", corpus_pipeline.run(spark, sys.argv[2]).count())
"""


def test_workers_need_no_installed_library(spark, folder):
    table(spark, CLEAN).write.parquet(f"{folder}/documents.parquet")
    home = str(Path(burstlens.__file__).parents[1])
    done = subprocess.run(
        [sys.executable, "-c", ELSEWHERE, home, folder], cwd=folder, capture_output=True, text=True, timeout=300
    )
    assert "rows:" in done.stdout, done.stderr[-2000:]


def test_missing_languages_are_filled_in_and_known_ones_kept(spark, folder):
    english, german = "the and with this that from have which", "der und mit dieser dass von haben welche"
    draw = random.Random(2)
    text = lambda words: " ".join(draw.choices(words.split(), k=12))
    rows = [(k, text([english, german][k % 2]), "web", ["en", "de"][k % 2] if k < 60 else None) for k in range(80)]
    rows.append((90, text(german), "web", "en"))
    kept = STAGES["language identification"](spark, table(spark, rows), folder).collect()
    assert {r.doc_id: r.lang for r in kept} == {**{k: ["en", "de"][k % 2] for k in range(80)}, 90: "en"}
    assert {(r._row, r.row, r.component_id) for r in kept} == {(7, "r", "x")}
