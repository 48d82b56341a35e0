"""Every stage of the corpus preparation on odd rows and on an empty table.

All texts, labels and personal data here are made up for the tests.
"""

from __future__ import annotations

import random
import zlib

import pytest

import corpus_pipeline
from farelens.llm import pii, toxicity

SCHEMA = "doc_id long, text string, n_chars long, row string, spans int, _row int, score double"
CLEAN = "a quiet walk by the river took us past seven old mills and one bridge"


@pytest.fixture(scope="module")
def rows():
    texts = {1: CLEAN, 2: CLEAN, 3: None, 4: "", 5: "write to ann@example.org or call +1 (017) 555-7713 today", None: "no id at all"}
    return [(i, text, None if text is None else len(text), "r", 1, 2, 0.5) for i, text in [*texts.items(), (5, texts[5])]]


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("labels"))
    spark.createDataFrame([(1, 0), (2, None), (None, 1)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_on_odd_rows(spark, rows, labels_dir):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_toxic(spark, docs, labels_dir)
    assert kept.columns == docs.columns and kept.count() == len(rows)
    single = corpus_pipeline.drop_near_copies(spark, docs, labels_dir)
    assert single.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in single.collect()) == ["1", "3", "4", "5", "5", "None"]
    clean = corpus_pipeline.redact_personal_data(spark, docs, labels_dir)
    assert clean.columns == docs.columns
    found = sorted((str(r["doc_id"]), str(r["text"]), r["n_chars"]) for r in clean.collect())
    redacted = "write to [EMAIL] or call [PHONE] today"
    assert found == sorted([("1", CLEAN, len(CLEAN)), ("2", CLEAN, len(CLEAN)), ("3", "None", None), ("4", "", 0),
                            ("5", redacted, len(redacted)), ("5", redacted, len(redacted)), ("None", "no id at all", 12)])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_on_an_empty_table(spark, labels_dir, stage):
    assert stage(spark, spark.createDataFrame([], SCHEMA), labels_dir).count() == 0


def test_few_labels_rank_but_do_not_reject(spark):
    """Two learnt labels among thousands of rare words cannot tell a word from chance, yet its documents come first."""
    learnt = [i for i in range(60) if zlib.crc32(str(i).encode()) % 5][:2]
    held_out = next(i for i in range(60) if zlib.crc32(str(i).encode()) % 5 == 0)
    draw = random.Random(6)
    rare = {i: " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(400)) for i in range(60)}
    toxic = {*learnt, held_out}
    docs = spark.createDataFrame([(i, rare[i] + " vile" * (i in toxic)) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(60)], "doc_id long, toxic int")
    assert not toxicity.learn_stems(docs.join(labels, "doc_id").where(~toxicity.is_held_out()))
    scores = {r["doc_id"]: (r["score"], r["predicted"]) for r in toxicity.score_toxicity(docs, labels).collect()}
    assert min(scores[i][0] for i in toxic) > max(scores[i][0] for i in range(60) if i not in toxic)
    assert {predicted for _, predicted in scores.values()} == {0}


def test_small_tables_are_ranked(spark, small_dir):
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    scores = toxicity.score_toxicity(spark.read.parquet(f"{small_dir}/documents.parquet"), labels)
    rows = scores.join(labels.where("toxic is not null"), "doc_id").select("toxic", "score").collect()
    own, other = ([r["score"] for r in rows if r["toxic"] == label] for label in (1, 0))
    assert sum(own) / len(own) > sum(other) / len(other)


def test_loose_cards_must_pass_their_check(spark):
    """Made-up card numbers, the first of each pair with a right check digit."""
    rows = [(i, f"card 4111 1111 1111 1111, mail a{i}@b.cd, order 4111 1111 1111 {1112 + i % 5}") for i in range(80)]
    rows += [(100, "card 4111/1111/1111/1111"), (101, "card 4111/1111/1111/1112")]
    found = {r["doc_id"]: r["added"] for r in pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [s["kind"] for s in found[100]] == ["card"] and found[101] == []
