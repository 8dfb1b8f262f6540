"""The corpus pipeline stage by stage, on made-up documents with nulls, copies and extra columns."""

import os
import random

import pytest

import corpus_pipeline
from plantwatch.llm.batches import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, removed string, row_number int, kept boolean"
_rng = random.Random(11)
_WORDS = "river stone light ocean paper garden window summer village market letter morning bridge forest teacher story".split()


def _prose(n):
    return " ".join("".join(_rng.choice(_WORDS) for _ in range(2)) + _rng.choice(["", "s", "ly"]) for _ in range(n)) + "."


PASSAGE = _prose(60)
#: A key that is made up for the test.
SECRET = "password = hunter2hunter2"
TEXTS = {1: _prose(80), 2: f"{_prose(70)} {PASSAGE} {_prose(60)}", 3: f"{_prose(70)} {PASSAGE} {_prose(60)}", 4: f"{_prose(60)} {SECRET} {_prose(40)}",
         5: "too short", 6: None, 7: "", 8: "buy now " * 300, 9: _prose(20_000)}


def _row(doc_id, text):
    return doc_id, text, None, "x", len(text or ""), "taken", 1, None


@pytest.fixture(scope="module")
def docs(spark):
    rows = [_row(i, text) for i, text in TEXTS.items()]
    rows += [rows[0], _row(None, TEXTS[1]), _row(20, TEXTS[1] + " More."), _row(None, _prose(90)), _row(21, None)]
    return stored(spark.createDataFrame(rows, SCHEMA), "test-documents")


def _by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_quality_stage_keeps_whole_rows_of_prose(spark, docs):
    kept = corpus_pipeline.good_documents(spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 4, 9, 20, None}
    assert sorted(map(repr, kept.filter("doc_id = 1").collect())) == sorted(map(repr, docs.filter("doc_id = 1").collect()))


def test_one_row_of_each_group_of_copies_stays(spark, docs):
    kept = corpus_pipeline.one_of_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    texts = [row.text for row in kept.collect()]
    assert sum((text or "").startswith(TEXTS[1]) for text in texts) == 1
    assert len(texts) == docs.count() - 3


def test_repeated_passages_go_and_lengths_follow(spark, docs):
    left = corpus_pipeline.without_repeated_passages(spark, docs.filter("doc_id in (2, 3, 4, 6, 7)"), "")
    assert left.columns == docs.columns
    rows = _by_id(left)
    assert PASSAGE not in rows[2].text and rows[2].text.startswith(TEXTS[2][:100]) and rows[2].n_chars == len(rows[2].text)
    assert rows[4].text == TEXTS[4] and rows[6].text is None


def test_secrets_are_replaced(spark, docs):
    rows = _by_id(corpus_pipeline.without_secrets(spark, docs, ""))
    assert "hunter2" not in rows[4].text and "<secret>" in rows[4].text
    assert all(rows[i].text == TEXTS[i] for i in TEXTS if i != 4)


def test_packing_places_all_tokens(spark, docs):
    rows = corpus_pipeline.training_sequences(spark, docs.filter("doc_id is not null"), "").collect()
    assert {r.doc_id for r in rows} == {*TEXTS, 20, 21}
    assert all(r.offset + r.length <= 4096 for r in rows)


def test_all_stages_run_in_turn(spark, docs, tmp_path):
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert {2, 3, 4, 9} <= packed and len(packed & {1, 20, None}) >= 1 and not packed & {5, 6, 7, 8, 21}
    docs.limit(0).write.parquet(os.path.join(tmp_path, "empty", "documents.parquet"))
    assert corpus_pipeline.run(spark, os.path.join(tmp_path, "empty")).count() == 0
