"""Every stage of the pipeline, and all of them in a row, on made-up documents that include odd ones."""

from __future__ import annotations

import os
import random
import uuid

import pytest

import corpus_pipeline

NAMES = ["doc_id", "text", "lang", "source", "n_chars", "found", "_row"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, found string, _row int"
WORDS = [f"{a}{b}" for a in ("sea", "wind", "boat", "sail", "port", "storm") for b in ("", "s", "ing", "ed", "er", "ly", "man", "side")]


def prose(seed: int, words: int = 90) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def base(spark, scratch_dir):
    """A folder of tables: 40 good documents, and others that the stages drop or change."""
    passage = prose(1000, 30)
    texts = {i: prose(i) for i in range(40)}
    texts |= {
        50: prose(3) + " once more",  # near copy of 3
        51: prose(51) + " " + passage,
        52: prose(52) + " password=hunter2secret9 " + prose(53, 20),  # made-up credential
        53: None,
        54: "",
        55: "too short",
        56: " ".join(["again and again"] * 40),
    }
    rows = [(i, t, "en", "own", len(t or ""), "mine", i) for i, t in texts.items()]
    rows += [rows[5], rows[5], (None, prose(60), None, None, None, None, None)]
    folder = os.path.join(scratch_dir, f"pipeline-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(i, 1, 0) for i in (*range(40), 50, 51, 52)] + [(55, 0, 0), (56, 0, 1), (999, 1, None), (54, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def docs(spark, base):
    return spark.read.parquet(f"{base}/documents.parquet")


def ids(df) -> list:
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_poor_documents_go(spark, base, docs):
    kept = corpus_pipeline.reject_poor_documents(spark, docs, base)
    assert kept.columns == NAMES
    # The text without an id has pairs of words that no trusted text has.
    assert ids(kept) == sorted([*range(40), 5, 5, 50, 51, 52])


def test_one_of_each_group_of_copies_stays(spark, base, docs):
    kept = corpus_pipeline.keep_one_near_copy(spark, docs, base)
    assert kept.columns == NAMES
    assert ids(kept) == [*range(40), 51, 52, 53, 54, 55, 56, None]


def test_documents_with_benchmark_passages_go(spark, base, docs):
    kept = corpus_pipeline.remove_benchmark_passages(spark, docs, base)
    assert kept.columns == NAMES and sorted(set(ids(docs)) - set(ids(kept))) == [51] and kept.count() == docs.count() - 1


def test_only_secrets_are_masked(spark, base, docs):
    masked = corpus_pipeline.mask_secrets(spark, docs, base)
    before = sorted(map(tuple, docs.collect()), key=repr)
    after = sorted(map(tuple, masked.collect()), key=repr)
    changed = [(a, b) for a, b in zip(before, after) if a[1] != b[1]]
    assert masked.columns == NAMES and len(changed) == 1
    (_, old, *_), (doc_id, new, _, _, n_chars, *_) = changed[0]
    assert doc_id == 52 and new == old.replace("password=hunter2secret9", "[secret]") and n_chars == len(new)


def test_every_row_is_encoded(spark, base, docs):
    rows = corpus_pipeline.encode_documents(spark, docs, base).collect()
    assert len(rows) == docs.count()
    assert all(r.n_tokens == len(r.input_ids) and r.decoded for r in rows)
    assert {r.n_tokens for r in rows if r.doc_id in (53, 54)} == {0}


def test_all_stages_in_a_row(spark, base):
    rows = corpus_pipeline.run(spark, base)
    assert ids(rows) == [*range(40), 52]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_no_documents_give_none(spark, base, docs, stage):
    assert stage(spark, docs.limit(0), base).count() == 0
