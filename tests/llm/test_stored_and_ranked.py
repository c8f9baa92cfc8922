"""Token files, ranked search and whitening against plain versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from daywatch.llm import bpe, ranked_search, token_files, whitening

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def made_up_texts(rng: random.Random) -> list[str | None]:
    words = "the of And sea Étang 東京 rare1 rare2 x y a1 ship,sail".split() + [f"w{i}" for i in range(90)]
    texts = [" ".join(rng.choice(words[: rng.choice([6, 12, 102])]) for _ in range(rng.choice([1, 5, 40, 300]))) for _ in range(120)]
    return [*texts, None, "", " \n ", "x" * 40_000, "the sea " * 3000, texts[5], texts[5], "é" * 99, "<|endoftext|>"]


# --- token files ---


@pytest.mark.parametrize("least", [2, 4])
def test_compressed_ids_expand_to_themselves(least):
    rng = np.random.default_rng(7)
    for kinds in [1, 2, 5, 60] * 20:
        ids = rng.integers(0, kinds, rng.integers(1, 500))
        starts = np.unique(np.append(0, rng.integers(0, len(ids), 4)))
        grammar, symbols, places = token_files.compress(ids, starts, least)
        assert grammar.expand_all(symbols).tolist() == grammar.expand(symbols).tolist() == ids.tolist()
        ends, symbol_ends = np.append(starts[1:], len(ids)), np.append(places[1:], len(symbols))
        for a, b, c, d in zip(starts, ends, places, symbol_ends):
            assert grammar.expand(symbols[c:d]).tolist() == ids[a:b].tolist()
        assert grammar.sizes(np.arange(grammar.first, grammar.first + len(grammar.left))).tolist() == grammar.length.tolist()


def test_repeats_are_compressed():
    ids = np.tile(np.arange(50), 400)
    grammar, symbols, _ = token_files.compress(ids, np.array([0]))
    assert len(symbols) + 3 * len(grammar.left) < len(ids) / 20


@pytest.mark.parametrize("block_tokens", [1 << 20, 700])
def test_token_files_hold_every_document(spark, scratch_dir, block_tokens):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, definition = Tokenizer.from_file(path), bpe.read_tokenizer(path)
    texts = made_up_texts(random.Random(2))
    rows = [(len(texts) - i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (None, "no id", 0), (3, "again", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int").repartition(5)
    out = os.path.join(scratch_dir, f"token-files-{block_tokens}")
    token_files.write_token_files(docs, out, definition, block_tokens=block_tokens)
    blocks = token_files.read_blocks(spark, out)
    read = token_files.documents(blocks)
    got = token_files.add_starts(read, blocks).orderBy("start").collect()

    want = {}
    for doc_id, text, _ in rows:
        want.setdefault(doc_id, []).append([*library.encode(text or "", add_special_tokens=False).ids, token_files.END_ID])
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    start = 0
    for r in got:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        want[r.doc_id].remove(ids)
        assert (r.start, r.n_tokens) == (start, len(ids))
        start += len(ids)

    # Any stretch of a document is read without the rest of it.
    by_place = {(r.shard, r.block, r.place): np.frombuffer(r.ids, dtype="<u4") for r in read.collect()}
    for block in blocks.collect():
        places = np.cumsum(block.sizes) - block.sizes
        for i, place in enumerate(places.tolist()):
            ids = by_place[block.shard, block.block, place]
            for first in {0, len(ids) // 2, len(ids) - 1}:
                n = min(37, len(ids) - first)
                assert token_files.read_tokens(block.asDict(), i, first, n).tolist() == ids[first : first + n].tolist()


def test_no_documents_give_no_blocks(spark, scratch_dir):
    definition = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out = os.path.join(scratch_dir, "no-token-files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), out, definition)
    blocks = token_files.read_blocks(spark, out)
    assert blocks.count() == token_files.add_starts(token_files.documents(blocks), blocks).count() == 0


# --- ranked search ---


def terms_of(text: str | None) -> list[str]:
    return TERMS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain_ranking(docs, items, best):
    words = [(i, Counter(terms_of(t))) for i, t in docs]
    held = [c for _, c in words if c]
    n_docs, all_terms = len(held), sum(map(Counter.total, held))
    out = {}
    for item, terms in items.items():
        scores = []
        for doc_id, counts in words:
            measure = 50 + 50 * counts.total() * n_docs // all_terms
            score = 0
            for term in terms & counts.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for c in held) + 1)))
                score += weight * (1_000_000_000 * counts[term] // (1000 * counts[term] + 20 * measure))
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out[item] = [(None if none else i, -s) for s, none, i in sorted(scores)[:best]]
    return out


@pytest.mark.parametrize("block_items, best", [(2_000, 5), (2, 50)])
def test_ranking_equals_scores_of_all_documents(spark, monkeypatch, block_items, best):
    monkeypatch.setattr(ranked_search, "LEAF_DOCS", 2)
    texts = made_up_texts(random.Random(4))
    docs = [*enumerate(texts), (5, texts[5]), (None, "the rare1"), (None, None)]
    long_item = " ".join(f"W{i}" for i in range(90)) + " sea ÉTANG"
    queries = [(1, "Rare1 rare2, the the THE"), (2, long_item), (3, None), (4, "nowhere"), (5, "東京"), (5, "sea"), (None, "x y")]
    found = ranked_search.search(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(3),
        spark.createDataFrame(queries, "item_id bigint, text string"),
        best,
        block_items,
    )
    items = {}
    for item, text in queries:
        items.setdefault(item, set()).update(terms_of(text))
    want = plain_ranking(docs, items, best)
    got = {item: [] for item in items}
    for r in sorted(found.collect(), key=lambda r: r["rank"]):
        got[r.item_id].append((r.doc_id, r.score))
        assert r["rank"] == len(got[r.item_id])
    assert got == want and not got[3] and not got[4] and got[2]


def test_search_without_documents_or_terms_finds_nothing(spark):
    docs, queries = (spark.createDataFrame([(1, "sea")], f"{name} bigint, text string") for name in ("doc_id", "item_id"))
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0
    assert ranked_search.search(docs, queries.withColumn("text", F.lit("?"))).count() == 0


# --- whitening ---


@pytest.mark.parametrize("high", [1, 300, 1 << 40])
def test_counted_cross_products_are_exact(high):
    rng = np.random.default_rng(3)
    values = rng.integers(-high, high, (130, 5))
    sums, products = whitening.scatter(values)
    exact = values.astype(object)
    assert sums.tolist() == exact.sum(axis=0).tolist() and products.tolist() == (exact.T @ exact).tolist()


def test_whitened_vectors_have_the_identity_as_covariance(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0], [-0.0] * 6]
    rows = [(i, v, "own") for i, v in enumerate([*vectors, *odd, vectors[0], vectors[0]])]
    got = {r.id: r.white for r in whitening.whiten(spark.createDataFrame(rows, "id int, embedding array<double>, white string")).collect()}

    kept = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()}
    learnt = np.unique(np.array(list(kept.values())), axis=0)
    n, sums = len(learnt), learnt.sum(axis=0)
    variances = np.linalg.eigvalsh(np.cov(learnt.T, bias=True))[::-1]
    assert got.keys() == kept.keys()
    for i, x in kept.items():
        assert got[i].n == n and int(got[i].deviation) == sum(int(d) ** 2 for d in n * x - sums)
        assert np.allclose(got[i].explained, (variances / variances.sum())[:4]) and got[i].identity_error < 1e-9
    first = {tuple(x): got[i].whitened for i, x in kept.items()}
    white = np.array([first[tuple(x)] for x in learnt])
    assert np.allclose(white.T @ white / n, np.eye(4)) and np.allclose(white.mean(axis=0), 0)


def test_vectors_without_variance_leave_no_row(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "id int, embedding array<float>")
    assert whitening.whiten(same).count() == whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i]) for i in range(9)], "id int, embedding array<float>")
    assert {len(r.white.whitened) for r in whitening.whiten(line).collect()} == {1}
