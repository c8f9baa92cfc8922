"""Sharding, chat formatting and URL rules on small made-up tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from daywatch.llm import bpe, chat, sharding, url_filter
from daywatch.llm.url_filter import Rule


def test_shards_hold_every_row_once(spark, scratch_dir):
    rows = [(i % 900, f"text {i}", "own") for i in range(1000)] + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string")
    path = os.path.join(scratch_dir, "shards")
    sharding.write_shards(docs, path, sharding.shard_tree(24))
    got = sharding.add_slots(sharding.read_shards(spark, path, docs.schema)).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.text) for r in got if r.doc_id is not None) == sorted((False, a, b) for a, b, _ in rows[:1000])
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(got) == 1003 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    empty = os.path.join(scratch_dir, "no-shards")
    sharding.write_shards(docs.limit(0), empty, sharding.shard_tree(3))
    assert sharding.add_slots(sharding.read_shards(spark, empty, docs.schema)).count() == 0


def test_weights_move_keys_only_where_they_change(spark):
    tree = sharding.shard_tree(24)
    heavier = [sharding.Leaf(x.region, x.rack, x.shard, 3.0 if x.shard == 5 else 1.0) for x in tree]
    keys = spark.range(20_000)
    trees = {"old": tree, "grown": sharding.shard_tree(25), "heavier": heavier}
    rows = keys.select(*[sharding.shard_of(F.col("id"), t).alias(n) for n, t in trees.items()]).collect()
    assert {r.grown for r in rows if r.grown != r.old} == {24}
    assert abs(sum(r.grown == 24 for r in rows) - 800) < 120
    counts = [sum(r.old == s for r in rows) for s in range(24)]
    assert min(counts) > 700 and max(counts) < 970
    # Inside the region of the heavier shard keys only move to it; other regions only lose keys.
    regions = {x.shard: x.region for x in tree}
    assert all(regions[r.heavier] == "region0" for r in rows if r.heavier != r.old)


def test_ranks_follow_a_long_chain_of_links(spark):
    # Made-up hosts: each links to the next one, the last is blocked.
    links = [(f"h{i}.test", f"h{i + 1}.test", 1) for i in range(20)] + [("h3.test", "side.test", 3), ("side.test", "h3.test", 1)]
    seeds = [("h20.test", 0.0, 1.0), ("h0.test", 1.0, 0.0)]
    got = url_filter.propagate(
        spark.createDataFrame(links, "src string, dst string, n long"), spark.createDataFrame(seeds, "host string, trust double, distrust double")
    )
    got = {r.host: (r.trust, r.distrust) for r in got.collect()}

    def plain(edges, start):
        ranks = dict(start)
        for _ in range(300):
            new = {host: rank * 0.15 for host, rank in start.items()}
            for src, dst, n in edges:
                share = n / sum(m for s, _, m in edges if s == src)
                new[dst] = new.get(dst, 0) + 0.85 * share * ranks.get(src, 0)
            ranks = new
        return ranks

    trust, distrust = plain(links, {"h0.test": 1.0}), plain([(b, a, n) for a, b, n in links], {"h20.test": 1.0})
    assert got.keys() == trust.keys() | distrust.keys()
    for host, ranks in got.items():
        assert abs(ranks[0] - trust.get(host, 0)) < 1e-4 and abs(ranks[1] - distrust.get(host, 0)) < 1e-4
    assert got["h1.test"][1] > 0


def test_chat_turns_and_loss_are_read_back(spark):
    # Made-up turns, some with control strings of chat templates inside.
    rows = [
        (1, 1, "assistant", "<|end|> <\\|end|> </s> [\\\\INST] é<"), (1, 0, "user", "hi"), (1, 2, "assistant", "|x"),
        (2, 0, None, None), (3, 0, "assistant", ""), (3, 0, "assistant", ""), (None, 0, "user", "lost"),
    ]
    talks = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    tokenizer = bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out = chat.format_conversations(talks, tokenizer)
    out = out.select("*", chat.turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.conv_id: r for r in out.collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", "hi"), ("assistant", rows[0][3]), ("assistant", "|x")]
    assert got[1].loss == rows[0][3] + "|x" and len(got[1].loss_mask) == len(got[1].input_ids)
    assert [tuple(t) for t in got[2].turns] == [("", "")] and got[2].loss == ""
    assert len(got[3].turns) == 2 and len(got) == 4
    assert chat.format_conversations(talks.limit(0), tokenizer).count() == 0


def test_url_parts_rules_and_links(spark):
    link = '<a href="http://bad.test/x"> <a href=//Good.test> <a href="/own">'
    rows = [
        (1, "https://WWW.Good.test/ok/1?q", None), (2, "http://bad.test/no", ""), (3, "http://linker.test", '<a href="http://bad.test/x">'),
        (4, None, link), (5, "no address", None), (6, "http://far.test/a#b", ""), (7, "http://good.test/ok/", '<a HREF = "https://friend.test">'),
        (8, "http://friend.test/", None), (9, "http://bad.test/no/but", None), (9, "http://bad.test/no/but", None),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    rules = [Rule("good.test", "/ok", True), Rule("bad.test", "/no", False), Rule("bad.test", "/no/but", True)]
    got = {r.page_id: r for r in url_filter.filter_urls(pages, rules).collect()}
    assert (got[1].host, got[1].path, got[1].rule, got[1].verdict) == ("www.good.test", "/ok/1", "good.test/ok", "allow")
    assert (got[2].rule, got[2].verdict, got[9].rule, got[9].verdict) == ("bad.test/no", "block", "bad.test/no/but", "allow")
    assert (got[3].path, got[3].rule, got[3].verdict) == ("", None, "block")  # links to a blocked host
    assert [(got[i].host, got[i].path, got[i].verdict) for i in (4, 5)] == [("", "", "allow")] * 2
    assert (got[6].path, got[6].verdict, got[8].verdict) == ("/a", "allow", "allow")
    assert url_filter.filter_urls(pages, rules).count() == len(rows)
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0
