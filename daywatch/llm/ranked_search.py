"""Find the documents that match each item of a query table best, by a whole-number form of BM25.

Documents are first reduced to the query terms they hold. Each task then
arranges its documents, for one item after another, in a tree: a document's
terms of that item, the rarest first, are the path to its leaf, so documents
with the same terms share it. Every node knows the largest count of each term
and the smallest length measure below it, which bound every score below it. The
tree is searched depth first, the more promising branch first, and branches
that can't reach the best documents found so far are left out. No document is
lost: a bound is never less than a score.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daywatch.llm.words import ALPHANUMERIC, Texts, as_list_array, distinct, find_words, text_slices
from daywatch.sources.paths import materialize

BEST = 50
# Items searched for at a time; their terms and best documents are held by every Python process.
BLOCK_ITEMS = 2_000
# Documents scored together at the end of a path.
LEAF_DOCS = 32
# A document without a doc_id counts as the last one among equal scores.
NO_ID = (1 << 63) - 1

VECTOR_TYPE = "struct<n:bigint,terms:array<int>,times:array<int>>"
FOUND_TYPE = "item int, doc_id bigint, score bigint"


def term_hashes(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct terms of one text."""
    parts = text_slices(pa.array([text], pa.string()))
    return distinct(np.concatenate([find_words(part, ALPHANUMERIC, ignore_case=True).hashes for part in parts]))


def _restricted(texts: Texts, known: np.ndarray) -> pa.StructArray:
    """Length of each text in terms, and which of the ``known`` terms it holds how often."""
    words = find_words(texts, ALPHANUMERIC, ignore_case=True)
    place = np.minimum(np.searchsorted(known, words.hashes), max(len(known) - 1, 0))
    held = np.flatnonzero(known[place] == words.hashes) if len(known) else np.empty(0, np.int64)
    lengths = np.diff(words.offsets)
    row = np.repeat(np.arange(len(texts)), lengths)[held]
    keys = np.sort((row << 32) | place[held])
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    times, keys = np.diff(np.append(first, len(keys))), keys[first]
    kinds = np.bincount(keys >> 32, minlength=len(texts))
    columns = [
        pa.array(lengths, pa.int64()),
        as_list_array(keys & 0xFFFFFFFF, kinds, pa.int32()),
        as_list_array(times, kinds, pa.int32()),
    ]
    return pa.StructArray.from_arrays(columns, ["n", "terms", "times"])


def term_vectors(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """``doc_id, n, terms, times`` for each document: its length, and the counts of the ``known`` terms in it."""

    @F.arrow_udf(VECTOR_TYPE)
    def vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                yield _restricted(texts, known)

    return docs.select("doc_id", vectors("text").alias("v")).select("doc_id", "v.*")


def term_weight(documents: int, holding: int) -> int:
    """Weight of a term that ``holding`` of all ``documents`` with terms hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _scores(weights: np.ndarray, times: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """Sum over terms (rows) of each column's weighted counts; a larger count or a smaller measure never lowers it."""
    times = times.astype(np.int64)
    return weights @ ((1_000_000_000 * times) // (1000 * times + 20 * measure))


class Best:
    """The best documents for one item so far, by falling score and then rising doc_id."""

    def __init__(self, size: int):
        self.size, self.least = size, 1
        self.scores, self.doc_ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, doc_ids = np.append(self.scores, scores[good]), np.append(self.doc_ids, doc_ids[good])
            order = np.lexsort((doc_ids, -scores))[: self.size]
            self.scores, self.doc_ids = scores[order], doc_ids[order]
            if len(order) == self.size:
                self.least = int(self.scores[-1])


class TermTree:
    """Documents by their terms of one item, with bounds on the scores of every branch.

    ``times`` holds the count of each term, the rarest first, in each document.
    """

    def __init__(self, weights: np.ndarray, times: np.ndarray, measure: np.ndarray, doc_ids: np.ndarray):
        # A document's path as a number: its rarest term is the highest bit.
        path = np.zeros(times.shape[1], dtype=np.uint64 if len(times) <= 64 else object)
        for row in times:
            path = (path << 1) | (row > 0).astype(path.dtype)
        order = np.argsort(path, kind="stable")
        self.weights, self.doc_ids = weights, doc_ids[order]
        self.times, self.measure = times[:, order], measure[order]
        paths = path[order].tolist()

        # Nodes as (first leaf, end, lower branch, higher branch); leaves are stretches of documents.
        self.starts: list[int] = []
        self.nodes: list[tuple[int, int, int, int]] = []
        self.root = self._grow(paths)
        most = np.maximum.reduceat(self.times, self.starts, axis=1)
        least = np.minimum.reduceat(self.measure, self.starts)
        node_most = np.empty((len(times), len(self.nodes)), dtype=times.dtype)
        node_least = np.empty(len(self.nodes), dtype=np.int64)
        for i, (leaf, _, low, high) in enumerate(self.nodes):
            if low < 0:
                node_most[:, i], node_least[i] = most[:, leaf], least[leaf]
            else:
                np.maximum(node_most[:, low], node_most[:, high], out=node_most[:, i])
                node_least[i] = min(node_least[low], node_least[high])
        self.bounds = _scores(weights, node_most, node_least).tolist()
        self.starts.append(len(paths))

    def _grow(self, paths: list[int]) -> int:
        """Make the nodes, branches before what they branch from; returns the topmost."""
        # Each entry is a stretch to split, or None to join the last two nodes made.
        todo: list[tuple[int, int] | None] = [(0, len(paths))]
        made: list[int] = []
        while todo:
            part = todo.pop()
            if part is None:
                high, low = made.pop(), made.pop()
                self.nodes.append((self.nodes[low][0], self.nodes[high][1], low, high))
            elif part[1] - part[0] <= LEAF_DOCS or paths[part[0]] == paths[part[1] - 1]:
                self.starts.append(part[0])
                self.nodes.append((len(self.starts) - 1, len(self.starts), -1, -1))
            else:
                first, end = part
                # The rarest term that some of these documents have and others don't.
                bit = (paths[first] ^ paths[end - 1]).bit_length() - 1
                cut = bisect_left(paths, (paths[end - 1] >> bit) << bit, first, end)
                todo += [None, (cut, end), (first, cut)]
                continue
            made.append(len(self.nodes) - 1)
        return made[0]

    def search(self, best: Best) -> None:
        """Add to ``best`` all documents that belong there."""
        todo = [self.root]
        while todo:
            node = todo.pop()
            if self.bounds[node] < best.least:
                continue
            leaf, end, low, high = self.nodes[node]
            if low >= 0:
                todo += (low, high) if self.bounds[high] >= self.bounds[low] else (high, low)
                continue
            here = slice(self.starts[leaf], self.starts[end])
            best.add(_scores(self.weights, self.times[:, here], self.measure[here]), self.doc_ids[here])


def _search_batch(batch: pa.RecordBatch, items: list[tuple[np.ndarray, np.ndarray]], best: list[Best], all_terms: int) -> None:
    """Search the documents of one batch of ``doc_id, measure, terms, times`` for all items."""
    doc_ids, measure = batch.column(0).to_numpy(), batch.column(1).to_numpy()
    terms, times = np.asarray(batch.column(2).flatten()), np.asarray(batch.column(3).flatten())
    rows = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(batch.column(2).offsets)))
    order = np.argsort(terms, kind="stable")
    terms, times, rows = terms[order], times[order], rows[order]
    ends = np.searchsorted(terms, np.arange(all_terms + 1))
    column = np.empty(batch.num_rows, dtype=np.int64)
    for (mine, weights), found in zip(items, best):
        held = [(i, slice(ends[t], ends[t + 1])) for i, t in enumerate(mine.tolist()) if ends[t] < ends[t + 1]]
        if not held:
            continue
        holders = np.zeros(batch.num_rows, dtype=bool)
        for _, part in held:
            holders[rows[part]] = True
        holders = np.flatnonzero(holders)
        column[holders] = np.arange(len(holders))
        table = np.zeros((len(held), len(holders)), dtype=np.int32)
        for i, (_, part) in enumerate(held):
            table[i, column[rows[part]]] = times[part]
        TermTree(weights[[i for i, _ in held]], table, measure[holders], doc_ids[holders]).search(found)


def _search_block(docs: DataFrame, items: list[tuple[int, np.ndarray]], best: int) -> DataFrame:
    """``item, doc_id, score``: the best documents for each of ``items``, numbers with their term hashes."""
    known = distinct(np.concatenate([hashes for _, hashes in items]))
    vectors = materialize(term_vectors(docs, known), "term-vectors")
    total = vectors.where("n > 0").agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    # At most one row for each query term of the block comes to the driver.
    holding = {r.term: r.n for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    weight = np.array([term_weight(total.docs, holding.get(t, 0)) for t in range(len(known))], dtype=np.int64)
    rarest = np.array([holding.get(t, 0) for t in range(len(known))])
    wanted = []
    for _, hashes in items:
        terms = np.searchsorted(known, hashes)
        terms = terms[np.lexsort((terms, rarest[terms]))]
        wanted.append((terms, weight[terms]))
    numbers = [number for number, _ in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(best) for _ in wanted]
        for batch in batches:
            _search_batch(batch, wanted, found, len(known))
        for number, mine in zip(numbers, found):
            columns = [pa.array(np.full(len(mine.scores), number), pa.int32()), pa.array(mine.doc_ids), pa.array(mine.scores)]
            yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    # Half the usual measure is a length of its own; the other half grows with the document.
    measure = F.expr(f"50 + (50 * n * {total.docs}L) div {max(total.terms or 0, 1)}L")
    rows = vectors.where(F.size("terms") > 0).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), measure.alias("m"), "terms", "times")
    return rows.mapInArrow(search, FOUND_TYPE)


def search(docs: DataFrame, queries: DataFrame, best: int = BEST, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``best`` documents of ``docs(doc_id, text)`` for each ``queries(item_id, text)``.

    Terms are runs of ASCII letters and digits and of all characters beyond
    ASCII, without regard to the case of A-Z. A term counts once for an item
    and more the rarer it is; its count in a document is damped by the
    document's length. Only scores above 0 rank, equal ones by doc_id with
    rows without one last; each row of ``docs`` ranks on its own. Rows of one
    item_id, null included, are one item with the terms of all its texts. Null
    and empty texts have no terms. Both tables may have further columns, which
    are left out.
    """
    spark = docs.sparkSession
    # The queries are a given set, brought to the driver in blocks.
    texts = materialize(queries.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text")), "queries")
    texts = texts.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(max(1, -(-texts.count() // block_items)))))
    blocks = [r.block for r in texts.select("block").distinct().orderBy("block").collect()]
    out = None
    for block in blocks:
        rows = texts.where(F.col("block") == block).select("item_id", "text").collect()
        items = [(i, hashes) for i, r in enumerate(rows) if len(hashes := term_hashes(r.text))]
        if not items:
            continue
        found = _search_block(docs, items, best)
        each = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(each)).where(F.col("rank") <= best)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item int, item_id {queries.schema['item_id'].dataType.simpleString()}")
        found = found.join(F.broadcast(names), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
        out = found if out is None else out.unionByName(found)
    if out is None:
        return texts.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return out
