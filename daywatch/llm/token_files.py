"""Store the token ids of documents in compressed files that can be read from any point.

Documents are ordered by id and cut into blocks of about ``BLOCK_TOKENS`` ids.
Each block is compressed with a grammar of its own: the most frequent pairs of
neighbouring symbols are replaced by new symbols, over and over, until no pair
is frequent any more. No pair reaches over the end of a document. The block
keeps the two parts of each new symbol and the number of ids it stands for, so
a reader finds the symbols that cover any stretch of a document and expands
only those.

A written table has one row for each block: ``shard, block``, the grammar
``first, left, right, length``, the text ``symbols`` and, for each document,
``doc_ids``, the place of its first symbol ``places`` and its number of ids
``sizes``. Shards and their blocks are in the order of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daywatch.llm.bpe import FragmentEncoder
from daywatch.llm.words import pick_lists, text_slices

# Ids in a block, but for a longer document, which makes one of its own.
BLOCK_TOKENS = 1 << 20
# Uses from which a pair gets a symbol; a new symbol costs three numbers.
LEAST_USES = 4
# The last round is the one that shortens a block by less than one symbol in so many.
LEAST_GAIN = 50
# Stands after every document.
END_ID = 2

BLOCK_TYPE = (
    "shard int, block int, first int, left array<int>, right array<int>, length array<int>, symbols array<int>, "
    "doc_ids array<bigint>, places array<int>, sizes array<int>"
)


@dataclass
class Grammar:
    """Symbols below ``first`` are token ids; ``first + i`` stands for ``left[i], right[i]``, together ``length[i]`` ids."""

    first: int
    left: np.ndarray
    right: np.ndarray
    length: np.ndarray

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        out = np.ones(len(symbols), dtype=np.int64)
        rule = symbols >= self.first
        out[rule] = self.length[symbols[rule] - self.first]
        return out

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The token ids of some symbols."""
        while (rule := symbols >= self.first).any():
            at = np.arange(len(symbols)) + np.cumsum(rule) - rule
            out = np.empty(len(symbols) + int(rule.sum()), dtype=symbols.dtype)
            out[at] = symbols
            which = symbols[rule] - self.first
            out[at[rule]], out[at[rule] + 1] = self.left[which], self.right[which]
            symbols = out
        return symbols

    def expand_all(self, symbols: np.ndarray) -> np.ndarray:
        """Like ``expand``, for a whole block: each rule is expanded once and its ids are copied into place."""
        tokens = np.arange(self.first, dtype=np.int32)
        rules = self.expand(np.stack([self.left, self.right], axis=1).ravel())
        starts = np.concatenate([np.arange(self.first), self.first + np.cumsum(self.length) - self.length])
        return pick_lists(np.concatenate([tokens, rules]).astype(np.int32), starts[symbols], self.sizes(symbols))


def _choose(rank: np.ndarray) -> np.ndarray:
    """Places whose pair is replaced: where no neighbouring, overlapping pair has a higher rank.

    In a run of one repeated symbol the pairs overlap with their like, and every second one is taken.
    """
    chosen = rank > 0
    chosen[1:] &= rank[1:] > rank[:-1]
    highest = np.ones(len(rank), dtype=bool)
    highest[:-1] = rank[:-1] >= rank[1:]
    chosen &= highest
    like = np.flatnonzero((rank[1:] == rank[:-1]) & (rank[1:] > 0)) + 1
    if len(like):
        fresh = np.append(True, np.diff(like) > 1)
        begin = like[fresh][np.cumsum(fresh) - 1] - 1
        chosen[like] = chosen[begin] & ((like - begin) % 2 == 0) & highest[like]
    return chosen


def compress(ids: np.ndarray, starts: np.ndarray, least: int = LEAST_USES) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """A grammar for the ids of some documents, their symbols, and the place of each document's first symbol.

    ``starts`` holds each document's first place in ``ids``; no document is empty.
    """
    first = int(ids.max(initial=0)) + 1
    symbols = ids.astype(np.uint64)
    last = np.zeros(len(ids), dtype=bool)
    last[np.append(starts[1:], len(ids)) - 1] = True
    place_bits = np.uint64(len(ids).bit_length())
    bits = np.uint64((64 - int(place_bits)) // 2)
    left, right, length = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.ones(first, dtype=np.int64)
    while len(symbols) > 1:
        # Sorted by pair and place, equal pairs stand together with all their places.
        keys = (((symbols[:-1] << bits) | symbols[1:]) << place_bits) | np.arange(len(symbols) - 1, dtype=np.uint64)
        keys = keys[~last[:-1]]
        keys.sort()
        pairs, at = keys >> place_bits, (keys & ((np.uint64(1) << place_bits) - np.uint64(1))).view(np.int64)
        group = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
        uses = np.diff(np.append(group, len(pairs)))
        frequent = np.flatnonzero(uses >= least)
        if not len(frequent):
            break
        at = at[np.repeat(uses >= least, uses)]
        pairs, uses = pairs[group[frequent]], uses[frequent]
        ranks = np.empty(len(frequent), dtype=np.int32)
        ranks[np.argsort(uses, kind="stable")] = np.arange(1, len(frequent) + 1)
        rank = np.zeros(len(symbols), dtype=np.int32)
        rank[at] = np.repeat(ranks, uses)
        chosen = _choose(rank)[at]
        times = np.add.reduceat(chosen, np.cumsum(uses) - uses, dtype=np.int64)
        taken = np.flatnonzero(times >= least)[: (1 << int(bits)) - len(length)]
        if not len(taken):
            break
        name = np.zeros(len(frequent), dtype=np.uint64)
        name[taken] = len(length) + np.arange(len(taken))
        name = np.repeat(name, uses)
        replaced = chosen & (name > 0)
        a, b = pairs[taken] >> bits, pairs[taken] & ((np.uint64(1) << bits) - np.uint64(1))
        left.append(a.astype(np.int64))
        right.append(b.astype(np.int64))
        length = np.append(length, length[left[-1]] + length[right[-1]])
        at = at[replaced]
        symbols[at], last[at] = name[replaced], last[at + 1]
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        symbols, last = symbols[keep], last[keep]
        if len(at) * LEAST_GAIN < len(symbols):
            break
    grammar = Grammar(first, np.concatenate(left), np.concatenate(right), length[first:])
    return grammar, symbols.astype(np.int64), np.append(0, np.flatnonzero(last)[:-1] + 1)[: len(starts)]


@lru_cache(maxsize=1)
def _encoder(definition: str) -> FragmentEncoder:
    return FragmentEncoder(definition)


def _block(shard: int, number: int, doc_ids: list[pa.Array], ids: list[np.ndarray], sizes: list[np.ndarray]) -> pa.RecordBatch:
    size = np.concatenate(sizes)
    grammar, symbols, places = compress(np.concatenate(ids), np.cumsum(size) - size)
    numbers = [grammar.left, grammar.right, grammar.length, symbols]
    columns = [pa.array([x], pa.int32()) for x in (shard, number, grammar.first)]
    columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, pa.int32())) for x in numbers]
    columns.append(pa.ListArray.from_arrays(pa.array([0, len(size)], pa.int32()), pa.concat_arrays(doc_ids)))
    columns += [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x, pa.int32())) for x in (places, size)]
    return pa.RecordBatch.from_arrays(columns, [part.split()[0] for part in BLOCK_TYPE.split(", ")])


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Encode ``docs(doc_id, text)`` and write their ids, each with ``end_id`` after it, as a table of blocks.

    Rows are ordered by doc_id, those without one first, and rows of one
    doc_id by their text. Null and empty texts have the end id alone. Other
    columns are left out; an empty table gives a table without blocks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, number = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        held: tuple[list, list, list] = ([], [], [])
        n = 0
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column(1)):
                encoded = encoder.encode(texts)
                sizes = np.diff(np.asarray(encoded.offsets)).astype(np.int64) + 1
                ends = np.cumsum(sizes)
                ids = np.full(int(ends[-1]), end_id, dtype=np.int32)
                inside = np.ones(len(ids), dtype=bool)
                inside[ends - 1] = False
                ids[inside] = np.asarray(encoded.values)
                done = 0
                while done < len(sizes):
                    # Up to the document that fills the block.
                    before = int(ends[done - 1]) if done else 0
                    upto = min(len(sizes), int(np.searchsorted(ends, before + block_tokens - n)) + 1)
                    for part, new in zip(held, (batch.column(0).slice(row + done, upto - done), ids[before : ends[upto - 1]], sizes[done:upto])):
                        part.append(new)
                    n += int(ends[upto - 1]) - before
                    done = upto
                    if n >= block_tokens:
                        yield _block(shard, number, *held)
                        held, n, number = ([], [], []), 0, number + 1
                row += len(sizes)
        if n:
            yield _block(shard, number, *held)

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("same_id"))
    ordered = rows.repartitionByRange("doc_id", "same_id").sortWithinPartitions("doc_id", "same_id")
    ordered.select("doc_id", "text").mapInArrow(blocks, BLOCK_TYPE).write.parquet(path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of written token files."""
    return spark.read.schema(BLOCK_TYPE).parquet(path)


def documents(blocks: DataFrame) -> DataFrame:
    """``doc_id, ids, n_tokens, shard, block, place`` for every document of some blocks.

    ``ids`` are its token ids as little-endian 32-bit integers, ``place`` counts the ids before it in its block.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                grammar, symbols = _grammar(row)
                ids = grammar.expand_all(symbols).astype("<i4")
                sizes = _numbers(row["sizes"])
                ends = np.append(0, np.cumsum(sizes) * 4).astype(np.int64)
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids)])
                same = [pa.array(np.full(len(sizes), row[c].as_py()), pa.int32()) for c in ("shard", "block")]
                yield pa.RecordBatch.from_arrays(
                    [row["doc_ids"].values, texts.cast(pa.binary()), pa.array(sizes, pa.int64()), *same, pa.array(ends[:-1] // 4, pa.int64())],
                    ["doc_id", "ids", "n_tokens", "shard", "block", "place"],
                )

    return blocks.mapInArrow(decode, "doc_id bigint, ids binary, n_tokens bigint, shard int, block int, place bigint")


def _numbers(values: pa.ListScalar) -> np.ndarray:
    return values.values.to_numpy(zero_copy_only=False).astype(np.int64)


def _grammar(row: dict) -> tuple[Grammar, np.ndarray]:
    return Grammar(row["first"].as_py(), *[_numbers(row[c]) for c in ("left", "right", "length")]), _numbers(row["symbols"])


def read_tokens(block: dict, document: int, first: int, n: int) -> np.ndarray:
    """``n`` token ids from number ``first`` on of the ``document``-th one in a collected block, without expanding the rest."""
    places = [*block["places"], len(block["symbols"])]
    grammar = Grammar(block["first"], *[np.array(block[c], dtype=np.int64) for c in ("left", "right", "length")])
    symbols = np.array(block["symbols"][places[document] : places[document + 1]], dtype=np.int64)
    ends = np.cumsum(grammar.sizes(symbols))
    a = int(np.searchsorted(ends, first, "right"))
    b = int(np.searchsorted(ends, first + n)) + 1
    before = int(ends[a - 1]) if a else 0
    return grammar.expand(symbols[a:b])[first - before :][:n]


def add_starts(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replace ``shard, block, place`` of rows from ``documents`` by ``start``, the ids of all documents before each.

    The rows meet one number for each block in a join, so take only the needed
    columns first. Only one row for each written file is put in order as a whole.
    """
    sizes = blocks.select("shard", "block", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("n").alias("n")).select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    inside = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(shards, "shard")
    starts = sizes.select("shard", "block", (F.col("base") + F.col("before")).alias("start"))
    joined = rows.join(starts, ["shard", "block"])
    return joined.withColumn("start", F.col("start") + F.col("place")).drop("shard", "block", "place")
