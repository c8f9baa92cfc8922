"""Find and remove benchmark passages in training documents.

Every benchmark item is cut into windows of ``n`` normalised words. A hash set
of the windows goes to all tasks, which scan the documents' word windows,
compare the words themselves where a hash is found, and report what was hit.
The windows are sent in blocks of bounded size; with more than one block the
documents are numbered and passed over once for each, and only what a block
finds is written and joined to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daywatch.llm.spans import replace_spans
from daywatch.llm.words import ALPHANUMERIC, Texts, find_words, gram_hashes, text_slices
from daywatch.sources.paths import materialize

WINDOW_WORDS = 10
# Windows sent to the tasks at a time: about 50 MB in each Python process.
BLOCK_WINDOWS = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Everything in ASCII that is neither a digit nor a lower-case letter separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("items", pa.list_(pa.int64())),
        ("runs", pa.list_(_SPAN)),
        ("spans", pa.list_(_SPAN)),
    ]
)
FOUND_TYPE = (
    "struct<n_words:bigint,n_hit:bigint,items:array<bigint>,"
    "runs:array<struct<start:int,end:int>>,spans:array<struct<start:int,end:int>>>"
)


def item_windows(benchmark: DataFrame, n: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window of the items' words and the items that have it: ``window, size, items``.

    An item with fewer than ``n`` words is one window; one without words has
    none. Items without an id are searched for as well but name no item.
    """
    words = F.filter(F.split(F.translate("text", UPPER, LOWER), SEPARATORS), lambda w: w != "")
    items = benchmark.select("item_id", words.alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - n, F.lit(0))
    windows = items.select(
        F.col("item_id").cast("long").alias("item_id"),
        F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, n))).alias("words"),
    )
    joined = windows.select("item_id", F.size("words").alias("size"), F.array_join("words", " ").alias("window"))
    return joined.groupBy("window", "size").agg(F.sort_array(F.collect_set("item_id")).alias("items"))


class WindowIndex:
    """A hash set of word windows by length, with the windows' words to compare."""

    FILTER_BITS = 20

    def __init__(self, windows: list[tuple[str, int, list[int]]]):
        self.by_size: dict[int, tuple[np.ndarray, dict[int, list[tuple[bytes, list[int]]]]]] = {}
        sizes: dict[int, list[tuple[bytes, list[int]]]] = {}
        for window, size, items in windows:
            sizes.setdefault(size, []).append((window.encode(), items))
        for size, entries in sorted(sizes.items()):
            found: dict[int, list[tuple[bytes, list[int]]]] = {}
            maybe = np.zeros(1 << self.FILTER_BITS, dtype=bool)
            texts = pa.array([window for window, _ in entries], type=pa.binary())
            at = 0
            for part in text_slices(texts):
                words = find_words(part, ALPHANUMERIC)
                hashes = gram_hashes(words.hashes, size)[words.offsets[:-1]]
                maybe[self.bucket(hashes)] = True
                for h in hashes.tolist():
                    found.setdefault(h, []).append(entries[at])
                    at += 1
            self.by_size[size] = (maybe, found)

    def bucket(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(64 - self.FILTER_BITS)).astype(np.int64)


def _scan(texts: Texts, index: WindowIndex, earlier: list[dict | None]) -> list[dict]:
    """What each text has of the index, joined with what earlier blocks found in it."""
    words = find_words(texts, ALPHANUMERIC, ignore_case=True)
    hits: dict[int, tuple[list[tuple[int, int]], set[int]]] = {}
    for size, (maybe, entries) in index.by_size.items():
        hashes = gram_hashes(words.hashes, size)
        for at in np.flatnonzero(maybe[index.bucket(hashes)]).tolist():
            if candidates := entries.get(int(hashes[at])):
                row = int(np.searchsorted(words.offsets, at, "right")) - 1
                if at + size > words.offsets[row + 1]:
                    continue
                here = range(at, at + size)
                said = b" ".join(texts.data[words.starts[w] : words.ends[w]].tobytes() for w in here).lower()
                for window, items in candidates:
                    if window == said:
                        runs, found = hits.setdefault(row, ([], set()))
                        runs.append((at, at + size))
                        found.update(items)
    out = []
    for row, before in enumerate(earlier):
        first, n_words = int(words.offsets[row]), int(words.offsets[row + 1] - words.offsets[row])
        runs, items = hits.get(row, ([], set()))
        if before:
            runs = runs + [(r["start"] + first, r["end"] + first) for r in before["runs"]]
            items = items | set(before["items"])
        runs = _merge(runs)
        spans = []
        if runs:
            begins = np.cumsum((texts.data[texts.offsets[row] : texts.offsets[row + 1]] & 0xC0) != 0x80)
            for a, b in runs:
                start, end = words.starts[a] - texts.offsets[row], words.ends[b - 1] - texts.offsets[row]
                spans.append({"start": int(begins[start]) - 1, "end": int(begins[end - 1])})
        out.append(
            {
                "n_words": n_words,
                "n_hit": sum(b - a for a, b in runs),
                "items": sorted(items),
                "runs": [{"start": a - first, "end": b - first} for a, b in runs],
                "spans": spans,
            }
        )
    return out


def _merge(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if merged and a <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def _scanner(index):
    @F.arrow_udf(FOUND_TYPE)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            rows = 0
            for part in text_slices(texts):
                before = earlier.slice(rows, len(part)).to_pylist()
                rows += len(part)
                yield pa.array(_scan(part, index.value, before), type=_FOUND)

    return scan


def find_passages(
    docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS, block_windows: int = BLOCK_WINDOWS, text: str = "text"
) -> DataFrame:
    """``docs`` with a column ``found`` (an own column of that name is replaced).

    ``found`` holds the number of words, of words inside any occurrence of a
    benchmark window, the ids of the items hit, and the stretches hit: ``runs``
    in words and ``spans`` in code points. Null and empty texts have no words.
    """
    windows = materialize(item_windows(benchmark, n), "benchmark-windows")
    blocks = max(1, -(-windows.count() // block_windows))
    nothing = F.lit(None).cast(FOUND_TYPE)

    def scanner(block: int):
        mine = windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        index = WindowIndex([tuple(r) for r in mine.select("window", "size", "items").collect()])
        return _scanner(docs.sparkSession.sparkContext.broadcast(index))

    docs = docs.drop("found")
    if blocks == 1:
        return docs.withColumn("found", scanner(0)(F.col(text), nothing))
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered")
    hits = None
    for block in range(1, blocks):
        found = rows.select("row", scanner(block)(F.col("document")[text], nothing).alias("found"))
        more = materialize(found.select("row", "found.items", "found.runs"), "passages").where(F.size("runs") > 0)
        hits = hits.unionByName(more) if hits else more
    hits = hits.groupBy("row").agg(*[F.flatten(F.collect_list(c)).alias(c) for c in ("items", "runs")])
    none = F.lit(0).cast("long")
    earlier = F.struct(none.alias("n_words"), none.alias("n_hit"), "items", "runs", F.slice("runs", 1, 0).alias("spans"))
    joined = rows.join(hits, "row", "left").select("document", F.when(F.col("runs").isNotNull(), earlier).cast(FOUND_TYPE).alias("earlier"))
    return joined.select("document.*", scanner(0)(F.col("document")[text], F.col("earlier")).alias("found"))


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, n: int = WINDOW_WORDS, whole_documents: bool = True, text: str = "text"
) -> DataFrame:
    """``docs`` without benchmark passages: the documents that have any go, or only the passages are cut out."""
    found = find_passages(docs, benchmark, n, text=text)
    if whole_documents:
        return found.where(F.col("found.n_hit") == 0).drop("found")
    return found.withColumn(text, replace_spans(F.col(text), F.col("found.spans"), "")).drop("found")


def item_list(items: Column) -> Column:
    """Item ids sorted as strings and joined by commas."""
    return F.array_join(F.array_sort(items.cast("array<string>")), ",")
