"""Score documents with a language model of bytes, learnt from other documents.

Prediction by partial matching: a trie of byte contexts counts which bytes
followed each context in the training texts. The next byte is predicted from
the longest context; a byte that never followed it costs an escape, as likely
as new bytes were there, and is predicted from the context one byte shorter,
without the bytes that the longer one has already ruled out. The score is the
log10 probability of all bytes of a text and of its end.

The trie is a table. It is sent to the tasks in blocks of bounded size, each
with all that a range of contexts needs; with more than one block the texts
are passed over once for each.

A plain word-frequency score stands beside it. Frequent words are counted in
the pass over the texts, all others meet their counts in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywatch.llm.words import SPACED, Texts, as_list_array, find_words, text_slices
from daywatch.sources.paths import materialize

ORDER = 5
# Byte runs of all lengths sent to the tasks at a time, at about 30 bytes each in every Python process.
BLOCK_RUNS = 4_000_000
# Distinct keys that a task holds while it counts, at 16 bytes each.
HELD_KEYS = 2_000_000
# Words counted in the pass over the texts.
FREQUENT_WORDS = 200_000
# Stands before and after every text; no UTF-8 text contains this byte.
EDGE = 0xFF


def byte_grams(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the texts, and each text's end, packed with the ``order`` bytes before it; and where each text starts."""
    room = order + 1
    starts = texts.offsets + np.arange(len(texts.offsets)) * room
    data = np.full(int(starts[-1]) + order, EDGE, dtype=np.uint8)
    shift = np.repeat(np.arange(len(texts)) * room + order, np.diff(texts.offsets))
    data[np.arange(len(texts.data)) + shift] = texts.data
    grams = np.zeros(int(starts[-1]), dtype=np.uint64)
    for i in range(order + 1):
        grams = (grams << np.uint64(8)) | data[i : i + len(grams)]
    # Places between a text's end and the next text's first byte predict nothing.
    keep = np.ones(len(grams), dtype=bool)
    for i in range(order):
        keep[starts[1:] - 1 - i] = False
    kept = np.append(0, np.cumsum(keep))
    return grams[keep], kept[starts]


def _grouped(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of the values of each."""
    first = np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])[: len(sorted_keys)])
    return sorted_keys[first], np.add.reduceat(values, first) if len(first) else values[:0]


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value stands in sorted ``keys``, and whether it does."""
    place = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return place, keys[place] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)


def context_place(grams: np.ndarray, order: int) -> np.ndarray:
    """The ``order`` bytes before the last one of each packed run, nearest first, as a number."""
    place = np.zeros(len(grams), dtype=np.int64)
    for i in range(1, order + 1):
        place = (place << 8) | ((grams >> np.uint64(8 * i)) & np.uint64(0xFF)).astype(np.int64)
    return place


class ByteModel:
    """A block of the trie of byte contexts: all that predicts bytes after contexts from place ``first`` up to ``end``.

    Level by level it keeps the runs seen, each with the probability of its
    last byte after the others, and the contexts seen, each with the factor
    that an escape puts on the next shorter context.
    """

    def __init__(self, order: int, rows: pa.Table, first: int, end: int):
        self.order, self.first, self.end = order, first, end
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        level = rows["level"].to_numpy()
        runs, chance, escape = rows["run"].to_numpy().astype(np.uint64), rows["chance"].to_numpy(), rows["escape"].to_numpy()
        for i in range(order + 1):
            mine = np.flatnonzero(level == i)
            mine = mine[np.argsort(runs[mine])]
            contexts, at = np.unique(runs[mine] >> np.uint64(8), return_index=True)
            self.levels.append((runs[mine], chance[mine], contexts, escape[mine][at]))

    def chances(self, grams: np.ndarray) -> np.ndarray:
        """Probability of the last byte of each packed run after the bytes before it."""
        out = np.full(len(grams), 1.0)
        left = np.arange(len(grams))
        for order, (runs, chance, contexts, escape) in reversed(list(enumerate(self.levels))):
            last = grams[left] & np.uint64((1 << (8 * (order + 1))) - 1)
            run, seen = _find(runs, last)
            out[left[seen]] *= chance[run[seen]]
            left, last = left[~seen], last[~seen]
            context, known = _find(contexts, last >> np.uint64(8))
            out[left[known]] *= escape[context[known]]
        out[left] /= 256
        return out

    def log10(self, texts: Texts) -> np.ndarray:
        """Log10 probability of those bytes of each text that this block predicts."""
        grams, starts = byte_grams(texts, self.order)
        rows = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(starts))
        if self.first > 0 or self.end < 1 << (8 * self.order):
            place = context_place(grams, self.order)
            mine = (place >= self.first) & (place < self.end)
            grams, rows = grams[mine], rows[mine]
        # Sorted by run and text, equal runs of a text are counted together and each run is looked up once.
        row_bits = np.uint64(16)
        keys = np.sort((grams << row_bits) | rows)
        keys, times = _grouped(keys, np.ones(len(keys)))
        runs = keys >> row_bits
        fresh = np.append(True, runs[1:] != runs[:-1])[: len(runs)]
        logs = np.log10(self.chances(runs[fresh]))[np.cumsum(fresh) - 1]
        return np.bincount((keys & np.uint64(0xFFFF)).astype(np.int64), logs * times, len(texts))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The sums of several sorted tables of distinct keys and their counts."""
    keys, counts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys, kind="stable")
    return _grouped(keys[order], counts[order])


def _sum_per_task(docs: DataFrame, keys_of, held_keys: int = HELD_KEYS) -> DataFrame:
    """``key, n``: how often each key occurs in all texts, counted in each task before the shuffle.

    A task hands its counts on whenever it holds ``held_keys`` of them, so its memory doesn't grow with its texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def hand_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column) for column in held.pop()], ["key", "n"])

        for batch in batches:
            for texts in text_slices(batch.column(0), 2 << 20):
                keys = np.sort(keys_of(texts))
                held.append(_grouped(keys, np.ones(len(keys), dtype=np.int64)))
                if sum(len(keys) for keys, _ in held) >= held_keys:
                    held[:] = [_merged(held)]
                    # Counts that have barely shrunk by merging won't shrink much further.
                    if 2 * len(held[0][0]) >= held_keys:
                        yield hand_on()
        if held:
            held[:] = [_merged(held)]
            yield hand_on()

    return docs.select("text").mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def byte_trie(training: DataFrame, order: int = ORDER) -> DataFrame:
    """``level, run, chance, escape, low, high``: each byte run seen in the texts, with up to ``order`` bytes of context.

    ``chance`` is the probability of the last byte after the ``level`` bytes
    before it, ``escape`` the factor that a byte never seen after them puts on
    the shorter context. Longer contexts that end in these bytes have places
    from ``low`` to ``high``.
    """
    grams = materialize(_sum_per_task(training, lambda texts: byte_grams(texts, order)[0].astype(np.int64)), "byte-grams")
    trie = below = None
    for level in range(order + 1):
        runs = grams.groupBy(F.col("key").bitwiseAND((1 << (8 * (level + 1))) - 1).alias("run")).agg(F.sum("n").alias("n"))
        if below is None:
            runs = runs.withColumn("shorter", F.lit(1 / 256))
        else:
            shorter = below.select(F.col("run").alias("end"), F.col("chance").alias("shorter"))
            runs = runs.withColumn("end", F.col("run").bitwiseAND((1 << (8 * level)) - 1)).join(shorter, "end")
        # In a fixed order, so that sums are the same each time.
        same = Window.partitionBy(F.shiftright("run", 8)).orderBy("run").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        runs = runs.select("run", "n", F.sum("n").over(same).alias("total"), F.count("*").over(same).alias("kinds"), F.sum("shorter").over(same).alias("ruled_out"))
        low = F.lit(0).cast("long")
        for i in range(1, level + 1):
            low = low.bitwiseOR(F.shiftleft(F.shiftright("run", 8 * i).bitwiseAND(0xFF), 8 * (order - i)))
        seen = F.col("total") + F.col("kinds")
        below = materialize(
            runs.select(
                F.lit(level).alias("level"),
                "run",
                (F.col("n") / seen).alias("chance"),
                (F.col("kinds") / seen / F.greatest(1 - F.col("ruled_out"), F.lit(1e-9))).alias("escape"),
                low.alias("low"),
                (low + ((1 << (8 * (order - level))) - 1)).alias("high"),
            ),
            "byte-runs",
        )
        trie = below if trie is None else trie.unionByName(below)
    return trie


def trie_blocks(trie: DataFrame, order: int = ORDER, block_runs: int = BLOCK_RUNS) -> list[tuple[int, int]]:
    """Ranges of context places, from the first up to the second, that need about ``block_runs`` rows of the trie each."""
    blocks = max(1, -(-trie.count() // block_runs))
    cuts: list[int] = []
    if blocks > 1:
        shares = [i / blocks for i in range(1, blocks)]
        cuts = trie.agg(F.percentile_approx("low", shares, max(10_000, 20 * blocks)).alias("cuts")).first().cuts
    edges = [0, *sorted(set(cuts) - {0}), 1 << (8 * order)]
    return list(zip(edges[:-1], edges[1:]))


def read_block(trie: DataFrame, first: int, end: int, order: int = ORDER) -> ByteModel:
    """The model of all contexts with places from ``first`` up to ``end``."""
    rows = trie.where((F.col("low") < end) & (F.col("high") >= first)).select("level", "run", "chance", "escape")
    return ByteModel(order, rows.toArrow(), first, end)


def fit_bytes(training: DataFrame, order: int = ORDER) -> ByteModel:
    """The byte model of all texts in ``training`` as one block, for texts whose trie fits in memory."""
    return read_block(byte_trie(training, order), 0, 1 << (8 * order), order)


_SCORES = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("n_frequent", pa.int64()),
        ("frequent_log", pa.float64()),
        ("score", pa.float64()),
        ("rare", pa.list_(pa.int64())),
    ]
)


def score_documents(docs: DataFrame, training: Column, block_runs: int = BLOCK_RUNS) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs(doc_id, text)``.

    ``training`` marks the rows to learn from. ``score`` is the byte model's
    log10 probability of the text; ``base_score`` that of its words and its
    end by word frequency with one count added. Words ignore the case of A-Z.
    Null texts count as empty. Without training texts all bytes are equally
    likely.
    """
    docs = docs.select("doc_id", "text", F.coalesce(training, F.lit(False)).alias("training"))
    learnt = docs.where("training")
    words = _sum_per_task(learnt, lambda texts: find_words(texts, SPACED, True).hashes.astype(np.int64))
    words = materialize(words, "word-counts")
    ends = learnt.count()
    totals = words.agg(F.count("*").alias("kinds"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    tokens, kinds = totals.n + ends, totals.kinds + (ends > 0)
    frequent = words.orderBy(F.desc("n"), "key").limit(FREQUENT_WORDS).toArrow().sort_by("key")
    known = (frequent["key"].to_numpy(), frequent["n"].to_numpy())
    trie = byte_trie(learnt)
    first, *others = trie_blocks(trie, block_runs=block_runs)
    docs = docs.withColumn("row", F.monotonically_increasing_id())
    if others:
        # Written, so that a row keeps its number in every pass.
        docs = materialize(docs, "numbered-texts")
    send = docs.sparkSession.sparkContext.broadcast
    model = send((read_block(trie, *first), *known))

    @F.arrow_udf(_SCORES_TYPE)
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                yield _score(texts, ends, *model.value)

    scored = docs.select("row", "doc_id", "training", score("text").alias("s"))
    scored = materialize(scored.select("row", "doc_id", "training", "s.*"), "byte-scores")
    model.unpersist()
    parts = scored.select("row", "score")
    for block in others:
        model = send(read_block(trie, *block))
        parts = parts.unionByName(materialize(docs.select("row", _block_score(model)("text").alias("score")), "byte-scores"))
        model.unpersist()
    if others:
        scored = scored.drop("score").join(parts.groupBy("row").agg(F.sum("score").alias("score")), "row")
    rare = scored.select("row", F.explode("rare").alias("key")).join(words, "key")
    rare = rare.groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_log"))
    scale = F.log10(F.lit(float(tokens + kinds + 1)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + F.coalesce("rare_log", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        "score",
    )


def _block_score(model):
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                yield pa.array(model.value.log10(texts))

    return score


_SCORES_TYPE = "struct<n_tokens:bigint,n_frequent:bigint,frequent_log:double,score:double,rare:array<bigint>>"


def _score(texts: Texts, ends: int, model: ByteModel, keys: np.ndarray, counts: np.ndarray) -> pa.StructArray:
    words = find_words(texts, SPACED, True)
    hashes = words.hashes.astype(np.int64)
    place, frequent = _find(keys, hashes)
    logs = np.where(frequent, np.log10(counts[place] + 1.0), 0.0) if len(keys) else np.zeros(len(hashes))
    total, n = np.append(0.0, np.cumsum(logs)), np.append(0, np.cumsum(frequent))
    first, last = words.offsets[:-1], words.offsets[1:]
    n_frequent, n_words = n[last] - n[first], last - first
    columns = [
        pa.array(n_words + 1),
        pa.array(n_frequent + (ends > 0)),
        pa.array(total[last] - total[first] + np.log10(ends + 1.0)),
        pa.array(model.log10(texts)),
        as_list_array(hashes[~frequent], n_words - n_frequent, pa.int64()),
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_SCORES))
