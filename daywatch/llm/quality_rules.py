"""Keep documents that read more like trusted text than like the raw corpus.

Words and word pairs are hashed into a fixed number of buckets. Two
multinomials over the buckets, one from trusted documents and one from the
whole corpus, give every bucket a log-likelihood ratio; a document's score is
the mean ratio over its n-grams, so that long and short texts compare. All
documents are held against the same threshold, after a few plain rules on
length and repetition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywatch.llm.words import SPACED, Texts, Words, byte_table, find_words, gram_hashes, mix, text_slices

BUCKET_BITS = 14
# Mean log-likelihood ratio per n-gram below which a document is rejected.
MIN_SCORE = -0.1
MIN_WORDS = 50
# Largest share of words, in percent, that may stand in repeated three-word windows.
MAX_REPEATED = 50

_SYMBOLS = byte_table("#*$%&|<>")
_MEASURES = pa.struct(
    [(name, pa.int64()) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [("score", pa.float64())]
)
MEASURES_TYPE = (
    "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,score:double>"
)


def _owners(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, which doesn't depend on the texts beside it."""
    if values.dtype.kind == "f":
        sizes = np.diff(offsets)
        return np.bincount(np.repeat(np.arange(len(sizes)), sizes), values[offsets[0] : offsets[-1]], len(sizes))
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and of all word pairs of a slice; a pair across two texts gets bucket -1."""
    shift = np.uint64(64 - BUCKET_BITS)
    single = (words.hashes >> shift).astype(np.int32)
    double = (gram_hashes(words.hashes, 2) >> shift).astype(np.int32)
    across = words.offsets[1:-1] - 1
    double[across[(across >= 0) & (across < len(double))]] = -1
    return single, double


def _repeated(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose hash occurs more than once in the same text, and which of them aren't the first."""
    keys = mix(hashes + owners * np.uint64(0xA24BAED4963EE407))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), dtype=bool)
    again[order[1:][same]] = True
    every = again.copy()
    every[order[:-1][same]] = True
    return every, again


def _measure(texts: Texts, ratios: np.ndarray) -> pa.StructArray:
    words = find_words(texts)
    owners = _owners(words.offsets)
    n_words = np.diff(words.offsets)

    windows = gram_hashes(words.hashes, 3)
    whole = owners[: len(windows)] == owners[2:]
    every, _ = _repeated(np.where(whole, windows, np.arange(len(windows), dtype=np.uint64)), owners[: len(windows)])
    every &= whole
    inside = np.zeros(len(words.hashes), dtype=bool)
    for i in range(3):
        inside[i : i + len(windows)] |= every

    lines = find_words(texts, ~byte_table("\n"))
    with_word = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    _, later = _repeated(lines.hashes, _owners(lines.offsets))

    single, double = _buckets(words)
    pair_ratios = np.append(ratios, 0.0)[double]
    pair_offsets = np.minimum(words.offsets, len(double))
    n_grams = n_words + np.maximum(n_words - 1, 0)
    total = _sums(ratios[single], words.offsets) + _sums(pair_ratios, pair_offsets)

    begins = (texts.data & 0xC0) != 0x80
    columns = [
        n_words,
        _sums(SPACED[texts.data] & begins, texts.offsets),
        _sums(_SYMBOLS[texts.data], texts.offsets),
        _sums(later & with_word, lines.offsets),
        _sums(inside, words.offsets),
        total / np.maximum(n_grams, 1),
    ]
    return pa.StructArray.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, _MEASURES)], fields=list(_MEASURES))


def ngram_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``bucket, n``: how often the n-grams of each bucket occur in all of ``docs``; summed per task before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << BUCKET_BITS) + 1, dtype=np.int64)
        for batch in batches:
            for texts in text_slices(batch.column(0)):
                for buckets in _buckets(find_words(texts)):
                    total += np.bincount(buckets + 1, minlength=len(total))
        seen = np.flatnonzero(total[1:])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[1:][seen])], ["bucket", "n"])

    return docs.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def log_ratios(trusted: DataFrame, corpus: DataFrame, text: str = "text") -> np.ndarray:
    """Log-likelihood ratio of each bucket, trusted text against the corpus, with one count added to each.

    Brings one number per bucket to the driver, however large the corpus is.
    Without any trusted text, or any text, every ratio is 0.
    """
    counts = []
    for docs in (trusted, corpus):
        n = np.ones(1 << BUCKET_BITS)
        for bucket, count in ngram_counts(docs, text).collect():
            n[bucket] += count
        counts.append(n)
    if counts[0].sum() == len(counts[0]):
        return np.zeros(len(counts[0]))
    return np.log(counts[0] / counts[0].sum()) - np.log(counts[1] / counts[1].sum())


def judge_quality(
    docs: DataFrame, trusted: DataFrame, corpus: DataFrame | None = None, min_score: float = MIN_SCORE, text: str = "text"
) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, score, base_failed, kept``.

    ``trusted`` holds texts of the wanted kind, ``corpus`` the raw texts (by
    default ``docs``). Own columns of those names are replaced. A null or
    empty text has no words and fails the length rule.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(log_ratios(trusted, docs if corpus is None else corpus, text))

    @F.arrow_udf(MEASURES_TYPE)
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                yield _measure(texts, ratios.value)

    out = docs.withColumn("_m", measure(F.col(text)))
    out = out.withColumns({f.name: F.col(f"_m.{f.name}") for f in _MEASURES})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return out.withColumns({"base_failed": failed, "kept": ~failed & (F.col("score") >= min_score)}).drop("_m")
