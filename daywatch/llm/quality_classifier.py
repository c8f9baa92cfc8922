"""Quality of documents from their text and from the site they come from.

A classifier of hashed words, fitted on labelled documents, gives every
document its own evidence. Sites add what is known about the rest of their
pages: the share of good documents is estimated for each host and for each
path below it by empirical Bayes, so that a site with few documents is drawn
toward its host, and a host with few toward all documents. How strongly comes
from the spread between the sites themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daywatch.llm.words import ALPHANUMERIC, SPACED, Texts, byte_table, distinct, find_words, pick_lists, text_slices
from daywatch.sources.paths import materialize

BUCKET_BITS = 18
# The classifier is fitted on at most about this many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 10_000
PASSES = 24
# Words in fewer training documents are left out.
MIN_DOCUMENTS = 5
# Pull of each word's weight toward none, set against all training documents together: with more of them, a word's
# evidence grows and the pull does not.
PENALTY = 3.0
KEEP_FROM = 0.5
# Kinds of characters whose share of a text tells its shape: capitals, digits, symbols, punctuation, line ends.
_SHAPES = [byte_table(m) for m in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>", ".,;:!?", "\n")]
# Pseudo-documents of a parent that a site is mixed with: at least and at most.
STRENGTH = (1.0, 1e6)


@dataclass(frozen=True)
class Features:
    """Of some texts: the hashed words of each, every bucket once, joined; how many each has; measures of its shape."""

    buckets: np.ndarray
    sizes: np.ndarray
    shape: np.ndarray

    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def find_features(texts: Texts) -> Features:
    """Words count both as written and as bare letters and digits without case."""
    written, bare = find_words(texts, SPACED), find_words(texts, ALPHANUMERIC, ignore_case=True)
    keys = []
    for words in (written, bare):
        owners = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(words.offsets))
        keys.append(distinct((owners << BUCKET_BITS) | (words.hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)))
    n_words = np.maximum(np.diff(written.offsets), 1)
    n_bytes = np.maximum(np.diff(texts.offsets), 1)
    n_distinct = np.bincount(keys[0] >> BUCKET_BITS, minlength=len(texts))
    shape = [np.log(n_words), n_words / n_bytes, n_distinct / n_words]
    for members in _SHAPES:
        before = np.append(0, np.cumsum(members[texts.data]))
        shape.append((before[texts.offsets[1:]] - before[texts.offsets[:-1]]) / n_bytes)
    both = distinct(np.concatenate(keys))
    sizes = np.bincount(both >> BUCKET_BITS, minlength=len(texts))
    return Features((both & ((1 << BUCKET_BITS) - 1)).astype(np.int32), sizes, np.stack(shape, axis=1))


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression over the words that a text has and over its shape; ``prior`` is the share of good texts in training."""

    words: np.ndarray
    shape: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    prior: float

    def shape_inputs(self, shape: np.ndarray) -> np.ndarray:
        near = np.clip((shape - self.center) / self.scale, -6, 6)
        return np.concatenate([near, near * near / 4, np.ones((len(near), 1))], axis=1)

    def log_odds(self, x: Features) -> np.ndarray:
        return np.bincount(x.rows(), self.words[x.buckets], len(x.sizes)) + self.shape_inputs(x.shape) @ self.shape


def train(x: Features, labels: np.ndarray, passes: int = PASSES, min_documents: int = MIN_DOCUMENTS) -> TextClassifier:
    """Fit by small gradient steps scaled by each weight's past gradients, in a fixed order."""
    n_shape = 2 * x.shape.shape[1] + 1
    center, scale, prior = x.shape.mean(0), x.shape.std(0) + 1e-9, float(labels.mean())
    model = TextClassifier(np.zeros(1 << BUCKET_BITS), np.zeros(n_shape), center, scale, prior)
    inputs = model.shape_inputs(x.shape)
    starts = np.cumsum(x.sizes) - x.sizes
    common = np.bincount(x.buckets, minlength=len(model.words)) >= min_documents
    past, past_shape = np.full(len(model.words), 1e-6), np.full(n_shape, 1e-6)
    words, shape = model.words, model.shape
    random = np.random.RandomState(7)
    for _ in range(passes):
        for some in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
            mine = pick_lists(x.buckets, starts[some], x.sizes[some])
            rows = np.repeat(np.arange(len(some)), x.sizes[some])
            odds = np.bincount(rows, words[mine], len(some)) + inputs[some] @ shape
            error = (1 / (1 + np.exp(-odds)) - labels[some]) / len(some)
            slope = np.bincount(mine, error[rows], len(words)) * common + PENALTY / len(labels) * words
            past += slope * slope
            words = words - 0.1 * slope / np.sqrt(past)
            slope = inputs[some].T @ error + 1e-4 * shape
            past_shape += slope * slope
            shape = shape - 0.3 * slope / np.sqrt(past_shape)
    return TextClassifier(words, shape, center, scale, prior)


def fit_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> TextClassifier | None:
    """A classifier of the documents in ``labels(doc_id, label)``; none unless documents of both labels are there.

    If there are more than ``max_rows`` labels, a hash of the ids picks about
    so many, before any text is read; that bounds what is broadcast.
    """
    rows = labels.count()
    if rows > max_rows:
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(max_rows / rows * 1_000_000))
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels.select("doc_id", "label")), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in text_slices(batch.column(0)):
                x = find_features(texts)
                parts = [part.tobytes() for part in np.split(x.buckets, np.cumsum(x.sizes)[:-1])]
                columns = [pa.array(parts, pa.binary()), pa.array(list(x.shape), pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays([*columns, batch.column(1).slice(row, len(texts))], ["b", "s", "y"])
                row += len(texts)

    rows = labelled.select("text", F.col("label").cast("double")).mapInArrow(features, "b binary, s array<double>, y double")
    got = rows.toArrow()
    found = got["y"].to_numpy()
    if not 0 < found.sum() < len(found):
        return None
    parts = [np.frombuffer(b, dtype=np.int32) for b in got["b"].to_pylist()]
    sizes = np.array([len(part) for part in parts])
    return train(Features(np.concatenate(parts), sizes, np.array(got["s"].to_pylist())), found)


def text_log_odds(text: Column, classifier: TextClassifier) -> Column:
    """The classifier's log-odds for a text column; a null text counts as empty."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                yield pa.array(classifier.log_odds(find_features(texts)))

    return score(text)


def _logit(p: Column) -> Column:
    return F.log(p) - F.log1p(-p)


def _strength(groups: DataFrame, share: Column) -> float:
    """Pseudo-documents of the parent's share that explain how much the groups' shares differ.

    ``groups`` has ``n`` and ``good`` (sums) and ``share`` is the parent's
    share. The correlation inside groups is estimated by analysis of variance.
    """
    spread = F.sum(F.col("n") * F.pow(F.col("good") / F.col("n") - share, 2))
    noise = F.sum(share * (1 - share))
    within = F.sum(F.col("n") * share * (1 - share))
    r: Row = groups.agg(spread.alias("spread"), noise.alias("noise"), within.alias("within")).first()
    if not r.within or r.spread <= r.noise:
        return STRENGTH[1]
    correlation = min((r.spread - r.noise) / r.within, 1.0)
    return min(max((1 - correlation) / correlation, STRENGTH[0]), STRENGTH[1])


def site_shares(scored: DataFrame) -> DataFrame:
    """``host, path`` with sums and parent shares, from ``scored(host, path, p)``: one row for each site.

    Returns ``n, good`` of the path, ``parent_share`` (the host's shrunken
    share) and ``strength`` (pseudo-documents the parent counts for).
    """
    paths = scored.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("good"))
    paths = materialize(paths, "site-paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    overall = F.lit(float(total.good / total.n) if total.n else 0.5)
    of_hosts = _strength(hosts, overall)
    host_share = (F.col("good") + of_hosts * overall) / (F.col("n") + of_hosts)
    shared = paths.join(hosts.select("host", host_share.alias("parent_share")), "host")
    return shared.withColumn("strength", F.lit(_strength(shared, F.col("parent_share"))))


def classify_quality(
    docs: DataFrame, labels: DataFrame, host: Column, path: Column, keep_from: float = KEEP_FROM
) -> DataFrame:
    """``doc_id, text_score, site_share, quality, kept`` for each row of ``docs(doc_id, text, ...)``.

    ``labels`` has one row ``doc_id, label`` per labelled document, 1 for wanted ones.
    ``text_score`` is the classifier's log-odds shift, ``site_share`` the share
    of good documents expected of the site without the document itself, and
    ``quality`` the probability from both. Null texts count as empty; rows
    without a host or path share the empty one. Without labels of both kinds
    the text says nothing and every document is kept.
    """
    sites = [F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path")]
    prior, odds = 0.5, F.lit(0.0)
    if classifier := fit_classifier(docs, labels):
        prior, odds = classifier.prior, text_log_odds(F.col("text"), classifier)
    scored = docs.select("doc_id", *sites, odds.alias("odds"))
    scored = scored.withColumn("p", 1 / (1 + F.exp(-F.greatest(F.least("odds", F.lit(20.0)), F.lit(-20.0)))))
    scored = materialize(scored, "text-scores")
    sites = site_shares(scored)
    others = (F.col("good") - F.col("p") + F.col("strength") * F.col("parent_share")) / (F.col("n") - 1 + F.col("strength"))
    share = F.least(F.greatest(others, F.lit(1e-6)), F.lit(1 - 1e-6))
    evidence = F.col("odds") - _logit(F.lit(prior))
    out = scored.join(sites, ["host", "path"]).select(
        "doc_id", evidence.alias("text_score"), share.alias("site_share")
    )
    quality = 1 / (1 + F.exp(-(F.col("text_score") + _logit(F.col("site_share")))))
    return out.withColumn("quality", quality).withColumn("kept", F.col("quality") >= keep_from)
