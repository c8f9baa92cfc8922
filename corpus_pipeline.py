"""Turn raw documents into clean, tokenized training data, stage by stage.

Poor documents are rejected, of each group of near copies one stays, documents
with benchmark passages are removed, secrets are masked and the rest is
encoded. Every stage's result is written as a table that the next one reads.
All stages but the last return the columns of the documents they get, whatever
their names. Rows without a doc_id take part like all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daywatch.llm import bpe, decontamination, jobs, ngram_join, quality_rules, secrets
from daywatch.llm.spans import replace_spans
from daywatch.sources.paths import materialize


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` and the whole row as ``document``, so that no column of the input can clash with a result."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents that pass the length and repetition rules and read like trusted text.

    Null, empty and very short texts go. Repeated rows are judged alike and all stay or all go.
    """
    judged = quality_rules.judge_quality(_packed(docs), jobs.trusted_documents(spark, sf_dir, docs), corpus=docs)
    return judged.where("kept").select("document.*")


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: texts that share four fifths of their five-word runs.

    Of repeated rows one stays. Texts without words, null included, are copies of nothing and all stay.
    """
    return ngram_join.keep_one_of_each(_packed(docs), percent=80, words=5).select("document.*")


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Only documents without any passage of the benchmark; null and empty texts have none."""
    return decontamination.remove_passages(_packed(docs), jobs.read(spark, sf_dir, "benchmark")).select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a mark and ``n_chars`` brought up to date.

    Null texts stay null.
    """
    found = secrets.find_secrets(_packed(docs)).withColumn("text", replace_spans(F.col("text"), F.col("spans"), "[secret]"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, input_ids, decoded``: the token ids of each text, and whether they decode to it.

    Null and empty texts have no ids.
    """
    tokenizer = jobs.default_tokenizer()
    ids = docs.select("doc_id", "text", bpe.encode(F.col("text"), tokenizer).alias("input_ids"))
    same = bpe.decode(F.col("input_ids"), tokenizer) == F.coalesce("text", F.lit(""))
    return ids.select("doc_id", F.size("input_ids").alias("n_tokens"), "input_ids", same.alias("decoded"))


STAGES = [
    ("quality rules", reject_poor_documents),
    ("n-gram Jaccard join", keep_one_near_copy),
    ("benchmark decontamination", remove_benchmark_passages),
    ("secret scans", mask_secrets),
    ("BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
