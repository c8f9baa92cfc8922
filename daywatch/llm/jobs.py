"""Jobs over a folder of tables: each takes ``(spark, base)`` and returns one result table.

The operators keep texts, spans and files; these jobs reduce them to counts
and digests that fit a report and can be compared between runs.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daywatch.llm import (
    bpe,
    chat,
    decontamination,
    lm_score,
    ngram_join,
    quality_classifier,
    quality_rules,
    ranked_search,
    secrets,
    sharding,
    token_files,
    url_filter,
    whitening,
)
from daywatch.sources.paths import scratch_path
from daywatch.sources.tables import table_path

SHARDS = 24


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def default_tokenizer() -> str:
    """The byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def good_labels(spark: SparkSession, base: str) -> DataFrame:
    """``doc_id, label``: 1 for documents labelled good and not toxic, else 0."""
    labels = read(spark, base, "labels").where("doc_id is not null and quality is not null")
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    return labels.groupBy("doc_id").agg(F.min(good.cast("int")).alias("label"))


def trusted_documents(spark: SparkSession, base: str, docs: DataFrame) -> DataFrame:
    """Documents labelled good. The labels grow with the documents, so both are dealt out by id, texts unsorted."""
    good = good_labels(spark, base).where("label = 1").hint("shuffle_hash")
    return docs.select("doc_id", "text").join(good, "doc_id", "left_semi")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is good, from its words and from its source and language section."""
    docs = read(spark, base, "documents")
    return quality_classifier.classify_quality(docs, good_labels(spark, base), F.col("source"), F.col("lang"))


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and of which items."""
    found = decontamination.find_passages(read(spark, base, "documents").select("doc_id", "text"), read(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        "found.n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        sha256(decontamination.item_list(F.col("found.items"))).alias("items_sha256"),
        (F.col("found.n_hit") > 0).alias("contaminated"),
    )


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Length, repetition and likeness to trusted text of each document, and whether it is kept."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    return quality_rules.judge_quality(docs, trusted_documents(spark, base, docs)).drop("text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Turns and trained text of each formatted conversation, read back from the formatted text."""
    out = chat.format_conversations(conversations, default_tokenizer())
    out = out.withColumns(
        {"turns": chat.turns(F.col("formatted")), "loss": chat.loss_text(F.col("formatted"), F.col("loss_spans"))}
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        sha256(F.array_join(said, "")).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        sha256(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("input_ids").cast("long").alias("n_tokens"),
    )


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents as shards and list, from the written files, where each one lies."""
    docs = read(spark, base, "documents").select("doc_id", "text")
    tree = sharding.shard_tree(SHARDS)
    path = posixpath.join(scratch_path(spark, "shards"), "documents")
    sharding.write_shards(docs, path, tree)
    text = F.coalesce("text", F.lit(""))
    rows = sharding.read_shards(spark, path, docs.schema).select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "file",
        "place",
        sharding.shard_of(F.col("doc_id"), sharding.shard_tree(SHARDS + 1)).alias("grown_shard"),
    )
    return sharding.add_slots(rows)


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page may be used, by address rules and by the links between hosts."""
    return url_filter.filter_urls(read(spark, base, "pages"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Token counts and digests of all documents encoded with byte-level BPE and decoded again."""
    tokenizer = default_tokenizer()
    ids = read(spark, base, "documents").select("doc_id", bpe.encode(F.col("text"), tokenizer).alias("ids"))
    return ids.withColumn("decoded", bpe.decode(F.col("ids"), tokenizer)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in each document: counts by format and the place of every one."""
    found = secrets.find_secrets(read(spark, base, "documents").select("doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        sha256(listed(F.filter("spans", lambda s: s["kind"] != "guess"))).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest doc_id."""
    groups = ngram_join.group_near_copies(read(spark, base, "documents").select("doc_id", "text"))
    return groups.withColumnRenamed("n_grams", "n_shingles")


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """How likely each text is under a byte model and under word frequencies; one document in seven is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return lm_score.score_documents(read(spark, base, "documents"), ~held_out)


def token_index(spark: SparkSession, base: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and list, read back from them, where each document lies."""
    path = posixpath.join(scratch_path(spark, "token-files"), "documents")
    token_files.write_token_files(read(spark, base, "documents"), path, default_tokenizer())
    blocks = token_files.read_blocks(spark, path)
    found = token_files.documents(blocks).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return token_files.add_starts(found, blocks).select("doc_id", "start", "n_tokens", "ids_crc32")


def best_documents(spark: SparkSession, base: str) -> DataFrame:
    """The fifty documents that match each benchmark item best."""
    return ranked_search.search(read(spark, base, "documents"), read(spark, base, "benchmark"))


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The first four whitened coordinates of each embedding, one row for each."""
    rows = whitening.whiten(read(spark, base, "embeddings").select("vec_id", "embedding"))
    rows = rows.select("vec_id", "white.*", F.posexplode("white.whitened").alias("place", "value"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.expr("try_cast(deviation as bigint)").alias("deviation"),
        F.col("value").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"),
        "identity_error",
    )
