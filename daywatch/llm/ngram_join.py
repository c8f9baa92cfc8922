"""Link documents whose sets of word n-grams are nearly the same, and group them.

The documents form the rows and the n-grams the columns of a sparse incidence
matrix; its product with its own transpose holds the size of every
intersection. The columns are cut into blocks, and the product is summed up
block by block, only for entries that can still reach the wanted similarity.
With ``a`` and ``b`` n-grams, two sets of Jaccard similarity ``t`` share
at least ``t / (1 + t) * (a + b)`` of them, which discards

* documents that share too few n-grams with all others together,
* pairs without a common column among each document's rarest n-grams,
* pairs whose sizes, or whose n-grams known elsewhere, are too few, and
* after each block, pairs whose later columns can't make up for what they lack.

Equal sets count as one row. A column with many documents is not expanded
into pairs: all are first held against one document in it, which joins most
copies of a text into one group, and only documents of different groups are
paired after that. Every link between different groups is still found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywatch.llm.words import SPACED, as_list_array, distinct, find_words, gram_hashes, text_slices
from daywatch.operators.components import linked_groups
from daywatch.operators.spread import join_spread
from daywatch.sources.paths import materialize, write_scratch

GRAM_WORDS = 4
# Least similarity in percent.
SIMILARITY = 85
# N-grams that linked sets have in common at the first look, in percent of a set; one at least.
EXTRA = 5
# The highest bits of an n-gram's hash name its block of columns.
BLOCK_BITS = 2
BLOCKS = [f"block{i}" for i in range(1 << BLOCK_BITS)]


def gram_sets(text: Column, n: int = GRAM_WORDS, ignore_case: bool = True) -> Column:
    """Sorted distinct hashes of the ``n``-word runs of a text; of all its words if there are fewer, none if there are none."""

    @F.arrow_udf("array<bigint>")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in text_slices(batch):
                words = find_words(texts, SPACED, ignore_case)
                hashes = gram_hashes(words.hashes, n).astype(np.int64)
                found = []
                for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist()):
                    short = gram_hashes(words.hashes[a:b], b - a).astype(np.int64) if 0 < b - a < n else hashes[:0]
                    found.append(distinct(hashes[a : b - n + 1]) if b - a >= n else short)
                yield as_list_array(np.concatenate(found), np.array([len(f) for f in found]), pa.int64())

    return sets(text)


def _least_shared(n: Column, percent: int) -> Column:
    """N-grams that a set of ``n`` shares at least with any set it is linked to."""
    return F.ceil(n * percent / 100)


def _may_link(a: str, b: str, percent: int, left: str = "known") -> Column:
    """Whether sizes ``n`` and the n-grams ``left`` to have in common allow a link."""
    total = F.col(f"{a}.n") + F.col(f"{b}.n")
    least, most = F.least(f"{a}.n", f"{b}.n"), F.least(f"{a}.{left}", f"{b}.{left}")
    return (100 * least >= percent * (total - least)) & ((100 + percent) * most >= percent * total)


def _block(grams: str, number: int) -> Column:
    """One block of a row of the incidence matrix: the set's n-grams among those columns."""
    return F.filter(grams, lambda gram: F.shiftrightunsigned(gram, 64 - BLOCK_BITS) == number)


def _candidates(docs: DataFrame, percent: int, words: int) -> tuple[DataFrame, DataFrame]:
    """Members ``doc_id, n, key`` of every document, and those sets that may have a link: ``key, n`` and their blocks.

    The first look takes only the lowest hashes of each set: of two linked
    sets, the lowest ``n - shared + k`` hashes have ``k`` in common.
    """
    grams = docs.select("doc_id", gram_sets(F.col("text"), words).alias("grams"))
    extra = F.greatest(F.floor(F.col("n") * EXTRA / 100), F.lit(1))
    lowest = F.slice("grams", 1, (F.col("n") - _least_shared(F.col("n"), percent) + extra).cast("int"))
    members = grams.select("doc_id", F.size("grams").alias("n"), F.xxhash64("grams").alias("key"), "grams")
    wide, remove = write_scratch(members.select("doc_id", "n", "key", lowest.alias("lowest")), "gram-sets")

    held = wide.select("key", F.explode("lowest").alias("gram")).groupBy("gram").agg(F.min("key").alias("low"), F.max("key").alias("high"))
    rows = wide.dropDuplicates(["key"]).select("key", "n", F.explode("lowest").alias("gram"))
    shared = rows.join(held.where("low < high").select("gram"), "gram").groupBy("key", "n").agg(F.count("*").alias("known"))
    common = F.floor(_least_shared(F.col("n"), percent) * EXTRA / 100)
    open_keys = shared.where(F.col("known") >= F.greatest(common, F.lit(1))).select("key")
    open_keys = materialize(open_keys, "open-keys")
    members = materialize(wide.select("doc_id", "n", "key"), "members")
    remove()
    first = members.groupBy("key").agg(F.min("doc_id").alias("doc_id")).join(open_keys, "key")

    # Written first, so that only these texts are turned into sets, after the join.
    # Rows without a doc_id are found by their set; a set that also has a row with one is not looked for among them.
    texts = docs.select("doc_id", "text").join(first, "doc_id").select("key", "text")
    unnamed = docs.where("doc_id is null").select(F.xxhash64(gram_sets(F.col("text"), words)).alias("key"), "text")
    unnamed = unnamed.join(first.where("doc_id is null").select("key"), "key").dropDuplicates(["key"])
    texts = materialize(texts.unionByName(unnamed), "open-texts")
    sets = texts.select("key", gram_sets(F.col("text"), words).alias("grams")).where(F.xxhash64("grams") == F.col("key")).dropDuplicates(["key"])
    blocks = [_block("grams", i).alias(name) for i, name in enumerate(BLOCKS)]
    return members, materialize(sets.select("key", F.size("grams").alias("n"), *blocks), "open-sets")


def _rare_columns(sets: DataFrame, percent: int) -> DataFrame:
    """``gram, key, n, known, after``: each set's rarest n-grams, as many as two linked sets need to have one in common.

    ``after`` counts the n-grams of the set from this one on: all that it can
    share with a set with which it has no rarer one in common.
    """
    rows = sets.select("key", "n", F.explode(F.concat(*BLOCKS)).alias("gram"))
    rows = rows.join(rows.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1"), "gram")
    each = Window.partitionBy("key")
    rows = rows.withColumn("known", F.count("*").over(each)).where(F.col("known") >= _least_shared(F.col("n"), percent))
    place = F.col("n") - F.col("known") + F.row_number().over(each.orderBy("holders", "gram"))
    rows = rows.withColumn("place", place).where(F.col("place") <= F.col("n") - _least_shared(F.col("n"), percent) + 1)
    return rows.select("gram", "key", "n", "known", (F.col("n") - F.col("place") + 1).alias("after"))


def _entries(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``key, other`` of ``pairs(key, n, other, m)`` whose entry in the product is large enough.

    Overlaps add up block by block. A pair goes once its overlap and the columns
    still to come are too few; after the last block that is the exact test.
    """
    rows = pairs.select("*", F.lit(0).alias("overlap"), F.col("n").alias("left"), F.col("m").alias("other_left"))
    for block in BLOCKS:
        mine = sets.select("key", F.col(block).alias("mine"))
        theirs = sets.select(F.col("key").alias("other"), F.col(block).alias("theirs"))
        rows = rows.join(theirs, "other").join(mine, "key").select(
            *["key", "n", "other", "m"],
            (F.col("overlap") + F.size(F.array_intersect("mine", "theirs"))).alias("overlap"),
            (F.col("left") - F.size("mine")).alias("left"),
            (F.col("other_left") - F.size("theirs")).alias("other_left"),
        )
        most = F.col("overlap") + F.least("left", "other_left")
        rows = rows.where((100 + percent) * most >= percent * (F.col("n") + F.col("m")))
    return rows.select("key", "other")


def _pairs(rows: DataFrame) -> DataFrame:
    """Each pair of ``rows(a, b)`` once."""
    return rows.select("a.key", "a.n", F.col("b.key").alias("other"), F.col("b.n").alias("m")).distinct()


def link_sets(sets: DataFrame, percent: int) -> DataFrame:
    """``key, group`` for every set of ``sets`` that has a link; a group's name is its smallest key."""
    columns = materialize(_rare_columns(sets, percent), "rare-columns")
    center = F.min(F.struct((F.col("n") - F.col("known")).alias("own"), "key", "n", "known"))
    near = join_spread(columns, columns.groupBy("gram").agg(center.alias("b")), "gram", F.col("key"))
    near = near.select(F.struct("key", "n", "known").alias("a"), "b")
    pairs = _pairs(near.where((F.col("a.key") != F.col("b.key")) & _may_link("a", "b", percent)))
    links = materialize(_entries(pairs, sets, percent), "links")
    groups = linked_groups(links, "key", "other")

    grouped = columns.join(groups, "key", "left").withColumn("group", F.coalesce("group", "key"))
    several = grouped.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    left = materialize(grouped.join(several.select("gram"), "gram"), "open-columns")
    a, b = left.alias("a"), left.alias("b")
    between = (F.col("a.gram") == F.col("b.gram")) & (F.col("a.group") < F.col("b.group")) & _may_link("a", "b", percent, "after")
    more = materialize(_entries(_pairs(a.join(b, between)), sets, percent), "links")
    return linked_groups(links.unionByName(more), "key", "other")


def _grouped(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """``doc_id, n, key, group`` for each row of ``docs``; equal sets have one key and near copies one group."""
    members, sets = _candidates(docs, percent, words)
    joined = join_spread(members, link_sets(sets, percent), "key", F.col("doc_id"))
    return materialize(joined.select("doc_id", "n", "key", F.coalesce("group", "key").alias("group")), "grouped")


def group_near_copies(docs: DataFrame, percent: int = SIMILARITY, words: int = GRAM_WORDS) -> DataFrame:
    """``doc_id, n_grams, component_id`` for each row of ``docs(doc_id, text)``.

    Documents are linked when their sets of runs of ``words`` words, without regard
    to the case of A-Z, have a Jaccard similarity of at least ``percent``. The
    component is the smallest doc_id reachable over links. Documents without
    words are linked with nothing, themselves repeated included. Sets are told
    apart by 64-bit hashes.
    """
    grouped = _grouped(docs, percent, words)
    smallest = grouped.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("first"))
    component = F.when(F.col("n") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return join_spread(grouped, smallest, "group", F.col("doc_id")).select(
        "doc_id", F.col("n").cast("long").alias("n_grams"), component.alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, percent: int = SIMILARITY, words: int = GRAM_WORDS) -> DataFrame:
    """``docs`` with one row of each group of near copies, that of the smallest doc_id; rows without words all stay."""
    with_words = F.coalesce(F.col("text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    place = F.min(F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "key"))
    chosen = _grouped(docs.select("doc_id", "text"), percent, words).where("n > 0").groupBy("group").agg(place.alias("row"))
    chosen = chosen.select(F.xxhash64("row.doc_id", "row.key").alias("_row"))
    key = F.xxhash64(gram_sets(F.col("text"), words))
    rows = docs.where(with_words).withColumn("_key", key)
    rows = rows.withColumn("_row", F.xxhash64(F.coalesce("doc_id", F.lit((1 << 63) - 1)), "_key"))
    kept = rows.join(chosen, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row", "_key")
    return kept.unionByName(docs.where(~with_words))
