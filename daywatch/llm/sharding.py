"""Deal documents into shards by descending a weighted tree of regions, racks and shards.

At every level a key draws once per child, ``-ln(u) / weight`` with ``u``
hashed from the key and the child's name, and goes to the smallest draw. A
child gets keys in proportion to its weight, and a changed weight moves keys
only into or out of that child: all other draws stay as they were. A shard that
begins a new region therefore takes keys only into itself.

Placement needs no shuffle and no table: it is an expression of the key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHARDS_PER_RACK = 4
RACKS_PER_REGION = 2


@dataclass(frozen=True)
class Leaf:
    """One shard, its place in the tree and its weight (0 takes no keys)."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def shard_tree(
    shards: int, shards_per_rack: int = SHARDS_PER_RACK, racks_per_region: int = RACKS_PER_REGION
) -> list[Leaf]:
    """Shards 0 to ``shards - 1`` of equal weight, filling racks and regions in order."""
    racks = [i // shards_per_rack for i in range(shards)]
    return [Leaf(f"region{r // racks_per_region}", f"rack{r}", i) for i, r in enumerate(racks)]


def _draw(key: Column, name: str, weight: float) -> Column:
    unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11).cast("double") + 0.5) / float(1 << 53)
    return -F.log(unit) / F.lit(float(weight))


def _choose(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The outcome of the child with the smallest draw; the first one on equal draws."""
    if len(children) == 1:
        return children[0][2]
    draws = F.array(*[_draw(key, name, weight) for name, weight, _ in children])
    place = F.array_position(draws, F.array_min(draws))
    out = F.when(place == 1, children[0][2])
    for i, (_, _, outcome) in enumerate(children[1:], 2):
        out = out.when(place == i, outcome)
    return out


def shard_of(key: Column, tree: Sequence[Leaf]) -> Column:
    """Shard of a key: a region is drawn, then one of its racks, then one of the rack's shards."""
    levels: dict[str, dict[str, list[Leaf]]] = {}
    for leaf in tree:
        if leaf.weight > 0:
            levels.setdefault(leaf.region, {}).setdefault(leaf.rack, []).append(leaf)
    if not levels:
        raise ValueError("the tree has no shard with a weight above 0")
    regions = []
    for region, racks in levels.items():
        inner = []
        for rack, leaves in racks.items():
            shards = [(f"{region}/{rack}/{x.shard}", x.weight, F.lit(x.shard)) for x in leaves]
            inner.append((f"{region}/{rack}", sum(x.weight for x in leaves), _choose(key, shards)))
        regions.append((region, sum(w for _, w, _ in inner), _choose(key, inner)))
    return _choose(key, regions)


def write_shards(docs: DataFrame, path: str, tree: Sequence[Leaf], key: str = "doc_id") -> None:
    """Write ``docs`` under ``path`` as one folder ``shard=N`` for each shard that gets rows.

    Rows go where their key says: repeated rows and rows without a key (which
    count as one key) share a shard. An own column ``shard`` is replaced. Rows
    are rebalanced by shard before writing, so a large shard is written by
    many tasks and a small one as few files.
    """
    placed = docs.withColumn("shard", shard_of(F.col(key), tree))
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows written by ``write_shards`` with their ``shard``, ``file`` and ``place`` in the file; none for an empty table."""
    fields = [f for f in schema.fields if f.name.lower() not in ("shard", "file", "place")]
    rows = spark.read.schema(T.StructType([*fields, T.StructField("shard", T.IntegerType())])).parquet(path)
    return rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))


def add_slots(rows: DataFrame) -> DataFrame:
    """Replace ``file`` and ``place`` of all rows of ``read_shards`` by ``slot``, each row's gapless number in its shard.

    A slot is the row's place in its file plus the rows of the shard's earlier
    files. The rows meet one number per file in a join, so take only the
    needed columns first.
    """
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("shard", "file").agg((F.max("place") + 1).alias("rows"))
    files = files.select("file", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    return rows.join(files, "file").withColumn("slot", F.col("before") + F.col("place")).drop("file", "place", "before")
