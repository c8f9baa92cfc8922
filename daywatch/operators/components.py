"""Connected groups of linked ids with DataFrames.

Every id takes the smallest label among its neighbours, and then the label of
that label, which halves the way still to go: the rounds grow with the
logarithm of the longest chain, not with its length. A round is a few joins
and aggregations that combine before each shuffle; whether a label changed is
the only value brought to the driver. Each round's labels are written as a
table in the shared folder, so rounds neither grow the plan nor are lost with
an executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywatch.sources.paths import materialize


def linked_groups(links: DataFrame, left: str, right: str) -> DataFrame:
    """``left, group`` for every id in ``links(left, right)``; the group is the smallest id reachable over links."""
    a, b = F.col(left).alias("id"), F.col(right).alias("id")
    both = links.select(a, F.col(right).alias("near")).unionByName(links.select(b, F.col(left).alias("near")))
    both = materialize(both.where("id is not null and near is not null").distinct(), "links")
    labels = materialize(both.groupBy("id").agg(F.least("id", F.min("near")).alias("label")), "labels")
    changed = True
    while changed:
        reached = both.join(labels.select(F.col("id").alias("near"), "label"), "near").groupBy("id").agg(F.min("label").alias("new"))
        nearer = labels.join(reached, "id").select("id", "label", F.least("label", "new").alias("new"))
        ahead = labels.select(F.col("id").alias("new"), F.col("label").alias("jump"))
        moved = nearer.join(ahead, "new").select("id", F.col("jump").alias("new"), (F.col("jump") < F.col("label")).alias("changed"))
        moved = materialize(moved, "labels")
        changed = not moved.where("changed").isEmpty()
        labels = moved.select("id", F.col("new").alias("label"))
    return labels.select(F.col("id").alias(left), F.col("label").alias("group"))
