"""How customer ids and brand owner spellings relate across the history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywatch.operators.compare import drop_null_keys
from daywatch.operators.components import linked_groups
from daywatch.sources.paths import materialize

LINK = ["customers_id", "brand_owner"]


def owner_links(product_hist: DataFrame, search_hist: DataFrame) -> DataFrame:
    """Distinct (customers_id, exact brand_owner) pairs seen in either table."""
    listing = drop_null_keys(product_hist, LINK).select(*LINK)
    search = drop_null_keys(search_hist, LINK).select(*LINK)
    return listing.union(search).distinct()


def owner_customer_components(product_hist: DataFrame, search_hist: DataFrame) -> DataFrame:
    """Customer ids grouped with every id reachable through shared owner texts.

    ``component_id`` is the smallest id of the component; ``n_customers`` and
    ``n_owners`` count its distinct ids and exact owner texts.
    """
    links = materialize(owner_links(product_hist, search_hist), "owner-links")
    first = links.groupBy("brand_owner").agg(F.min("customers_id").alias("first_id"))
    groups = linked_groups(links.join(first, "brand_owner"), "customers_id", "first_id")
    labels = groups.withColumnRenamed("group", "component_id")
    owners = (
        links.join(labels, "customers_id")
        .groupBy("component_id")
        .agg(F.count_distinct("brand_owner").cast("bigint").alias("n_owners"))
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).cast("bigint").alias("n_customers"))
    return labels.join(sizes, "component_id").join(owners, "component_id").select(
        "customers_id", "component_id", "n_customers", "n_owners"
    )
