"""What the search history says about visibility, and where it contradicts the listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daywatch.functions.text import canonical_term
from daywatch.plans.checks import VOID

SEARCH = ("report_date", "market", "online_store", "term")
HIT = ("report_date", "online_store", "trusted_rpc")


def share_of_search(search_hist: DataFrame) -> DataFrame:
    """Each customer's share of the distinct products found per date, market, store and search term.

    Terms that differ only in case or white space are one. Products without a
    customer count in the total. A product recorded for two customers counts
    for each, so shares can add up to more than 1.
    """
    found = search_hist.withColumn("term", canonical_term(F.col("search_term")))
    found = found.where(F.col("online_store").isNotNull() & F.col("term").isNotNull() & F.col("trusted_rpc").isNotNull())
    # One row for each product found. Counting its customers, and nobody for the total, needs the raw rows only once.
    products = found.groupBy(*SEARCH, "trusted_rpc").agg(F.collect_set("customers_id").alias("owners"))
    nobody = F.array(F.lit(None).cast("bigint"))
    counted = products.select(*SEARCH, F.explode(F.concat("owners", nobody)).alias("customers_id"))
    counted = counted.groupBy(*SEARCH, "customers_id").agg(F.count(F.lit(1)).alias("n_products"))
    # At most one row for each customer stands beside the total.
    totals = counted.where("customers_id is null").select(*SEARCH, F.col("n_products").alias("n_total"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in SEARCH]
    shares = counted.where("customers_id is not null").alias("a").join(totals.alias("b"), same)
    share = F.col("n_products") / F.col("n_total")
    return shares.select(*[f"a.{c}" for c in SEARCH], "customers_id", "n_products", "n_total", share.alias("share"))


def search_hits_without_listing(search_hist: DataFrame, product_hist: DataFrame) -> DataFrame:
    """Products found by search on a day on which their store has no listing of them, or only void ones.

    ``problem`` is 'missing' or 'void'. Rows are reduced to one for each
    product, store and day on both sides before they meet, so neither repeated
    rows nor a product found under many terms weigh on the join.
    """

    def keyed(rows: DataFrame) -> DataFrame:
        return rows.where(" and ".join(f"{c} is not null" for c in HIT))

    terms = keyed(search_hist).groupBy(*HIT, "search_term").agg(F.max("score").alias("score"))
    hits = terms.groupBy(*HIT).agg(F.count("search_term").alias("n_terms"), F.max("score").alias("max_score"))
    void = F.col("availability") == F.lit(VOID)
    # True if every known state is void, null if no state is known.
    listed = keyed(product_hist).groupBy(*HIT).agg(F.min(void).alias("only_void")).withColumn("listed", F.lit(True))
    problem = F.when(F.col("listed").isNull(), F.lit("missing")).when(F.col("only_void"), F.lit("void"))
    found = hits.join(listed, list(HIT), "left").withColumn("problem", problem)
    return found.where(F.col("problem").isNotNull()).select(*HIT, "problem", "n_terms", "max_score")
