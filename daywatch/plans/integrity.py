"""Whether the histories, the catalogue and the schedules point to customers and stores that exist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The links of each table: name, number column and text column (one of them or both).
HISTORY_LINKS = (("customer", "customers_id", None), ("store", None, "online_store"), ("owner", "customers_id", "brand_owner"))
LINKS = {
    "product_hist": HISTORY_LINKS,
    "search_hist": HISTORY_LINKS,
    "geo_hist": HISTORY_LINKS,
    "products": (("customer", "customer_id", None), ("store", "online_store_id", None)),
    "customers_reports": (("customer", "customer_id", None),),
}
VALUE = ("link", "number", "name")


def _value(link: str, number: str | None, name: str | None) -> Column:
    known = [F.col(c).isNotNull() for c in (number, name) if c]
    return F.struct(
        F.lit(link).alias("link"),
        (F.col(number) if number else F.lit(None)).cast("bigint").alias("number"),
        (F.col(name) if name else F.lit(None)).cast("string").alias("name"),
        (known[0] if len(known) == 1 else known[0] & known[1]).alias("known"),
    )


def _linked_values(rows: DataFrame, table: str) -> DataFrame:
    """Each distinct value of each link of a table, with the number of rows that have it."""
    links = LINKS[table]
    columns = list(dict.fromkeys(c for _, number, name in links for c in (number, name) if c))
    # Many rows share few combinations, so each row is counted before it is written out once for each link.
    seen = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    values = seen.select("n", F.explode(F.array(*[_value(*link) for link in links])).alias("v"))
    return values.groupBy(F.lit(table).alias("table_name"), "v.link", "v.number", "v.name", "v.known").agg(F.sum("n").alias("n"))


def integrity_report(tables: dict[str, DataFrame], customers: DataFrame, online_stores: DataFrame) -> DataFrame:
    """Rows per table and link: all, those without a value, and those whose value leads nowhere.

    ``tables`` holds the tables of ``LINKS`` by name. Links are 'customer' (the
    id exists), 'store' (the store's name or id exists) and 'owner' (the
    customer with this id has exactly this name). Every link has a row, also
    where a table is empty or nothing is wrong.
    """
    values = None
    for name in LINKS:
        part = _linked_values(tables[name], name)
        values = part if values is None else values.unionByName(part)

    targets = [
        customers.select(_value("customer", "id", None).alias("v")),
        customers.select(_value("owner", "id", "name").alias("v")),
        online_stores.select(_value("store", "id", None).alias("v")),
        online_stores.select(_value("store", None, "name").alias("v")),
    ]
    known = targets[0]
    for part in targets[1:]:
        known = known.unionByName(part)
    known = known.where("v.known").select("v.link", "v.number", "v.name").distinct().withColumn("found", F.lit(True))

    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in VALUE]
    checked = values.alias("a").join(known.alias("b"), same, "left")
    broken = F.col("known") & F.col("found").isNull()
    counts = checked.groupBy("table_name", "a.link").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(~F.col("known"), F.col("n"))).alias("n_null"),
        F.sum(F.when(broken, F.col("n"))).alias("n_broken"),
        F.count(F.when(broken, F.lit(1))).alias("n_broken_values"),
    )
    every = [(table, link[0]) for table, links in LINKS.items() for link in links]
    every = customers.sparkSession.createDataFrame(every, "table_name string, link string")
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_null", "n_broken", "n_broken_values")]
    return every.join(counts, ["table_name", "link"], "left").select("table_name", "link", *filled)
