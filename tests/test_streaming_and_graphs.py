"""Streaming counts against batch counts (with a restart), graph components against a brute-force
union-find, and approximate aggregates against exact ones within their stated bounds."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import uuid

from pyspark.sql import functions as F

from daywatch import jobs
from daywatch.plans import approx, history, owners
from daywatch.streaming import listings as stream

from .builders import TODAY, YDAY, listing, listing_frame, listings
from .compare import spark_rows
from .conftest import data_dir


def _arrivals(spark, folder: str, batches: list[list[tuple]], first: int = 0) -> str:
    for i, rows in enumerate(batches, start=first):
        listing_frame(spark, rows).coalesce(1).write.parquet(f"{folder}/source/{i:03d}")
    return f"{folder}/source/*/*.parquet"


def test_stream_counts_late_rows_and_survives_a_restart(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex[:8]}")
    early = listings(30, availability="void", report_date=YDAY) + listings(60, availability="void")
    late_for_yesterday = listings(25, "L", availability="void", report_date=YDAY)
    late_unknowns = listings(3, "U", availability="unknown", report_date=YDAY) + [listing(availability="unknown",
                                                                                          trusted_rpc=None)]
    source = _arrivals(spark, folder, [early])
    root = f"{folder}/out"
    stream.run_listing_stream(spark, source, root)
    alerts = stream.void_spike_alerts(spark, root).collect()
    assert [(a.report_date, a.tday, a.yday) for a in alerts] == [(TODAY, 60, 30)]
    # More files land; the stream restarts from its checkpoint.
    _arrivals(spark, folder, [late_for_yesterday, late_unknowns], first=1)
    stream.run_listing_stream(spark, source, root)
    everything = listing_frame(spark, early + late_for_yesterday + late_unknowns)
    batch_counts = everything.groupBy("report_date", "region", "online_store").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("trusted_rpc").alias("n_rpc")
    )
    assert spark_rows(stream.listing_counts(spark, root)) == spark_rows(batch_counts)
    # The late void rows raised yesterday to 55, so today's alert no longer holds.
    assert stream.void_spike_alerts(spark, root).count() == 0
    unknown = stream.unknown_alerts(spark, root).collect()
    assert sorted((u.report_date, u.rpc_count) for u in unknown) == [(YDAY, 3), (TODAY, 0)]


def test_stream_over_shared_tables_equals_batch(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex[:8]}")
    product_hist = jobs.load_tables(spark, data_dir("sf0.001")).product_hist
    day = F.floor(F.unix_micros("captured_at") / F.lit(86_400_000_000))
    days = sorted(r[0] for r in product_hist.select(day).distinct().collect())
    for i, d in enumerate(days):
        product_hist.where(day == F.lit(d)).coalesce(1).write.parquet(f"{folder}/source/{i:03d}")
    root = f"{folder}/out"
    stream.run_listing_stream(spark, f"{folder}/source/*/*.parquet", root, files_per_batch=4)
    batch = product_hist.groupBy("report_date", "region", "online_store").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("trusted_rpc").alias("n_rpc")
    )
    assert spark_rows(stream.listing_counts(spark, root)) == spark_rows(batch)
    assert spark_rows(stream.void_spike_alerts(spark, root)) == spark_rows(history.void_spike_history(product_hist))


def test_a_batch_writes_few_files_however_many_partitions_its_state_has(spark, scratch_dir):
    folder = os.path.join(scratch_dir, f"stream-{uuid.uuid4().hex[:8]}")
    rows = [listing(online_store=f"store {i}", availability="void", report_date=day) for i in range(40) for day in (YDAY, TODAY)]
    source = _arrivals(spark, folder, [rows])
    stream.start_count_stream(spark, source, f"{folder}/out").awaitTermination()
    for day in (YDAY, TODAY):
        assert len(glob.glob(f"{folder}/out/store_day_counts/_batch=0/report_date={day}/*.parquet")) == 1
    assert len(glob.glob(f"{folder}/out/void_alerts/_batch=0/*.parquet")) == 1
    assert stream.listing_counts(spark, f"{folder}/out").count() == 80


def test_alerts_are_evaluated_around_changed_days_without_a_join(spark):
    def counts(*rows):
        return spark.createDataFrame([(day, "UK", store, n, n, n) for day, store, n in rows], stream.STORE_DAY_COUNTS)

    before = YDAY - dt.timedelta(days=1)
    changed = counts((YDAY, "a", 30), (YDAY, None, 90))
    current = counts((before, "a", 5), (YDAY, "a", 30), (YDAY, None, 90), (TODAY, "a", 60), (TODAY, "b", 70))
    alerts = stream.void_alerts_around(changed, current)
    found = {(r.report_date, r.online_store, r.tday, r.yday, r.fires) for r in alerts.collect()}
    assert found == {(YDAY, "a", 30, 5, True), (TODAY, "a", 60, 30, True)}
    plan = alerts._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Broadcast" not in plan


def _union_find(links: list[tuple[int, str]]) -> dict[int, int]:
    parent: dict[object, object] = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for cid, owner in links:
        a, b = find(("c", cid)), find(("o", owner))
        if a != b:
            parent[a] = b
    groups: dict[object, list[int]] = {}
    for cid, _ in links:
        groups.setdefault(find(("c", cid)), []).append(cid)
    return {cid: min(members) for members in groups.values() for cid in members}


def test_owner_components_match_union_find(spark):
    # A chain 1 - "A" - 2 - "a " - 3, and a separate customer 9.
    rows = [
        listing(customers_id=1, brand_owner="A"),
        listing(customers_id=2, brand_owner="A"),
        listing(customers_id=2, brand_owner="a "),
        listing(customers_id=3, brand_owner="a ", report_date=YDAY),
        listing(customers_id=9, brand_owner="Z"),
        listing(customers_id=None, brand_owner="Z"),
        listing(customers_id=4, brand_owner=None),
    ]
    df = listing_frame(spark, rows)
    out = {r.customers_id: r for r in owners.owner_customer_components(df, df.where(F.lit(False))).collect()}
    assert {k: v.component_id for k, v in out.items()} == {1: 1, 2: 1, 3: 1, 9: 9}
    assert (out[3].n_customers, out[3].n_owners) == (3, 2)
    assert (out[9].n_customers, out[9].n_owners) == (1, 1)


def test_owner_components_on_shared_tables(spark):
    tables = jobs.load_tables(spark, data_dir("odd"))
    links = owners.owner_links(tables.product_hist, tables.search_hist).collect()
    expected = _union_find([(r.customers_id, r.brand_owner) for r in links])
    got = owners.owner_customer_components(tables.product_hist, tables.search_hist).collect()
    assert {r.customers_id: r.component_id for r in got} == expected


def test_approximate_distinct_counts_within_bounds(spark):
    tables = jobs.load_tables(spark, data_dir("sf0.01"))
    est = approx.distinct_listings_approx(tables.product_hist)
    exact = tables.product_hist.groupBy("report_date", "region").agg(
        F.count_distinct("trusted_rpc").alias("exact"), F.count(F.lit(1)).alias("rows")
    )
    want = {(r.report_date, r.region): r for r in exact.collect()}
    got = {(r.report_date, r.region): r for r in est.collect()}
    assert got.keys() == want.keys()
    for key, r in got.items():
        assert r.n_rows == want[key].rows
        n = want[key].exact
        assert abs(r.approx_rpc - n) <= (2 if n <= 100 else math.ceil(0.03 * n)), (r, n)
    keys = ["report_date", "market", "online_store", "search_term"]
    cov = approx.search_coverage_approx(tables.search_hist)
    exact = (
        tables.search_hist.dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count_distinct("trusted_rpc").alias("exact"))
    )
    joined = cov.join(exact, keys, "full_outer").collect()
    bad = [r for r in joined if abs(r.approx_products - r.exact) > (2 if r.exact <= 100 else round(0.05 * r.exact))]
    assert len(bad) <= 0.01 * len(joined)


def test_approximate_quantiles_within_rank_error(spark):
    tables = jobs.load_tables(spark, data_dir("odd"))
    got = approx.rating_quantiles_approx(tables.product_hist).collect()
    usable = (
        tables.product_hist.where((F.col("availability") != "void") & ~F.isnan("normalised_ratings"))
        .where(F.col("normalised_ratings").isNotNull())
        .groupBy("report_date", "region", "online_store")
        .agg(F.sort_array(F.collect_list("normalised_ratings")).alias("v"))
    )
    values = {(r.report_date, r.region, r.online_store): r.v for r in usable.collect()}
    assert len(values) == len(got)
    for r in got:
        v = values[(r.report_date, r.region, r.online_store)]
        n = len(v)
        assert r.n_ratings == n
        allowance = max(1, math.ceil(0.01 * n))
        for q, x in ((0.5, r.p50), (0.9, r.p90)):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, y in enumerate(v) if y == x]
            assert ranks and min(abs(k - target) for k in ranks) <= allowance, (r, q)


def test_void_streaks_brute_force(spark):
    days = [dt.date(2024, 2, d) for d in (1, 2, 3, 5, 6, 7, 10)]
    rows = [listing(availability="void", report_date=d) for d in days]
    rows += [listing(availability="Void", report_date=dt.date(2024, 2, 4))]
    rows += [listing(availability="void", report_date=dt.date(2024, 2, 20), trusted_rpc="P2")]
    from daywatch.plans import listings as listing_plans

    out = {r.trusted_rpc: r for r in listing_plans.void_streaks(listing_frame(spark, rows)).collect()}
    assert (out["P1"].longest_streak, out["P1"].streak_end) == (3, dt.date(2024, 2, 7))
    assert (out["P2"].longest_streak, out["P2"].streak_end) == (1, dt.date(2024, 2, 20))


def test_versioned_table_replayed_batch_replaces_its_version(spark, scratch_dir):
    from pyspark.sql import types as T

    from daywatch.streaming.versioned import VersionedTable

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])
    table = VersionedTable(os.path.join(scratch_dir, f"versions-{uuid.uuid4().hex[:8]}"), schema, ["k"])
    assert table.current(spark).count() == 0
    table.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    table.write_batch(spark.createDataFrame([("a", 5)], schema), 1)
    # Batch 1 is replayed after a failure with different content: only the replay counts.
    table.write_batch(spark.createDataFrame([("a", 2), (None, 7)], schema), 1)
    assert sorted(spark_rows(table.current(spark)), key=repr) == sorted([("a", 2), ("b", 1), (None, 7)], key=repr)


def test_a_snapshot_takes_the_place_of_earlier_batches(spark, scratch_dir):
    from pyspark.sql import types as T

    from daywatch.streaming.versioned import VersionedTable

    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("d", T.LongType()), T.StructField("n", T.LongType())])
    table = VersionedTable(os.path.join(scratch_dir, f"versions-{uuid.uuid4().hex[:8]}"), schema, ["k", "d"], ["d"], snapshot_every=2)
    for batch in range(5):
        table.write_batch(spark.createDataFrame([("a", 1, batch), (f"b{batch}", 2, batch)], schema), batch)
    want = [("a", 1, 4), *[(f"b{i}", 2, i) for i in range(5)]]
    assert spark_rows(table.current(spark)) == want
    # The last batch is replayed after a snapshot was made.
    table.write_batch(spark.createDataFrame([("a", 1, 9), ("b4", 2, 4)], schema), 4)
    assert spark_rows(table.current(spark)) == [("a", 1, 9), *want[1:]]
    files = [f for f in table.current(spark).inputFiles() if "_batch=" in f]
    assert files and all("_batch=4" in f for f in files)
