"""Learned baselines: what normal movement looks like per store, and tomorrow's expected counts.

Both models are fitted and applied with grouped aggregates and windows over
daily summaries (one row per key and day), never over raw rows, and never
gather more than one key's daily series in a task. The history is scanned
once per model.

* ``listing_anomaly_model`` learns, per store and measure (listing count,
  void count, mean rating), the median and the median absolute deviation
  (MAD) of the day-over-day change over the training days before ``as_of``,
  and scores the change on ``as_of`` as a robust z-score. Percentiles are
  mergeable sketches (``percentile_approx``), so a long history never has to
  be sorted per store.
* ``listing_count_forecast`` forecasts each (store, customer)'s listing count
  one day ahead from the previous ``window`` days of a dense daily series
  (missing days count as 0): the median is the forecast and the MAD gives the
  interval. Every day of the history is forecast from the days before it
  (a backtest), plus the day after the latest date. An actual below the
  interval flags a probable missed load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daywatch.functions.dates import DateLike, lit_date, previous_day
from daywatch.functions.measures import mean_of, summed
from daywatch.operators.compare import DateSpan, compare_days, drop_null_keys
from daywatch.operators.rollup import listing_components
from daywatch.sources.paths import materialize

STORE = ["region", "online_store"]
STORE_CUSTOMER = ["region", "online_store", "customers_id"]
# Scale factor that turns a MAD into a standard deviation for normal data.
MAD_TO_SD = 1.4826
# Scale factor that turns a mean absolute deviation into a standard deviation for normal data.
MEANAD_TO_SD = 1.2533
PERCENTILE_ACCURACY = 1000


def _store_days(product_hist: DataFrame, span: DateSpan) -> DataFrame:
    """One row per (report_date, store) over the span and its baseline day, with every measure's components."""
    comps = listing_components(product_hist).where(
        F.col("report_date").between(lit_date(previous_day(span.start)), lit_date(span.end))
    )
    not_void = F.col("availability") != F.lit("void")
    return comps.groupBy("report_date", *STORE).agg(
        F.sum("n_rpc").alias("listing_count"),
        F.sum(F.when(F.col("availability") == F.lit("void"), F.col("n_rpc"))).alias("void_count"),
        F.sum(F.when(not_void, F.col("rating_sum"))).alias("rating_sum"),
        F.sum(F.when(not_void, F.col("rating_n"))).alias("rating_n"),
    )


def _store_movements(product_hist: DataFrame, span: DateSpan) -> DataFrame:
    """Per (report_date, store, measure): today's value, yesterday's value and the change.

    The history is scanned once into a small per-store daily table (written to
    the checkpoint folder); the three measures are aligned from that table.
    """
    days = materialize(drop_null_keys(_store_days(product_hist, span), STORE), "store_days")
    measures = {
        "listing_count": summed("listing_count"),
        "void_count": summed("void_count"),
        "mean_rating": mean_of("rating_sum", "rating_n"),
    }
    out = None
    for name, measure in measures.items():
        aligned = compare_days(days, STORE, measure, span, fill_value=0.0, value_type="double", diffs=False)
        piece = aligned.select("report_date", *STORE, F.lit(name).alias("measure"), "tday", "yday")
        out = piece if out is None else out.unionByName(piece)
    return materialize(out.withColumn("change", F.col("tday") - F.col("yday")), "store_movements")


def listing_anomaly_model(
    product_hist: DataFrame,
    as_of: DateLike,
    training_days: int | None = None,
    threshold: float = 3.5,
    min_training_days: int = 7,
) -> DataFrame:
    """Score each store's day-over-day change on ``as_of`` against its learned normal movement.

    Output per (region, online_store, measure): today's and yesterday's value,
    the change, the learned median change and scale (MAD x 1.4826, or mean
    absolute deviation x 1.2533 when the MAD is 0), the number of training
    days, the robust z-score and ``is_anomaly`` (|score| > ``threshold``; null
    with fewer than ``min_training_days`` of history). It learns from every
    date before ``as_of``, or from the last ``training_days``. A store whose changes never
    varied has scale 0: any other change then scores as infinite, the same
    change as 0.
    """
    if training_days is None:
        start = product_hist.where(F.col("report_date") < lit_date(as_of)).agg(F.min("report_date")).first()[0]
    else:
        start = previous_day(as_of, training_days)
    start = start or previous_day(as_of)
    movements = _store_movements(product_hist, DateSpan.of(start, as_of))
    training = movements.where(F.col("report_date") < lit_date(as_of))
    median = training.groupBy(*STORE, "measure").agg(
        F.percentile_approx("change", 0.5, PERCENTILE_ACCURACY).alias("median_change"),
        F.count(F.lit(1)).alias("training_days"),
    )
    spread = F.abs(F.col("change") - F.col("median_change"))
    deviation = training.join(median, [*STORE, "measure"]).groupBy(*STORE, "measure").agg(
        F.percentile_approx(spread, 0.5, PERCENTILE_ACCURACY).alias("mad"),
        F.avg(spread).alias("mean_ad"),
    )
    # When more than half the training changes equal the median the MAD is 0;
    # the mean absolute deviation then gives the scale.
    scale = F.when(F.col("mad") > 0, F.col("mad") * F.lit(MAD_TO_SD)).otherwise(F.col("mean_ad") * F.lit(MEANAD_TO_SD))
    model = median.join(deviation, [*STORE, "measure"]).withColumn("scale", scale)
    today = movements.where(F.col("report_date") == lit_date(as_of))
    scored = today.join(model, [*STORE, "measure"], "left")
    offset = F.col("change") - F.col("median_change")
    score: Column = (
        F.when(F.col("scale") > 0, offset / F.col("scale"))
        .when(offset == 0, F.lit(0.0))
        .when(offset > 0, F.lit(float("inf")))
        .when(offset < 0, F.lit(float("-inf")))
    )
    return scored.select(
        "report_date",
        *STORE,
        "measure",
        "tday",
        "yday",
        "change",
        F.col("median_change").cast("double").alias("median_change"),
        F.col("scale").cast("double").alias("scale"),
        F.coalesce(F.col("training_days"), F.lit(0)).cast("bigint").alias("training_days"),
        score.alias("score"),
        F.when(F.col("training_days") >= min_training_days, F.abs(score) > threshold).alias("is_anomaly"),
    )


def listing_count_forecast(product_hist: DataFrame, window: int = 7, width: float = 3.0) -> DataFrame:
    """One-day-ahead listing-count forecasts per (region, store, customer) for every day of the history.

    Each key's series is made dense from its first loaded date to the day
    after the table's latest date (days without rows count 0). The forecast
    for day ``d`` is the median of the ``window`` days before ``d``; the
    interval is that median +- ``width`` x MAD x 1.4826 (at least +-1).
    ``actual`` is null for the day after the latest date; ``is_miss`` marks
    actual counts below the interval, the sign of a missed or partial load.
    """
    rows = drop_null_keys(product_hist, STORE_CUSTOMER)
    daily = rows.groupBy("report_date", *STORE_CUSTOMER).agg(F.count("trusted_rpc").alias("actual"))
    last = product_hist.agg(F.max("report_date")).first()[0]
    if last is None:
        last = previous_day("1970-01-02")
    spans = daily.groupBy(*STORE_CUSTOMER).agg(F.min("report_date").alias("first"))
    calendar = spans.select(
        *STORE_CUSTOMER, F.explode(F.sequence("first", F.date_add(lit_date(last), 1))).alias("report_date")
    )
    series = calendar.join(daily, ["report_date", *STORE_CUSTOMER], "left").select(
        "report_date",
        *STORE_CUSTOMER,
        F.when(F.col("report_date") > lit_date(last), F.lit(None))
        .otherwise(F.coalesce(F.col("actual"), F.lit(0)))
        .cast("bigint")
        .alias("actual"),
    )
    past = Window.partitionBy(*STORE_CUSTOMER).orderBy("report_date").rowsBetween(-window, -1)
    with_history = series.withColumn("_past", F.collect_list("actual").over(past))
    median = F.expr("CASE WHEN size(_past) = 0 THEN NULL ELSE element_at(array_sort(_past), CAST(ceil(size(_past) / 2.0) AS INT)) END")
    deviations = F.transform(F.col("_past"), lambda x: F.abs(x - F.col("forecast")))
    mad = F.expr("element_at(array_sort(_dev), CAST(ceil(size(_dev) / 2.0) AS INT))")
    out = (
        with_history.withColumn("forecast", median.cast("double"))
        .withColumn("_dev", deviations)
        .withColumn("_spread", F.greatest(F.lit(1.0), F.lit(width * MAD_TO_SD) * mad.cast("double")))
        .withColumn("lower", F.greatest(F.lit(0.0), F.col("forecast") - F.col("_spread")))
        .withColumn("upper", F.col("forecast") + F.col("_spread"))
    )
    return out.where(F.col("forecast").isNotNull()).select(
        "report_date",
        *STORE_CUSTOMER,
        "forecast",
        "lower",
        "upper",
        "actual",
        (F.col("actual") < F.col("lower")).alias("is_miss"),
    )
