"""daywatch: day-over-day data-quality checks for dated snapshot tables on Spark.

The package compares each report date of a listing or search history with the
day before (or any earlier baseline) per region, store and customer, and flags
unusual movements in listing counts, availability states, search coverage,
search scores, review counts, ratings and price changes.

Layout:

* ``functions`` - column-expression helpers: dates, threshold rules, measures, text.
* ``operators`` - reusable DataFrame operators (day alignment, rollups, graph
  components, streaks).
* ``sources`` - declared table schemas, readers, snapshot ingest and file sinks.
* ``plans`` - the checks and reports built from those operators.
* ``streaming`` - Structured Streaming versions of the continuous checks.

Every public function takes and returns DataFrames (or paths for sinks) and
never collects data to the driver beyond single scalars.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
