"""Replace stretches of a text column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column, mask: str) -> Column:
    """The text with every stretch of ``spans`` replaced by ``mask``.

    ``spans`` is an array of structs with ``start`` and ``end`` in code points,
    ordered by start; overlapping ones are replaced as one. A text without
    spans, null included, stays as it is.
    """
    begin = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))

    def step(acc: Column, span: Column) -> Column:
        kept = F.concat(F.substring(text, acc["at"] + 1, span["start"] - acc["at"]), F.lit(mask))
        parts = F.when(span["start"] >= acc["at"], F.array_append(acc["parts"], kept)).otherwise(acc["parts"])
        return F.struct(parts.alias("parts"), F.greatest(acc["at"], span["end"]).alias("at"))

    def finish(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, step, finish)).otherwise(text)
