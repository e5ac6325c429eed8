"""Cut or replace spans of texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_spans(text: Column, spans: Column, mark: str = "") -> Column:
    """``text`` with each of its ``spans`` (start, end in code points) replaced by ``mark``.

    Spans may overlap; each run of overlapping or touching ones leaves one ``mark``. A text
    without spans stays as it is, and a null one stays null.
    """
    places = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].cast("int").alias("start"), s["end"].cast("int").alias("end"))))

    def state(at: Column, out: Column, begun: Column) -> Column:
        return F.struct(at.alias("at"), out.alias("out"), begun.alias("begun"))

    def replace(done: Column, span: Column) -> Column:
        at, out = F.greatest(done["at"], span["end"]), done["out"]
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        joins = done["begun"] & (span["start"] <= done["at"])
        return F.when(joins, state(at, out, F.lit(True))).otherwise(state(at, F.concat(out, before, F.lit(mark)), F.lit(True)))

    def finish(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))

    start = state(F.lit(0), F.lit(""), F.lit(False))
    return F.when(F.size(spans) > 0, F.aggregate(places, start, replace, finish)).otherwise(text)
