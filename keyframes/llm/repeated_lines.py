"""Remove repeated lines and sentences across a corpus.

Every text is cut into its lines, and these into their sentences. A sentence with too few
words is taken together with its neighbours, so that copied passages of short sentences
are found too. Each such unit is normalised and hashed; of all units with one digest, the
earliest stays and the others become spans to remove, with their places in the original
text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyframes.llm.spans import replace_spans
from keyframes.llm.storage import numbered, stored

#: Units of fewer words repeat by chance and always stay.
LEAST_WORDS = 8

_SENTENCE = re.compile(r"[^\n]+?(?:[.!?](?=\s)|(?=\n)|\Z)")


def units(text: str, least_words: int = LEAST_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, digest) of each unit, in code points.

    A unit is a sentence with enough words. From a shorter one, one unit goes on over the
    sentences after it and one goes back over those before it, each until it has enough:
    the first finds the sentence at the start of a copied passage, the second at its end.

    Lower case and single spaces make equal what differs only in those.
    """
    sentences = []
    for match in _SENTENCE.finditer(text):
        if words := match[0].lower().split():
            start = match.start() + len(match[0]) - len(match[0].lstrip())
            sentences.append((start, match.end(), len(words), " ".join(words)))
    ranges = {}
    for at, (_, _, count, _) in enumerate(sentences):
        low = high = at
        total = count
        while total < least_words and high + 1 < len(sentences):
            high += 1
            total += sentences[high][2]
        if total >= least_words:
            ranges[at, high] = None
        total = count
        while total < least_words and low:
            low -= 1
            total += sentences[low][2]
        if total >= least_words:
            ranges[low, at] = None
    for low, high in ranges:
        words = " ".join([s[3] for s in sentences[low : high + 1]])
        yield sentences[low][0], sentences[high][1], xxhash.xxh3_128_digest(words)


def _merged(places: DataFrame) -> DataFrame:
    """``places`` (id, start, end, first_id) with one row for each run of overlapping ones.

    Places with one id and start are joined first, so an id has no more rows than its
    longest text has characters, however many rows share it.
    """
    places = places.groupBy("id", "start").agg(F.max("end").alias("end"), F.min("first_id").alias("first_id"))
    order = Window.partitionBy("id").orderBy("start")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    places = places.withColumn("begins", F.coalesce(F.col("start") >= reached, F.lit(True)).cast("int"))
    places = places.withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    runs = places.groupBy("id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("first_id", "start").alias("first_id")
    )
    return runs.drop("run")


def find_repeats(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS
) -> DataFrame:
    """One row per repeated passage that is to go: ``id_col``, ``start``, ``end``, ``first_id``.

    Offsets are code points of the original text, ends exclusive. Of equal units, the one
    with the smallest (id, start) stays, whole even where a text goes on repeating it.
    Overlapping units that are to go make one passage; ``first_id`` is the document that
    has the start of it first. Digests are counted in partial sums, so a line may repeat
    in any number of documents.

    A null or empty text has no units. Repeated rows with one id hold the same places, so
    their first copy's units stay in all of them, and each place is listed once. Rows
    without an id rank first. Other columns are left out. An empty table gives no rows.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                for unit in units(text.as_py() or "", least_words):
                    rows.append(row)
                    found.append(unit)
            columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int64(), pa.int64(), pa.binary()))] if found else []
            if columns:
                ids = batch.column(0).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays([ids, *columns], names=["id", "start", "end", "digest"])

    id_type = docs.select(id_col).schema[0].dataType.simpleString()
    found = docs.select(id_col, text_col).mapInArrow(cut, f"id {id_type}, start long, end long, digest binary")
    found = stored(found, "units")
    first = found.groupBy("digest").agg(F.min(F.struct("id", "start", "end")).alias("first"), F.count("*").alias("n"))
    # Stored, so that the join can deal the places of one frequent unit to several tasks.
    first = stored(first.where("n > 1").select("digest", "first"), "repeated")
    later = found.join(first, "digest").where(~F.struct("id", "start", "end").eqNullSafe(F.col("first")))
    begin = F.when(F.col("id") == F.col("first.id"), F.greatest("start", "first.end")).otherwise(F.col("start"))
    places = later.select("id", begin.alias("start"), "end", F.col("first.id").alias("first_id")).where("start < end")
    return _merged(places).select(F.col("id").alias(id_col), "start", "end", "first_id")


def remove_repeats(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    out_col: str = "removed",
    least_words: int = LEAST_WORDS,
) -> DataFrame:
    """``docs`` without their repeated passages, and ``out_col`` with the places of these.

    ``out_col`` is an array of (start, end) in code points of the original text, in order
    and empty where nothing went. The passages are those of ``find_repeats``, but every
    row counts as a document of its own: of repeated rows, the first keeps its text, and
    rows that share an id or have none each lose their own repeats.

    A null text stays null. A column named ``out_col`` is replaced and all others stay.
    An empty table gives an empty result.
    """
    columns = [c for c in docs.columns if c != out_col]
    rows = numbered(docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc")), "_row")
    text = F.col("doc")[text_col]
    keyed = rows.select(F.struct(F.col("doc")[id_col].alias("id"), F.col("_row").alias("row")).alias("_key"), text.alias("text"))
    places = find_repeats(keyed, id_col="_key", text_col="text", least_words=least_words)
    places = places.groupBy(F.col("_key.row").alias("_row")).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_places"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    found = rows.join(places, "_row", "left").withColumn("_places", F.coalesce("_places", none))
    cleaned = replace_spans(text, F.col("_places"))
    kept = [(cleaned if c == text_col else F.col("doc")[c]).alias(c) for c in columns]
    return found.select(*kept, F.col("_places").alias(out_col))
