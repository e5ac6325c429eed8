"""Which line numbers a stream has taken in, with one bit for each.

A line delivered again may come any time later, so its number is never forgotten. Line numbers
are positions in a file and lie close together: each chunk of 32,768 neighbouring ones is a
bitmap of 4 KB, and a batch adds bitmaps for the chunks that it has lines of. As with every log here,
a replayed batch adds the same bits again and is compared with earlier batches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyframes.streaming.upsert_log import BATCH_COLUMN, read_log, write_batch

SEEN_SCHEMA = "chunk bigint, bits binary"
_CHUNK_BITS = 15


class SeenLines:
    def __init__(self, path: str, line_col: str = "line_no"):
        self.path = path
        self.line_col = line_col
        self._chunk = F.shiftright(line_col, _CHUNK_BITS)
        self._place = F.col(line_col).bitwiseAND(F.lit((1 << _CHUNK_BITS) - 1))

    def new_in(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row for each line number of ``batch`` that no earlier batch had."""
        # Most numbers come once, so rows go straight to the task of their chunk, where repeats meet.
        lines = batch.withColumn("__own", self._chunk).repartition("__own").dropDuplicates(["__own", self.line_col])
        log = read_log(batch.sparkSession, self.path, SEEN_SCHEMA, keep_batch=True).where(F.col(BATCH_COLUMN) < batch_id)
        if log.isEmpty():
            return lines.drop("__own")
        seen = log.groupBy(F.col("chunk").alias("__chunk")).agg(F.bitmap_or_agg("bits").alias("__bits"))
        byte = F.substr("__bits", (F.shiftright(self._place, 3) + 1).cast("int"), F.lit(1))
        bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("bigint"), self._place.bitwiseAND(F.lit(7)).cast("int"))
        known = F.col("__own").eqNullSafe(F.col("__chunk")) & (F.col(self.line_col).isNull() | (bit == 1))
        return lines.join(seen, known, "left_anti").drop("__own")

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Remember the line numbers of ``batch``."""
        bits = batch.groupBy(self._chunk.alias("chunk")).agg(F.bitmap_construct_agg(self._place).alias("bits"))
        write_batch(bits, self.path, batch_id)
