"""Streaming jobs: results equal the batch jobs, whatever the batching, across restarts."""

from __future__ import annotations

import os

import pytest

from keyframes.operators.cells import latest_cells
from keyframes.operators.movies import current_ratings
from keyframes.streaming.seen_lines import SeenLines


def split_into_files(df, folder, order_col, parts):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order (the stream's arrival order)."""
    ranged = df.repartitionByRange(parts, order_col).sortWithinPartitions(order_col)
    ranged.write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_seen_lines_of_any_number(spark, tmp_path):
    numbers = [[0, 7, 8, 32767, 32768, -1, 2**40, None, None, 7], [0, 1, 7, 32768, 32769, -2, 2**40 + 1, None], [1, 8, -1, -2, 9]]
    seen, found = SeenLines(str(tmp_path / "lines")), []
    for batch_id, own in enumerate(numbers):
        batch = spark.createDataFrame([(n, 1.0) for n in own], "line_no long, rating double")
        for _ in range(2):  # The second time is a replay.
            found.append({r.line_no for r in seen.new_in(batch, batch_id).collect()})
            seen.add(batch, batch_id)
    assert found[::2] == found[1::2] == [set(numbers[0]), {1, 32769, -2, 2**40 + 1}, {9}]
