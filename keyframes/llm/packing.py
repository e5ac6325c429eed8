"""Pack token sequences of documents into training sequences of a fixed length.

Bounded-space online best-fit. A bin is one training sequence. Each arriving piece
goes to the open bin with the least free space that still holds it. At most
``open_bins`` bins are open at a time; when another is needed, the fullest closes.
The free spaces of the open bins form a bitset, so the best fit is the lowest set
bit at or above the piece's length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyframes.llm.word_pieces import encoder

SEQUENCE_TOKENS = 4096
OPEN_BINS = 256
#: Rows whose pieces are placed longest first. In much longer runs, the long pieces close
#: bins before the short ones that would fill them arrive.
RUN_ROWS = 1000

PACKED = "piece int, start long, length long, ids binary, sequence_id long, offset long"


class OpenBins:
    """The open bins of one packing run."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self._spaces = 0  # bit f is set while a bin with f free tokens is open
        self._by_space: dict[int, list[int]] = defaultdict(list)
        self._open = 0
        self._made = 0

    def _take(self, space: int) -> int:
        found = self._by_space[space]
        sequence = found.pop()
        if not found:
            self._spaces &= ~(1 << space)
        self._open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The bin and the offset in it for a piece of ``length`` tokens."""
        fitting = self._spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self._open == self.limit:
                self._take((self._spaces & -self._spaces).bit_length() - 1)
            sequence, space = self._made, self.capacity
            self._made += 1
        if space > length:
            self._by_space[space - length].append(sequence)
            self._spaces |= 1 << (space - length)
            self._open += 1
        return sequence, self.capacity - space


def pack_documents(
    docs: DataFrame,
    definition: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 1,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """One row per piece: its document, its token ids and its place in a sequence.

    ``definition`` is the JSON text of a tokenizers file. Each document is its ids and
    ``end_id``; only a document longer than ``capacity`` is cut, into pieces of
    ``capacity`` tokens and a shorter last one. Every task packs the rows that it
    reads, longest first within each run of ``RUN_ROWS`` rows, with no shuffle.

    A null text counts as empty and gives one piece holding ``end_id``. Repeated rows
    are packed once each, and a null id is kept. Other columns are left out. An empty
    table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    id_field = docs.select(id_col).schema[0]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = encoder(shared.value)
        end = np.array([end_id], "<u4").tobytes()
        bins = OpenBins(capacity, open_bins)
        first = TaskContext.get().partitionId() << 36
        for batch in (b.slice(at, RUN_ROWS) for b in batches for at in range(0, b.num_rows, RUN_ROWS)):
            pieces = []
            for row, text in enumerate(batch.column(1)):
                ids = pieces_of.encode(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    pieces.append((row, piece, at // 4, ids[at : at + 4 * capacity]))
            pieces.sort(key=lambda p: -len(p[3]))
            placed = [bins.place(len(p[3]) // 4) for p in pieces]
            for at in range(0, len(pieces), 2000):
                some, where = pieces[at : at + 2000], placed[at : at + 2000]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array([p[0] for p in some], pa.int64())),
                        pa.array([p[1] for p in some], pa.int32()),
                        pa.array([p[2] for p in some], pa.int64()),
                        pa.array([len(p[3]) // 4 for p in some], pa.int64()),
                        pa.array([p[3] for p in some], pa.binary()),
                        pa.array([first + w[0] for w in where], pa.int64()),
                        pa.array([w[1] for w in where], pa.int64()),
                    ],
                    names=[id_field.name, "piece", "start", "length", "ids", "sequence_id", "offset"],
                )

    rows = docs.select(F.col(id_col), F.col(text_col).cast("binary").alias("_text"))
    return rows.mapInArrow(pack, f"`{id_field.name}` {id_field.dataType.simpleString()}, {PACKED}")
