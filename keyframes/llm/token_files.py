"""Token ids of a corpus in binary files with constant-time access by document key.

A file set is a Parquet folder whose rows are blocks. A block holds consecutive
documents in key order:

* ``payload``: their ids back to back, as unsigned 16-bit integers if the
  vocabulary fits and 32-bit ones otherwise (``width`` bytes each),
* ``keys`` and ``ends``: each record's key and the end of its ids in the payload,
* ``levels``, ``prints`` and ``records``: a minimal perfect hash over the keys. It
  maps a key to one slot; the slot holds the key's 32-bit fingerprint, which tells
  keys that were never stored from stored ones, and the key's first record in the block.

Spark's committer writes the files, so a lost task leaves no partial block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyframes.llm.word_pieces import encoder

BLOCK_TOKENS = 2_000_000

BLOCK = (
    "shard int, block int, start long, first_key long, last_key long, unkeyed int, n_tokens long, width int, "
    "payload binary, keys binary, ends binary, levels array<binary>, prints binary, records binary"
)


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of 64-bit keys."""
    x = keys.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """A minimal perfect hash in levels of bits.

    Keys that fall alone on a bit of a level are settled there; the others go on to
    the next level. A key's slot is the number of set bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]) for words in levels]
        starts = np.cumsum([0, *(int(c[-1]) for c in counts)])
        self._before = [c + s for c, s in zip(counts, starts)]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, rest = [], keys
        while len(rest):
            bits = -(-2 * len(rest) // 64) * 64
            at = (_mix(rest, len(levels)) % np.uint64(bits)).astype(np.int64)
            alone = np.bincount(at, minlength=bits) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            rest = rest[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 where no level has the key's bit."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (words, before) in enumerate(zip(self.levels, self._before)):
            at = (_mix(keys[left], level) % np.uint64(64 * len(words))).astype(np.int64)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = (before[at >> 6] + below)[found]
            left = left[~found]
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1_000_003) >> np.uint64(32)).astype("<u4")


class Block:
    """One stored block, opened for reading."""

    def __init__(self, row: dict):
        self.payload = np.frombuffer(row["payload"], f"<u{row['width']}")
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.ends = np.frombuffer(row["ends"], "<i8")
        self.unkeyed = row["unkeyed"]
        self._hash = PerfectHash([np.frombuffer(x, "<u8") for x in row["levels"]])
        self._prints = np.frombuffer(row["prints"], "<u4")
        self._records = np.frombuffer(row["records"], "<i8")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The first record of each key in this block, -1 for a key that is not stored."""
        slots = self._hash.slots(keys)
        if not len(self._prints):
            return slots
        known = (slots >= 0) & (self._prints[slots] == _fingerprints(keys))
        return np.where(known, self._records[slots], -1)

    def start(self, record: int) -> int:
        return int(self.ends[record - 1]) if record else 0

    def ids(self, record: int) -> np.ndarray:
        return self.payload[self.start(record) : self.ends[record]]


def _block(shard: int, number: int, start: int, keys: list[int | None], texts: list[bytes], width: int) -> dict:
    """Nulls stand first in key order and have no entry in the index."""
    unkeyed = sum(k is None for k in keys)
    stored = np.array([k or 0 for k in keys], "<i8")
    unique, first = np.unique(stored[unkeyed:], return_index=True)
    index = PerfectHash.build(unique)
    slots = index.slots(unique)
    prints, records = np.empty(len(unique), "<u4"), np.empty(len(unique), "<i8")
    prints[slots], records[slots] = _fingerprints(unique), first + unkeyed
    ends = np.cumsum([len(t) // 4 for t in texts]).astype("<i8")
    return {
        "shard": shard,
        "block": number,
        "start": start,
        "first_key": int(unique[0]) if len(unique) else None,
        "last_key": int(unique[-1]) if len(unique) else None,
        "unkeyed": unkeyed,
        "n_tokens": int(ends[-1]),
        "width": width,
        "payload": np.frombuffer(b"".join(texts), "<u4").astype(f"<u{width}").tobytes(),
        "keys": stored.tobytes(),
        "ends": ends.tobytes(),
        "levels": [x.tobytes() for x in index.levels],
        "prints": prints.tobytes(),
        "records": records.tobytes(),
    }


def write_token_files(
    docs: DataFrame,
    path: str,
    definition: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending key order.

    ``path`` must not exist yet. ``definition`` is the JSON text of a tokenizers file.
    A null text counts as empty and stores ``end_id`` alone. Rows with one key are
    stored one after the other, in several blocks if need be; rows without a key come
    first and are read only in order. Other columns are left out. An empty table gives an empty file set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of = encoder(shared.value)
        width = 2 if max(pieces_of.vocabulary_size, end_id + 1) <= 1 << 16 else 4
        end = np.array([end_id], "<u4").tobytes()
        schema = pa.schema(
            [(n, pa.int32()) for n in ("shard", "block")]
            + [(n, pa.int64()) for n in ("start", "first_key", "last_key")]
            + [("unkeyed", pa.int32()), ("n_tokens", pa.int64()), ("width", pa.int32())]
            + [(n, pa.binary()) for n in ("payload", "keys", "ends")]
            + [("levels", pa.list_(pa.binary())), ("prints", pa.binary()), ("records", pa.binary())]
        )
        shard, number, start, keys, texts, held = TaskContext.get().partitionId(), 0, 0, [], [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = pieces_of.encode(text.as_py() or b"") + end
                if held and held + len(ids) // 4 > block_tokens:
                    yield pa.RecordBatch.from_pylist([_block(shard, number, start, keys, texts, width)], schema)
                    number, start, keys, texts, held = number + 1, start + held, [], [], 0
                keys.append(key)
                texts.append(ids)
                held += len(ids) // 4
        if keys:
            yield pa.RecordBatch.from_pylist([_block(shard, number, start, keys, texts, width)], schema)

    rows = docs.select(F.col(id_col).cast("long").alias("key"), F.col(text_col).cast("binary").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, BLOCK).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: ``key``, ``start`` (ids of all documents before it), ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Each key is looked up through
    its block's index.
    """
    blocks = spark.read.parquet(path)
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    # One row for each task that wrote the files, so this stays small enough to broadcast.
    before = shards.select("shard", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                keyed = block.keys[block.unkeyed :]
                _, first, run = np.unique(keyed, return_index=True, return_inverse=True)
                repeat = np.arange(len(keyed)) - first[run]
                records = np.concatenate([np.arange(block.unkeyed), block.find(keyed) + repeat])
                for at in range(0, len(records), 2000):
                    some = records[at : at + 2000]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(block.keys[some], mask=some < block.unkeyed),
                            pa.array([row["before"] + row["start"] + block.start(r) for r in some], pa.int64()),
                            pa.array([block.ids(r).astype("<u4").tobytes() for r in some], pa.binary()),
                        ],
                        names=["key", "start", "ids"],
                    )

    return blocks.join(F.broadcast(before), "shard").mapInArrow(read, "key long, start long, ids binary")


def fetch_documents(spark: SparkSession, path: str, keys: list[int]) -> DataFrame:
    """The stored ids of a short list of keys; an unknown key gives no row.

    Only blocks whose key range holds one of the keys are read.
    """
    wanted = F.lit(False)
    for key in keys:
        wanted = wanted | ((F.col("first_key") <= key) & (F.col("last_key") >= key))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = np.unique(np.array(keys, np.int64))
        for batch in batches:
            for row in batch.to_pylist():
                block, out = Block(row), []
                for key, record in zip(asked.tolist(), block.find(asked).tolist()):
                    while 0 <= record < len(block.keys) and block.keys[record] == key:
                        out.append({"key": key, "ids": block.ids(record).astype("<u4").tobytes()})
                        record += 1
                yield pa.RecordBatch.from_pylist(out, pa.schema([("key", pa.int64()), ("ids", pa.binary())]))

    return spark.read.parquet(path).where(wanted).mapInArrow(read, "key long, ids binary")
