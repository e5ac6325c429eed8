"""Find benchmark passages in training documents with one FM-index per shard.

A shard is one Arrow batch of documents. Its text is a sequence of word numbers; only
words of the benchmark have one, so any other word ends a segment, and segments
shorter than the shortest window are left out: no window can lie there. Backward
search narrows the suffix range of every benchmark window at once, by ranks in a
wavelet matrix. Sampled suffix positions then locate the occurrences, and overlapping
ones merge into spans to remove.

The benchmark is searched in blocks of bounded size, each broadcast in its own pass.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyframes.llm.word_hashes import PUNCTUATION, word_hashes

WINDOW_WORDS = 10
BLOCK_CHARS = 20_000_000
SAMPLE_EVERY = 16

_FOUND_TYPE = (
    "struct<n_words:long,n_hit:long,items:array<string>,"
    "ranges:array<struct<first:long,last:long>>,spans:array<struct<start:long,end:long>>>"
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Suffix array of segments that each end with a 0; each 0 sorts by its place.

    Prefix doubling. ``rank`` is the first slot of a suffix's group, so only groups that
    still hold several suffixes are sorted again.
    """
    n = len(symbols)
    zeros = np.flatnonzero(symbols == 0)
    order = np.argsort(symbols, kind="stable")
    grouped = symbols[order]
    rank = np.empty(n, np.int64)
    rank[order] = np.searchsorted(grouped, grouped)
    rank[zeros] = np.arange(len(zeros))
    pending, step = np.flatnonzero(symbols), 1
    while len(pending):
        key = rank[pending] * (n + 1) + rank[pending + step]
        by_key = np.argsort(key, kind="stable")
        pending, key = pending[by_key], key[by_key]
        old, at = rank[pending], np.arange(len(pending))
        new_old = np.concatenate([[True], old[1:] != old[:-1]])
        slot = old + at - np.maximum.accumulate(np.where(new_old, at, 0))
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        rank[pending] = np.maximum.accumulate(np.where(new_key, slot, 0))
        order[slot] = pending
        alone = new_key & np.concatenate([new_key[1:], [True]])
        pending, step = pending[~alone], 2 * step
    return order


class WaveletMatrix:
    """Ranks of any symbol in a sequence, in one bit vector for each bit of the symbols."""

    def __init__(self, values: np.ndarray, bits: int):
        self._levels = []
        for bit in reversed(range(bits)):
            ones = (values >> bit) & 1 == 1
            words = np.packbits(np.concatenate([ones, np.zeros(64 + -len(ones) % 64, bool)]), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self._levels.append((bit, words, before, len(ones) - int(before[-1])))
            values = np.concatenate([values[~ones], values[ones]])
        self._first = np.zeros(1 << bits, np.int64)
        self._first = self._descend(np.arange(1 << bits), self._first)

    @staticmethod
    def _ones(words: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return before[at >> 6] + np.bitwise_count(words[at >> 6] & below)

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, words, before, zeros in self._levels:
            ones = self._ones(words, before, at)
            at = np.where((symbols >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        return self._descend(symbols, at) - self._first[symbols]

    def read(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position and its rank there."""
        symbols = np.zeros(len(at), np.int64)
        for bit, words, before, zeros in self._levels:
            ones = self._ones(words, before, at)
            one = (words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1
            symbols |= one.astype(np.int64) << bit
            at = np.where(one, zeros + ones, at - ones)
        return symbols, at - self._first[symbols]


class FMIndex:
    """Full-text index over segments of symbols from 1, each followed by a 0."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = suffix_order(symbols)
        previous = symbols[order - 1]
        self._before = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self._ranks = WaveletMatrix(previous, max(1, largest.bit_length()))
        # A segment's first suffix is always sampled: no step leads back over a 0.
        self._sampled = (order % SAMPLE_EVERY == 0) | (previous == 0)
        self._samples = order[self._sampled]
        self._sample_at = np.cumsum(self._sampled) - 1
        self._size = len(symbols)

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each row of ``patterns``."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self._size, np.int64)
        alive = np.arange(len(patterns))
        for at in reversed(range(patterns.shape[1])):
            symbols = patterns[alive, at]
            low[alive] = self._before[symbols] + self._ranks.rank(symbols, low[alive])
            high[alive] = self._before[symbols] + self._ranks.rank(symbols, high[alive])
            alive = alive[low[alive] < high[alive]]
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The position of the suffix in each row."""
        found, steps = np.empty(len(rows), np.int64), 0
        left = np.arange(len(rows))
        while len(left):
            done = self._sampled[rows]
            found[left[done]] = self._samples[self._sample_at[rows[done]]] + steps
            left, rows = left[~done], rows[~done]
            symbols, ranks = self._ranks.read(rows)
            rows, steps = self._before[symbols] + ranks, steps + 1
        return found


class Windows:
    """The distinct word windows of a block of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], words: int):
        hashes = list(word_hashes((text.encode() for _, text in items), PUNCTUATION))
        self.vocabulary = np.unique(np.concatenate(hashes)) if hashes else np.empty(0, np.uint64)
        self.items = np.array([name for name, _ in items], object)
        self.groups = []  # for each length: distinct windows, and (window, item) pairs
        cut: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, own in enumerate(hashes):
            if len(own):
                numbers = np.searchsorted(self.vocabulary, own) + 1
                size = min(words, len(own))
                cut.setdefault(size, []).append((item, np.lib.stride_tricks.sliding_window_view(numbers, size)))
        for rows in cut.values():
            distinct, which = np.unique(np.concatenate([w for _, w in rows]), axis=0, return_inverse=True)
            owners = np.repeat([i for i, _ in rows], [len(w) for _, w in rows])
            pairs = np.unique(np.stack([which.reshape(-1), owners], axis=1), axis=0)
            self.groups.append((distinct, pairs))
        self.shortest = min(cut, default=0)

    def find(self, hashes: list[np.ndarray]) -> tuple[np.ndarray, list[set[str]]]:
        """Which words of the shard lie in an occurrence, and each document's items."""
        ends = np.cumsum([len(h) for h in hashes])
        words = np.concatenate(hashes)
        hit, names = np.zeros(len(words) + 1, np.int64), [set() for _ in hashes]
        if not self.groups or not len(words):
            return hit[:-1] > 0, names
        numbers = np.searchsorted(self.vocabulary, words)
        known = self.vocabulary[np.minimum(numbers, len(self.vocabulary) - 1)] == words
        # Maximal runs of known words inside one document.
        new_text = np.zeros(len(words) + 1, bool)
        new_text[ends] = new_text[0] = True
        at = np.flatnonzero(known & (new_text[:-1] | ~np.concatenate([[False], known[:-1]])))
        stop = np.flatnonzero(known & (new_text[1:] | ~np.concatenate([known[1:], [False]]))) + 1
        long_enough = stop - at >= self.shortest
        at, stop = at[long_enough], stop[long_enough]
        if not len(at):
            return hit[:-1] > 0, names
        sizes = stop - at + 1
        starts = np.cumsum(sizes) - sizes
        places = np.repeat(at - starts, sizes) + np.arange(int(sizes.sum()))
        symbols = np.zeros(len(places), np.int64)
        inside = np.ones(len(places), bool)
        inside[starts + sizes - 1] = False
        symbols[inside] = numbers[places[inside]] + 1

        index = FMIndex(symbols, len(self.vocabulary))
        for distinct, pairs in self.groups:
            low, high = index.search(distinct)
            count = high - low
            rows = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
            first = places[index.locate(rows)]
            np.add.at(hit, first, 1)
            np.add.at(hit, first + distinct.shape[1], -1)
            texts = np.searchsorted(ends, first, side="right")
            for text, window in np.unique(np.stack([texts, np.repeat(np.arange(len(distinct)), count)], axis=1), axis=0).tolist():
                own = slice(*np.searchsorted(pairs[:, 0], [window, window + 1]))
                names[text].update(self.items[pairs[own, 1]])
        return np.cumsum(hit[:-1]) > 0, names


def _blocks(items: DataFrame, item_col: str, text_col: str, chars: int) -> Iterator[list[tuple[str, str]]]:
    """The benchmark's items, streamed to the driver in blocks of about ``chars`` characters."""
    block, held, total = [], 0, 0
    for name, text in items.select(F.col(item_col).cast("string"), text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        block.append((name or "", text))
        held, total = held + len(text), total + 1
        if held >= chars:
            yield block
            block, held = [], 0
    if block or not total:
        yield block


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text_col: str = "text",
    out_col: str = "found",
    item_col: str = "item_id",
    item_text_col: str = "text",
    words: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with ``out_col``: the benchmark passages in each text.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. Every
    ``words`` consecutive words of an item form a window; a shorter item is one window.
    It holds ``n_words``, ``n_hit`` (words inside an occurrence), ``items`` (ids as
    sorted text), ``ranges`` (hit words, from 0, end exclusive) and ``spans`` (the same as
    code points, merged).

    A null text has no words. An item without text or words matches nothing; one without
    an id counts under the empty id. Repeated rows are each searched. A column named
    ``out_col`` is replaced and all others stay. Empty tables are fine on either side.
    """
    found, text = F.lit(None).cast(_FOUND_TYPE), F.col(text_col).cast("binary")
    for block in _blocks(benchmark, item_col, item_text_col, block_chars):
        found = _finder(docs.sparkSession.sparkContext.broadcast(Windows(block, words)))(text, found)
    return docs.withColumn(out_col, found)


def _finder(windows):
    @F.arrow_udf(_FOUND_TYPE)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        raw = [t.as_py() or b"" for t in texts]
        hashes = list(word_hashes(raw, PUNCTUATION))
        hit, names = windows.value.find(hashes) if raw else (np.empty(0, bool), [])
        end, out = 0, []
        for text, own, items, before in zip(raw, hashes, names, earlier):
            start, end = end, end + len(own)
            if before.is_valid and before["ranges"].is_valid:
                items.update(before["items"].as_py())
                for r in before["ranges"].as_py():
                    hit[start + r["first"] : start + r["last"]] = True
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[start:end], [False]]).astype(np.int8)))
            ranges = edges.reshape(-1, 2).tolist()
            spans = []
            if ranges:
                places = [m.span() for m in _WORD.finditer(text.decode("utf-8", "replace"))]
                spans = [{"start": places[a][0], "end": places[b - 1][1]} for a, b in ranges]
            out.append(
                {
                    "n_words": len(own),
                    "n_hit": sum(b - a for a, b in ranges),
                    "items": sorted(items),
                    "ranges": [{"first": a, "last": b} for a, b in ranges],
                    "spans": spans,
                }
            )
        whole, places = pa.int64(), pa.list_
        return pa.array(
            out,
            pa.struct(
                [
                    ("n_words", whole),
                    ("n_hit", whole),
                    ("items", places(pa.string())),
                    ("ranges", places(pa.struct([("first", whole), ("last", whole)]))),
                    ("spans", places(pa.struct([("start", whole), ("end", whole)]))),
                ]
            ),
        )

    return find
