"""64-bit hashes of all words of many texts at once.

A word's hash is a polynomial over its bytes, read off running sums over the whole
buffer, so the work is a few array operations a byte and none a word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SLICE_BYTES = 500_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x5851F42D4C957F2D))
_VALUES[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]

#: Bytes between words: ASCII white space, or every ASCII character but letters and digits.
WHITE_SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``length`` places."""
    size = max(SLICE_BYTES + 1, 1 << length.bit_length())
    if size not in _POWERS:
        _POWERS.clear()
        _POWERS[size] = tuple(np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, _INVERSE))
    return _POWERS[size]


def _word_sums(buffer: bytes, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, the running sums over all bytes and the powers that undo a start."""
    data = np.frombuffer(buffer, np.uint8)
    edges = np.diff(np.concatenate([[True], breaks[data], [True]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    power, inverse = _powers(len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * power[: len(data)])])
    return starts, ends, sums, inverse


def hashed_words(buffer: bytes, breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of every word of a buffer."""
    starts, ends, sums, inverse = _word_sums(buffer, breaks)
    return starts, mixed((sums[ends] - sums[starts]) * inverse[starts])


def hashed_beginnings(buffer: bytes, lengths: Iterable[int], breaks: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of all words and of their first ``lengths`` bytes where a word is that long."""
    starts, ends, sums, inverse = _word_sums(buffer, breaks)
    places, found = [starts], [mixed((sums[ends] - sums[starts]) * inverse[starts])]
    for length in lengths:
        own = starts[ends - starts >= length]
        places.append(own)
        found.append(mixed((sums[own + length] - sums[own]) * inverse[own] + np.uint64(length)))
    return np.concatenate(places), np.concatenate(found)


def slices(text: bytes) -> Iterator[bytes]:
    """A long text in slices that end between words."""
    at = 0
    while len(text) - at > SLICE_BYTES:
        cut = max(text.rfind(s, at, at + SLICE_BYTES) for s in (b" ", b"\n"))
        if cut <= at:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


def word_hashes(texts: Iterable[bytes], breaks: np.ndarray = WHITE_SPACE) -> Iterator[np.ndarray]:
    """The word hashes of each text in order, A-Z lower-cased, split at ``breaks``."""
    group: list[bytes] = []
    held = 0

    def flush() -> Iterator[np.ndarray]:
        starts, hashes = hashed_words(b" ".join(group), breaks)
        ends = np.cumsum([len(t) + 1 for t in group])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))

    for text in texts:
        if len(text) > SLICE_BYTES:
            if group:
                yield from flush()
                group, held = [], 0
            yield np.concatenate([hashed_words(part, breaks)[1] for part in slices(text)])
            continue
        group.append(text)
        held += len(text) + 1
        if held >= SLICE_BYTES:
            yield from flush()
            group, held = [], 0
    if group:
        yield from flush()


def shingle_sets(texts: Iterable[bytes], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles of ``words`` words.

    A text of fewer words is one shingle; a text without words has none.
    """
    for hashes in word_hashes(texts):
        if len(hashes):
            size = min(words, len(hashes))
            count = len(hashes) - size + 1
            joined = hashes[:count]
            for at in range(1, size):
                joined = (joined ^ (joined >> np.uint64(29))) * np.uint64(_BASE) + hashes[at : at + count]
            hashes = np.sort(mixed(joined + np.uint64(size)))
            hashes = hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])]
        yield hashes
