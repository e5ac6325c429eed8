"""Find credentials in texts by fixed patterns and by character Markov models.

The patterns find assignments (``token = ...``), access keys and long hexadecimal
strings. The models find other random strings: one holds the character transitions of
random strings, the other those of ordinary identifiers. Both are counted over the whole
corpus, with the values that the patterns catch as the labelled random strings and the
remaining long words as the ordinary ones. Names, paths and dates as programs write them
join the ordinary ones, for a corpus may have none. A string is a secret if it is much
likelier under the first model.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
#: Log-likelihood ratio from which a string counts as random.
THRESHOLD = 12.0
#: Characters of a random string.
LEAST_RANDOM = 16
#: Transitions that each model starts with after each character.
PRIOR = 50.0

#: Words that make up the names in programs.
NAME_WORDS = """
    access action add address after all api app apply args array async auth back base batch before begin
    bin block body bool buffer build byte cache call case change char check child class clean click client
    close code column command common compare config connection content context control convert copy count
    create current data database date default delete directory document domain driver element empty
    enable encode end entity entry error event exception execute export factory field file filter find
    first flag float folder format function get global group handle hash header height hidden home host
    html http icon image import include index info init input instance integer interface internal invalid
    item iterator java json key label last layout length level library lib line link list listener load
    local location lock log logger login long loop main manager map match max memory message method min
    mode model module month mouse name network next node null number object offset open option order output
    package page param parent parse password path pattern pointer policy port position prefix print
    process profile project property protocol provider proxy public python query queue random range read
    record reference register remote remove render replace report request require reset resource response
    result return root row rule run save scan schema script search section select send sequence server
    service session set share show signal simple site size sort source spark split stack start state static
    status stop storage store stream string style submit suffix support sync system table tag target task
    template temp test text thread throw time timeout title token tool top total trace track transaction
    transform tree trigger type undefined unique unit unknown update upload url user util valid value
    variable version view visible wait warning web width window with word work wrapper write year zone
""".split()

ASSIGN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE
)
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
_CANDIDATE = re.compile(rb"[A-Za-z0-9+/_=-]{16,}")
_PIECE = re.compile(rb"[A-Za-z0-9]+")
_LETTER = re.compile(rb"[A-Za-z]")
_KEYWORDS = (b"passw", b"secret", b"token", b"api")

_ALPHABET = (string.digits + string.ascii_letters + "+/_=-").encode()
_SIZE = len(_ALPHABET) + 1
_CODES = np.zeros(256, np.int64)  # 0 stands for the edge of a string
_CODES[list(_ALPHABET)] = np.arange(1, _SIZE)


def pattern_spans(text: bytes, long_words: bytes) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what the patterns find, in bytes.

    ``long_words`` are the text's words of 16 bytes or more: access keys and hexadecimal
    strings lie inside one of them.
    """
    spans = []
    lower = text.lower()
    if any(k in lower for k in _KEYWORDS):
        spans += [(*m.span(), 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if b"AKIA" in long_words:
        spans += [(*m.span(), 1) for m in ACCESS.finditer(text)]
    if HEX.search(long_words):
        spans += [(*m.span(), 2) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], s[2]))


def _long_words(text: bytes, size: int) -> bytes:
    return b" ".join([w for w in text.split() if len(w) >= size])


def _without(text: bytes, spans: list[tuple[int, int, int]]) -> bytes:
    """``text`` with spaces in place of its ``spans``."""
    rest = bytearray(text)
    for start, end, _ in spans:
        rest[start:end] = b" " * (end - start)
    return bytes(rest)


def _transitions(strings: bytes) -> np.ndarray:
    codes = _CODES[np.frombuffer(b" " + strings + b" ", np.uint8)]
    return np.bincount(codes[:-1] * _SIZE + codes[1:], minlength=_SIZE * _SIZE)


def count_transitions(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Character transitions of random and of ordinary strings over all ``docs``.

    The result has 2 rows and a column for each pair of characters, so its size does not
    depend on the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, _SIZE * _SIZE), np.int64)
        for batch in batches:
            ordinary, random = [], []
            for value in batch.column(0):
                text = value.as_py() or b""
                spans = pattern_spans(text, _long_words(text, 16))
                assigned = 0  # end of the last assignment; what starts before it lies inside
                for start, end, kind in spans:
                    if kind == 0:
                        random.append(ASSIGN.match(text, start)[2])
                        assigned = end
                    elif start >= assigned:
                        random.append(text[start:end])
                ordinary.append(_long_words(_without(text, spans), 8))
            totals[0] += _transitions(b" ".join(random))
            totals[1] += _transitions(b" ".join(ordinary))
        label, cell = np.nonzero(totals)
        yield pa.RecordBatch.from_pandas(
            pd.DataFrame({"label": label, "cell": cell, "n": totals[label, cell]}), preserve_index=False
        )

    rows = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "label long, cell long, n long")
    counts = np.zeros((2, _SIZE * _SIZE))
    for label, cell, n in rows.groupBy("label", "cell").agg(F.sum("n")).collect():
        counts[label, cell] = n
    return counts


def names_in_programs() -> bytes:
    """Names made of ``NAME_WORDS`` in the usual spellings, with numbers and dates."""
    names = []
    for at, word in enumerate(NAME_WORDS):
        following, third = (NAME_WORDS[(at * step + 5) % len(NAME_WORDS)] for step in (7, 11))
        names += [word + following, word + following.capitalize() + third.capitalize(), word.capitalize() + following.capitalize()]
        names += [word.upper(), word + third, f"{word}{at % 10}", f"{third}{at * 37}", f"{2000 + at % 30}{at % 12 + 1:02}{at % 28 + 1:02}T{at:04}00Z"]
    return " ".join(names).encode()


def likelihood_ratios(counts: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of each transition, random against ordinary.

    The labelled random strings are mostly hexadecimal, so half of their model is uniform
    and stands for other alphabets. Half of the ordinary model are the names in programs.
    Ordinary strings start from a prior under which nine in ten characters are of the same
    kind as the one before: digit, small or capital.
    """
    kinds = np.array([0, *([1] * 10), *([2] * 26), *([3] * 26), *([4] * (len(_ALPHABET) - 62))])
    alike = kinds[:, None] == kinds[None, 1:]
    size = alike.sum(axis=1, keepdims=True)
    prior = np.where(alike, 0.9 / np.maximum(size, 1), 0.1 / (_SIZE - 1 - size))
    prior[0] = 1 / (_SIZE - 1)
    random, ordinary = counts.reshape(2, _SIZE, _SIZE)[:, :, 1:]
    random = random + PRIOR / (_SIZE - 1)
    random = 0.5 * random / random.sum(axis=1, keepdims=True) + 0.5 / (_SIZE - 1)
    names = _transitions(names_in_programs()).reshape(_SIZE, _SIZE)[:, 1:]
    shares = [c / c.sum(axis=1, keepdims=True) for c in (ordinary + PRIOR * prior, names + PRIOR * prior)]
    return np.concatenate([np.zeros((_SIZE, 1)), np.log(random) - np.log((shares[0] + shares[1]) / 2)], axis=1)


def random_runs(candidate: bytes, ratios: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """Where ``candidate`` has neighbouring pieces that are likelier random, by ``threshold`` in all.

    Pieces lie between marks such as ``/`` and ``_``. So a key is found at the end of a path,
    and the names in the path do not count for it.
    """
    total = best = 0.0
    start = end = 0
    for piece in _PIECE.finditer(candidate):
        codes = _CODES[np.frombuffer(b" " + piece[0], np.uint8)]
        if total <= 0:
            if best >= threshold:
                yield start, end
            total, best, start = 0.0, 0.0, piece.start()
        total += float(ratios[codes[:-1], codes[1:]].sum())
        if total > best:
            best, end = total, piece.end()
    if best >= threshold:
        yield start, end


def _characters(text: bytes, places: list[int]) -> dict[int, int]:
    """The code points before each of the byte ``places``, in one pass over the text."""
    found, at, count = {}, 0, 0
    for place in sorted(set(places)):
        count += len(text[at:place].decode("utf-8", "replace"))
        found[place], at = count, place
    return found


def find_secrets(docs: DataFrame, *, text_col: str = "text", out_col: str = "secrets", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``out_col``: an array of (start, end, kind) in code points.

    ``kind`` is ``assign``, ``access``, ``hex`` or ``random``; ends are exclusive, and
    the order is by start and then kind. Random strings have letters and 16 characters or
    more. They lie outside what the patterns find, but may join it; other kinds may overlap.
    The time that a text takes grows with its length alone.

    A null text counts as empty; an empty one has no secrets. Repeated rows each get
    theirs. A column named ``out_col`` is replaced and all others stay. An empty
    table gives an empty result.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(likelihood_ratios(count_transitions(docs, text_col)))
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    @F.arrow_udf("array<struct<start:long,end:long,kind:string>>")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            text = value.as_py() or b""
            long_words = _long_words(text, 16)
            spans = pattern_spans(text, long_words)
            if _CANDIDATE.search(long_words):
                for match in _CANDIDATE.finditer(_without(text, spans)):
                    for start, end in random_runs(match[0], ratios.value, threshold):
                        if end - start >= LEAST_RANDOM and _LETTER.search(match[0], start, end):
                            spans.append((match.start() + start, match.start() + end, 3))
                spans.sort(key=lambda s: (s[0], s[2]))
            at = _characters(text, [place for span in spans for place in span[:2]])
            out.append([{"start": at[s], "end": at[e], "kind": KINDS[k]} for s, e, k in spans])
        return pa.array(out, pa.list_(span))

    return docs.withColumn(out_col, find(F.col(text_col).cast("binary")))
