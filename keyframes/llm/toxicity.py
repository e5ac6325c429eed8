"""Score the toxicity of texts after undoing disguises such as ``1d10t``, ``i d i o t`` and ``idiooot``.

Writing is seen as a noisy channel: the writer meant plain letters, and the channel replaced
some by look-alikes, set them apart or repeated them. Viterbi search finds the likeliest plain
letters under a character model that is counted over the whole corpus. A logistic model then
scores the beginnings of the restored text's words. It is learned from labelled documents and
keeps only beginnings that toxic documents have significantly more often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyframes.llm.word_hashes import PUNCTUATION, SLICE_BYTES, hashed_beginnings, slices

#: Bound of the labelled sample that the model is fitted on.
TRAIN_DOCUMENTS = 8_000
#: Word beginnings that the model may hold, and the evidence (log-likelihood ratio) that each needs.
MODEL_FEATURES, LEAST_EVIDENCE = 2_000, 18.0

#: Letters of the character model besides ``a`` to ``z``; all other letters share one place.
ACCENTED = "ßàáâäæçèéêëìíîïñòóôöùúûüœ"
#: What each look-alike may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e",
}
#: Costs (negative log-probabilities) of a look-alike, of a character set between letters and of a real gap.
LOOK_ALIKE, SET_APART, GAP = 1.0, 0.5, 9.0
#: Beginnings of words that are looked at, in bytes.
BEGINNINGS = (4, 5, 6, 7, 8)
#: Words that a worker remembers.
KNOWN_WORDS = 200_000

_LETTERS = "abcdefghijklmnopqrstuvwxyz" + ACCENTED
_SIZE = len(_LETTERS) + 2  # 0 is what lies between words, the last place any other letter
_CODES = np.zeros(0x250, np.int64)
_CODES[[c for c in range(0x250) if chr(c).isalpha()]] = _SIZE - 1
_CODES[[ord(c) for c in _LETTERS]] = np.arange(1, _SIZE - 1)
_PLACES = {" ": 0} | {letter: place for place, letter in enumerate(_LETTERS, 1)}

_SIGNS = re.escape("".join(c for c in LOOK_ALIKES if not c.isdigit()))
_LETTER = r"[^\W\d_]"
_DISGUISED = re.compile(
    # letters beside look-alikes
    rf"(?:{_LETTER}[{_SIGNS}\d]|[{_SIGNS}\d]{_LETTER})"
    # short pieces with marks between them
    rf"|(?<!\w)[\w{_SIGNS}]{{1,3}}(?:[._*-][\w{_SIGNS}]{{1,3}})+(?!\w)"
    # a letter three times or more
    rf"|({_LETTER})\1\1"
)
_SPACED = re.compile(rf" [\w{_SIGNS}](?: [\w{_SIGNS}]){{2,23}}(?= )")
_REPEATED = re.compile(rf"({_LETTER})\1\1+")
#: Longer words are left as they are: keys, links and the like.
_LONGEST = 40
#: Marks that end a word and are no letters there.
_LAST = ".,;:?!|+("


def _codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    return np.where(points < len(_CODES), _CODES[np.minimum(points, len(_CODES) - 1)], _SIZE - 1)


def count_letters(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three characters follow each other over all ``docs``.

    The result has a cell for each three characters of the model's alphabet, so its size
    does not depend on the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(_SIZE**3, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                codes = _codes("  ".join(["", *(t.as_py() or "" for t in batch.column(0)[at : at + 500]), ""]).lower())
                # White space and marks between words count once.
                codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
                totals += np.bincount((codes[:-2] * _SIZE + codes[1:-1]) * _SIZE + codes[2:], minlength=len(totals))
        cell = np.flatnonzero(totals)
        yield pa.RecordBatch.from_pandas(pd.DataFrame({"cell": cell, "n": totals[cell]}), preserve_index=False)

    rows = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "cell long, n long")
    counts = np.zeros(_SIZE**3)
    for cell, n in rows.groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    return counts.reshape(_SIZE, _SIZE, _SIZE)


class Restorer(dict):
    """Finds the plain letters behind disguised words, and remembers words for the next text."""

    def __init__(self, counts: np.ndarray):
        super().__init__()
        pairs = counts.sum(axis=0)
        single = (pairs.sum(axis=0) + 1) / (pairs.sum() + _SIZE)
        two = (pairs + 5 * single) / (pairs.sum(axis=1, keepdims=True) + 5)
        three = (counts + 5 * two) / (counts.sum(axis=2, keepdims=True) + 5)
        self.costs = (-np.log(three)).astype(np.float32)

    def _choices(self, sign: str) -> list[tuple[str, float]]:
        """What ``sign`` may stand for: a letter, nothing (``""``) or a gap between words."""
        if sign.isalpha():
            return [(sign, 0.0)]
        plain = [(letter, LOOK_ALIKE) for letter in LOOK_ALIKES.get(sign, "")]
        return [*plain, (" ", GAP)] if plain else [("", SET_APART), (" ", GAP)]

    def decode(self, written: str) -> str:
        """The likeliest plain letters of a lower-case piece of text."""
        # A run of one letter stands for one or two of them.
        runs = _REPEATED.sub(lambda m: m[1] + "\0", written)
        paths: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
        for sign in runs:
            choices = [("", 0.0), ("\0", 0.0)] if sign == "\0" else self._choices(sign)
            found: dict[tuple[int, int], tuple[float, str]] = {}
            for (first, second), (cost, text) in paths.items():
                for letter, price in choices:
                    letter = text[-1:] if letter == "\0" else letter
                    code = _PLACES.get(letter, _SIZE - 1) if letter else None
                    if code is None or (code == 0 and second == 0):
                        state, total = (first, second), cost + price
                    else:
                        state, total = (second, code), cost + price + float(self.costs[first, second, code])
                    if state not in found or total < found[state][0]:
                        found[state] = (total, text + letter)
            paths = found
        return min((cost + float(self.costs[a, b, 0]) * (b > 0), text) for (a, b), (cost, text) in paths.items())[1].strip()

    def __missing__(self, word: str) -> str:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        core = word.rstrip(_LAST)
        self[word] = plain = self.decode(core) if len(core) <= _LONGEST and _DISGUISED.search(core) else word
        return plain

    def restore(self, text: str) -> str:
        """``text`` in lower case, with single spaces and with plain letters in place of disguised words."""
        words = text.lower().split()
        if [*map(len, words)].count(1) > 2:
            words = _SPACED.sub(lambda m: f" {self.decode(m[0][1:])}", f" {' '.join(words)} ").split()
        return " ".join(map(self.__getitem__, words))


def text_features(texts: list[str], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers for the beginnings of words and for whole words: the text's place and the number.

    A number has 30 bits of the hash and, in its last two, that it is used once, twice or three
    times at least. ``wanted`` marks the first 20 bits of hashes to keep.
    """
    owners, found = [], []

    def flush(group: list[tuple[int, bytes]]) -> None:
        starts, hashes = hashed_beginnings(b" ".join(part for _, part in group), BEGINNINGS, PUNCTUATION)
        if wanted is not None:
            keep = wanted[(hashes >> np.uint64(44)).astype(np.int64)]
            starts, hashes = starts[keep], hashes[keep]
        own = np.searchsorted(np.cumsum([len(part) + 1 for _, part in group]), starts, side="right")
        owners.append(np.array([number for number, _ in group])[own])
        found.append(hashes >> np.uint64(34))

    group, held = [], 0
    for number, text in enumerate(texts):
        for part in slices(text.encode("utf-8", "replace")):
            group.append((number, part))
            held += len(part)
            if held >= SLICE_BYTES // 2:
                flush(group)
                group, held = [], 0
    if group:
        flush(group)
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    keys, counts = np.unique((np.concatenate(owners).astype(np.uint64) << np.uint64(30)) | np.concatenate(found), return_counts=True)
    keys = np.concatenate([(keys[counts >= n] << np.uint64(2)) | np.uint64(n) for n in (1, 2, 3)])
    return (keys >> np.uint64(32)).astype(np.int64), keys.astype(np.uint32)


def _evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of unequal against equal shares, 0 where the toxic share is not the larger."""
    share = (toxic + clean) / (n_toxic + n_clean)
    total = np.zeros(len(toxic))
    for seen, size in ((toxic, n_toxic), (clean, n_clean)):
        for count, expected in ((seen, share * size), (size - seen, (1 - share) * size)):
            total += 2 * np.where(count > 0, count * np.log(np.maximum(count, 1) / np.maximum(expected, 1e-9)), 0)
    return np.where(toxic * n_clean > clean * n_toxic, total, 0)


@dataclass
class ToxicityModel:
    """A restorer and the weights of word beginnings (``features``, sorted)."""

    restorer: Restorer
    features: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def _places(self, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``own`` numbers are in the model, and which of them are."""
        at = np.minimum(np.searchsorted(self.features, own), max(len(self.features) - 1, 0))
        known = self.features[at] == own if len(self.features) else np.zeros(len(own), bool)
        return at[known], known

    def score(self, texts: list[str | None]) -> np.ndarray:
        wanted = np.zeros(1 << 20, bool)
        wanted[self.features >> 12] = True
        text, own = text_features([self.restorer.restore(t or "") for t in texts], wanted)
        places, known = self._places(own)
        total = np.bincount(text[known], self.weights[places], minlength=len(texts))
        return 1 / (1 + np.exp(-(total + self.bias)))

    def fit(self, text: np.ndarray, own: np.ndarray, labels: np.ndarray, steps: int = 400) -> None:
        """Choose from the features of labelled texts and minimise the logistic loss with Adam."""
        toxic = labels[text] > 0
        self.features, seen = np.unique(own[toxic], return_counts=True)
        clean = np.bincount(self._places(own[~toxic])[0], minlength=len(seen))
        evidence = _evidence(seen, clean, int(labels.sum()), int((1 - labels).sum()))
        chosen = np.sort(np.argsort(-evidence, kind="stable")[:MODEL_FEATURES])
        self.features = self.features[chosen[evidence[chosen] >= LEAST_EVIDENCE]]
        column, known = self._places(own)
        row = text[known]
        self.weights, share = np.zeros(len(self.features)), (labels.sum() + 0.5) / (len(labels) + 1)
        values = np.append(self.weights, np.log(share / (1 - share)))
        first, second = np.zeros(len(values)), np.zeros(len(values))
        for step in range(1, steps + 1):
            error = 1 / (1 + np.exp(-(np.bincount(row, values[column], minlength=len(labels)) + values[-1]))) - labels
            slope = np.append(np.bincount(column, error[row], minlength=len(self.features)) + 0.3 * values[:-1], error.sum())
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            size = 0.1 * (1 - step / steps) / (1 - 0.9**step)
            values -= size * first / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        self.weights, self.bias = values[:-1], float(values[-1])


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    documents: int = TRAIN_DOCUMENTS,
) -> ToxicityModel:
    """Count the character model over all ``docs`` and fit the scores on at most ``documents`` labelled texts.

    The sample follows a hash of the id. Labels are 0 or 1; other labels, null ids and ids
    without a document are left out, and the higher of two labels counts. Without labelled
    texts every score is 0.5.
    """
    restorer = Restorer(count_letters(docs, text_col))
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    known = known.groupBy(id_col).agg(F.max(label_col).alias("_label"))
    # The sample has a fixed bound, so it can be broadcast.
    known = known.orderBy(F.xxhash64(id_col), id_col).limit(documents)
    shared = docs.sparkSession.sparkContext.broadcast(restorer)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, own = text_features([shared.value.restore(t.as_py() or "") for t in batch.column(2)])
            cuts = np.cumsum(np.bincount(owner, minlength=len(batch)))[:-1]
            found = [part.tobytes() for part in np.split(own[np.argsort(owner, kind="stable")], cuts)] if len(batch) else []
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], names=["id", "label", "features"])

    sample = docs.select(id_col, F.col(text_col).cast("string").alias("_text")).join(F.broadcast(known), id_col)
    sample = sample.select(F.col(id_col).cast("string"), F.col("_label").cast("long"), "_text")
    rows = sorted(sample.mapInArrow(features, "id string, label long, features binary").toLocalIterator(), key=lambda r: (r[0], r[2]))
    model = ToxicityModel(restorer, np.zeros(0, np.uint32), np.zeros(0))
    if rows:
        own = [np.frombuffer(r[2], np.uint32) for r in rows]
        text = np.repeat(np.arange(len(rows)), [len(o) for o in own])
        model.fit(text, np.concatenate(own), np.array([r[1] for r in rows], float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """``docs`` with ``out_col``, a score from 0 to 1 (toxic).

    Whole texts count. A null text scores as an empty one does, and repeated rows score alike.
    A column named ``out_col`` is replaced and all others stay. An empty table stays empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [texts[at : at + 500].to_pylist() for at in range(0, len(texts), 500)]
        return pa.array(np.concatenate([shared.value.score(p) for p in parts]) if parts else [], pa.float64())

    return docs.withColumn(out_col, score(F.col(text_col).cast("string")))
