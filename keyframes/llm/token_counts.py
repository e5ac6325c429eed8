"""Count the tokens of texts under a unigram vocabulary without producing them.

For each word, an Aho-Corasick automaton lists all vocabulary pieces in one pass, and
dynamic programming keeps only the best score and its number of pieces at each place.
"""

from __future__ import annotations

import math
import re

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 800_000

_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

# Python also splits at the separators \x1c to \x1f, which are no white space in Unicode.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORDS = re.compile("[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def split_words(text: str) -> list[str]:
    """The parts of a text between Unicode white space."""
    return _WORDS.findall(text) if _SEPARATORS.search(text) else text.split()


def read_pieces(path: str) -> list[tuple[str, float]]:
    """The ordinary pieces of a sentencepiece model with their scores."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    numbers = range(model.get_piece_size())
    special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
    return [(model.id_to_piece(i), model.get_score(i)) for i in numbers if not any(f(i) for f in special)]


class Viterbi(dict):
    """Maps a word to its best score and number of pieces."""

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self._automaton.add_word(piece, (len(piece), score))
        if pieces:
            self._automaton.make_automaton()
        self._single = frozenset(p for p, _ in pieces if len(p) == 1)
        self._unknown = min((s for _, s in pieces), default=0.0) - _UNKNOWN_PENALTY

    def __missing__(self, word: str) -> tuple[float, int]:
        if _SPACE in word:
            # A literal space sign starts a word as white space does.
            parts = [self[part] for part in word.removeprefix(_SPACE).split(_SPACE)]
            self[word] = sum(score for score, _ in parts), sum(count for _, count in parts)
            return self[word]
        text = _SPACE + word
        scores, counts = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        done = 0
        # Matches come by their end, the longest first. It also starts first, so it wins
        # among equal scores: a later start must be strictly better.
        for end, (length, score) in self._automaton.iter(text) if self._single else ():
            if done < end:
                self._pass_unknown(text, done, end, scores, counts)
                done = end
            start = end + 1 - length
            if scores[start] + score > scores[end + 1]:
                scores[end + 1], counts[end + 1] = scores[start] + score, counts[start] + 1
        self._pass_unknown(text, done, len(text), scores, counts)
        self[word] = scores[-1], counts[-1]
        return self[word]

    def _pass_unknown(self, text: str, start: int, end: int, scores: list[float], counts: list[int]) -> None:
        """Let characters without a piece of their own count as their bytes."""
        for at in range(start, end):
            if text[at] not in self._single and scores[at] + self._unknown > scores[at + 1]:
                scores[at + 1], counts[at + 1] = scores[at] + self._unknown, counts[at] + len(text[at].encode())


_COUNTERS: dict[int, Viterbi] = {}


def count_tokens(docs: DataFrame, pieces: list[tuple[str, float]], *, text_col: str = "text") -> DataFrame:
    """``docs`` with ``tokens``: ``n_words``, ``n_tokens`` and ``score`` of the best path.

    Texts are cut at white space, and each word starts with the piece for a space. A
    character that no piece covers counts one token for each of its UTF-8 bytes.

    A null or empty text has no words, no tokens and a score of 0. A column named
    ``tokens`` is replaced and all others stay. An empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    key = hash(tuple(pieces))

    @F.arrow_udf("n_words long, n_tokens long, score double")
    def count(texts: pa.Array) -> pa.Array:
        if key not in _COUNTERS or len(_COUNTERS[key]) > MAX_WORDS:
            _COUNTERS.clear()
            _COUNTERS[key] = Viterbi(shared.value)
        best, out = _COUNTERS[key].__getitem__, []
        for text in texts:
            found = [best(w) for w in split_words(text.as_py() or "")]
            out.append((len(found), sum([f[1] for f in found]), float(sum([f[0] for f in found]))))
        words, tokens, scores = zip(*out) if out else ((), (), ())
        arrays = [pa.array(words, pa.int64()), pa.array(tokens, pa.int64()), pa.array(scores, pa.float64())]
        return pa.StructArray.from_arrays(arrays, names=["n_words", "n_tokens", "score"])

    return docs.withColumn("tokens", count(F.col(text_col)))
