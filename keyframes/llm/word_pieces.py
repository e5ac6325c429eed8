"""Token ids of whole texts, encoded one distinct word at a time.

The tokenizers library spends most of its time on words that it has already
seen. A word-level BPE drops white space, so the ids of a text are the ids of
its white-space separated words in order, and each worker remembers the ids of
the words it has met. The memory is bounded; a full one starts again.
"""

from __future__ import annotations

import re
import struct
import unicodedata

from tokenizers import Tokenizer

MAX_WORDS = 400_000

# A full stop or comma between a letter or digit and white space is a token of its
# own, so a space before it changes no id and leaves fewer distinct words. That does
# not hold after control characters, other punctuation or characters beyond the Latin-1 letters.
_KEEP_STOPS = re.compile(rb"[\x00-\x08\x0e-\x1f!-/:-@\[-`{-\x7f][.,]|[\xc2\xc4-\xff]|\xc3[\x97\xb7]")
_LAST_LATIN = "ɏ"


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level BPE writes for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordPieces(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, definition: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self.vocabulary_size = self._tokenizer.get_vocab_size()
        self._letters = _byte_letters()
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if text.isalpha() and text == text.lower() and max(text) <= _LAST_LATIN and unicodedata.is_normalized("NFC", text):
            ids = [t.id for t in self._model.tokenize(word.decode("latin-1").translate(self._letters))]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        self[word] = packed
        return packed

    def encode(self, text: bytes) -> bytes:
        """All ids of one UTF-8 text."""
        if len(self) > MAX_WORDS:
            self.clear()
        if not any(s in text for s in self._special):
            text = text.lower()
            if not _KEEP_STOPS.search(text):
                text = text.replace(b". ", b" . ").replace(b", ", b" , ").replace(b".\n", b" .\n")
        return b"".join(map(self.__getitem__, text.split()))


_ENCODERS: dict[int, WordPieces] = {}


def encoder(definition: str) -> WordPieces:
    """The worker's encoder for a tokenizer definition, kept from task to task."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordPieces(definition)
    return _ENCODERS[key]


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
