"""Token ids of whole text columns, with a memory of words that were encoded before."""

from __future__ import annotations

import os
from array import array
from itertools import filterfalse
from operator import attrgetter
from string import punctuation

from tokenizers import Tokenizer

REMEMBERED = 250_000
TOKEN_ID = attrgetter("id")
LATIN_END = "\u0100"
# Byte-level models write a byte as a character: printable ones as themselves, the others from U+0100 on.
_SHOWN = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_LETTERS = {byte: 0x100 + i for i, byte in enumerate(sorted({*range(0x100)} - _SHOWN))}


class TextEncoder:
    """Encode texts with a tokenizer file of the ``tokenizers`` library, without special tokens.

    The tokenizers in use cut a text before a single space (or new line) between two other
    characters and never look across that cut, so ids of a text are those of its words in turn.
    Each worker encodes a word once and remembers it; the memory is bounded and keeps the words
    used last. A word of Latin letters, which no tokenizer cuts further before it merges its bytes, goes to the
    tokenizer's model at once; punctuation behind it is a word of its own. Texts with other white
    space next to a cut are encoded whole. ``by_word=False``
    encodes every text whole, for tokenizers that join words.
    """

    def __init__(self, path: str, by_word: bool = True):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = by_word
        self.recent: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        self.tails: dict[str, bytes] = {"": b""}
        self.model = self.tokenizer.model
        normalizer = self.tokenizer.normalizer
        self.folds_case = normalizer is not None and normalizer.normalize_str("A") == "a"
        shown = self.tokenizer.pre_tokenizer.pre_tokenize_str(" ab") if by_word else [("ab", None)]
        self.space = shown[0][0][:-2]  # how the model sees the space before a word, if at all

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _word(self, word: str) -> bytes:
        """Ids of a word of Latin letters that follows a space."""
        if self.folds_case:
            word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", map(TOKEN_ID, self.model.tokenize(self.space + word))).tobytes()

    def _tail(self, marks: str) -> bytes:
        if marks not in self.tails:
            if len(self.tails) > REMEMBERED:
                self.tails = {"": b""}
            self.tails[marks] = self._ids([marks])[0]
        return self.tails[marks]

    def _learn(self, pieces: set[str]) -> None:
        """Remember pieces: those that start with a space are the first of a text and lose it."""
        order = []
        for piece in pieces:
            if piece in self.older:
                self.recent[piece] = self.older[piece]
                continue
            word = piece.rstrip(punctuation)
            if word.isalpha() and max(word) < LATIN_END:
                ids = self.recent.get(word)
                if ids is None:
                    ids = self.recent[word] = self._word(word)
                self.recent[piece] = ids + self._tail(piece[len(word):])
            elif piece == " ":
                self.recent[piece] = b""
            elif not piece or piece[-1].isspace():
                self.recent[piece] = None
            else:
                order.append(piece)
        texts = [p[1:] if p[0] == " " else p if p[0] == "\n" else " " + p for p in order]
        self.recent.update(zip(order, self._ids(texts)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        distinct = list(dict.fromkeys(texts))
        if len(distinct) < len(texts):
            return list(map(dict(zip(distinct, self.encode(distinct))).__getitem__, texts))
        if not self.by_word:
            return self._ids(texts)
        cut = [(" " + text).replace("\n", " \n").split(" ") for text in texts]
        for pieces in cut:
            del pieces[0]
            pieces[0] = " " + pieces[0]
        if len(self.recent) > REMEMBERED:
            self.older, self.recent = self.recent, {}
        missing: set[str] = set()
        for pieces in cut:
            missing.update(filterfalse(self.recent.__contains__, pieces))
        self._learn(missing)
        out = []
        for text, pieces in zip(texts, cut):
            try:
                out.append(b"".join(map(self.recent.__getitem__, pieces)))
            except TypeError:
                out.append(self._ids([text])[0])
        return out


_encoders: dict[tuple[str, bool], TextEncoder] = {}


def text_encoder(path: str, by_word: bool = True) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept from task to task."""
    if (path, by_word) not in _encoders:
        _encoders[path, by_word] = TextEncoder(path, by_word)
    return _encoders[path, by_word]
