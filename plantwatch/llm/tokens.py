"""Fast exact encoding with a ``tokenizers`` vocabulary.

The vocabularies used here drop white space, so no token crosses a space or a
line feed. Each distinct stretch between those is encoded once per Python
worker and then looked up; the ids are those of encoding the whole text.
They also ignore case and part a letter from the punctuation behind it, so "Word," takes the ids of "word" and ",".
A word of plain letters needs no clean-up or splitting, so it goes straight to the vocabulary's model.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterable

#: Stretches remembered per worker and generation, and the longest one worth remembering.
REMEMBERED, REMEMBERED_CHARS = 200_000, 64
#: Small letters that Unicode holds as one character each, accents included.
LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, [*range(0xDF, 0xF7), *range(0xF8, 0x100)]))
#: Words encoded in both ways before the model alone is trusted.
COMPARED = 200
#: A word of such letters, small or capital, and the punctuation behind it. Apostrophes may belong to a word.
_WORD = re.compile(r"([A-Za-z\xC0-\xD6\xD8-\xF6\xF8-\xFF]+)([!-&(-/:-@\[-`{-~]*)")

_workers: dict[int, "WordEncoder"] = {}


class WordEncoder(dict):
    """Maps a stretch without spaces or line feeds to its ids, packed as 32-bit little-endian integers."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.remembered = REMEMBERED
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._model, clean, split = self._tokenizer.model, self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        kept = (not clean or clean.normalize_str(LETTERS) == LETTERS) and split and len(split.pre_tokenize_str(LETTERS)) == 1
        self._compared = 0 if kept else -1  # below zero, this vocabulary treats words in another way
        self._spelling = str.maketrans({x: split.pre_tokenize_str(x)[0][0] for x in LETTERS} if kept else {})
        self._older: dict[str, bytes] = {}

    def _whole(self, stretch: str) -> bytes:
        return array("I", self._tokenizer.encode(stretch, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a word of :data:`LETTERS`."""
        if self._compared < 0:
            return self._whole(word)
        packed = array("I", [token.id for token in self._model.tokenize(word.translate(self._spelling))]).tobytes()
        if self._compared < COMPARED:
            whole = self._whole(word)
            self._compared = self._compared + 1 if packed == whole else -1
            return whole
        return packed

    def __missing__(self, stretch: str) -> bytes:
        packed = self._older.get(stretch)
        if packed is None:
            parts = _WORD.fullmatch(stretch)
            if parts is None:
                packed = self._whole(stretch)
            else:
                word, marks = parts[1].lower(), parts[2]
                packed = self._word(word) if word == stretch else self[word] + (self[marks] if marks else b"")
        if len(stretch) <= REMEMBERED_CHARS:
            self[stretch] = packed
        return packed

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """The packed ids of each text."""
        return [self._encode(text) for text in texts]

    def _encode(self, text: str) -> bytes:
        if len(self) > self.remembered:  # stretches still in use come back from the older generation
            self._older = dict(self)
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def read_vocabulary(path: str) -> str:
    """The content of a ``tokenizers`` JSON file, to be sent along with a job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoder(vocabulary: str, remembered: int = REMEMBERED) -> Callable[[Iterable[str]], list[bytes]]:
    """This worker's encoder for ``vocabulary``, kept between tasks. A thousand remembered stretches take about 0.5 MB."""
    key = hash(vocabulary)
    if key not in _workers:
        _workers.clear()
        _workers[key] = WordEncoder(vocabulary)
    _workers[key].remembered = remembered
    return _workers[key].encode
