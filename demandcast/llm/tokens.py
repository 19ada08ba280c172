"""Token ids of whole texts, as unsigned 32-bit numbers in the machine's order: little-endian, as in the files.

A text is cut at white space, where no token crosses, and every distinct piece is encoded once: natural
text repeats its words, and encoding is by far the dearest step of the jobs that need ids. A full stop or comma
after a letter is a token of its own, so words are encoded without it. Words of Latin letters alone need no cutting
rules and go straight to the tokenizer's model. The ids equal those of encoding the text in one go.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from itertools import islice

# What a worker process keeps of its encoder between tasks, when other work may need the memory.
KEPT_BYTES = 48 << 20
_ENTRY_BYTES = 160  # of a piece, besides its text and ids
# White space as tokenizer patterns see it: Python's \s also holds the separators 0x1C to 0x1F.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
# A word keeps the space before it; of several white-space characters, the last may belong to the next word.
_WITH_SPACES = re.compile(f" ?{_OTHER}+|{_SPACE}+(?!{_OTHER})|{_SPACE}+").findall
# Letters of the Latin blocks up to Extended-B, which make up most words.
_LATIN = [c for c in map(chr, range(0x41, 0x250)) if c.isalpha()]


def _lower_case_words(text: str) -> list[bytes]:
    return text.encode().lower().split()


class _PieceIds(dict):
    """The ids of pieces; those of a new piece are made when it is first looked up."""

    def __init__(self, make, known=()):
        super().__init__(known)
        self._make = make

    def __missing__(self, piece) -> bytes:
        ids = self[piece] = self._make(piece)
        return ids


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file; keeps the ids of pieces seen, up to ``cache_bytes``.

    ``lower_case_words`` is for vocabularies that lower-case text and drop white space; others keep both.
    Strings of special tokens in a text count as ordinary text.
    """

    def __init__(self, path: str, lower_case_words: bool, cache_bytes: int = 160 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs the tasks in parallel
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._tokenize = self._tokenizer.model.tokenize
        self._symbols = self._model_symbols()
        self._is_word = re.compile(f" ?[{''.join(map(chr, self._symbols.keys() - {0x20}))}]+").fullmatch
        self._split = _lower_case_words if lower_case_words else _WITH_SPACES
        self._ids = _PieceIds(self._new_ids)
        self._size, self._limit = 0, cache_bytes
        self._marks = {mark: self._encoded(mark) for mark in ".,"}

    def encode(self, texts: list[str]) -> list[bytes]:
        if self._size > self._limit:
            self.forget(self._limit // 3)
        return [b"".join(map(self._ids.__getitem__, self._split(text))) for text in texts]

    def forget(self, keep_bytes: int) -> None:
        """Keep at most ``keep_bytes`` of the pieces that were seen first, which are mostly the frequent ones."""
        if self._size > keep_bytes:
            self._ids = _PieceIds(self._new_ids, islice(self._ids.items(), len(self._ids) * keep_bytes // self._size))
            self._size = sum(map(len, self._ids)) + sum(map(len, self._ids.values())) + _ENTRY_BYTES * len(self._ids)
            if self._size > 2 * keep_bytes:  # very long pieces among them
                self._ids, self._size = _PieceIds(self._new_ids), 0

    def _model_symbols(self) -> dict[int, str]:
        """What the model reads for a Latin letter and for the space before a word, by the tokenizer's own steps."""
        normalizer, cut = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer.pre_tokenize_str
        symbols = {0x20: cut(" a")[0][0].removesuffix("a")}
        for letter in _LATIN:
            parts = cut(normalizer.normalize_str(letter) if normalizer else letter)
            if len(parts) == 1:  # a few letters fall apart when lower-cased
                symbols[ord(letter)] = parts[0][0]
        return symbols

    def _new_ids(self, piece: str | bytes) -> bytes:
        text = piece.decode() if isinstance(piece, bytes) else piece
        if text[-1] in self._marks and text[-2:-1].isalpha() and text[-2:-1].isascii():
            ids = self._encoded(text[:-1]) + self._marks[text[-1]]
        else:
            ids = self._encoded(text)
        self._size += len(piece) + len(ids) + _ENTRY_BYTES
        return ids

    def _encoded(self, text: str) -> bytes:
        if self._is_word(text):
            return array("I", [token.id for token in self._tokenize(text.translate(self._symbols))]).tobytes()
        return array("I", self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids).tobytes()


@functools.lru_cache(maxsize=4)
def word_encoder(path: str, lower_case_words: bool) -> WordEncoder:
    """One encoder per Python process, shared by the tasks it runs."""
    return WordEncoder(path, lower_case_words)
