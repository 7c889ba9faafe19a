"""Whole-text tokenisation on the executors, with each distinct word encoded once per worker."""

from __future__ import annotations

import contextlib
import functools
import os
import re
from array import array

import numpy as np

# Unicode's White_Space characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A byte-level vocabulary never merges across these units: letters and digits with the space before
# them, other runs without white space, and white space.
UNITS = re.compile(rf" ?[^\W_]+(?![\w'])| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CACHED_BYTES = 128 << 20  # of each of a worker's two caches, about
CLOSING = tuple(".,;:!?)")
ENTRY_BYTES = 180  # what an entry takes beside its text and ids


def _byte_characters() -> dict[int, int]:
    """The character by which byte-level vocabularies write each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return dict(zip(printable, printable)) | {b: 256 + i for i, b in enumerate(others)}


BYTE_CHARACTERS = _byte_characters()
SPACE_BYTE = chr(BYTE_CHARACTERS[ord(" ")])


class Known(dict):
    """Ids of texts seen before; others are encoded when they are asked for. It starts anew when it is full."""

    def __init__(self, encode):
        super().__init__()
        self.encode, self.held = encode, 0

    def __missing__(self, text: str) -> bytes:
        ids = self.encode(text)
        if self.held > CACHED_BYTES:
            self.forget()
        self.held += len(text) + len(ids) + ENTRY_BYTES
        self[text] = ids
        return ids

    def join(self, texts: list[str]) -> bytes:
        return b"".join(map(self.__getitem__, texts))

    def forget(self) -> None:
        self.clear()
        self.held = 0


class Encoder:
    """Encodes texts with a vocabulary file of the ``tokenizers`` library.

    For byte-level vocabularies the text is encoded piece by piece and known pieces are looked up,
    which gives the same ids as encoding it at once. Any other vocabulary encodes each text at once,
    and so is a text that holds one of the vocabulary's special strings.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        split = self.tokenizer.pre_tokenizer
        self.by_unit = (isinstance(split, pre_tokenizers.ByteLevel) and not split.add_prefix_space
                        and self.tokenizer.normalizer is None)
        if self.by_unit and hasattr(self.model, "_resize_cache"):
            self.model._resize_cache(0)  # each word comes to the model once, so its own cache only takes time
        self.units = Known(self._unit)
        self.after_space = Known(self._piece)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _word(self, word: str, before: str = "") -> bytes:
        """The ids of a word of letters alone, which the vocabulary's model takes as it is; ``before`` is already written in bytes."""
        written = before + (word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_CHARACTERS))
        return array("I", [t.id for t in self.model.tokenize(written)]).tobytes()

    def _unit(self, unit: str) -> bytes:
        if unit.isalpha():
            return self._word(unit)
        return self._word(unit[1:], SPACE_BYTE) if unit[0] == " " and unit[1:].isalpha() else self._whole(unit)

    def _piece(self, piece: str) -> bytes:
        if piece.isalpha():
            return self._word(piece, SPACE_BYTE)
        if piece[-1:] in CLOSING and piece[:-1].isalpha():
            return self.after_space[piece[:-1]] + self.units[piece[-1]]
        first, *rest = UNITS.findall(" " + piece)
        known = self.after_space[first[1:]] if first[1:].isalpha() else self.units[first]  # words are kept without their space
        return known + self.units.join(rest)

    def _text(self, text: str) -> bytes:
        if any(special in text for special in self.added):
            return self._whole(text)
        lone_spaces = not ("  " in text or " \n" in text or "\n " in text)
        if lone_spaces and text.replace("\n", "").isprintable():  # so no white space but these two
            first, *rest = text.split(" ")
            return self.units.join(UNITS.findall(first)) + self.after_space.join(rest)
        return self.units.join(UNITS.findall(text))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        texts = [t or "" for t in texts]
        if not self.by_unit:
            return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        return [self._text(t) for t in texts]

    def ends_sentence(self) -> np.ndarray:
        """For each id, whether its characters end with a full stop, question mark, exclamation mark or newline."""
        vocabulary = self.tokenizer.get_vocab()
        ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        for token, i in vocabulary.items():
            ends[i] = token.endswith((".", "?", "!", "Ċ"))  # Ċ stands for a newline byte
        return ends


@functools.lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)


@contextlib.contextmanager
def encoder(path: str):
    """The Python worker's encoder for a vocabulary. What it has cached is freed when the task ends."""
    words = _encoder(path)
    try:
        yield words
    finally:
        words.units.forget()
        words.after_space.forget()


def slices(batch, rows: int = 500):
    """Parts of an Arrow batch, so that few whole texts are unpacked at a time."""
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)
