"""Word pieces of a public SentencePiece vocabulary, each different word encoded once."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import repeat
from pathlib import Path

import numpy as np
import sentencepiece

#: Different words a Python worker remembers before it starts anew.
REMEMBERED = 600_000
_KEPT: dict[tuple, WordPieces | WordLengths] = {}


def read_model(path: str | None = None) -> bytes:
    """The bytes of a SentencePiece model; by default of the 32k-piece BPE model in TOKENIZER_DIR."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


class WordPieces:
    """Piece ids of words, each different word encoded when first seen and looked up from then on.

    ``encode`` turns a list of words into their lists of piece ids.
    """

    def __init__(self, encode: Callable[[list], list[list[int]]]):
        self.encode = encode
        self._reset()

    def _reset(self) -> None:
        self.known: dict = {}
        self.pieces, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def learn(self, words: list) -> None:
        """Encode the words not seen before."""
        if len(self.known) > REMEMBERED:
            self._reset()
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new:
            found = self.encode(new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.pieces = np.concatenate([self.pieces, np.fromiter((p for x in found for p in x), np.int32)])
            ends = np.cumsum([len(x) for x in found]) + self.starts[-1]
            self.starts = np.concatenate([self.starts, ends])

    def numbers(self, words: list) -> np.ndarray:
        """A number for each word, equal for equal words; all must have been learned."""
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def lengths(self, numbers: np.ndarray) -> np.ndarray:
        """Pieces of each numbered word."""
        return self.starts[numbers + 1] - self.starts[numbers]

    def ids(self, numbers: np.ndarray) -> np.ndarray:
        """The piece ids of the numbered words, one after the other."""
        sizes = self.lengths(numbers)
        shift = np.repeat(self.starts[numbers] - np.cumsum(sizes) + sizes, sizes)
        return self.pieces[shift + np.arange(len(shift))]


class WordLengths:
    """How many pieces the SentencePiece library makes of words, each different word encoded when first seen."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.known: dict[str, int] = {}

    def of(self, words: list[str]) -> np.ndarray:
        """The number of pieces of each word."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        found = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0).tolist()
        new = list({words[i] for i in missing})
        self.known.update(zip(new, map(len, self.library.encode(new, num_threads=1))))
        found[missing] = [self.known[words[i]] for i in missing]
        return found


def kept[T](name: str, model: bytes, make: Callable[[], T]) -> T:
    """The word table ``name`` of this Python worker for ``model``, kept between tasks until another one is needed."""
    key = name, hash(model)
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = make()
    return _KEPT[key]


def forget() -> None:
    """Drop the tables kept in this Python worker, to leave their memory to another operator."""
    _KEPT.clear()


def word_pieces(model: bytes) -> WordPieces:
    """Pieces of words (UTF-8 bytes) as the SentencePiece library makes them; ``fallback`` marks the byte pieces."""
    def make() -> WordPieces:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        found = WordPieces(lambda words: processor.encode([w.decode() for w in words], num_threads=1))
        found.fallback = np.array([processor.is_byte(i) for i in range(processor.get_piece_size())])
        return found

    return kept("words", model, make)
