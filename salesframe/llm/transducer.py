"""SentencePiece encoding and decoding as shortest paths through a weighted transducer."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2 as proto

from salesframe.llm.common import slices_of
from salesframe.llm.pieces import WordPieces, kept, read_model

SPACE = "▁"
#: The types of pieces that texts are cut into; the others are bytes and marks.
ENCODED = proto.ModelProto.SentencePiece.NORMAL, proto.ModelProto.SentencePiece.USER_DEFINED
#: Text is encoded in chunks that no piece reaches across.
CHUNK = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")


def specification(model: bytes) -> proto.ModelProto:
    """The parts of a SentencePiece model, which must take texts as they are and have no piece that reaches across words."""
    spec = proto.ModelProto.FromString(model)
    if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
        raise ValueError("only models with the identity normaliser are supported")
    if any("\n" in p.piece or SPACE in p.piece.lstrip(SPACE) for p in spec.pieces if p.type in ENCODED):
        raise ValueError("pieces that reach across words are not supported")
    return spec


class Transducer:
    """A SentencePiece model compiled to a transducer from text to piece ids.

    Its arcs are the pieces, and for each character outside the vocabulary the pieces of its
    UTF-8 bytes. In a unigram model an arc costs the piece's negative log-probability. In a
    BPE model all arcs cost nothing, but a state remembers the last piece, and an arc leads on
    only if merging would leave the boundary between the two pieces alone; the accepted path is
    then the very sequence that merging makes. The encoding of a text is its shortest path.
    """

    def __init__(self, model: bytes):
        spec = specification(model)
        self.prefix = SPACE if spec.normalizer_spec.add_dummy_prefix else ""
        self.merges = spec.trainer_spec.model_type == proto.TrainerSpec.BPE
        kinds = proto.ModelProto.SentencePiece
        self.pieces = [p.piece for p in spec.pieces]
        self.scores = [p.score for p in spec.pieces]
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type in ENCODED}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.unknown = next(i for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN)
        self.output = [b""] * len(self.pieces)
        for piece, i in self.ids.items():
            self.output[i] = piece.replace(SPACE, " ").encode()
        for value, i in self.bytes.items():
            self.output[i] = bytes([value])
        self.parts = {i: self._last_merge(p) for p, i in self.ids.items() if len(p) > 1} if self.merges else {}
        self.arcs: dict = {}  # a state maps a character to the next state, and "" to the piece that ends there
        for piece, i in self.ids.items():
            state = self.arcs
            for character in piece if len(piece) == 1 or not self.merges or self.parts[i] else "":
                state = state.setdefault(character, {})
            if state is not self.arcs:
                state[""] = i
        self.follows = lru_cache(1_000_000)(self._follows)

    def _last_merge(self, piece: str) -> tuple[int, int] | None:
        """The two pieces that merging joins last to make ``piece``; None if it never makes it."""
        symbols = list(piece)
        while len(symbols) > 2:
            pairs = [(-self.scores[self.ids[a + b]], k) for k, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in self.ids]
            if not pairs:
                return None
            k = min(pairs)[1]
            symbols[k:k + 2] = [symbols[k] + symbols[k + 1]]
        return (self.ids[symbols[0]], self.ids[symbols[1]]) if all(s in self.ids for s in symbols) else None

    def _follows(self, a: int, b: int) -> bool:
        """Whether merging ever leaves pieces a and b side by side.

        The merges that made both pieces are undone, the latest first. Were the two parts that
        face each other then a piece of a better score than the undone merge, they would have
        been joined before it. Of equal scores the merge further left goes first.
        """
        if self.pieces[a] + self.pieces[b] in self.ids:
            return False
        while True:
            left, right = self.parts.get(a), self.parts.get(b)
            if not left and not right:
                return True
            if left and (not right or self.scores[a] < self.scores[b]):
                undone, a, first = self.scores[a], left[1], False
            else:
                undone, b, first = self.scores[b], right[0], True
            joined = self.ids.get(self.pieces[a] + self.pieces[b])
            if joined is not None and (self.scores[joined] > undone or first and self.scores[joined] == undone):
                return False

    def path(self, chunk: str) -> list[int]:
        """Piece ids along the shortest path of a chunk of text."""
        n, follows, merges, scores = len(chunk), self.follows, self.merges, self.scores
        costs, starts, lasts = [0.0] + [inf] * n, [0] * (n + 1), [-1] * (n + 1)
        for start in range(n):
            cost, last, state = costs[start], lasts[start], self.arcs
            for end in range(start, n):
                state = state.get(chunk[end])
                if state is None:
                    break
                piece = state.get("")
                if piece is None:
                    continue
                if merges:
                    if costs[end + 1] and (last < 0 or follows(last, piece)):
                        costs[end + 1], starts[end + 1], lasts[end + 1] = 0.0, start, piece
                elif cost - scores[piece] < costs[end + 1]:
                    costs[end + 1], starts[end + 1], lasts[end + 1] = cost - scores[piece], start, piece
            if costs[start + 1] == inf and "" not in self.arcs.get(chunk[start], ()):  # no piece holds this character
                costs[start + 1], starts[start + 1] = cost + 100.0 * (not merges), start
        out: list[int] = []
        while n:
            piece, start = lasts[n], starts[n]
            out += [piece] if piece >= 0 else [self.bytes.get(x, self.unknown) for x in reversed(chunk[start:n].encode())]
            n = start
        return out[::-1]

    def chunks(self, text: str) -> list[str]:
        """The normalised text, cut where no piece can reach across."""
        return CHUNK.findall(self.prefix + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        return [i for chunk in self.chunks(text) for i in self.path(chunk)]

    def decode(self, ids: list[int]) -> str:
        """The text that the pieces stand for, without the space put before it."""
        return b"".join(map(self.output.__getitem__, ids)).decode(errors="replace")[len(self.prefix) if ids else 0:]


def encoded(docs: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id, ids (the pieces of the whole text), n_tokens and exact for every row of ``docs``.

    ``exact`` tells whether decoding the ids gives the text back; only texts that hold the
    space mark U+2581 itself don't. Null and empty texts have no pieces. Repeated rows and
    null ids are encoded like all others.
    """
    data = read_model(model)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def make() -> WordPieces:
            machine = Transducer(data)
            table = WordPieces(lambda chunks: learned(table, chunks))
            table.machine, table.exact = machine, []
            return table

        def learned(table: WordPieces, chunks: list[str]) -> list[list[int]]:
            """Paths of new chunks; whether each decodes to itself is noted, so texts needn't be decoded."""
            if not table.known:
                table.exact = []
            paths = [table.machine.path(c) for c in chunks]
            output = table.machine.output
            table.exact += [b"".join([output[i] for i in p]) == c.replace(SPACE, " ").encode() for p, c in zip(paths, chunks)]
            return paths

        table = kept("paths", data, make)
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in slices_of(texts):
                chunks = [table.machine.chunks(t) for t in texts[a:b]]
                table.learn([c for x in chunks for c in x])
                numbers, whole = [table.numbers(x) for x in chunks], np.array(table.exact, bool)
                found = [table.ids(n) for n in numbers]
                exact = [bool(whole[n].all()) and SPACE not in t for n, t in zip(numbers, texts[a:b])]
                sizes = np.array([len(i) for i in found], np.int64)
                ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                               pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], ids, pa.array(sizes), pa.array(exact)],
                                                 ["doc_id", "ids", "n_tokens", "exact"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, n_tokens long, exact boolean")


def decoded(tokens: DataFrame, model: str | None = None) -> DataFrame:
    """doc_id and text of every row of ``tokens`` (doc_id, ids); null ids give an empty text."""
    data = read_model(model)
    kind = tokens.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = Transducer(data)
        for batch in batches:
            texts = [machine.decode(i or []) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, text string")
