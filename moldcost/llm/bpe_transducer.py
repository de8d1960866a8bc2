"""Byte-level BPE as a finite-state transducer from bytes to token ids, and the way back.

A sequence of tokens is the encoding of its bytes exactly when every two neighbours are: when merging the bytes
of both gives the same two tokens again.  So an automaton can read a piece byte by byte, guess where tokens end
and check neighbours only.  It is determinised lazily: a state holds all guesses that are still open, each with
the tokens it has not emitted yet, and its transitions are worked out when a text first needs them.  What all
guesses agree on is emitted at once, so the lookahead stays as short as the vocabulary allows, and the time is
linear in the text, however long a piece is.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, DataType, StringType, StructField, StructType

from .text_words import text_parts
from .token_shards import LATIN_PIECES, LATIN_TEXT, PIECES

#: States that a worker keeps.  When there are as many, it works out others each time they are needed, and starts
#: afresh after ``PASSING_STEPS`` of these, since the texts must have changed.
KEPT_STATES = 100_000
PASSING_STEPS = 1_000_000
#: Encoded pieces that a worker keeps before it forgets them all.
KEPT_PIECES = 120_000
#: Characters that are cut into pieces at once.
CUT_CHARS = 1 << 20

_ROOT = 0
#: Above every rank.
NEVER = 1 << 60


class _State(dict):
    """Maps the next byte to the state after it and the tokens emitted on the way.

    ``guesses`` holds (tokens not emitted yet, token before the open one, trie node of the open one).
    """

    __slots__ = ("transducer", "guesses", "kept")

    def __init__(self, transducer: Transducer, guesses: tuple, kept: bool = True):
        super().__init__()
        self.transducer, self.guesses, self.kept = transducer, guesses, kept

    @property
    def rest(self) -> tuple:
        """What is left to emit when the piece ends here."""
        return next(pending for pending, _, node in self.guesses if node == _ROOT)

    def __missing__(self, byte: int) -> tuple[_State, tuple]:
        step = self.transducer.step(self.guesses, byte)
        if step[0].kept:
            self[byte] = step
        return step


class Transducer:
    """Encodes pieces of text by the ranks of a vocabulary, which must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.children: list[dict[int, int]] = [{}]
        self.token_at: list[bytes | None] = [None]
        for token in ranks:
            node = _ROOT
            for byte in token:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.token_at.append(None)
                node = self.children[node][byte]
            self.token_at[node] = token
        self._restart()

    def __reduce__(self):
        return Transducer, (self.ranks,)

    def _restart(self) -> None:
        self.states: dict[tuple, _State] = {}
        self.passing = 0
        self.neighbours: dict[int, bool] = {}
        self.edges: dict[tuple[bytes, int], list] = {}
        self.start = _State(self, (((), b"", _ROOT),))

    def merged(self, text: bytes) -> list[bytes]:
        """Merge the pair of lowest rank, the leftmost first, until no pair is a token or two parts are left."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            if ranks[at] == NEVER:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What stands at the left (0) or right (-1) edge of a token while it is put together.

        Each part comes with the rank of the merge that takes it up.
        """
        key = token, side
        if key not in self.edges:
            part, until, found = token, NEVER, []
            while part:
                found.append((part, until))
                until = self.ranks[part]
                part = self.merged(part)[side] if len(part) > 1 else b""
            self.edges[key] = found
        return self.edges[key]

    def may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether two tokens stay as they are when their bytes are merged together.

        They don't if parts at their edges form a pair of lower rank than the merges that take these parts up.
        Of equal pairs the leftmost is merged first.
        """
        pair = self.ranks[before] << 32 | self.ranks[token]
        fits = self.neighbours.get(pair)
        if fits is None:
            ranks = self.ranks
            fits = self.neighbours[pair] = not any(
                ranks.get(left + right, NEVER) < min(taken, until + 1)
                for left, taken in self.edge(before, -1) for right, until in self.edge(token, 0))
        return fits

    def step(self, guesses: tuple, byte: int) -> tuple[_State, tuple]:
        """Read one byte in every guess, close tokens that may end with it, and emit what all guesses share."""
        children, token_at, after = self.children, self.token_at, []
        for pending, before, node in guesses:
            child = children[node].get(byte)
            if child is None:
                continue
            if children[child]:
                after.append((pending, before, child))
            token = token_at[child]
            if token and (not before or self.may_follow(before, token)):
                after.append(((*pending, self.ranks[token]), token, _ROOT))
        shared = commonprefix([pending for pending, _, _ in after])
        if shared:
            after = [(pending[len(shared):], before, node) for pending, before, node in after]
        key = tuple(after)
        state = self.states.get(key)
        if state is None:
            state = _State(self, key, len(self.states) < KEPT_STATES)
            if state.kept:
                self.states[key] = state
            else:
                self.passing += 1
        return state, shared

    def encode(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if self.passing > PASSING_STEPS:
            self._restart()
        state, ids = self.start, []
        for byte in piece:
            state, emitted = state[byte]
            ids += emitted
        return [*ids, *state.rest]


class _Encoder(dict):
    """Maps pieces of text to their ids as little-endian 32-bit numbers, and texts to those of their pieces."""

    def __init__(self, transducer: Transducer):
        import regex

        super().__init__()
        self.transducer = transducer
        self.any_pieces, self.latin_pieces = regex.compile(PIECES).findall, re.compile(LATIN_PIECES).findall
        self.is_latin, self.piece_end = re.compile(LATIN_TEXT).fullmatch, re.compile(r"(?<=\S)[ \n]").search

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= KEPT_PIECES:
            self.clear()
        ids = self[piece] = np.array(self.transducer.encode(piece.encode()), "<u4").tobytes()
        return ids

    def text_ids(self, text: str) -> bytes:
        """Ids of a whole text, cut into pieces about a million characters at a time.

        A space or line end behind a visible character always begins a new piece, so texts are cut there.
        """
        out, start = [], 0
        while start < len(text):
            end = self.piece_end(text, start + CUT_CHARS) if len(text) - start > CUT_CHARS else None
            part = text[start:end.start() if end else len(text)]
            out.append(b"".join(map(self.__getitem__, (self.latin_pieces if self.is_latin(part) else self.any_pieces)(part))))
            start += len(part)
        return b"".join(out)


class Decoder:
    """Turns a stream of token ids into text, keeping back the bytes of a character that is not complete yet.

    Bytes that are no UTF-8 become U+FFFD.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: list[int], last: bool = False) -> str:
        """Text that is complete after ``ids``; ``last`` ends the stream and makes the decoder ready for another."""
        text = self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), last)
        if last:
            self.characters.reset()
        return text


def _with_column(df: DataFrame, name: str, kind: DataType, make: Callable) -> DataFrame:
    """``df`` with a last column that ``make`` adds to its batches, in place of any of that name."""
    kept = df.drop(name)
    return kept.mapInArrow(make, StructType([*kept.schema, StructField(name, kind)]))


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of each text as little-endian 32-bit numbers in the binary column ``tokens``.

    Null and empty texts have no tokens; a null text becomes an empty one.  Other columns stay; one named
    ``tokens`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Transducer(ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(shared.value)  # a worker keeps the states it has worked out for its next tasks
        for part in text_parts(batches, text):
            ids = pa.array(map(encoder.text_ids, part.column(text).to_pylist()), pa.binary())
            yield part.append_column(tokens, ids)

    return _with_column(docs, tokens, BinaryType(), encode)


def decode_tokens(df: DataFrame, ranks: dict[bytes, int], tokens: str = "tokens", text: str = "text") -> DataFrame:
    """``df`` with the text that each row's token ids stand for; null ids give an empty text.

    Other columns stay; one named ``text`` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield part.append_column(text, pa.array([_decoded(decoder, ids.as_py() or b"") for ids in part.column(tokens)], pa.string()))

    return _with_column(df, text, StringType(), decode)


def _decoded(decoder: Decoder, ids: bytes, step: int = 1 << 20) -> str:
    numbers = np.frombuffer(ids, "<u4")
    parts = [decoder.feed(numbers[at:at + step].tolist()) for at in range(0, len(numbers), step)]
    return "".join([*parts, decoder.feed([], last=True)])
