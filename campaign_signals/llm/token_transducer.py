"""Byte-level BPE by a finite-state transducer: texts to token ids, and ids back to texts.

Merging byte pairs by rank gives every byte string exactly one tokenization: the
one whose neighbouring tokens all fit together. A transducer that guesses where
tokens end and keeps only guesses that fit therefore needs no merging. Its
guesses are followed together as one state, worked out when a text first leads
there, and a token is emitted as soon as all guesses agree on it: at the latest
after the longest token's length. The time is linear in the text, long runs of
one character included.

Decoding reads ids one by one and gives whole characters, holding back the bytes
of a character that the next token completes.
"""

from __future__ import annotations

import base64
import sys
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
UNEVEN_SPACES = regex.compile(r"\s\s|\s$")
MOST_STATES = 250_000
OUTPUT_BITS = 24
MOST_OUTPUTS = 2**OUTPUT_BITS - 1
MOST_WORDS = 600_000
LONGEST_KEPT_WORD = 60
TEXTS_AT_ONCE = 500
ID_BYTES = 4
NEVER = sys.maxsize
TOP = 0


class Fit:
    """Which tokens can stand side by side, from the order in which merges happen."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.bytes = {rank: token for token, rank in ranks.items()}
        self.halves: dict[int, tuple[int, int]] = {}
        self.reachable = {rank for token, rank in ranks.items() if len(token) == 1}
        for token, rank in sorted(ranks.items(), key=lambda entry: entry[1]):
            if len(token) > 1 and (halves := self._halves(token, rank)):
                self.halves[rank] = halves
                self.reachable.add(rank)

    def _halves(self, token: bytes, rank: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none if merging never gets there."""
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
            if left in self.reachable and right in self.reachable and self.side_by_side(left, right, rank):
                return left, right
        return None

    def side_by_side(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge of a rank below ``until`` joins bytes across the boundary.

        Goes back in time: the younger of the two tokens at the boundary is undone,
        and a merge across must not have come before the merge that made it. Of
        equal merges the left one comes first.
        """
        while True:
            across = self.ranks.get(self.bytes[left] + self.bytes[right], NEVER)
            if across < until:
                return False
            younger = max(left, right)
            if younger not in self.halves:
                return True
            if younger == right:
                until, right = right + 1, self.halves[right][0]
            else:
                until, left = left, self.halves[left][1]


class Transducer:
    """Token ids of one piece of text, read byte by byte.

    A state is a number for the guesses about the bytes read so far. Each guess
    holds its tokens that are not emitted yet, its last token, and the node of the
    vocabulary tree that the bytes after that token lead to. Older guesses, with
    fewer tokens, come first. A step is kept as one number: the next state, then
    the number of the tokens that are emitted.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.fit = Fit(ranks)
        self.whole = {self.fit.bytes[rank]: (rank,) for rank in self.fit.reachable}
        self.children: list[dict[int, int]] = [{}]
        self.complete: list[int | None] = [None]
        for token, (rank,) in self.whole.items():
            self._add(token, rank)
        self._forget()

    def _add(self, token: bytes, rank: int) -> None:
        node = TOP
        for byte in token:
            if byte not in self.children[node]:
                self.children[node][byte] = len(self.children)
                self.children.append({})
                self.complete.append(None)
            node = self.children[node][byte]
        self.complete[node] = rank

    def _forget(self) -> None:
        self.guesses: list[tuple] = []
        self.states: dict[tuple, int] = {}
        self.emitted: list[tuple[int, ...]] = []
        self.outputs: dict[tuple[int, ...], int] = {}
        self.steps: dict[int, int] = {}
        _numbered((), self.outputs, self.emitted)
        _numbered((((), None, TOP),), self.states, self.guesses)

    def _step(self, state: int, byte: int) -> int:
        """Work out one more byte: emit the tokens that all guesses agree on."""
        guesses = []
        for tokens, last, node in self.guesses[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            if self.children[node]:
                guesses.append((tokens, last, node))
            token = self.complete[node]
            if token is not None and (last is None or self.fit.side_by_side(last, token)):
                guesses.append(((*tokens, token), token, TOP))
        agreed = ()
        if guesses[0][0]:
            agreed = tuple(commonprefix([tokens for tokens, _, _ in guesses]))
            guesses = [(tokens[len(agreed) :], last, node) for tokens, last, node in guesses]
        after = _numbered(tuple(guesses), self.states, self.guesses)
        step = self.steps[state << 8 | byte] = after << OUTPUT_BITS | _numbered(agreed, self.outputs, self.emitted)
        return step

    def _end(self, state: int, byte: int) -> tuple[int, ...]:
        """Tokens not emitted yet if the text ends with this byte: those of the one guess that is complete."""
        for tokens, last, node in self.guesses[state]:
            node = self.children[node].get(byte)
            token = None if node is None else self.complete[node]
            if token is not None and (last is None or self.fit.side_by_side(last, token)):
                return (*tokens, token)
        raise ValueError("the vocabulary lacks single bytes")

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of a piece that is not empty."""
        if piece in self.whole:
            return self.whole[piece]
        state, ids = 0, []
        for byte in piece[:-1]:
            step = self.steps.get(state << 8 | byte)
            if step is None:
                if len(self.guesses) > MOST_STATES:
                    guesses = self.guesses[state]
                    self._forget()
                    state = _numbered(guesses, self.states, self.guesses)
                step = self._step(state, byte)
            state = step >> OUTPUT_BITS
            if step & MOST_OUTPUTS:
                ids += self.emitted[step & MOST_OUTPUTS]
        return (*ids, *self._end(state, piece[-1]))


def _numbered(value: tuple, numbers: dict[tuple, int], values: list[tuple]) -> int:
    """The value's number, a new one if it has none."""
    number = numbers.setdefault(value, len(values))
    if number == len(values):
        values.append(value)
    return number


class TextEncoder(dict):
    """Ids of whole texts, as 32-bit integers; those of short words, each with the space before it, are kept.

    A single space between other characters always opens the match that follows
    it, so a text can be cut there without changing its matches.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        super().__init__()
        self.transducer = Transducer(ranks)

    def _matched(self, text: str) -> bytes:
        pieces = SPLIT.findall(text)
        return array("i", chain.from_iterable(self.transducer.encode(piece.encode()) for piece in pieces)).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._matched(" " + word)
        if len(word) <= LONGEST_KEPT_WORD:
            if len(self) >= MOST_WORDS:
                self.clear()
            self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        """Ids of a text, each match of the split pattern encoded for itself; none for a null text."""
        if not text or UNEVEN_SPACES.search(text):
            return self._matched(text or "")
        first, *rest = text.split(" ")
        return self._matched(first) + b"".join(map(self.__getitem__, rest))


def _following() -> dict[int, tuple[range, ...]]:
    """The bytes that may follow each first byte of a UTF-8 character."""
    later = range(0x80, 0xC0)
    two, three, four = (later,), (later, later), (later, later, later)
    return (
        dict.fromkeys(range(0x80), ())
        | dict.fromkeys(range(0xC2, 0xE0), two)
        | dict.fromkeys(range(0xE0, 0xF0), three)
        | dict.fromkeys(range(0xF0, 0xF5), four)
        | {0xE0: (range(0xA0, 0xC0), later), 0xED: (range(0x80, 0xA0), later)}
        | {0xF0: (range(0x90, 0xC0), later, later), 0xF4: (range(0x80, 0x90), later, later)}
    )


FOLLOWING = _following()
MALFORMED = "�"


def read_characters(unfinished: bytes, data: bytes) -> tuple[str, bytes]:
    """Characters completed by ``data`` after ``unfinished`` ones, and the bytes of the next.

    Bytes that belong to no character give U+FFFD, one for each broken-off start.
    """
    text, character = [], bytearray(unfinished)
    for byte in data:
        if character and byte not in FOLLOWING[character[0]][len(character) - 1]:
            text.append(MALFORMED)
            character.clear()
        if not character and byte not in FOLLOWING:
            text.append(MALFORMED)
            continue
        character.append(byte)
        if len(character) > len(FOLLOWING[character[0]]):
            text.append(character.decode())
            character.clear()
    return "".join(text), bytes(character)


class Decoder:
    """Text of token ids as they come."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.bytes = {rank: token for token, rank in ranks.items()}
        read = {rank: read_characters(b"", token) for token, rank in ranks.items()}
        self.whole = {rank: text for rank, (text, unfinished) in read.items() if not unfinished}

    def stream(self, ids: Iterable[int]) -> Iterator[str]:
        unfinished = b""
        for token in ids:
            text = None if unfinished else self.whole.get(token)
            if text is None:
                text, unfinished = read_characters(unfinished, self.bytes[token])
            yield text
        if unfinished:
            yield MALFORMED


def read_ranks(path: str) -> bytes:
    """A rank file (``base64 token`` and ``rank`` a line), read where the job starts."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


@lru_cache(maxsize=1)
def text_encoder(lines: bytes) -> TextEncoder:
    """The worker's encoder, kept between tasks."""
    return TextEncoder(parse_ranks(lines))


@lru_cache(maxsize=1)
def decoder(lines: bytes) -> Decoder:
    """The worker's decoder, kept between tasks."""
    return Decoder(parse_ranks(lines))


def round_trips(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Digests of each document's token ids and of the text that they decode to.

    Returns doc_id, n_tokens, ids_sha256 (of the decimal ids with single spaces
    between them) and decoded_sha256. Comparing them shows whether two
    tokenizations agree, and whether a text survives, without storing any ids.
    Odd rows count as in :func:`encode`.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))
    digests = pa.schema([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, stream = text_encoder(ranks.value), decoder(ranks.value).stream
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = array("i", encoder.of(text.as_py()))
                decoded = "".join(stream(ids)).encode()
                rows.append((len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest(), sha256(decoded).hexdigest()))
            columns = [pa.array([row[i] for row in rows], type=field.type) for i, field in enumerate(digests)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", *digests.names])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {doc_id}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digested, columns)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and token ``ids`` of every document, whole texts without special tokens.

    One row per input row, repeated rows included. A null or empty text has no
    ids. Other columns are not read.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(ranks.value)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                ids = [encoder.of(text.as_py()) for text in some["text"]]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // ID_BYTES
                lists = pa.LargeListArray.from_arrays(ends, np.frombuffer(b"".join(ids), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([some["doc_id"], lists.cast(pa.list_(pa.int32()))], names=["doc_id", "ids"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {doc_id}, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id, ``ids`` and the ``text`` that they spell; null ids give an empty text."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = decoder(ranks.value).stream
        for batch in batches:
            texts = pa.array(("".join(stream(ids.as_py() or ())) for ids in batch["ids"]), type=pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], texts], names=["doc_id", "ids", "text"])

    doc_id = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decoded, f"doc_id {doc_id}, ids array<int>, text string")
