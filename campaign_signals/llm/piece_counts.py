"""Token counts by greedy longest match, without building the tokens.

A trie of the vocabulary gets failure links: where no longer match exists, the
link says how many tokens are complete and which trie node holds the rest of
the characters read. A word is thus counted in one pass, whatever its length.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

WORD_END = "</w>"
END_MARK = "\n"  # stands for the end of a word; no word holds it
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
MOST_WORDS = 500_000


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceCounter(dict):
    """Number of pieces per word, kept for words already seen."""

    def __init__(self, vocabulary: Iterable[str]) -> None:
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.complete = [False]
        for piece in vocabulary:
            node = 0
            for character in piece:
                node = self.children[node].get(character) or self._grow(node, character)
            self.complete[node] = node != 0
        self._link()

    def _grow(self, node: int, character: str) -> int:
        self.children.append({})
        self.complete.append(False)
        self.children[node][character] = new = len(self.children) - 1
        return new

    def _link(self) -> None:
        """Failure node (-1: none) and pieces popped on the way to it, by increasing depth."""
        self.failure, self.popped = [-1] * len(self.children), [0] * len(self.children)
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for character, node in self.children[parent].items():
                queue.append(node)
                if self.complete[node]:
                    self.failure[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.failure[parent], self.popped[parent]
                while at >= 0 and character not in self.children[at]:
                    popped += self.popped[at]
                    at = self.failure[at]
                if at >= 0:
                    self.failure[node], self.popped[node] = self.children[at][character], popped

    def count(self, word: str) -> int:
        """Pieces of a word that ends in the end mark.

        A character that starts no piece counts as one piece.
        """
        node = pieces = 0
        for character in word:
            while (found := self.children[node].get(character)) is None and node:
                if self.failure[node] < 0:
                    return self._one_by_one(word)
                pieces += self.popped[node]
                node = self.failure[node]
            if found is None:
                pieces += character != END_MARK
            node = found or 0
        while node:
            if self.failure[node] < 0:
                return self._one_by_one(word)
            pieces += self.popped[node]
            node = self.failure[node]
        return pieces

    def _one_by_one(self, word: str) -> int:
        """For words with a stretch that pieces can't cover: match piece by piece."""
        at = pieces = 0
        while at < len(word):
            node, end = 0, at
            for i in range(at, len(word)):
                node = self.children[node].get(word[i], 0)
                if not node:
                    break
                end = i + 1 if self.complete[node] else end
            pieces += end > at or word[at] != END_MARK
            at = max(end, at + 1)
        return pieces


class TextCounter(dict):
    """Pieces of each stretch of text between spaces, kept for stretches already seen."""

    def __init__(self, pieces: PieceCounter) -> None:
        super().__init__()
        self.pieces, self.characters = pieces, byte_characters()

    def __missing__(self, stretch: str) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        count = self[stretch] = sum(
            self.pieces.count("".join(map(self.characters.__getitem__, word.encode())) + END_MARK)
            for word in WORDS.findall(stretch.lower())
        )
        return count

    def of(self, text: str | None) -> int:
        return sum(map(self.__getitem__, text.split(" "))) if text else 0


def read_vocabulary(path: str) -> tuple[str, ...]:
    """Pieces of a tokenizer file whose words end in ``</w>``, read where the job starts."""
    with open(path, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    return tuple(p.removesuffix(WORD_END) + END_MARK if p.endswith(WORD_END) else p for p in pieces)


@lru_cache(maxsize=1)
def text_counter(vocabulary: tuple[str, ...]) -> TextCounter:
    """The worker's counter, kept between tasks."""
    return TextCounter(PieceCounter(vocabulary))


def with_piece_count(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, n_pieces and n_chars of every document; a null text counts as empty.

    Words are lower-cased runs of letters, single digits, or runs of other
    characters, in the vocabulary's byte alphabet.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = text_counter(vocabulary.value)
        for batch in batches:
            found = [(counter.of(t := x.as_py()), len(t or "")) for x in batch["text"]]
            pieces, chars = zip(*found, strict=True) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(pieces, type=pa.int64()), pa.array(chars, type=pa.int64())],
                names=["doc_id", "n_pieces", "n_chars"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {doc_id}, n_pieces bigint, n_chars bigint")
