"""Byte-pair token ids of whole texts.

A text is encoded in one call. Looking up its words one by one in a table of
known ones costs more, most of all where many words are rare.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import tiktoken

from campaign_signals.llm.token_transducer import text_encoder

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
ID_BYTES = 4


def read_ranks(path: str) -> bytes:
    """A rank file (``base64 token`` and ``rank`` a line), read where the job starts.

    Its contents travel with the tasks, so executors need no copy of the file.
    """
    with open(path, "rb") as file:
        return file.read()


class TextIds:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: bytes) -> None:
        self.ranks = ranks
        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={END_OF_TEXT: len(vocabulary)}
        )

    def of(self, text: str | None) -> bytes:
        """Ids of a whole text, none for a null or empty one; the end-of-text mark, where written out, is one id."""
        if not text:
            return b""
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all").tobytes()
        except ValueError:
            # The encoder gives up on about a million blanks in a row; the transducer takes any text.
            mark = (self.encoding.n_vocab - 1).to_bytes(ID_BYTES, "little")
            return mark.join(map(text_encoder(self.ranks).of, text.split(END_OF_TEXT)))


@lru_cache(maxsize=1)
def word_ids(ranks: bytes) -> TextIds:
    """The worker's encoder, kept between tasks."""
    return TextIds(ranks)
