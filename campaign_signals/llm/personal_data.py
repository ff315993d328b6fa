"""Personal data in texts, plain or disguised, with positions in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found by
pattern. Disguised ones are found in a normalised copy: look-alike letters and
full-width characters become ASCII, spelled digits become digits, and ``at``
and ``dot`` become signs where they stand for them. Every rewriting remembers
where it happened, so a match in the copy maps back to source characters.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind only spares retries inside a run of digits that can't match.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

# Letters of other alphabets that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "с": "c", "е": "e", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s", "х": "x", "у": "y",
    "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O",
    "Р": "P", "Ѕ": "S", "Т": "T", "Х": "X", "ο": "o", "ν": "v", "α": "a", "ι": "i", "Α": "A", "Β": "B",
    "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T",
    "Υ": "Y", "Χ": "X",
}
_SAME_LENGTH = str.maketrans(LOOK_ALIKES | {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)} | {"。": "."})
_LOOK_ALIKE = re.compile(f"[{''.join(LOOK_ALIKES)}！-～。]")

DIGIT_WORDS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
# Only texts with one of these can gain a match by rewriting: a bracketed or spaced sign word, or a spelled
# digit beside a digit, a plus sign or another spelled digit, with no more between them than numbers hold.
_DISGUISE = re.compile(
    rf"[\[({{<] ?(?:at|dot|@|\.) ?[\])}}>]| dot "
    rf"|\b{_DIGIT_WORD}\b[ ().-]*(?:[0-9]|{_DIGIT_WORD}\b)|[0-9+][ ().-]*\b{_DIGIT_WORD}\b",
    re.IGNORECASE,
)
# Without brackets, "at" and "dot" are read as signs only before a common top-level domain or a country's two letters,
# unless these are an English word.
_TOP_LEVEL = (
    "(?:com|org|net|edu|gov|info|biz|app|dev|"
    "(?!(?:am|an|as|at|be|by|do|go|he|if|in|is|me|my|no|of|on|or|so|to|up|us|we)\\b)[a-z]{2})"
)
_REWRITE = re.compile(
    r"(?P<at> ?[\[({<] ?(?:at|@) ?[\])}>] ?"
    rf"| at (?=[a-z0-9-]+(?:(?: dot [a-z0-9-]+)* dot {_TOP_LEVEL}\b| ?[\[({{<] ?(?:dot|\.))))"
    r"|(?P<dot> ?[\[({<] ?(?:dot|\.) ?[\])}>] ?| dot )"
    rf"|\b(?P<plus>plus )(?={_DIGIT_WORD}\b)"
    rf"|\b(?P<digit>{_DIGIT_WORD})\b(?:[ -](?={_DIGIT_WORD}\b))?",
    re.IGNORECASE,
)

Span = tuple[int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> dict[str, list[Span]]:
    """Undisguised spans per kind, leftmost first and not overlapping."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    at, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > at and _LOCAL.match(text[start - 1]):
            start -= 1
        match = _EMAIL.match(text, start)
        if match:
            found["email"].append(match.span())
        at = match.end() if match else sign + 1
        sign = text.find("@", at)
    if _DIGIT.search(text):
        found["ip"] = [m.span() for m in _IP.finditer(text) if all(_octet(part) for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16 and 16 <= len(digits := _NOT_DIGITS.sub("", m[0])) <= 19 and luhn(digits):
                found["card"].append(m.span())
        if "+" in text:
            found["phone"] = [m.span() for m in _PHONE.finditer(text) if 8 <= len(_NOT_DIGITS.sub("", m[0])) <= 15]
    return found


def _octet(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) <= 3 and int(part or 0) <= 255


def undisguised(text: str) -> tuple[str, list[int], list[Span]]:
    """The normalised text, where its pieces start in it, and each piece's source span."""
    parts, starts, sources, at, length = [], [], [], 0, 0

    def add(piece: str, start: int, end: int) -> None:
        nonlocal length
        if piece:
            parts.append(piece)
            starts.append(length)
            sources.append((start, end))
            length += len(piece)

    for m in _REWRITE.finditer(text):
        add(text[at : m.start()], at, m.start())
        kind = m.lastgroup
        sign = {"at": "@", "dot": ".", "plus": "+"}.get(kind) or DIGIT_WORDS[m["digit"].lower()]
        add(sign, m.start(), m.end("digit") if kind == "digit" else m.end())
        at = m.end()
    add(text[at:], at, len(text))
    return "".join(parts), starts, sources


def disguised_spans(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Spans that only the normalised text shows, none overlapping a plain one of its kind."""
    alike = text if text.isascii() or not _LOOK_ALIKE.search(text) else text.translate(_SAME_LENGTH)
    if _DISGUISE.search(alike):
        normal, starts, sources = undisguised(alike)
    elif alike is not text:
        normal, starts, sources = alike, [0], [(0, len(text))]
    else:
        return {}

    def source(start: int, end: int) -> Span:
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        whole = lambda i: starts[i] + sources[i][1] - sources[i][0]  # a piece that was only copied
        copied = [(starts[i + 1] if i + 1 < len(starts) else len(normal)) == whole(i) for i in (first, last)]
        return (
            sources[first][0] + (start - starts[first]) * copied[0],
            sources[last][0] + end - starts[last] if copied[1] else sources[last][1],
        )

    added = {}
    for kind, spans in plain_spans(normal).items():
        # Both lists are in order and free of overlaps, so only the last plain span that starts before an end can overlap.
        begins = [start for start, _ in plain[kind]]
        added[kind] = []
        for start, end in (source(*span) for span in spans):
            before = bisect_left(begins, end)
            if not before or plain[kind][before - 1][1] <= start:
                added[kind].append((start, end))
    return added


def _joined(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind in KINDS for start, end in sorted(spans[kind]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every document; a null text counts as empty, repeated rows are each reported.

    Returns doc_id, the number of plain spans per kind, base_sha256 (digest of
    the plain spans written as kind:start:end) and spans, the plain and the
    disguised ones written alike. Positions count characters, ends exclusive.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: list[list[int]] = [[] for _ in KINDS]
            digests, joined = [], []
            for value in batch["text"]:
                text = value.as_py() or ""
                plain = plain_spans(text)
                added = disguised_spans(text, plain)
                for column, kind in zip(counts, KINDS, strict=True):
                    column.append(len(plain[kind]))
                base = _joined(plain)
                digests.append(hashlib.sha256(base.encode()).hexdigest())
                joined.append(_joined({k: plain[k] + added[k] for k in KINDS}) if added else base)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    *[pa.array(column, type=pa.int64()) for column in counts],
                    pa.array(digests, type=pa.string()),
                    pa.array(joined, type=pa.string()),
                ],
                names=["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"],
            )

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    return docs.select("doc_id", "text").mapInArrow(find, f"doc_id {doc_id}, {counts}, base_sha256 string, spans string")
