"""Personal data in text, written plainly or in disguise.

Plain e-mail addresses, IP addresses, card and phone numbers are found on the
text itself. Disguised ones (look-alike letters, spelled digits, "at" and
"dot" in words or brackets) are found on a normalised copy, and their spans
mapped back to the characters of the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

#: Letters of other scripts that look like the Latin letter below them.
_LOOK_ALIKE = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ",
    "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXovp",
)
#: Full-width forms of the printable ASCII characters.
_LOOK_ALIKE |= {code + 0xFEE0: code for code in range(0x21, 0x7F)}
_HAS_LOOK_ALIKE = re.compile("[" + "".join(map(chr, _LOOK_ALIKE)) + "]")

_DIGITS = {
    word: str(n)
    for n, word in enumerate("zero one two three four five six seven eight nine".split())
}
_SPELLED = {**_DIGITS, "plus": "+", "dot": ".", "point": "."}
_DIGIT = "(?:" + "|".join(_DIGITS) + ")"
#: Four or more spelled digits in a row, with dots or a leading plus.
_SPELLED_RUN = re.compile(
    rf"\b(?:plus[ -]+)?{_DIGIT}(?:[ ,-]+(?:(?:dot|point)[ ,-]+)?{_DIGIT}){{3,}}\b", re.IGNORECASE
)
_RUN_PART = re.compile(r"[A-Za-z]+|[ ,-]+")

_AT = r"\s{0,3}[\[({<]\s{0,3}(?:at|@)\s{0,3}[\])}>]\s{0,3}"
_DOT = r"\s{0,3}[\[({<]\s{0,3}(?:dot|\.)\s{0,3}[\])}>]\s{0,3}"
#: The parts of a disguised address that stand for "@" and ".".
_DISGUISED = re.compile(
    rf"(?<=[A-Za-z0-9])(?:(?P<at>{_AT})|(?P<dot>{_DOT})"
    rf"|(?P<at_word>\s{{1,3}}at\s{{1,3}})(?=[A-Za-z0-9-]{{1,63}}(?:\s{{1,3}}dot\s{{1,3}}|{_DOT})[A-Za-z])"
    r"|(?P<dot_word>\s{1,3}dot\s{1,3}))(?=[A-Za-z0-9])",
    re.IGNORECASE,
)
_MAY_DISGUISE = re.compile(r"[\[({<]\s{0,3}(?:at|@|dot|\.)\s{0,3}[\])}>]|\bdot\b", re.IGNORECASE)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY_DIGIT = re.compile("[0-9]")
_NOT_DIGIT = re.compile("[^0-9]+")


class Span(NamedTuple):
    """A find: code points from ``start`` up to, not including, ``end``."""

    kind: str
    start: int
    end: int


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, in time linear in the text.

    The part before an "@" is the whole run of allowed characters next to it.
    """
    reached = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > reached and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            reached = domain.end()
            yield start, reached
        else:
            reached = at + 1
        at = text.find("@", reached)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Plainly written identifiers, by kind in the order of `KINDS`, then start."""
    out = [Span("email", *span) for span in _emails(text)]
    if not _ANY_DIGIT.search(text):
        return out
    for m in _IP.finditer(text):
        parts = (part.lstrip("0") or "0" for part in m.group().split("."))
        if all(len(part) <= 3 and int(part) <= 255 for part in parts):
            out.append(Span("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m.group())
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append(Span("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            out.append(Span("phone", *m.span()))
    return out


class Normalised:
    """A text with disguises undone, and where its characters come from."""

    def __init__(self, text: str):
        self.text = text.translate(_LOOK_ALIKE)
        #: Where the normalised and the source text run apart: position in
        #: the normalised text, the source start and end it stands for.
        self.edits: list[tuple[int, int, int, int]] = []
        self._rewrite()

    def _replacements(self) -> Iterator[tuple[int, int, str]]:
        text = self.text
        for run in _SPELLED_RUN.finditer(text):
            for part in _RUN_PART.finditer(text, *run.span()):
                yield *part.span(), _SPELLED.get(part.group().lower(), "")
        in_address = -1
        for m in _DISGUISED.finditer(text):
            kind = m.lastgroup
            # "dot" in words counts only inside an address that has begun.
            if kind == "dot_word" and (in_address < 0 or re.search(r"\s", text[in_address : m.start()])):
                in_address = -1
                continue
            in_address = m.end()
            yield *m.span(), "@" if kind.startswith("at") else "."

    def _rewrite(self) -> None:
        pieces, source, length = [], 0, 0
        for start, end, new in sorted(self._replacements()):
            if start < source:
                continue
            pieces += [self.text[source:start], new]
            length += start - source
            self.edits.append((length, length + len(new), start, end))
            length += len(new)
            source = end
        pieces.append(self.text[source:])
        self.text = "".join(pieces)

    def source_spans(self, spans: list[Span]) -> Iterator[Span]:
        """The spans of source characters that the given spans stand for."""
        by_start = sorted(spans, key=lambda s: s.start)
        by_end = sorted(spans, key=lambda s: s.end)
        starts = dict(zip(by_start, self._map([s.start for s in by_start], 2), strict=True))
        ends = dict(zip(by_end, self._map([s.end - 1 for s in by_end], 3), strict=True))
        for span in spans:
            yield Span(span.kind, starts[span], ends[span] + 1)

    def _map(self, positions: list[int], side: int) -> Iterator[int]:
        """Source positions of ascending ones; inside an edit, its start or last character."""
        shift, k = 0, 0
        for at in positions:
            while k < len(self.edits) and self.edits[k][1] <= at:
                shift = self.edits[k][3] - self.edits[k][1]
                k += 1
            if k < len(self.edits) and self.edits[k][0] <= at:
                yield self.edits[k][side] - (side == 3)
            else:
                yield at + shift


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plainly written spans, and the disguised ones beside them.

    A disguised span that overlaps a plain one of its kind is left out.
    """
    text = text or ""
    plain = plain_spans(text)
    if not (
        (not text.isascii() and _HAS_LOOK_ALIKE.search(text))
        or _MAY_DISGUISE.search(text)
        or _SPELLED_RUN.search(text)
    ):
        return plain, []
    normalised = Normalised(text)
    added, known = [], {kind: [s for s in plain if s.kind == kind] for kind in KINDS}
    at = dict.fromkeys(KINDS, 0)
    for span in normalised.source_spans(plain_spans(normalised.text)):
        same, k = known[span.kind], at[span.kind]
        while k < len(same) and same[k].end <= span.start:
            k += 1
        at[span.kind] = k
        if k == len(same) or same[k].start >= span.end:
            added.append(span)
    return plain, added


SPANS = "array<struct<kind:string,start:int,end:int,disguised:boolean>>"


def _found(texts: pd.Series) -> pd.Series:
    out = []
    for text in texts:
        plain, added = find_spans(text)
        spans = [(s, False) for s in plain] + [(s, True) for s in added]
        spans.sort(key=lambda s: (KINDS.index(s[0].kind), s[0].start))
        out.append([{**span._asdict(), "disguised": disguised} for span, disguised in spans])
    return pd.Series(out, dtype=object)


def personal_spans(text: Column) -> Column:
    """All finds of a text: kind, start, end (exclusive) in code points, and
    whether they were disguised; by kind in the order of `KINDS`, then start.

    Null and empty texts have none.
    """
    return F.pandas_udf(_found, SPANS)(text)


def find_personal_data(
    documents: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The `personal_spans` of every document as ``spans``, beside its key.

    Rows are judged one by one, so repeated rows and null keys are kept as
    they are. Other columns are ignored; an empty table gives an empty result.
    """
    return documents.select(key, personal_spans(F.col(text)).alias("spans"))


def _mask(text: str | None) -> str | None:
    if not text:
        return text
    plain, added = find_spans(text)
    pieces, reached = [], 0
    for span in sorted(plain + added, key=lambda s: (s.start, -s.end)):
        if span.start >= reached:
            pieces += [text[reached : span.start], f"<{span.kind}>"]
        reached = max(reached, span.end)
    return "".join([*pieces, text[reached:]])


def masked(text: Column) -> Column:
    """``text`` with every find replaced by its kind, such as ``<email>``.

    Overlapping finds become one mark; null stays null.
    """

    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(_mask)

    return F.pandas_udf(mask, "string")(text)
