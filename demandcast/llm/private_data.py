"""Find personal data in texts, also where it is disguised, and say where it stands in the source.

Plain e-mail addresses, IP addresses, card and phone numbers are found by their forms.
Every text is also rewritten where it may be disguised: look-alike letters become Latin ones,
``(at)`` and ``dot`` become ``@`` and ``.``, spelled digits become digits.  The rewriting keeps for every
character the place it came from, so that what is found in the rewritten text is reported as a
span of the source.

Defined cases: a null or empty text has no spans; a very long text is scanned whole; repeated rows
are scanned one by one; only ``doc_id`` and ``text`` are read, so no further column can clash; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame

from demandcast.llm.spans import Located, Span, apart, scan
from demandcast.llm.top_level_domains import TOP_LEVEL_DOMAINS

KINDS = ["email", "ip", "card", "phone"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

#: Letters of other scripts that look like Latin ones, and the Latin ones.
LOOK_ALIKES = dict(zip("АВЕКМНОРСТУХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοα", "ABEKMHOPCTYXaeopcyxijsdqwABEZHIKMNOPTYXoa"))
#: Full-width forms of printable ASCII.
LOOK_ALIKES |= {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)}
INVISIBLE = "­​‌‍⁠﻿"

#: Spelled digits in English, German, French and Spanish.
DIGIT_WORDS = {word: str(digit) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for digit, word in enumerate(words.split())} | {"oh": "0", "plus": "+"}
DOT_WORDS = "dot|punkt|point|punto"
DOTS = DOT_WORDS.split("|")
AT_WORDS = "at|arroba|arobase"

#: A written digit that does not start a date.
_digit = r"(?!(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-[0-3][0-9])[0-9]"
_word = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
SPELLED = re.compile(rf"\b(?:(?:{_word})\b|{_digit})(?:[\s,.-]{{0,3}}(?:\b(?:{_word})\b|{_digit})){{6,}}", re.I)
#: A spelled digit beside another digit, in lower case: every number with spelled digits has one, and this is quick to search.
SPELLED_PAIR = re.compile(rf"\b(?=[{''.join(sorted({word[0] for word in DIGIT_WORDS}))}])(?:{_word})[\s,.-]{{0,3}}(?:[0-9]|\b(?:{_word})\b)|[0-9][\s,.-]{{1,3}}(?:{_word})\b")
ONE_DIGIT = re.compile(rf"({_word}|[0-9])[\s,.-]*", re.I)
BRACKETED = re.compile(rf"[\[({{<]\s*(?:(@|{AT_WORDS})|(\.|{DOT_WORDS}))\s*[\])}}>]\s*", re.I)
SPOKEN_AT = re.compile(rf"(?<=[A-Za-z0-9])\s+({AT_WORDS})\s+(?=[A-Za-z0-9-])|@", re.I)
SPOKEN_DOT = re.compile(rf"(?<=[A-Za-z0-9])\s+({DOT_WORDS})\s+(?=[A-Za-z0-9])", re.I)
LABEL = re.compile(r"[A-Za-z0-9-]+")
#: Top-level domains that are also common words, as in "at boiling point in"; after "at" they need another spoken dot before them.
COMMON_WORDS = frozenset("all am as be by can do here how in is me my new next no now one so to us you".split())
#: Words that make "at ... point" a phrase, not an address.
POINTERS = frozenset("a any each every no one some that the this what which".split())
LETTER = re.compile(f"[{re.escape(''.join(LOOK_ALIKES) + INVISIBLE)}]")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """E-mail addresses, each found from its ``@`` outwards, so that every character is looked at once."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(at + 1, done))


def plain(text: str) -> list[Span]:
    """Personal data in its usual forms."""
    found = list(emails(text))
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() >= 14:
                digits = m[0].replace(" ", "").replace("-", "")
                if 14 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", *m.span()))
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return found


class Rewritten:
    """A text under rewriting, with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def apply(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace spans ``(start, end, new)`` given in order; the new characters share what they replace."""
        if not edits:
            return
        text, starts, ends, at = [], [], [], 0
        for start, end, new in edits:
            text += self.text[at:start], new
            starts += [*self.starts[at:start], *[self.starts[start]] * len(new)]
            ends += [*self.ends[at:start], *[self.ends[end - 1]] * len(new)]
            at = end
        self.text = "".join([*text, self.text[at:]])
        self.starts, self.ends = [*starts, *self.starts[at:]], [*ends, *self.ends[at:]]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source span of a span of the rewritten text."""
        return self.starts[start], self.ends[end - 1]


def bracketed(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits for bracketed signs, together with the blanks around them."""
    done = 0
    for m in BRACKETED.finditer(text):
        start = m.start()
        while start > done and text[start - 1].isspace():
            start -= 1
        done = m.end()
        yield start, done, "@" if m[1] else "."


def spoken_host(text: str, at: int, sure: bool) -> list[re.Match]:
    """The spoken dots of the host name that starts at a place, up to its last top-level domain.

    ``sure`` tells that an address stands here, whatever its host name; a plain "at" may also be prose.
    """
    label, dots, kept, written = LABEL.match(text, at), [], 0, False
    first = label and label[0].lower()
    while label:
        end = label.end()
        dot = SPOKEN_DOT.match(text, end)
        label = LABEL.match(text, dot.end() if dot else end + 1) if dot or text[end:end + 1] == "." else None
        if not dot:
            written = written or label is not None
        elif label:
            same = kept > 0 and kept == len(dots) and dots[-1][1].lower() == dot[1].lower()
            dots.append(dot)
            name = label[0].lower()
            if name in TOP_LEVEL_DOMAINS and (same or name not in COMMON_WORDS or sure and not written and len(dots) == 1):
                kept = len(dots)
    if not sure and dots and dots[0][1].lower() == "point" and first in POINTERS:
        return []
    return dots[:kept] if kept or written or not sure else dots


def spoken(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits for spoken signs of addresses: the "at", and the dots in the name before it and the host name after it."""
    dots, done = list(SPOKEN_DOT.finditer(text)), 0
    if not dots:
        return
    ends = [dot.end() for dot in dots]
    for at in SPOKEN_AT.finditer(text):
        if at.start() < done:
            continue
        host = spoken_host(text, at.end(), at[1] is None or at[1].lower() != "at")
        if at[1] and not host:
            continue
        # People use one word for all dots; "contact point jane@..." is no name with a dot.
        words = {dot[1].lower() for dot in host} or set(DOTS) - {"point"}
        start, name = at.start(), []
        for i in reversed(range(bisect_right(ends, start))):
            if dots[i].start() < done or dots[i][1].lower() not in words or not LOCAL.issuperset(text[ends[i]:start]):
                break
            name.append(dots[i])
            start = dots[i].start()
        yield from ((*dot.span(), ".") for dot in reversed(name))
        if at[1]:
            yield *at.span(), "@"
        yield from ((*dot.span(), ".") for dot in host)
        done = host[-1].end() if host else at.end()


def spelled(text: str) -> Iterator[tuple[int, int, str]]:
    """Edits for numbers with spelled digits; blanks after the last digit stay."""
    if not SPELLED_PAIR.search(text.lower()):
        return
    for run in SPELLED.finditer(text):
        digits = list(ONE_DIGIT.finditer(text, *run.span()))
        first = next((i for i, m in enumerate(digits) if not m[1].isdigit()), None)
        if first is None or len({m[1].lower() for m in digits}) < 3:
            continue  # written digits only, or a repeated article such as "un"
        if len(digits) - first >= 10:  # a whole number without the written digits before it
            digits = digits[first:]
        for m in digits:
            yield m.start(), m.end(1) if m is digits[-1] else m.end(), DIGIT_WORDS.get(m[1].lower(), m[1])


def undisguise_signs(text: str) -> Rewritten:
    """Rewrite letters first and then signs, as later rules read what earlier ones wrote."""
    now = Rewritten(text)
    if not text.isascii():
        now.apply([(*m.span(), LOOK_ALIKES.get(m[0], "")) for m in LETTER.finditer(text)])
    now.apply(list(bracketed(now.text)))
    lower = now.text.lower()
    if not any(word in lower for word in DOTS):
        return now
    now.apply(list(spoken(now.text)))
    return now


def beyond(found: list[Span], others: list[Span]) -> list[Span]:
    """The spans of ``found`` that overlap none of ``others``, or hold one of the same kind and reach beyond it."""
    known, near = set(others), Located(others)
    same = {kind: Located([other for other in others if other[0] == kind]) for kind in KINDS}
    return [span for span in found if span not in known and (not near.overlap(*span[1:]) or same[span[0]].within(*span[1:]))]


def find(text: str) -> tuple[list[Span], list[Span]]:
    """The plain spans of a text, and those found only behind a disguise, also where a plain span is a part of one.

    Spelled digits are read last and apart, so that a number word beside an address does not hide it.
    """
    base, found = plain(text), []
    now = undisguise_signs(text)
    if now.text != text:
        found = [(kind, *now.source(start, end)) for kind, start, end in plain(now.text)]
    digits = list(spelled(now.text))
    now.apply(digits)
    if digits:
        found += beyond([(kind, *now.source(start, end)) for kind, start, end in plain(now.text)], found or base)
    if now.text == text:
        return base, []
    numbers = [("phone", *now.source(*m.span())) for m in re.finditer(r"(?<![0-9])[0-9]{10,15}(?![0-9])", now.text)]
    numbers = apart([(kind, start, end) for kind, start, end in numbers if not text[start:end].isdigit()], base + found)
    return base, beyond(found, base) + numbers


def find_private_data(docs: DataFrame) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` of every document."""
    return scan(docs, KINDS, [], lambda: find)
