"""Finding personal data, disguised forms included, with spans in the original text.

A text is searched twice: as it is, and after a rewriting that undoes disguises. The
rewriting replaces look-alike letters, signs and digits, drops invisible characters,
reads spelled digits as digits, and "at" and "dot" in brackets or between the parts of
an address as the signs they stand for. It records where each replaced stretch came
from, so that what is found in the rewritten text maps back to source characters. Finds
in the text as it is always stay; rewriting only adds to them.

Kinds: ``email``; ``ip``, four numbers up to 255; ``card``, 12 to 19 digits with a valid
check digit; ``phone``, 9 to 15 digits after a plus sign. Spans count characters (code
points), the end exclusive.

Defined results: null and empty texts have no spans. Repeated rows get equal spans. An
empty table gives an empty result.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from unicodedata import normalize

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<start:long,kind_order:int,kind:string,end:long,disguised:boolean>>"

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, as the runs are taken whole.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORTH_A_LOOK = re.compile(r"[0-9@]")

#: Characters that look like Latin letters, digits or address signs, and what they look like.
LOOK_ALIKES = dict(zip("аеорсухіјѕВЕКМНОРСТХαορνΑΒΕΗΙΚΜΝΟΡΤΧ", "aeopcyxijsBEKMHOPCTXaopvABEHIKMNOPTX", strict=True))
# Forms that Unicode itself calls compatible with one ASCII sign: full-width, mathematical, circled and so on.
LOOK_ALIKES |= {
    chr(i): plain for i in range(0x80, 0x20000) if len(plain := normalize("NFKC", chr(i))) == 1 and "!" <= plain <= "~"
}
LOOK_ALIKES |= {"﹫": "@", "。": ".", "․": ".", "‐": "-", "‑": "-", "–": "-"}
LOOK_ALIKES |= dict.fromkeys("­​‌‍⁠﻿", "")  # invisible
DIGIT_WORDS = {w: str(d) for d, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}

#: Words that stand before "at" in prose, as in "look at example.com", and hardly ever name a mailbox.
PROSE_BEFORE_AT = """
    look looks looked looking glance glanced stare stared point points pointed pointing aim aimed laugh laughed
    be been being am is are was were stay stayed stop stopped meet met arrive arrives arrived live lives lived
    work works worked working find found see seen visit read available located hosted published posted
    start starts started run runs running listening fail fails failed error exception
    i me you he him she her it we us they them this that these those one here there now then
    and or but not only just even more up out in on down over back online
""".split()

# Regardless of case among ASCII letters alone, as dotless and dotted letters would match others.
_DIGIT = f"(?a:{'|'.join(DIGIT_WORDS)})"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+)"
# After a written dot a capital starts a sentence, as in "at noon.Then", unless all are capitals.
_LAST_PART = rf"(?:{_DOT}[a-z]{{2,}}|\.(?-i:[a-z]{{2,}}|[A-Z]{{2,}}))\b"
_DISGUISE = re.compile(
    rf"(?P<alike>(?-i:[{''.join(map(re.escape, LOOK_ALIKES))}]))"
    r"|(?P<at>\s*(?:\[\s*(?:at|@)\s*\]|\(\s*(?:at|@)\s*\)|\{\s*(?:at|@)\s*\}|<\s*(?:at|@)\s*>)\s*"
    rf"|\s+at\s+(?!\S*@)(?=[\w-]+(?:(?:{_DOT}|\.)[\w-]+)*{_LAST_PART}))"
    r"|(?P<dot>\s*(?:\[\s*(?:dot|\.)\s*\]|\(\s*(?:dot|\.)\s*\)|\{\s*(?:dot|\.)\s*\}|<\s*(?:dot|\.)\s*>)\s*|(?<=\w)\s+dot\s+(?=\w))"
    rf"|(?P<plus>\bplus\s+(?=(?:(?:{_DIGIT})\b|[0-9])))"
    rf"|(?P<prose>(?<![\w.%+-])(?:{'|'.join(PROSE_BEFORE_AT)})\s+at\s)"
    rf"|(?P<digits>\b(?:{_DIGIT})(?:[\s-]+(?:{_DIGIT}))*\b)",
    re.IGNORECASE,
)
# Signs of a disguise that are quick to look for; the first is for texts in lower case.
_SPELLED = re.compile(rf"(?:{_DIGIT})[\s-]+(?:{_DIGIT}|dot)\b|[\[({{<]\s*(?:at|dot|@|\.)\s*[\])}}>]|\sdot\s|\sat\s+[\w-]+\.[\w-]")
_DIGIT_WORD = re.compile(_DIGIT, re.IGNORECASE)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their at signs, so that long words cost no retries."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _valid_card(found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return 12 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) in the text as it is, the kind by its place in KINDS."""
    if not _WORTH_A_LOOK.search(text):
        return []
    spans = [(start, 0, end) for start, end in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    spans += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if _valid_card(m[0])]
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def undisguise(text: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The rewritten text and its stretches: (place in it, start in the source, characters a step takes there).

    A stretch taken over as it is steps by one character. A replaced one steps by 0 and is
    followed by the next stretch, so its length in the source is the gap up to that.
    """
    parts: list[str] = []
    stretches: list[tuple[int, int, int]] = []
    length = taken = 0

    def add(piece: str, start: int, step: int) -> None:
        nonlocal length
        stretches.append((length, start, step))
        parts.append(piece)
        length += len(piece)

    for m in _DISGUISE.finditer(text):
        if m["prose"]:
            continue
        add(text[taken : m.start()], taken, 1)
        taken = m.end()
        if m["digits"]:
            for word in _DIGIT_WORD.finditer(text, m.start(), m.end()):
                add(DIGIT_WORDS[word[0].lower()], word.start(), 0)
                add("", word.end(), 1)
        else:
            add(LOOK_ALIKES[m[0]] if m["alike"] else "@" if m["at"] else "." if m["dot"] else "+", m.start(), 0)
    add(text[taken:], taken, 1)
    stretches.append((length, len(text), 1))
    return "".join(parts), stretches


def find_disguised(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans that only the rewritten text shows, in the source's characters."""
    if not _SPELLED.search(text.lower()) and (text.isascii() or LOOK_ALIKES.keys().isdisjoint(set(text))):
        return []
    rewritten, stretches = undisguise(text)
    places = [s[0] for s in stretches]
    added = []
    for start, kind, end in find_plain(rewritten):
        place, source, step = stretches[bisect_right(places, start) - 1]
        begin = source + (start - place) * step
        i = bisect_right(places, end - 1) - 1
        place, source, step = stretches[i]
        finish = source + end - place if step else stretches[i + 1][1]
        if not any(k == kind and s <= begin and finish <= e for s, k, e in plain):
            added.append((begin, kind, finish))
    return added


def personal_data(text: Column) -> Column:
    """All spans of a text by start and kind, ``disguised`` where only the rewriting shows them."""

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        rows = []
        for text in texts:
            plain = find_plain(text) if text else []
            hidden = find_disguised(text, plain) if text else []
            spans = sorted([(*s, False) for s in plain] + [(*s, True) for s in hidden])
            rows.append([{"start": s, "kind_order": k, "kind": KINDS[k], "end": e, "disguised": d} for s, k, e, d in spans])
        return pd.Series(rows, dtype=object)

    return find(text)
