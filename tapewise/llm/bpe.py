"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct pieces of a batch are laid out as one long row of symbols. An index
maps every mergeable pair to all positions where it occurs. The merge rules that
are active, that is, have a position, are applied in ascending rank: each merge
touches its own positions only and files the pairs it creates under their ranks.
A rule can only create pairs of later rules, so one ascending pass gives every
piece the encoding that merging it alone would give.

Defined results: a null text encodes to null, an empty one to no ids. Text equal
to a special token becomes that token's id. Repeated rows give repeated results.
Decoding ids that are no valid UTF-8 puts U+FFFD where bytes don't fit.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# White space as Unicode defines it; Python's own \s takes in four control characters more.
_SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PIECE = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
# A blank before white space or the end joins into one piece with it, so such texts aren't cut at blanks.
_UNCUTTABLE = regex.compile(rf" (?:[{_SPACE}]|\Z)")


@dataclass(frozen=True, eq=False)
class BpeRules:
    """Merge rules (left id, right id, merged id) by rank, the ids of single bytes, and the bytes of every id."""

    byte_ids: list[int]
    merges: list[tuple[int, int, int]]
    id_bytes: list[bytes]
    specials: dict[str, int]


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in set(shown))}
    return [chr(hidden.get(b, b)) for b in range(256)]


def read_rules(path: str) -> BpeRules:
    """Read a byte-level BPE vocabulary file (tokenizers' JSON format) where the driver runs."""
    content = json.loads(Path(path).read_text(encoding="utf-8"))
    vocab = content["model"]["vocab"]
    characters = _byte_characters()
    to_byte = {c: b for b, c in enumerate(characters)}
    specials = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    id_bytes = [b""] * (1 + max([*vocab.values(), *specials.values()]))
    for token, number in vocab.items():
        id_bytes[number] = bytes(to_byte[c] for c in token)
    for token, number in specials.items():
        id_bytes[number] = token.encode()
    pairs = (m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"])
    merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
    return BpeRules([vocab[c] for c in characters], merges, id_bytes, specials)


class PairRanks:
    """Ranks of the merge rules, by left and then right id, and the other way round."""

    def __init__(self, rules: BpeRules):
        self.by_left: dict[int, dict[int, int]] = {}
        self.by_right: dict[int, dict[int, int]] = {}
        for rank, (left, right, _) in enumerate(rules.merges):
            self.by_left.setdefault(left, {})[right] = rank
            self.by_right.setdefault(right, {})[left] = rank


def merge_pieces(pieces: list[str], rules: BpeRules, ranks: PairRanks) -> list[bytes]:
    """Encode distinct pieces together; ids as little-endian unsigned 32-bit integers."""
    if not pieces:
        return []
    raw = [p.encode() for p in pieces]
    lengths = np.fromiter(map(len, raw), np.int64, len(raw))
    starts = np.cumsum(lengths + 1) - lengths
    end = int(starts[-1] + lengths[-1])
    # A gap of -1 before, between and after the pieces keeps pairs from crossing them.
    symbols = np.full(end + 1, -1, np.int64)
    inside = np.ones(end + 1, bool)
    inside[starts - 1] = False
    inside[end] = False
    symbols[inside] = np.array(rules.byte_ids)[np.frombuffer(b"".join(raw), np.uint8)]

    positions: dict[int, list[int]] = {}
    keys = symbols[:-1] * (1 << 32) + symbols[1:]
    keys[(symbols[:-1] < 0) | (symbols[1:] < 0)] = -1
    order = np.argsort(keys, kind="stable")
    distinct, first = np.unique(keys[order], return_index=True)
    for key, places in zip(distinct.tolist(), np.split(order, first[1:]), strict=True):
        rank = ranks.by_left.get(key >> 32, {}).get(key & 0xFFFFFFFF)
        if rank is not None:
            positions[rank] = places.tolist()

    symbol = symbols.tolist()
    after = list(range(1, end + 2))
    before = list(range(-1, end))
    active = list(positions)
    heapq.heapify(active)
    none: dict[int, int] = {}
    while active:
        rank = heapq.heappop(active)
        left, right, merged = rules.merges[rank]
        before_merged = ranks.by_right.get(merged, none).get
        after_merged = ranks.by_left.get(merged, none).get
        places = positions.pop(rank)
        places.sort()
        for at in places:
            gone = after[at]
            if symbol[at] != left or symbol[gone] != right:
                continue
            following = after[gone]
            symbol[at], symbol[gone] = merged, -2
            after[at] = following
            before[following] = at
            previous = before[at]
            for made, place in ((before_merged(symbol[previous]), previous), (after_merged(symbol[following]), at)):
                if made is not None:
                    if made in positions:
                        positions[made].append(place)
                    else:
                        positions[made] = [place]
                        heapq.heappush(active, made)

    final = np.array(symbol, np.int64)
    kept = final >= 0
    ids = final[kept].astype("<u4").tobytes()
    ends = np.cumsum(kept)
    upto = (4 * ends[starts + lengths - 1]).tolist()
    return [ids[a:b] for a, b in zip([0, *upto[:-1]], upto, strict=True)]


class _Encoder:
    """Encodes texts batch by batch; the words met first, frequent ones among them, are remembered."""

    def __init__(self, rules: BpeRules, remembered: int = 600_000):
        self.rules, self.ranks, self.remembered = rules, PairRanks(rules), remembered
        self.known = {text: np.array([number], "<u4").tobytes() for text, number in rules.specials.items()}
        self.special = regex.compile("(" + "|".join(map(regex.escape, rules.specials)) + ")") if rules.specials else None

    def _words(self, text: str) -> list[str]:
        """Cut at blanks, each word keeping the blank before it, where that doesn't cut through a piece."""
        if _UNCUTTABLE.search(text):
            return _PIECE.findall(text)
        return text.replace(" ", "\0 ").split("\0") if "\0" not in text else _PIECE.findall(text)

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        whole = {w for w in words if w[1:].isalpha() and (w[0] == " " or w[0].isalpha())}
        cut = {w: _PIECE.findall(w) for w in words - whole}
        pieces = list(whole.union(*cut.values()))
        ids = dict(zip(pieces, merge_pieces(pieces, self.rules, self.ranks), strict=True))
        ids.update([(w, b"".join([ids[p] for p in found])) for w, found in cut.items()])
        return ids

    def encode(self, texts: list[str | None]) -> list[bytes | None]:
        specials = self.rules.specials
        parts = [
            None if t is None else self.special.split(t) if self.special and self.special.search(t) else [t] for t in texts
        ]
        words = [None if p is None else [w for x in p if x for w in ([x] if x in specials else self._words(x))] for p in parts]
        new = set().union(*filter(None, words)) - self.known.keys()
        found = self._encode_words(new)
        known = self.known
        known.update(found)
        encoded = [None if row is None else b"".join([known[w] for w in row]) for row in words]
        if len(known) > self.remembered:
            # Words stay in the order in which they were met, so the later half is the rarer one.
            self.known = dict(itertools.islice(known.items(), self.remembered // 2))
        return encoded


@functools.lru_cache(maxsize=1)
def _encoder(rules: BpeRules) -> _Encoder:
    """One encoder for all tasks that a Python worker runs with the same rules."""
    return _Encoder(rules)


def _slices(texts: pd.Series, characters: int = 3_000_000) -> Iterator[list[str | None]]:
    """Runs of rows of about so many characters, so that long texts don't pile up."""
    rows, held = [], 0
    for text in texts:
        rows.append(text)
        held += len(text or "")
        if held >= characters:
            yield rows
            rows, held = [], 0
    yield rows


def bpe_encode(spark: SparkSession, text: Column, rules: BpeRules) -> Column:
    """The ids of ``text`` as one binary value of little-endian unsigned 32-bit integers.

    The rules travel as a broadcast variable; their size is that of the vocabulary file.
    """
    shared = spark.sparkContext.broadcast(rules)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(shared.value)
        for texts in batches:
            yield pd.Series([ids for rows in _slices(texts) for ids in encoder.encode(rows)], dtype=object)

    return encode(text)


def _decoded(ids: bytes, id_bytes: list[bytes]) -> str:
    return b"".join(map(id_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


def bpe_decode(spark: SparkSession, ids: Column, rules: BpeRules) -> Column:
    """The text of ids that ``bpe_encode`` made, special tokens included."""
    shared = spark.sparkContext.broadcast(rules.id_bytes)

    @F.pandas_udf("string")
    def decode(values: pd.Series) -> pd.Series:
        return pd.Series([None if v is None else _decoded(v, shared.value) for v in values], dtype=object)

    return decode(ids)


def bpe_round_trip(spark: SparkSession, text: Column, rules: BpeRules) -> Column:
    """Struct of ``ids``, as ``bpe_encode`` makes them, and ``decoded``, their text; one pass through Python."""
    shared = spark.sparkContext.broadcast(rules)

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rules = shared.value
        encoder = _encoder(rules)
        for texts in batches:
            ids = [found for rows in _slices(texts) for found in encoder.encode(rows)]
            decoded = [None if v is None else _decoded(v, rules.id_bytes) for v in ids]
            yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(decoded, dtype=object)})

    return both(text)
