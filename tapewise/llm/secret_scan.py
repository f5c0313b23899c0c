"""Secret scanning: certain finds on their own, weak ones only where complementary parts stand together.

Three kinds are certain: assignments to secret-sounding names (``assign``), access key
identifiers (``access``) and long hexadecimal keys (``hex``). Weak parts are account
identifiers, values of vaguer names that mix letters and digits, and endpoints. They are
joined as intervals: within one text, a secret and an identifier or endpoint link up if at most SCOPE characters lie between
the end of one and the start of the other, however long they are, and only weak parts
with such a link are reported. A bare hexadecimal key may be a checksum or a commit, so it
links with identifiers only. The join runs on the text's digest and a block of SCOPE
characters, so a long text spreads over many keys, and copies of a text are joined once.

Everything is column expressions and joins. Spans count characters (code points), the
end exclusive.

Defined results: a null or empty text has no spans. Repeated rows get equal spans. An
empty table gives an empty result. Other columns pass through; an input column named
``base_spans`` or ``linked_spans`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewise.llm.common import packed, unpacked

SCOPE = 300

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
ASSIGN = rf"(?i:password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)"
ACCESS = r"AKIA[A-Z0-9]+"
# A run of hexadecimal digits is matched as a whole, so its least length can stand in the pattern.
HEX = r"[0-9a-f]{24,}"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")

WEAK = {
    "identifier": rf"(?i:user|username|login|account|client_?id|access_?key_?id){_VALUE}[A-Za-z0-9@._-]{{3,}}",
    "secret": rf"(?i:pass|pwd|auth|key|credentials?|signature){_VALUE}[A-Za-z0-9+/_.=-]{{6,}}",
    "endpoint": rf"(?i:https?|ftp|jdbc:[a-z]+|postgresql|mysql|redis|mongodb|amqp)://[^\s\"'<>]+|(?i:host|server|endpoint){_VALUE}[A-Za-z0-9.:/_-]{{4,}}",
}
# Names hold no digits, so these stand in the value: words such as "key: remember" are no secrets.
_LETTERS_AND_DIGITS = r"[:=](?=.*[0-9]).*[A-Za-z]"
_SPANS = "array<struct<start:long,kind_order:int,kind:string,end:long>>"


def spans_of(text: Column, kind: str, pattern: str, keep=None) -> Column:
    """Leftmost non-overlapping matches of a pattern as spans; ``keep`` drops matches by their text.

    The text between matches gives their places: a match starts where the lengths of all
    pieces and matches before it end.
    """
    between = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["between"])
        end = begin + F.length(x["found"])
        span = F.struct(
            begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind_order"), F.lit(kind).alias("kind"), end.alias("end")
        )
        added = F.array_append(done["spans"], span)
        return F.struct(end.alias("at"), (F.when(keep(x["found"]), added).otherwise(done["spans"]) if keep else added).alias("spans"))

    matches = F.arrays_zip(F.slice(between, 1, F.size(found)).alias("between"), found.alias("found"))
    spans = F.aggregate(matches, start, step, lambda done: done["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def _scan(docs: DataFrame, text: str) -> DataFrame:
    """(document, base_spans, linked_spans) of every row, ``document`` holding its columns."""
    whole = F.coalesce(F.col("document")[text], F.lit(""))
    # Assignments and endpoints need one of these signs, which most prose lacks.
    signed = F.when(whole.contains(":") | whole.contains("="), whole).otherwise("")
    long_value = lambda found: F.length(F.regexp_extract(found, ASSIGN, 1)) >= 6
    looks_random = {"secret": lambda found: found.rlike(_LETTERS_AND_DIGITS)}
    scanned = packed(docs).withColumns(
        {
            "base_spans": F.array_sort(
                F.concat(
                    spans_of(signed, "assign", ASSIGN, long_value),
                    spans_of(whole, "access", ACCESS, lambda found: F.length(found) >= 20),
                    spans_of(whole, "hex", HEX),
                )
            ),
            "weak_spans": F.concat(*[spans_of(signed, kind, pattern, looks_random.get(kind)) for kind, pattern in WEAK.items()]),
            "text_digest": F.md5(whole),
        }
    )
    parts = scanned.where(F.size("weak_spans") > 0).select(
        "text_digest", F.inline(F.concat("weak_spans", "base_spans"))
    ).distinct()
    linked = link_parts(parts).groupBy("text_digest").agg(F.sort_array(F.collect_set("span")).alias("linked_spans"))
    return scanned.join(linked, "text_digest", "left").select(
        "document", "base_spans", F.coalesce("linked_spans", F.array().cast(_SPANS)).alias("linked_spans")
    )


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``base_spans`` (certain finds) and ``linked_spans`` (weak parts that complement each other)."""
    return unpacked(_scan(docs, text), docs.columns, "base_spans", "linked_spans")


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows with every secret and identifier in their text replaced by its kind; endpoints stay."""
    spans = F.concat("base_spans", F.filter("linked_spans", lambda s: s["kind"] != "endpoint"))
    masked = mask_spans(F.col("document")[text], spans)
    return _scan(docs, text).select(*[(masked if n == text else F.col("document")[n]).alias(n) for n in docs.columns])


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Weak parts that have a complement in the same text at most ``scope`` characters away.

    A secret complements identifiers and endpoints, and the other way round; a bare
    hexadecimal key complements identifiers only.
    The end of the earlier part and the start of the later one lie in the same block of
    ``scope`` characters or in neighbouring ones.
    """
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    span = F.struct("start", "kind_order", "kind", "end")

    def keys(secret_first: list[Column], secret_last: list[Column]) -> Column:
        places = [(True, b) for b in secret_first] + [(False, b) for b in secret_last]
        return F.inline(F.array(*[F.struct(F.lit(x).alias("secret_first"), b.alias("block")) for x, b in places]))

    secrets = parts.where(F.col("kind").isin("assign", "hex", "secret")).select(
        "text_digest", keys([last, last + 1], [first - 1, first]), span.alias("secret")
    )
    others = parts.where(F.col("kind").isin("access", "identifier", "endpoint")).select(
        "text_digest", keys([first], [last]), span.alias("other")
    )
    gap = F.when(F.col("secret_first"), F.col("other.start") - F.col("secret.end")).otherwise(F.col("secret.start") - F.col("other.end"))
    complements = (F.col("secret.kind") != "hex") | (F.col("other.kind") != "endpoint")
    pairs = secrets.join(others, ["text_digest", "secret_first", "block"]).where(gap.between(0, scope) & complements)
    return (
        pairs.select("text_digest", F.explode(F.array("secret", "other")).alias("span"))
        .where(F.col("span.kind").isin(*WEAK))
        .distinct()
    )


def mask_spans(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; of overlapping spans the first counts."""
    state = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, x: Column) -> Column:
        before = F.substring(text, (done["at"] + 1).cast("int"), (x["start"] - done["at"]).cast("int"))
        parts = F.concat(done["parts"], F.array(before, F.concat(F.lit("<"), x["kind"], F.lit(">"))))
        return F.when(x["start"] < done["at"], done).otherwise(F.struct(x["end"].alias("at"), parts.alias("parts")))

    def finish(done: Column) -> Column:
        rest = F.substring(text, (done["at"] + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(done["parts"], ""), rest)

    return F.when(F.size(spans) > 0, F.aggregate(F.array_sort(spans), state, step, finish)).otherwise(text)
