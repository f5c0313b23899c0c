"""Quality filtering by weak supervision: rules vote, and their accuracies are estimated without labels.

Every rule votes for a text (1), against it (-1) or abstains (0). Texts are counted
by their votes, which leaves at most 3 to the power of the number of rules rows, and
expectation-maximisation over these counts estimates each rule's accuracy and the
share of good texts. A text is kept if its posterior probability of being good is at
least one half, so no single rule can reject it. On texts without words only the rule for
length votes.

Everything is column expressions and aggregations. The repeated windows of a text are
found within its row from 64-bit hashes of the windows.

Defined results: a null, empty or blank text has no words, all its counts are 0 and it
fails the base rules. Repeated rows count as often as they occur and get equal verdicts.
An empty table gives an empty result. Other columns pass through; a column of the input
with the name of a measure or result is replaced.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewise.llm.common import BLANKS, count_of, packed, stored, unpacked, words, written

WINDOW = 8
SYMBOLS = r"#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """Votes for texts where ``good`` holds, else against those where ``bad`` holds."""

    name: str
    good: str
    bad: str


#: Conditions over the measures of ``measure_text``.
RULES = (
    Rule("length", "n_words >= 50", "n_words < 20"),
    Rule("word_length", "n_words > 0 and word_chars between 3 * n_words and 9 * n_words", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("symbols", "n_words > 0 and 20 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "n_words > 0 and 10 * n_dup_lines <= n_lines", "3 * n_dup_lines > n_lines"),
    Rule("repeated_words", "n_words > 0 and 20 * n_repeat_words <= n_words", "5 * n_repeat_words > n_words"),
    Rule("marks", "n_words > 0 and 4 * n_marks <= n_words", "5 * (n_marks - 8) > 2 * n_words"),
    Rule("capitals", "n_words > 0 and 5 * n_capitals <= word_chars", "2 * n_capitals > word_chars"),
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")
VOTES = (1, 0, -1)


@dataclass(frozen=True)
class RuleModel:
    """Share of good texts, and how often each rule votes 1, 0 and -1 on good and on bad ones.

    A rule's accuracy is its rate of 1 on good texts and of -1 on bad ones.
    """

    prior: float = 0.9
    on_good: tuple[tuple[float, float, float], ...] = ((0.80, 0.15, 0.05),) * len(RULES)
    on_bad: tuple[tuple[float, float, float], ...] = ((0.50, 0.20, 0.30),) * len(RULES)

    def estimates(self) -> list[float]:
        """The share and all rates in one list."""
        return [self.prior, *(rate for rates in self.on_good + self.on_bad for rate in rates)]


def measure_text(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules and the base checks look at.

    ``n_repeat_words`` counts the words inside windows of eight words that the text
    has twice or more: equal windows stand side by side once sorted by hash, and the
    steps between their places, at most a window long, add up to the words they cover.
    Filter on the counts only after storing them, as Spark would compute them anew for each
    term of a filter.
    """
    window = ", ".join(f"hashes[i + {k}]" for k in range(WINDOW))
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(f"[^{BLANKS}]"))
    steps = (
        packed(docs, F.col(text).alias("text"))
        .withColumns({"tokens": words(F.col("text")), "lines": lines})
        .withColumns({"joined": F.array_join("tokens", ""), "hashes": F.transform("tokens", lambda w: F.xxhash64(w))})
        .withColumn(
            "windows",
            F.expr(
                f"if(size(hashes) < {WINDOW}, array(), transform(sequence(0, size(hashes) - {WINDOW}), i -> xxhash64({window})))"
            ),
        )
        .withColumn(
            "sorted",
            F.expr(
                "if(size(array_distinct(windows)) = size(windows), array(), "
                "sort_array(transform(windows, (x, i) -> struct(x as hash, i as place))))"
            ),
        )
        .withColumn(
            "places",
            F.expr(
                "sort_array(transform(filter(sorted, (x, i) -> x.hash <=> get(sorted, i - 1).hash "
                "or x.hash <=> get(sorted, i + 1).hash), x -> x.place))"
            ),
        )
    )
    measured = steps.withColumns(
        {
            "n_words": F.size("tokens").cast("long"),
            "word_chars": F.length("joined").cast("long"),
            "n_symbols": count_of(F.col("joined"), SYMBOLS).cast("long"),
            "n_marks": count_of(F.col("joined"), r"^\p{L}\p{M}\p{N}").cast("long"),
            "n_capitals": count_of(F.col("joined"), r"\p{Lu}").cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
            "n_repeat_words": F.expr(
                f"aggregate(places, 0L, (n, x) -> n + {WINDOW})"
                f" - aggregate(transform(places, (x, i) -> greatest(0, {WINDOW} - (get(places, i + 1) - x))), 0L,"
                " (n, x) -> n + coalesce(x, 0))"
            ),
        }
    )
    return unpacked(measured, docs.columns, *MEASURES)


def with_votes(measured: DataFrame) -> DataFrame:
    """Add ``votes``: 1, 0 or -1 of each rule, in the order of RULES."""
    votes = [F.when(F.expr(r.good), 1).when(F.expr(r.bad), -1).otherwise(0) for r in RULES]
    return measured.withColumn("votes", F.array(*votes))


def good_probability(model: RuleModel) -> Column:
    """Posterior probability that a text with these ``votes`` is good."""
    evidence = F.lit(math.log(model.prior / (1 - model.prior)))
    for i, (good, bad) in enumerate(zip(model.on_good, model.on_bad, strict=True)):
        weight = F.lit(0.0)
        for vote, g, b in zip(VOTES, good, bad, strict=True):
            weight = F.when(F.col("votes")[i] == vote, math.log(g / b)).otherwise(weight)
        evidence += weight
    return 1 / (1 + F.exp(-evidence))


def fit_rules(voted: DataFrame, rounds: int = 500, tolerance: float = 1e-4) -> RuleModel:
    """Estimate the model from the votes of all texts by expectation-maximisation.

    It ends once neither the share of good texts nor any rate moves by ``tolerance``. Each
    round is one aggregation over the counts of vote patterns. One text is added to every
    rate, so that none is 0.
    """
    counts = stored(voted.groupBy("votes").count().coalesce(1))
    model = RuleModel()
    for _ in range(rounds):
        good = counts.withColumn("good", good_probability(model) * F.col("count"))
        votes = {
            f"{kind}{i}_{vote}": F.sum(F.when(F.col("votes")[i] == vote, amount).otherwise(0.0))
            for kind, amount in (("good", F.col("good")), ("bad", F.col("count") - F.col("good")))
            for i in range(len(RULES))
            for vote in VOTES
        }
        found = good.agg(F.sum("good").alias("good"), F.sum("count").alias("all"), *[v.alias(k) for k, v in votes.items()]).first()
        if not found["all"]:
            return model

        def rates(kind: str, total: float, found=found) -> tuple[tuple[float, float, float], ...]:
            return tuple(tuple((found[f"{kind}{i}_{v}"] + 1) / (total + 3) for v in VOTES) for i in range(len(RULES)))

        prior = (found["good"] + 1) / (found["all"] + 2)
        last, model = model, RuleModel(prior, rates("good", found["good"]), rates("bad", found["all"] - found["good"]))
        if max(abs(a - b) for a, b in zip(model.estimates(), last.estimates(), strict=True)) < tolerance:
            break
    return model


def with_verdict(voted: DataFrame, model: RuleModel) -> DataFrame:
    """Add ``base_failed``, ``good_probability`` and ``kept``."""
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return voted.withColumns({"base_failed": failed, "good_probability": good_probability(model)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("good_probability") >= 0.5)
    )


def keep_good_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Rows of ``docs`` whose text the rules keep, with their columns as they are."""
    measured = measure_text(packed(docs, F.col(text).alias("text")))
    voted = written(with_votes(measured).select("document", "n_words", "n_repeat_words", "votes"), "quality-votes")
    return with_verdict(voted, fit_rules(voted)).where("kept").select("document.*")
