"""One idle-week policy per tier, so that all tiers share a disk budget with the fewest recalls."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from tapewise.functions.columns import TIER_LABELS

#: A tier's choices: policy, peak disk and total recalls of each.
Choices = Sequence[tuple[int, int, int]]


def mixes_worth_having(tiers: Iterable[Choices]) -> list[tuple[int, int, tuple[int, ...]]]:
    """(recalls, disk, policies) of every mix that no other mix beats on both recalls and disk, fewest recalls first.

    Tiers are added one after the other. A partial mix that needs no less disk and recalls no
    less than another can't become the better one, whatever is added, so it is dropped.
    """
    mixes: list[tuple[int, int, tuple[int, ...]]] = [(0, 0, ())]
    for choices in tiers:
        longer = sorted((r + recalled, d + disk, (*p, policy)) for r, d, p in mixes for policy, disk, recalled in choices)
        mixes, least_disk = [], None
        for mix in longer:
            if least_disk is None or mix[1] < least_disk:
                mixes.append(mix)
                least_disk = mix[1]
    return mixes


def best_mixes(curves: dict[str, Choices], read_bytes: int, budgets: Sequence[int]) -> list[tuple]:
    """(budget_pct, tier_label, budget_bytes, policy, peak_disk, total_recalled) of the best mix within each budget.

    Budgets are percentages of ``read_bytes``. Of equally few recalls the mix with less disk
    wins, then the one with the smaller policy in the first tier that differs. The last
    three are None where no mix fits.
    """
    labels = [label for label in TIER_LABELS if label in curves]
    mixes = mixes_worth_having([curves[label] for label in labels])
    rows = []
    for budget_pct in budgets:
        budget = read_bytes * budget_pct // 100
        policies = next((p for _, disk, p in mixes if disk <= budget), [None] * len(labels))
        for label, policy in zip(labels, policies, strict=True):
            chosen = next((c for c in curves[label] if c[0] == policy), (None, None, None))
            rows.append((budget_pct, label, budget, *chosen))
    return rows
