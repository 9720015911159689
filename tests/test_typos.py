"""Check domain typo corrections against a brute-force pairwise comparison."""

import random

import pytest

from listwright.reports.typos import find_domain_corrections, suggest_typo_corrections
from listwright.sources.tables import literal_table
from tests.support import to_multiset, rows, table


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b, 1):
            costs.append(
                min(
                    prev_costs[j] + 1,
                    costs[-1] + 1,
                    prev_costs[j - 1] + (char_a != char_b),
                )
            )
    return costs[-1]


@pytest.mark.parametrize("seed", [1, 2])
def test_corrections_match_brute_force_search(spark, seed):
    rng = random.Random(seed)
    names = ("".join(rng.choices("abñ😀", k=rng.randint(1, 8))) for _ in range(400))
    counts = {name: rng.choice([1, 1, 1, 1, 2, 3, 3, 6, 9]) for name in names}
    expected = []
    for domain, count in counts.items():
        candidates = [
            (edit_distance(domain, d), -n, d)
            for d, n in counts.items()
            if n >= 3 * count
        ]
        if candidates and min(candidates)[0] <= 2:
            expected.append((domain, min(candidates)[2], min(candidates)[0]))
    domains = [(domain,) for domain, count in counts.items() for _ in range(count)]
    result = find_domain_corrections(
        literal_table(spark, "domain string", domains), min_ratio=3
    )
    assert rows(result) == to_multiset(*expected)


def test_counts_distinct_addresses_and_compares_long_domains_in_full(spark):
    # Synthetic addresses with deliberate typos.
    long_prefix = "a-very-long-name." * 12
    emails = [
        f"{n}@{domain}"
        for n in range(20)
        for domain in ("post.example", f"{long_prefix}example")
    ]
    emails += [f"{n}@mail.example" for n in range(19)] + [
        "0@MAIL.example",
        "x@mial.example",
    ]
    emails += [
        " X@psot.example",
        "x@psot.example",
        "x@@pst.example",
        "x@" + "z" * 50_000,
        None,
    ]
    emails += [f"x@{long_prefix}exampel", f"x@{long_prefix}invalid"]
    result = suggest_typo_corrections(
        table(spark, "contacts", *({"email": email} for email in emails))
    )
    assert rows(result) == to_multiset(
        ("x@psot.example", "x@post.example", 2),
        (f"x@{long_prefix}exampel", f"x@{long_prefix}example", 2),
    )
