"""Connected components against a loop, and registrations of one person."""

from __future__ import annotations

import random

import pytest

from shopmarts.operators.components import connected_components
from shopmarts.operators.registrations import merge_registrations


@pytest.mark.parametrize("seed,nodes,edges", [(1, 300, 180), (2, 40, 200), (3, 200, 0)])
def test_components_match_a_loop(spark, seed, nodes, edges):
    rng = random.Random(seed)
    names = rng.sample(range(10_000), nodes)
    pairs = [(rng.choice(names), rng.choice(names)) for _ in range(edges)]
    pairs += list(zip(names[:30], names[1:30])) if edges else [(7, 7)]  # a chain in any order of ids
    root = {n: n for pair in pairs for n in pair}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint"))
    assert {r.node: r.component for r in found.collect()} == {n: find(n) for n in linked}


def test_a_star_and_its_leaves(spark):
    pairs = [(1000, i) for i in range(300)]
    found = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def test_registrations_with_typing_errors(spark):
    # Made-up emails: each group is one person.
    people = [
        ["anna@x.io", "ana@x.io", "anna@x.io", "ann@x.io"],
        ["bob@x.io", "bab@x.io", "baby@x.io"],
        ["çelik@x.io", "celik@x.io"],
        ["a", "", "b"],
        ["carl@x.io"],
        ["lrac@x.io"],
        ["12345678", "2345678", "23456789"],
        [None],
        [None],
    ]
    rows, expected = [], {}
    for n, emails in enumerate(people):
        ids = [f"{(n * 7 + i * 3) % 10}{n}{i}" for i in range(len(emails))]
        rows += list(zip(ids, emails))
        expected |= dict.fromkeys(ids, min(ids))
    found = merge_registrations(spark.createDataFrame(rows, "registration_id string, email string"))
    assert {r.registration_id: r.person_id for r in found.collect()} == expected
    assert merge_registrations(spark.createDataFrame([], "registration_id string, email string")).count() == 0
