"""Connected components against a plain search, and account groups on records made up for the tests."""

from __future__ import annotations

import random

from login_watch.operators import linked_accounts
from login_watch.operators.components import connected_components
from tests.test_triage import attempts, registrations


def plain_components(edges):
    root = {}

    def find(node):
        while root.setdefault(node, node) != node:
            node = root[node]
        return node

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {node: find(node) for node in root}


def test_components_match_a_plain_search(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(1300)]
    edges += [(5000, n) for n in range(5001, 6500)]  # one busy node
    edges += [(n, n + 1) for n in range(-40, -1)]  # a chain
    edges += [(7, 7), (None, 3), (8, None)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(found) == len({r["node"] for r in found})
    assert {r["node"]: r["root"] for r in found} == plain_components(edges)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_addresses_with_many_users_link_nobody(spark):
    gateway = [(100 + u, 1, u, "gateway", "SUCCESS") for u in range(1, 12)]
    office = [(200 + u, 2, u, "office", None) for u in range(20, 30)]
    tries = attempts(
        spark, *gateway, *office,
        (1, 1, 1, "home", "SUCCESS"), (1, 1, 1, "home", "SUCCESS"), (2, 1, 2, "home", "FAILURE"),
        (3, 1, 3, " home", "SUCCESS"), (4, 1, None, "home", "SUCCESS"), (5, 1, 4, None, "SUCCESS"), (6, 1, 5, None, "SUCCESS"),
    )
    known = registrations(spark, (1, 0, 9, 9, "home"), (2, 0, 8, 8, "cafe"), (3, 0, 9, 9, "cafe"))
    found = {tuple(r) for r in linked_accounts.linked_accounts(tries, known).collect()}
    assert found == {(1, 1, 3), (8, 1, 3), (9, 1, 3)} | {(u, 20, 10) for u in range(20, 30)}
