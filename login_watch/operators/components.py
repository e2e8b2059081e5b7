"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from login_watch.session import saved

BUSY_SHARE = 1000


def with_group_values(rows: DataFrame, key: str, total: int, **values: Column) -> DataFrame:
    """``rows`` with aggregates over the rows of the same ``key``, which must not be null.

    ``total`` is at least half the number of rows. A key with over one in ``BUSY_SHARE`` of ``total``
    rows could overload the one task that its rows would meet in. There are fewer than twice
    ``BUSY_SHARE`` such keys, so their values are broadcast and their rows stay where they are.
    """
    per_key = rows.groupBy(key).agg(*[v.alias(name) for name, v in values.items()], F.count("*").alias("_rows"))
    busy = F.broadcast(per_key.where(F.col("_rows") > total // BUSY_SHARE))
    others = rows.join(busy.select(key), key, "left_anti").join(per_key, key)
    return rows.join(busy, key).unionByName(others).drop("_rows")


def _large_star(links: DataFrame, total: int) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and all its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    stars = with_group_values(both, "a", total, low=F.min("b"))
    return stars.where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _small_star(links: DataFrame, total: int) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    stars = with_group_values(links, "a", total, low=F.min("b"))
    return stars.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long); root is the smallest node reachable.

    Large-star and small-star steps alternate until the links form stars. Each pass keeps at
    most as many links as before, and its result is stored, so plans stay short. Links from a
    node to itself and links with a null end are ignored; no links give no rows.
    """
    ordered = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = saved(ordered.distinct(), "links"), None
    while (state := links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        links = saved(_small_star(_large_star(links, state[0]), state[0]), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
