"""Assign rows to shards by weighted rendezvous hashing over a region/rack/shard hierarchy.

Each row is routed down from the root. At each node, every child gets an exponentially distributed
score from a hash of the row's key and the child's name, with the child's weight as the rate, and
the child with the lowest score is selected. Shards therefore receive rows in proportion to their
weights. Each score is independent of the other children, so rows never move between two siblings
whose weights are unchanged. See Weil et al., "CRUSH: Controlled, Scalable, Decentralized Placement
of Replicated Data" (2006).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, literal_array, quoted
from tablewright.functions.draws import uniform
from tablewright.operators.ordering import number_rows

_LEVELS = ("region", "rack", "shard")
_CHILDREN_TYPE = "array<struct<index: int, name: string, weight: double>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree. Set its weight to 0 to drain it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, str]:
        return self.region, self.rack, str(self.number)


def build_uniform_tree(
    num_shards: int, per_rack: int = 2, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    Adding a shard in a new region moves rows only to that shard. Adding one to an existing region
    increases the region's weight, so rows also move to the other shards in that region.
    """
    return [
        Shard(
            n, f"region-{n // (per_rack * racks_per_region)}", f"rack-{n // per_rack}"
        )
        for n in range(num_shards)
    ]


def shard_for_key(key: ColumnOrName, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the shard number for a key. Equal keys, including nulls, map to the same shard."""
    leaves = _weighted_leaves(tree)
    node, parents = F.lit(0), [()]
    for depth, level in enumerate(_LEVELS, start=1):
        weights = defaultdict(float)
        for shard in leaves:
            weights[shard.path[:depth]] += shard.weight
        children = {parent: [] for parent in parents}
        for index, (path, weight) in enumerate(weights.items()):
            children[path[:-1]].append(
                {"index": index, "name": "/".join(path), "weight": weight}
            )
        child_lookup = literal_array(children.values(), _CHILDREN_TYPE)
        node, parents = _select_child(
            F.get(child_lookup, node), key, seed, level
        ), list(weights)
    return F.get(literal_array([shard.number for shard in leaves], "int"), node)


def assign_shards(
    df: DataFrame, key: str, tree: Sequence[Shard], seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard, ordered by ``key``.

    Existing columns with those names are replaced. Rows with equal keys get adjacent slots, and
    null keys sort last. Numbering uses a range-partitioned sort, so a shard can span many tasks.
    """
    other_cols = [quoted(name) for name in df.drop("shard", "slot").columns]
    sharded_df = df.select(
        F.struct(*other_cols).alias("row"),
        F.col(quoted(key)).alias("key"),
        shard_for_key(quoted(key), tree, seed).alias("shard"),
    )
    numbered_df = number_rows(sharded_df, ["shard", "key"], "position").rows
    # Small enough to broadcast: one row per shard.
    starts_df = F.broadcast(
        numbered_df.groupBy("shard").agg(F.min("position").alias("start"))
    )
    slot = F.col("position") - F.col("start")
    return numbered_df.join(starts_df, "shard").select(
        "row.*", "shard", slot.alias("slot")
    )


def _weighted_leaves(tree: Sequence[Shard]) -> list[Shard]:
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("two shards have the same number")
    if not all(0 <= shard.weight < math.inf for shard in tree):
        raise ValueError("weights must be finite and not negative")
    leaves = sorted(
        (shard for shard in tree if shard.weight), key=lambda shard: shard.path
    )
    if not leaves:
        raise ValueError("no shard has any weight")
    return leaves


def _select_child(children: Column, key: ColumnOrName, seed: int, level: str) -> Column:
    def score_child(child: Column) -> Column:
        score = -F.log1p(-uniform([key, child["name"]], seed, level)) / child["weight"]
        return F.struct(score.alias("wait"), child["index"].alias("index"))

    return F.array_min(F.transform(children, score_child))["index"]
