"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

Placement starts at the root. At each level, every child gets an exponentially distributed score
from a hash of the document id and the child's path, divided by its weight, and the lowest score
is selected (Weil et al., "CRUSH", 2006). Selection probability is proportional to weight, and
sibling scores are independent, so changing one node moves documents only into or out of that
node's subtree.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routehealth.llm.rows import select_keyed_texts
from routehealth.llm.words import let
from routehealth.operators.ordered import OrderedRows

LEVELS = ("region", "rack", "shard")

NodePath = tuple[int, ...]


@dataclass(frozen=True)
class ShardTree:
    """A shard topology, stored as node weights by path: ``(region,)``, ``(region, rack)``, etc.

    Shard numbers are unique across the tree.
    """

    weights: Mapping[NodePath, float]

    def __post_init__(self):
        if not self.weights or min(self.weights.values()) <= 0:
            raise ValueError("a shard tree needs shards, and weights above 0")
        if len({leaf[-1] for leaf in self.leaves}) < len(self.leaves):
            raise ValueError("shard numbers must be unique")

    @classmethod
    def of_shards(cls, shard_weights: Mapping[NodePath, float]) -> ShardTree:
        """Build a tree, summing shard weights per rack and region so that load follows capacity."""
        weights: dict[NodePath, float] = {}
        for leaf, weight in shard_weights.items():
            for node in _path_prefixes(leaf):
                weights[node] = weights.get(node, 0.0) + weight
        return cls(weights)

    @classmethod
    def even(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> ShardTree:
        """Build a balanced tree of equally weighted shards, numbered from 0."""
        shards_per_region = racks_per_region * shards_per_rack
        shard_ids = range(regions * shards_per_region)
        return cls.of_shards(
            {(n // shards_per_region, n // shards_per_rack, n): 1.0 for n in shard_ids}
        )

    @property
    def leaves(self) -> list[NodePath]:
        return [node for node in self.weights if len(node) == len(LEVELS)]

    def with_shard(self, region: int, rack: int, weight: float = 1.0) -> ShardTree:
        """Return a new tree with one more shard, using the next shard number.

        Existing nodes keep their weights, so documents move only to the new shard. A new rack or
        region starts with the shard's weight. To rebalance the load, reweight the rack and region
        afterwards.
        """
        leaf = (region, rack, max(leaf[-1] for leaf in self.leaves) + 1)
        return ShardTree(
            {**dict.fromkeys(_path_prefixes(leaf), weight), **self.weights}
        )

    def reweighed(self, node: NodePath, weight: float) -> ShardTree:
        if node not in self.weights:
            raise KeyError(node)
        return ShardTree({**self.weights, node: weight})

    def place(self, key: Column) -> Column:
        """Return the struct of ``region``, ``rack`` and ``shard`` that ``key`` is assigned to.

        The tree is a single literal, so only the children along the key's own path are scored.
        """

        def descend(children: Column, depth: int) -> Column:
            scores = F.transform(children, lambda node: _rendezvous_score(key, node))
            min_position = let(
                scores, lambda values: F.array_position(values, F.array_min(values))
            )
            selected = F.element_at(children, min_position.cast("int"))
            if depth == len(LEVELS):
                return selected["below"]
            return let(selected["below"], lambda subtree: descend(subtree, depth + 1))

        schema = f"struct<{', '.join(f'{level}: int' for level in LEVELS)}>"
        for _ in LEVELS:
            schema = f"array<struct<path: string, weight: double, below: {schema}>>"
        return descend(F.from_json(F.lit(json.dumps(self._nested())), schema), 1)

    def _nested(self) -> list[dict]:
        """Return the regions as nested dicts. ``below`` holds children, or a shard's placement."""
        children: dict[NodePath, list[dict]] = defaultdict(list)
        for node, weight in sorted(self.weights.items()):
            subtree = (
                dict(zip(LEVELS, node)) if len(node) == len(LEVELS) else children[node]
            )
            path = "/".join(map(str, node))
            children[node[:-1]].append(
                {"path": path, "weight": weight, "below": subtree}
            )
        return children[()]


def assign_shards(docs: DataFrame, tree: ShardTree) -> DataFrame:
    """Assign each document to a shard and return the manifest.

    The columns are ``doc_id``, ``size`` (the text's UTF-8 bytes plus one separator),
    ``text_crc32``, ``region``, ``rack``, ``shard`` and ``slot``, the zero-based row number within
    the shard in id order. Large shards are numbered by multiple tasks, and no text is shuffled.

    The id is the only shard key, so duplicate texts are distributed like any others, while rows
    with the same id, or a null id, share a shard and get consecutive slots. Null text is treated
    as empty.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    assigned = select_keyed_texts(docs).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        tree.place(F.col("doc_id")).alias("place"),
        F.monotonically_increasing_id().alias("tie"),
    )
    order_cols = ["doc_id", "size", "text_crc32", "tie"]
    ordered = OrderedRows(
        assigned.select(*order_cols, "place.*"), ["shard"], order_cols
    )
    numbered = ordered.running(sums={"slot": F.lit(1)}, exclusive=True)
    return numbered.select(
        "doc_id", "size", "text_crc32", *LEVELS, F.col("slot").cast("long")
    )


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write ``doc_id`` and ``text`` as Parquet to ``path/region=R/rack=K/shard=S``.

    Large shards are written by multiple tasks. ``path`` must not already exist.
    """
    assigned = select_keyed_texts(docs).withColumn("place", tree.place(F.col("doc_id")))
    rebalanced = assigned.select("doc_id", "text", "place.*").hint("rebalance", "shard")
    rebalanced.write.partitionBy(*LEVELS).parquet(path)


def _path_prefixes(leaf: NodePath) -> list[NodePath]:
    return [leaf[:depth] for depth in range(1, len(LEVELS) + 1)]


def _rendezvous_score(key: Column, node: Column) -> Column:
    hash_bits = F.shiftrightunsigned(F.xxhash64(node["path"], key), 12)
    return -F.ln((hash_bits + 0.5) / 2.0**52) / node["weight"]
