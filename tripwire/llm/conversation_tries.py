"""Prefix trie of conversations: what they share, and how many tokens that would save.

Conversations are sorted by their turns and dealt into shards by range, so a
first turn that a third of them share spreads over as many shards as it needs.
Each shard packs its conversations into a double-array trie and adds up every
node's figures.  Only nodes above the cut between two shards occur in both;
their figures are sums, which are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripwire.workspace import cut_lineage

SHARD_TURNS = 500_000
WORD = r"[^\x20\x09-\x0D]+"
FREE, ROOT = -1, 0
SEARCH = 4_096  # slots at the end of the arrays that are searched for gaps

NODES = """conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long,
    saved_tokens long, ends_sha256 string, node binary, parent binary, shard long, ends binary"""


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's (role, text) pairs by ``turn``, null first.

    A null role or text becomes empty.  Turns with the same number come in order
    of role and text, and repeated rows are turns of their own.  Rows without
    ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    turns = F.sort_array(F.collect_list(F.struct("turn", role, text)))
    grouped = conversations.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
    return grouped.agg(turns.alias("turns")).select(
        "conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")
    )


class DoubleArray:
    """A trie in two arrays: the child of state s by code c is t = base[s] + c if check[t] = s."""

    def __init__(self):
        self.base, self.check = np.zeros(1, np.int64), np.array([-2])  # the root, whose parent is no state
        self.used = 1

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, FREE)])

    def _gaps(self) -> np.ndarray:
        start = max(0, self.used - SEARCH)
        return start + np.flatnonzero(self.check[start : self.used] == FREE)

    def add_children(self, states: np.ndarray, codes: np.ndarray) -> None:
        """Add all children of one level, given by parent state and code in order.

        A state's children go where all of them fall into gaps, at the end if need be.
        """
        starts = np.concatenate([[0], np.flatnonzero(np.diff(states)) + 1, [len(states)]])
        only = np.diff(starts) == 1
        for first, after in zip(starts[:-1][~only].tolist(), starts[1:][~only].tolist()):
            own = codes[first:after]
            self._reserve(self.used + int(own[-1] - own[0]) + 1)
            bases = np.append(self._gaps(), self.used) - own[0]
            for code in own[1:].tolist():
                bases = bases[self.check[bases + code] == FREE]
            slots = bases[0] + own
            self.base[states[first]], self.check[slots] = bases[0], states[first]
            self.used = max(self.used, int(slots[-1]) + 1)
        alone = starts[:-1][only]
        if len(alone):
            self._reserve(self.used + len(alone))
            slots = np.append(self._gaps(), np.arange(self.used, self.used + len(alone)))[: len(alone)]
            self.base[states[alone]], self.check[slots] = slots - codes[alone], states[alone]
            self.used = max(self.used, int(slots[-1]) + 1)

    def step(self, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of ``states`` by ``codes``, which must exist."""
        reached = self.base[states] + codes
        if not np.array_equal(self.check[reached], states):
            raise ValueError("no such path in the trie")
        return reached


class Paths:
    """Conversations of a shard as runs of dense turn ids."""

    def __init__(self, turns: pa.ListArray):
        self.lengths = np.diff(turns.offsets.to_numpy())
        self.starts = np.cumsum(self.lengths) - self.lengths
        depth = np.arange(self.lengths.sum()) - np.repeat(self.starts, self.lengths)
        # Numbered level by level, so siblings get close ids and pack well.
        order = np.argsort(depth, kind="stable")
        self.codes = np.empty(len(order), np.int64)
        self.codes[order] = turns.flatten().take(pa.array(order)).dictionary_encode().indices.to_numpy()

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(conversations that reach the level, positions of their turns there)"""
        active = np.flatnonzero(self.lengths > 0)
        for depth in range(self.lengths.max(initial=0)):
            yield active, self.starts[active] + depth
            active = active[self.lengths[active] > depth + 1]

    def slots(self, trie: DoubleArray, row: int, depth: int) -> list[int]:
        """States of the first 0 to ``depth`` turns of one conversation."""
        states = [ROOT]
        for code in self.codes[self.starts[row] :][:depth].tolist():
            states.append(int(trie.base[states[-1]]) + code)
        return states


def pack_trie(paths: Paths) -> DoubleArray:
    trie = DoubleArray()
    states = np.zeros(len(paths.lengths), np.int64)
    ids = int(paths.codes.max(initial=0)) + 1
    for active, at in paths.levels():
        trie.add_children(*np.divmod(np.unique(states[active] * ids + paths.codes[at]), ids))
        states[active] = trie.step(states[active], paths.codes[at])
    return trie


def prefix_keys(turns: list[bytes], depth: int) -> list[bytes]:
    """Digests of the first 0 to ``depth`` turns, which name nodes across shards."""
    keys = [b""]
    for turn in turns[:depth]:
        keys.append(hashlib.sha256(keys[-1] + turn).digest()[:16])
    return keys


def shard_nodes(rows: pa.Table, shard: int, before: int, after: int) -> pa.RecordBatch:
    """Figures of every node of a shard, whose rows (conv_id, turns, tokens) are sorted by turns and conv_id.

    The first ``before`` turns of its first conversation also occur in the shard
    before, and the first ``after`` turns of its last one in the shard after it
    (-1: there is none).  Those nodes carry a key to be merged by, and their
    figures are this shard's part of the sum.
    """
    turns = rows["turns"].combine_chunks()
    tokens = rows["tokens"].combine_chunks().flatten().to_numpy()
    conv_ids = rows["conv_id"].to_numpy()
    paths = Paths(turns)
    trie = pack_trie(paths)

    size = len(trie.check)
    n_convs, children, leaves, saved, depth, cost = (np.zeros(size, np.int64) for _ in range(6))
    smallest = np.full(size, np.iinfo(np.int64).max)
    states = np.zeros(len(conv_ids), np.int64)
    n_convs[ROOT], smallest[ROOT] = len(conv_ids), conv_ids.min()
    levels = [np.array([ROOT])]
    for level, (active, at) in enumerate(paths.levels(), 1):
        states[active] = reached = trie.step(states[active], paths.codes[at])
        np.add.at(n_convs, reached, 1)
        np.minimum.at(smallest, reached, conv_ids[active])
        cost[reached], depth[reached] = tokens[at], level
        levels.append(np.unique(reached))

    keys, earlier, later = {}, np.zeros(size, bool), np.zeros(size, bool)
    for row, depth_shared, marked in ((0, before, earlier), (len(turns) - 1, after, later)):
        if depth_shared >= 0:
            at = paths.slots(trie, row, depth_shared)
            marked[at] = True
            keys.update(zip(at, prefix_keys(turns[row].as_py(), depth_shared)))

    # Of shards that share a node, the first counts it and the last tells whether it is a leaf.
    nodes = np.concatenate(levels)
    inner = nodes[1:]
    np.add.at(children, trie.check[inner], ~earlier[inner])
    has_child = np.zeros(size, bool)
    has_child[trie.check[inner]] = True
    leaves[nodes] = ~has_child[nodes] & ~later[nodes]
    saved[nodes] = (n_convs[nodes] - ~earlier[nodes]) * cost[nodes]
    for level in reversed(levels[1:]):
        np.add.at(leaves, trie.check[level], leaves[level])
        np.add.at(saved, trie.check[level], saved[level])

    edges = np.flatnonzero(np.diff(states, prepend=-1, append=-1)).tolist()  # copies lie together
    members = {int(states[a]): ",".join(map(str, conv_ids[a:b].tolist())).encode() for a, b in zip(edges, edges[1:])}
    parents = np.where(nodes == ROOT, ROOT, trie.check[nodes])
    shared = [keys.get(n) for n in nodes.tolist()]
    above = [keys.get(p) if n != ROOT else None for n, p in zip(nodes.tolist(), parents.tolist())]
    known = np.array([key is None for key in above]) & (nodes != ROOT)
    listed = [members.get(n, b"") for n in nodes.tolist()]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(smallest[nodes]),
            pa.array(depth[nodes]),
            pa.array(smallest[parents], mask=~known),
            *(pa.array(figure[nodes]) for figure in (n_convs, children, leaves, saved)),
            pa.array([hashlib.sha256(m).hexdigest() if key is None else None for m, key in zip(listed, shared)], pa.string()),
            pa.array(shared, pa.binary()),
            pa.array(above, pa.binary()),
            pa.array(np.full(len(nodes), shard)),
            pa.array([m if m and key is not None else None for m, key in zip(listed, shared)], pa.binary()),
        ],
        [column.split()[0] for column in NODES.split(",")],
    )


def list_digests(parts: DataFrame) -> DataFrame:
    """``node, ends_sha256``: digest of each node's lists in order of shard, joined by commas.

    A list can be too long for one row, so its parts are hashed as they stream by.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digest() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([own.hexdigest()])], ["node", "ends_sha256"])

        node = own = None
        for batch in batches:
            for key, ends in zip(batch["node"].to_pylist(), batch["ends"]):
                if key == node:
                    own.update(b",")
                elif own:
                    yield digest()
                if key != node:
                    node, own = key, hashlib.sha256()
                own.update(ends.as_py())
        if own:
            yield digest()

    ordered = parts.select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    return ordered.mapInArrow(run, "node binary, ends_sha256 string")


def shared_depths(sharded: DataFrame) -> dict[int, tuple[int, int]]:
    """Per shard, how many turns its first and last conversation share with the shards beside it; -1 without one."""
    edges = sharded.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    before = F.lag("last").over(Window.orderBy("shard"))  # one row a shard
    differs = F.array_position(F.zip_with(before, "first", lambda a, b: a.eqNullSafe(b)), False)
    common = F.when(differs > 0, differs - 1).otherwise(F.size("first"))
    rows = edges.select("shard", F.when(before.isNull(), -1).otherwise(common).alias("common")).orderBy("shard").collect()
    after = [r["common"] for r in rows[1:]] + [-1]
    return {r["shard"]: (r["common"], n) for r, n in zip(rows, after)}


def conversation_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node of the trie of all conversations.

    ``conversations`` holds a conv_id and ``turns``, an array of (role, text).  A
    node of depth d is a distinct sequence of first d turns; the root has none.
    Conversations that start with it are its members, those without turns
    included.  Returns:

    - conv_id: the smallest member; depth; parent_conv_id: the parent's conv_id
    - n_convs: members; n_children; n_leaves: childless nodes in its subtree
    - saved_tokens: words that its subtree stores once instead of once per member
    - ends_sha256: digest of the members that end here, as numbers in ascending
      order joined by commas

    Null roles and texts count as empty, null ``turns`` as none.  Rows without
    conv_id are left out, and a repeated row is a member of its own.  An empty
    table has no nodes.  One conversation's turn keys, 16 bytes a turn, are held
    in memory.
    """
    spaced = F.coalesce("turns", F.array().cast(dict(conversations.dtypes)["turns"]))

    def part(turn, name):
        return F.coalesce(turn[name], F.lit(""))

    def key(turn):
        role = part(turn, "role")
        whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, part(turn, "text"))
        return F.substring(F.unhex(F.sha2(whole, 256)), 1, 16)

    keyed = cut_lineage(
        conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.transform(spaced, key).alias("turns"),
            F.transform(spaced, lambda t: F.regexp_count(part(t, "text"), F.lit(WORD)).cast("long")).alias("tokens"),
        )
    )
    total = keyed.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    ranged = keyed.repartitionByRange(total // shard_turns + 1, "turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    sharded = cut_lineage(ranged.withColumn("shard", F.spark_partition_id().cast("long")))
    depths = shared_depths(sharded)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := [batch for batch in batches if batch.num_rows]:
            shard = batches[0]["shard"][0].as_py()
            yield shard_nodes(pa.Table.from_batches(batches), shard, *depths[shard])

    nodes = cut_lineage(sharded.mapInArrow(build, NODES))
    parts = nodes.where("node is not null")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"), *sums
    )
    nothing = hashlib.sha256(b"").hexdigest()
    shared = merged.join(list_digests(parts.where("ends is not null")), "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(nothing))
    )
    columns = ["conv_id", "depth", "parent_conv_id", *("n_convs n_children n_leaves saved_tokens ends_sha256".split())]
    inside = nodes.where("node is null and parent is null").select(columns)
    upper = [c for c in columns if c != "parent_conv_id"]
    below = nodes.where("node is null and parent is not null").select(*upper, "parent").union(shared.select(*upper, "parent"))
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inside.union(below.join(parents, "parent", "left").select(columns))
