"""Prefix tree of conversations: which openings are shared, and what sharing them saves.

A node stands for the first turns of one or more conversations. Every prefix
has a digest that is chained from turn to turn, so the same opening has the
same digest everywhere.

1. Each task puts its conversations into a z-fast trie, batch by batch. Nodes
   are compacted: one node for a run of turns without a branch or an end.
   They are hashed by their handle, the prefix whose length in the node's run
   is divisible by the highest power of two. A conversation leaves the trie at
   a node that a binary search over such lengths finds in a few lookups.
2. The runs of a batch are expanded to single prefixes. As a trie has shared
   openings only once, little is shuffled to add up what the batches found,
   even if all conversations begin alike.
3. A node is named by its least conversation. What one conversation names is
   the lower end of its path, so sums over subtrees take one message from each
   such end to every prefix above it.

Results for odd input: a conversation without turns belongs to the root alone;
NULL roles and texts are empty; conversations of equal turns share all their
nodes; a NULL id is left out; an empty table has no nodes. A conversation must
fit in one row, and there must be one row for each id.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arealens.llm.common import ship_package, staged, text_of
from arealens.llm.mixing import text_size
from arealens.operators.joins import join_by_counted_key

#: Prefixes that a task gathers in one trie; ids that differ in these low bits only are joined to one text.
BATCH, ID_BITS = 200_000, 16
ROOT = b""
TURNS = "array<struct<role: string, text: string>>"


def turn_marks(turns: Column) -> Column:
    """A digest and the number of words of every turn."""
    def mark(turn: Column) -> Column:
        role, text = text_of(turn["role"]), text_of(turn["text"])
        return F.struct(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")).alias("digest"), text_size(text).alias("words"))

    return F.transform(turns, mark)


def paths(conversations: DataFrame) -> DataFrame:
    """``conv_id, prefixes, words``: the digest of every prefix, the empty one first, and the words of its last turn."""
    def run(batches):
        for batch in batches:
            marks = batch.column(1)
            digests, words = (marks.flatten().field(i) for i in (0, 1))
            ends = np.append(0, np.cumsum(marks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)))
            digests, prefixes = digests.to_pylist(), []
            for a, z in zip(ends[:-1].tolist(), ends[1:].tolist()):
                before = ROOT
                prefixes.append([before, *(before := hashlib.blake2b(before + d.encode(), digest_size=16).digest() for d in digests[a:z])])
            words = np.insert(words.to_numpy(zero_copy_only=False), ends[:-1], 0)
            lists = pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(words, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prefixes, pa.list_(pa.binary())), lists], ["conv_id", "prefixes", "words"])

    rows = conversations.where("conv_id IS NOT NULL").select("conv_id", turn_marks(F.col("turns").cast(TURNS)).alias("marks"))
    return rows.mapInArrow(run, "conv_id long, prefixes array<binary>, words array<long>")


@dataclass(eq=False)
class Node:
    """The prefixes of lengths ``above + 1`` to ``depth`` on one path; conversations end at the last only."""

    prefixes: list[bytes]
    words: list[int]
    above: int
    depth: int
    parent: Node | None
    first: int | None = None
    members: int = 0
    ends: int = 0


def handle(above: int, depth: int) -> int:
    """The number in ``above + 1 .. depth`` that the highest power of two divides."""
    return depth & (-1 << ((above ^ depth).bit_length() - 1))


class ZFastTrie:
    """Compacted nodes by the digest of their handle and by that of their first prefix."""

    def __init__(self):
        self.root = Node([ROOT], [0], -1, 0, None)
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}
        self.size = 1

    def exit_node(self, prefixes: list[bytes]) -> Node:
        """The last node whose whole run lies on the path."""
        found, low, high = self.root, 0, len(prefixes) - 1
        while low < high:
            at = handle(low, high)
            node = self.handles.get(prefixes[at])
            if node is not None and node.depth <= high and node.prefixes[node.depth] == prefixes[node.depth]:
                found, low = node, node.depth
            else:
                high = at - 1
        return found

    def split(self, node: Node, depth: int) -> Node:
        """A new node for the part of a run down to ``depth``."""
        upper = Node(node.prefixes, node.words, node.above, depth, node.parent)
        del self.handles[node.prefixes[handle(node.above, node.depth)]]
        node.above, node.parent = depth, upper
        self.hang(upper)
        self.hang(node)
        return upper

    def hang(self, node: Node) -> None:
        self.handles[node.prefixes[handle(node.above, node.depth)]] = node
        self.edges[node.prefixes[node.above + 1]] = node

    def insert(self, conv_id: int, prefixes: list[bytes], words: list[int]) -> None:
        node, last = self.exit_node(prefixes), len(prefixes) - 1
        if node.depth < last:
            edge = self.edges.get(prefixes[node.depth + 1])
            if edge is not None:  # the path follows this run, but not to its end
                low, high = node.depth + 1, min(edge.depth, last)
                while low < high:
                    middle = (low + high + 1) // 2
                    low, high = (middle, high) if edge.prefixes[middle] == prefixes[middle] else (low, middle - 1)
                node = self.split(edge, low)
            if node.depth < last:
                node = Node(prefixes, words, node.depth, last, node)
                self.hang(node)
                self.size += last - node.above
        node.first = conv_id if node.first is None else min(node.first, conv_id)
        node.members += 1
        node.ends += 1

    def expanded(self) -> pa.RecordBatch:
        """A row for every prefix, with its members counted and the least of them."""
        rows = []
        for node in sorted([*self.edges.values(), self.root], key=lambda n: -n.depth):
            if node.parent is not None:
                node.parent.members += node.members
                node.parent.first = node.first if node.parent.first is None else min(node.first, node.parent.first)
            rows += [(node.prefixes[d], d, node.first, node.members, node.ends if d == node.depth else 0, node.words[d]) for d in range(node.above + 1, node.depth + 1)]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.binary(), *[pa.int64()] * 5])], ["node", "depth", "conv_id", "n_convs", "n_ends", "words"])


def shared_prefixes(paths: DataFrame) -> DataFrame:
    """``node, depth, conv_id, n_convs, n_ends, words`` of every prefix, from tries of the tasks."""
    def run(batches):
        trie, filled = ZFastTrie(), False
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                trie.insert(*row)
                filled = True
                if trie.size > BATCH:
                    yield trie.expanded()
                    trie, filled = ZFastTrie(), False
        if filled:
            yield trie.expanded()

    parts = paths.mapInArrow(run, "node binary, depth long, conv_id long, n_convs long, n_ends long, words long")
    return parts.groupBy("node").agg(F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
                                     F.sum("n_ends").alias("n_ends"), F.min("words").alias("words"))


def end_digests(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: a digest of the ids that end at a node, ascending and joined by commas.

    Ids are sorted and joined in blocks of 2**ID_BITS numbers; a node's blocks then
    pass one task as a stream, so that no list of ids is ever as long as a group.
    """
    def run(batches):
        node, found = None, None
        for batch in batches:
            done = []
            for following, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if following == node:
                    found.update(b",")
                else:
                    if found:
                        done.append((node, found.hexdigest()))
                    node, found = following, hashlib.sha256()
                found.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.binary(), pa.string()))], ["node", "ends_sha256"])
        if found:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([found.hexdigest()])], ["node", "ends_sha256"])

    ends = paths.select(F.element_at("prefixes", -1).alias("node"), "conv_id", F.shiftright("conv_id", ID_BITS).alias("block"))
    blocks = ends.groupBy("node", "block").agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(run, "node binary, ends_sha256 string")


def conversation_nodes(conversations: DataFrame) -> DataFrame:
    """The nodes of the prefix tree of ``conv_id, turns``, each named by its least conversation and depth.

    ``n_leaves`` and ``saved_tokens`` are sums over the node's subtree, itself
    included: nodes without children, and the words of last turns that need no
    repeating because more than one conversation shares them.
    """
    ship_package(conversations.sparkSession)
    known = staged(paths(conversations), "conversation-paths")
    nodes = staged(shared_prefixes(known), "conversation-nodes")
    saved = (F.col("n_convs") - 1) * F.col("words")
    tails = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.sum(saved).alias("saved"),
                                         F.max_by(F.col("n_convs") == F.col("n_ends"), "depth").cast("long").alias("leaf"))
    tails = staged(tails.join(known, "conv_id").select("conv_id", "top", "bottom", "saved", "leaf", F.slice("prefixes", 1, F.col("top").cast("int")).alias("above")), "conversation-tails")
    above = tails.select(F.posexplode("above").alias("depth", "node"), "top", "saved", "leaf")
    below = above.groupBy("node").agg(F.sum("saved").alias("saved_below"), F.sum("leaf").alias("leaves_below"),
                                      F.count_if(F.col("depth") == F.col("top") - 1).alias("branches"))
    nodes = staged(nodes.join(below, "node", "left").na.fill(0, ["saved_below", "leaves_below", "branches"]), "conversation-sums")
    tops = tails.where("top > 0").select("conv_id", F.element_at("above", -1).alias("node"))
    parents = join_by_counted_key(tops, nodes.where("branches > 0").select("node", F.col("conv_id").alias("parent"), "branches"), "node", "branches")
    tails = tails.select("conv_id", "top", "bottom", "leaf").join(parents.select("conv_id", "parent"), "conv_id", "left")
    downwards = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    found = nodes.withColumn("saved", F.sum(saved).over(downwards)).join(tails, "conv_id").join(end_digests(known), "node", "left")
    return found.select(
        "conv_id", "depth", F.when(F.col("depth") > F.col("top"), F.col("conv_id")).otherwise(F.col("parent")).alias("parent_conv_id"), "n_convs",
        (F.col("branches") + (F.col("depth") < F.col("bottom")).cast("long")).alias("n_children"), (F.col("leaf") + F.col("leaves_below")).alias("n_leaves"),
        (F.col("saved") + F.col("saved_below")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
