"""A trie of conversations: which ones begin alike, and for how many turns.

Conversations that share their first turns can share the work on them. A turn is hashed together with its number, and a
prefix is known by the exclusive or of these hashes, so it has the same 128-bit key wherever it occurs.

Each task builds z-fast tries of the conversations in its partition: compacted tries whose nodes are found through a hash
table instead of a walk from the root. Their edges are then expanded to one row for each prefix, and
Spark merges the rows of all tries. A prefix that very many conversations share reaches the shuffle once for each trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import ready_for_python, stored

MOST_TURNS = 200_000
KEY = ["key", "check"]
ROOT = (0, 0)


def fattest(low: int, high: int) -> int:
    """The number in ``low + 1 ... high`` that can be halved most often."""
    return high & -(1 << (low ^ high).bit_length() - 1)


class Node:
    """An edge of the compacted trie and the prefix at its lower end.

    The edge covers the prefixes of ``low + 1`` to ``high`` turns of the conversation in ``path``.
    """

    __slots__ = ("parent", "low", "high", "path", "sizes", "least", "members")

    def __init__(self, parent: Node | None, low: int, high: int, path: list, sizes: list):
        self.parent, self.low, self.high, self.path, self.sizes = parent, low, high, path, sizes
        self.least, self.members = None, 0


class ZFastTrie:
    """Conversations as lists of prefix keys; ``path[d]`` is the key of the first ``d`` turns."""

    def __init__(self):
        self.root = Node(None, -1, 0, [ROOT], [0])
        self.nodes = [self.root]
        self.handles: dict = {}   # the prefix at the fattest depth of an edge -> its node
        self.first: dict = {}     # the first prefix on an edge -> its node
        self.turns = 0

    def _hang(self, node: Node) -> None:
        self.handles[node.path[fattest(node.low, node.high)]] = node
        self.first[node.path[node.low + 1]] = node

    def exit(self, path: list) -> tuple[Node, int]:
        """The node where a conversation leaves the trie, and how many turns they share.

        The fat binary search looks up one prefix for each halving of the depths that are left.
        """
        node, low, high = self.root, 0, len(path) - 1
        while low < high:
            middle = fattest(low, high)
            below = self.handles.get(path[middle])
            if below is None:
                high = middle - 1
            elif below.high < len(path) and below.path[below.high] == path[below.high]:
                node, low = below, below.high
            else:
                return below, self._shared(below, path, middle)
        if node.high < len(path) - 1 and (below := self.first.get(path[node.high + 1])) is not None:
            return below, self._shared(below, path, node.high + 1)
        return node, node.high

    @staticmethod
    def _shared(node: Node, path: list, known: int) -> int:
        """How many turns a conversation shares with an edge, given that it shares ``known``."""
        high = min(node.high, len(path) - 1)
        while known < high:
            middle = (known + high + 1) // 2
            if node.path[middle] == path[middle]:
                known = middle
            else:
                high = middle - 1
        return known

    def insert(self, conversation: int, path: list, sizes: list) -> None:
        node, shared = self.exit(path)
        if shared < node.high:
            upper = Node(node.parent, node.low, shared, node.path, node.sizes)
            if self.handles.get(handle := node.path[fattest(node.low, node.high)]) is node:
                del self.handles[handle]
            node.parent, node.low = upper, shared
            self._hang(upper)
            self._hang(node)
            self.nodes.append(upper)
            node = upper
        if shared < len(path) - 1:
            node = Node(node, shared, len(path) - 1, path, sizes)
            self._hang(node)
            self.nodes.append(node)
            self.turns += len(path) - shared
        node.members += 1
        node.least = conversation if node.least is None else min(node.least, conversation)

    def prefixes(self) -> pa.RecordBatch:
        """One row for each prefix: its key, the one before it, and what its conversations have from there on."""
        rows = []
        weights = dict.fromkeys(map(id, self.nodes), 0)
        for node in sorted(self.nodes, key=lambda n: -n.high):
            weight = weights[id(node)]
            for depth in range(node.high, node.low, -1):
                weight += node.members * node.sizes[depth]
                rows.append((*node.path[depth], *(node.path[depth - 1] if depth else ROOT), depth, node.least, node.members, node.sizes[depth], weight))
            if (above := node.parent) is not None:
                weights[id(above)] += weight
                above.members += node.members
                above.least = node.least if above.least is None else min(above.least, node.least)
        columns = [pa.array(column, pa.int64()) for column in zip(*rows)]
        return pa.RecordBatch.from_arrays(columns, names=PREFIX_COLUMNS)


PREFIX_COLUMNS = ["key", "check", "above_key", "above_check", "depth", "conv_id", "n_convs", "n_bytes", "weight"]


def local_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefixes of the conversations in one partition, whose rows arrive conversation by conversation, in order."""
    trie, current, path, sizes = ZFastTrie(), None, [], []
    for batch in batches:
        columns = (batch.column(name).to_pylist() for name in ("conv_id", "depth", "key", "check", "n_bytes"))
        for conversation, depth, key, check, n_bytes in zip(*columns):
            if depth == 0:
                if path:
                    trie.insert(current, path, sizes)
                    if trie.turns > MOST_TURNS:
                        yield trie.prefixes()
                        trie = ZFastTrie()
                current, path, sizes = conversation, [], []
            path.append((key, check))
            sizes.append(n_bytes)
    if path:
        trie.insert(current, path, sizes)
        yield trie.prefixes()


def numbered(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each prefix of each conversation: ``depth``, its key, and the size of its last text.

    Depth 0 is the empty prefix. Rows are partitioned by conversation and sorted by depth.
    """
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(1).alias("part"), "turn", role.alias("role"), text.alias("text"))
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    heads = ids.distinct().select("conv_id", F.lit(0).alias("part"))
    order = Window.partitionBy("conv_id").orderBy("part", F.col("turn").asc_nulls_first(), "role", "text")
    rows = turns.unionByName(heads, allowMissingColumns=True).withColumn("depth", F.row_number().over(order) - 1)

    def key(lane: int) -> Column:
        own = F.when(F.col("depth") > 0, F.xxhash64(F.lit(lane), "depth", "role", "text")).otherwise(F.lit(0).cast("long"))
        return F.bit_xor(own).over(order.rowsBetween(Window.unboundedPreceding, 0))

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return rows.select("conv_id", F.col("depth").cast("long").alias("depth"), key(1).alias("key"), key(2).alias("check"), size.alias("n_bytes"))


class ConversationTrie:
    """The trie of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, null first, and by role and text where that ties; null roles and texts count as
    empty, and rows without ``conv_id`` belong to no conversation. ``conversations`` (``conv_id``) may name more, which have no turns.
    An empty table has no nodes. Conversations are read turn by turn, so a long one takes memory for its keys alone.
    """

    def __init__(self, turns: DataFrame, conversations: DataFrame | None = None):
        ready_for_python(turns.sparkSession)
        self._turns = stored(numbered(turns, conversations), as_it_is=True)

    def ends(self) -> DataFrame:
        """For each conversation the node at its end: ``conv_id``, ``key``, ``check``."""
        last = self._turns.groupBy("conv_id").agg(F.max(F.struct("depth", *KEY)).alias("last"))
        return last.select("conv_id", "last.key", "last.check")

    def nodes(self) -> DataFrame:
        """One row for each distinct prefix of conversations, the empty one included.

        ``key`` and ``check`` identify it, ``depth`` is its number of turns, ``conv_id`` the smallest conversation that begins
        with it, ``parent_conv_id`` that of the prefix one turn shorter, ``n_convs`` the number of conversations that begin
        with it and ``n_children`` the number of its continuations by one turn. Over all prefixes that begin with it, ``n_leaves``
        counts those without continuation, and ``saved_bytes`` adds up what storing each last text once would save.
        """
        by_conversation = self._turns.repartition("conv_id").sortWithinPartitions("conv_id", "depth")
        schema = ", ".join(f"{name} long" for name in PREFIX_COLUMNS)
        same = [F.max(c).alias(c) for c in ("above_key", "above_check", "depth", "n_bytes")]
        merged = by_conversation.mapInArrow(local_tries, schema).groupBy(*KEY).agg(
            *same, F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("weight").alias("weight"))
        nodes = stored(merged)
        above = [F.col("above_key").alias("key"), F.col("above_check").alias("check")]
        children = nodes.where("depth > 0").groupBy(*above).agg(F.count("*").alias("n_children"))
        nodes = nodes.join(children, KEY, "left").fillna(0, ["n_children"])
        # The smallest conversation through a node is also the smallest one further down its own path. So each node belongs to
        # one conversation, which has the lower part of its path, and a conversation is counted once in the nodes above that.
        down = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
        nodes = stored(nodes.select("*", F.sum("n_bytes").over(down).alias("own_bytes"), F.max((F.col("n_children") == 0).cast("long")).over(down).alias("own_leaves")))
        tops = nodes.groupBy("conv_id").agg(F.min("depth").alias("top"), F.max("own_bytes").alias("bytes"), F.max("own_leaves").alias("leaves"))
        others = self._turns.join(tops, "conv_id").where("depth < top").groupBy(*KEY).agg(F.sum("bytes").alias("bytes"), F.sum("leaves").alias("leaves"))
        parents = nodes.select(F.col("key").alias("above_key"), F.col("check").alias("above_check"), F.col("conv_id").alias("parent_conv_id"))
        found = nodes.join(others, KEY, "left").fillna(0, ["bytes", "leaves"])
        # Below the top of a conversation's own part, the node above is its own as well.
        found = found.join(tops.select("conv_id", "top"), "conv_id")
        inner = found.where("depth > top").withColumn("parent_conv_id", F.col("conv_id"))
        upper = found.where("depth = top").withColumn("is_root", F.col("depth") == 0)
        upper = upper.join(parents.withColumn("is_root", F.lit(False)), ["above_key", "above_check", "is_root"], "left").drop("is_root")
        return inner.unionByName(upper).select(
            *KEY, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", (F.col("own_leaves") + F.col("leaves")).alias("n_leaves"),
            (F.col("weight") - F.col("own_bytes") - F.col("bytes")).alias("saved_bytes"))


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the numbers of each group, comma-joined; rows arrive group by group, so no list is ever held."""
    current, digest = None, None
    for batch in batches:
        rows = []
        for key, check, number in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (key, check) != current:
                if current is not None:
                    rows.append((*current, digest.hexdigest()))
                current, digest = (key, check), hashlib.sha256(b"%d" % number)
            else:
                digest.update(b",%d" % number)
        yield _digest_rows(rows)
    if current is not None:
        yield _digest_rows([(*current, digest.hexdigest())])


def _digest_rows(rows: list) -> pa.RecordBatch:
    keys, checks, digests = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(checks, pa.int64()), pa.array(digests, pa.string())], names=[*KEY, "digest"])


def digest_of_ends(ends: DataFrame) -> DataFrame:
    """For each node where conversations end, the SHA-256 of their ids, ascending and comma-joined: ``key``, ``check``, ``digest``."""
    ready_for_python(ends.sparkSession)
    rows = ends.select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    return rows.mapInArrow(joined_digests, "key long, check long, digest string")
