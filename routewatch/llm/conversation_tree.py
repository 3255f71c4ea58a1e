"""Conversations with common beginnings as one tree, and what storing each beginning once saves.

Conversations that branch off others are rebuilt first. Their turns become ids from a
dictionary, and the conversations are sorted by these ids and cut into ranges. Each range
builds a ternary search tree; the middle conversation goes in first, so the tree is
balanced. One pass from the last node to the first adds up members, leaves and savings.
Only nodes on the way to a range's first or last conversation can go on in another range.
These are few, and are merged afterwards.

Null roles and texts count as empty, a null turn number comes first, and turns with the same
number stand in the order of their hashes. Rows without conv_id are left out. Repeated rows
are turns of their own. An empty table gives an empty result. The turn ids of one
conversation (20 bytes a turn) must fit in memory. Members that end at one node are hashed
in order, in pieces, by one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewatch.llm import tables

#: Conversations of a range, at most about so many.
RANGE = 50_000
#: Bytes of a turn's id.
ID_BYTES = 16
#: Merged nodes that are sent to all executors at most; more are joined by a shuffle.
MAX_SENT = 200_000
NO_MEMBERS = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
#: Besides the result: the parent of a node at the border of its range, and what only border nodes have.
PARTIAL = f"{NODE}, parent_key string, key string, ancestors array<string>, words long, ends string"


def rebuilt(turns: DataFrame, family: int = 20, most_shared: int = 4) -> DataFrame:
    """Per conversation its rebuilt turns: ``path`` (their ids in a row) and ``words`` of each.

    Conversations whose ids differ only below a multiple of ``family`` branch off the first
    of them: each takes that one's first turns, up to ``most_shared`` - 1, for its own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    own = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("own"))
    own = tables.stored(own.select(F.col("conv_id").cast("long"), F.transform("own", lambda t: t.dropFields("turn")).alias("own")),
                        "conversations")
    heads = own.where(F.col("conv_id") % family == 0).select(
        F.col("conv_id").alias("first_id"), F.slice("own", 1, most_shared - 1).alias("head"))
    shared = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most_shared).cast("int")
    rows = own.join(heads, F.col("conv_id") - F.pmod("conv_id", F.lit(family)) == F.col("first_id"), "left")
    rows = rows.select("conv_id", F.concat(
        F.slice(F.coalesce("head", F.slice("own", 1, 0)), F.lit(1), shared),
        F.slice("own", shared + 1, F.size("own"))).alias("turns"))
    return rows.select("conv_id", F.unhex(F.array_join(F.transform("turns", lambda t: t["id"]), "")).alias("path"),
                       F.transform("turns", lambda t: t["words"]).alias("words"))


def median_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle one first, then the middle ones of both halves, and so on."""
    open_ranges = [(0, n)]
    while open_ranges:
        low, high = open_ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            open_ranges += [(middle + 1, high), (low, middle)]


class TernaryTree:
    """Sequences of turn ids. Node 0 is the common root; a node comes after the one it continues.

    ``equal`` leads to the turns that continue a node, themselves a binary tree by ``lower``
    and ``higher``; 0 stands for none.
    """

    def __init__(self) -> None:
        self.turn, self.parent, self.depth = [-1], [0], [0]
        self.lower, self.equal, self.higher = [0], [0], [0]

    def _new(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.parent, parent), (self.depth, self.depth[parent] + 1),
                              (self.lower, 0), (self.equal, 0), (self.higher, 0)):
            column.append(value)
        return len(self.turn) - 1

    def add(self, turns: Sequence[int]) -> int:
        """Adds a sequence; returns the node at which it ends."""
        at = 0
        for turn in turns:
            links, place = self.equal, at
            while (node := links[place]) and self.turn[node] != turn:
                links, place = (self.lower if turn < self.turn[node] else self.higher), node
            if not node:
                node = links[place] = self._new(turn, at)
            at = node
        return at

    def way_to(self, node: int) -> list[int]:
        """The nodes from the root to this one."""
        way = [node]
        while node:
            node = self.parent[node]
            way.append(node)
        return way[::-1]


def range_nodes(ids: list[int], paths: list[bytes], words: list[Sequence[int]]) -> pd.DataFrame:
    """The nodes of one range of conversations, sorted by path and id, in the columns of PARTIAL.

    The counts of a border node leave out the other border nodes and itself.
    """
    starts = [i for i, path in enumerate(paths) if not i or path != paths[i - 1]] + [len(paths)]
    split = [[p[i:i + ID_BYTES] for i in range(0, len(p), ID_BYTES)] for p in (paths[s] for s in starts[:-1])]
    code = {turn: n for n, turn in enumerate(sorted({t for turns in split for t in turns}))}
    length = {code[t]: int(n) for turns, s in zip(split, starts) for t, n in zip(turns, words[s])}

    tree, ends = TernaryTree(), {}
    for i in median_first(len(split)):
        ends[tree.add([code[t] for t in split[i]])] = ids[starts[i]:starts[i + 1]]
    border = {}
    for turns in (split[0], split[-1]):
        keys = [hashlib.md5(b"".join(turns[:d])).hexdigest() for d in range(len(turns) + 1)]
        border |= {node: keys[:d + 1] for d, node in enumerate(tree.way_to(tree.add([code[t] for t in turns])))}

    n = len(tree.turn)
    members = [len(ends.get(i, ())) for i in range(n)]
    first = [min(ends[i]) if i in ends else None for i in range(n)]
    children, leaves, saved = [0] * n, [0] * n, [0] * n
    for i in range(n - 1, 0, -1):
        parent = tree.parent[i]
        if i not in border:
            leaves[i] += not children[i]
            saved[i] += (members[i] - 1) * length[tree.turn[i]]
            children[parent] += 1
        members[parent] += members[i]
        leaves[parent] += leaves[i]
        saved[parent] += saved[i]
        first[parent] = first[i] if first[parent] is None else min(first[parent], first[i])

    rows = []
    for i in range(n):
        parent, ended = tree.parent[i], ",".join(map(str, ends.get(i, ())))
        at_border, below_border = i in border, i > 0 and parent in border
        rows.append((
            first[i], tree.depth[i], None if not i or below_border else first[parent], members[i], children[i], leaves[i], saved[i],
            None if at_border else hashlib.sha256(ended.encode()).hexdigest() if ended else NO_MEMBERS,
            border[parent][-1] if below_border else None, border[i][-1] if at_border else None, border.get(i),
            length.get(tree.turn[i], 0) if at_border else None, ended if at_border and ended else None))
    frame = pd.DataFrame(rows, columns=[c.split()[0] for c in PARTIAL.split(", ")])
    return frame.astype({c: "Int64" for c in ("parent_conv_id", "words")})


def _hashed_ends(border: DataFrame) -> DataFrame:
    """Per border node (key) the hash of all its ends: pieces in order, one after the other."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, so_far = None, None
        for batch in batches:
            for row in batch.itertuples():
                if row.key != key:
                    if key is not None:
                        yield pd.DataFrame({"key": [key], "ends_sha256": [so_far.hexdigest()]})
                    key, so_far = row.key, hashlib.sha256()
                    so_far.update(row.ends.encode())
                else:
                    so_far.update(b"," + row.ends.encode())
        if key is not None:
            yield pd.DataFrame({"key": [key], "ends_sha256": [so_far.hexdigest()]})

    pieces = border.where("ends is not null").select("key", F.substring_index("ends", ",", 1).cast("long").alias("first"), "ends")
    return pieces.repartition("key").sortWithinPartitions("key", "first").select("key", "ends").mapInPandas(
        hashed, "key string, ends_sha256 string")


def _merged(border: DataFrame) -> DataFrame:
    """Border nodes with the same beginning as one, complete with key."""
    whole = border.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), *[F.first(c).alias(c) for c in ("depth", "parent_key", "ancestors", "words")],
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    whole = tables.stored(whole, "border_nodes")
    continued = whole.groupBy(F.col("parent_key").alias("key")).agg(F.count("*").alias("more"))
    whole = whole.join(continued, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # What a border node itself adds to all nodes above it.
    own = whole.select(F.explode("ancestors").alias("key"), (F.col("n_children") == 0).cast("long").alias("leaf"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    own = own.groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    parents = whole.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (whole.join(own, "key").join(_hashed_ends(border), "key", "left").join(parents, "parent_key", "left")
            .select("key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
                    (F.col("n_leaves") + F.col("leaf")).alias("n_leaves"), (F.col("saved_tokens") + F.col("saved")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")))


def prefix_tree(conversations: DataFrame, ranges: int | None = None) -> DataFrame:
    """One row per node of the tree of (conv_id, path, words), as ``rebuilt`` returns them.

    A node is a distinct beginning of ``depth`` turns; ``conv_id`` is the smallest of the
    ``n_convs`` conversations that start with it, ``parent_conv_id`` that of the node one
    turn shorter. ``n_leaves`` and ``saved_tokens`` (words that need not be stored again)
    cover all nodes from this one on. ``ends_sha256`` is the hash of the ids of the
    conversations that end here, ascending and joined by commas.
    """
    spark = conversations.sparkSession
    if ranges is None:
        ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), conversations.count() // RANGE + 1)

    def built(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, paths, words = [], [], []
        for batch in batches:
            ids += batch["conv_id"].tolist()
            paths += batch["path"].tolist()
            words += batch["words"].tolist()
        if ids:
            yield range_nodes(ids, paths, words)

    ordered = conversations.repartitionByRange(ranges, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = tables.stored(ordered.select("conv_id", "path", "words").mapInPandas(built, PARTIAL), "range_nodes")
    merged = tables.stored(_merged(nodes.where("key is not null")), "merged_nodes")
    names = [c.split()[0] for c in NODE.split(", ")]
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("border_parent"))
    if merged.count() <= MAX_SENT:
        parents = F.broadcast(parents)
    inner = nodes.where("key is null").join(parents, "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "border_parent"))
    return inner.select(*names).unionByName(merged.select(*names))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The common beginnings of all conversations, and what sharing them would save."""
    return prefix_tree(tables.stored(rebuilt(tables.read(spark, data_dir, "conversations")), "rebuilt"))
