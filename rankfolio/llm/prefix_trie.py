"""The tree of shared beginnings of conversations, built with adaptive radix trees.

A turn becomes a fixed-width id of 16 big-endian bytes: a digest of its role
and text, then the text's length. A conversation is the string of its turns'
ids. Spark first collapses equal conversations, then sorts the distinct ones
into ranges of bounded size. Each task puts its range into an adaptive radix
tree: inner nodes grow from a short list of branches over an indexed one to a
full table, and chains without a branch are one node. Only depths that are
whole turns are reported.

A beginning that crosses the edge between two ranges lies in both trees. Each
task knows the last sequence before its range and the first one after it, so it counts
every turn, child and leaf exactly once, and sums over ranges give the totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.scratch import Scratch

WIDTH = 16
SIZE_BYTES = 4
RANGE_TURNS = 400_000
CHUNK_CHARS = 1 << 20


def _common(a: bytes, b: bytes, start: int, stop: int) -> int:
    """Where two strings that agree up to ``start`` stop to agree, at most ``stop``."""
    stop = min(stop, len(a), len(b))
    while start < stop:
        middle = (start + stop + 1) // 2
        if a[start:middle] == b[start:middle]:
            start = middle
        else:
            stop = middle - 1
    return start


class RadixNode:
    """A node of an adaptive radix tree over sorted strings, which it refers to by number.

    Its path is the bytes ``start`` to ``stop`` of string ``low``; strings ``low``
    to ``high`` lie below it. Up to 16 branches are searched in a list, up to 48
    through an index of all byte values, more lie in a full table.
    """

    __slots__ = ("start", "stop", "low", "high", "keys", "kids")

    def __init__(self, start: int, stop: int, low: int, high: int):
        self.start, self.stop, self.low, self.high = start, stop, low, high
        self.keys: bytearray | None = bytearray()
        self.kids: list[RadixNode | None] = []

    def child(self, byte: int) -> RadixNode | None:
        if self.keys is None:
            return self.kids[byte]
        if len(self.kids) <= 16:
            at = self.keys.find(byte)
            return self.kids[at] if at >= 0 else None
        at = self.keys[byte]
        return self.kids[at] if at < 255 else None

    def add(self, byte: int, kid: RadixNode) -> None:
        if self.keys is None:
            self.kids[byte] = kid
            return
        if len(self.kids) == 48:
            table: list[RadixNode | None] = [None] * 256
            for value, at in enumerate(self.keys):
                if at < 255:
                    table[value] = self.kids[at]
            self.keys, self.kids = None, table
            self.kids[byte] = kid
            return
        if len(self.kids) == 16:
            index = bytearray(b"\xff") * 256
            for at, value in enumerate(self.keys):
                index[value] = at
            self.keys = index
        if len(self.kids) < 16:
            self.keys.append(byte)
        else:
            self.keys[byte] = len(self.kids)
        self.kids.append(kid)

    def branches(self) -> Iterator[RadixNode]:
        return (kid for kid in self.kids if kid is not None)


def radix_tree(strings: list[bytes]) -> RadixNode:
    """The tree of distinct strings given in ascending order, of which there is at least one."""
    root = RadixNode(0, 0, 0, 0)
    for i, string in enumerate(strings):
        node = root
        while True:
            split = _common(strings[node.low], string, node.start, node.stop)
            if split < node.stop:
                below = RadixNode(split, node.stop, node.low, node.high)
                below.keys, below.kids = node.keys, node.kids
                node.keys, node.kids, node.stop = bytearray(), [], split
                node.add(strings[node.low][split], below)
            node.high = i
            if node.stop == len(string):
                break
            kid = node.child(string[node.stop])
            if kid is None:
                node.add(string[node.stop], RadixNode(node.stop, len(string), i, i))
                break
            node = kid
    return root


_LOCAL = ("node_id binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
          "parent_conv_id long, parent_id binary, shared boolean")


def _range_nodes(table: pa.Table) -> pa.Table:
    """What one range of sequences adds to each node, from the root down."""
    table = table.sort_by("sequence")
    strings = table.column("sequence").to_pylist()
    counts, smallest = table.column("n").to_pylist(), table.column("conv_id").to_pylist()
    before, after = table.column("before")[0].as_py(), table.column("after")[0].as_py()
    # turns that the neighbouring ranges share with the first and the last sequence; -1 without a neighbour
    seen = -1 if before is None else _common(before, strings[0], 0, len(before)) // WIDTH
    goes_on = -1 if after is None else _common(after, strings[-1], 0, len(after)) // WIDTH

    nodes = [radix_tree(strings)]
    for node in nodes:
        nodes.extend(node.branches())
    # depths below the parent's path that end a turn; the root adds depth 0
    spans = [range(n.start // WIDTH + 1, n.stop // WIDTH + 1) for n in nodes]
    spans[0] = range(0, 1)
    digests = {id(nodes[0]): (hashlib.md5(), 0)}
    ids: list[list[bytes]] = []
    for node, span in zip(nodes, spans):
        digest, done = digests.pop(id(node))
        string, found = strings[node.low], []
        for depth in span:
            digest = digest.copy()
            digest.update(string[done:depth * WIDTH])
            done = depth * WIDTH
            found.append(digest.digest())
        ids.append(found)
        for kid in node.branches():
            digests[id(kid)] = digest, done

    rows: list[list] = []
    results: dict[int, tuple] = {}
    for node, span, found in zip(reversed(nodes), reversed(spans), reversed(ids)):
        n, conv, leaves, saved, tops, new = 0, None, 0, 0, [], 0
        for kid in node.branches():
            a, b, c, d, e, f = results.pop(id(kid))
            n, leaves, saved, new = n + a, leaves + c, saved + d, new + f
            conv = b if conv is None else min(conv, b)
            tops = tops + e if len(tops) < len(e) else e + tops
        if len(strings[node.low]) == node.stop:
            n += counts[node.low]
            conv = smallest[node.low] if conv is None else min(conv, smallest[node.low])
        for depth, node_id in zip(reversed(span), reversed(found)):
            known = node.low == 0 and depth <= seen
            open_end = node.high == len(strings) - 1 and depth <= goes_on
            size = int.from_bytes(strings[node.low][depth * WIDTH - SIZE_BYTES:depth * WIDTH], "big") if depth else 0
            leaves += not tops and not open_end
            saved += (n - (not known)) * size
            shared = known or open_end
            for at in tops:
                rows[at][7:9] = (None, node_id) if shared else (conv, None)
            rows.append([node_id, depth, conv, n, new, leaves, saved, None, None, shared])
            tops, new = [len(rows) - 1], int(not known)
        results[id(node)] = n, conv, leaves, saved, tops, new
    kinds = {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}
    fields = [f.split() for f in _LOCAL.split(", ")]
    return pa.table({name: pa.array(column, kinds[kind]) for (name, kind), column in zip(fields, zip(*rows))})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None,
                range_turns: int = RANGE_TURNS) -> tuple[DataFrame, DataFrame]:
    """Every distinct beginning of the conversations in ``turns``, and the node at which each conversation ends.

    ``turns`` has ``conv_id, turn, role, text``. Turns follow each other by
    ``turn``, null first, equal ones in a fixed order; a null role or text is
    empty. Rows without a ``conv_id`` are left out. ``conversations`` may name
    further ids (``conv_id``) that have no turns. Other columns are ignored.

    The first table has a row for each node: ``node_id``; ``conv_id``, the
    smallest conversation that begins so; ``depth`` in turns, 0 for the root;
    ``parent_conv_id`` (null for the root); ``n_convs``, conversations that
    begin so; ``n_children``; ``n_leaves`` in its subtree; ``saved_tokens``,
    bytes of text in its subtree that a cache of shared beginnings spares. The
    second has ``conv_id, node_id``. Without conversations both are empty.

    A conversation's turn ids (16 bytes each, no text) must fit in a task.
    """
    scratch = Scratch(turns.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    size = F.lpad(F.hex(F.octet_length(text)), 2 * SIZE_BYTES, "0")
    turn_id = F.concat(F.substring(digest, 1, 2 * (WIDTH - SIZE_BYTES)), size)
    coded = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", turn_id.alias("turn_id")).alias("step"))
    if conversations is not None:
        coded = coded.unionByName(conversations.where("conv_id is not null")
                                  .select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    steps = F.transform(F.sort_array(F.collect_list("step")), lambda s: s.turn_id)
    whole = scratch.write(coded.groupBy("conv_id").agg(F.unhex(F.array_join(steps, "")).alias("sequence")), "whole")
    ends = whole.select("conv_id", F.unhex(F.md5("sequence")).alias("node_id"))

    distinct = whole.groupBy("sequence").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id"))
    n_turns = whole.agg(F.sum(F.octet_length("sequence") / WIDTH + 1)).first()[0] or 0
    ranges = scratch.write(distinct.repartitionByRange(max(1, -(-int(n_turns) // range_turns)), "sequence")
                           .withColumn("part", F.spark_partition_id()), "ranges")
    # one row a range, whose number the table's size bounds
    order = Window.orderBy("part")
    edges = (ranges.groupBy("part").agg(F.min("sequence").alias("first"), F.max("sequence").alias("last"))
             .select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after")))
    local = scratch.write(ranges.join(edges, "part").groupBy("part").applyInArrow(_range_nodes, _LOCAL), "local")

    merged = scratch.write(local.where("shared").groupBy("node_id", "depth", "parent_id").agg(
        F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]), "merged")
    parents = merged.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("merged_parent"))
    nodes = (local.where("not shared").drop("shared").unionByName(merged, allowMissingColumns=True)
             .join(parents, "parent_id", "left")
             .select("conv_id", "depth", F.coalesce("parent_conv_id", "merged_parent").alias("parent_conv_id"), "n_convs",
                     "n_children", "n_leaves", "saved_tokens", "node_id"))
    return nodes, ends


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal nodes as comma-joined ids, in pieces of bounded length."""
    for batch in batches:
        nodes, convs = batch.column("node_id").to_pylist(), batch.column("conv_id").to_pylist()
        out, begin = [], 0
        for i in range(1, len(nodes) + 1):
            if i == len(nodes) or nodes[i] != nodes[begin] or i - begin >= CHUNK_CHARS // 20:
                out.append((nodes[begin], convs[begin], ",".join(map(str, convs[begin:i]))))
                begin = i
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in out], pa.binary()), pa.array([r[1] for r in out], pa.int64()),
                                          pa.array([r[2] for r in out], pa.string())], names=["node_id", "first", "ids"])


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest a node from its pieces, which come in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(batch.column("node_id").to_pylist(), batch.column("ids").to_pylist()):
            if node == current:
                digest.update(b"," + ids.encode())
                continue
            if current is not None:
                done.append((current, digest.hexdigest()))
            current, digest = node, hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if current is not None:
        yield _digest_rows([(current, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["node_id", "ends_sha256"])


def with_member_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Nodes with ``ends_sha256``, a digest of the ids of the conversations that end there, to compare two corpora.

    The ids are joined in ascending order by commas; where none ends it is the
    digest of an empty string. Ids are joined to long pieces in sorted ranges
    first, so a node at which very many conversations end costs few rows.
    """
    pieces = (ends.repartitionByRange("node_id", "conv_id").sortWithinPartitions("node_id", "conv_id")
              .mapInArrow(_joined, "node_id binary, first long, ids string"))
    digests = (pieces.repartition("node_id").sortWithinPartitions("node_id", "first")
               .mapInArrow(_hashed, "node_id binary, ends_sha256 string"))
    return (nodes.join(digests, "node_id", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
