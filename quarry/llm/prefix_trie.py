"""Turns that conversations begin with in common, as a trie with one node per distinct beginning.

Conversations are sorted by their turns, so those that share most stand side by
side. The trie is grown from below: neighbours are joined in order of how many
turns they share, the most first, and each join makes the node where they part.
Every block of the sorted rows grows its own forest. Only nodes that the first
or last row of a block begins with can go on in another block. These rows are
kept with the sums of all that hangs on them, and are joined in the same way
until one block holds them all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.session import new_run_dir

#: Bytes of the digest that stands for a turn.
WIDTH = 16
#: Rows whose forest is grown at once.
BLOCK_ROWS = 8192
#: Ids of equal conversations in one row on their way to a digest.
RUN_IDS = 1 << 16

RUNS = "path binary, sizes array<int>, conv_id bigint, convs bigint, ids string"
SUMS = "array<struct<depth int, convs bigint, conv_id bigint, children bigint, leaves bigint, saved bigint, ends string>>"
GROWN = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string, node binary, parent binary, "
         f"path binary, sizes array<int>, sums {SUMS}, open boolean")


@dataclass
class Sums:
    """What is known of a node from the rows and finished nodes below it."""

    convs: int = 0
    conv_id: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None

    def add(self, other: Sums) -> None:
        self.convs += other.convs
        if self.conv_id is None or other.conv_id is not None and other.conv_id < self.conv_id:
            self.conv_id = other.conv_id
        self.children += other.children
        self.leaves += other.leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends


@dataclass
class Row:
    """A distinct row of turns, with sums to add to the nodes on its way by their depth."""

    path: bytes
    sizes: list[int]
    sums: dict[int, Sums]

    def keys(self) -> list[bytes]:
        """A digest of the first 0, 1, 2 and so on turns, to find a node by."""
        running, keys = hashlib.blake2b(digest_size=WIDTH), []
        for at in range(0, len(self.path) + 1, WIDTH):
            keys.append(running.digest())
            running.update(self.path[at:at + WIDTH])
        return keys


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two rows have in common from the start."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    return int(differ[0] if len(differ) else n) // WIDTH


class Forest:
    """The trie over one block of sorted, distinct rows.

    A component is a run of neighbouring rows that are already joined. Its top
    is the node being built: ``sums`` by depth and ``waiting``, the finished
    nodes just below it. ``nodes`` gets the finished ones.
    """

    def __init__(self, rows: list[Row], whole: bool, keyed: bool):
        self.rows, self.whole, self.keyed = rows, whole, keyed
        self.leader = list(range(len(rows)))
        self.top = [len(row.path) // WIDTH for row in rows]
        self.sums = [row.sums for row in rows]
        self.waiting: list[list[list]] = [[] for _ in rows]
        self.open = [not whole and i in (0, len(rows) - 1) for i in range(len(rows))]
        self.keys: dict[int, list[bytes]] = {}
        self.nodes: list[list] = []
        self.last_sums: dict[int, Sums] = {}

    def find(self, i: int) -> int:
        while self.leader[i] != i:
            self.leader[i] = i = self.leader[self.leader[i]]
        return i

    def key(self, row: int, depth: int) -> bytes:
        if row not in self.keys:
            self.keys[row] = self.rows[row].keys()
        return self.keys[row][depth]

    def finish_below(self, c: int, depth: int) -> None:
        """Finish the component's nodes deeper than this. Nodes that may go on in another block only keep their sums."""
        if self.open[c]:
            self.top[c] = min(self.top[c], depth)
            return
        sums, sizes = self.sums[c], self.rows[c].sizes
        while self.top[c] > depth:
            at = self.top[c]
            s = sums.pop(at)
            s.saved += (s.convs - 1) * sizes[at - 1] if at else 0
            s.leaves = s.leaves if s.children else 1
            for node in self.waiting[c]:
                node[2] = s.conv_id
            node = [s.conv_id, at, None, s.convs, s.children, s.leaves, s.saved, s.ends or EMPTY,
                    self.key(c, at) if self.keyed else None, None]
            self.nodes.append(node)
            self.waiting[c] = [node]
            self.top[c] = at - 1
            if at:
                above = Sums(s.convs, s.conv_id, 1, s.leaves, s.saved)
                above.add(sums.get(at - 1, Sums()))
                sums[at - 1] = above

    def join(self, a: int, b: int, depth: int) -> None:
        """Join two neighbouring components, a before b, at the node of this depth."""
        self.finish_below(a, depth)
        self.finish_below(b, depth)
        if self.open[a] and self.open[b]:  # the first and the last row meet; deeper sums stay with their own row
            self.last_sums = {at: s for at, s in self.sums[b].items() if at > depth}
            self.sums[b] = {at: s for at, s in self.sums[b].items() if at <= depth}
        elif self.open[b]:
            a, b = b, a
        if self.open[a]:
            for node in self.waiting[b]:
                node[9] = self.key(a, depth)
        else:
            if len(self.sums[a]) < len(self.sums[b]):
                self.sums[a], self.sums[b] = self.sums[b], self.sums[a]
            self.waiting[a] += self.waiting[b]
        for at, s in self.sums[b].items():
            if at in self.sums[a]:
                self.sums[a][at].add(s)
            else:
                self.sums[a][at] = s
        self.leader[b] = a

    def grow(self) -> list[Row]:
        """Build the trie; returns the rows that other blocks must be joined with."""
        paths = [row.path for row in self.rows]
        shared = np.array([shared_turns(a, b) for a, b in zip(paths, paths[1:])], dtype=np.int64)
        for i in np.argsort(-shared, kind="stable").tolist():
            self.join(self.find(i), self.find(i + 1), int(shared[i]))
        if self.whole:
            self.finish_below(self.find(0), -1)
            return []
        first, last = self.rows[0], self.rows[-1]
        ends = [Row(first.path, first.sizes, self.sums[self.find(0)])]
        return ends + [Row(last.path, last.sizes, self.last_sums)] * (len(self.rows) > 1)


EMPTY = hashlib.sha256(b"").hexdigest()


def grow_blocks(rows: Iterator[Row], schema: pa.Schema, whole: bool, keyed: bool) -> Iterator[pa.RecordBatch]:
    """Finished nodes and open rows of each block; with ``whole`` all rows are one block and nothing stays open."""
    def table(columns: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in zip(columns, schema.types, strict=True)],
                                          schema=schema)

    def grown(block: list[Row]) -> Iterator[pa.RecordBatch]:
        forest = Forest(block, whole, keyed)
        rest = forest.grow()
        for at in range(0, len(forest.nodes), BLOCK_ROWS):
            part = forest.nodes[at:at + BLOCK_ROWS]
            yield table([*zip(*part), *[[None] * len(part)] * 3, [False] * len(part)])
        if rest:
            yield table([*[[None] * len(rest)] * 10, [r.path for r in rest], [r.sizes for r in rest],
                         [[{"depth": at, **vars(s)} for at, s in r.sums.items()] for r in rest], [True] * len(rest)])

    block: list[Row] = []
    for row in rows:
        block.append(row)
        if len(block) == BLOCK_ROWS and not whole:
            yield from grown(block)
            block = []
    if block:
        yield from grown(block)


def equal_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring equal rows as one, with their ids in order; long runs become several rows."""
    for batch in batches:
        paths, ids = batch.column("path").to_pylist(), batch.column("conv_id").to_pylist()
        starts = [i for i in range(len(ids)) if i == 0 or paths[i] != paths[i - 1] or i % RUN_IDS == 0]
        stops = [*starts[1:], len(ids)]
        kept = batch.take(pa.array(starts, type=pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [*(kept.column(x) for x in ("path", "sizes", "conv_id")),
             pa.array([b - a for a, b in zip(starts, stops)], type=pa.int64()),
             pa.array([",".join(map(str, ids[a:b])) for a, b in zip(starts, stops)], type=pa.string())],
            names=["path", "sizes", "conv_id", "convs", "ids"])


def distinct_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    """One row for each run of equal paths, with the digest of all its ids; ids pass through one batch at a time."""
    row, digest = None, None
    for batch in batches:
        for path, sizes, conv_id, convs, ids in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if row is None or row.path != path:
                if row:
                    row.sums[len(row.path) // WIDTH].ends = digest.hexdigest()
                    yield row
                row, digest = Row(path, sizes, {len(path) // WIDTH: Sums(0, conv_id)}), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
            row.sums[len(path) // WIDTH].convs += convs
    if row:
        row.sums[len(row.path) // WIDTH].ends = digest.hexdigest()
        yield row


def open_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
    """The rows that earlier blocks left open."""
    for batch in batches:
        for path, sizes, sums in zip(*(batch.column(i).to_pylist() for i in range(3))):
            yield Row(path, sizes, {s.pop("depth"): Sums(**s) for s in sums})


def turn_paths(conversations: DataFrame, id_col: str, turns_col: str) -> DataFrame:
    """conv_id, path (a digest per turn, one after the other) and sizes (characters per turn)."""
    turns = F.coalesce(F.col(turns_col), F.array())
    part = lambda turn, name: F.coalesce(turn[name], F.lit(""))
    digest = lambda turn: F.substring(F.sha2(F.concat(
        F.length(part(turn, "role")), F.lit(":"), part(turn, "role"), part(turn, "text")), 256), 1, 2 * WIDTH)
    return conversations.filter(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("bigint").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, digest), "")).alias("path"),
        F.transform(turns, lambda turn: F.length(part(turn, "text"))).alias("sizes"))


def conversation_trie(conversations: DataFrame, id_col: str = "conv_id", turns_col: str = "turns") -> DataFrame:
    """One row per distinct beginning of the conversations, from the empty one (depth 0) to whole ones.

    ``turns_col`` is an array of structs with role and text, in order. Members
    of a node are the conversations that begin with its turns. ``conv_id`` is
    the smallest of them and ``parent_conv_id`` that of the node one turn
    shorter (null for the root); ``n_leaves`` counts nodes below or at the node
    that nothing follows. ``saved_tokens`` is how many characters less there
    are to read below and at the node if each shared turn is read once, and
    ``ends_sha256`` a digest of the ids of members without further turns, in
    ascending order with commas between.

    A null role or text counts as empty, null or no turns as a conversation that
    ends at the root. Rows with a null id are left out, and repeated rows count
    as often as they occur. An empty table gives no rows, and other columns are
    not read.
    """
    spark = conversations.sparkSession
    out = new_run_dir(spark, "prefix_trie")
    schema = T._parse_datatype_string(GROWN)
    columns = to_arrow_schema(schema)

    def written(level: int, grown: DataFrame) -> DataFrame:
        grown.write.partitionBy("open").parquet(f"{out}/level-{level}")
        return spark.read.schema(schema).parquet(f"{out}/level-{level}")

    runs = (turn_paths(conversations, id_col, turns_col).repartitionByRange("path", "conv_id")
            .sortWithinPartitions("path", "conv_id").mapInArrow(equal_runs, RUNS))
    levels = [written(0, runs.repartitionByRange("path").sortWithinPartitions("path", "conv_id")
                      .mapInArrow(lambda rows: grow_blocks(distinct_rows(rows), columns, False, False), schema))]
    while (left := levels[-1].filter("open").count()) > 0:
        ends = levels[-1].filter("open").select("path", "sizes", "sums")
        whole = left <= BLOCK_ROWS
        ends = ends.repartition(1) if whole else ends.repartitionByRange(-(-left // BLOCK_ROWS), "path")
        levels.append(written(len(levels), ends.sortWithinPartitions("path").mapInArrow(
            lambda rows, whole=whole: grow_blocks(open_rows(rows), columns, whole, True), schema)))

    result = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes, joined = levels[0], levels[0].limit(0)
    for level in levels[1:]:
        nodes, joined = nodes.unionByName(level), joined.unionByName(level)
    nodes = nodes.filter("not open")
    # Nodes below one that was open found its id only when that was finished.
    found = joined.filter("not open").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    late = nodes.filter("parent is not null").drop("parent_conv_id").join(found, "parent")
    return nodes.filter("parent is null").select(*result).unionByName(late.select(*result))
