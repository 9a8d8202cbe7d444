"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share the nodes of these turns.
The tree shows what a cache of prefixes would save, and where conversations
part.

Conversations are dealt to tasks by ranges of their ids and handled in shards.
A shard has an index from each position and turn to the set of conversations
that have this turn there, kept as a bitmap. Depth first, a node's bitmap is
intersected with those of the next position's turns; each intersection that
isn't empty is a child, its bits are counted, and those without a further turn
end there. The same node may come up in several shards. Its smallest
conversation owns it, which makes all totals over the part below a node plain
sums over shards.

Odd input: a null role or text is empty; a row without a position holds no turn
and only says that its conversation exists, so one with no other row is part of
the root alone; rows without a conversation id are left out; turns at equal
positions are ordered by role and text, repeated rows count as further turns;
texts of any length are told apart by an MD5 checksum; an empty table has no
nodes; other columns are not looked at. A task holds one shard, or one
conversation that is longer than a shard, without its texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b, sha256
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.sources.store import stable

SHARD_ROWS = 20_000
TASK_ROWS = 500_000
ROOT = bytes(16)
LOCAL_NODES = pa.schema(
    [
        *[(name, pa.int64()) for name in ("shard", "at", "until", "above")],
        ("key", pa.binary()),
        *[(name, pa.int64()) for name in ("depth", "bytes", "conv_id", "n_convs", "n_ended")],
        ("ended", pa.string()),
    ]
)
TOTALS = (
    "key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved long"
)


class Shard:
    """Bitmaps of a few conversations by position and turn."""

    def __init__(self, conversations: list[tuple[int, list[tuple[bytes, int]]]]):
        self.conversations = conversations
        self.postings: dict[tuple[int, bytes], int] = {}
        self.ending: dict[int, int] = {}
        for bit, (_, turns) in enumerate(conversations):
            for position, (turn, _) in enumerate(turns):
                self.postings[position, turn] = self.postings.get((position, turn), 0) | 1 << bit
            self.ending[len(turns)] = self.ending.get(len(turns), 0) | 1 << bit

    def nodes(self) -> list[list]:
        """The shard's nodes, parents first: the columns of ``LOCAL_NODES`` after ``shard``."""
        found: list[list] = []
        open_ = [(-1, ROOT, 0, 0, (1 << len(self.conversations)) - 1)]
        while open_:
            above, key, depth, size, members = open_.pop()
            at = len(found)
            ended = members & self.ending.get(depth, 0)
            ids = [str(self.conversations[bit][0]) for bit in _bits(ended)]
            first = self.conversations[(members & -members).bit_length() - 1][0]
            found.append(
                [at, at + 1, above, key, depth, size, first, members.bit_count(), len(ids), ",".join(ids) or None]
            )
            left = members & ~ended
            while left:
                turn, length = self.conversations[(left & -left).bit_length() - 1][1][depth]
                child = left & self.postings[depth, turn]
                left &= ~child
                open_.append((at, blake2b(key + turn, digest_size=16).digest(), depth + 1, length, child))
        for node in reversed(found):  # the part below a node ends where that of its last child does
            if node[2] >= 0:
                parent = found[node[2]]
                parent[1] = max(parent[1], node[1])
        return found


def _bits(members: int) -> Iterator[int]:
    while members:
        lowest = members & -members
        yield lowest.bit_length() - 1
        members ^= lowest


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[bytes, int]]]]:
    """Each id with its turns (checksum and bytes of text), from rows sorted by id."""
    rows = (
        row
        for batch in batches
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "bytes")))
    )
    for id, own in groupby(rows, key=lambda row: row[0]):
        yield id, [(turn, size) for _, turn, size in own if turn is not None]


def _local_nodes(batches: Iterator[pa.RecordBatch], shard_rows: int) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32

    def built(conversations: list) -> pa.RecordBatch:
        columns = zip(*([number, *node] for node in Shard(conversations).nodes()))
        return pa.RecordBatch.from_arrays(
            [pa.array(c, field.type) for c, field in zip(columns, LOCAL_NODES)], schema=LOCAL_NODES
        )

    held, rows = [], 0
    for conversation in _conversations(batches):
        held.append(conversation)
        rows += 1 + len(conversation[1])
        if rows >= shard_rows:
            yield built(held)
            held, rows, number = [], 0, number + 1
    if held:
        yield built(held)


def _shard_totals(shard: pa.Table) -> pa.Table:
    """What a shard adds to the totals of each of its nodes."""
    shard = shard.sort_by("at")
    at = {name: shard.column(name).to_numpy() for name in shard.column_names if name not in ("key", "ended")}
    owned = at["owner"] == at["conv_id"]
    child = at["above"] >= 0

    def below(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(values)))
        return sums[at["until"]] - sums[at["at"]]

    parents = np.where(child, at["owner"][at["above"]], 0)
    return pa.table(
        {
            "key": shard.column("key"),
            "depth": at["depth"],
            "conv_id": at["conv_id"],
            "parent_conv_id": pa.array(parents, pa.int64(), mask=~child),
            "n_convs": at["n_convs"],
            "n_children": np.bincount(at["above"][child & owned], minlength=len(child)).astype(np.int64),
            "n_leaves": below((owned & at["childless"]).astype(np.int64)),
            "saved": below((at["n_convs"] - owned) * at["bytes"]),
        }
    )


def _ends_hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum per key over its lists, which come in order; only one list is held."""
    rows = (row for b in batches for row in zip(b.column("key").to_pylist(), b.column("ended").to_pylist()))

    def hashed() -> Iterator[tuple[bytes, str]]:
        for key, lists in groupby(rows, key=lambda row: row[0]):
            digest = sha256(next(lists)[1].encode())
            for _, ids in lists:
                digest.update(b"," + ids.encode())
            yield key, digest.hexdigest()

    found = hashed()
    while some := list(islice(found, 10_000)):
        keys, digests = zip(*some)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(digests)], ["ends_key", "ends_sha256"])


def prefix_tree(
    turns: DataFrame,
    id: str = "conv_id",
    position: str = "turn",
    role: str = "role",
    text: str = "text",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """One row per node, known by its smallest conversation and its depth.

    ``n_convs`` conversations begin with the node's turns, ``n_children`` nodes
    follow it, ``n_leaves`` nodes without a child lie below it (itself
    included). ``saved_tokens`` counts the bytes of text from this node on that
    conversations share with an earlier one. ``ends_sha256`` is the checksum of
    the sorted ids of those that end here.
    """
    said = [F.coalesce(turns[name].cast("string"), F.lit("")) for name in (role, text)]
    turn = F.unhex(F.md5(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said)))
    rows = turns.where(turns[id].isNotNull()).select(
        turns[id].cast("long").alias("conv_id"),
        turns[position].alias("position"),
        F.when(turns[position].isNotNull(), turn).alias("turn"),
        F.octet_length(said[1]).cast("long").alias("bytes"),
    )
    tasks = max(1, rows.count() // TASK_ROWS, int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = rows.repartitionByRange(tasks, "conv_id").sortWithinPartitions("conv_id", "position", "turn")
    local = stable(dealt.mapInArrow(partial(_local_nodes, shard_rows=shard_rows), from_arrow_schema(LOCAL_NODES)))

    owners = local.groupBy("key").agg(
        F.min("conv_id").alias("owner"), (F.sum("n_convs") == F.sum("n_ended")).alias("childless")
    )
    totals = local.drop("ended", "n_ended").join(owners, "key").groupBy("shard").applyInArrow(_shard_totals, TOTALS)
    nodes = totals.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"),
        *[F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves")],
        F.sum("saved").alias("saved_tokens"),
    )
    ends = (
        local.where("ended is not null")
        .select("key", "ended", "shard")
        .repartition("key")
        .sortWithinPartitions("key", "shard")
        .mapInArrow(_ends_hashed, "ends_key binary, ends_sha256 string")
    )
    nothing = F.lit(sha256(b"").hexdigest())
    return nodes.join(ends, F.col("key") == F.col("ends_key"), "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
    )
