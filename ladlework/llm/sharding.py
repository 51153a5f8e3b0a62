"""Sharding on a consistent-hash ring with bounded loads, in built-in functions only.

A key belongs to the next virtual node clockwise. If that node's shard is full, the key travels on
to the next node of a shard with room (Mirrokni, Thorup and Zadimoghaddam, "Consistent hashing with
bounded loads", 2018). So no shard exceeds its bound, and a new shard moves few keys between old
ones.
"""

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladlework.functions import ColumnOrName
from ladlework.functions.numbers import number_at
from ladlework.llm.columns import pack_columns, unpack_columns
from ladlework.operators.sequence import with_row_index
from ladlework.sources.scratch import materialize

MAX_NODES = 2**20

_RING_BITS = 60


@dataclass(frozen=True)
class HashRing:
    """`shards` shards with `virtual_nodes` places each on the ring.

    A shard may exceed the mean load by the share `slack`, rounded up. With no slack, loads are at
    most one row apart. More slack lets more keys stay at their own node.
    """

    shards: int
    virtual_nodes: int = 256
    slack: float = 0.0
    seed: int = 0

    def __post_init__(self):
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "shards and virtual_nodes must be positive, and slack not negative"
            )
        if self.shards * self.virtual_nodes > MAX_NODES:
            raise ValueError(
                f"the ring is broadcast, so it may have at most {MAX_NODES} nodes"
            )

    def capacities(self, rows: int) -> list[int]:
        """The most rows that each shard may take."""
        if self.slack:
            return [math.ceil((1 + self.slack) * rows / self.shards)] * self.shards
        return [
            rows // self.shards + (shard < rows % self.shards)
            for shard in range(self.shards)
        ]

    def position(self, *values: ColumnOrName) -> Column:
        """The place on the ring that these values hash to."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed), *values), 64 - _RING_BITS
        )

    def clockwise(self, rows: DataFrame, open_shards: Sequence[int]) -> DataFrame:
        """Add the `shard` of the first node, among those of open shards, after each `position`.

        The ring is cut into equal cells, so that the search for an arc is an equi-join.
        """
        node_count = self.shards * self.virtual_nodes
        shard = F.floor(F.col("id") / self.virtual_nodes).cast("int")
        nodes = (
            rows.sparkSession.range(node_count, numPartitions=1)
            .select(shard, self.position(shard, F.col("id") % self.virtual_nodes))
            .toDF("shard", "arc_end")
            .filter(F.col("shard").isin(list(open_shards)))
        )
        around = Window.orderBy("arc_end", "shard")
        whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        before_zero = F.max("arc_end").over(whole) - 2**_RING_BITS
        cell_bits = _RING_BITS - node_count.bit_length()
        cells = F.sequence(
            F.shiftright("arc_start", cell_bits), F.shiftright("arc_end", cell_bits)
        )
        # The arc that crosses zero starts below it, and its cells there are those at the far end.
        turns = F.when(F.col("cell") < 0, 2**_RING_BITS).otherwise(0)
        arcs = (
            nodes.withColumn(
                "arc_start", F.coalesce(F.lag("arc_end").over(around), before_zero)
            )
            .withColumn("cell", F.explode(cells))
            .select(
                "shard",
                F.pmod("cell", F.lit(2 ** node_count.bit_length())).alias("cell"),
                (F.col("arc_start") + turns).alias("arc_start"),
                (F.col("arc_end") + turns).alias("arc_end"),
            )
        )
        on_arc = [
            F.shiftright("position", cell_bits) == F.col("cell"),
            F.col("position") > F.col("arc_start"),
            F.col("position") <= F.col("arc_end"),
        ]
        return rows.join(F.broadcast(arcs), on_arc).select(*rows.columns, "shard")


def assign_shards(rows: DataFrame, key: ColumnOrName, ring: HashRing) -> DataFrame:
    """Add each row's `shard`, and its `slot` there, counted from 0 without gaps.

    In each pass the waiting rows go to their next open shard, which admits them in the order of a
    second hash of the key until it is full. Only those turned away take part in the next pass, and
    every pass closes a shard. Rows are numbered in ranges, so no task holds a whole shard.

    Null is a key like any other. Rows that share a key overflow like others, so even a key with
    most of the rows cannot break the bound; among themselves they go in the order in which they are
    read. Other columns, of any size, come along unchanged. An empty table gives no rows, and input
    columns named like the results are replaced.
    """
    waiting = materialize(
        pack_columns(
            rows,
            position=ring.position(key),
            turn=ring.position(key, F.lit("turn")),
            arrival=F.monotonically_increasing_id(),
        )
    )
    total = waiting.count()
    capacities, loads = ring.capacities(total), [0] * ring.shards
    admitted = []
    while not admitted or sum(loads) < total:
        open_shards = [
            shard for shard, load in enumerate(loads) if load < capacities[shard]
        ]
        heading = ring.clockwise(waiting, open_shards)
        queued = with_row_index(heading, ["shard", "turn", "arrival"], "place")
        counted = dict(queued.groupBy("shard").count().collect())
        queues = [counted.get(shard, 0) for shard in range(ring.shards)]
        shifts = [
            load - start
            for load, start in zip(loads, itertools.accumulate([0, *queues]))
        ]
        slotted = queued.withColumn("slot", F.col("place") + number_at(shifts, "shard"))
        fits = F.col("slot") < number_at(capacities, "shard")
        admitted.append(slotted.filter(fits))
        waiting = slotted.filter(~fits).select(*waiting.columns)
        loads = [
            min(most, load + more)
            for most, load, more in zip(capacities, loads, queues)
        ]
    placed = reduce(DataFrame.unionByName, admitted)
    return unpack_columns(placed, shard=F.col("shard"), slot=F.col("slot"))
