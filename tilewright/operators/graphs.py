"""Connected components and greedy selection on graphs with spatially local edges.

Both algorithms range-partition the graph by location and solve each partition in memory. Only
cross-partition work carries over to the next, much smaller pass, so long chains add no passes.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    lit,
    min_by,
    row_number,
    when,
)

from tilewright.frames import union_all
from tilewright.functions.ragged import indices_to_mask, label_components
from tilewright.operators.group_join import with_group_values
from tilewright.session import core_count
from tilewright.workspace import (
    materialize,
    materialize_as_table,
    materialize_and_observe,
    estimate_row_bytes,
    sized,
)

# Approximate row limits per task. Below the minimum, a task is not worth its startup overhead.
MOST_TASK_ROWS = 1_000_000
LEAST_TASK_ROWS = 50_000
# Approximate input size limit per task. The working arrays use several times as much memory.
MAX_TASK_BYTES = 12 << 20
# Checkpoints retain Spark's size estimate, and each greedy selection pass squares it. Such large
# estimates would stall query planning, so materialize to a table after this many passes.
_PASSES_PER_TABLE = 8


def _in_stretches(
    df: DataFrame, rows: int, size: int, order: Sequence[str], is_first_pass: bool
) -> DataFrame:
    """Range-partition ``df`` evenly by ``order``, given its row count and total ``size`` in bytes.

    Later passes use as few partitions as memory allows, to reduce cross-partition work.
    """
    num_partitions = max(
        math.ceil(rows / MOST_TASK_ROWS), math.ceil(size / MAX_TASK_BYTES), 1
    )
    if is_first_pass:
        num_partitions = max(
            num_partitions,
            min(core_count(df.sparkSession), math.ceil(rows / LEAST_TASK_ROWS)),
        )
    return df.repartitionByRange(num_partitions, *order)


def _concat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's rows as a single batch, or nothing if the partition is empty."""
    if batches := list(batches):
        combined = pa.concat_batches(batches)
        batches.clear()
        yield combined


def _label_stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node (``node_a``) to the smallest node (``node_b``) reachable in its partition."""
    for edges in _concat_batches(batches):
        endpoints = np.concatenate([edges["node_a"], edges["node_b"]])
        nodes, first_idx, node_idx = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        labels = label_components(
            node_idx[: len(edges)], node_idx[len(edges) :], len(nodes)
        )
        location_columns = edges.take(first_idx % len(edges)).columns[2:]
        yield pa.RecordBatch.from_arrays(
            [nodes, nodes[labels], *location_columns], schema=edges.schema
        )


def _resolve_labels(passes: list[DataFrame]) -> DataFrame:
    """Propagate the final component labels back through each pass to the original nodes."""
    *earlier_passes, components = passes
    for labels in reversed(earlier_passes):
        merged = labels.join(
            components.toDF("component", "merged"), "component", "left"
        )
        final_label = coalesce("merged", "component").alias("component")
        components = materialize(merged.select("node", final_label))
    return components


def connected_components(edges: DataFrame, place: Sequence[str]) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``component``, labelled by the smallest node ID.

    ``edges`` has ``node_a``, ``node_b`` and the ``place`` columns to partition by, such as a plane
    and an x coordinate. ``place`` does not affect correctness; better locality means fewer passes.
    """
    pending, num_rows, num_bytes = sized(edges.select("node_a", "node_b", *place))
    # A node gets one label per partition it appears in. Conflicts become the next pass's edges.
    label_window = Window.partitionBy("node_a").orderBy("node_b")
    label_columns = {
        "component": first("node_b").over(label_window),
        "turn": row_number().over(label_window),
    }
    is_conflict = col("node_b") != col("component")
    conflict_bytes = F.sum(when(is_conflict, estimate_row_bytes(pending)))
    passes = []
    while num_rows or not passes:
        partitioned = _in_stretches(
            pending, num_rows, num_bytes, [*place, "node_a", "node_b"], not passes
        )
        labels = partitioned.mapInArrow(_label_stretch, partitioned.schema).withColumns(
            label_columns
        )
        labels, stats = materialize_and_observe(
            labels, disputes=count_if(is_conflict), size=conflict_bytes
        )
        passes.append(
            labels.filter("turn = 1").selectExpr("node_a AS node", "component")
        )
        pending = labels.filter(is_conflict).selectExpr(
            "component AS node_a", "node_b", *place
        )
        num_rows = stats["disputes"]
        num_bytes = stats["size"]
    return _resolve_labels(passes)


def _choose_in_stretch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Process a partition in priority order, dropping rejected items and flagging ``chosen`` ones.

    An item stays undecided while an earlier competing item is undecided or in another partition.
    Most items rank first for all their resources or conflict with an item that does. These cases
    are vectorized, so only the remaining items need the loop.
    """
    for claims in _concat_batches(batches):
        item_idx, resource_idx = (
            claims[name].dictionary_encode().indices.to_numpy()
            for name in ("item", "resource")
        )
        is_leader = claims["leads"].to_numpy(zero_copy_only=False)
        unresolved = np.zeros(len(claims), bool)
        unresolved[resource_idx] = (
            np.bincount(resource_idx)[resource_idx] < claims["claimants"].to_numpy()
        )
        chosen = ~indices_to_mask(item_idx[~is_leader], len(claims))[item_idx]
        allocated = indices_to_mask(resource_idx[chosen], len(claims))
        rejected = (
            ~chosen
            & indices_to_mask(item_idx[allocated[resource_idx]], len(claims))[item_idx]
        )
        for _, rows in groupby(
            np.flatnonzero(~chosen & ~rejected).tolist(), key=item_idx.__getitem__
        ):
            rows = list(rows)
            if allocated[requested := resource_idx[rows]].any():
                rejected[rows] = True
            elif (is_leader[rows] | ~unresolved[requested]).all():
                chosen[rows] = allocated[requested] = True
            else:
                unresolved[requested] = True
        yield claims.append_column("chosen", pa.array(chosen)).filter(~rejected)


def _with_contention_stats(claims: DataFrame) -> DataFrame:
    """Add the resource's ``claimants`` count and a ``leads`` flag for its top-ranked item."""
    resource_stats = claims.groupBy("resource").agg(
        count("*").alias("claimants"), min_by("item", "priority").alias("leader")
    )
    is_leader = (col("item") == col("leader")).alias("leads")
    with_stats = with_group_values(claims, resource_stats, ["resource"], "claimants")
    return with_stats.select(*claims.columns, "claimants", is_leader)


def select_claims_greedily(claims: DataFrame, place: Sequence[str]) -> DataFrame:
    """Return the claims of the items that a sequential greedy algorithm would select.

    Each claim has an ``item``, a required ``resource``, and the item's unique ``priority`` and
    ``place`` columns. An item is selected if and only if it shares no resource with a selected
    item that has a smaller priority value. Other columns are passed through.
    """
    pending, num_rows, num_bytes = sized(claims)
    passes = []
    while True:
        partitioned = _in_stretches(
            _with_contention_stats(pending),
            num_rows,
            num_bytes,
            [*place, "item"],
            not passes,
        )
        schema = partitioned.withColumn("chosen", lit(True)).schema
        evaluated = partitioned.sortWithinPartitions("priority").mapInArrow(
            _choose_in_stretch, schema
        )
        evaluated, stats = materialize_and_observe(
            evaluated, undecided=count_if(~col("chosen"))
        )
        chosen = evaluated.filter("chosen").select(*claims.columns)
        passes.append(chosen)
        if not stats["undecided"]:
            return union_all(passes)
        undecided = evaluated.filter("NOT chosen").select(*claims.columns)
        rejected = undecided.join(
            chosen.select("resource"), "resource", "left_semi"
        ).select("item")
        pending, num_rows, num_bytes = sized(
            undecided.join(rejected, "item", "left_anti")
        )
        if len(passes) % _PASSES_PER_TABLE == 0:
            pending = materialize_as_table(pending)
