"""Geometric union (dissolve) of polygons by group."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lit,
    printf,
    regexp_replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tilewright.functions.batch import fields
from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.functions.geometry import st_as_text
from tilewright.functions.hilbert import CURVE_BITS, hilbert_position, grid_cell
from tilewright.functions.overlay import st_union
from tilewright.operators.copies import collapse_duplicates
from tilewright.operators.extents import compute_extents
from tilewright.operators.graphs import connected_components
from tilewright.operators.ranking import with_group_rank
from tilewright.operators.spatial_join import is_canonical_pair, spatial_join
from tilewright.session import task_count
from tilewright.workspace import materialize, materialize_with_stats

# Maximum number of a group's polygons passed to a single overlay operation.
LARGEST_OVERLAY = 32
# Merge larger groups in batches of this size, since edge intersections grow quadratically
# with the number of overlapping polygons.
_FAN_IN = 8
_POLYGONS_PER_TASK = 100_000


def _union_polygons(
    shapes: DataFrame, keys: Sequence[str], *sum_columns: str
) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in sum_columns)
    grouped = shapes.groupBy(*keys).agg(collect_list("wkb").alias("polygons"), *sums)
    return grouped.select(*keys, *sum_columns, fields(st_union(col("polygons"))))


def tree_reduce_polygons(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Reduce each group to at most ``LARGEST_OVERLAY`` polygons covering the same region.

    Larger groups are tree-reduced in Hilbert order to remove interior boundaries early.
    Returns the keys, ``wkb`` and ``made_from``, the number of input polygons merged into each row.
    """
    shapes = shapes.withColumn("made_from", lit(1))
    columns = [*keys, "wkb", "made_from"]
    extents = compute_extents(shapes, keys, "_all").filter(
        col("objects") > LARGEST_OVERLAY
    )
    large_groups, stats = materialize_with_stats(
        extents, largest=F.max("objects"), polygons=F.sum("objects")
    )
    if not large_groups.rows:
        return shapes.select(*columns)

    column, row = grid_cell(Box.of().centre, Box.of("_all"), CURVE_BITS)
    with_cells = shapes.join(large_groups.for_join, list(keys)).withColumns(
        {"column": column, "row": row}
    )
    hilbert_index = hilbert_position(col("column"), col("row")).alias("place")
    merged = with_group_rank(
        with_cells.select(*columns, hilbert_index), keys, ["place", xxhash64("wkb")]
    )

    max_group_size = stats["largest"]
    num_polygons = stats["polygons"]
    batch_keys = ["position", *keys]
    while max_group_size > LARGEST_OVERLAY:
        num_partitions = task_count(
            shapes.sparkSession, num_polygons, _POLYGONS_PER_TASK
        )
        merged = merged.withColumn("position", expr(f"position DIV {_FAN_IN}"))
        merged = _union_polygons(
            merged.repartition(num_partitions, *batch_keys), batch_keys, "made_from"
        )
        max_group_size = math.ceil(max_group_size / _FAN_IN)
        num_polygons = num_polygons // _FAN_IN
    unmerged = shapes.join(large_groups.for_join, list(keys), "left_anti")
    return unmerged.select(*columns).union(merged.select(*columns))


def union_by(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``wkb``, bounding box and ``area`` of each group's union. Keys must be non-null."""
    return _union_polygons(tree_reduce_polygons(shapes, keys), keys)


def _concat_disjoint_polygons(polygons: DataFrame) -> DataFrame:
    """Return the total ``area`` and combined ``wkt`` per ``group``. Polygons must be disjoint."""
    polygon_wkt = st_as_text("wkb")
    wkt_parts = polygons.select(
        "group",
        "area",
        polygon_wkt.startswith("MULTI").alias("several"),
        regexp_replace(
            polygon_wkt, r"^MULTIPOLYGON \((.*)\)$|^POLYGON (.*)$", "$1$2"
        ).alias("parts"),
    )
    is_multipolygon = (count("*") > 1) | bool_or("several")
    template = when(is_multipolygon, "MULTIPOLYGON (%s)").otherwise("POLYGON %s")
    wkt = printf(template, array_join(sort_array(collect_list("parts")), ","))
    return wkt_parts.groupBy("group").agg(F.sum("area").alias("area"), wkt.alias("wkt"))


def dissolve(shapes: DataFrame, keys: Sequence[str], id_column: str) -> DataFrame:
    """Union each group into one row with its ``members`` count, ``area``, bounding box and ``wkt``.

    Null keys also form groups. Each connected component is unioned separately, so only the
    output WKT is ever collected for an entire group.
    """
    keyed_shapes = shapes.select(
        struct(*keys).alias("group"), col(id_column).alias("node"), "wkb", *BBOX_COLUMNS
    )
    nodes = collapse_duplicates(keyed_shapes, ["group"], "node")
    edges = spatial_join(
        nodes, nodes, on=["group"], where=is_canonical_pair("node"), statistics=False
    )
    members = nodes.join(
        connected_components(edges, ["group", "minx_a"]), "node", "left"
    )
    members = materialize(members.withColumn("patch", coalesce("component", "node")))

    unions = _concat_disjoint_polygons(union_by(members, ["patch", "group"]))
    member_count = F.sum("copies").alias("members")
    group_stats = members.groupBy("group").agg(member_count, *Box.of().extent().named())
    return group_stats.join(unions, "group").select(
        "group.*", "members", "area", *BBOX_COLUMNS, "wkt"
    )
