"""Connected components of outlines that belong to the same nucleus or clump."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, struct

from tilewright.functions.boxes import Box
from tilewright.operators.box_join import box_join
from tilewright.operators.copies import find_duplicates
from tilewright.operators.extents import compute_extents
from tilewright.operators.graphs import connected_components
from tilewright.operators.group_join import with_group_values
from tilewright.operators.piles import split_dense_clusters, spot
from tilewright.operators.spatial_join import is_canonical_pair, spatial_join
from tilewright.workspace import prepare_lookup, materialize

_CASE_KEYS = ["case_id"]
_LOCALITY_KEYS = ["case_id", "minx_a"]


def _cross_component_join_sides(
    remainder: DataFrame, components: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a join on ``group`` that only pairs shapes from different components.

    A group holds the shapes in the same dense cluster and component. Each left shape is replicated
    for every group with a higher component ID whose bounding box intersects its own.
    """
    group_key = struct(
        spot(_CASE_KEYS), coalesce("component", "node").alias("component")
    )
    rows = materialize(
        remainder.join(components, "node", "left").withColumn("group", group_key)
    )
    extents = materialize(compute_extents(rows, [*_CASE_KEYS, "group"]))
    pairs = box_join(extents, extents, _CASE_KEYS).filter(
        "group_a.component < group_b.component"
    )
    pairs = pairs.select(col("group_a").alias("group"), "group_b", *Box.of("_b"))
    replicated = rows.join(prepare_lookup(pairs), "group").filter(
        Box.of().meets(Box.of("_b"))
    )
    return replicated.withColumn("group", col("group_b")).select(rows.columns), rows


def _find_components(
    nodes: DataFrame, is_edge: Column, statistics: bool, possible: Column
) -> DataFrame:
    """Link dense clusters via their representatives, then compare the rest across components."""

    def find_edges(
        left: DataFrame, right: DataFrame, on: list[str], where=possible
    ) -> DataFrame:
        pairs = spatial_join(left, right, on=on, where=where, statistics=statistics)
        return pairs.filter(is_edge).select("node_a", "node_b", *_LOCALITY_KEYS)

    representatives, remainder, _ = split_dense_clusters(nodes, _CASE_KEYS, "node")
    edges = find_edges(
        representatives,
        representatives,
        _CASE_KEYS,
        where=is_canonical_pair("node") & possible,
    )
    if remainder is not None:
        edges = materialize(
            edges.union(find_edges(remainder, representatives, _CASE_KEYS))
        )
        sides = _cross_component_join_sides(
            remainder, connected_components(edges, _LOCALITY_KEYS)
        )
        edges = edges.union(find_edges(*sides, [*_CASE_KEYS, "group"]))
    return connected_components(edges, _LOCALITY_KEYS)


def with_components(
    objects: DataFrame,
    is_edge: Column,
    statistics: bool,
    possible: Column | None = None,
) -> DataFrame:
    """Add ``component_id``, the smallest ``line_id`` in each object's connected component.

    ``is_edge`` is a symmetric predicate on the ``spatial_join`` output that must hold for identical
    shapes. ``possible`` is a prefilter on bounding boxes and areas that must hold for every edge;
    pairs that fail it are not compared.
    """
    duplicates = find_duplicates(objects, _CASE_KEYS, "line_id")
    nodes = duplicates.originals.withColumnRenamed("line_id", "node")
    possible = lit(True) if possible is None else possible
    components = _find_components(nodes, is_edge, statistics, possible)
    members = duplicates.share(components.withColumnRenamed("node", "copy_of"))
    component_id = coalesce("component", "copy_of").alias("component_id")
    return members.select(*objects.columns, component_id)


def overlap_groups(objects: DataFrame) -> DataFrame:
    """Return each object's component in the overlap graph, with its size and ``algos`` count."""
    members = with_components(objects, col("interiors_meet"), statistics=False)
    members = materialize(members.select("line_id", "case_id", "component_id", "algo"))
    sizes = members.groupBy("component_id").agg(
        count("*").alias("component_size"), count_distinct("algo").alias("algos")
    )
    members_with_sizes = with_group_values(
        members, sizes, ["component_id"], "component_size"
    )
    return members_with_sizes.select("line_id", "case_id", *sizes.columns)
