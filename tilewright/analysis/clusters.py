"""Cluster nuclei by running exact DBSCAN on their bounding box centres.

Site pairs in dense grid cells are never enumerated: all sites in such a cell are connected
core points, so a single edge to a neighbouring cell is enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from tilewright.analysis.sites import (
    DenseCells,
    boxes_within,
    centre_sites,
    split_dense_sites,
)
from tilewright.frames import add_column_suffix
from tilewright.functions.boxes import Box
from tilewright.operators.graphs import connected_components
from tilewright.operators.group_join import with_group_values
from tilewright.workspace import prepare_lookup, materialize

# Cell size as a fraction of the radius, small enough that any two sites in a cell are neighbours.
_CELL_SIZE_RATIO = 0.7
_EDGE_COLUMNS = ["case_id", "minx_a", "node_a", "node_b"]
_NEIGHBOUR_COLUMNS = [*_EDGE_COLUMNS, "miny_a", "copies_a", "copies_b"]


def _dense_cell_edges(dense: DenseCells, radius: float) -> DataFrame:
    """Build edges from each site to its cell's leader, and between leaders of connected cells.

    Two cells are connected if a site in one is within ``radius`` of its nearest site in the other.
    """
    site_cell_pairs = boxes_within(dense.sites, dense.cells, radius).filter(
        "leader_a < leader_b"
    )
    probe_id = struct("node_a", "leader_b", "leader_a", "case_id").alias("id_a")
    probes = site_cell_pairs.select(
        col("leader_b").alias("leader"), probe_id, *Box.of("_a")
    )
    inter_cell_edges = (
        dense.nearest_search("leader")
        .candidates(probes, radius)
        .filter(col("box_gap") <= radius)
        .groupBy("id_a.case_id", "id_a.leader_a", "leader")
        .agg(F.min("minx_a"))
        .toDF("case_id", "node_a", "node_b", "minx_a")
    )
    intra_cell_edges = dense.sites.select("case_id", "minx", "node", "leader").toDF(
        *_EDGE_COLUMNS
    )
    return intra_cell_edges.unionByName(inter_cell_edges)


def _weighted_self_pairs(dense: DenseCells) -> DataFrame:
    """Return one self-pair per dense site, weighted by the number of sites in its cell."""
    self_columns = {"node_b": col("node_a"), "copies_b": col("sites_a")}
    return (
        add_column_suffix(dense.sites, "_a", ["case_id"])
        .withColumns(self_columns)
        .select(*_NEIGHBOUR_COLUMNS)
    )


def dbscan(objects: DataFrame, radius: float, min_neighbours: int) -> DataFrame:
    """Assign each object a ``member_type`` (core, border or noise) and a ``cluster_id``.

    A cluster's id is its smallest core ``line_id``. Border objects take the lowest cluster id
    within ``radius``, so the result is independent of processing order.
    """
    if not radius > 0:
        raise ValueError("the radius must be positive")
    sites = centre_sites(objects)
    sparse, dense = split_dense_sites(sites, radius * _CELL_SIZE_RATIO, min_neighbours)
    neighbour_pairs = materialize(
        boxes_within(sparse, sites, radius).select(*_NEIGHBOUR_COLUMNS)
    )
    if dense:
        neighbour_pairs = neighbour_pairs.unionByName(_weighted_self_pairs(dense))
    neighbour_counts = neighbour_pairs.groupBy("node_a").agg(
        F.sum("copies_b").alias("neighbours")
    )
    core_sites = prepare_lookup(
        neighbour_counts.filter(col("neighbours") >= min_neighbours).select("node_a")
    )

    # Every site is its own neighbour, so an isolated core site still gets a component.
    edges = (
        neighbour_pairs.join(core_sites, "node_a")
        .join(core_sites.toDF("node_b"), "node_b")
        .select(*_EDGE_COLUMNS)
    )
    if dense:
        edges = edges.unionByName(_dense_cell_edges(dense, radius))
    else:
        edges = edges.filter("node_a <= node_b")
    clusters = connected_components(edges, ["case_id", "minx_a"])
    assignments = (
        neighbour_pairs.join(clusters.toDF("node_b", "component"), "node_b")
        .groupBy(
            "case_id", col("minx_a").alias("x"), col("miny_a").alias("y"), "copies_a"
        )
        .agg(
            F.min("component").alias("cluster_id"),
            expr("bool_or(node_a = node_b) AS core"),
        )
    )

    x, y = Box.of().centre
    centres = objects.select("line_id", "case_id", x.alias("x"), y.alias("y"))
    member_type = (
        when(col("core"), "core").when(~col("core"), "border").otherwise("noise")
    )
    return with_group_values(
        centres, assignments, ["case_id", "x", "y"], "copies_a"
    ).select("line_id", "case_id", member_type.alias("member_type"), "cluster_id")
