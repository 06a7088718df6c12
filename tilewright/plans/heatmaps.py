"""Queries that build agreement and density heatmaps for each slide."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tilewright.analysis import maps
from tilewright.jobs.edits import (
    refresh_maps,
    write_heatmaps_from_lines,
    to_merge_target,
)
from tilewright.jobs.heatmaps import HeatmapSettings, run_heatmap_job, run_heatmaps
from tilewright.jobs.inputs import WkbTableSource
from tilewright.jobs.prepare import export_polygon_files
from tilewright.operators.grids import TileTable, fits_integer_grid
from tilewright.operators.heatmap import GRID_SIZE, build_heatmaps, mean_overlap_map
from tilewright.operators.pairwise import DatasetPairs, weighted_pairs
from tilewright.operators.tilings import quadtree_tiles
from tilewright.plans import BASIN, EDGE_V1, EDGE_V2
from tilewright.sinks.heatmap_store import HeatmapStore
from tilewright.sinks.partitioned import store_and_read, store_table
from tilewright.sources.tables import Tables
from tilewright.workspace import materialize, scratch_folder, sized

log = logging.getLogger(__name__)


def _load_edge_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return weighted_pairs(Tables(spark, folder).objects(EDGE_V1, EDGE_V2), EDGE_V1)


def heatmap_binary(spark: SparkSession, folder: str) -> DataFrame:
    """Write Jaccard heatmaps for polygons stored as WKB."""
    records = Tables(spark, folder).spread("wkb_objects")
    output_dir = scratch_folder(spark, "results")
    store_path = run_heatmaps(
        WkbTableSource(records, "record_id"), output_dir, occupancy=True
    )
    return HeatmapStore(spark, store_path).tiles()


def documents_to_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Export documents as polygon files, then write heatmaps comparing their executions."""
    tables = Tables(spark, folder)
    export_dir = scratch_folder(spark, "exported")
    export_polygon_files(
        tables.spread("segmentation_docs"), tables.read("slide_images"), export_dir
    )
    store_path = run_heatmap_job(spark, export_dir, scratch_folder(spark, "results"))
    return HeatmapStore(spark, store_path).tiles()


def refresh_heatmaps(spark: SparkSession, folder: str) -> DataFrame:
    """Write edge v1/v2 heatmaps, then incrementally refresh the slides affected by edits."""
    tables = Tables(spark, folder)
    settings = HeatmapSettings((EDGE_V1, EDGE_V2))
    store = HeatmapStore(spark, scratch_folder(spark, "results"))
    lines = to_merge_target(tables.spread("polygon_lines"))
    write_heatmaps_from_lines(store, lines, settings)
    refresh_maps(store, lines, tables.read("polygon_edits"), settings)
    return store.tiles().drop("algo_a", "algo_b")


def heatmap_integer_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Build edge v1/v2 heatmaps on the integer pixel grid used by previously published results."""
    datasets = DatasetPairs(Tables(spark, folder).objects(EDGE_V1, EDGE_V2))
    uncovered_cases = sized(datasets.frames.frame.filter(~fits_integer_grid(GRID_SIZE)))
    if uncovered_cases.rows:
        report_dir = scratch_folder(spark, "uncovered-cases")
        store_table(uncovered_cases.frame, report_dir)
        log.warning(
            "the whole-pixel grid cannot cover %d cases; see %s",
            uncovered_cases.rows,
            report_dir,
        )
    return build_heatmaps(datasets, whole_pixels=True).drop("algo_a", "algo_b")


def heatmap_adaptive_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build edge v1/v2 heatmaps on quadtree tiles, which are finer where nuclei are dense."""
    objects = Tables(spark, folder).objects()
    datasets = DatasetPairs(objects.filter(objects.algo.isin(EDGE_V1, EDGE_V2)))
    case_objects = objects.join(datasets.frames.for_join, "case_id", "left_semi")
    tiles = materialize(quadtree_tiles(case_objects, ["case_id"], tile_sizes=[32]))
    pairs = weighted_pairs(datasets.objects, EDGE_V1)
    return mean_overlap_map(pairs, TileTable(tiles, ["case_id"], "tile_path"))


def worst_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten lowest-scoring tiles of each Jaccard heatmap for pathologist review."""
    datasets = DatasetPairs(Tables(spark, folder).objects())
    return maps.least_agreeing_tiles(build_heatmaps(datasets), count=10)


def heatmap_version_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the per-tile change in agreement with the baseline from edge v1 to v2."""
    objects = Tables(spark, folder).objects(BASIN, EDGE_V1, EDGE_V2)
    return maps.version_change(objects, BASIN, EDGE_V1, EDGE_V2, side=256)


def heatmap_pyramid(spark: SparkSession, folder: str) -> DataFrame:
    """Write a tile pyramid of edge v1/v2 agreement for a viewer's eleven zoom levels."""
    pyramid = maps.agreement_pyramid(
        _load_edge_pairs(spark, folder), side=128, levels=11
    )
    partition_cols = ["case_id", "zoom_level"]
    return store_and_read(
        pyramid, scratch_folder(spark, "pyramid"), partition_cols, order=maps.TILE_KEYS
    )


def disagreement_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Merge adjacent tiles with low edge v1/v2 agreement into zones."""
    return maps.low_agreement_zones(
        _load_edge_pairs(spark, folder), side=64, threshold=0.5
    )


def density_map(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each dataset's object count and area per 256-pixel tile."""
    return maps.object_density(Tables(spark, folder).objects(), side=256)


def approx_tile_dice(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the Dice coefficient between edge v1 and v2 per 512-pixel tile."""
    datasets = DatasetPairs.unjoined(Tables(spark, folder).objects(EDGE_V1, EDGE_V2))
    return maps.coverage_preview(datasets, side=512, scan_step=2.0).drop(
        "algo_a", "algo_b"
    )
