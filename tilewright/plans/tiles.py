"""Queries that partition slides into tiles and measure the resulting load balance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tilewright.analysis import tile_loads
from tilewright.analysis.join_size import estimate_candidates
from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.operators import tilings
from tilewright.operators.grids import fixed_grid
from tilewright.operators.heatmap import GRID_SIZE
from tilewright.operators.pairwise import DatasetPairs
from tilewright.plans import EDGE_V1, EDGE_V2
from tilewright.sinks.partitioned import store_and_read
from tilewright.sources.tables import Tables
from tilewright.workspace import scratch_folder

TILE_SIZES = (512, 32)
_CASE_KEYS = ["case_id"]


def fixed_grid_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build uniform grids over edge v1 and v2, targeting 512 and 32 objects per tile."""
    datasets = DatasetPairs.unjoined(
        Tables(spark, folder).parsed_objects(EDGE_V1, EDGE_V2)
    )
    tiles = fixed_grid(datasets.frames, _CASE_KEYS, TILE_SIZES).tiles()
    return tiles.withColumn("wkt", Box.of().as_wkt())


def tile_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Assign edge v1 and v2 polygons to grid tiles by bounding box and write the assignments."""
    datasets = DatasetPairs.unjoined(Tables(spark, folder).objects(EDGE_V1, EDGE_V2))
    assignments = fixed_grid(datasets.frames, _CASE_KEYS, TILE_SIZES).place(
        datasets.objects, Box.of()
    )
    set_number = when(col("algo") == EDGE_V1, 1).otherwise(2).alias("set_number")
    copies = col("tiles_met").alias("copies")
    tile_keys = ["tile_size", "tile_id"]
    output_df = assignments.select(
        "case_id", "line_id", *tile_keys, set_number, copies, "wkb", *BBOX_COLUMNS
    )
    stored_df = store_and_read(
        output_df, scratch_folder(spark, "placed"), _CASE_KEYS, order=tile_keys
    )
    return stored_df.drop("wkb", *BBOX_COLUMNS)


def tile_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the skew of edge v1 and v2 objects across uniform grid tiles."""
    datasets = DatasetPairs.unjoined(Tables(spark, folder).boxes(EDGE_V1, EDGE_V2))
    grid = fixed_grid(datasets.frames, _CASE_KEYS, TILE_SIZES)
    return tile_loads.tile_occupancy(datasets, grid).drop(*BBOX_COLUMNS)


def heatmap_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Count the non-empty tiles of each heatmap to check whether its grid is appropriate."""
    datasets = DatasetPairs.unjoined(Tables(spark, folder).boxes())
    return tile_loads.map_occupancy(datasets, GRID_SIZE)


def strip_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Partition each slide into vertical strips with equal object counts."""
    return tilings.strip_tiles(
        Tables(spark, folder).boxes(), _CASE_KEYS, TILE_SIZES, "line_id"
    )


def sort_tile_recursive_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Partition each slide into compact, balanced tiles using Sort-Tile-Recursive (STR)."""
    boxes = Tables(spark, folder).boxes()
    return tilings.sort_tile_recursive_tiles(boxes, _CASE_KEYS, TILE_SIZES, "line_id")


def hilbert_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Partition each slide into balanced tiles along the Hilbert curve."""
    return tilings.hilbert_tiles(
        Tables(spark, folder).boxes(), _CASE_KEYS, TILE_SIZES, "line_id"
    )


def quadtree_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively split each slide into quadrants until every tile is within capacity."""
    return tilings.quadtree_tiles(Tables(spark, folder).boxes(), _CASE_KEYS, TILE_SIZES)


def binary_space_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively split each slide at the median until every tile is within capacity."""
    return tilings.binary_space_tiles(
        Tables(spark, folder).boxes(), _CASE_KEYS, TILE_SIZES, "line_id"
    )


def approx_balanced_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Partition each slide into approximately balanced tiles using quantiles to avoid a sort."""
    return tilings.quantile_tiles(
        Tables(spark, folder).boxes(), _CASE_KEYS, [512]
    ).drop("tile_size")


def tiling_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare six tiling methods on each slide by load balance and object replication."""
    methods = (
        "fixed_grid strip sort_tile_recursive hilbert quadtree binary_space".split()
    )
    return tile_loads.compare_tilings(
        Tables(spark, folder).boxes(), methods, tile_size=512
    )


def estimate_join_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the candidate pair count of each join for capacity planning."""
    return estimate_candidates(Tables(spark, folder).parsed_objects())
