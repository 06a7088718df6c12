"""Occupancy and load-balance metrics for tilings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    monotonically_increasing_id,
    stddev_pop,
)

from tilewright.frames import union_all
from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.operators.box_join import box_join
from tilewright.operators.grids import Grid, heatmap_grid
from tilewright.operators.heatmap import on_all_tiles, side_count_aggregates
from tilewright.operators.pairwise import DATASET_PAIR_KEYS, DatasetPairs
from tilewright.operators.tilings import validate_method, make_tiling
from tilewright.session import run_concurrently
from tilewright.workspace import prepare_lookup, materialize


def tile_occupancy(datasets: DatasetPairs, grid: Grid) -> DataFrame:
    """Return each tile's per-side and ``straddling`` object counts, and load relative to the mean."""
    assignments = grid.place(datasets.members(datasets.objects), Box.of())
    straddling = count_if(col("tiles_met") > 1).alias("straddling")
    counts = assignments.groupBy(*grid.keys, "tile_id").agg(
        *side_count_aggregates(lit(1)), straddling
    )
    tiles = materialize(on_all_tiles(grid, counts))
    load = col("objects_a") + col("objects_b")
    means = prepare_lookup(tiles.groupBy(*grid.keys).agg(avg(load).alias("mean")))
    return (
        tiles.join(means, grid.keys)
        .withColumn("load_ratio", load / col("mean"))
        .drop("mean")
    )


def map_occupancy(datasets: DatasetPairs, grid_size: int) -> DataFrame:
    """Count each heat map's objects per side, total ``tiles`` and ``occupied_tiles``."""
    grid = heatmap_grid(datasets.frames, DATASET_PAIR_KEYS, grid_size)
    tile_count = lit(grid_size**2).cast("long").alias("tiles")
    return (
        grid.place(datasets.members(datasets.objects), Box.of())
        .groupBy(*DATASET_PAIR_KEYS)
        .agg(count_distinct("tile_id").alias("occupied_tiles"))
        .join(datasets.frames.for_join, DATASET_PAIR_KEYS)
        .select(
            *DATASET_PAIR_KEYS, "objects_a", "objects_b", tile_count, "occupied_tiles"
        )
    )


def compare_tilings(
    objects: DataFrame, methods: Sequence[str], tile_size: int
) -> DataFrame:
    """Return the tile count, load statistics and replication factor per case and tiling method."""

    def build_tiles(method: str) -> DataFrame:
        tiles = make_tiling(method, objects, ["case_id"], tile_size, "line_id").tiles()
        return tiles.select(
            "case_id", lit(method).alias("tiling_method"), *BBOX_COLUMNS
        )

    methods = [validate_method(method) for method in methods]
    tiles = union_all(run_concurrently(objects.sparkSession, build_tiles, methods))
    tiles = materialize(tiles.withColumn("tile", monotonically_increasing_id()))
    assignments = box_join(
        objects.select("case_id", "line_id", *BBOX_COLUMNS), tiles, ["case_id"]
    )
    loads = assignments.groupBy(col("tile_b").alias("tile")).agg(
        count("*").alias("load")
    )
    tiling_keys = ["case_id", "tiling_method"]
    load_stats = (
        tiles.join(loads, "tile", "left")
        .fillna(0, ["load"])
        .groupBy(*tiling_keys)
        .agg(
            count("*").alias("tiles"),
            F.sum("load").alias("placements"),
            F.max("load").alias("max_load"),
            stddev_pop("load").alias("load_stddev"),
        )
    )
    replication = (col("placements") / col("count")).alias("replication")
    return load_stats.join(objects.groupBy("case_id").count(), "case_id").select(
        *tiling_keys, "tiles", "placements", "max_load", replication, "load_stddev"
    )
