"""Heat maps of per-tile agreement between two sets of polygons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tilewright.functions.boxes import Box
from tilewright.functions.scores import dice, weighted_mean
from tilewright.operators.coverage import compare_coverage
from tilewright.operators.grids import Grid, Tiling, heatmap_grid, integer_grid
from tilewright.operators.pairwise import DATASET_PAIR_KEYS, DatasetPairs
from tilewright.workspace import sized

METRICS = ("jaccard", "dice", "tile_dice")
# Default number of tiles per axis.
GRID_SIZE = 32


def validate_metric(metric: str) -> str:
    """Return the lowercase metric name, raising ``ValueError`` if it is unknown."""
    if metric.lower() not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; choose from {', '.join(METRICS)}")
    return metric.lower()


def on_all_tiles(tiling: Tiling, values: DataFrame) -> DataFrame:
    """Return every tile with its bounding box and ``values``, filling missing values with 0."""
    tile_keys = [*tiling.keys, tiling.label]
    value_columns = [name for name in values.columns if name not in tile_keys]
    return tiling.tiles().join(values, tile_keys, "left").fillna(0, value_columns)


def side_count_aggregates(weight: Column, prefix: str = "objects") -> list[Column]:
    """Return aggregate expressions that sum ``weight`` for each side of a dataset pair."""

    def sum_side(suffix: str) -> Column:
        on_side = col("algo") == col("algo" + suffix)
        return F.sum(when(on_side, weight).otherwise(0)).alias(prefix + suffix)

    return [sum_side("_a"), sum_side("_b")]


def mean_overlap_map(
    pairs: DataFrame, tiling: Tiling, score_column: str = "jaccard"
) -> DataFrame:
    """Compute each tile's weighted pair count (``pairs``) and mean score (``statistic``).

    A pair counts towards every tile that both its bounding boxes intersect. Pairs are matched on
    the join's own cells rather than on tiles, so a tile may contain any number of objects.
    """
    keys = [key for key in tiling.keys if key in pairs.columns]
    intersections = pairs.select(
        *keys, "weight", score_column, *Box.of("_a").common(Box.of("_b")).named()
    )
    scores = (
        tiling.place(intersections, Box.of())
        .groupBy(*tiling.keys, tiling.label)
        .agg(
            F.sum("weight").alias("pairs"),
            weighted_mean(score_column).alias("statistic"),
        )
    )
    return on_all_tiles(tiling, scores)


def tile_dice_map(datasets: DatasetPairs, grid: Grid) -> DataFrame:
    """Compute per-tile object counts for both sides and the Dice score of their unclipped unions.

    A first pass counts bounding boxes, so geometries are only shuffled for tiles with objects on
    both sides. All other tiles score 0.
    """
    tile_keys = [*grid.keys, grid.label]
    tiled = grid.place(
        datasets.members(datasets.copies.originals), Box.of(), with_bounds=True
    )
    counts = tiled.groupBy(*tile_keys).agg(
        *side_count_aggregates(col("copies")), count("*").alias("shapes")
    )
    counts = sized(counts)
    shared_tiles = counts.for_join.filter("objects_a > 0 AND objects_b > 0").select(
        *tile_keys, "shapes"
    )
    areas = compare_coverage(
        tiled.join(shared_tiles, tile_keys),
        tile_keys,
        col("algo") == col("algo_a"),
        focus=Box.of("_tile"),
        group_size=col("shapes"),
    )
    score = dice(col("shared_area"), col("area_a"), col("area_b")).alias("statistic")
    scored = counts.frame.drop("shapes").join(
        areas.select(*tile_keys, score), tile_keys, "left"
    )
    return on_all_tiles(grid, scored)


def build_heatmaps(
    datasets: DatasetPairs,
    metric: str = "jaccard",
    grid_size: int = GRID_SIZE,
    predicate: str = "intersects",
    whole_pixels: bool = False,
) -> DataFrame:
    """Build a ``grid_size`` by ``grid_size`` heat map for each dataset pair.

    ``jaccard`` and ``dice`` average over the object pairs that satisfy the predicate;
    ``tile_dice`` compares the total coverage of each side. ``whole_pixels`` selects the legacy
    ``integer_grid``, which has a few more tiles and does not support all datasets.
    """
    metric = validate_metric(metric)
    make_grid = integer_grid if whole_pixels else heatmap_grid
    grid = make_grid(datasets.frames, DATASET_PAIR_KEYS, grid_size)
    if metric == "tile_dice":
        return tile_dice_map(datasets, grid)
    return mean_overlap_map(datasets.weighted_join(predicate), grid, metric)
