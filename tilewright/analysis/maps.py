"""Aggregations over tiles of a fixed pixel size, and ranking of heat map tiles for review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from tilewright.functions.batch import fields
from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.functions.predicates import st_relate_box
from tilewright.functions.scores import SCORE_DECIMALS, round_score, dice, weighted_mean
from tilewright.operators.box_join import box_join
from tilewright.operators.cells import (
    cell_box,
    point_to_cell,
    explode_to_cells,
    explode_axis,
)
from tilewright.operators.coverage import compare_coverage
from tilewright.operators.graphs import connected_components
from tilewright.operators.pairwise import (
    DATASET_KEYS,
    DATASET_PAIR_KEYS,
    DatasetPairs,
    weighted_pairs,
)
from tilewright.session import core_count
from tilewright.workspace import materialize

TILE_KEYS = ["tile_x", "tile_y"]
_TILES_PER_TASK = 4096


def _corner_tile(side: float) -> list[Column]:
    """Assign each pair to the tile containing the minimum corner of its boxes' intersection."""
    intersection = Box.of("_a").common(Box.of("_b"))
    return point_to_cell(intersection.minx, intersection.miny, side, TILE_KEYS)


def agreement_tiles(pairs: DataFrame, side: float) -> DataFrame:
    """Aggregate weighted pairs into a ``pairs`` count and ``mean_jaccard`` per case and tile."""
    tile_aggs = F.sum("weight").alias("pairs"), weighted_mean("jaccard").alias(
        "mean_jaccard"
    )
    return pairs.groupBy("case_id", *_corner_tile(side)).agg(*tile_aggs)


def pooled_agreement() -> list[Column]:
    """Return aggregates that roll up ``agreement_tiles`` rows, weighting every pair equally."""
    mean = weighted_mean("mean_jaccard", "pairs")
    return [F.sum("pairs").alias("pairs"), mean.alias("mean_jaccard")]


def agreement_pyramid(pairs: DataFrame, side: float, levels: int) -> DataFrame:
    """Compute ``agreement_tiles`` per ``zoom_level``, doubling the tile size from level 0 upwards.

    Pairs are aggregated once, and the coarser levels are rolled up from the finest tiles.
    """
    level = explode(lit(list(range(levels))))
    parent_keys = (
        expr(f"shiftright({name}, zoom_level)").alias(name) for name in TILE_KEYS
    )
    base_tiles = agreement_tiles(pairs, side).withColumn("zoom_level", level)
    return base_tiles.groupBy("case_id", "zoom_level", *parent_keys).agg(
        *pooled_agreement()
    )


def version_change(
    objects: DataFrame, baseline: str, old_algo: str, new_algo: str, side: float
) -> DataFrame:
    """Return per-tile baseline agreement of the old and new algorithms, and the difference."""
    old_weight = when(col("algo_b") == old_algo, col("weight"))
    new_weight = when(col("algo_b") == new_algo, col("weight"))
    change = F.round(col("new_jaccard") - col("old_jaccard"), SCORE_DECIMALS)
    return (
        weighted_pairs(
            objects.filter(col("algo").isin(baseline, old_algo, new_algo)), baseline
        )
        .groupBy("case_id", *_corner_tile(side))
        .agg(
            F.sum(old_weight).alias("old_pairs"),
            F.sum(new_weight).alias("new_pairs"),
            weighted_mean("jaccard", old_weight).alias("old_jaccard"),
            weighted_mean("jaccard", new_weight).alias("new_jaccard"),
        )
        .fillna(0, ["old_pairs", "new_pairs"])
        .withColumn("jaccard_change", change)
    )


def _adjacent_tile_edges(tiles: DataFrame) -> DataFrame:
    """Return an edge (``node_a``, ``node_b``) for each pair of tiles sharing a side or corner."""
    forward_neighbours = [
        expr(
            f"struct(try_add(tile_x, {dx}) AS tile_x, try_add(tile_y, {dy}) AS tile_y)"
        )
        for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))
    ]
    left = tiles.select(
        "case_id", inline(array(*forward_neighbours)), col("node").alias("node_a")
    )
    right = tiles.select("case_id", *TILE_KEYS, col("node").alias("node_b"))
    return left.join(right, ["case_id", *TILE_KEYS])


def low_agreement_zones(pairs: DataFrame, side: float, threshold: float) -> DataFrame:
    """Merge adjacent tiles with mean Jaccard below a threshold into zones keyed by first tile."""
    low_tiles = agreement_tiles(pairs, side).filter(
        round_score("mean_jaccard") < threshold
    )
    low_tiles = materialize(low_tiles.withColumn("node", monotonically_increasing_id()))
    components = connected_components(
        _adjacent_tile_edges(low_tiles), ["case_id", "tile_x"]
    )
    return (
        low_tiles.join(components, "node", "left")
        .groupBy("case_id", coalesce("component", "node"))
        .agg(
            F.min(struct(*TILE_KEYS)).alias("first"),
            F.count("*").alias("tiles"),
            *pooled_agreement(),
            *cell_box(side, TILE_KEYS).extent().named(),
        )
        .select("case_id", "first.*", "tiles", "pairs", "mean_jaccard", *BBOX_COLUMNS)
    )


def least_agreeing_tiles(heatmaps: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` lowest-scoring non-empty tiles per heat map, with a ``review_rank``."""
    order = round_score("statistic"), desc("pairs"), "tile_id"
    rank = row_number().over(Window.partitionBy(*DATASET_PAIR_KEYS).orderBy(*order))
    columns = (
        *DATASET_PAIR_KEYS,
        rank.alias("review_rank"),
        *heatmaps.drop(*DATASET_PAIR_KEYS).columns,
    )
    return (
        heatmaps.filter("pairs > 0")
        .select(*columns)
        .filter(col("review_rank") <= count)
    )


def _in_all_its_tiles(objects: DataFrame, side: float) -> DataFrame:
    """Like ``explode_to_cells``, but repartition oversized shapes by tile column to avoid skew."""
    box = Box.of()
    is_oversized = (box.width / side + 1) * (box.height / side + 1) > _TILES_PER_TASK
    tile_columns = explode_axis(
        objects.filter(is_oversized), box.x_range, side, "tile_x"
    )
    tile_columns = tile_columns.repartition(
        core_count(objects.sparkSession), "line_id", "tile_x"
    )
    oversized = explode_axis(tile_columns, box.y_range, side, "tile_y")
    return explode_to_cells(objects.filter(~is_oversized), box, side, TILE_KEYS).union(
        oversized
    )


def object_density(objects: DataFrame, side: float) -> DataFrame:
    """Count the ``objects`` centred in each tile and sum the ``clipped_area``, per dataset."""
    tile_box = cell_box(side, TILE_KEYS)
    x, y = point_to_cell(*Box.of().centre, side)
    contains_centre = (col("tile_x") == x) & (col("tile_y") == y)
    relation = st_relate_box(when(~tile_box.covers(Box.of()), col("wkb")), *tile_box)
    clipped = _in_all_its_tiles(objects, side).select("*", fields(relation))
    tiles = clipped.groupBy(*DATASET_KEYS, *TILE_KEYS).agg(
        count_if(contains_centre).alias("objects"),
        F.sum(coalesce("intersection_area", "area")).alias("clipped_area"),
    )
    return tiles.filter("objects > 0 OR clipped_area > 0")


def coverage_preview(
    datasets: DatasetPairs, side: float, scan_step: float
) -> DataFrame:
    """Estimate covered areas and Dice score per dataset pair and tile containing an object centre.

    Shapes are joined only to these tiles, so empty tiles under a very large shape add no cost.
    """
    group_keys = [*DATASET_PAIR_KEYS, *TILE_KEYS]
    members = datasets.members(datasets.objects).select(
        *DATASET_PAIR_KEYS, "algo", "wkb", *BBOX_COLUMNS
    )
    by_tile = members.groupBy(
        *DATASET_PAIR_KEYS, *point_to_cell(*Box.of().centre, side, TILE_KEYS)
    )
    tiles = materialize(by_tile.agg(F.count("*").alias("objects")))
    shapes = members.withColumn("first", col("algo") == col("algo_a")).drop("algo")
    joined = box_join(
        shapes,
        tiles.select(*group_keys, *cell_box(side, TILE_KEYS).named()),
        DATASET_PAIR_KEYS,
    )
    joined = joined.withColumnsRenamed(
        {"wkb_a": "wkb", **{f"{name}_b": name for name in TILE_KEYS}}
    )
    joined = joined.withColumns(Box.of("_a").common(Box.of("_b")).by_name())
    areas = compare_coverage(joined, group_keys, col("first_a"), scan_step=scan_step)
    scored = areas.withColumn(
        "dice", dice(col("shared_area"), col("area_a"), col("area_b"))
    )
    return tiles.join(scored, group_keys, "left").fillna(0)
