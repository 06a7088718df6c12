"""Build approximately balanced tiles from quantile sketches, without sorting the shapes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    floor,
    get,
    lit,
    log,
    percentile_approx,
    rint,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from tilewright.frames import array_literal, union_all
from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.operators.extents import compute_extents
from tilewright.operators.grids import explode_tile_sizes
from tilewright.workspace import SizedDataFrame, sized, materialize_with_stats

# Quantiles computed per bucket; limits boundary error to a few per cent of a bucket's rows.
_QUANTILES_PER_DIVISION = 32
# Groups share a pass only if their bucket counts differ by less than this factor.
_SIMILAR_DIVISIONS = 16.0


def _bucket_boundaries(low: Column, high: Column) -> Column:
    """Return the bucket boundaries along one axis, evenly spaced if there are no quantiles."""
    num_buckets = col("divisions")

    def get_boundary(k: Column) -> Column:
        quantile = get(
            "quantiles", rint(k / num_buckets * (size("quantiles") - 1)).cast("int")
        )
        inner_boundary = coalesce(quantile, low + (high - low) * k / num_buckets)
        return when(k == 0, low).when(k == num_buckets, high).otherwise(inner_boundary)

    return transform(sequence(lit(0), num_buckets), get_boundary)


class _AxisBucketizer:
    """Splits cells into buckets along one axis and stores the bucket index in a new column."""

    def __init__(self, axis: str, column: str, cell_keys: list[str], max_buckets: int):
        self.axis = axis
        self.column = column
        self.cell = cell_keys
        self.most_divisions = max_buckets

    def _with_edges(self, cells: DataFrame, centres: DataFrame) -> SizedDataFrame:
        steps = _QUANTILES_PER_DIVISION * self.most_divisions
        probabilities = array_literal(
            (step / steps for step in range(steps + 1)), "double"
        )
        quantiles = percentile_approx(self.axis, probabilities, 2 * steps).alias(
            "quantiles"
        )
        cell_quantiles = cells.join(
            centres.groupBy(*self.cell).agg(quantiles), self.cell, "left"
        )
        edges = _bucket_boundaries(col(f"min{self.axis}"), col(f"max{self.axis}"))
        return sized(cell_quantiles.withColumn("edges", edges).drop("quantiles"))

    def _divided_cells(self, splits: SizedDataFrame) -> DataFrame:
        bucket_index = col(self.column)
        return (
            splits.frame.withColumn(
                self.column, explode(expr("sequence(0, divisions - 1)"))
            )
            .withColumn(f"min{self.axis}", get("edges", bucket_index))
            .withColumn(f"max{self.axis}", get("edges", bucket_index + 1))
            .drop("edges")
        )

    def _numbered_centres(
        self, splits: SizedDataFrame, centres: DataFrame
    ) -> DataFrame:
        """Assign each centre to a bucket using binary search."""
        centres = centres.join(splits.for_join.select(*self.cell, "edges"), self.cell)
        centres = centres.withColumn(self.column, lit(0))
        for bit in reversed(range(self.most_divisions.bit_length())):
            candidate = col(self.column) + (1 << bit)
            can_advance = (candidate < size("edges") - 1) & (
                get("edges", candidate) <= col(self.axis)
            )
            bucket_index = when(can_advance, candidate).otherwise(col(self.column))
            centres = centres.withColumn(self.column, bucket_index)
        return centres.drop("edges")

    def apply(
        self, cells: DataFrame, centres: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return one row per bucket of each cell, and the centres with their bucket index."""
        splits = self._with_edges(cells, centres)
        return self._divided_cells(splits), self._numbered_centres(splits, centres)


def _tiles(
    extents: DataFrame, centres: DataFrame, tiling_keys: list[str], max_buckets: int
) -> DataFrame:
    slabs, centres = _AxisBucketizer("x", "slab", tiling_keys, max_buckets).apply(
        extents, centres
    )
    tiles, centres = _AxisBucketizer(
        "y", "run", [*tiling_keys, "slab"], max_buckets
    ).apply(slabs, centres)
    join_keys = [*tiling_keys, "slab", "run"]
    counts = centres.groupBy(*join_keys).agg(count("*").alias("objects"))
    tile_id = col("slab").cast("long") * col("divisions") + col("run") + 1
    tiles_with_counts = tiles.join(counts, join_keys, "left").fillna(0, ["objects"])
    return tiles_with_counts.select(
        *tiling_keys, tile_id.alias("tile_id"), *BBOX_COLUMNS, "objects"
    )


def quantile_tiles(
    shapes: DataFrame, keys: Sequence[str], tile_sizes: Sequence[int]
) -> DataFrame:
    """Cover each group's extent with S by S non-overlapping tiles; S is about sqrt(tiles needed).

    Lower tile bounds are inclusive and upper bounds are exclusive.
    """
    tiling_keys = [*keys, "tile_size"]
    x, y = Box.of().centre
    centres = explode_tile_sizes(
        shapes.select(*keys, x.alias("x"), y.alias("y")), tile_sizes
    )
    num_buckets = ceil(sqrt(col("objects") / col("tile_size"))).cast("int")
    extents = explode_tile_sizes(compute_extents(shapes, keys), tile_sizes).withColumn(
        "divisions", num_buckets
    )

    # Sketch size is fixed per pass, so very large groups must not share a pass with small ones.
    size_class = floor(log(_SIMILAR_DIVISIONS, "divisions"))
    sizes = collect_set(struct(size_class, "divisions"))
    extents, stats = materialize_with_stats(extents.drop("objects"), sizes=sizes)
    max_buckets_by_class = dict(sorted(stats["sizes"])) or {0: 1}
    pass_results = []
    for class_id, max_buckets in max_buckets_by_class.items():
        members = centres
        if len(max_buckets_by_class) > 1:
            members = centres.join(
                extents.for_join.filter(size_class == class_id),
                tiling_keys,
                "left_semi",
            )
        pass_results.append(
            _tiles(
                extents.frame.filter(size_class == class_id),
                members,
                tiling_keys,
                max_buckets,
            )
        )
    return union_all(pass_results)
