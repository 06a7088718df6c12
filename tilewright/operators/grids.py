"""Tilings for reporting results: regular grids and tables of arbitrary tiles.

Both list their tiles and assign bounding boxes to every intersecting tile, boundaries included.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.operators.box_join import box_join
from tilewright.session import core_count
from tilewright.workspace import SizedDataFrame, materialize, scratch_folder

log = logging.getLogger(__name__)

# Spark's maximum sequence length, which limits the number of tiles per axis.
_MAX_TILES = 2**31 - 16


class _UniformAxis(NamedTuple):
    """An axis of ``tiles`` equal intervals, the first ``divisions`` spanning ``low`` to ``high``."""

    low: Column
    high: Column
    divisions: Column
    tiles: Column

    def _edge(self, index: Column) -> Column:
        coordinate = self.low + index * (self.high - self.low) / self.divisions
        return when(index == self.divisions, self.high).otherwise(coordinate)

    def _in_tiles(self, coordinate: Column) -> Column:
        # Divide last so that a coordinate on a tile edge maps to an exact integer.
        offset = try_divide(
            (coordinate - self.low) * self.divisions, self.high - self.low
        )
        return when(coordinate == self.high, self.divisions).otherwise(offset)

    def bounds(self, index: Column) -> tuple[Column, Column]:
        return self._edge(index), self._edge(index + 1)

    def reached(self, start: Column, stop: Column) -> tuple[Column, Column]:
        return ceil(self._in_tiles(start)) - 1, floor(self._in_tiles(stop))


class _StridedAxis(NamedTuple):
    """An axis of ``tiles`` intervals of equal ``length``, one every ``stride``. They may overlap."""

    low: Column
    stride: Column
    length: Column
    tiles: Column

    def bounds(self, index: Column) -> tuple[Column, Column]:
        start = (self.low + index * self.stride).cast("double")
        return start, start + self.length

    def reached(self, start: Column, stop: Column) -> tuple[Column, Column]:
        first = ceil((start - self.low - self.length) / self.stride)
        return first, floor((stop - self.low) / self.stride)


_Axis = _UniformAxis | _StridedAxis


def _as_columns(axis: _Axis, prefix: str) -> tuple[dict[str, Column], _Axis]:
    """Return the axis fields as named columns, and an equivalent axis that references them."""
    columns = {f"_{prefix}_{name}": value for name, value in axis._asdict().items()}
    return columns, axis._make(map(col, columns))


class Grid:
    """One regular grid per group. ``tile_id`` starts at 1 and increases along y first, then x.

    Tiles are computed arithmetically, so only one row per group is joined to the shapes.
    """

    label = "tile_id"

    def __init__(
        self, frames: SizedDataFrame, keys: Sequence[str], x_axis: _Axis, y_axis: _Axis
    ):
        self.keys = list(keys)
        x_columns, self._x = _as_columns(x_axis, "x")
        y_columns, self._y = _as_columns(y_axis, "y")
        columns = x_columns | y_columns
        layout = frames.frame.withColumns(columns).select(*keys, *columns)
        self._layout = frames._replace(frame=layout)

    def _tile_id(self) -> Column:
        return (col("_column").cast("long") * self._y.tiles + col("_row") + 1).alias(
            "tile_id"
        )

    def _tile_box(self) -> Box:
        minx, maxx = self._x.bounds(col("_column"))
        miny, maxy = self._y.bounds(col("_row"))
        return Box(minx, miny, maxx, maxy)

    def tiles(self) -> DataFrame:
        """Return the keys, ``tile_id`` and bounding box of every tile."""
        layout = self._layout.frame
        return (
            layout.withColumn("_column", explode(sequence(lit(0), self._x.tiles - 1)))
            .repartition(core_count(layout.sparkSession), *self.keys, "_column")
            .withColumn("_row", explode(sequence(lit(0), self._y.tiles - 1)))
            .select(*self.keys, self._tile_id(), *self._tile_box().named())
        )

    def place(self, df: DataFrame, box: Box, with_bounds: bool = False) -> DataFrame:
        """Assign each row to every tile its box intersects, adding ``tile_id`` and ``tiles_met``.

        ``tiles_met`` counts those tiles. Rows are joined on the grid keys present in ``df``, and
        the remaining keys are added. ``with_bounds`` adds the tile bounds, suffixed ``_tile``.
        """
        tile_columns = [self._tile_id(), "tiles_met"]
        if with_bounds:
            tile_columns += self._tile_box().named("_tile")
        left, right = self._x.reached(*box.x_range)
        bottom, top = self._y.reached(*box.y_range)
        index_bounds = {
            "_left": greatest(left, lit(0)),
            "_right": least(right, self._x.tiles - 1),
            "_bottom": greatest(bottom, lit(0)),
            "_top": least(top, self._y.tiles - 1),
        }
        return (
            df.join(
                self._layout.for_join, [key for key in self.keys if key in df.columns]
            )
            .withColumns(index_bounds)
            .withColumn("_column", _explode_range("_left", "_right"))
            .withColumn("_row", _explode_range("_bottom", "_top"))
            .withColumn(
                "tiles_met", expr("(_right - _left + 1) * (_top - _bottom + 1)")
            )
            .select(*dict.fromkeys([*self.keys, *df.columns]), *tile_columns)
        )


def _explode_range(start_column: str, end_column: str) -> Column:
    """Explode an inclusive range into one row per integer. An empty range yields no rows."""
    return explode(
        when(col(start_column) <= col(end_column), sequence(start_column, end_column))
    )


@dataclass(frozen=True)
class TileTable:
    """Tiles of any size and position, stored as keys, a ``label`` column and a bounding box."""

    table: DataFrame
    keys: Sequence[str]
    label: str = "tile_id"

    def tiles(self) -> DataFrame:
        """Return the keys, label and bounding box of every tile."""
        return self.table.select(*self.keys, self.label, *BBOX_COLUMNS)

    def place(self, df: DataFrame, box: Box) -> DataFrame:
        """Assign each row to every intersecting tile and add its label, as in ``Grid.place``."""
        join_keys = [key for key in self.keys if key in df.columns]
        payload_columns = [name for name in df.columns if name not in join_keys]
        tile_columns = [
            name for name in (*self.keys, self.label) if name not in join_keys
        ]
        boxes = df.select(
            *join_keys,
            *box.named(),
            *(col(name).alias(f"_{name}") for name in payload_columns),
        )
        return box_join(materialize(boxes), self.tiles(), join_keys).select(
            *join_keys,
            *(col(f"_{name}_a").alias(name) for name in payload_columns),
            *(col(f"{name}_b").alias(name) for name in tile_columns),
        )


Tiling = Grid | TileTable


def explode_tile_sizes(df: DataFrame, tile_sizes: Sequence[int]) -> DataFrame:
    """Replicate each row once per requested ``tile_size``."""
    if not tile_sizes or min(tile_sizes) < 1:
        raise ValueError("tile sizes must be at least 1")
    return df.withColumn("tile_size", explode(lit(list(tile_sizes))))


def _with_countable_tiles(frames: SizedDataFrame) -> DataFrame:
    """Drop groups too elongated to tile, writing them to a report and logging a warning."""
    box = Box.of()
    aspect_ratio = try_divide(
        greatest(box.width, box.height), least(box.width, box.height)
    )
    within_limit = (
        coalesce(col("objects") * aspect_ratio, lit(0.0)) < float(_MAX_TILES) ** 2
    )
    if not (rejected := frames.frame.filter(~within_limit)).isEmpty():
        report_path = scratch_folder(rejected.sparkSession, "untiled-cases")
        rejected.write.parquet(report_path)
        log.warning(
            "some cases are too extreme for a grid and get no tiles; see %s",
            report_path,
        )
    return frames.frame.filter(within_limit)


def fixed_grid(
    frames: SizedDataFrame, keys: Sequence[str], tile_sizes: Sequence[int]
) -> Grid:
    """Build near-square tiles sized for ``tile_size`` objects each, assuming uniform density.

    ``frames`` has one row per group with its ``objects`` count and bounding box. Groups that span
    billions of tiles because of an outlier coordinate are reported and skipped.
    """
    box = Box.of()
    object_count = col("objects")
    tile_size = col("tile_size")
    long_side = greatest(box.width, box.height)
    short_side = least(box.width, box.height)
    long_axis_tiles = (
        when(long_side == 0, 1)
        .when(short_side == 0, ceil(object_count / tile_size))
        .otherwise(
            ceil(sqrt(try_divide(object_count * long_side, tile_size * short_side)))
        )
    )
    short_axis_tiles = when(short_side == 0, 1).otherwise(
        ceil(object_count / (tile_size * long_axis_tiles))
    )
    x_tiles = when(box.width >= box.height, long_axis_tiles).otherwise(short_axis_tiles)
    y_tiles = when(box.width >= box.height, short_axis_tiles).otherwise(long_axis_tiles)

    exploded = explode_tile_sizes(_with_countable_tiles(frames), tile_sizes)
    grids = SizedDataFrame(
        exploded, frames.rows * len(tile_sizes), frames.bytes * len(tile_sizes)
    )
    x_axis = _UniformAxis(*box.x_range, x_tiles, x_tiles)
    y_axis = _UniformAxis(*box.y_range, y_tiles, y_tiles)
    return Grid(grids, [*keys, "tile_size"], x_axis, y_axis)


def validate_grid_size(size: int) -> int:
    """Return the number of heat-map tiles per axis, raising ``ValueError`` if it is below 2."""
    if size < 2:
        raise ValueError("a heat-map grid needs a size of at least 2")
    return size


def heatmap_grid(frames: SizedDataFrame, keys: Sequence[str], size: int) -> Grid:
    """Build a ``size`` by ``size`` grid whose last column and row start at each box's max x and y."""
    divisions = lit(validate_grid_size(size) - 1)
    num_tiles = lit(size)
    x_axis = _UniformAxis(*Box.of().x_range, divisions, num_tiles)
    y_axis = _UniformAxis(*Box.of().y_range, divisions, num_tiles)
    return Grid(frames, keys, x_axis, y_axis)


def fits_integer_grid(size: int) -> Column:
    """Check that the box has no negative coordinates and spans at least one pixel per division."""
    box = Box.of()
    divisions = validate_grid_size(size) - 1
    return (least(box.minx, box.miny) >= 0) & (
        least(box.width, box.height) >= divisions
    )


def integer_grid(frames: SizedDataFrame, keys: Sequence[str], size: int) -> Grid:
    """Build the legacy heat-map grid, whose tiles have integer origins but unrounded lengths.

    Tiles can therefore overlap. Groups that fail ``fits_integer_grid`` get no tiles.
    """

    def build_axis(low: Column, high: Column) -> _StridedAxis:
        origin = floor(low)
        length = (high - low) / (size - 1)
        num_tiles = floor((ceil(high) - origin) / floor(length)) + 1
        return _StridedAxis(origin, floor(length), length, num_tiles)

    valid_frames = frames._replace(frame=frames.frame.filter(fits_integer_grid(size)))
    return Grid(
        valid_frames, keys, build_axis(*Box.of().x_range), build_axis(*Box.of().y_range)
    )
