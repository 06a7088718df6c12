"""Objects reduced to bounding box centres. Identical centres are deduplicated into one *site*."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tilewright.functions.boxes import BBOX_COLUMNS, Box
from tilewright.functions.scores import DISTANCE_TOLERANCE
from tilewright.operators.box_join import box_join
from tilewright.operators.cells import CELL_COLUMNS, point_to_cell
from tilewright.operators.pyramid import Pyramid, Spread
from tilewright.workspace import materialize, sized

# A cell with more sites than this is dense: it has too many site pairs to enumerate.
PACKED_SITES = 64


def centre_sites(objects: DataFrame) -> DataFrame:
    """Return sites as point boxes with their lowest ID (``node``) and object count (``copies``)."""
    sites = objects.groupBy("case_id", *Box.at(*Box.of().centre).named())
    return materialize(
        sites.agg(F.min("line_id").alias("node"), count("*").alias("copies"))
    )


def boxes_within(left: DataFrame, right: DataFrame, radius: float) -> DataFrame:
    """Return pairs from the same case whose bounding boxes are at most ``radius`` apart."""
    pairs = box_join(left, right, ["case_id"], radius + DISTANCE_TOLERANCE)
    return pairs.filter(Box.of("_a").least_distance(Box.of("_b")) <= radius)


class DenseCells(NamedTuple):
    """Dense grid ``cells`` with their bounding boxes, and the ``sites`` they contain.

    Both DataFrames include the cell's site count (``sites``) and lowest node ID (``leader``).
    """

    cells: DataFrame
    sites: DataFrame

    def nearest_search(self, key: str) -> Pyramid:
        """Build a nearest-neighbour index that searches the sites matching a probe on ``key``."""
        targets = self.sites.withColumnRenamed("node", "id")
        return Pyramid(targets, Spread.of(targets), 1, [key])


def split_dense_sites(
    sites: DataFrame, cell_size: float, density_threshold: int = 0
) -> tuple[DataFrame, DenseCells | None]:
    """Split sites into those in sparse cells and those in dense cells (``None`` if none exist)."""
    cell_keys = ["case_id", *CELL_COLUMNS]
    binned = sites.select("*", *point_to_cell(col("minx"), col("miny"), cell_size))
    cells = binned.groupBy(*cell_keys).agg(
        count("*").alias("sites"),
        F.min("node").alias("leader"),
        *Box.of().extent().named()
    )
    cells = sized(cells.filter(col("sites") > max(PACKED_SITES, density_threshold)))
    if not cells.rows:
        return sites, None
    sparse_sites = binned.join(cells.for_join, cell_keys, "left_anti")
    dense_sites = materialize(
        binned.join(cells.for_join.drop(*BBOX_COLUMNS), cell_keys)
    )
    return sparse_sites, DenseCells(cells.frame, dense_sites)
