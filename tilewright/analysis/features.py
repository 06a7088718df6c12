"""Shape and neighbourhood features of segmented objects."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    log,
    try_add,
    try_divide,
)

from tilewright.functions.batch import fields
from tilewright.functions.boxes import Box
from tilewright.functions.geometry import st_measures
from tilewright.operators.cells import CELL_COLUMNS, point_to_cell
from tilewright.operators.group_join import with_group_values
from tilewright.operators.pairwise import DATASET_KEYS

SHAPE_FEATURES = ("log_area", "circularity")
NEIGHBOURHOOD_FEATURES = tuple(f"usual_{name}" for name in SHAPE_FEATURES)


def with_measures(objects: DataFrame) -> DataFrame:
    """Add the ``st_measures`` columns, ``log_area`` and ``circularity`` (1 for a circle)."""
    circularity = try_divide(
        4 * math.pi * col("area"), col("perimeter") * col("perimeter")
    )
    measured = objects.select("*", fields(st_measures("wkb")))
    return measured.withColumns({"log_area": log("area"), "circularity": circularity})


def with_neighbourhood_features(measured: DataFrame, cell_size: float) -> DataFrame:
    """Add ``NEIGHBOURHOOD_FEATURES``: mean shape features over the 3x3 cells around each object.

    Means are computed from per-cell sums, which avoids a pairwise join at any tissue density.
    """
    cell_keys = [*CELL_COLUMNS, *DATASET_KEYS]
    binned = measured.select("*", *point_to_cell(*Box.of().centre, cell_size))
    cell_aggs = count("*").alias("n"), *(
        F.sum(name).alias(name) for name in SHAPE_FEATURES
    )
    offset = explode(lit([-1, 0, 1]))
    means = (
        binned.groupBy(*cell_keys)
        .agg(*cell_aggs)
        .withColumn("dx", offset)
        .withColumn("dy", offset)
        .withColumns(
            {"cell_x": try_add("cell_x", "dx"), "cell_y": try_add("cell_y", "dy")}
        )
        .groupBy(*cell_keys)
        .agg(
            expr("sum(n) FILTER (WHERE dx = 0 AND dy = 0)").alias("own_objects"),
            *(
                (F.sum(name) / F.sum("n")).alias(f"usual_{name}")
                for name in SHAPE_FEATURES
            ),
        )
        .filter("own_objects > 0")
    )
    return with_group_values(binned, means, cell_keys, "own_objects").drop(
        *CELL_COLUMNS, "own_objects"
    )
