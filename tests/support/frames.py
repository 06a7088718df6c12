"""Helpers for building small test DataFrames and inspecting their query plans."""

import contextlib
import io

import pyarrow as pa

from tests.support import exact


def frame(spark, **columns):
    """Create a DataFrame from a list of values for each column."""
    return spark.createDataFrame(pa.table(columns))


def create_boxes_df(spark, boxes, **columns):
    """Create a DataFrame of bounding boxes with a zero-based ``id`` and any extra columns."""
    names = "minx", "miny", "maxx", "maxy"
    bounds = {
        name: pa.array([box[i] for box in boxes], "double")
        for i, name in enumerate(names)
    }
    return frame(spark, id=pa.array(range(len(boxes)), "int64"), **bounds, **columns)


def create_shapes_df(spark, shapes, **columns):
    """Create a DataFrame of shapes without using the library's parser."""
    wkb = pa.array([exact.to_wkb(shape) for shape in shapes], "binary")
    area = pa.array([float(shape.area) for shape in shapes], "double")
    return create_boxes_df(
        spark, [shape.box for shape in shapes], wkb=wkb, area=area, **columns
    )


def create_objects_df(spark, rows):
    """Create a DataFrame of objects from (algorithm, case ID, shape) tuples."""
    algos, case_ids, shapes = zip(*rows)
    return create_shapes_df(
        spark, shapes, algo=algos, case_id=case_ids
    ).withColumnRenamed("id", "line_id")


def get_physical_plan(df) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
