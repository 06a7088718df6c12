"""Tests for parsing, serializing, validating and measuring individual geometries."""

import random
import struct

import pyarrow as pa
import pytest

from tests.support import exact
from tests.support.frames import frame
from tests.support.random_shapes import (
    random_shape,
    scale_and_translate,
    random_valid_shape,
)
from tests.support.rows import collect_rows
from tilewright.functions.geometry import (
    st_as_text,
    st_from_binary,
    st_from_text,
    st_measures,
)


def apply_column_function(spark, function, values) -> list:
    return [
        row[0]
        for row in collect_rows(frame(spark, value=values).select(function("value")))
    ]


@pytest.fixture(scope="module")
def shapes():
    rng = random.Random(1)
    return [
        random_shape(rng, kind)
        for kind in exact.GEOMETRY_KINDS + ["POLYGON"] * 4
        for _ in range(200)
    ]


def test_st_from_text_returns_kind_wkb_bounds_and_validity(spark, shapes):
    parsed = apply_column_function(
        spark, st_from_text, [exact.to_wkt(shape) for shape in shapes]
    )
    for shape, actual in zip(shapes, parsed):
        assert actual["valid"] == exact.is_valid(shape), exact.to_wkt(shape)
        assert (actual["kind"], actual["wkb"]) == (shape.kind, exact.to_wkb(shape))
        assert (
            actual["minx"],
            actual["miny"],
            actual["maxx"],
            actual["maxy"],
        ) == shape.box
        assert not actual["valid"] or actual["area"] == shape.area


@pytest.mark.parametrize("byte_order", "<>")
def test_wkb_matches_wkt_in_either_byte_order(spark, shapes, byte_order):
    expected = apply_column_function(
        spark, st_from_text, [exact.to_wkt(shape) for shape in shapes]
    )
    wkbs = [exact.to_wkb(shape, byte_order) for shape in shapes]
    assert apply_column_function(spark, st_from_binary, wkbs) == expected


def test_wkt_round_trip_preserves_double_precision(spark):
    rng = random.Random(2)
    scales = [1e-300, 1e-7, 0.1, 1 / 3, 1e22, 1e300]
    shapes = [
        scale_and_translate(random_valid_shape(rng), scale)
        for scale in scales
        for _ in range(30)
    ]
    wkts = apply_column_function(
        spark, st_as_text, [exact.to_wkb(shape) for shape in shapes]
    )
    assert [exact.normalize_wkt(wkt) for wkt in wkts] == [
        exact.to_wkt(shape) for shape in shapes
    ]


def test_wkt_parsing_ignores_formatting_and_z_coordinates(spark):
    variants = [
        "POLYGON ((0 0,10 0,0 -2.5,0 0))",
        "  polygon(( 0  0 , 1e1 0.0,0 -25E-1 ,0. .0 ) )\r",
        "Polygon((0 0 7,+10 0 7,00 -2.50 7,0 0 7))",
    ]
    first, *others = apply_column_function(spark, st_from_text, variants)
    assert first["valid"] and others == [first, first]


def test_malformed_wkt_returns_null_without_affecting_other_rows(spark):
    # Synthetic WKT, deliberately corrupted for this test.
    valid = "MULTIPOLYGON (((0 0,4 0,4 4,0 0)),((5 5,6 5,6 6,5 5)))"
    truncated = [valid[:length] for length in range(len(valid))]
    others = [
        None,
        "POLYGON EMPTY",
        "POINT (1)",
        "POINT (1 2 3 4)",
        "POINT (1e999 0)",
        valid + ")",
    ]
    wkts = [wkt for invalid in truncated + others for wkt in (invalid, valid)]
    parsed = apply_column_function(spark, st_from_text, wkts)
    assert not any(parsed[::2])
    assert {shape["area"] for shape in parsed[1::2]} == {8.5}


def test_malformed_wkb_returns_null_without_affecting_other_rows(spark):
    # Synthetic WKB, deliberately corrupted for this test.
    valid = exact.to_wkb(exact.parse_wkt("MULTIPOLYGON (((0 0,4 0,4 4,0 0)))"))
    truncated = [valid[:length] for length in range(len(valid))]
    corrupt_headers = [
        valid[:pos] + b"\xff" * 4 + valid[pos + 4 :] for pos in (1, 5, 10, 14, 18)
    ]
    others = [
        None,
        valid + b"\0",
        b"\2" + valid[1:],
        valid[:-8] + struct.pack("<d", float("nan")),
    ]
    wkbs = [
        wkb
        for invalid in truncated + corrupt_headers + others
        for wkb in (invalid, valid)
    ]
    parsed = apply_column_function(spark, st_from_binary, wkbs)
    assert not any(parsed[::2])
    assert {shape["area"] for shape in parsed[1::2]} == {8}


@pytest.mark.parametrize(
    "function", [st_from_text, st_from_binary, st_as_text, st_measures]
)
def test_all_null_batch_returns_nulls(spark, function):
    dtype = "string" if function is st_from_text else "binary"
    assert (
        apply_column_function(spark, function, pa.array([None] * 3, dtype))
        == [None] * 3
    )


def test_rings_may_touch_at_points_if_interior_stays_connected(spark):
    shell = "(0 0,8 0,8 8,0 8,0 0)"
    expected_validity = {
        f"POLYGON ({shell},(0 4,3 3,3 5,0 4))": True,
        f"POLYGON ({shell},(0 4,4 2,8 4,4 6,0 4))": False,
        f"POLYGON ({shell},(0 2,3 3,0 4,0 2))": False,
        f"POLYGON ({shell},(1 1,7 1,7 7,1 1),(5 2,6 2,6 3,5 2))": False,
        f"MULTIPOLYGON (({shell}),((8 8,9 8,9 9,8 8)))": True,
        f"MULTIPOLYGON (({shell}),((8 0,9 0,8 8,8 0)))": False,
        f"MULTIPOLYGON (({shell},(1 1,7 1,7 7,1 1)),((5 2,6 2,6 3,5 2)))": True,
    }
    parsed = apply_column_function(spark, st_from_text, list(expected_validity))
    assert [shape["valid"] for shape in parsed] == list(expected_validity.values())


def test_measures_preserve_precision_far_from_origin(spark):
    shape = exact.parse_wkt("POLYGON ((0 0,0 4,8 4,8 0,0 0),(1 1,1 3,3 3,3 1,1 1))")
    (measures,) = apply_column_function(
        spark, st_measures, [exact.to_wkb(scale_and_translate(shape, 1, 1e9, 0))]
    )
    assert measures == {
        "parts": 1,
        "holes": 1,
        "vertices": 10,
        "perimeter": 32,
        "centroid_x": pytest.approx(1e9 + 30 / 7, abs=1e-6),
        "centroid_y": pytest.approx(2),
    }
