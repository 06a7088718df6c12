"""A small study of edge cases. All data, including the corrupted text, is synthetic.

Shapes lie on a coarse grid, so they often touch, coincide or end exactly on a tile boundary.
One slide is skewed: it holds a third of all lines as duplicates of two outlines.
"""

import math
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import exact
from tests.support.random_shapes import scale_and_translate, random_valid_shape
from tests.support.study import BASIN, NEW, OLD

PLAIN = "plain"
CROWDED = "007"
ODD_NAME = "_a/b %20=é+[x]"
NAMELESS = ""
ORIGINS = {PLAIN: 1024, CROWDED: 1060, ODD_NAME: -64, NAMELESS: 224}
POLYGON_KINDS = ["POLYGON", "POLYGON", "MULTIPOLYGON"]

# Synthetic lines, deliberately corrupted for the tests.
INVALID_LINES = [
    "",
    "no tab",
    "id\twkt",
    "1\tPOLYGON EMPTY",
    "2\t multipolygon  empty ",
    "3\tPOLYGON ((0 0,4 0,4",
    "4\tPOLYGON ((0 0,4 0,NaN 4,0 0))",
    "5\tPOLYGON ((0 0,4 0,1e999 4,0 0))",
    "6\tPOLYGON ((0 0,4 0,4 4,0 4))",
    "7\tPOLYGON ((0 0,4 4,4 0,0 4,0 0))",
    "8\tPOLYGON ((0 0,2 2,4 4,0 0))",
    "9\tPOLYGON ((0 0,4 0,4 4,0 0),(8 8,9 8,9 9,8 8))",
    "10\tPOINT (1 1)",
    "11\tGEOMETRYCOLLECTION (POINT (1 1))",
    "12\tPOLYGON ((0 0,4 0,4 4,0 0)) and more",
]
EDGE_CASE_LINES = [
    "\t polygon(( -1 -1 7 , +1 -1 7,1.0 1e0 7,-1 1 7,-1 -1 7 )) \textra\t",
    '"é 1"\tPOLYGON ((0 0,0 0,8 0,8 8,8 8,0 0))',
]
DUPLICATED_LINES = [
    "copy\tPOLYGON ((1080 1080,1100 1080,1100 1100,1090 1090,1080 1100,1080 1080))",
    "copy\tPOLYGON ((1084 1076,1104 1076,1104 1096,1084 1096,1084 1076))",
]


def _random_timestamp(rng):
    timestamp = datetime(2025, 3, 3, tzinfo=UTC) + timedelta(
        minutes=30 * rng.randrange(6)
    )
    return None if rng.random() < 0.1 else timestamp


def _random_shape(rng, case_id, kinds=POLYGON_KINDS, scale=4):
    dx, dy = (ORIGINS.get(case_id, 0) + 4 * rng.randrange(20) for _ in "xy")
    return scale_and_translate(random_valid_shape(rng, kinds), scale, dx, dy)


def _random_line(rng, case_id):
    return f"{rng.randrange(20)}\t{exact.to_wkt(_random_shape(rng, case_id))}"


def _box_line(*box):
    return f"box\t{exact.to_wkt(exact.rectangle(*box))}"


def _with_row_numbers(rows):
    return [(row_number, *row) for row_number, row in enumerate(rows, 1)]


def _polygon_lines(rng):
    rows = [
        (algo, case_id, _random_line(rng, case_id))
        for case_id in ORIGINS
        for algo in (BASIN, OLD, NEW)
        for _ in range(14 if case_id == PLAIN else 4)
    ]
    rows += [("Net v3", PLAIN, _random_line(rng, PLAIN)) for _ in range(4)]
    rows += [(OLD, "one-sided", _random_line(rng, PLAIN)) for _ in range(2)]
    rows += [(OLD, "junk", line) for line in INVALID_LINES]
    rows += [(NEW, PLAIN, line) for line in INVALID_LINES[:8]]
    rows += [(algo, ODD_NAME, line) for algo in (OLD, NEW) for line in EDGE_CASE_LINES]
    rows += [
        (NEW, PLAIN, _box_line(0, 0, 2048, 1060)),
        (OLD, PLAIN, _box_line(90000, 70000, 90008, 70008)),
    ]
    algos = [BASIN, OLD, NEW]
    rows += [
        (rng.choice(algos), CROWDED, rng.choice(DUPLICATED_LINES))
        for _ in range(len(rows) // 2)
    ]
    rng.shuffle(rows)
    return _with_row_numbers((*row, _random_timestamp(rng)) for row in rows)


def _polygon_edits(rng):
    rows = []
    for _ in range(60):
        case_id = rng.choice([PLAIN, "one-sided", "added"])
        op = rng.choice(
            ["upsert"] * 5 + ["delete", "delete", "DELETE", "comment", None]
        )
        line = rng.choice([_random_line(rng, PLAIN)] * 5 + [None, INVALID_LINES[5]])
        line_id = rng.choice([7, rng.randrange(1, 12), rng.randrange(1000, 1015)])
        rows.append(
            (line_id, op, rng.choice([OLD, NEW]), case_id, line, _random_timestamp(rng))
        )
    rows = _with_row_numbers(rows)
    return rows + rng.choices(rows, k=15)


def _segmentation_docs(rng):
    def make_document(execution_id, case_id, coordinates):
        provenance = {
            "analysis_execution_id": execution_id,
            "image": {"case_id": case_id},
        }
        return provenance, {"coordinates": coordinates}

    def make_ring():
        points = _random_shape(rng, None, ["POLYGON"]).rings[0]
        return ", ".join(f"{x / 256} {y / 128}" for x, y in points)

    case_ids = [PLAIN] * 6 + [ODD_NAME] * 3 + ["flat", "sizeless", "unregistered", None]
    rows = [
        make_document(run, case_id, [[make_ring()]])
        for run in ("a", "b b", None)
        for case_id in case_ids
    ]
    edge_case_rings = [
        "",
        " ,",
        "0.5",
        "0.5 0.5",
        "0 0, 1 one",
        "0 NaN",
        "0,0,,.5 0\n.5 .5",
        None,
    ]
    edge_case_coords = [
        None,
        [],
        [[]],
        [None],
        [[make_ring(), "x"], ["y"]],
        *([[r]] for r in edge_case_rings),
    ]
    rows += [make_document("a", PLAIN, coordinates) for coordinates in edge_case_coords]
    rows += [(None, None), ({"analysis_execution_id": "a", "image": None}, None)]
    rows = [(f"doc-{index}", *row) for index, row in enumerate(rows)]
    return rows + rng.choices(rows, k=10)


def _slide_images(rng):
    sizes = [
        (PLAIN, 256.0, 128.0),
        (PLAIN, 9.0, 9.0),
        (ODD_NAME, 512.0, 512.0),
        (None, 1.0, 1.0),
    ]
    return _with_row_numbers(
        [*sizes, ("flat", 5.0, 0.0), ("sizeless", None, 5.0), ("flat", 5.0, 5.0)]
    )


def _case_list(rng):
    lines = [
        f" {PLAIN} , é,",
        "",
        ",x",
        CROWDED,
        f"{PLAIN},late",
        "PLAIN,x",
        "junk,",
        ODD_NAME,
    ]
    return _with_row_numbers((line,) for line in lines)


def _wkb_objects(rng):
    rows = [
        (algo, case_id, exact.to_wkb(_random_shape(rng, case_id), rng.choice("<>")))
        for algo in ("mask-v1", "mask-v2")
        for case_id in [PLAIN] * 8 + [ODD_NAME] * 3
    ]
    valid_wkb = rows[0][2]
    rejected_geometries = [
        exact.to_wkb(exact.parse_wkt(INVALID_LINES[n].split("\t")[1])) for n in (9, 12)
    ]
    invalid_wkbs = [
        None,
        b"",
        valid_wkb[:-3],
        valid_wkb + b"\0",
        b"\1\3\0\0\0\0\0\0\0",
        *rejected_geometries,
    ]
    return _with_row_numbers(
        rows + rows[:2] + [("mask-v1", PLAIN, value) for value in invalid_wkbs]
    )


def _detection_lines(rng):
    rows = []
    for _ in range(40):
        x, y = (1040 + 2 * rng.randrange(8) for _ in "xy")
        score = rng.choice(
            ["0.5", "0.5", " .75 ", "1e-1", "0", "-0", "", "high", "NaN"]
        )
        wkt = exact.to_wkt(exact.rectangle(x, y, x + 12, y + 12))
        rows.append((PLAIN, f"cell|{score}|7|{wkt}" + rng.choice(["", "|", '|"a|b"'])))
    invalid_rows = [(PLAIN, line) for line in ("", "a|b", "a|1|c|POLYGON ((0 0")]
    return _with_row_numbers(rows + rows[:1] * 20 + invalid_rows)


def _drawn(rng, count, kinds, scale, labels):
    rows = []
    for case_id in rng.choices(
        [PLAIN] * 4 + [CROWDED] * 3 + [ODD_NAME, "unknown", None], k=count
    ):
        wkt = exact.to_wkt(_random_shape(rng, case_id, kinds, scale))
        annotator = rng.choice(["ana", "ana", "Bo", "Bo", "Él", None])
        rows.append(
            (case_id, annotator, rng.choice([*labels, *labels, "Tumor ", None]), wkt)
        )
    invalid_wkts = [
        None,
        "",
        "POINT EMPTY",
        "POINT (1,1)",
        "LINESTRING (1 1,1 1)",
        "POLYGON ((0 0",
    ]
    duplicates = [
        (PLAIN, "ana", labels[0], exact.to_wkt(_random_shape(rng, PLAIN, kinds, scale)))
    ] * 20
    return _with_row_numbers(
        rows + duplicates + [(PLAIN, "ana", labels[0], wkt) for wkt in invalid_wkts]
    )


def _tissue_regions(rng):
    return _drawn(rng, 30, POLYGON_KINDS, 12, ["tumor", "stroma"])


def _traced_lines(rng):
    return _drawn(rng, 24, ["LINESTRING", "MULTILINESTRING"], 12, ["margin", "ruler"])


def _cell_marks(rng):
    return _drawn(rng, 90, ["POINT"], 2, ["tumor", "lymphocyte"])


def _view_windows(rng):
    rows = []
    for case_id in rng.choices(
        [PLAIN, PLAIN, CROWDED, ODD_NAME, "unknown", None], k=40
    ):
        x, y = (ORIGINS.get(case_id, 0) + 4.0 * rng.randrange(20) for _ in "xy")
        width, height = rng.choices(
            [0, 0, 16, 16, 64, 64, 9000, -4, math.nan, math.inf], k=2
        )
        algo = rng.choice([OLD, OLD, NEW, BASIN, None])
        rows.append(
            (case_id, algo, x, y, x + width, y + height, _random_timestamp(rng))
        )
    rows += [
        (PLAIN, OLD, None, 0.0, 9.0, 9.0, None),
        (PLAIN, OLD, -1e12, -1e12, 1e12, 1e12, None),
    ]
    rows = _with_row_numbers(rows)
    return rows + rng.choices(rows, k=10)


TABLES = {
    "polygon_lines": (_polygon_lines, "line_id algo case_id line written_at"),
    "polygon_edits": (_polygon_edits, "edit_id line_id op algo case_id line edited_at"),
    "segmentation_docs": (_segmentation_docs, "object_id provenance geometry"),
    "slide_images": (_slide_images, "image_id case_id width height"),
    "case_list": (_case_list, "line_no line"),
    "wkb_objects": (_wkb_objects, "record_id algo case_id wkb"),
    "detection_lines": (_detection_lines, "detection_id case_id line"),
    "tissue_regions": (_tissue_regions, "region_id case_id annotator tissue_type wkt"),
    "traced_lines": (_traced_lines, "trace_id case_id annotator trace_type wkt"),
    "cell_marks": (_cell_marks, "mark_id case_id annotator cell_type wkt"),
    "view_windows": (
        _view_windows,
        "window_id case_id algo minx miny maxx maxy requested_at",
    ),
}


def write_edge_case_study(folder, seed: int = 0) -> None:
    """Write every study table as Parquet into an existing folder."""
    for name, (make_rows, columns) in TABLES.items():
        rows = make_rows(random.Random(f"{name} {seed}"))
        table = pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])
        pq.write_table(table, f"{folder}/{name}.parquet")
