"""Expected results for loading, decoding, measuring and editing polygons."""

import math
import re
from itertools import accumulate, pairwise
from types import SimpleNamespace

from tests.support import exact
from tests.support.rows import assert_same_rows, group_by
from tests.support.study import field, parse_objects


def load_polygon_files(study):
    for o in study.objects:
        yield o.line_id, o.algo, o.case_id, field(o.line, 0), o.shape.kind, *o.box


def convert_to_wkb(study):
    for o in study.objects:
        yield o.line_id, o.algo, o.case_id, field(o.line, 0), exact.to_wkb(o.shape)


def datasets(study):
    """Yield ``((algo, case_id), lines, object count, bounding box)`` for each dataset."""
    for key, lines in group_by(
        study.table("polygon_lines"), lambda r: (r.algo, r.case_id)
    ).items():
        boxes = [o.box for o in parse_objects(lines)]
        yield key, lines, len(boxes), (
            exact.bounding_box(boxes) if boxes else (None,) * 4
        )


def dataset_extents(study):
    for key, lines, count, box in datasets(study):
        spans = (box[2] - box[0], box[3] - box[1]) if count else (None, None)
        yield *key, len(lines), count, *box, *spans


def _rejection_reason(line):
    text = field(line, 1) or ""
    tokens = text.upper().split()
    other_kinds = (
        "POINT",
        "LINESTRING",
        "MULTIPOINT",
        "MULTILINESTRING",
        "GEOMETRYCOLLECTION",
    )
    reasons = {
        "blank": not line,
        "short": len(text) < 4,
        "other_kind": text.upper().lstrip().startswith(other_kinds),
        "empty": tokens in (["POLYGON", "EMPTY"], ["MULTIPOLYGON", "EMPTY"]),
        "unparsable": exact.parse_wkt(text) is None,
    }
    return next((reason for reason, applies in reasons.items() if applies), "invalid")


def rejected_lines(study):
    valid_line_ids = {o.line_id for o in study.objects}
    for row in study.table("polygon_lines"):
        if row.line_id not in valid_line_ids:
            yield row.line_id, row.algo, row.case_id, _rejection_reason(
                row.line
            ), row.line


def load_foreign_files(study):
    for row in study.table("polygon_lines"):
        raw_line = re.sub("[\r\n]", " ", row.line).replace(
            "\t", "|" if row.line_id % 2 else " ; "
        )
        fields = re.split(" *[;|] *", raw_line)
        line = "\t".join(fields)
        if shape := exact.usable(exact.parse_wkt(field(line, 1))):
            yield row.algo, row.case_id, "object", fields[0], fields[-1], *shape.box
        else:
            yield row.algo, row.case_id, _rejection_reason(line), *[None] * 6


def _enclosed_area(shape):
    rings = [exact.polygon([*ring, ring[0]]) for ring in shape.rings]
    offsets = list(accumulate(map(len, shape.parts), initial=0))
    return sum(
        area
        for ring_ids, area in exact.areas_by_cover(rings, self_crossing=True).items()
        if any(
            ring_ids & set(range(shell, stop)) == {shell}
            for shell, stop in pairwise(offsets)
        )
    )


def check_repair_outlines(study, rows):
    actual_wkt = {row[0]: row[-1] for row in rows}
    expected = []
    for row in study.table("polygon_lines"):
        key = (row.line_id, row.algo, row.case_id)
        text = field(row.line, 1)
        if shape := exact.usable(exact.parse_wkt(text)):
            expected.append((*key, "valid", shape.area, *shape.box, text))
        elif _rejection_reason(row.line) == "invalid" and (
            area := _enclosed_area(exact.parse_wkt(text))
        ):
            shape = exact.usable(exact.parse_wkt(actual_wkt[row.line_id]))
            assert math.isclose(shape.area, area)
            expected.append(
                (*key, "repaired", area, *shape.box, actual_wkt[row.line_id])
            )
        else:
            expected.append((*key, "dropped", *[None] * 6))
    assert_same_rows(rows, expected)


def load_delimited_lines(study):
    for d in study.detections:
        class_name, _, object_id = d.line.split("|")[:3]
        yield d.detection_id, d.case_id, object_id, class_name, d.score, *d.box


def _normalize_wkt_rows(rows):
    return [(*row[:-1], row[-1] and exact.normalize_wkt(row[-1])) for row in rows]


def check_decode_wkb(study, rows):
    expected = []
    for record in study.table("wkb_objects"):
        s = exact.usable(exact.parse_polygon_wkb(record.wkb))
        values = (
            (s.kind, len(s.points), s.area, *s.box, exact.to_wkt(s))
            if s
            else (None,) * 8
        )
        expected.append((record.record_id, s is not None, *values))
    assert_same_rows(_normalize_wkt_rows(rows), expected)


def circularity(shape):
    return 4 * math.pi * shape.area / shape.length**2


def _centroid(shape, axis):
    total = 0
    for part in shape.parts:
        for ring in part:
            edges = pairwise(ring)
            moment = sum(
                (p[axis] + q[axis]) * (p[0] * q[1] - q[0] * p[1]) for p, q in edges
            )
            total += (
                moment
                if (exact.signed_area(ring) > 0) == (ring is part[0])
                else -moment
            )
    return total / (6 * shape.area)


def object_measures(study):
    for o in study.objects:
        s = o.shape
        counts = len(s.parts), len(s.rings) - len(s.parts), len(s.points)
        measures = s.area, s.length, _centroid(s, 0), _centroid(s, 1), circularity(s)
        yield o.line_id, o.algo, o.case_id, *counts, *measures


def load_annotations(study):
    for layer, rows in (
        ("region", study.regions),
        ("trace", study.traces),
        ("mark", study.marks),
    ):
        for row in rows:
            s = row.shape
            yield layer, getattr(
                row, f"{layer}_id"
            ), row.case_id, s.kind, *s.box, s.area, s.length


def exported_documents(study):
    """Yield exportable documents, with ``shape`` holding the ring in pixel coordinates."""
    image_sizes = {}
    for image in sorted(study.table("slide_images"), key=lambda row: row.image_id):
        image_sizes.setdefault(image.case_id, (image.width, image.height))
    for document in {
        row.object_id: row for row in study.table("segmentation_docs")
    }.values():
        try:
            algo, image = (
                document.provenance["analysis_execution_id"],
                document.provenance["image"],
            )
            size, ring = (
                image_sizes[image["case_id"]],
                document.geometry["coordinates"][0][0],
            )
            coords = [
                exact.parse_decimal(token) for token in re.findall(r"[^\s,]+", ring)
            ]
            points = list(zip(coords[::2], coords[1::2], strict=True))
            shape = exact.polygon([(x * size[0], y * size[1]) for x, y in points])
        except (LookupError, OverflowError, TypeError, ValueError):
            continue
        if None not in (algo, image["case_id"]) and min(size) > 0:
            yield SimpleNamespace(
                id=document.object_id, algo=algo, **image, shape=shape, box=shape.box
            )


def check_export_documents(study, rows):
    expected = [
        (d.id, d.algo, d.case_id, len(d.shape.points), *d.box, exact.to_wkt(d.shape))
        for d in exported_documents(study)
    ]
    assert_same_rows(_normalize_wkt_rows(rows), expected)


def edit_histories(study) -> dict:
    """Group deduplicated upserts and deletes by line ID, with the latest edit last."""
    edits = {
        e.edit_id: e
        for e in study.table("polygon_edits")
        if e.op in ("upsert", "delete")
    }
    ordered = sorted(
        edits.values(), key=lambda e: (bool(e.edited_at), e.edited_at or 0, e.edit_id)
    )
    return group_by(ordered, lambda edit: edit.line_id)


def merged_lines(study) -> list:
    lines = {row.line_id: row for row in study.table("polygon_lines")}
    lines |= {line_id: edits[-1] for line_id, edits in edit_histories(study).items()}
    return [row for row in lines.values() if getattr(row, "op", None) != "delete"]


def merge_polygon_edits(study):
    for row in merged_lines(study):
        yield row.line_id, row.algo, row.case_id, row.line, getattr(
            row, "edit_id", None
        )
