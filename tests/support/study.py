"""Load a study's Parquet tables into plain Python objects."""

from functools import cached_property
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq

from tests.support import exact
from tests.support.rows import group_by

BASIN, OLD, NEW = "basin-v1", "edge-v1", "edge-v2"


def field(line, index, delimiter="\t"):
    fields = (line or "").split(delimiter)
    return fields[index] if index < len(fields) else None


def with_shapes(rows, parse_shape) -> list:
    """Return the rows that have a case ID and a valid shape, with ``shape`` and ``box`` added."""
    parsed = ((row, parse_shape(row)) for row in rows if row.case_id is not None)
    return [SimpleNamespace(**vars(row), shape=s, box=s.box) for row, s in parsed if s]


def parse_objects(lines) -> list:
    return with_shapes(
        lines, lambda row: exact.usable(exact.parse_wkt(field(row.line, 1)))
    )


def by_case(rows) -> dict:
    return group_by(rows, lambda row: row.case_id)


def box_pairs(left, right, margin=0):
    """Yield same-case row pairs whose bounding boxes are within ``margin``, using brute force."""
    right_by_case = by_case(right)
    for case_id, rows in by_case(left).items():
        candidates = right_by_case[case_id]
        boxes = np.array([candidate.box for candidate in candidates]).reshape(-1, 4)
        for row in rows:
            within_margin = (boxes[:, :2] - margin <= row.box[2:]) & (
                boxes[:, 2:] + margin >= row.box[:2]
            )
            yield from (
                (row, candidates[i]) for i in np.flatnonzero(within_margin.all(axis=1))
            )


def meeting(left, right) -> list:
    return [(a, b) for a, b in box_pairs(left, right) if exact.meets(a.shape, b.shape)]


def related_pairs(left, right, predicate="intersects") -> list:
    """Return (a, b, relation) for pairs that have intersecting boxes and satisfy the predicate."""
    pairs = (
        (a, b, exact.relation(a.shape, b.shape)) for a, b in box_pairs(left, right)
    )
    return [pair for pair in pairs if pair[2].holds(predicate)]


def dataset_pairs(objects):
    """Yield ((case_id, algo_a, algo_b), objects_a, objects_b) for each algorithm pair in a case."""
    for case_id, case_objects in by_case(objects).items():
        datasets = group_by(case_objects, lambda row: row.algo)
        for algo_a, algo_b in combinations(sorted(datasets), 2):
            yield (case_id, algo_a, algo_b), datasets[algo_a], datasets[algo_b]


def shapes(rows) -> list:
    return list({row.shape: None for row in rows})


class Study:
    def __init__(self, folder):
        self.folder = str(folder)

    def table(self, name) -> list:
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def _drawn(self, name, *kinds):
        return with_shapes(
            self.table(name), lambda r: exact.usable(exact.parse_wkt(r.wkt), *kinds)
        )

    def of(self, *algos) -> list:
        return [row for row in self.objects if row.algo in algos]

    @cached_property
    def objects(self):
        return parse_objects(self.table("polygon_lines"))

    @cached_property
    def regions(self):
        return self._drawn("tissue_regions")

    @cached_property
    def traces(self):
        return self._drawn("traced_lines", "LINESTRING", "MULTILINESTRING")

    @cached_property
    def marks(self):
        return self._drawn("cell_marks", "POINT")

    @cached_property
    def detections(self):
        rows = self.table("detection_lines")
        for row in rows:
            row.score = exact.parse_decimal((field(row.line, 1, "|") or "").strip(" "))
        return with_shapes(
            rows, lambda row: exact.usable(exact.parse_wkt(field(row.line, 3, "|")))
        )

    @cached_property
    def cohorts(self) -> dict:
        cohort_by_case = {}
        for row in sorted(self.table("case_list"), key=lambda row: row.line_no):
            case_id, cohort = (
                (field(row.line, i, ",") or "").strip(" ") for i in (0, 1)
            )
            if case_id:
                cohort_by_case.setdefault(case_id, cohort or None)
        return cohort_by_case
