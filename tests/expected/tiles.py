"""Reference implementations of grids and tilings, using exact fractions for grid boundaries."""

import math
import statistics
from collections import Counter
from fractions import Fraction
from itertools import batched, combinations, count, pairwise, product

from tests.support import exact
from tests.support.rows import assert_same_rows, group_by
from tests.support.study import NEW, OLD, box_pairs, by_case, dataset_pairs


def extent(rows):
    return exact.bounding_box(row.box for row in rows)


class Grid:
    """A grid of tiles defined by a list of intervals for each axis."""

    def __init__(self, columns, rows):
        self.axes = columns, rows
        spans = product(
            *([(float(a), float(b)) for a, b in axis] for axis in self.axes)
        )
        self.tiles = {n: (x[0], y[0], x[1], y[1]) for n, (x, y) in enumerate(spans, 1)}

    @classmethod
    def even(cls, box, divisions, extra=0):
        axes = []
        for low, high, parts in zip(
            map(Fraction, box[:2]), map(Fraction, box[2:]), divisions
        ):
            edges = (low + k * (high - low) / parts for k in range(parts + extra + 1))
            axes.append(list(pairwise(edges)))
        return cls(*axes)

    def met_by(self, box) -> set:
        columns, rows = (
            [k for k, (low, high) in enumerate(axis) if low <= stop and start <= high]
            for axis, start, stop in zip(
                self.axes, map(Fraction, box[:2]), map(Fraction, box[2:])
            )
        )
        return {i * len(self.axes[1]) + j + 1 for i in columns for j in rows}


def fixed_grid(objects, tile_size) -> Grid:
    box = extent(objects)
    target_tiles = Fraction(len(objects), tile_size)
    width = Fraction(box[2] - box[0])
    height = Fraction(box[3] - box[1])
    long_axis_tiles = next(
        p
        for p in count(1)
        if p * p >= target_tiles * max(width, height) / min(width, height)
    )
    divisions = long_axis_tiles, math.ceil(target_tiles / long_axis_tiles)
    return Grid.even(box, divisions if width >= height else divisions[::-1])


def _edge_grids(study):
    for ((case_id, _, _), a, b), size in product(
        dataset_pairs(study.of(OLD, NEW)), (512, 32)
    ):
        yield case_id, size, a + b, fixed_grid(a + b, size)


def check_fixed_grid_tiles(study, rows):
    expected = [
        (case_id, size, tile_id, *box)
        for case_id, size, _, grid in _edge_grids(study)
        for tile_id, box in grid.tiles.items()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    for *_, x0, y0, x1, y1, wkt in rows:
        assert exact.parse_wkt(wkt).parts == [
            [[(x0, y0), (x0, y1), (x1, y1), (x1, y0), (x0, y0)]]
        ]


def tile_assignment(study):
    for case_id, size, objects, grid in _edge_grids(study):
        for o in objects:
            tile_ids = grid.met_by(o.box)
            yield from (
                (case_id, o.line_id, size, t, 1 + (o.algo == NEW), len(tile_ids))
                for t in tile_ids
            )


def tile_occupancy(study):
    for case_id, size, objects, grid in _edge_grids(study):
        object_tiles = [(o.algo, grid.met_by(o.box)) for o in objects]
        assignments = [
            (tile_id, algo, len(ids) > 1)
            for algo, ids in object_tiles
            for tile_id in ids
        ]
        by_tile = group_by(assignments, lambda assignment: assignment[0])
        for tile_id in grid.tiles:
            tile_rows = by_tile[tile_id]
            side_counts = (
                sum(algo == side for _, algo, _ in tile_rows) for side in (OLD, NEW)
            )
            load_ratio = len(tile_rows) * len(grid.tiles) / len(assignments)
            yield case_id, size, tile_id, *side_counts, sum(
                row[2] for row in tile_rows
            ), load_ratio


def heatmap_occupancy(study):
    for key, first, second in dataset_pairs(study.objects):
        grid = Grid.even(extent(first + second), (31, 31), extra=1)
        occupied = set().union(*(grid.met_by(o.box) for o in first + second))
        yield *key, len(first), len(second), len(grid.tiles), len(occupied)


def _sort_by_centre(objects):
    return sorted(objects, key=lambda o: (*o.shape.centre, o.line_id))


def strip(objects, size):
    chunks = batched(_sort_by_centre(objects), size)
    return [(n, len(chunk), *extent(chunk)) for n, chunk in enumerate(chunks, 1)]


def sort_tile_recursive(objects, size):
    num_slabs = math.ceil(math.sqrt(math.ceil(len(objects) / size)))
    for i, slab in enumerate(batched(_sort_by_centre(objects), num_slabs * size)):
        sorted_by_y = sorted(slab, key=lambda o: (*o.shape.centre[::-1], o.line_id))
        for j, chunk in enumerate(batched(sorted_by_y, size)):
            yield i * num_slabs + j + 1, len(chunk), *extent(chunk)


def hilbert_index(x, y, side):
    """Return the Hilbert index (quadrant order: lower left, upper left, upper right, lower right)."""
    half = side // 2
    if not half:
        return 0
    if y >= half:
        return (1 + (x >= half)) * half**2 + hilbert_index(x % half, y - half, half)
    if x < half:
        return hilbert_index(y, x, half)
    return 3 * half**2 + hilbert_index(half - 1 - y, side - 1 - x, half)


def hilbert(objects, size):
    box = [*map(Fraction, extent(objects))]

    def get_index(o):
        axes = zip(map(Fraction, o.shape.centre), box[:2], box[2:])
        cell = (65536 * (centre - low) // (high - low) for centre, low, high in axes)
        return hilbert_index(*cell, 65536)

    chunks = batched(sorted(objects, key=lambda o: (get_index(o), o.line_id)), size)
    return [
        (n, len(c), get_index(c[0]), get_index(c[-1]), *extent(c))
        for n, c in enumerate(chunks, 1)
    ]


def quadtree(objects, size, path="r", box=None):
    x0, y0, x1, y1 = box or extent(objects)
    if len(objects) <= size or len(path) > 20:
        yield path, len(objects), x0, y0, x1, y1
        return
    x, y = (x0 + x1) / 2, (y0 + y1) / 2
    by_quadrant = group_by(
        objects, lambda o: (o.shape.centre[0] >= x) + 2 * (o.shape.centre[1] >= y)
    )
    for quadrant, cell in enumerate(
        [(x0, y0, x, y), (x, y0, x1, y), (x0, y, x, y1), (x, y, x1, y1)]
    ):
        yield from quadtree(by_quadrant[quadrant], size, f"{path}{quadrant}", cell)


def binary_space(objects, size, path="r", box=None):
    box = box or extent(objects)
    if len(objects) <= size:
        yield path, len(objects), *box
        return
    axis = int(box[3] - box[1] > box[2] - box[0])
    half = math.ceil(len(objects) / 2)
    ordered = sorted(objects, key=lambda o: (o.shape.centre[axis], o.line_id))
    lower, upper = list(box), list(box)
    split_coord = sum(o.shape.centre[axis] for o in ordered[half - 1 : half + 1]) / 2
    lower[axis + 2] = upper[axis] = split_coord
    yield from binary_space(ordered[:half], size, path + "0", lower)
    yield from binary_space(ordered[half:], size, path + "1", upper)


def _for_both_sizes(tiling):
    def generate_rows(study):
        for (case_id, objects), size in product(
            by_case(study.objects).items(), (512, 32)
        ):
            yield from ((case_id, size, *tile) for tile in tiling(objects, size))

    return generate_rows


strip_tiles = _for_both_sizes(strip)
sort_tile_recursive_tiles = _for_both_sizes(sort_tile_recursive)
hilbert_tiles = _for_both_sizes(hilbert)
quadtree_tiles = _for_both_sizes(quadtree)
binary_space_tiles = _for_both_sizes(binary_space)


def tiling_comparison(study):
    for case_id, objects in by_case(study.objects).items():
        methods = strip, sort_tile_recursive, hilbert, quadtree, binary_space
        bounds = {m.__name__: [tile[-4:] for tile in m(objects, 512)] for m in methods}
        bounds["fixed_grid"] = fixed_grid(objects, 512).tiles.values()
        for method, boxes in bounds.items():
            loads = [
                sum(exact.boxes_intersect(box, o.box) for o in objects) for box in boxes
            ]
            load_stats = sum(loads) / len(objects), statistics.pstdev(loads)
            yield case_id, method, len(loads), sum(loads), max(loads), *load_stats


def check_approx_balanced_tiles(study, rows, size=512):
    actual = group_by(rows, lambda row: row[0])
    cases = by_case(study.objects)
    assert actual.keys() == cases.keys()
    for case_id, objects in cases.items():
        centres, boxes = [o.shape.centre for o in objects], [
            row[2:6] for row in actual[case_id]
        ]
        num_tiles = math.ceil(math.sqrt(len(objects) / size)) ** 2
        assert sorted(row[1] for row in actual[case_id]) == list(
            range(1, num_tiles + 1)
        )
        assert exact.bounding_box(boxes) == extent(objects)
        covered_area = sum(exact.rectangle(*box).area for box in boxes)
        assert covered_area == exact.rectangle(*extent(objects)).area
        assert not any(
            exact.boxes_intersect(a, b, -1e-9) for a, b in combinations(boxes, 2)
        )
        max_ties = max(max(Counter(axis).values()) for axis in zip(*centres))
        for _, _, x0, y0, x1, y1, object_count in actual[case_id]:
            assert object_count == sum(
                x0 <= x < x1 and y0 <= y < y1 for x, y in centres
            )
            assert (
                abs(object_count - len(objects) / num_tiles)
                <= 0.25 * len(objects) / num_tiles + 2 * max_ties
            )


def check_estimate_join_size(study, rows):
    pairs = {
        (*key, len(a), len(b)): (a, b) for key, a, b in dataset_pairs(study.objects)
    }
    assert_same_rows([row[:-1] for row in rows], pairs)
    for *key, estimate in rows:
        exact_count = sum(1 for _ in box_pairs(*pairs[tuple(key)]))
        assert estimate >= 0 and abs(estimate - exact_count) <= 0.15 * exact_count + 20
