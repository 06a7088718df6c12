"""Expected results for heatmaps and other per-tile aggregations."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, product

from tests.expected.loading import exported_documents, merged_lines
from tests.expected.tiles import Grid, extent, quadtree
from tests.support import exact
from tests.support.graphs import components
from tests.support.rows import assert_same_rows, close, group_by, mean
from tests.support.study import (
    BASIN,
    NEW,
    OLD,
    by_case,
    dataset_pairs,
    parse_objects,
    related_pairs,
    shapes,
    with_shapes,
)


def _map_grid(objects, size):
    return Grid.even(extent(objects), (size - 1, size - 1), extra=1)


def _mean_heatmap(grid, left, right, metric="jaccard", predicate="intersects"):
    scores = defaultdict(list)
    for a, b, relation in related_pairs(left, right, predicate):
        for tile_id in grid.met_by(a.box) & grid.met_by(b.box):
            scores[tile_id].append(getattr(relation, metric))
    return [
        (t, *box, len(scores[t]), mean(scores[t], 0)) for t, box in grid.tiles.items()
    ]


def mean_heatmaps(objects, metric="jaccard", size=32):
    for key, a, b in dataset_pairs(objects):
        yield from (
            (*key, *row) for row in _mean_heatmap(_map_grid(a + b, size), a, b, metric)
        )


def _drop_algo_columns(rows):
    return [(row[0], *row[3:]) for row in rows]


def heatmap_jaccard(study):
    return mean_heatmaps(study.objects)


def heatmap_dice(study):
    return mean_heatmaps(study.objects, "dice")


def heatmap_tile_dice(study, size=32):
    for key, left, right in dataset_pairs(study.objects):
        grid = _map_grid(left + right, size)
        tile_objects = defaultdict(list)
        for o in left + right:
            for tile_id in grid.met_by(o.box):
                tile_objects[tile_id, o.algo].append(o)
        for tile_id, box in grid.tiles.items():
            a = tile_objects[tile_id, key[1]]
            b = tile_objects[tile_id, key[2]]
            score = 0
            if a and b:
                area_a, area_b, overlap = exact.layer_overlap_areas(
                    shapes(a), shapes(b)
                )
                score = 2 * overlap / (area_a + area_b)
            yield *key, tile_id, *box, len(a), len(b), score


def heatmap_listed_cases(study):
    cohort_objects = [o for o in study.of(OLD, NEW) if o.case_id in study.cohorts]
    return _drop_algo_columns(mean_heatmaps(cohort_objects, size=64))


def binary_store_study(study):
    cohort_objects = [
        o for o in study.of(BASIN, NEW, "net-v3") if o.case_id in study.cohorts
    ]
    for predicate, (key, a, b) in product(
        ["overlaps", "within"], dataset_pairs(cohort_objects)
    ):
        tiles = _mean_heatmap(_map_grid(a + b, 32), a, b, predicate=predicate)
        yield from ((predicate, *key, *row) for row in tiles)


def heatmap_batch_resume(study):
    heatmaps = group_by(mean_heatmaps(study.of(BASIN, OLD, NEW)), lambda row: row[:3])
    cases = by_case(study.table("polygon_lines"))
    for case_id, algos in product(cases, combinations([BASIN, OLD, NEW], 2)):
        scores = [row[-1] for row in heatmaps[case_id, *algos]]
        status = "done" if scores else "missing_input"
        yield case_id, *algos, status, len(scores), sum(s > 0 for s in scores), mean(
            scores
        )


def binary_objects(study):
    records = study.table("wkb_objects")
    return with_shapes(
        records, lambda row: exact.usable(exact.parse_polygon_wkb(row.wkb))
    )


def heatmap_binary(study):
    return mean_heatmaps(binary_objects(study))


def documents_to_heatmap(study):
    return mean_heatmaps(
        [d for d in exported_documents(study) if exact.is_valid(d.shape)]
    )


def refresh_heatmaps(study):
    objects = parse_objects(
        row for row in merged_lines(study) if row.algo in (OLD, NEW)
    )
    return _drop_algo_columns(mean_heatmaps(objects))


def heatmap_integer_grid(study):
    for (case_id, _, _), a, b in dataset_pairs(study.of(OLD, NEW)):
        box, axes = extent(a + b), []
        for low, high in zip(box[:2], box[2:]):
            step = Fraction(high - low) / 31
            if low >= 0 and step >= 1:
                starts = range(math.floor(low), math.ceil(high) + 1, math.floor(step))
                axes.append([(start, start + step) for start in starts])
        if len(axes) == 2:
            yield from ((case_id, *row) for row in _mean_heatmap(Grid(*axes), a, b))


def heatmap_adaptive_tiles(study):
    cases = by_case(study.objects)
    for (case_id, _, _), left, right in dataset_pairs(study.of(OLD, NEW)):
        pairs = related_pairs(left, right)
        for path, _, *box in quadtree(cases[case_id], 32):
            scores = [
                p[2].jaccard
                for p in pairs
                if all(exact.boxes_intersect(box, o.box) for o in p[:2])
            ]
            yield case_id, path, *box, len(scores), mean(scores, 0)


def worst_tiles(study):
    scored = (row for row in heatmap_jaccard(study) if row[-2])
    for key, tiles in group_by(scored, lambda row: row[:3]).items():
        worst = sorted(tiles, key=lambda row: (round(row[-1], 9), -row[-2], row[3]))[
            :10
        ]
        yield from ((*key, rank, *row[3:]) for rank, row in enumerate(worst, 1))


def scores_by_corner_tile(study, tile_size, left_algo=OLD, right_algo=NEW):
    """Group the Jaccard scores of intersecting pairs by (case, tile x, tile y).

    Each pair is assigned to the tile containing the minimum corner of its bounding box overlap.
    """
    scores = defaultdict(list)
    for a, b, relation in related_pairs(study.of(left_algo), study.of(right_algo)):
        tile = (int(max(a.box[axis], b.box[axis]) // tile_size) for axis in (0, 1))
        scores[a.case_id, *tile].append(relation.jaccard)
    return scores


def heatmap_version_change(study):
    old, new = (scores_by_corner_tile(study, 256, BASIN, algo) for algo in (OLD, NEW))
    for tile in {*old, *new}:
        delta = (
            round(mean(new[tile]) - mean(old[tile]), 9)
            if old[tile] and new[tile]
            else None
        )
        yield *tile, len(old[tile]), len(new[tile]), mean(old[tile]), mean(
            new[tile]
        ), delta


def heatmap_pyramid(study):
    for level in range(11):
        for (case_id, *tile), scores in scores_by_corner_tile(
            study, 128 * 2**level
        ).items():
            yield case_id, level, *tile, len(scores), mean(scores)


def disagreement_zones(study):
    by_tile = scores_by_corner_tile(study, 64)
    low_score_tiles = {
        tile: scores for tile, scores in by_tile.items() if round(mean(scores), 9) < 0.5
    }
    tile_offsets = product(low_score_tiles, product((-1, 0, 1), repeat=2))
    edges = (
        ((case_id, x, y), (case_id, x + dx, y + dy))
        for (case_id, x, y), (dx, dy) in tile_offsets
    )
    zone_ids = components(
        low_score_tiles, (edge for edge in edges if edge[1] in low_score_tiles)
    )
    for zone_id, tiles in group_by(low_score_tiles, zone_ids.get).items():
        scores = [score for tile in tiles for score in low_score_tiles[tile]]
        box = exact.bounding_box(
            (64 * x, 64 * y, 64 * x + 64, 64 * y + 64) for _, x, y in tiles
        )
        yield *zone_id, len(tiles), len(scores), mean(scores), *box


def _tile(x, y, tile_size):
    return exact.rectangle(
        x * tile_size, y * tile_size, (x + 1) * tile_size, (y + 1) * tile_size
    )


def _centre_tile(o, tile_size):
    return tuple(int(coord // tile_size) for coord in o.shape.centre)


def density_map(study):
    totals = defaultdict(lambda: [0, 0])
    for o in study.objects:
        totals[o.algo, o.case_id, *_centre_tile(o, 256)][0] += 1
        x0, y0, x1, y1 = (int(bound // 256) for bound in o.box)
        for x, y in product(range(x0, x1 + 1), range(y0, y1 + 1)):
            totals[o.algo, o.case_id, x, y][1] += exact.Relation(
                o.shape, _tile(x, y, 256)
            ).shared
    return [(*tile, *values) for tile, values in totals.items() if any(values)]


def check_approx_tile_dice(study, rows):
    datasets = {key[0]: (a, b) for key, a, b in dataset_pairs(study.of(OLD, NEW))}
    objects = (o for a, b in datasets.values() for o in a + b)
    by_tile = group_by(objects, lambda o: (o.case_id, *_centre_tile(o, 512)))
    assert_same_rows(
        [row[:4] for row in rows], [(*t, len(objs)) for t, objs in by_tile.items()]
    )
    for case_id, x, y, _, area_a, area_b, overlap, dice in rows:
        tile = _tile(x, y, 512)
        candidates = (
            [o for o in objs if exact.boxes_intersect(o.box, tile.box)]
            for objs in datasets[case_id]
        )
        a, b = map(shapes, candidates)
        areas = exact.areas_by_layers({"a": a, "b": b, "t": [tile]})
        for estimate, layers in (area_a, "at"), (area_b, "bt"), (overlap, "abt"):
            exact_area = sum(
                area for layer_set, area in areas.items() if layer_set >= set(layers)
            )
            assert abs(estimate - exact_area) <= 0.05 * exact_area + 50
        assert 0 <= overlap <= min(area_a, area_b)
        assert close(dice, 2 * overlap / (area_a + area_b) if area_a + area_b else 0)
