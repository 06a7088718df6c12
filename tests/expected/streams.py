"""Expected final results of the streaming queries, independent of arrival order and batching."""

from collections import defaultdict

from tests.expected.heatmaps import scores_by_corner_tile
from tests.expected.joins import window_matches
from tests.expected.loading import datasets, edit_histories, exported_documents
from tests.expected.tiles import extent
from tests.support.rows import group_by, mean
from tests.support.study import meeting, parse_objects


def stream_load_polygons(study):
    for key, lines, count, box in datasets(study):
        latest = max((row.written_at for row in lines if row.written_at), default=None)
        yield *key, count, len(lines) - count, *box, latest


def stream_heatmap(study):
    return [
        (*tile, len(scores), mean(scores))
        for tile, scores in scores_by_corner_tile(study, 256).items()
    ]


def stream_region_counts(study):
    areas_by_key = defaultdict(list)
    for o, region in meeting([o for o in study.objects if o.written_at], study.regions):
        hour = o.written_at.replace(minute=0, second=0, microsecond=0)
        areas_by_key[region.region_id, o.algo, hour].append(o.shape.area)
    return [(*key, len(areas), sum(areas)) for key, areas in areas_by_key.items()]


def stream_range_queries(study):
    for window, objects in window_matches(study):
        area = sum(o.shape.area for o in objects)
        yield window.window_id, window.requested_at, len(objects), area


def stream_apply_edits(study):
    for line_id, (*earlier, latest) in edit_histories(study).items():
        deleted = latest.op == "delete"
        area = next(
            (o.shape.area for o in parse_objects([latest]) if not deleted), None
        )
        yield line_id, len(
            earlier
        ) + 1, latest.edit_id, latest.algo, latest.case_id, deleted, area


def stream_export_documents(study):
    for key, docs in group_by(
        exported_documents(study), lambda d: (d.algo, d.case_id)
    ).items():
        yield *key, len(docs), sum(len(d.shape.points) for d in docs), *extent(docs)
