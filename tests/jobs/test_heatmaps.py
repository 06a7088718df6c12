"""Tests for heatmap job output, status reporting and restart behaviour."""

import re
from pathlib import Path
from urllib.parse import unquote

import pytest

from tests.expected.heatmaps import mean_heatmaps
from tests.jobs.conftest import SPECIAL_CHARS_FILE_NAME
from tests.support.awkward_study import CROWDED
from tests.support.exact import rectangle, to_wkt
from tests.support.frames import get_physical_plan
from tests.support.rows import assert_same_rows, collect_rows
from tests.support.study import NEW, OLD
from tilewright.jobs import inputs
from tilewright.jobs.heatmaps import (
    run_heatmap_job,
    run_heatmaps,
    run_heatmaps_from_case_list,
    read_heatmap_summary,
)
from tilewright.jobs.inputs import ObjectStore
from tilewright.jobs.prepare import convert_datasets
from tilewright.sinks.heatmap_store import HeatmapStore
from tilewright.sinks.versioned import VersionedTable

SIZE = 4


def text_file_mtimes(job_dir) -> dict:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(job_dir).glob("case_id=*/map=*/*.txt")
    }


def indexed_tiles(job_dir) -> list[tuple]:
    """Read the tiles listed in the latest complete index, using only the text files."""
    success_markers = Path(job_dir).glob("_current/version=*/*/_SUCCESS")
    index_dir = max(
        success_markers, key=lambda path: int(path.parts[-3].removeprefix("version="))
    ).parent
    tiles = []
    for entry in (
        line
        for part in index_dir.glob("*.txt")
        for line in part.read_text().splitlines()
    ):
        map_dir, *key = entry.split("\t")
        (file,) = Path(job_dir, map_dir).glob("*.txt")
        rows = (map(float, line.split("\t")) for line in file.read_text().splitlines())
        tiles += [(*map(unquote, key), *tile, statistic) for statistic, *tile in rows]
    return tiles


def read_statuses(spark, job_dir) -> dict:
    return dict(
        collect_rows(
            HeatmapStore(spark, job_dir).manifest().select("case_id", "status")
        )
    )


def test_writes_one_text_file_per_heatmap_in_descending_order(
    spark, base, objects, tmp_path
):
    job_dir = run_heatmap_job(spark, base, str(tmp_path), metric="DICE", grid_size=SIZE)
    assert Path(job_dir).parent == tmp_path

    actual = []
    for path in text_file_mtimes(job_dir):
        case_id = unquote(path.parts[-3].removeprefix("case_id="))
        algo_a, algo_b, _ = (
            path.parts[-2].removeprefix("map=").replace("+", " ").split("~")
        )
        tiles = [
            list(map(float, line.split("\t"))) for line in path.read_text().splitlines()
        ]
        assert len(tiles) == SIZE**2
        assert tiles == sorted(tiles, key=lambda tile: (-tile[0], tile[1]))
        actual += [(case_id, algo_a, algo_b, *tile[1:], tile[0]) for tile in tiles]
    assert_same_rows(
        actual, [(*row[:-2], row[-1]) for row in mean_heatmaps(objects, "dice", SIZE)]
    )


def test_case_list_respects_line_limit_and_reports_missing_inputs(
    spark, base, tmp_path
):
    case_list_path = tmp_path / "cases.csv"
    case_list_path.write_text(
        f" {CROWDED} ,a\r\n\none-sided\nunknown,b\njunk\n{SPECIAL_CHARS_FILE_NAME}\n",
        "utf-8",
    )
    job_args = spark, base, str(tmp_path), [NEW, OLD], str(case_list_path)
    job_dir = run_heatmaps_from_case_list(*job_args, leading_lines=5, grid_size=SIZE)
    missing_statuses = dict.fromkeys(["one-sided", "unknown", "junk"], "missing_input")
    assert read_statuses(spark, job_dir) == {CROWDED: "done"} | missing_statuses
    assert len(text_file_mtimes(job_dir)) == 1


def crash(*args, **kwargs):
    raise OSError("stopped")


@pytest.mark.parametrize(
    "stop", [(VersionedTable, "commit"), (HeatmapStore, "_write_index")]
)
def test_restart_keeps_completed_heatmaps_and_rewrites_incomplete_ones(
    spark, base, objects, tmp_path, monkeypatch, stop
):
    def run_job(**options):
        job_args = (
            spark,
            base,
            str(tmp_path),
            [OLD, NEW],
            [CROWDED, SPECIAL_CHARS_FILE_NAME],
        )
        return run_heatmap_job(
            *job_args, job_id="job", grid_size=SIZE, cases_per_batch=1, **options
        )

    job_dir = run_job(max_batches=1)
    initial_mtimes = text_file_mtimes(job_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(*stop, crash)
        run_job()
    # Text files are published only after the manifest commit succeeds.
    unindexed_paths = text_file_mtimes(job_dir).keys() - initial_mtimes.keys()
    assert len(unindexed_paths) == (stop[0] is HeatmapStore)
    for path in unindexed_paths:
        path.write_text(path.read_text()[:20])
        path.with_name(f".{path.name}.crc").unlink()

    store = HeatmapStore(spark, run_job())
    final_mtimes = text_file_mtimes(job_dir)
    assert initial_mtimes.items() < final_mtimes.items()
    expected = list(
        mean_heatmaps([o for o in objects if o.algo in (OLD, NEW)], size=SIZE)
    )
    assert_same_rows(collect_rows(store.tiles()), expected)
    assert_same_rows(indexed_tiles(job_dir), [(*row[:-2], row[-1]) for row in expected])
    assert (
        collect_rows(read_heatmap_summary(store).select("status", "tiles"))
        == [("done", SIZE**2)] * 2
    )

    assert text_file_mtimes(run_job()) == final_mtimes
    with pytest.raises(ValueError, match="other settings"):
        run_job(metric="dice")


def write_datasets(base_dir: Path, *datasets: str) -> None:
    for dataset in datasets:
        (base_dir / dataset).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / dataset).write_text(f"1\t{to_wkt(rectangle(0, 0, 4, 4))}")


def test_processes_late_arriving_dataset_and_reports_hidden_files(
    spark, tmp_path, caplog
):
    def run_job():
        job_args = spark, f"{tmp_path}/in", str(tmp_path), ["a", "b", "c"]
        return run_heatmap_job(*job_args, job_id="job", grid_size=SIZE)

    write_datasets(tmp_path / "in", "a/x", "b/x", "a/_y", "b/_y")
    initial_mtimes = text_file_mtimes(run_job())
    write_datasets(tmp_path / "in", "c/x")
    final_mtimes = text_file_mtimes(job_dir := run_job())
    assert (len(initial_mtimes), len(final_mtimes)) == (
        1,
        3,
    ) and initial_mtimes.items() < final_mtimes.items()
    assert read_statuses(spark, job_dir) == {"x": "done", "_y": "missing_input"}
    assert "a/_y cannot be read" in caplog.text


def test_large_input_is_committed_in_multiple_batches(spark, tmp_path, monkeypatch):
    write_datasets(
        tmp_path / "in", *(f"{algo}/{case}" for algo in "ab" for case in range(40))
    )
    monkeypatch.setattr(
        inputs, "stored_sizes", lambda _, paths: [30 << 20] * len(paths)
    )
    job_dir = run_heatmap_job(spark, f"{tmp_path}/in", str(tmp_path), grid_size=SIZE)
    batch_sizes_df = HeatmapStore(spark, job_dir).manifest().groupBy("run").count()
    assert sorted(count for _, count in collect_rows(batch_sizes_df)) == [4, 18, 18]


def test_object_store_job_prunes_partitions_and_resumes(spark, base, objects, tmp_path):
    convert_datasets(spark, base, f"{tmp_path}/store")
    store = ObjectStore(spark, f"{tmp_path}/store")
    job_args = store, str(tmp_path), [OLD, NEW], [CROWDED, SPECIAL_CHARS_FILE_NAME]
    options = {"job_id": "job", "grid_size": SIZE, "batch_bytes": 1}
    assert len(text_file_mtimes(run_heatmaps(*job_args, **options, max_batches=1))) == 1
    with pytest.raises(ValueError, match="other settings"):
        run_heatmaps(*job_args, **options, predicate="within")
    tiles_df = HeatmapStore(spark, run_heatmaps(*job_args, **options)).tiles()
    expected = mean_heatmaps([o for o in objects if o.algo in (OLD, NEW)], size=SIZE)
    assert_same_rows(collect_rows(tiles_df), expected)
    assert re.search(
        r"PartitionFilters: .*algo.*case_id",
        get_physical_plan(store.objects([OLD], [CROWDED])),
    )


def test_reports_cases_that_do_not_fit_whole_pixel_grid(spark, tmp_path):
    boxes = {"fits": (0.5, 0, 8, 3), "negative": (-1, 0, 8, 3), "narrow": (0, 0, 8, 2)}
    for algo in OLD, NEW:
        (tmp_path / "in" / algo).mkdir(parents=True)
        for case_id, box in boxes.items():
            (tmp_path / "in" / algo / case_id).write_text(
                f"1\t{to_wkt(rectangle(*box))}"
            )
    paths = f"{tmp_path}/in", f"{tmp_path}/out"
    job_dir = run_heatmap_job(
        spark, *paths, grid_size=SIZE, whole_pixels=True, metric="tile_dice"
    )

    skipped_statuses = dict.fromkeys(["negative", "narrow"], "grid_does_not_fit")
    assert read_statuses(spark, job_dir) == {"fits": "done"} | skipped_statuses
    bottom_tiles_df = HeatmapStore(spark, job_dir).tiles().filter("miny = 0")
    expected = [(x, x + 2.5, 1) for x in range(0, 9, 2)]
    assert_same_rows(
        collect_rows(bottom_tiles_df.select("minx", "maxx", "statistic")), expected
    )


def test_job_without_datasets_creates_empty_store(spark, tmp_path):
    store = HeatmapStore(
        spark, run_heatmap_job(spark, f"{tmp_path}/nothing", str(tmp_path))
    )
    assert store.exists()
    assert store.tiles().isEmpty() and read_heatmap_summary(store).isEmpty()


@pytest.mark.parametrize(
    "option", [{"metric": "f1"}, {"grid_size": 1}, {"predicate": "near"}]
)
def test_rejects_invalid_settings_before_writing_output(spark, base, tmp_path, option):
    with pytest.raises(ValueError):
        run_heatmap_job(spark, base, str(tmp_path), **option)
    assert not any(tmp_path.iterdir())
