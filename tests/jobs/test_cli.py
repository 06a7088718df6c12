"""End-to-end tests for every CLI command."""

import json

import pytest

from tests.jobs.test_prepare import make_document
from tests.support.rows import assert_same_rows, collect_rows
from tilewright.cli import main
from tilewright.sinks.heatmap_store import HeatmapStore
from tilewright.sinks.records import read_join_records
from tilewright.sources.files import read_partitioned_lines

FILES = {
    "a": "a1;POLYGON ((0 0,4 0,4 4,0 4,0 0))\nno outline\n",
    "b": "b1;POLYGON ((0 0,4 0,4 1,0 1,0 0))\nb2;POLYGON ((7 0,8 0,8 1,7 0))\n",
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that replaces ``@`` with ``tmp_path`` and returns captured stdout."""
    for algo, text in FILES.items():
        (tmp_path / "in" / algo).mkdir(parents=True)
        (tmp_path / "in" / algo / "01").write_text(text)

    def run_command(command: str) -> str:
        main([arg.replace("@", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out.strip()

    return run_command


def test_text_and_binary_heatmaps_match(spark, run, tmp_path):
    (tmp_path / "list").write_text("01,cohort\n02,cohort\n")
    options = "--metric Dice --grid-size 3"
    text_output = run(
        f"heatmap @/in @/out --job-id j --case-list @/list --delimiter ; {options}"
    )
    binary_output = run(
        f"binary-heatmap {run('convert @/in @/wkb --delimiter ;')} @/out {options}"
    )

    assert text_output == f"{tmp_path}/out/j"
    tiles = collect_rows(HeatmapStore(spark, text_output).tiles())
    assert ("01", "a", "b", 1, 0, 0, 4, 2, 1, 0.4) in tiles
    assert_same_rows(collect_rows(HeatmapStore(spark, binary_output).tiles()), tiles)
    manifest_df = HeatmapStore(spark, binary_output).manifest()
    assert collect_rows(manifest_df.select("objects_b", "tiles", "occupied_tiles")) == [
        (2, 9, 7)
    ]


def test_join_writes_text_records(spark, run):
    output = run("join @/in/a/01 @/in/b/01 --output @/out --delimiter ; --text")
    wkt_a = "POLYGON ((0 0,4 0,4 4,0 4,0 0))"
    wkt_b = "POLYGON ((0 0,4 0,4 1,0 1,0 0))"
    record = f"1\ta1\t{wkt_a}\t2\tb1\t{wkt_b}\t16.0\t4.0\t0.25\t0.4\t1"
    assert collect_rows(spark.read.text(output)) == [(record,)]


@pytest.mark.parametrize(
    "command, columns, wanted",
    [
        (
            "join @/in/a @/in/b --by-case --predicate dwithin --distance 3 --tiling none --output",
            "case_id object_id_b distance",
            [("01", "b1", 0), ("01", "b2", 3)],
        ),
        (
            "nearest @/in/a/01 @/in/b/01 -k 2 --output",
            "object_id_a neighbor_rank object_id_b distance",
            [("a1", 1, "b1", 0), ("a1", 2, "b2", 3)],
        ),
        (
            "range @/in/a @/in/b --window -1 -1 5 2 --predicate within --output",
            "set_number object_id",
            [(2, "b1")],
        ),
        (
            "describe @/in",
            "algo line_count objects span_x",
            [("a", 2, 1, 4), ("b", 2, 2, 8)],
        ),
    ],
    ids=["join", "nearest", "range", "describe"],
)
def test_single_table_commands_write_expected_rows(
    spark, run, command, columns, wanted
):
    result_df = spark.read.parquet(run(f"{command} @/out --delimiter ;"))
    assert_same_rows(collect_rows(result_df.select(*columns.split())), wanted)


def test_text_records_distinguish_cases_with_same_object_and_tile_ids(
    spark, run, tmp_path
):
    for algo, text in FILES.items():
        (tmp_path / "in" / algo / "02").write_text(text)
    output = run("join @/in/a @/in/b --by-case --output @/out --delimiter ; --text")
    records_df = read_join_records(spark, output).select(
        "case_id", "object_id_a", "tile"
    )
    assert sorted(collect_rows(records_df)) == [("01", "a1", "1"), ("02", "a1", "1")]


def test_prepared_table_results_match_raw_file_results(spark, run):
    store = (
        run("prepare @/in @/prepared --delimiter [;|] --delimiter-is-pattern")
        + "/objects"
    )
    for i, command in enumerate(["join", "nearest -k 2", "range --window 3 0 7 1"]):
        files_output = run(
            f"{command} @/in/b @/in/a --by-case --delimiter ; --output @/f{i}"
        )
        store_output = run(f"{command} b a --store {store} --output @/s{i}")
        dfs = [spark.read.parquet(path) for path in (store_output, files_output)]
        columns = [name for name in dfs[0].columns if not name.startswith("line_id")]
        assert not dfs[0].isEmpty()
        assert_same_rows(*(collect_rows(df.select(columns)) for df in dfs))
    heatmap_output = run(
        f"binary-heatmap {store} @/maps --grid-size 2 --predicate contains --cases 01"
    )
    assert (
        HeatmapStore(spark, heatmap_output).tiles().filter("statistic = 0.25").count()
        == 1
    )


def test_prepare(spark, run):
    output = run("prepare @/in @/out --delimiter ; --kinds polygon")
    assert spark.read.parquet(f"{output}/objects").count() == 3
    assert collect_rows(spark.read.parquet(f"{output}/rejected").select("reason")) == [
        ("short",)
    ]


def test_export_filters_by_case(spark, run, tmp_path):
    (tmp_path / "docs").write_text(
        "\n".join(make_document(c, "run", c, "0.5 0.5") for c in "xy")
    )
    images = (json.dumps({"case_id": c, "width": 2, "height": 4}) for c in "xy")
    (tmp_path / "images").write_text("\n".join(images))
    lines_df = read_partitioned_lines(
        spark, run("export @/docs @/images @/out --case y")
    )
    assert collect_rows(lines_df.select("line")) == [("y\tPOLYGON ((1.0 2.0))",)]


def test_invalid_options_exit_with_error_message(run, capsys):
    with pytest.raises(SystemExit):
        run("join @/in/a @/in/b --predicate dwithin --output @/out")
    assert "a distance goes with" in capsys.readouterr().err
