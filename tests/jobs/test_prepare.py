"""Tests for ingesting text files and JSON documents."""

import json

import pytest
from pyspark.errors import AnalysisException

from tests.support import exact
from tests.support.frames import frame
from tests.support.rows import assert_same_rows, group_by, collect_rows
from tests.support.study import NEW, field
from tilewright.jobs.prepare import (
    describe_datasets,
    export_polygon_files,
    prepare_datasets,
    repair_datasets,
)
from tilewright.sources.case_list import read_case_ids
from tilewright.sources.documents import read_json_documents, read_json_images
from tilewright.sources.files import read_partitioned_lines
from tilewright.sources.lines import LineFormat, load_objects


def test_every_line_is_loaded_or_quarantined(spark, base, lines, objects, tmp_path):
    stored_df = prepare_datasets(spark, base, str(tmp_path))
    expected = [
        (o.algo, o.case_id, field(o.line, 0), exact.to_wkb(o.shape)) for o in objects
    ]
    assert_same_rows(
        collect_rows(stored_df.select("algo", "case_id", "object_id", "wkb")), expected
    )
    assert stored_df.select("line_id").distinct().count() == len(objects)

    valid_line_ids = {o.line_id for o in objects}
    quarantine_df = spark.read.parquet(f"{tmp_path}/rejected").select("case_id", "line")
    invalid_lines = [
        (row.case_id, row.line) for row in lines if row.line_id not in valid_line_ids
    ]
    assert_same_rows(collect_rows(quarantine_df), invalid_lines)

    with pytest.raises(AnalysisException, match="already exists"):
        prepare_datasets(spark, base, str(tmp_path))


def test_describe_datasets_includes_empty_files(spark, base, lines):
    datasets = group_by(lines, lambda row: (row.algo, row.case_id))
    expected = [(*key, len(rows)) for key, rows in datasets.items()] + [
        (NEW, "junk", 0)
    ]
    summary_df = describe_datasets(spark, base).select("algo", "case_id", "line_count")
    assert_same_rows(collect_rows(summary_df), expected)


def test_reads_only_requested_files(spark, base):
    (input_file,) = read_partitioned_lines(
        spark, base, algos=[NEW], cases=["007", "absent"]
    ).inputFiles()
    assert input_file.endswith(f"/{NEW}/007")


@pytest.mark.parametrize("spelling", ["{}/", "file:{}", "file://{}", "{}/edge-v1/.."])
def test_accepts_equivalent_base_paths(spark, base, spelling):
    lines_df = read_partitioned_lines(
        spark, spelling.format(base), algos=[NEW], cases=["007"]
    )
    assert set(collect_rows(lines_df.select("algo", "case_id"))) == {(NEW, "007")}


def test_numbered_format_handles_mixed_line_endings_and_invalid_numbers(
    spark, tmp_path
):
    wkt = "POLYGON ((0 0,1 0,1 1,0 0))"
    (tmp_path / "in" / "a").mkdir(parents=True)
    # Synthetic input with deliberately malformed line numbers.
    text = f"1\tx\t{wkt}\r\n\r\nseven\ty\t{wkt}\r2\tz%0A%250A\t{wkt}\n"
    (tmp_path / "in" / "a" / "c").write_bytes(text.encode())
    stored_df = prepare_datasets(
        spark, f"{tmp_path}/in", f"{tmp_path}/out", LineFormat(numbered=True)
    )
    assert sorted(collect_rows(stored_df.select("line_id", "object_id"))) == [
        (1, "x"),
        (2, "z\n%0A"),
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/rejected").select(
        "reason", "line"
    )
    assert sorted(collect_rows(quarantine_df)) == [
        ("blank", ""),
        ("unnumbered", f"seven\ty\t{wkt}"),
    ]


def test_large_case_list_is_read_in_line_order(spark, tmp_path):
    case_list_path = tmp_path / "cases.csv"
    case_list_path.write_text(
        "".join(f"{n:03},cohort,{'remark ' * 15_000}\n" for n in range(700))
    )
    assert case_list_path.stat().st_size > 64 << 20
    assert len(read_case_ids(spark, str(case_list_path))) == 700
    assert read_case_ids(spark, str(case_list_path), 400) == [
        f"{n:03}" for n in range(400)
    ]


def test_repair_is_idempotent_and_output_loads_without_rejects(spark, base, tmp_path):
    first_pass_df = repair_datasets(
        read_partitioned_lines(spark, base), f"{tmp_path}/once"
    )
    second_pass_df = repair_datasets(
        read_partitioned_lines(spark, f"{tmp_path}/once"), f"{tmp_path}/twice"
    )
    assert {status for (status,) in collect_rows(first_pass_df.select("status"))} > {
        "valid",
        "repaired",
    }
    expected_df = first_pass_df.filter("status != 'dropped'").selectExpr(
        "case_id", "'valid'", "wkt"
    )
    assert_same_rows(
        collect_rows(second_pass_df.select("case_id", "status", "wkt")),
        collect_rows(expected_df),
    )


def test_load_objects_with_constant_id_and_geometry_type_filter(spark):
    lines_df = frame(spark, line=["POINT (1 2);x", "POLYGON ((0 0,1 0,1 1,0 0))", None])
    point_format = LineFormat(
        delimiter=";", shape_field=0, constant_id="none", kinds=("POINT",)
    )
    objects_df = load_objects(lines_df, point_format)
    assert collect_rows(objects_df.select("object_id", "minx", "maxy")) == [
        ("none", 1.0, 2.0)
    ]


@pytest.mark.parametrize("settings", [{"shape_field": 0}, {"kinds": ("CIRCLE",)}])
def test_rejects_invalid_line_formats(settings):
    with pytest.raises(ValueError):
        LineFormat(**settings)


def make_document(object_id, execution_id, case_id, ring) -> str:
    provenance = {"analysis_execution_id": execution_id, "image": {"case_id": case_id}}
    geometry = {"coordinates": [[ring]]}
    return json.dumps(
        {"_id": object_id, "provenance": provenance, "geometry": geometry}
    )


def test_exports_selected_execution_from_json(spark, tmp_path):
    ring = "0 0, 0.5 0, 0.5 0.25, 0 0"
    documents = [
        make_document({"$oid": "a1"}, "run", "c", ring),
        make_document({"$oid": "a1"}, "run", "c", ring),
        make_document("a2", "run", "c", "0 0, 1"),
        make_document("a3", "run", "unregistered", ring),
        make_document("a4", "other run", "c", ring),
    ]
    images = [
        json.dumps({"case_id": "c", "width": width, "height": 40}) for width in (100, 7)
    ]
    (tmp_path / "documents.json").write_text("\n".join(documents))
    (tmp_path / "images.json").write_text("\n".join(images))

    export_polygon_files(
        read_json_documents(spark, f"{tmp_path}/documents.json"),
        read_json_images(spark, f"{tmp_path}/images.json"),
        f"{tmp_path}/out",
        execution_id="run",
    )
    expected_line = "a1\tPOLYGON ((0.0 0.0,50.0 0.0,50.0 10.0,0.0 0.0))"
    assert collect_rows(
        read_partitioned_lines(spark, f"{tmp_path}/out").drop("line_id")
    ) == [("run", "c", expected_line)]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/_unusable/documents")
    reasons = dict(collect_rows(rejected_df.select("object_id", "reason")))
    assert reasons == {"a2": "bad_coordinates", "a3": "no_image"}
