"""Compare every query with its brute-force implementation on typical and edge-case data."""

import importlib
import inspect
import pkgutil

import duckdb
import pytest

from tests.expected import learning as expected_learning
from tests.support.rows import assert_same_rows, collect_rows, assert_query_result
from tilewright import plans
from tilewright.jobs.edits import MERGED_LINES_SQL
from tilewright.plans import learning
from tilewright.plans.loading import merge_polygon_edits
from tilewright.plans.streams import stream_export_documents
from tilewright.sources.tables import SCHEMAS
from tilewright.streaming.documents import EXPORT_SUMMARY_SQL


def discover_queries(module) -> list:
    return [
        function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


QUERIES = [
    query
    for module in pkgutil.iter_modules(plans.__path__, "tilewright.plans.")
    for query in discover_queries(importlib.import_module(module.name))
]


@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_brute_force(spark, study, query):
    module_name = query.__module__.rpartition(".")[2]
    expected_module = importlib.import_module(f"tests.expected.{module_name}")
    assert_query_result(
        expected_module, query.__name__, study, collect_rows(query(spark, study.folder))
    )


@pytest.mark.parametrize("query", discover_queries(learning))
def test_model_is_accurate_on_held_out_cases(spark, medium_study, query):
    rows = collect_rows(query(spark, medium_study.folder))
    assert_query_result(expected_learning, query.__name__, medium_study, rows)


@pytest.mark.parametrize(
    "query, sql",
    [
        (merge_polygon_edits, MERGED_LINES_SQL),
        (stream_export_documents, EXPORT_SUMMARY_SQL),
    ],
    ids=["merged_lines", "export_summary"],
)
def test_query_matches_duckdb_sql(spark, study, query, sql):
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.read_parquet(f"{study.folder}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_rows(
            collect_rows(query(spark, study.folder)), conn.sql(sql).fetchall()
        )
