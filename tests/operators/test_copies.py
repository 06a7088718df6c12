"""Test deduplicating identical shapes and joining results back to the input rows."""

from tests.support import exact
from tests.support.frames import frame, create_shapes_df
from tests.support.rows import assert_same_rows, collect_rows
from tilewright.operators.copies import find_duplicates

SQUARE = exact.rectangle(0, 0, 4, 4)
# Has the same bounding box as SQUARE but is not a duplicate.
TRIANGLE = exact.parse_wkt("POLYGON ((0 0,4 0,4 4,0 0))")


def test_deduplicates_only_large_groups_of_identical_shapes_per_plane(spark, any_scale):
    shapes_df = create_shapes_df(
        spark, [TRIANGLE] + [SQUARE] * 12, plane=[0] * 11 + [1] * 2
    )
    duplicates = find_duplicates(shapes_df, ["plane"], "id")
    counts = collect_rows(duplicates.originals.select("id", "copies"))
    assert_same_rows(counts, [(0, 1), (1, 10), (11, 1), (12, 1)])

    results_df = frame(spark, copy_of=[1, 1, 11], result=["a", "b", "c"])
    expected = [(row_id, result) for row_id in range(1, 11) for result in "ab"]
    expected += [(0, None), (11, "c"), (12, None)]
    assert_same_rows(
        collect_rows(duplicates.share(results_df).select("id", "result")), expected
    )
