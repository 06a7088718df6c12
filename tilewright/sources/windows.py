"""Validation of slide viewer window queries, which request a dataset's objects in a rectangle."""

from pyspark.sql import DataFrame

from tilewright.frames import once_per_id
from tilewright.functions.boxes import Box
from tilewright.functions.finite import is_finite


def clean_window_requests(requests: DataFrame) -> DataFrame:
    """Return deduplicated requests with non-null dataset keys and finite, ordered bounds.

    Windows with zero width or height are allowed. Also supports streaming DataFrames.
    """
    box = Box.of()
    all_finite = (
        is_finite(box.minx)
        & is_finite(box.miny)
        & is_finite(box.maxx)
        & is_finite(box.maxy)
    )
    is_ordered = (box.minx <= box.maxx) & (box.miny <= box.maxy)
    keyed_df = requests.filter("algo IS NOT NULL AND case_id IS NOT NULL")
    return once_per_id(keyed_df.filter(all_finite & is_ordered), "window_id")
