"""Parsing of scored detection boxes in the format ``class|score|object id|WKT|note``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim

from tilewright.functions.text import parse_finite_double
from tilewright.sources.lines import LineFormat, load_objects

DETECTION_FORMAT = LineFormat(delimiter="|", shape_field=3)


def load_detections(lines: DataFrame) -> DataFrame:
    """Return the usable lines as a shape table with ``class_name`` and a nullable ``score``."""
    score = parse_finite_double(trim(DETECTION_FORMAT.field(1)))
    attributes = {"class_name": DETECTION_FORMAT.field(0), "score": score}
    return load_objects(lines, DETECTION_FORMAT).withColumns(attributes)
