"""Shared loader that parses delimited lines into validated shapes or rejects them with a reason."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, element_at, get, length, lit, when

from tilewright.functions.batch import GEOMETRY_TYPES, fields
from tilewright.functions.boxes import BBOX_COLUMNS
from tilewright.functions.geometry import POLYGON_TYPES, SHAPE_COLUMNS, st_from_text
from tilewright.functions.text import split_fields
from tilewright.workspace import materialize_parsed

# Object columns required by the operators.
OBJECT_COLUMNS = ("line_id", "algo", "case_id", "wkb", *BBOX_COLUMNS, "area")


@dataclass(frozen=True)
class LineFormat:
    """The field layout of a delimited line containing a shape.

    Fields are 0-indexed, and the object ID immediately precedes the shape. If ``constant_id`` is
    set, it is used for every object instead. In a ``numbered`` file, each line is prefixed with
    its ``line_id`` and a tab, before field 0; see ``format_numbered_line``. The delimiter is a
    literal string, or a regular expression if ``delimiter_is_pattern`` is set.
    """

    delimiter: str = "\t"
    shape_field: int = 1
    constant_id: str | None = None
    kinds: tuple[str, ...] = POLYGON_TYPES
    numbered: bool = False
    delimiter_is_pattern: bool = False

    def __post_init__(self):
        if self.shape_field < (1 if self.constant_id is None else 0):
            raise ValueError(
                "the shape must follow the id field, unless a constant id is given"
            )
        if not self.kinds or not set(self.kinds) <= set(GEOMETRY_TYPES):
            raise ValueError(f"the kinds must be some of {', '.join(GEOMETRY_TYPES)}")

    @property
    def _fields(self) -> Column:
        return split_fields("line", self.delimiter, self.delimiter_is_pattern)

    def field(self, index: int) -> Column:
        """Return a field of the ``line`` column verbatim, or null if the index is out of range."""
        return get(self._fields, index)

    @property
    def last_field(self) -> Column:
        """The last field of the line."""
        return element_at(self._fields, -1)

    @property
    def shape_text(self) -> Column:
        """The field expected to contain WKT."""
        return self.field(self.shape_field)

    @property
    def object_id(self) -> Column:
        """The object ID field, or ``constant_id`` if set."""
        if self.constant_id is None:
            return self.field(self.shape_field - 1)
        return lit(self.constant_id)


ID_TAB_POLYGON = LineFormat()


def _with_shapes(lines: DataFrame, line_format: LineFormat, **options) -> DataFrame:
    shape_cols = fields(st_from_text(line_format.shape_text, **options))
    return lines.select("*", line_format.object_id.alias("object_id"), shape_cols)


def _is_missing_line_id(line_format: LineFormat) -> Column:
    return col("line_id").isNull() if line_format.numbered else lit(False)


def _is_usable(line_format: LineFormat) -> Column:
    return (
        col("valid")
        & col("kind").isin(*line_format.kinds)
        & ~_is_missing_line_id(line_format)
    )


def _rejection_reason(line_format: LineFormat) -> Column:
    wkt = line_format.shape_text
    allowed_types = "|".join(line_format.kinds)
    other_types = "|".join(
        k for k in (*GEOMETRY_TYPES, "GEOMETRYCOLLECTION") if k not in line_format.kinds
    )
    return (
        when(_is_usable(line_format), None)
        .when(coalesce(length("line"), lit(0)) == 0, "blank")
        .when(_is_missing_line_id(line_format), "unnumbered")
        .when(coalesce(length(wkt), lit(0)) < 4, "short")
        .when(wkt.rlike(rf"(?i)\A\s*(?:{other_types})"), "other_kind")
        .when(wkt.rlike(rf"(?i)\A\s*(?:{allowed_types})\s+EMPTY\s*\z"), "empty")
        .when(col("kind").isNull(), "unparsable")
        .otherwise("invalid")
    )


def parse_lines(
    lines: DataFrame, line_format: LineFormat = ID_TAB_POLYGON
) -> DataFrame:
    """Add ``object_id``, the shape columns and ``reason``, which is null for a usable ``line``.

    Rejection reasons, in order of precedence: blank, unnumbered, short, other_kind, empty,
    unparsable and invalid. Malformed lines never fail the job and are not repaired.
    """
    parsed_df = _with_shapes(lines, line_format)
    return parsed_df.withColumn("reason", _rejection_reason(line_format)).drop("valid")


def filter_accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter(col("reason").isNull()).drop("reason")


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, with their ``reason``."""
    return parsed_df.filter(col("reason").isNotNull()).drop("object_id", *SHAPE_COLUMNS)


def load_objects(
    lines: DataFrame,
    line_format: LineFormat = ID_TAB_POLYGON,
    bbox: Sequence[float] | None = None,
) -> DataFrame:
    """Return the usable lines as a shape table, without deduplicating.

    If ``bbox`` is given, shapes whose bounding boxes do not intersect it are dropped before
    validation.
    """
    return (
        _with_shapes(lines, line_format, near=bbox)
        .filter(_is_usable(line_format))
        .drop("valid")
    )


def materialize_objects(objects: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Materialize ``OBJECT_COLUMNS`` and any extra columns so objects are parsed only once."""
    return materialize_parsed(objects.select(*OBJECT_COLUMNS, *extra_cols))
