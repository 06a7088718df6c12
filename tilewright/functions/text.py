"""Column functions for parsing and formatting delimited text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, col, concat_ws, get, split, when

from tilewright.functions.finite import is_finite

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def split_fields(line: Column | str, delimiter: str, is_regex: bool = False) -> Column:
    """Split a line on a literal delimiter or Java regex, preserving empty fields and quotes."""
    escaped = re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", delimiter)
    return split(line, delimiter if is_regex else escaped, -1)


def select_fields(
    line: Column | str, delimiter: str, positions: Sequence[int]
) -> Column:
    """Join the fields at the given 1-based positions with tabs, skipping missing fields.

    Selects all fields if ``positions`` is empty.
    """
    fields = split_fields(line, delimiter)
    return concat_ws(
        "\t", *([get(fields, position - 1) for position in positions] or [fields])
    )


def parse_finite_double(text: Column) -> Column:
    """Parse text as a double, returning null unless it is a finite decimal number."""
    number = text.try_cast("double")
    return when(text.rlike(rf"\A{DECIMAL_PATTERN}\z") & is_finite(number), number)


def format_tsv_record(*values: Column | str) -> Column:
    """Format values as a TSV record. Nulls become empty fields to preserve field positions."""
    columns = (col(value) if isinstance(value, str) else value for value in values)
    return array_join(array(*(column.cast("string") for column in columns)), "\t", "")
