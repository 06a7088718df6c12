"""Reader for a study's case list: ``case id,cohort,remark`` lines with no header or quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
    trim,
)

from tilewright.functions.text import split_fields
from tilewright.storage import literal


def _field(index: int) -> Column:
    return nullif(trim(get(split_fields("line", ","), index)), lit(""))


def parse_case_list(lines: DataFrame) -> DataFrame:
    """Parse ``line`` into ``case_id`` and ``cohort``, keeping the lowest ``line_no`` per case."""
    entries = lines.select(
        "line_no", _field(0).alias("case_id"), _field(1).alias("cohort")
    )
    cases = entries.filter("case_id IS NOT NULL").groupBy("case_id")
    return cases.agg(min_by("cohort", "line_no").alias("cohort"))


def read_case_ids(
    spark: SparkSession, path: str, max_lines: int | None = None
) -> list[str]:
    """Read the sorted, distinct case IDs, optionally from only the first ``max_lines`` lines."""
    split_cols = "_metadata.file_path", "_metadata.file_block_start"
    sort_key = struct(*split_cols, monotonically_increasing_id()).alias("line_no")
    lines = spark.read.text(literal(path)).select(sort_key, col("value").alias("line"))
    if max_lines is not None:
        lines = lines.orderBy("line_no").limit(max_lines)
    return sorted(
        row.case_id for row in parse_case_list(lines).select("case_id").collect()
    )
