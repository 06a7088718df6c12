"""Merge the change log of curator edits into stored lines and heatmaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, struct

from tilewright.jobs.heatmaps import HeatmapSettings, write_heatmaps
from tilewright.operators.pairwise import DatasetPairs
from tilewright.sinks.heatmap_store import HeatmapStore
from tilewright.sinks.versioned import VersionedTable
from tilewright.sources.lines import load_objects, materialize_objects
from tilewright.workspace import sized

LINE_COLUMNS = ("line_id", "algo", "case_id", "line", "edit_id")

MERGED_LINES_SQL = """
WITH winners AS (
    SELECT * FROM polygon_edits
    WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC
    ) = 1
)
SELECT line_id, algo, case_id, line, CAST(NULL AS BIGINT) AS edit_id
FROM polygon_lines ANTI JOIN winners USING (line_id)
UNION ALL
SELECT line_id, algo, case_id, line, edit_id FROM winners WHERE op = 'upsert'
"""


def filter_valid_edits(edits: DataFrame) -> DataFrame:
    """Keep only upserts and deletes; other change log entries are comments or errors."""
    return edits.filter(col("op").isin("upsert", "delete"))


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest edit for each ``line_id``, with the line's edit count as ``edits``.

    Null ``edited_at`` timestamps sort earliest. Ties are broken by the highest ``edit_id``.
    """
    latest_edit = F.max(struct("edited_at", "edit_id", "op", "algo", "case_id", "line"))
    edits_by_line = edits.groupBy("line_id").agg(
        count("*").alias("edits"), latest_edit.alias("winner")
    )
    return edits_by_line.select("line_id", "edits", "winner.*")


def to_merge_target(lines: DataFrame) -> DataFrame:
    """Convert raw lines to the merge target schema, with a null ``edit_id``."""
    return lines.withColumn("edit_id", lit(None).cast("long")).select(*LINE_COLUMNS)


class CompactedChangeLog:
    """A change log compacted to the latest edit per line, regardless of row order or duplicates."""

    def __init__(self, edits: DataFrame):
        latest_edits = sized(get_latest_edits(filter_valid_edits(edits)))
        self._edited = latest_edits.for_join.select("line_id")
        self._upserts = latest_edits.frame.filter("op = 'upsert'").select(*LINE_COLUMNS)

    def applied_to(self, lines: DataFrame) -> DataFrame:
        """Return ``lines`` with all inserts, updates and deletes applied."""
        return lines.join(self._edited, "line_id", "left_anti").unionByName(
            self._upserts
        )

    def touched_cases(self, lines: DataFrame, algos: tuple[str, ...]) -> DataFrame:
        """Return the cases in which lines of the given algorithms are added, removed or updated."""
        affected_lines = lines.join(self._edited, "line_id", "left_semi").unionByName(
            self._upserts
        )
        return (
            affected_lines.filter(col("algo").isin(*algos)).select("case_id").distinct()
        )


def merge_edits(table: VersionedTable, edits: DataFrame) -> None:
    """Atomically merge a full change log into stored lines. Readers never see a partial update."""
    table.commit(CompactedChangeLog(edits).applied_to(table.latest()))


def write_heatmaps_from_lines(
    store: HeatmapStore,
    lines: DataFrame,
    settings: HeatmapSettings,
    cases: DataFrame | None = None,
) -> None:
    """Build and write heatmaps from ``lines`` for the given cases (all by default)."""
    lines = lines.filter(col("algo").isin(*settings.algos))
    if cases is None:
        cases = lines.select("case_id").distinct()
    else:
        selected_cases = sized(cases)
        lines = lines.join(selected_cases.for_join, "case_id", "left_semi")
        cases = selected_cases.frame
    algo_pair = explode(lit(settings.algo_pairs).cast("array<array<string>>"))
    case_pairs = cases.withColumn("pair", algo_pair)
    requested_pairs = case_pairs.selectExpr(
        "case_id", "pair[0] AS algo_a", "pair[1] AS algo_b"
    )
    write_heatmaps(
        store,
        DatasetPairs(materialize_objects(load_objects(lines))),
        requested_pairs,
        settings,
    )


def refresh_maps(
    store: HeatmapStore, lines: DataFrame, edits: DataFrame, settings: HeatmapSettings
) -> None:
    """Incrementally refresh heatmaps built from ``lines``, recomputing only the edited cases."""
    change_log = CompactedChangeLog(edits)
    affected_cases = change_log.touched_cases(lines, settings.algos)
    write_heatmaps_from_lines(
        store, change_log.applied_to(lines), settings, affected_cases
    )
