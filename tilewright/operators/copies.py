"""Collapse large groups of duplicate shapes so that each group is processed once.

Without this, joining m copies of one shape with n copies of another takes m * n comparisons.
Small groups are left as they are: they are cheap, and most inputs then need no extra join at all.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from tilewright.functions.boxes import BBOX_COLUMNS
from tilewright.workspace import (
    SizedDataFrame,
    prepare_lookup,
    materialize,
    sized,
    materialize_with_stats,
)

# Groups with at least this many rows are collapsed.
FOLD_FROM = 8
# Up to this many candidate duplicates are looked up by id; above it, the table is rewritten.
FEW_COPIES = 1_000_000
# Target number of a group's rows per task when results are joined back to them.
COPIES_PER_TASK = 1024
_MAX_TASKS = 65536


@dataclass(frozen=True)
class DuplicateGroups:
    """A shape table with one *representative* row for each large group of duplicates.

    ``marked`` has all rows, with their representative's id in ``copy_of`` and their group's size
    in ``copies``. ``groups`` lists the large groups, and is None if there are none.
    """

    marked: DataFrame
    id_column: str
    groups: SizedDataFrame | None = None

    @property
    def originals(self) -> DataFrame:
        """The group representatives and ungrouped rows, weighted by ``copies``."""
        if self.groups is None:
            return self.marked.drop("copy_of")
        return self.marked.filter(col("copy_of") == col(self.id_column)).drop("copy_of")

    def share(self, results: DataFrame, how: str = "left") -> DataFrame:
        """Join every row to its representative's results, using ``copy_of`` as the join key.

        Large groups are salted to keep their rows distributed across tasks.
        """
        if self.groups is None:
            return self.marked.join(results, "copy_of", how)
        num_salts = least(ceil(col("copies") / COPIES_PER_TASK), lit(_MAX_TASKS))
        salted = self.marked.withColumn(
            "_salt", pmod(xxhash64(self.id_column), num_salts)
        )
        max_salts = self.groups.for_join.select(
            "copy_of", (num_salts - 1).alias("_salt")
        )
        all_salts = explode(sequence(lit(0), coalesce("_salt", lit(0))))
        results = results.join(max_salts, "copy_of", "left").withColumn(
            "_salt", all_salts
        )
        return salted.join(results, ["copy_of", "_salt"], how).drop("_salt")

    def unfold(self, pairs: DataFrame, suffix: str) -> DataFrame:
        """Expand the ``suffix`` side of joined pairs from representatives to all group members."""
        if self.groups is None:
            return pairs
        renames = {
            c: c + suffix for c in self.marked.columns if c + suffix in pairs.columns
        }
        other_columns = struct(*pairs.drop(*renames.values()).columns).alias("_pair")
        results = pairs.select(
            col(self.id_column + suffix).alias("copy_of"), other_columns
        )
        expanded = self.share(results, "inner").withColumnsRenamed(renames)
        return expanded.select(*renames.values(), "_pair.*").select(*pairs.columns)


def _box_hash(keys: Sequence[str]) -> Column:
    return xxhash64(*keys, *BBOX_COLUMNS).alias("_box")


def _find_frequent_boxes(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find bounding boxes frequent enough to be worth collapsing, without reading geometry."""
    return shapes.groupBy(_box_hash(keys)).count().filter(col("count") >= FOLD_FROM)


def may_have_duplicates(shapes: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``find_duplicates`` could find any large group."""
    return not _find_frequent_boxes(shapes, keys).isEmpty()


def find_duplicates(
    shapes: DataFrame,
    keys: Sequence[str],
    id_column: str,
    order: Column | None = None,
    at_most: int | None = None,
) -> DuplicateGroups:
    """Group rows with identical ``keys`` and geometry. Ids must be unique in the table.

    A group's representative is its first row by ``order``, by default the one with the smallest id.
    ``at_most`` is a known upper bound on group size; below ``FOLD_FROM``, the search is skipped.
    """
    defaults = {"copy_of": col(id_column), "copies": lit(1).cast("long")}
    if at_most is not None and at_most < FOLD_FROM:
        return DuplicateGroups(shapes.withColumns(defaults), id_column)
    frequent_boxes, stats = materialize_with_stats(
        _find_frequent_boxes(shapes, keys), suspects=F.sum("count")
    )
    if not frequent_boxes.rows:
        return DuplicateGroups(shapes.withColumns(defaults), id_column)

    group_keys = ["_digest", *keys]
    digest = unhex(sha2("wkb", 256))
    candidates = shapes.select("*", _box_hash(keys)).join(
        frequent_boxes.for_join, "_box", "left_semi"
    )
    candidates = candidates.withColumn("_digest", digest)
    representative_id = F.min(id_column) if order is None else min_by(id_column, order)
    groups = candidates.groupBy(*group_keys).agg(
        representative_id.alias("copy_of"), count("*").alias("copies")
    )
    large_groups = sized(groups.filter(col("copies") >= FOLD_FROM))

    columns = [
        *shapes.columns,
        *(coalesce(name, defaults[name]).alias(name) for name in defaults),
    ]
    if stats["suspects"] <= FEW_COPIES:
        lookup = prepare_lookup(
            candidates.join(large_groups.for_join, group_keys).select(
                id_column, *defaults
            )
        )
        return DuplicateGroups(
            shapes.join(lookup, id_column, "left").select(*columns),
            id_column,
            large_groups,
        )
    marked = shapes.withColumn("_digest", digest).join(
        large_groups.for_join, group_keys, "left"
    )
    return DuplicateGroups(
        materialize(marked.select(*columns)), id_column, large_groups
    )


def collapse_duplicates(
    shapes: DataFrame, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Collapse each large group of duplicate shapes into one row weighted by ``copies``."""
    return find_duplicates(shapes, keys, id_column).originals


def is_collapsed(shapes: DataFrame) -> bool:
    """Return whether a table came from ``collapse_duplicates``."""
    return "copies" in shapes.columns


def pair_weight() -> Column:
    """Return the number of input pairs that a joined pair of collapsed rows represents."""
    return col("copies_a") * col("copies_b")
