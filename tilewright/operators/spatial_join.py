"""Spatial joins on topological predicates and distance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from tilewright.functions.batch import fields
from tilewright.functions.boxes import Box
from tilewright.functions.distance import st_distance
from tilewright.functions.predicates import (
    RELATION_COLUMNS,
    PREDICATES,
    holds,
    bbox_prefilter,
    st_relate,
)
from tilewright.functions.scores import (
    DISTANCE_TOLERANCE,
    round_distance,
    dice,
    jaccard,
)
from tilewright.operators.box_join import box_join
from tilewright.operators.copies import (
    DuplicateGroups,
    find_duplicates,
    is_collapsed,
    may_have_duplicates,
)
from tilewright.session import limit_arrow_batches
from tilewright.workspace import materialize

JOIN_PREDICATES = (*PREDICATES, "dwithin")


def validate_predicate(predicate: str, distance: float | None = None) -> str:
    """Return the lowercase predicate name, raising ValueError if it or ``distance`` is invalid."""
    name = predicate.lower()
    if name not in JOIN_PREDICATES:
        choices = ", ".join(JOIN_PREDICATES)
        raise ValueError(f"unknown predicate {predicate!r}; choose from {choices}")
    if (name == "dwithin") != (distance is not None):
        raise ValueError(
            "a distance goes with the predicate 'dwithin', and only with it"
        )
    if distance is not None and not 0 <= distance < float("inf"):
        raise ValueError("the distance must be finite and not negative")
    return name


def _with_udf_fields(pairs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of an Arrow UDF result as columns.

    Arrow batch sizes are limited because a large geometry is repeated in each of its pairs.
    """
    limit_arrow_batches(pairs.sparkSession)
    return pairs.select("*", fields(result))


def relate_pairs(pairs: DataFrame, statistics: bool = True) -> DataFrame:
    """Add the ``RELATION_COLUMNS`` to shape pairs, plus overlap metrics if ``statistics`` is set.

    The metrics are ``intersection_area``, ``union_area``, ``jaccard`` and ``dice``.
    """
    related = _with_udf_fields(pairs, st_relate("wkb_a", "wkb_b", with_area=statistics))
    if not statistics:
        return related.drop("intersection_area")
    overlap = col("intersection_area")
    a = col("area_a")
    b = col("area_b")
    return related.withColumns(
        {
            "union_area": a + b - overlap,
            "jaccard": jaccard(overlap, a, b),
            "dice": dice(overlap, a, b),
        }
    )


def with_distance(pairs: DataFrame) -> DataFrame:
    """Add the exact ``distance`` to shape pairs."""
    return _with_udf_fields(
        pairs, struct(st_distance("wkb_a", "wkb_b").alias("distance"))
    )


def pairs_within(
    left: DataFrame,
    right: DataFrame,
    distance: Column | float,
    on: Sequence[str],
    ascending: str | None = None,
) -> DataFrame:
    """Return pairs at most ``distance`` apart, with their exact ``distance`` as a column.

    The threshold may be a column expression that varies by left row.
    """
    search_radius = distance + DISTANCE_TOLERANCE
    bbox_distance = Box.of("_a").least_distance(Box.of("_b"))
    candidates = box_join(left, right, on, search_radius, ascending).filter(
        bbox_distance <= search_radius
    )
    return with_distance(candidates).filter(round_distance("distance") <= distance)


def _both_have_duplicates(left: DataFrame, right: DataFrame, on: Sequence[str]) -> bool:
    """Check whether both sides of the join may contain duplicate shapes.

    Duplicates on one side cost no more than distinct shapes; on both sides their costs multiply.
    """
    if is_collapsed(left) or is_collapsed(right):
        return False
    return may_have_duplicates(left, on) and (
        right is left or may_have_duplicates(right, on)
    )


def _find_duplicates_without_ids(
    shapes: DataFrame, on: Sequence[str]
) -> DuplicateGroups:
    indexed = materialize(shapes.withColumn("_row", monotonically_increasing_id()))
    return find_duplicates(indexed, on, "_row")


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    predicate: str = "intersects",
    on: Sequence[str] = (),
    *,
    distance: float | None = None,
    where: Column | None = None,
    ascending: str | None = None,
    statistics: bool = True,
) -> DataFrame:
    """Join shapes that match on the ``on`` keys and satisfy ``predicate(left, right)``.

    Non-key columns are suffixed ``_a`` and ``_b``, and ``where`` is an additional filter on them.
    See ``box_join`` for ``ascending``. The result includes the ``relate_pairs`` columns, so further
    predicates can be evaluated with ``holds``.

    ``disjoint`` returns only disjoint pairs whose bounding boxes intersect. ``dwithin`` requires a
    ``distance`` threshold and adds the exact distance; it includes the ``relate_pairs`` columns
    only if ``statistics`` is set.
    """
    predicate_name = validate_predicate(predicate, distance)
    pair_filter = lit(True) if where is None else where

    def join_shapes(a: DataFrame, b: DataFrame, condition: Column) -> DataFrame:
        if predicate_name == "dwithin":
            nearby_pairs = pairs_within(a, b, distance, on, ascending).filter(condition)
            return relate_pairs(nearby_pairs) if statistics else nearby_pairs
        condition &= bbox_prefilter(predicate_name, Box.of("_a"), Box.of("_b"))
        candidates = box_join(a, b, on, ascending=ascending).filter(condition)
        return relate_pairs(candidates, statistics).filter(holds(predicate_name))

    dedup_keys = [*on, ascending] if ascending else on
    if not _both_have_duplicates(left, right, dedup_keys):
        return join_shapes(left, right, pair_filter)
    duplicates_a = _find_duplicates_without_ids(left, dedup_keys)
    duplicates_b = (
        duplicates_a
        if right is left
        else _find_duplicates_without_ids(right, dedup_keys)
    )
    pairs = join_shapes(duplicates_a.originals, duplicates_b.originals, lit(True)).drop(
        "copies_a", "copies_b"
    )
    pairs = duplicates_b.unfold(duplicates_a.unfold(pairs, "_a"), "_b")
    return pairs.drop("_row_a", "_row_b").filter(pair_filter)


def is_canonical_pair(id_column: str) -> Column:
    """Return a self-join filter that keeps each unordered pair of distinct rows once."""
    return col(f"{id_column}_a") < col(f"{id_column}_b")


def jaccard_may_exceed(threshold: float) -> Column:
    """Return a join ``where`` filter requiring a Jaccard upper bound of at least ``threshold``.

    The intersection area cannot exceed the bounding box overlap or the smaller shape's area.
    """
    bbox_overlap = Box.of("_a").common(Box.of("_b"))
    a = col("area_a")
    b = col("area_b")
    return (
        jaccard(least(bbox_overlap.width * bbox_overlap.height, a, b), a, b)
        >= threshold
    )


def self_join(
    shapes: DataFrame,
    id_column: str,
    predicate: str = "intersects",
    on: Sequence[str] = (),
    *,
    distance: float | None = None,
) -> DataFrame:
    """Return all ordered pairs of distinct rows that satisfy the predicate, with overlap metrics.

    Symmetric predicates are evaluated once per pair and the result is mirrored.
    """
    if validate_predicate(predicate, distance) in ("contains", "within"):
        ids_differ = col(f"{id_column}_a") != col(f"{id_column}_b")
        return spatial_join(shapes, shapes, predicate, on, where=ids_differ).drop(
            *RELATION_COLUMNS
        )
    is_canonical = is_canonical_pair(id_column)
    pairs = spatial_join(
        shapes, shapes, predicate, on, distance=distance, where=is_canonical
    )
    columns = pairs.drop(*RELATION_COLUMNS).columns
    swapped_names = {f"{name}_a": f"{name}_b" for name in shapes.columns}
    swapped_names |= {b: a for a, b in swapped_names.items()}
    mirrored = struct(
        *(col(swapped_names.get(name, name)).alias(name) for name in columns)
    )
    return pairs.select(inline(array(struct(*columns), mirrored)))
