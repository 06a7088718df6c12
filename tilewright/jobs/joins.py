"""Spatial join jobs over dataset files and prepared datasets."""

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    explode,
    lit,
    when,
)

from tilewright.frames import add_column_suffix
from tilewright.functions.boxes import Box
from tilewright.functions.predicates import holds
from tilewright.jobs.inputs import ObjectStore
from tilewright.operators.box_join import box_join
from tilewright.operators.copies import collapse_duplicates, pair_weight
from tilewright.operators.knn import knn_join
from tilewright.operators.pairwise import (
    DATASET_KEYS,
    DATASET_PAIR_KEYS,
    DatasetPairs,
    filter_by_algo,
)
from tilewright.operators.range_query import range_query
from tilewright.operators.spatial_join import validate_predicate, relate_pairs
from tilewright.operators.tilings import validate_method, make_tiling
from tilewright.sinks.partitioned import store_table
from tilewright.sources.files import read_sets
from tilewright.sources.lines import (
    ID_TAB_POLYGON,
    OBJECT_COLUMNS,
    LineFormat,
    filter_accepted,
    load_objects,
    parse_lines,
    materialize_objects,
)

log = logging.getLogger(__name__)

# Default number of objects per tile.
TILE_SIZE = 512


def _prepare_pairs(parsed: DataFrame, empty_report: str | None) -> DatasetPairs:
    records = materialize_objects(parsed, "object_id", "reason")
    if empty_report:
        dataset_status = records.groupBy(*DATASET_KEYS).agg(
            bool_or(col("reason").isNull()).alias("usable")
        )
        store_table(dataset_status.filter("NOT usable").drop("usable"), empty_report)
        log.info("datasets without objects are skipped and listed in %s", empty_report)
    return DatasetPairs(filter_accepted(records))


def join_datasets(
    lines: DataFrame,
    predicate: str = "intersects",
    *,
    distance: float | None = None,
    line_format: LineFormat = ID_TAB_POLYGON,
    empty_report: str | None = None,
) -> DataFrame:
    """Join all datasets pairwise within each case, returning each matching object pair once.

    Datasets with no valid objects are skipped, and listed in a table at ``empty_report`` if given.
    """
    validate_predicate(predicate, distance)
    return _prepare_pairs(parse_lines(lines, line_format), empty_report).join(
        predicate, distance
    )


def join_by_tile(
    datasets: DatasetPairs,
    predicate: str,
    method: str,
    tile_size: int,
    distance: float | None = None,
) -> DataFrame:
    """Return one row per joined pair and tile that intersects both of its bounding boxes.

    A pair with disjoint boxes is assigned to the tiles on the second box's side nearest the first.
    """
    members = datasets.members(datasets.objects.drop("wkb"))
    tiling = make_tiling(method, members, DATASET_PAIR_KEYS, tile_size, "line_id")
    reference_box = Box.of("_b").nearest_part(Box.of("_a"))
    return tiling.place(datasets.join(predicate, distance), reference_box).drop(
        "tile_size", "tiles_met"
    )


def _join_numbered_datasets(
    datasets: DatasetPairs,
    predicate: str,
    tiling: str | None,
    tile_size: int,
    distance: float | None,
) -> DataFrame:
    if tiling is None:
        pairs = datasets.join(predicate, distance)
    else:
        pairs = join_by_tile(datasets, predicate, tiling, tile_size, distance)
    return pairs.withColumnsRenamed(
        {"algo_a": "set_number_a", "algo_b": "set_number_b"}
    )


def _validate_join_args(
    datasets: Sequence[str], predicate: str, tiling: str | None, distance: float | None
) -> None:
    validate_predicate(predicate, distance)
    if tiling is not None:
        validate_method(tiling)
    if len(datasets) < 2:
        raise ValueError("a join needs at least two datasets")


def join_files(
    spark: SparkSession,
    paths: Sequence[str],
    predicate: str = "intersects",
    tiling: str | None = "fixed_grid",
    tile_size: int = TILE_SIZE,
    *,
    by_case: bool = False,
    distance: float | None = None,
    line_format: LineFormat = ID_TAB_POLYGON,
    empty_report: str | None = None,
) -> DataFrame:
    """Join each dataset with every later one; ``set_number_a`` and ``_b`` are 1-based path indices.

    Each pair is returned once per tile, or only once if ``tiling`` is None. With ``by_case``, each
    path is a directory with one dataset per case, and only datasets of the same case are joined.
    """
    _validate_join_args(paths, predicate, tiling, distance)
    lines = read_sets(spark, paths, by_case, line_format)
    datasets = _prepare_pairs(parse_lines(lines, line_format), empty_report)
    return _join_numbered_datasets(datasets, predicate, tiling, tile_size, distance)


def _number_datasets(df: DataFrame, algos: Sequence[str]) -> DataFrame:
    """Replace each row's ``algo`` with its 1-based index in ``algos``."""
    if len(set(algos)) < len(algos):
        raise ValueError("an algorithm may be named only once")
    return df.withColumn(
        "algo", array_position(lit(list(algos)), col("algo")).cast("int")
    )


def join_stored(
    store: ObjectStore,
    algos: Sequence[str],
    predicate: str = "intersects",
    tiling: str | None = "fixed_grid",
    tile_size: int = TILE_SIZE,
    *,
    distance: float | None = None,
) -> DataFrame:
    """Join stored datasets per case, as in ``join_files``, reusing the store's statistics."""
    _validate_join_args(algos, predicate, tiling, distance)
    objects = store.objects(algos).select(*OBJECT_COLUMNS, "object_id")
    numbered_dfs = (
        _number_datasets(df, algos) for df in (objects, store.summary(algos))
    )
    return _join_numbered_datasets(
        DatasetPairs(*numbered_dfs), predicate, tiling, tile_size, distance
    )


def _nearest_by_id(objects: DataFrame, k: int, max_distance: float) -> DataFrame:
    probes = filter_by_algo(objects, 1)
    targets = filter_by_algo(objects, 2)
    neighbors = knn_join(
        probes, targets, k, ("line_id", "line_id"), ["case_id"], max_distance
    )
    for suffix, side in ("_a", probes), ("_b", targets):
        id_lookup = add_column_suffix(side.select("line_id", "object_id"), suffix)
        neighbors = neighbors.join(id_lookup, f"line_id{suffix}")
    return neighbors.select(
        "case_id", "object_id_a", "neighbor_rank", "object_id_b", "distance"
    )


def nearest_in_files(
    spark: SparkSession,
    paths: tuple[str, str],
    k: int,
    max_distance: float = math.inf,
    *,
    by_case: bool = False,
    line_format: LineFormat = ID_TAB_POLYGON,
) -> DataFrame:
    """Run ``knn_join`` from the first dataset to the second, returning the source object IDs."""
    lines = read_sets(spark, paths, by_case, line_format)
    return _nearest_by_id(
        materialize_objects(load_objects(lines, line_format), "object_id"),
        k,
        max_distance,
    )


def nearest_stored(
    store: ObjectStore, algos: tuple[str, str], k: int, max_distance: float = math.inf
) -> DataFrame:
    """Run a per-case kNN join, as in ``nearest_in_files``, on two algorithms in a store."""
    return _nearest_by_id(
        _number_datasets(store.objects(algos), algos), k, max_distance
    )


def range_query_from_lines(
    lines: DataFrame,
    window: Sequence[float],
    predicate: str = "intersects",
    line_format: LineFormat = ID_TAB_POLYGON,
) -> DataFrame:
    """Run ``range_query`` on text lines, validating only the geometries that could match."""
    prefilter_window = None if predicate.lower() == "disjoint" else window
    return range_query(
        load_objects(lines, line_format, prefilter_window), window, predicate
    )


def window_in_files(
    spark: SparkSession,
    paths: Sequence[str],
    window: Sequence[float],
    predicate: str = "intersects",
    *,
    by_case: bool = False,
    line_format: LineFormat = ID_TAB_POLYGON,
) -> DataFrame:
    """Run ``range_query`` on any number of datasets; ``set_number`` is the 1-based path index."""
    lines = read_sets(spark, paths, by_case, line_format).withColumnRenamed(
        "algo", "set_number"
    )
    return range_query_from_lines(lines, window, predicate, line_format)


def window_stored(
    store: ObjectStore,
    algos: Sequence[str],
    window: Sequence[float],
    predicate: str = "intersects",
) -> DataFrame:
    """Query a store as in ``window_in_files``, pushing the window filter down to the Parquet scan."""
    objects = _number_datasets(store.objects(algos), algos).withColumnRenamed(
        "algo", "set_number"
    )
    return range_query(objects, window, predicate)


def count_by_predicate(
    left: DataFrame, right: DataFrame, predicates: Sequence[str]
) -> DataFrame:
    """Count matches between two prepared tables for each shared case and predicate.

    ``pairs`` counts the matching pairs and ``objects_a`` the left objects with a match. Each
    candidate pair's geometries are compared once, regardless of the number of predicates.
    """
    matched_predicates = array(*(when(holds(name), name) for name in predicates))
    deduplicated = (
        collapse_duplicates(side, ["case_id"], "line_id") for side in (left, right)
    )
    counts = (
        relate_pairs(box_join(*deduplicated, ["case_id"]), statistics=False)
        .withColumn("predicate", explode(matched_predicates))
        .filter("predicate IS NOT NULL")
        .groupBy("case_id", "predicate", "line_id_a", "copies_a")
        .agg(F.sum(pair_weight()).alias("pairs"))
        .groupBy("case_id", "predicate")
        .agg(F.sum("pairs").alias("pairs"), F.sum("copies_a").alias("objects_a"))
    )
    shared_cases = (
        left.select("case_id")
        .distinct()
        .join(right.select("case_id").distinct(), "case_id")
    )
    output_keys = shared_cases.withColumn("predicate", explode(lit(list(predicates))))
    return output_keys.join(counts, ["case_id", "predicate"], "left").fillna(
        0, ["pairs", "objects_a"]
    )
