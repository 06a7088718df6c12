"""Resumable batch job that builds and writes heatmaps for many cases."""

import json
import logging
import uuid
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass
from itertools import combinations, groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, lit, when

from tilewright.analysis.tile_loads import map_occupancy
from tilewright.frames import create_string_df
from tilewright.jobs.inputs import DatasetKey, DatasetSource, Names, TextFileSource
from tilewright.operators.grids import validate_grid_size, fits_integer_grid
from tilewright.operators.heatmap import GRID_SIZE, validate_metric, build_heatmaps
from tilewright.operators.pairwise import DATASET_PAIR_KEYS, DatasetPairs
from tilewright.operators.spatial_join import validate_predicate
from tilewright.session import core_count
from tilewright.sinks.heatmap_store import HeatmapStore
from tilewright.sources.case_list import read_case_ids
from tilewright.sources.lines import ID_TAB_POLYGON, LineFormat

log = logging.getLogger(__name__)

# An interrupted job loses at most one batch: a few minutes of input per core, or this many cases.
BATCH_BYTES_PER_CORE = 256 << 20
CASES_PER_BATCH = 1000

# (case_id, algo_a, algo_b)
_HeatmapKey = tuple[str, str, str]


@dataclass(frozen=True)
class HeatmapSettings:
    """Heatmap job settings. All heatmaps in a results directory must use the same settings."""

    algos: tuple[str, ...]
    metric: str = "jaccard"
    grid_size: int = GRID_SIZE
    predicate: str = "intersects"
    whole_pixels: bool = False
    occupancy: bool = False

    @property
    def algo_pairs(self) -> list[list[str]]:
        """All algorithm pairs, each in the sorted order used in heatmap keys."""
        return [list(pair) for pair in combinations(sorted(set(self.algos)), 2)]

    def as_json(self) -> str:
        """Serialize the settings as JSON for the manifest."""
        return json.dumps(asdict(self))


def _compute_outcomes(
    datasets: DatasetPairs, requested_pairs: DataFrame, settings: HeatmapSettings
) -> DataFrame:
    status = when(col("objects").isNull(), "missing_input")
    if settings.whole_pixels:
        status = status.when(
            ~fits_integer_grid(settings.grid_size), "grid_does_not_fit"
        )
    outcomes = requested_pairs.join(
        datasets.frames.for_join, DATASET_PAIR_KEYS, "left"
    ).select(
        *DATASET_PAIR_KEYS,
        status.otherwise("done").alias("status"),
        "objects_a",
        "objects_b",
    )
    if settings.occupancy:
        tile_counts = map_occupancy(datasets, settings.grid_size).drop(
            "objects_a", "objects_b"
        )
        outcomes = outcomes.join(tile_counts, DATASET_PAIR_KEYS, "left")
    return outcomes.withColumn("settings", lit(settings.as_json()))


def write_heatmaps(
    store: HeatmapStore,
    datasets: DatasetPairs,
    requested_pairs: DataFrame,
    settings: HeatmapSettings,
) -> None:
    """Build and write heatmaps for the given dataset pairs.

    Requested pairs that are absent from ``datasets`` are recorded with status ``missing_input``.
    """
    tiles = build_heatmaps(
        datasets,
        settings.metric,
        settings.grid_size,
        settings.predicate,
        settings.whole_pixels,
    )
    store.put(tiles, _compute_outcomes(datasets, requested_pairs, settings))


def _get_input_datasets(
    heatmap_keys: Collection[_HeatmapKey], sizes: dict[DatasetKey, int]
) -> set[DatasetKey]:
    """Return the input dataset keys of the heatmaps for which both inputs exist."""
    input_pairs = (
        {(algo_a, case_id), (algo_b, case_id)}
        for case_id, algo_a, algo_b in heatmap_keys
    )
    return {dataset for pair in input_pairs if pair <= sizes.keys() for dataset in pair}


def _get_pending_heatmaps(
    store: HeatmapStore,
    heatmap_keys: list[_HeatmapKey],
    sizes: dict[DatasetKey, int],
    settings: HeatmapSettings,
) -> list[_HeatmapKey]:
    """Return keys of heatmaps never attempted, or incomplete with both inputs now available."""
    manifest = store.manifest()
    if conflict := manifest.filter(col("settings") != settings.as_json()).first():
        raise ValueError(
            f"{store.folder} holds maps with other settings: {conflict.settings}"
        )
    statuses = create_string_df(store.spark, DATASET_PAIR_KEYS, heatmap_keys).join(
        manifest, DATASET_PAIR_KEYS, "left"
    )
    incomplete = (
        statuses.filter("NOT status <=> 'done'")
        .select(*DATASET_PAIR_KEYS, "status")
        .collect()
    )
    return sorted(
        row[:3]
        for row in incomplete
        if row.status is None or _get_input_datasets([row[:3]], sizes)
    )


def _batch_by_case(
    heatmap_keys: list[_HeatmapKey],
    sizes: dict[DatasetKey, int],
    max_bytes: int,
    max_cases: int,
) -> Iterator[list[_HeatmapKey]]:
    """Yield a batch whenever the input size or case count reaches its limit, never splitting a case."""
    batch, total_bytes, case_count = [], 0, 0
    for _, case_heatmaps in groupby(heatmap_keys, key=itemgetter(0)):
        case_heatmaps = list(case_heatmaps)
        batch = batch + case_heatmaps
        case_count = case_count + 1
        total_bytes += sum(
            sizes[dataset] for dataset in _get_input_datasets(case_heatmaps, sizes)
        )
        if total_bytes >= max_bytes or case_count >= max_cases:
            yield batch
            batch, total_bytes, case_count = [], 0, 0
    if batch:
        yield batch


def run_heatmaps(
    source: DatasetSource,
    results: str,
    algos: Names = None,
    cases: Names = None,
    *,
    job_id: str | None = None,
    metric: str = "jaccard",
    grid_size: int = GRID_SIZE,
    predicate: str = "intersects",
    whole_pixels: bool = False,
    occupancy: bool = False,
    batch_bytes: int | None = None,
    cases_per_batch: int = CASES_PER_BATCH,
    max_batches: int | None = None,
) -> str:
    """Build a heatmap per case and algorithm pair, and return the output path ``results/job_id``.

    Algorithms and cases default to all those in the source, and ``job_id`` is generated if omitted.
    With ``occupancy``, the manifest also records each heatmap's total and occupied tile counts.

    Each batch of cases runs as one Spark plan and is written before the next begins. Rerunning with
    the same job ID, after a failure or after ``max_batches``, rejects different settings, skips
    completed heatmaps and builds the rest, including those with late-arriving input.
    """
    options = (
        validate_metric(metric),
        validate_grid_size(grid_size),
        validate_predicate(predicate),
    )
    if whole_pixels and occupancy:
        raise ValueError("occupancy is counted on the regular grid only")
    spark = source.spark
    sizes = source.sizes(algos, cases)
    algos = sorted({algo for algo, _ in sizes} if algos is None else set(algos))
    cases = sorted({case_id for _, case_id in sizes} if cases is None else set(cases))
    settings = HeatmapSettings(tuple(algos), *options, whole_pixels, occupancy)
    heatmap_keys = [
        (case_id, *pair) for case_id in cases for pair in settings.algo_pairs
    ]
    limits = batch_bytes or BATCH_BYTES_PER_CORE * core_count(spark), cases_per_batch

    store = HeatmapStore(spark, f"{results.rstrip('/')}/{job_id or uuid.uuid4()}")
    if store.exists():
        batches = _batch_by_case(
            _get_pending_heatmaps(store, heatmap_keys, sizes, settings), sizes, *limits
        )
        store.finish()
        completed = store.manifest().filter("status = 'done'")
    else:
        # A new job needs at least one batch, even if empty, so that it writes a manifest.
        batches = _batch_by_case(heatmap_keys, sizes, *limits) if heatmap_keys else [[]]
        completed = None

    for batch in islice(batches, max_batches):
        datasets = source.pairs(_get_input_datasets(batch, sizes), without=completed)
        write_heatmaps(
            store, datasets, create_string_df(spark, DATASET_PAIR_KEYS, batch), settings
        )
        log.info("stored %d maps in %s", datasets.frames.rows, store.folder)
        if skipped_count := len(batch) - datasets.frames.rows:
            log.warning(
                "%d maps lack a dataset; see the manifest in %s",
                skipped_count,
                store.folder,
            )
    return store.folder


def run_heatmap_job(
    spark: SparkSession,
    base: str,
    results: str,
    algos: Names = None,
    cases: Names = None,
    *,
    line_format: LineFormat = ID_TAB_POLYGON,
    **options,
) -> str:
    """Call ``run_heatmaps`` on the text files under ``base``."""
    return run_heatmaps(
        TextFileSource(spark, base, line_format), results, algos, cases, **options
    )


def run_heatmaps_from_case_list(
    spark: SparkSession,
    base: str,
    results: str,
    algos: Names,
    case_list_path: str,
    leading_lines: int | None = None,
    **options,
) -> str:
    """Call ``run_heatmap_job`` on the cases listed in a file, reporting any with missing input."""
    cases = read_case_ids(spark, case_list_path, leading_lines)
    return run_heatmap_job(spark, base, results, algos, cases, **options)


def read_heatmap_summary(store: HeatmapStore) -> DataFrame:
    """Return each heatmap's status and summary statistics.

    ``tiles``, ``scored_tiles`` and ``mean_statistic`` are computed from the text output.
    """
    tiles_by_heatmap = store.text_tiles().groupBy(*DATASET_PAIR_KEYS)
    tile_stats = tiles_by_heatmap.agg(
        count("*").alias("tiles"),
        count_if(col("statistic") > 0).alias("scored_tiles"),
        avg("statistic").alias("mean_statistic"),
    )
    statuses = store.manifest().select(*DATASET_PAIR_KEYS, "status")
    return statuses.join(tile_stats, DATASET_PAIR_KEYS, "left").fillna(
        0, ["tiles", "scored_tiles"]
    )
