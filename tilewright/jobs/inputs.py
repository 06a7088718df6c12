"""Dataset sources for jobs: text files, a Parquet store of prepared objects, and WKB tables."""

from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilewright.operators.pairwise import DATASET_KEYS, DatasetPairs, summarize_datasets
from tilewright.session import limit_listing_parallelism
from tilewright.sinks.partitioned import restore_empty_keys, store_and_read, store_table
from tilewright.sources.binary import load_binary_objects
from tilewright.sources.files import list_datasets, read_datasets
from tilewright.sources.lines import (
    ID_TAB_POLYGON,
    OBJECT_COLUMNS,
    LineFormat,
    load_objects,
    materialize_objects,
)
from tilewright.storage import literal, glob_paths, stored_sizes

Names = Collection[str] | None
# (algo, case_id)
DatasetKey = tuple[str, str]

_BBOX_SCHEMA = "minx double, miny double, maxx double, maxy double"
_OBJECTS_SCHEMA = (
    "line_id bigint, algo string, case_id string, object_id string, "
    f"kind string, wkb binary, {_BBOX_SCHEMA}, area double"
)
_SUMMARY_SCHEMA = (
    f"algo string, case_id string, objects bigint, {_BBOX_SCHEMA}, most_copies bigint"
)
# Approximate text size of one polygon, used to make stored dataset sizes comparable to file sizes.
_OBJECT_BYTES = 256


def _filter_datasets(rows: DataFrame, algos: Names, cases: Names) -> DataFrame:
    """Filter by algorithm and case, using predicates that allow partition and row group pruning."""
    for key, values in zip(DATASET_KEYS, (algos, cases)):
        if values is not None:
            condition = col(key).isin(sorted(set(values)))
            rows = rows.filter(
                condition | col(key).isNull() if "" in values else condition
            )
    return rows


def _names(datasets: Collection[DatasetKey]) -> tuple[Names, Names]:
    return {algo for algo, _ in datasets}, {case_id for _, case_id in datasets}


class DatasetSource(ABC):
    """A job input that reports dataset sizes up front and can be read in batches."""

    spark: SparkSession

    @abstractmethod
    def sizes(self, algos: Names = None, cases: Names = None) -> dict[DatasetKey, int]:
        """Return the byte size of each existing dataset, optionally filtered by algorithm and case."""

    @abstractmethod
    def pairs(
        self, datasets: Collection[DatasetKey], without: DataFrame | None
    ) -> DatasetPairs:
        """Return dataset pairs covering at least ``datasets``, excluding the pairs in ``without``."""


class TextFileSource(DatasetSource):
    """Text files at ``base/algo/case_id``, listed once when the source is created."""

    def __init__(
        self, spark: SparkSession, base: str, line_format: LineFormat = ID_TAB_POLYGON
    ):
        self.spark = spark
        self._base = base
        self._format = line_format
        self._found = {
            (entry.algo, entry.case_id): entry for entry in list_datasets(spark, base)
        }

    def sizes(self, algos: Names = None, cases: Names = None) -> dict[DatasetKey, int]:
        cases = None if cases is None else set(cases)
        paths = {
            key: entry.path
            for key, entry in self._found.items()
            if entry.is_of(algos, cases)
        }
        return dict(zip(paths, stored_sizes(self.spark, list(paths.values()))))

    def pairs(
        self, datasets: Collection[DatasetKey], without: DataFrame | None
    ) -> DatasetPairs:
        files = [self._found[dataset] for dataset in sorted(datasets)]
        lines = read_datasets(self.spark, self._base, files, self._format)
        return DatasetPairs(
            materialize_objects(load_objects(lines, self._format)), without=without
        )


class ObjectStore(DatasetSource):
    """A Parquet store of validated objects, with per-dataset counts and extents in ``_datasets``.

    Jobs that read from a store skip parsing and need no extra scan to find extents or duplicates.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self._path = spark, path
        if not glob_paths(spark, path, "_datasets"):
            raise ValueError(f"{path} is not a complete store of prepared objects")

    @staticmethod
    def write(
        objects: DataFrame, path: str, partition_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Write loaded objects sorted by dataset and ``minx``, and return the stored table."""
        stored = store_and_read(
            objects, path, partition_cols, order=[*DATASET_KEYS, "minx"]
        )
        store_table(summarize_datasets(stored), f"{path}/_datasets")
        return stored

    def summary(self, algos: Names = None, cases: Names = None) -> DataFrame:
        """Read the stored output of ``summarize_datasets``."""
        df = self.spark.read.schema(_SUMMARY_SCHEMA).parquet(
            literal(f"{self._path}/_datasets") + "/*"
        )
        return _filter_datasets(df, algos, cases)

    def objects(self, algos: Names = None, cases: Names = None) -> DataFrame:
        """Read the objects of the given algorithms and cases, pruning the rest from the scan."""
        with limit_listing_parallelism(self.spark):
            df = self.spark.read.schema(_OBJECTS_SCHEMA).parquet(literal(self._path))
        return restore_empty_keys(_filter_datasets(df, algos, cases), DATASET_KEYS)

    def sizes(self, algos: Names = None, cases: Names = None) -> dict[DatasetKey, int]:
        rows = (
            self.summary(algos, cases)
            .select(*DATASET_KEYS, "objects")
            .toLocalIterator()
        )
        return {
            (algo, case_id): object_count * _OBJECT_BYTES
            for algo, case_id, object_count in rows
        }

    def pairs(
        self, datasets: Collection[DatasetKey], without: DataFrame | None
    ) -> DatasetPairs:
        objects = self.objects(*_names(datasets)).select(*OBJECT_COLUMNS)
        return DatasetPairs(objects, self.summary(*_names(datasets)), without)


class WkbTableSource(DatasetSource):
    """A table with an ID, ``algo``, ``case_id`` and unvalidated ``wkb``; invalid values are dropped."""

    def __init__(self, records: DataFrame, id_column: str = "line_id"):
        self.spark = records.sparkSession
        self._records = records.withColumnRenamed(id_column, "line_id")

    def sizes(self, algos: Names = None, cases: Names = None) -> dict[DatasetKey, int]:
        counts = (
            _filter_datasets(self._records, algos, cases).groupBy(*DATASET_KEYS).count()
        )
        return {
            (algo, case_id): row_count * _OBJECT_BYTES
            for algo, case_id, row_count in counts.collect()
        }

    def pairs(
        self, datasets: Collection[DatasetKey], without: DataFrame | None
    ) -> DatasetPairs:
        objects = load_binary_objects(
            _filter_datasets(self._records, *_names(datasets))
        )
        return DatasetPairs(materialize_objects(objects), without=without)
