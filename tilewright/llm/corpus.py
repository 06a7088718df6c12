"""Reads a corpus stored as a directory of Parquet tables named ``NAME.parquet``."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tilewright.session import core_count
from tilewright.storage import literal, stored_bytes

TOXIC, JUNK, CLEAN = range(3)

# Below this size per core, a table scan has too few partitions to use all cores.
_SMALL_BYTES_PER_CORE = 4 << 20


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary in the directory given by ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Corpus:
    """Reads ``documents``, ``labels``, ``benchmark``, ``embeddings`` and ``conversations``."""

    spark: SparkSession
    folder: str

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table without transforming it."""
        return self.spark.read.parquet(literal(self._path(name)))

    def texts(self) -> DataFrame:
        """Return each document's ``doc_id`` and ``text``, repartitioned across cores if small."""
        texts = self.read("documents").select("doc_id", "text")
        num_cores = core_count(self.spark)
        if (
            stored_bytes(self.spark, self._path("documents"))
            > num_cores * _SMALL_BYTES_PER_CORE
        ):
            return texts
        return texts.repartition(num_cores, "doc_id")

    def ratings(self) -> DataFrame:
        """Combine both labels into a ``grade``: toxic, else junk, else clean; null if unknown."""
        toxic, quality = col("toxic"), col("quality")
        grade = when(toxic == 1, TOXIC).when(quality == 0, JUNK)
        grade = grade.when((toxic == 0) & (quality == 1), CLEAN)
        return self.read("labels").select("doc_id", grade.alias("grade"))
