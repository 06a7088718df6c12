"""Spatial join cardinality estimation from a histogram of bounding boxes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, floor, lit, log2, rint, try_divide

from tilewright.frames import add_column_suffix
from tilewright.functions.boxes import Box
from tilewright.operators.box_join import box_join
from tilewright.operators.copies import pair_weight
from tilewright.operators.pairwise import DATASET_KEYS, DATASET_PAIR_KEYS
from tilewright.operators.spatial_join import is_canonical_pair
from tilewright.workspace import materialize

# Within a bin, box bounds differ by less than the box size divided by this value.
_BINS_PER_SIZE = 8


def _box_histogram(objects: DataFrame) -> DataFrame:
    """Bin near-identical boxes and return each bin's midpoint box and count (``copies``)."""
    box, bins = Box.of(), []
    for low, high in box.x_range, box.y_range:
        step = F.pow(lit(2.0), floor(log2((high - low) / _BINS_PER_SIZE)))
        bins += [
            coalesce(rint(try_divide(bound, step)) * step, bound)
            for bound in (low, high)
        ]
    midpoint_box = Box(*(F.min(bound) / 2 + F.max(bound) / 2 for bound in box))
    binned = objects.groupBy(
        *DATASET_KEYS, *(key.alias(f"bin_{i}") for i, key in enumerate(bins))
    )
    histogram = binned.agg(count("*").alias("copies"), *midpoint_box.named())
    return histogram.select(*DATASET_KEYS, "copies", *Box.of())


def estimate_candidates(objects: DataFrame) -> DataFrame:
    """Estimate the number of intersecting box pairs (``estimated_pairs``) per dataset pair.

    The input is scanned once. Two intersecting bins contribute all pairs of their boxes, so cost
    scales with the area covered rather than the pair count, even in dense regions. The count is
    exact for single-box bins; elsewhere, errors are limited to boxes that barely touch or miss.
    """
    bins = materialize(_box_histogram(objects))
    sizes = bins.groupBy(*DATASET_KEYS).agg(F.sum("copies").alias("objects"))
    sizes_a, sizes_b = (
        add_column_suffix(sizes, suffix, ["case_id"]) for suffix in ("_a", "_b")
    )
    bin_pairs = box_join(bins, bins, ["case_id"], ascending="algo").groupBy(
        *DATASET_PAIR_KEYS
    )
    counts = bin_pairs.agg(F.sum(pair_weight()).alias("estimated_pairs"))
    dataset_pairs = sizes_a.join(sizes_b, "case_id").filter(is_canonical_pair("algo"))
    return dataset_pairs.join(counts, DATASET_PAIR_KEYS, "left").fillna(0)
