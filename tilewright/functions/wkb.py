"""Vectorized reader and writer for 2D well-known binary (WKB)."""

import numpy as np
import pyarrow as pa

from tilewright.functions.batch import MULTIPOLYGON, POINT, POLYGON, Shapes
from tilewright.functions.ragged import offsets, spread, concat_blocks

# Sizes in bytes of a header (byte-order flag and type code), an element count and a vertex.
_HEADER, _COUNT, _VERTEX = 5, 4, 16
_BIG_ENDIAN, _LITTLE_ENDIAN = 0, 1


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element i is the ``dtype`` value at byte offset i."""
    size = max(len(data) - np.dtype(dtype).itemsize + 1, 0)
    return np.ndarray(size, dtype, data, strides=(1,))


def _read_numbers(
    data: np.ndarray, dtype: str, byte_offsets: np.ndarray, needs_swap: np.ndarray
) -> np.ndarray:
    values = _unaligned_view(data, dtype)[byte_offsets]
    return (
        np.where(needs_swap, values.byteswap(), values) if needs_swap.any() else values
    )


class _Cursors:
    """Per-row read offsets. ``sound`` is set to False for truncated or malformed rows."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, row_offsets, data = values.buffers()
        row_offsets = np.frombuffer(row_offsets, np.int64)[values.offset :][
            : len(values) + 1
        ]
        payload = np.frombuffer(data or b"", np.uint8)[row_offsets[0] : row_offsets[-1]]
        self.data = np.append(payload, np.zeros(_VERTEX, np.uint8))
        self.at = row_offsets[:-1] - row_offsets[0]
        self.end = row_offsets[1:] - row_offsets[0]
        self.sound = np.ones(len(values), bool)
        self.swapped = np.zeros(len(values), bool)

    def skip(self, rows: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
        start = self.at[rows]
        self.sound[rows] &= start + num_bytes <= self.end[rows]
        self.at[rows] = np.minimum(start + num_bytes, self.end[rows])
        return start

    def count(self, rows: np.ndarray) -> np.ndarray:
        count = _read_numbers(
            self.data, "<u4", self.skip(rows, _COUNT), self.swapped[rows]
        )
        self.sound[rows] &= count > 0
        return count.astype(np.int64)

    def type_code(self, rows: np.ndarray) -> np.ndarray:
        byte_order = self.data[self.skip(rows, 1)]
        self.sound[rows] &= byte_order <= _LITTLE_ENDIAN
        self.swapped[rows] = byte_order == _BIG_ENDIAN
        return self.count(rows)


def read_wkb(values: pa.Array) -> Shapes:
    """Parse WKB, keeping rows that contain exactly one complete, non-empty and finite geometry."""
    cursors = _Cursors(values)
    rows = np.arange(len(values))
    geom_type = cursors.type_code(rows)
    cursors.sound &= geom_type <= MULTIPOLYGON
    is_multi = geom_type > POLYGON
    part_type = (geom_type - 1) % 3 + 1
    remaining_parts = np.ones_like(rows)
    remaining_rings = np.zeros_like(rows)
    remaining_parts[is_multi] = cursors.count(rows[is_multi])

    # Each iteration reads the next ring of every row that has rings remaining.
    ring_blocks = []
    while len(rows) or not ring_blocks:
        is_part_start = remaining_rings[rows] == 0
        multi_rows = rows[is_part_start & is_multi[rows]]
        polygon_rows = rows[is_part_start & (part_type[rows] == POLYGON)]
        type_mismatch = cursors.type_code(multi_rows) != part_type[multi_rows]
        cursors.sound[multi_rows[type_mismatch]] = False
        remaining_parts[rows[is_part_start]] -= 1
        remaining_rings[rows[is_part_start]] = 1
        remaining_rings[polygon_rows] = cursors.count(polygon_rows)
        ring_size = np.ones_like(rows)
        has_count = part_type[rows] != POINT
        ring_size[has_count] = cursors.count(rows[has_count])
        ring_blocks.append(
            (
                rows,
                is_part_start,
                ring_size,
                cursors.skip(rows, ring_size * _VERTEX),
                cursors.swapped[rows],
            )
        )
        remaining_rings[rows] -= 1
        rows = rows[
            cursors.sound[rows] & (remaining_parts[rows] + remaining_rings[rows] > 0)
        ]

    ring_row, is_part_start, ring_size, coord_offsets, needs_swap = concat_blocks(
        ring_blocks
    )
    valid_rings = np.flatnonzero(
        (cursors.sound & (cursors.at == cursors.end))[ring_row]
    )
    valid_rings = valid_rings[np.argsort(ring_row[valid_rings], kind="stable")]
    ring_idx, vertex_idx = spread(np.zeros_like(valid_rings), ring_size[valid_rings])
    vertex_offsets, needs_swap = (
        coord_offsets[valid_rings][ring_idx] + vertex_idx * _VERTEX,
        needs_swap[valid_rings][ring_idx],
    )
    x, y = (
        _read_numbers(cursors.data, "<f8", vertex_offsets + axis_offset, needs_swap)
        for axis_offset in (0, 8)
    )
    shapes = Shapes(
        geom_type,
        ring_row[valid_rings],
        is_part_start[valid_rings],
        ring_size[valid_rings],
        x,
        y,
    )
    return shapes.subset(
        shapes.over_points(np.logical_and, np.isfinite(x) & np.isfinite(y))
    )


def read_wkb_deduplicated(values: pa.Array) -> tuple[Shapes, np.ndarray]:
    """Parse each distinct value once; return the shapes and each row's shape index (-1 if none)."""
    encoded = values.dictionary_encode(null_encoding="encode")
    shapes = read_wkb(encoded.dictionary)
    shape_idx = np.full(len(encoded.dictionary), -1)
    shape_idx[shapes.row] = np.arange(len(shapes))
    return shapes, shape_idx[encoded.indices.to_numpy()]


def write_wkb(shapes: Shapes) -> pa.Array:
    """Serialize each shape as little-endian WKB, preserving part, ring and vertex order."""
    first_ring = shapes.shape_rings[:-1]
    shells = np.flatnonzero(shapes.opens_part)
    is_multi = shapes.kind > POLYGON
    dimension = shapes.dimension[shapes.ring_shape]
    part_header_bytes = shapes.opens_part * (_HEADER + _COUNT * (dimension == 2))
    ring_header_bytes = _COUNT * (dimension > 0)
    ring_bytes = part_header_bytes + ring_header_bytes + _VERTEX * shapes.ring_size
    ring_bytes[first_ring[is_multi]] += _HEADER + _COUNT
    ring_offsets = offsets(ring_bytes)
    coord_offsets = ring_offsets[1:] - _VERTEX * shapes.ring_size
    part_offsets = (coord_offsets - ring_header_bytes - part_header_bytes)[shells]
    multi_offsets = ring_offsets[first_ring[is_multi]]

    data = np.empty(ring_offsets[-1], np.uint8)
    uint32_view = _unaligned_view(data, "<u4")
    float64_view = _unaligned_view(data, "<f8")
    data[multi_offsets] = data[part_offsets] = _LITTLE_ENDIAN
    uint32_view[multi_offsets + 1] = shapes.kind[is_multi]
    uint32_view[multi_offsets + _HEADER] = shapes.over_rings(shapes.opens_part)[
        is_multi
    ]
    uint32_view[part_offsets + 1] = dimension[shells] + 1
    is_polygonal = dimension[shells] == 2
    uint32_view[part_offsets[is_polygonal] + _HEADER] = np.bincount(shapes.ring_part)[
        is_polygonal
    ]
    uint32_view[coord_offsets[dimension > 0] - _COUNT] = shapes.ring_size[dimension > 0]
    ring_idx, vertex_idx = spread(np.zeros_like(ring_bytes), shapes.ring_size)
    vertex_offsets = coord_offsets[ring_idx] + vertex_idx * _VERTEX
    float64_view[vertex_offsets], float64_view[vertex_offsets + 8] = shapes.x, shapes.y

    buffers = [None, pa.py_buffer(ring_offsets[shapes.shape_rings]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(shapes), buffers).cast(
        pa.binary()
    )
