"""Random shapes on a small integer grid, where touching, collinear and equal shapes are common."""

import random

from tests.support.exact import GEOMETRY_KINDS, Shape, is_valid


def _random_point(rng, size):
    return rng.randint(0, size), rng.randint(0, size)


def _random_ring(rng, size):
    if rng.random() < 0.3:
        (x0, y0), (x1, y1) = _random_point(rng, size), _random_point(rng, size)
        points = [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]
    else:
        points = [
            _random_point(rng, size) for _ in range(rng.choice([3, 3, 3, 4, 4, 5, 6]))
        ]
    return points + points[:1]


def _part(rng, dimension, size):
    if dimension < 2:
        return [
            [
                _random_point(rng, size)
                for _ in range(rng.randint(2, 4) if dimension else 1)
            ]
        ]
    if rng.random() < 0.4:
        return [_random_ring(rng, size)]
    shell = [(0, 0), (size, 0), (size, size), (0, size), (0, 0)]
    return [shell] + [_random_ring(rng, size) for _ in range(rng.choice([1, 1, 2]))]


def random_shape(rng: random.Random, kind: str, size: int = 5) -> Shape:
    """Generate a well-formed shape that is often geometrically invalid."""
    num_parts = rng.choice([1, 2, 2, 2, 3]) if kind.startswith("MULTI") else 1
    return Shape(
        kind,
        [_part(rng, GEOMETRY_KINDS.index(kind) % 3, size) for _ in range(num_parts)],
    )


def random_valid_shape(
    rng: random.Random, kinds=GEOMETRY_KINDS, size: int = 5
) -> Shape:
    kind = rng.choice(kinds)
    while not is_valid(shape := random_shape(rng, kind, size)):
        pass
    return shape


def scale_and_translate(
    shape: Shape, scale: float = 1, dx: float = 0, dy: float = 0
) -> Shape:
    """Scale and translate a shape in floating point, which may introduce rounding error."""
    parts = [
        [[(x * scale + dx, y * scale + dy) for x, y in r] for r in p]
        for p in shape.parts
    ]
    return Shape(shape.kind, parts)


def random_scattered_shapes(
    rng: random.Random, count: int, kinds=GEOMETRY_KINDS, span: int = 12
) -> list[Shape]:
    """Generate valid shapes at random grid offsets across all four quadrants."""
    offsets = (
        (rng.randint(-span, span), rng.randint(-span, span)) for _ in range(count)
    )
    return [
        scale_and_translate(random_valid_shape(rng, kinds), 1, dx, dy)
        for dx, dy in offsets
    ]
