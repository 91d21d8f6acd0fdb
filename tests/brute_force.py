"""Brute-force Python reference implementations of the spatial operators, and point layouts to test them on."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Iterable, Mapping

Positions = dict[str, tuple[float, float]]


def neighbours(points: Positions, radius: float = 50.0) -> dict[str, dict[str, float]]:
    """Return the distance from each point to every other point within the radius."""
    return {
        point_id: {
            other_id: math.sqrt(dist_sq)
            for other_id, (x2, y2) in points.items()
            if other_id != point_id
            and (dist_sq := (x - x2) * (x - x2) + (y - y2) * (y - y2))
            <= radius * radius
        }
        for point_id, (x, y) in points.items()
    }


def components(graph: Mapping[str, Iterable[str]]) -> dict[str, str]:
    """Map each node to the smallest node in its connected component."""
    labels: dict[str, str] = {}
    for start in sorted(graph):
        stack = [start]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = start
                stack.extend(graph[node])
    return labels


def layout(name: str) -> Positions:
    """Generate the points for one of the `LAYOUTS`, shuffled so that IDs are independent of position."""
    rng = random.Random(name)
    positions = LAYOUTS[name](rng)
    rng.shuffle(positions)
    return {f"p{i:04d}": (float(x), float(y)) for i, (x, y) in enumerate(positions)}


def _generate_clusters(dice: random.Random) -> list[tuple]:
    """Generate clusters of widely varying spread around the origin, duplicates of one point, and distant outliers."""
    centres = [
        (dice.uniform(-3000, 3000), dice.uniform(-3000, 3000), spread)
        for spread in (0.1, 5, 40, 90, 150, 400)
    ]
    clustered = [
        (dice.gauss(x, spread), dice.gauss(y, spread))
        for x, y, spread in centres
        for _ in range(70)
    ]
    return (
        clustered
        + [clustered[0]] * 30
        + [(dice.uniform(-4e5, 4e5), dice.uniform(-2e6, 2e6)) for _ in range(12)]
    )


def _generate_lattice(dice: random.Random) -> list[tuple]:
    """Generate lattice points with many tied distances, including exactly 0 and 50."""
    return [
        (10 * dice.randint(-45, 45), 10 * dice.randint(-45, 45)) for _ in range(450)
    ]


def _generate_chain(dice: random.Random) -> list[tuple]:
    """Generate a U-shaped chain of 600 steps of exactly 50, plus one point just outside the radius."""
    outbound = [(30 * step, 40 * step) for step in range(300)]
    inbound = [(x + 100, y) for x, y in outbound]
    return [*outbound, (outbound[-1][0] + 50, outbound[-1][1]), *inbound, (-50.001, 0)]


def _generate_ring_pairs(dice: random.Random) -> list[tuple]:
    """Generate ring pairs just inside or outside the radius, whose closest points are not their diagonal extremes."""
    ring = [
        (12 * math.cos(math.pi * step / 12), 12 * math.sin(math.pi * step / 12))
        for step in range(24)
    ]
    gaps = (49.9, 49.999, 50.001, 50.2)
    centres = [
        (17 + offset, 17 + 707 * row)
        for row, gap in enumerate(gaps)
        for offset in (0, 24 + gap)
    ]
    return [(x + dx, y + dy) for x, y in centres for dx, dy in ring]


LAYOUTS: dict[str, Callable[[random.Random], list[tuple]]] = {
    "towns": _generate_clusters,
    "lattice": _generate_lattice,
    "snake": _generate_chain,
    "facing arcs": _generate_ring_pairs,
}
