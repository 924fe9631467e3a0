"""Chaining boundary pieces into polygons.

The pieces are the undirected edges across which a covered set begins or ends; they meet at shared end
points only.  Every loop takes one test on which side of its first piece the set lies, and then stays in the
same covered face.  Counter-clockwise loops are shells, clockwise ones are holes in the smallest shell around.
"""

from __future__ import annotations

import math
from collections import defaultdict

Point = tuple[float, float]
BANDS = 1024


class Pieces:
    """Pieces by bands of y, to tell whether a point lies in the set that they bound."""

    def __init__(self, pieces: list[tuple[Point, Point]]):
        ys = [p[1] for piece in pieces for p in piece]
        self.low = min(ys)
        self.height = (max(ys) - self.low) / BANDS or 1.0
        self.bands = defaultdict(list)
        for a, b in pieces:
            lower, upper = (a, b) if a[1] < b[1] else (b, a)
            for band in range(self._band(lower[1]), self._band(upper[1]) + 1):
                self.bands[band].append((lower, upper))

    def _band(self, y: float) -> int:
        return int((y - self.low) // self.height)

    def covers(self, x: float, y: float) -> bool:
        return crossings(self.bands.get(self._band(y), ()), x, y) % 2 == 1


def crossings(pieces, x: float, y: float) -> int:
    """How many ``pieces`` (lower end first) a ray from (x, y) to the east crosses."""
    return sum(a[1] <= y < b[1] and a[0] + (y - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) > x for a, b in pieces)


def signed_area(ring: list[Point]) -> float:
    """Area of an open ring, positive when it runs counter-clockwise."""
    x0, y0 = ring[0]
    return sum((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0) for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1], strict=True)) / 2


def loops(pieces: list[tuple[Point, Point]], beside: float) -> list[list[Point]]:
    """Open rings with the covered set on their left; ``beside`` is how far from a piece its sides are tested."""
    index, ends = Pieces(pieces), defaultdict(set)
    for a, b in pieces:
        ends[a].add(b)
        ends[b].add(a)
    found = []
    for a, b in pieces:
        if b not in ends[a]:
            continue
        length = math.hypot(b[0] - a[0], b[1] - a[1])
        step = min(beside, length / 4) / length
        if not index.covers((a[0] + b[0]) / 2 - (b[1] - a[1]) * step, (a[1] + b[1]) / 2 + (b[0] - a[0]) * step):
            a, b = b, a
        ring = [a]
        while True:
            ends[a].discard(b)
            ends[b].discard(a)
            if b == ring[0]:
                break
            ring.append(b)
            back = math.atan2(a[1] - b[1], a[0] - b[0])
            # The next piece clockwise bounds the same covered face.
            a, b = b, min(ends[b], key=lambda p, at=b, back=back: (back - math.atan2(p[1] - at[1], p[0] - at[0])) % (2 * math.pi))
        found.append(ring)
    return found


def polygons(pieces: list[tuple[Point, Point]], beside: float = 1e-4) -> tuple[list[list[list[Point]]], float]:
    """Valid polygons (closed rings, shell first) that cover the set bounded by ``pieces``, and their area."""
    rings = [(signed_area(ring), ring) for ring in loops(pieces, beside)]
    shells = sorted(((area, ring) for area, ring in rings if area > 0), key=lambda s: s[0])
    boxes = [(min(x), max(x), min(y), max(y)) for _, ring in shells for x, y in [tuple(zip(*ring, strict=True))]]
    out = [[ring] for _, ring in shells]
    edges: dict[int, list] = {}
    for area, hole in rings:
        if area >= 0:
            continue
        x, y = (hole[0][0] + hole[1][0]) / 2, (hole[0][1] + hole[1][1]) / 2
        for k, (_, shell) in enumerate(shells):
            x0, x1, y0, y1 = boxes[k]
            if not (x0 <= x <= x1 and y0 <= y <= y1):
                continue
            if k not in edges:
                edges[k] = [(a, b) if a[1] < b[1] else (b, a) for a, b in zip(shell, shell[1:] + shell[:1], strict=True)]
            if crossings(edges[k], x, y) % 2 == 1:
                out[k].append(hole)
                break
    return [[[*ring, ring[0]] for ring in polygon] for polygon in out], sum(area for area, _ in rings)
