"""Brute-force reference implementations of the operators, for use on small inputs."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def brute_force_components(
    edges: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    components: set[frozenset] = set()
    for edge in edges:
        connected = {
            component for component in components if component.intersection(edge)
        }
        components = components - connected | {frozenset(edge).union(*connected)}
    return components
