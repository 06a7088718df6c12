"""Reference implementation of connected components using depth-first search."""

from collections import defaultdict


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, labels = defaultdict(list), {}
    for a, b in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = start
                stack += neighbours[node]
    return labels
