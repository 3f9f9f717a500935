"""Array-based union-find for graphs that fit in a single task's memory."""

import numpy as np


def merge_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the components connected by the edges from ``src`` to ``dst``.

    Both ``roots`` and the result map each node to the lowest node ID in its component.
    """
    roots = roots.copy()
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
