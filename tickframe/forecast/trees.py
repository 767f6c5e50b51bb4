"""Regression trees on binned features, stored in arrays for vectorised evaluation.

A tree of depth d uses 2**d slots. Slot i (1-based) holds the split of node i, whose children are 2i
and 2i + 1, and slot j (0-based) holds the value of the j-th leaf from the left.
"""

import numpy as np

BINS = 256
# A row goes right if its bin exceeds the split threshold, so this threshold sends every row left.
NO_SPLIT = BINS - 1
NODE_DTYPE = np.dtype([("feature", np.uint8), ("cut", np.uint8), ("value", np.int64)])


def find_distinct_cells(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns (cells) of ``bins`` and the cell index of each input column.

    ``bins`` has one row per feature. Samples in the same cell always reach the same leaf, so trees
    are evaluated once per cell.
    """
    codes = np.ravel_multi_index(tuple(bins), (BINS,) * len(bins))
    _, first_indices, cell_numbers = np.unique(
        codes, return_index=True, return_inverse=True
    )
    return np.ascontiguousarray(bins[:, first_indices]), cell_numbers


def find_leaves(trees: np.ndarray, depths: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return the leaf index of each cell in each tree, at the tree's current depth."""
    (tree_count, slots), cell_count = trees.shape, cells.shape[1]
    feature_offsets = trees["feature"].astype(np.intp).ravel() * cell_count
    thresholds = trees["cut"].ravel()
    cell_indices = np.arange(cell_count)
    leaves = np.zeros((tree_count, cell_count), np.intp)
    for level in range(depths.max(initial=0)):
        active_trees = np.flatnonzero(depths > level)
        positions = leaves[active_trees]
        nodes = positions + (active_trees * slots + 2**level)[:, None]
        goes_right = cells.take(
            feature_offsets.take(nodes) + cell_indices
        ) > thresholds.take(nodes)
        leaves[active_trees] = 2 * positions + goes_right
    return leaves


def get_leaf_values(trees: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Look up the values for the leaf indices returned by ``find_leaves``."""
    tree_count, slots = trees.shape
    return trees["value"].ravel().take(leaves + np.arange(tree_count)[:, None] * slots)
