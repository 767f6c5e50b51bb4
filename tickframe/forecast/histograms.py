"""Per-block histogram computation and split finding for one boosting pass.

Targets and leaf values are fixed-point integers. All sums are therefore exact, and no model depends
on how the rows are partitioned or on which other models are trained in the same passes.
"""

from typing import NamedTuple, TypedDict

import numpy as np

from tickframe.forecast.trees import (
    BINS,
    NO_SPLIT,
    find_distinct_cells,
    find_leaves,
    get_leaf_values,
)

# Per-block sums are accumulated as doubles, which represent integers exactly up to 53 bits.
BLOCK_ROWS = 2**15
TARGET_BITS = 34


class TrainingBlock(TypedDict):
    """Training rows from one fold, with per-cell aggregates and each trial's per-cell predictions.

    A cell is a distinct combination of feature bins.
    """

    fold_no: int
    cells: np.ndarray
    cell_numbers: np.ndarray
    targets: np.ndarray
    draws: np.ndarray
    fitted_counts: np.ndarray
    fitted_sums: np.ndarray
    held_counts: np.ndarray
    held_sums: np.ndarray
    predictions: np.ndarray


class FoldWork(NamedTuple):
    """A fold's trees not yet in the cached predictions, ordered by trial and then oldest first.

    ``growing`` indexes the trees that need histograms. Each samples the rows whose hash, times the
    tree's salt, is at most its limit. Their leaves are numbered consecutively from ``first_leaf``.
    ``to_judge`` indexes the newly finished trees to evaluate on the holdout set, and
    ``judged_fits`` holds their model indices.
    """

    trees: np.ndarray
    depths: np.ndarray
    trial_numbers: np.ndarray
    growing: np.ndarray
    salts: np.ndarray
    limits: np.ndarray
    first_leaf: int
    to_judge: np.ndarray
    judged_fits: np.ndarray

    @property
    def leaf_count(self) -> int:
        """The number of leaves to split."""
        return int((2 ** self.depths[self.growing]).sum())


class SparseHistogram(TypedDict):
    """Row counts and residual sums for the non-empty (leaf, feature, bin) keys, in ascending order.

    ``held_gains`` holds, per model, the reduction in holdout squared error from its last tree.
    """

    keys: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    held_gains: np.ndarray


class Splits(NamedTuple):
    """Each leaf's best split, its left and right mean residuals and its squared error reduction."""

    features: np.ndarray
    cuts: np.ndarray
    means: np.ndarray
    gains: np.ndarray


def make_block(
    fold_no: int,
    bins: np.ndarray,
    targets: np.ndarray,
    row_hashes: np.ndarray,
    is_held_out: np.ndarray,
    trial_count: int,
) -> TrainingBlock:
    """Group up to ``BLOCK_ROWS`` rows by cell, with all predictions initialised to zero."""
    cells, cell_numbers = find_distinct_cells(bins)
    cell_count = cells.shape[1]
    is_train = ~is_held_out

    def sum_by_cell(values: np.ndarray) -> np.ndarray:
        return np.bincount(cell_numbers, values).astype(np.int64)

    return TrainingBlock(
        fold_no=fold_no,
        cells=cells,
        cell_numbers=cell_numbers[is_train].astype(np.min_scalar_type(cell_count)),
        targets=targets[is_train].astype(float),
        draws=row_hashes[is_train].view(np.uint64),
        fitted_counts=sum_by_cell(is_train),
        fitted_sums=sum_by_cell(targets * is_train),
        held_counts=sum_by_cell(is_held_out),
        held_sums=sum_by_cell(targets * is_held_out),
        predictions=np.zeros((trial_count, cell_count), np.int64),
    )


def compute_block_histogram(
    block: TrainingBlock, work: FoldWork, fit_count: int
) -> SparseHistogram:
    """Compute a block's histograms for growing trees and holdout gains for newly finished ones."""
    cells = block["cells"]
    leaves = find_leaves(work.trees, work.depths, cells)
    values = get_leaf_values(work.trees, leaves)
    prefix_sums = np.cumsum(values, axis=0) - values

    def get_prior_predictions(tree_indices: np.ndarray) -> np.ndarray:
        trials = work.trial_numbers[tree_indices]
        trial_starts = np.searchsorted(work.trial_numbers, trials)
        return (
            block["predictions"][trials]
            + prefix_sums[tree_indices]
            - prefix_sums[trial_starts]
        )

    holdout_gains = np.zeros(fit_count)
    updates = values[work.to_judge].astype(float)
    holdout_residuals = block["held_sums"] - block[
        "held_counts"
    ] * get_prior_predictions(work.to_judge)
    error_reduction = updates * (2 * holdout_residuals - block["held_counts"] * updates)
    holdout_gains[work.judged_fits] = error_reduction.sum(axis=1)

    counts, sums = _aggregate_samples_by_cell(block, work)
    sums -= counts * get_prior_predictions(work.growing)

    widths = 2 ** work.depths[work.growing]
    keys_per_leaf = len(cells) * BINS
    leaf_numbers = leaves[work.growing] + (np.cumsum(widths) - widths)[:, None]
    bin_offsets = cells + np.arange(0, keys_per_leaf, BINS)[:, None]
    # A block occupies few bins, so allocate counters only for those.
    used_bins, bin_indices = np.unique(bin_offsets, return_inverse=True)
    keys = (
        leaf_numbers * len(used_bins) + bin_indices.reshape(len(cells), 1, -1)
    ).ravel()
    key_counts, key_sums = (
        np.bincount(keys, np.tile(stat.astype(float).ravel(), len(cells)))
        for stat in (counts, sums)
    )
    occupied = np.flatnonzero(key_counts > 0)
    leaf_index, bin_index = np.divmod(occupied, len(used_bins))
    return SparseHistogram(
        keys=(leaf_index + work.first_leaf) * keys_per_leaf + used_bins[bin_index],
        counts=key_counts[occupied].astype(np.int64),
        sums=key_sums[occupied].astype(np.int64),
        held_gains=holdout_gains,
    )


def add_tallies(one: SparseHistogram, other: SparseHistogram) -> SparseHistogram:
    """Merge two histograms, summing the entries of matching keys."""
    keys, counts, sums = (
        np.concatenate([one[name], other[name]]) for name in ("keys", "counts", "sums")
    )
    # Histograms of different folds have disjoint keys and usually arrive in order, needing no sort.
    if (keys[1:] <= keys[:-1]).any():
        order = np.argsort(keys, kind="stable")
        starts = _find_run_starts(keys[order])
        keys = keys[order[starts]]
        counts, sums = (np.add.reduceat(stat[order], starts) for stat in (counts, sums))
    holdout_gains = one["held_gains"] + other["held_gains"]
    return SparseHistogram(
        keys=keys, counts=counts, sums=sums, held_gains=holdout_gains
    )


def select_leaves(
    histogram: SparseHistogram, leaves: range, feature_count: int
) -> SparseHistogram:
    """Slice a histogram to a range of leaves, reindexed from 0, keeping all ``held_gains``."""
    start, end = (leaf * feature_count * BINS for leaf in (leaves.start, leaves.stop))
    key_slice = slice(*np.searchsorted(histogram["keys"], [start, end]))
    keys, counts, sums = (
        histogram[name][key_slice] for name in ("keys", "counts", "sums")
    )
    return SparseHistogram(
        keys=keys - start, counts=counts, sums=sums, held_gains=histogram["held_gains"]
    )


def apply_finished_trees(block: TrainingBlock, work: FoldWork) -> TrainingBlock:
    """Return a copy of the block with the finished trees of ``work`` added to its predictions."""
    finished = np.delete(np.arange(len(work.trees)), work.growing)
    trees = work.trees[finished]
    predictions = block["predictions"].copy()
    values = get_leaf_values(
        trees, find_leaves(trees, work.depths[finished], block["cells"])
    )
    np.add.at(predictions, work.trial_numbers[finished], values)
    return {**block, "predictions": predictions}


def find_best_splits(
    histogram: SparseHistogram, leaf_count: int, feature_count: int
) -> Splits:
    """Find the split that minimises squared error for each leaf; ties go to the last feature.

    The threshold lies midway between the non-empty bins on either side.
    """
    splits = Splits(
        np.zeros(leaf_count, np.uint8),
        np.full(leaf_count, NO_SPLIT, np.uint8),
        np.zeros((leaf_count, 2)),
        np.zeros(leaf_count),
    )
    keys = histogram["keys"]
    if not len(keys):
        return splits
    starts = _find_run_starts(keys // BINS)
    lengths = np.diff(starts, append=len(keys))

    def sum_left_right(stat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cumulative = np.cumsum(stat)
        left = cumulative - np.repeat(cumulative[starts] - stat[starts], lengths)
        right = np.repeat(cumulative[starts + lengths - 1], lengths) - cumulative
        return left.astype(float), right.astype(float)

    (left_count, right_count), (left_sum, right_sum) = sum_left_right(
        histogram["counts"]
    ), sum_left_right(histogram["sums"])
    left_mean = left_sum / left_count
    right_mean = right_sum / np.maximum(right_count, 1)
    gains = (
        left_count
        * right_count
        / (left_count + right_count)
        * (left_mean - right_mean) ** 2
    )

    leaf_starts = starts[::feature_count]
    leaf_ends = np.append(leaf_starts[1:], len(keys))
    max_gains = np.repeat(
        np.maximum.reduceat(gains, leaf_starts), leaf_ends - leaf_starts
    )
    tied = np.flatnonzero(gains == max_gains)
    best = tied[np.searchsorted(tied, leaf_ends) - 1]

    leaves, features, bins = np.unravel_index(
        keys[best], (leaf_count, feature_count, BINS)
    )
    gaps = keys.take(best + 1, mode="clip") - keys[best] - 1
    splits.features[leaves] = features
    splits.cuts[leaves] = np.where(gains[best] > 0, bins + gaps // 2, NO_SPLIT)
    splits.means[leaves] = np.column_stack([left_mean[best], right_mean[best]])
    splits.gains[leaves] = gains[best]
    return splits


def _aggregate_samples_by_cell(
    block: TrainingBlock, work: FoldWork
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and target sum of the sampled rows for each growing tree and cell.

    Trees with the same salt have nested samples, so the rows are scanned once for all of them. A
    row excluded by one tree is also excluded by all with lower limits, and is subtracted from their
    totals.
    """
    counts, sums = (
        np.tile(block[name], (len(work.salts), 1))
        for name in ("fitted_counts", "fitted_sums")
    )
    cell_count = counts.shape[1]
    descending = np.argsort(work.limits)[::-1]
    for salt in np.unique(work.salts):
        trees = descending[work.salts[descending] == salt]
        salted_hashes = block["draws"] * salt
        limits = work.limits[trees]
        excluded = np.flatnonzero(salted_hashes > limits[-1])
        inclusion_counts = (salted_hashes.take(excluded) <= limits[:-1, None]).sum(
            axis=0
        )
        keys = inclusion_counts * cell_count + block["cell_numbers"].take(excluded)
        for totals, weights in (
            (counts, None),
            (sums, block["targets"].take(excluded)),
        ):
            excluded_totals = np.bincount(
                keys, weights, len(trees) * cell_count
            ).astype(np.int64)
            totals[trees] -= excluded_totals.reshape(len(trees), -1).cumsum(axis=0)
    return counts, sums


def _find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1]))
