"""Gradient boosting that trains any number of models in each Spark pass over the data.

The rows stay on the executors, binned and cached. A pass sums residuals by leaf, feature and bin
for every model at once. With few leaves, the histograms are collected to the driver; with many,
only the best splits are.

Consecutive trees of a model are also pipelined: each pass adds one level to all its unfinished
trees and starts a new one, so 300 trees take about 300 passes at any depth. Upper splits are chosen
on the residuals of the partially grown earlier trees, which are at least one level deeper. A tree's
final splits and all its leaf values are fitted after the earlier trees are complete.
"""

import logging
import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, groupby, pairwise
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    expr,
    lit,
    map_from_arrays,
    percentile,
    stddev_pop,
    struct,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from tickframe.forecast import histograms
from tickframe.forecast.datasets import FEATURES
from tickframe.forecast.histograms import (
    BLOCK_ROWS,
    TARGET_BITS,
    TrainingBlock,
    Splits,
    SparseHistogram,
    FoldWork,
)
from tickframe.forecast.model import Boosting, Forecaster, NoTrainingRowsError, Scaler
from tickframe.forecast.trees import BINS, NODE_DTYPE
from tickframe.operators.scaling import MIN_STDDEV
from tickframe.operators.skew import estimate_task_count
from tickframe.schemas import BAR_KEY, INT, struct_of
from tickframe.session import get_checkpoint_root

logger = logging.getLogger(__name__)

# Every tenth row of a symbol is held out, so that the latest price levels stay in training.
HOLDOUT_INTERVAL = 10
# Approximate sample size per fold for the quantile bin edges. All other steps use every row.
QUANTILE_SAMPLE_SIZE = 50_000

# In rows times trials: the minimum that justifies a task's overhead, and the most it should cache.
_LEAST_TASK_LOAD = 40_000
_MOST_TASK_LOAD = 10_000_000
_HISTOGRAMS_PER_MERGE = 16
# A histogram with this many leaves is at most 2 MB, which is cheaper to collect than to shuffle.
_SMALL_LEAF_COUNT = 64
# Finished trees are sent to the executors on each pass until added to the cached predictions.
_PASSES_PER_REFRESH = 16
_PASSES_PER_CHECKPOINT = 4 * _PASSES_PER_REFRESH
_PACKED_DTYPES = {
    "bins": np.uint8,
    "targets": np.int64,
    "draws": np.int64,
    "is_held_out": np.bool_,
}


@dataclass(frozen=True)
class _FoldProfile:
    number: int
    row_count: int
    can_stop: bool
    scaler: Scaler


class _TrainingState:
    """Training state of one model.

    Counters track its trees through four stages: started (``begun``), fully grown (``finished``),
    evaluated on the holdout set (``judged``) and added to the cached predictions (``absorbed``).
    """

    def __init__(
        self, fold: _FoldProfile, trial_no: int, settings: Boosting, slots: int
    ) -> None:
        self.fold = fold
        self.trial_no = trial_no
        self.settings = settings
        self.trees = np.zeros((settings.tree_count, slots), NODE_DTYPE)
        self.depths = np.zeros(settings.tree_count, np.int64)
        rng = random.Random(settings.seed)
        self.salts = [rng.getrandbits(64) | 1 for _ in range(settings.tree_count)]
        self.limit = math.ceil(settings.subsample * 2**64) - 1
        self.gains = np.zeros(len(FEATURES))
        self.begun = self.finished = self.judged = self.absorbed = 0
        self._best, self._gain_since_best = 0, 0.0

    def begin_tree(self) -> None:
        """Start the next tree if the last is deep enough and early stopping cannot rule it out."""
        has_head_start = self.depths[self.begun - 1] >= self.settings.head_start
        within_patience = (
            self.begun <= self._best + self.settings.patience or not self.fold.can_stop
        )
        if (has_head_start or self.finished == self.begun) and within_patience:
            self.begun = min(self.begun + 1, self.settings.tree_count)

    def is_busy(self) -> bool:
        """Return whether a tree still needs to be grown, or evaluated before another can start."""
        return self.judged < self.begun and self.finished < self.settings.tree_count

    def judge(self, holdout_gain: float) -> None:
        """Record the last finished tree's holdout gain for early stopping, if not yet recorded."""
        if self.judged < self.finished:
            self._gain_since_best += holdout_gain
            if self.judged == 0 or self._gain_since_best > 0:
                self._best, self._gain_since_best = self.judged, 0.0
            self.judged += 1

    def grow(self, splits: Splits, first_leaf: int) -> int:
        """Add a level to each unfinished tree, and return the next model's first leaf index."""
        for tree_no in range(self.finished, self.begun):
            tree, width = self.trees[tree_no], 2 ** self.depths[tree_no]
            features, thresholds, means, gains = (
                field[first_leaf:][:width] for field in splits
            )
            tree["feature"][width : 2 * width], tree["cut"][width : 2 * width] = (
                features,
                thresholds,
            )
            tree["value"][: 2 * width] = np.rint(
                self.settings.learning_rate * means.ravel()
            )
            self.gains += np.bincount(features, gains, len(FEATURES))
            self.depths[tree_no] += 1
            first_leaf += width
        self.finished = int(np.count_nonzero(self.depths == self.settings.max_depth))
        return first_leaf

    def model(self) -> Forecaster:
        """Build a ``Forecaster`` from the finished trees and the fold's scaler."""
        trees = self.trees[: self.finished, : 2**self.settings.max_depth].copy()
        return Forecaster(self.settings, self.fold.scaler, trees, self.gains.tolist())


def fit_forecaster(df: DataFrame, settings: Boosting = Boosting()) -> Forecaster:
    """Fit one model to all rows of ``df``, which comes from ``build_training_set``."""
    models = fit_forecasters(df.withColumn("fold_no", lit(0)), [settings])
    if not models:
        raise NoTrainingRowsError("There are no training rows after the cutoff")
    return models[0][0]


def fit_forecasters(
    df: DataFrame, trials: Sequence[Boosting]
) -> dict[int, list[Forecaster]]:
    """Fit one model per trial for each ``fold_no`` in ``df``, using only that fold's rows.

    Each model matches what ``fit_forecaster`` returns for the same rows and hyperparameters. ``df``
    is read several times, so derive it from materialised ``build_training_set`` output.
    """
    if not trials:
        raise ValueError("There are no settings to try")
    df = df.select(
        "fold_no",
        *FEATURES,
        "target",
        xxhash64(*BAR_KEY).alias("draw"),
        (col("row_no") % HOLDOUT_INTERVAL == 0).alias("is_held_out"),
    )
    folds = _profile_folds(df)
    slots = 2 ** max(trial.max_depth for trial in trials)
    states = [
        _TrainingState(fold, i, trial, slots)
        for fold in folds
        for i, trial in enumerate(trials)
    ]
    if states:
        get_checkpoint_root(df.sparkSession)
        _run_boosting(_build_binned_blocks(df, folds, len(trials)), states)
    by_fold = groupby(states, attrgetter("fold.number"))
    return {
        fold_no: [state.model() for state in fold_states]
        for fold_no, fold_states in by_fold
    }


def _run_boosting(blocks: RDD, states: list[_TrainingState]) -> None:
    """Run passes until every model is complete or has stopped early."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    cached_rdds = [blocks]
    try:
        for pass_no in count(1):
            for state in states:
                state.begin_tree()
            work = _plan_pass(states)
            if not work:
                logger.info("Fitted %d model(s) in %d passes", len(states), pass_no - 1)
                return
            splits, holdout_gains = _run_pass(cached_rdds[-1], work, len(states))
            if len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            if pass_no % _PASSES_PER_REFRESH == 0:
                refreshed = cached_rdds[-1].flatMap(partial(_update_block, work))
                cached_rdds.append(refreshed.persist(StorageLevel.MEMORY_AND_DISK))
                if pass_no % _PASSES_PER_CHECKPOINT == 0:
                    refreshed.checkpoint()
                for state in states:
                    state.absorbed = state.finished

            first_leaf = 0
            for state, holdout_gain in zip(states, holdout_gains):
                state.judge(holdout_gain)
                first_leaf = state.grow(splits, first_leaf)
    finally:
        for rdd in cached_rdds:
            rdd.unpersist()


def _plan_pass(states: list[_TrainingState]) -> dict[int, FoldWork]:
    """Build the next pass's ``FoldWork`` for each fold that is still training."""
    work, leaf_count = {}, 0
    active = [
        (model_no, state) for model_no, state in enumerate(states) if state.is_busy()
    ]
    for fold_no, fold_states in groupby(active, lambda entry: entry[1].fold.number):
        trees, depths, trials = [], [], []
        growing, salts, limits = [], [], []
        eval_tree_indices, eval_model_indices = [], []
        for model_no, state in fold_states:
            offset = len(trials) - state.absorbed
            trees.append(state.trees[state.absorbed : state.begun])
            depths.append(state.depths[state.absorbed : state.begun])
            trials += [state.trial_no] * (state.begun - state.absorbed)
            growing += range(state.finished + offset, state.begun + offset)
            salts += state.salts[state.finished : state.begun]
            limits += [state.limit] * (state.begun - state.finished)
            if state.judged < state.finished:
                eval_tree_indices.append(state.judged + offset)
                eval_model_indices.append(model_no)
        work[fold_no] = FoldWork(
            trees=np.concatenate(trees),
            depths=np.concatenate(depths),
            trial_numbers=np.array(trials),
            growing=np.array(growing, np.intp),
            salts=np.array(salts, np.uint64),
            limits=np.array(limits, np.uint64),
            first_leaf=leaf_count,
            to_judge=np.array(eval_tree_indices, np.intp),
            judged_fits=np.array(eval_model_indices, np.intp),
        )
        leaf_count += work[fold_no].leaf_count
    return work


def _run_pass(
    blocks: RDD, work: dict[int, FoldWork], fit_count: int
) -> tuple[Splits, np.ndarray]:
    """Aggregate the block histograms; return each leaf's best split and each model's holdout gain.

    With many leaves, the histograms are partitioned by leaf range, and each task merges its own and
    finds their splits. With few leaves, they are merged to the driver with ``treeReduce``.
    """
    leaf_count = sum(fold_work.leaf_count for fold_work in work.values())
    width = max(
        _SMALL_LEAF_COUNT, math.ceil(leaf_count / blocks.context.defaultParallelism)
    )
    leaf_ranges = [
        range(leaf_count)[start : start + width]
        for start in range(0, leaf_count, width)
    ]

    def compute_histogram(block: TrainingBlock) -> Iterator[SparseHistogram]:
        if block["fold_no"] in work:
            yield histograms.compute_block_histogram(
                block, work[block["fold_no"]], fit_count
            )

    def key_by_leaf_range(
        block_histograms: Iterator[SparseHistogram],
    ) -> Iterator[tuple[int, SparseHistogram]]:
        if (first := next(block_histograms, None)) is not None:
            merged = reduce(histograms.add_tallies, block_histograms, first)
            for partition_id, leaves in enumerate(leaf_ranges):
                yield partition_id, histograms.select_leaves(
                    merged, leaves, len(FEATURES)
                )

    def find_splits(
        partition_id: int, pairs: Iterator[tuple[int, SparseHistogram]]
    ) -> Iterator[tuple[Splits, np.ndarray]]:
        merged = reduce(histograms.add_tallies, (histogram for _, histogram in pairs))
        yield histograms.find_best_splits(
            merged, len(leaf_ranges[partition_id]), len(FEATURES)
        ), merged["held_gains"]

    if leaf_count <= _SMALL_LEAF_COUNT:
        depth = max(
            1, math.ceil(math.log(blocks.getNumPartitions(), _HISTOGRAMS_PER_MERGE))
        )
        merged = blocks.flatMap(compute_histogram).treeReduce(
            histograms.add_tallies, depth
        )
        return (
            histograms.find_best_splits(merged, leaf_count, len(FEATURES)),
            merged["held_gains"],
        )
    partitioned = (
        blocks.flatMap(compute_histogram)
        .mapPartitions(key_by_leaf_range)
        .partitionBy(len(leaf_ranges), int)
    )
    splits, holdout_gains = zip(
        *partitioned.mapPartitionsWithIndex(find_splits).collect()
    )
    return Splits(*map(np.concatenate, zip(*splits))), holdout_gains[0]


def _update_block(
    work: dict[int, FoldWork], block: TrainingBlock
) -> Iterator[TrainingBlock]:
    """Update a block's predictions, or drop the block if its fold has finished training."""
    if block["fold_no"] in work:
        yield histograms.apply_finished_trees(block, work[block["fold_no"]])


def _profile_folds(df: DataFrame) -> list[_FoldProfile]:
    """Compute summary statistics per fold and fit each fold's scaler to its own rows."""
    agg_funcs = {"mean": avg, "deviation": stddev_pop, "low": F.min, "high": F.max}
    summaries = [
        struct(*[func(name).alias(label) for label, func in agg_funcs.items()]).alias(
            name
        )
        for name in (*FEATURES, "target")
    ]
    counts = F.count("*").alias("row_count"), bool_or("is_held_out").alias("can_stop")
    profiles = sorted(df.groupBy("fold_no").agg(*counts, *summaries).collect())
    if not profiles:
        return []
    strides = map_from_arrays(
        lit([profile.fold_no for profile in profiles]),
        lit(
            [
                math.ceil(profile.row_count / QUANTILE_SAMPLE_SIZE)
                for profile in profiles
            ]
        ),
    )
    levels = expr(
        f"array({', '.join(f'{2 * step / BINS}D' for step in range(1, BINS // 2))})"
    )
    fold_samples = df.filter(xxhash64("draw") % strides[col("fold_no")] == 0).groupBy(
        "fold_no"
    )
    quantiles_df = fold_samples.agg(
        F.array(*[percentile(name, levels) for name in FEATURES])
    )
    quantiles = dict(quantiles_df.collect())
    return [
        _FoldProfile(
            row.fold_no,
            row.row_count,
            row.can_stop,
            _build_scaler(row, quantiles[row.fold_no]),
        )
        for row in profiles
    ]


def _build_scaler(profile: Row, quantiles: list[list[float]]) -> Scaler:
    """Build a scaler with half of its bin edges at quantiles and half evenly spaced.

    Quantiles alone would bin together the few bars of a high-priced symbol, whose errors dominate
    the loss.
    """

    def round_significant(value: float) -> float:
        # The last digits of a floating-point mean depend on the summation order.
        return float(f"{value:.10e}")

    means, stddevs, bin_edges = [], [], []
    for name, feature_quantiles in zip(FEATURES, quantiles):
        mean, stddev, low, high = profile[name]
        means.append(round_significant(mean))
        stddevs.append(round_significant(stddev) if stddev >= MIN_STDDEV else 1.0)
        edges = np.append(
            feature_quantiles, np.linspace(low, high, BINS // 2, endpoint=False)
        )
        bin_edges.append(np.unique((edges - means[-1]) / stddevs[-1]).tolist())
    # The sum of all residuals must not overflow 64 bits.
    bits = min(TARGET_BITS, 60 - profile.row_count.bit_length())
    _, exponent = math.frexp(profile.target.high - profile.target.low)
    unit = 2.0 ** (exponent - bits)
    return Scaler(
        means, stddevs, bin_edges, round_significant(profile.target.mean), unit
    )


def _build_binned_blocks(
    df: DataFrame, folds: list[_FoldProfile], trial_count: int
) -> RDD:
    """Build an RDD of binned blocks, range-partitioned evenly regardless of symbol skew.

    Rows with similar prices are co-located, so a block has few cells and occupies few bins.
    """
    scalers = {fold.number: fold.scaler for fold in folds}

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_fold(batches):
            fold_numbers, *features, targets, row_hashes, is_held_out = map(
                np.array, table.columns
            )
            scaler = scalers[fold_numbers[0]]
            arrays = (
                scaler.bins(features),
                scaler.steps(targets),
                row_hashes,
                is_held_out,
            )
            packed = [[array.tobytes()] for array in arrays]
            yield pa.record_batch(
                [fold_numbers[:1], *packed], ["fold_no", *_PACKED_DTYPES]
            )

    def deserialize_block(row: Row) -> TrainingBlock:
        bins, *arrays = (
            np.frombuffer(row[name], dtype) for name, dtype in _PACKED_DTYPES.items()
        )
        bins = bins.reshape(len(FEATURES), -1)
        return histograms.make_block(row.fold_no, bins, *arrays, trial_count)

    load = trial_count * sum(fold.row_count for fold in folds)
    partition_count = estimate_task_count(
        df.sparkSession, load, _LEAST_TASK_LOAD, _MOST_TASK_LOAD
    )
    sort_keys = "fold_no", "open_price", "draw"
    schema = struct_of(fold_no=INT, **dict.fromkeys(_PACKED_DTYPES, BinaryType()))
    sorted_df = df.repartitionByRange(partition_count, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.mapInArrow(serialize_blocks, schema).rdd.map(deserialize_block)


def _rebatch_by_fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup Arrow's smaller batches into single-fold tables of up to ``BLOCK_ROWS`` rows."""
    remainder: list[pa.Table] = []
    for batch in batches:
        table = pa.concat_tables([*remainder, pa.Table.from_batches([batch])])
        fold_boundaries = np.flatnonzero(np.diff(table["fold_no"].to_numpy())) + 1
        starts = sorted({*range(0, len(table), BLOCK_ROWS), *fold_boundaries})
        yield from (table[start:stop] for start, stop in pairwise(starts))
        remainder = [table[start:] for start in starts[-1:]]
    yield from remainder
