"""Expanding-window cross-validation and hyperparameter search.

All folds and trials are fitted together, by the same learner that trains the saved model, and are
then scored together in one additional pass.
"""

import random
from collections.abc import Iterator, Sequence
from operator import attrgetter
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, posexplode, sqrt
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tickframe.forecast.boosting import fit_forecasters
from tickframe.forecast.datasets import FEATURES, is_training, time_series_folds
from tickframe.forecast.model import Boosting, Forecaster
from tickframe.schemas import BOOLEAN, DOUBLE, INT, LONG, struct_of
from tickframe.session import create_local_df, materialize

TUNED_PARAMS = ("tree_count", "learning_rate", "max_depth", "subsample")
FOLD_ERRORS_SCHEMA = struct_of(
    fold_no=INT,
    train_rows=LONG,
    validation_rows=LONG,
    rmse=DOUBLE,
    mean_rmse=DOUBLE,
    baseline_rmse=DOUBLE,
)
TRIAL_ERRORS_SCHEMA = struct_of(
    trial_no=INT,
    tree_count=INT,
    learning_rate=DOUBLE,
    max_depth=INT,
    subsample=DOUBLE,
    mean_rmse=DOUBLE,
    baseline_rmse=DOUBLE,
    is_best=BOOLEAN,
)


class _FoldErrors(NamedTuple):
    fold_no: int
    train_rows: int
    validation_rows: int
    baseline_rmse: float
    trial_rmse: list[float]


def cross_validate(
    df: DataFrame, settings: Boosting = Boosting(), fold_count: int = 10
) -> DataFrame:
    """Fit a new model to each fold of ``build_training_set`` output and return its validation RMSE.

    ``baseline_rmse`` is the error of always predicting the fold's mean training target.
    """
    folds = _evaluate_folds(df, [settings], fold_count)
    errors = [fold.trial_rmse[0] for fold in folds]
    report = [
        (*fold[:3], *fold.trial_rmse, fmean(errors), fold.baseline_rmse)
        for fold in folds
    ]
    return create_local_df(df.sparkSession, report, FOLD_ERRORS_SCHEMA)


def sample_trials(count: int = 10, seed: int = 42) -> list[Boosting]:
    """Sample hyperparameters from a seeded Latin hypercube, with a log-uniform learning rate."""
    rng = random.Random(seed)

    def sample_axis() -> list[float]:
        return [
            (stratum + rng.random()) / count
            for stratum in rng.sample(range(count), count)
        ]

    return [
        Boosting(
            tree_count=100 + int(201 * trees),
            learning_rate=0.01 * 10**rate,
            max_depth=3 + int(3 * depth),
            subsample=0.7 + 0.2 * sample,
        )
        for trees, rate, depth, sample in zip(
            sample_axis(), sample_axis(), sample_axis(), sample_axis()
        )
    ]


def tune(df: DataFrame, trials: Sequence[Boosting], fold_count: int = 5) -> DataFrame:
    """Return each trial's mean validation RMSE on ``build_training_set`` rows; flag the lowest."""
    spark = df.sparkSession
    folds = _evaluate_folds(df, trials, fold_count)
    if not folds:
        return create_local_df(spark, [], TRIAL_ERRORS_SCHEMA)
    means = [fmean(errors) for errors in zip(*[fold.trial_rmse for fold in folds])]
    best_index = means.index(min(means))
    baseline = fmean(fold.baseline_rmse for fold in folds)
    report = [
        (
            index + 1,
            *attrgetter(*TUNED_PARAMS)(trial),
            means[index],
            baseline,
            index == best_index,
        )
        for index, trial in enumerate(trials)
    ]
    return create_local_df(spark, report, TRIAL_ERRORS_SCHEMA)


def _evaluate_folds(
    df: DataFrame, trials: Sequence[Boosting], fold_count: int
) -> list[_FoldErrors]:
    folds_df = time_series_folds(materialize(df.where(is_training())), fold_count)
    is_train = col("fold_role") == "train"
    models = fit_forecasters(folds_df.where(is_train), trials)
    errors = _validation_rmse(folds_df.where(~is_train), models)
    counts_df = folds_df.groupBy("fold_no").agg(count_if(is_train), count_if(~is_train))
    return [
        _FoldErrors(fold_no, *counts, errors[fold_no][0], errors[fold_no][1:])
        for fold_no, *counts in sorted(counts_df.collect())
    ]


def _validation_rmse(
    df: DataFrame, models: dict[int, list[Forecaster]]
) -> dict[int, list[float]]:
    """Return each fold's RMSEs: first the baseline (mean training target), then one per model."""
    schema = struct_of(fold_no=INT, row_count=LONG, sums=ArrayType(DOUBLE))
    arrow_schema = to_arrow_schema(schema)

    def sum_squared_errors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold_no in batch["fold_no"].unique().to_numpy():
                fold_batch = batch.filter(batch["fold_no"].to_numpy() == fold_no)
                _, targets, *features = map(np.array, fold_batch)
                fold_models = models[fold_no]
                predictions = [
                    fold_models[0].scaler.target_mean,
                    *(model.predict(features) for model in fold_models),
                ]
                sums = [
                    ((targets - prediction) ** 2).sum() for prediction in predictions
                ]
                yield pa.record_batch(
                    [[fold_no], [len(targets)], [sums]], schema=arrow_schema
                )

    rmse_df = (
        df.select("fold_no", "target", *FEATURES)
        .mapInArrow(sum_squared_errors, schema)
        .select("fold_no", "row_count", posexplode("sums").alias("guess_no", "squares"))
        .groupBy("fold_no", "guess_no")
        .agg(sqrt(F.sum("squares") / F.sum("row_count")))
    )
    rmse_by_fold: dict[int, list[float]] = {fold_no: [] for fold_no in models}
    for fold_no, _, rmse in sorted(rmse_df.collect()):
        rmse_by_fold[fold_no].append(rmse)
    return rmse_by_fold
