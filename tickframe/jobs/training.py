"""Train the forecaster on the stored indicator table, with fixed or tuned hyperparameters."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from tickframe.forecast.boosting import fit_forecaster
from tickframe.forecast.datasets import TRAINING_CUTOFF, is_training, build_training_set
from tickframe.forecast.evaluation import regression_metrics
from tickframe.forecast.model import (
    Boosting,
    NoTrainingRowsError,
    feature_importance,
    load_model,
    save_model,
)
from tickframe.forecast.scoring import predict
from tickframe.forecast.validation import (
    TUNED_PARAMS,
    TRIAL_ERRORS_SCHEMA,
    cross_validate,
    tune,
)
from tickframe.jobs.feature_tables import indicator_table
from tickframe.schemas import DOUBLE, LONG, STRING, struct_of
from tickframe.session import map_concurrently, materialize
from tickframe.sources.tables import export_table

logger = logging.getLogger(__name__)

_BEST_TRIAL_COLUMNS = (*TUNED_PARAMS, "mean_rmse", "baseline_rmse")

PREDICTIONS_SCHEMA = struct_of(
    symbol=STRING,
    timestamp_min=LONG,
    split=STRING,
    target=DOUBLE,
    predicted_close=DOUBLE,
)
SEARCH_RESULT_SCHEMA = struct_of(
    PREDICTIONS_SCHEMA,
    split_rmse=DOUBLE,
    **{name: TRIAL_ERRORS_SCHEMA[name].dataType for name in _BEST_TRIAL_COLUMNS},
)


def train_forecaster(
    spark: SparkSession,
    indicator_path: str,
    model_folder: str,
    cutoff: datetime = TRAINING_CUTOFF,
    validate: bool = False,
    settings: Boosting = Boosting(),
) -> DataFrame:
    """Fit and save the model, and return the reloaded model's train and test predictions.

    Also writes the ``metrics``, ``importance`` and ``last_close_metrics`` (naive baseline) tables
    to ``model_folder``. If ``validate`` is set, writes ten-fold time series cross-validation errors
    to ``validation``. Raises ``NoTrainingRowsError`` if there are no training rows.
    """
    dataset_df = _load_training_set(spark, indicator_path, cutoff)
    predictions_df, _ = _train(dataset_df, settings, model_folder)
    if validate:
        _write_report(model_folder, "validation", cross_validate(dataset_df, settings))
    return predictions_df


def search_and_train(
    spark: SparkSession,
    indicator_path: str,
    model_folder: str,
    trials: Sequence[Boosting],
    cutoff: datetime = TRAINING_CUTOFF,
    fold_count: int = 5,
) -> DataFrame:
    """Select the best of ``trials`` by time series cross-validation on the training split.

    Trains with the best trial as ``train_forecaster`` does, and also writes the ``trials`` table to
    ``model_folder``. Each prediction includes its split's RMSE and the best trial's parameters and
    scores. Raises ``NoTrainingRowsError`` and saves nothing if no symbol has rows for every fold.
    """
    dataset_df = _load_training_set(spark, indicator_path, cutoff)
    trial_results_df = tune(dataset_df, trials, fold_count)
    best_trial = trial_results_df.filter("is_best").first()
    if best_trial is None:
        raise NoTrainingRowsError(
            f"A search needs a symbol with {fold_count + 1} training rows"
        )
    predictions_df, metrics_df = _train(
        dataset_df, trials[best_trial.trial_no - 1], model_folder
    )
    _write_report(model_folder, "trials", trial_results_df)
    split_rmse_df = metrics_df.select("split", col("rmse").alias("split_rmse"))
    return (
        predictions_df.join(broadcast(split_rmse_df), "split")
        .withColumns({name: lit(best_trial[name]) for name in _BEST_TRIAL_COLUMNS})
        .select(SEARCH_RESULT_SCHEMA.names)
    )


def _load_training_set(
    spark: SparkSession, indicator_path: str, cutoff: datetime
) -> DataFrame:
    return materialize(
        build_training_set(indicator_table(spark, indicator_path).read(), cutoff)
    )


def _train(
    dataset_df: DataFrame, settings: Boosting, model_folder: str
) -> tuple[DataFrame, DataFrame]:
    """Fit and save a model, write its reports, and return its predictions and metrics."""
    spark = dataset_df.sparkSession
    save_model(
        spark, fit_forecaster(dataset_df.filter(is_training()), settings), model_folder
    )
    model = load_model(spark, model_folder)
    predictions_df = predict(dataset_df, model).select(
        *PREDICTIONS_SCHEMA.names, "close_price"
    )
    reports = {
        "metrics": regression_metrics(predictions_df, ["split"]),
        "last_close_metrics": regression_metrics(
            predictions_df, ["split"], "close_price"
        ),
        "importance": feature_importance(spark, model),
    }
    saved_dfs = map_concurrently(
        spark, lambda item: _write_report(model_folder, *item), reports.items()
    )
    return predictions_df, saved_dfs[0]


def _write_report(model_folder: str, name: str, report_df: DataFrame) -> DataFrame:
    saved_df = export_table(report_df.repartition(1), f"{model_folder}/{name}")
    for row in saved_df.collect():
        logger.info("%s: %s", name, row.asDict())
    return saved_df
