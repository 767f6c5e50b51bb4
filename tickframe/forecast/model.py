"""The forecasting model: hyperparameters, scaler, trees and persistence."""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickframe.forecast.datasets import FEATURES
from tickframe.forecast.trees import (
    NODE_DTYPE,
    find_distinct_cells,
    find_leaves,
    get_leaf_values,
)
from tickframe.schemas import DOUBLE, INT, STRING, struct_of
from tickframe.session import create_local_df
from tickframe.sources.folders import Folder

IMPORTANCE_SCHEMA = struct_of(
    feature=STRING, feature_no=INT, importance=DOUBLE, importance_rank=INT
)
# Trees are stored as complete binary trees, so tree and histogram sizes double with each level.
MAX_DEPTH = 10

_TREE_BATCH_SIZE = 32
_MODEL_RECORD_NAME = "forecaster"


class NoTrainingRowsError(ValueError):
    """Raised when the training set is empty."""


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. Training stops early after ``patience`` trees without improvement.

    A tree starts once the previous one has ``head_start`` levels. With ``head_start >= max_depth``,
    trees grow sequentially, which takes ``max_depth`` times as many passes.
    """

    tree_count: int = 178
    learning_rate: float = 0.045
    max_depth: int = 3
    subsample: float = 0.85
    seed: int = 42
    patience: int = 10
    head_start: int = 1

    def __post_init__(self) -> None:
        if min(self.tree_count, self.patience, self.head_start) < 1:
            raise ValueError("tree_count, patience and head_start must be at least 1")
        if not (0 < self.learning_rate <= 1 and 0 < self.subsample <= 1):
            raise ValueError(
                "learning_rate and subsample must be above 0 and at most 1"
            )
        if not 1 <= self.max_depth <= MAX_DEPTH:
            raise ValueError(f"max_depth must be from 1 to {MAX_DEPTH}")


@dataclass(frozen=True)
class Scaler:
    """Standardises and bins the features.

    The target is centred on its mean and quantised to integer multiples of ``target_unit``.
    """

    means: list[float]
    deviations: list[float]
    bin_edges: list[list[float]]
    target_mean: float
    target_unit: float

    def bins(self, features: np.ndarray) -> np.ndarray:
        """Return each value's bin; ``features`` has one row per feature, in training order."""
        columns = zip(
            features, self.means, self.deviations, self.bin_edges, strict=True
        )
        binned = [
            np.searchsorted(edges, (x - mean) / stddev)
            for x, mean, stddev, edges in columns
        ]
        return np.array(binned, np.uint8)

    def steps(self, targets: np.ndarray) -> np.ndarray:
        """Quantise prices to integer steps of ``target_unit`` from the target mean."""
        return np.rint((targets - self.target_mean) / self.target_unit).astype(np.int64)


@dataclass(frozen=True, eq=False)
class Forecaster:
    """A fitted model. ``gains`` holds the total squared error reduction per split feature."""

    settings: Boosting
    scaler: Scaler
    trees: np.ndarray
    gains: list[float]

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the forecast for each column of ``features``, in price units."""
        cells, cell_numbers = find_distinct_cells(self.scaler.bins(features))
        raw_predictions = np.zeros(cells.shape[1], np.int64)
        for start in range(0, len(self.trees), _TREE_BATCH_SIZE):
            trees = self.trees[start : start + _TREE_BATCH_SIZE]
            depths = np.full(len(trees), self.settings.max_depth)
            raw_predictions += get_leaf_values(
                trees, find_leaves(trees, depths, cells)
            ).sum(axis=0)
        return (
            self.scaler.target_mean
            + self.scaler.target_unit * raw_predictions[cell_numbers]
        )


def feature_importance(spark: SparkSession, model: Forecaster) -> DataFrame:
    """Return each feature's fraction of the total split gain, ranked in descending order."""
    importances = [gain / (sum(model.gains) or 1) for gain in model.gains]
    ranking = sorted(range(len(FEATURES)), key=lambda index: -importances[index])
    rows = [
        (FEATURES[i], i + 1, importances[i], rank)
        for rank, i in enumerate(ranking, start=1)
    ]
    return create_local_df(spark, rows, IMPORTANCE_SCHEMA)


def save_model(spark: SparkSession, model: Forecaster, path: str) -> None:
    """Save the model under ``path``. The previous model stays in use until the write succeeds."""
    trees = {name: model.trees[name].tolist() for name in NODE_DTYPE.names}
    Folder(spark, path).write_record(
        _MODEL_RECORD_NAME, asdict(model) | {"trees": trees}
    )


def load_model(spark: SparkSession, path: str) -> Forecaster:
    """Load the latest model that ``save_model`` wrote under ``path``."""
    record = Folder(spark, path).read_record(_MODEL_RECORD_NAME)
    if record is None:
        raise FileNotFoundError(f"{path} holds no saved model")
    trees = np.zeros(np.shape(record["trees"]["value"]), NODE_DTYPE)
    for name in NODE_DTYPE.names:
        trees[name] = record["trees"][name]
    settings = Boosting(**record["settings"])
    scaler = Scaler(**record["scaler"])
    return Forecaster(settings, scaler, trees, record["gains"])
