"""Labelled training data for the forecaster, with chronological splits to avoid look-ahead bias."""

import math
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lead, lit, sequence, when

from tickframe.functions.clock import floor_div, minutes_since_epoch
from tickframe.functions.numeric import drop_incomplete
from tickframe.operators.blocks import (
    BLOCK_ROWS,
    Overlap,
    block_window,
    drop_overlap,
    series_row_no,
    split_series,
)
from tickframe.schemas import BAR_KEY
from tickframe.session import materialize

# The model's inputs, in training order.
FEATURES = ("bb_upper", "min_price", "max_price", "ema_50", "open_price")
TRAINING_CUTOFF = datetime(2024, 1, 1, 0, 10)


def is_after(cutoff: datetime) -> Column:
    """Return whether a bar starts strictly after ``cutoff``."""
    return col("timestamp_min") > math.floor(minutes_since_epoch(cutoff))


def is_training() -> Column:
    """Return whether a row from ``build_training_set`` belongs to the 'train' split."""
    return col("split") == "train"


def build_training_set(
    indicators: DataFrame,
    cutoff: datetime = TRAINING_CUTOFF,
    horizon: int = 1,
    test_fraction: Fraction = Fraction(1, 5),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Label the complete indicator rows after ``cutoff`` and assign a train/test split.

    ``target`` is the close price ``horizon`` rows ahead. ``row_no`` numbers each symbol's rows in
    time order. ``split`` is 'train' for a symbol's first ``train_rows`` rows and 'test' for the
    last ``test_fraction``, rounded up.
    """
    columns = [*FEATURES, "close_price"]
    recent_df = indicators.filter(is_after(cutoff)).select(*BAR_KEY, *columns)
    complete_df = materialize(drop_incomplete(recent_df))
    labelled_count = col("series_rows") - horizon
    train_fraction = 1 - test_fraction
    derived_columns = {
        "target": lead("close_price", horizon).over(block_window()),
        "row_no": series_row_no(),
        "train_rows": floor_div(
            labelled_count * train_fraction.numerator, train_fraction.denominator
        ),
    }
    blocks = split_series(
        complete_df, Overlap(rows_after=horizon), block_rows=block_rows
    )
    split = when(col("row_no") <= col("train_rows"), "train").otherwise("test")
    return (
        drop_overlap(blocks.withColumns(derived_columns))
        .dropna(subset="target")
        .select(
            *BAR_KEY, "row_no", *columns, "target", split.alias("split"), "train_rows"
        )
    )


def fold_role(fold_no: Column | int, fold_count: int) -> Column:
    """Return the role of a ``build_training_set`` row in one fold: 'train', 'validation' or null.

    Each symbol's training rows end in ``fold_count`` slices of equal size. Fold i validates on
    slice i and trains on all earlier rows.
    """
    slice_size = floor_div(col("train_rows"), fold_count + 1)
    last_train_row = col("train_rows") - (fold_count - fold_no) * slice_size
    return (
        when((slice_size == 0) | (col("row_no") > last_train_row + slice_size), None)
        .when(col("row_no") > last_train_row, "validation")
        .otherwise("train")
    )


def time_series_folds(df: DataFrame, fold_count: int = 10) -> DataFrame:
    """Explode each ``build_training_set`` row into its folds, with ``fold_no`` and ``fold_role``."""
    return (
        df.withColumn("fold_no", explode(sequence(lit(0), lit(fold_count - 1))))
        .withColumn("fold_role", fold_role(col("fold_no"), fold_count))
        .dropna(subset="fold_role")
    )
