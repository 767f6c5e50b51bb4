"""Per-symbol standardisation. A scaler is a plain DataFrame, so it can be saved and reloaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, stddev_pop, when

from tickframe.functions.numeric import safe_divide
from tickframe.operators.skew import join_lookup

# Columns with a standard deviation below this are treated as constant: centred but not scaled.
MIN_STDDEV = 1e-9


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``<column>_mean`` and ``<column>_deviation`` (population stddev) per symbol."""
    return df.groupBy("symbol").agg(
        *[avg(name).alias(f"{name}_mean") for name in columns],
        *[stddev_pop(name).alias(f"{name}_deviation") for name in columns],
    )


def apply_scaler(df: DataFrame, scaler: DataFrame) -> DataFrame:
    """Replace the fitted columns with z-scores, or null for symbols missing from the scaler."""
    z_scores = {}
    for name in df.columns:
        if f"{name}_mean" in scaler.columns:
            stddev = col(f"{name}_deviation")
            divisor = when(stddev < MIN_STDDEV, 1.0).otherwise(stddev)
            z_scores[name] = safe_divide(col(name) - col(f"{name}_mean"), divisor)
    return (
        join_lookup(df, scaler, ["symbol"], "left")
        .withColumns(z_scores)
        .select(df.columns)
    )
