"""Correlation analysis of daily market variables. Operators take ``resample.daily_bars`` output."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    min_by,
    percentile,
    posexplode,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    size,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from tickframe.functions.frames import whole
from tickframe.functions.numeric import (
    ROUNDING_TOLERANCE,
    clamp,
    drop_incomplete,
    exceeds,
    nan_to_null,
    pearson,
    safe_divide,
    is_non_constant,
)
from tickframe.kernels.autoregression import DegenerateFitError, granger_p_value
from tickframe.kernels.information import knn_mutual_information
from tickframe.kernels.moving import trailing_correlation
from tickframe.operators.grouped import extend_groups, summarize_groups
from tickframe.operators.resample import daily_window_spec
from tickframe.operators.volatility import (
    QUANTILE_TOLERANCE,
    with_market_condition,
    with_rolling_volatility,
    with_spread,
)
from tickframe.schemas import DOUBLE, INT, STRING

Pair = tuple[str, str]

VARIABLES = (
    "close_price",
    "total_volume",
    "quote_volume",
    "trade_count",
    "price_range",
    "volatility_pct",
    "daily_return",
    "spread",
    "spread_pct",
    "volatility_7d",
)
REGRESSION_PAIRS = (
    ("total_volume", "volatility_pct"),
    ("price_range", "trade_count"),
    ("spread_pct", "total_volume"),
)
LEAD_PAIRS = (*REGRESSION_PAIRS, ("daily_return", "total_volume"))

_PAIR_KEY = ["symbol", "x_name", "y_name"]
_NORMAL_95 = 1.96
_PEAK_TIE_TOLERANCE = 1e-9
_CONSTANT_REGRESSOR_TOLERANCE = 1e-9


def complete_days(daily: DataFrame) -> DataFrame:
    """Keep the days with no missing ``VARIABLES`` and add their per-symbol ``day_count``."""
    return (
        with_rolling_volatility(with_spread(daily), [7])
        .select("symbol", "bar_date", *[col(name).cast("double") for name in VARIABLES])
        .transform(drop_incomplete)
        .withColumn("day_count", count("*").over(whole(daily_window_spec())))
    )


def correlation_matrix(daily: DataFrame) -> DataFrame:
    """Compute Pearson correlations of ``VARIABLES`` over complete days, one row per matrix cell."""
    names = lit(list(VARIABLES))
    matrix_rows = (
        _standardize_variables(daily, min_days=2)
        .select("*", posexplode(array(*VARIABLES)).alias("index", "x"))
        .groupBy("symbol", "day_count", "index")
        .agg(*[avg(col("x") * col(name)).alias(name) for name in VARIABLES])
    )
    cells = matrix_rows.unpivot(
        ["symbol", "day_count", "index"], list(VARIABLES), "y_name", "product"
    )
    return cells.select(
        "symbol",
        names[col("index")].alias("x_name"),
        "y_name",
        "day_count",
        clamp(col("product"), -1.0, 1.0).alias("correlation"),
    )


def cross_correlation(
    daily: DataFrame, pairs: Sequence[Pair] = LEAD_PAIRS, max_lag: int = 30
) -> DataFrame:
    """Correlate x[t + lag] with y[t] over complete days; a positive lag means y leads.

    ``band`` is the 95% confidence bound for uncorrelated series.
    """
    window = daily_window_spec()
    # Collect neighbouring days in one bounded window frame to avoid a self-join.
    neighbours = collect_list("xs").over(window.rowsBetween(-max_lag, max_lag))
    current_index = least(row_number().over(window) - 1, lit(max_lag))
    exploded = (
        complete_days(daily)
        .filter(col("day_count") >= 2)
        .withColumn("xs", array(*[x for x, _ in pairs]))
        .withColumns({"neighbours": neighbours, "own_index": current_index})
        .withColumn("lag_days", explode(sequence(lit(-max_lag), lit(max_lag))))
        .select("*", posexplode(array(*[y for _, y in pairs])).alias("pair_no", "y"))
    )
    pair_no = col("pair_no")
    x = get("neighbours", col("own_index") + col("lag_days"))[pair_no]
    aligned = exploded.withColumns({"x": x, "y": when(x.isNotNull(), col("y"))})
    correlations = aligned.groupBy("symbol", "day_count", pair_no, "lag_days").agg(
        count("x").alias("pair_count"), pearson("x", "y").alias("correlation")
    )
    x_names, y_names = zip(*pairs)
    return correlations.select(
        "symbol",
        lit(list(x_names))[pair_no].alias("x_name"),
        lit(list(y_names))[pair_no].alias("y_name"),
        "lag_days",
        "pair_count",
        "correlation",
        (_NORMAL_95 / sqrt("day_count")).alias("band"),
    )


def peak_lags(correlations: DataFrame) -> DataFrame:
    """Return each pair's lag of peak absolute ``cross_correlation``, taking the lowest on ties."""
    abs_corr = F.abs("correlation")
    return (
        correlations.withColumn(
            "strongest", F.max(abs_corr).over(Window.partitionBy(*_PAIR_KEY))
        )
        .filter(abs_corr >= col("strongest") - _PEAK_TIE_TOLERANCE)
        .groupBy(*_PAIR_KEY)
        .agg(
            F.min("lag_days").alias("lag_days"),
            min_by("correlation", "lag_days").alias("correlation"),
        )
    )


def granger_causality(
    daily: DataFrame,
    pairs: Sequence[Pair] = LEAD_PAIRS,
    max_lag: int = 7,
    alpha: float = 0.05,
) -> DataFrame:
    """Test whether lags of ``cause`` help predict ``effect``, in both directions for each pair.

    Reports the minimum p-value across lag orders. Tests that cannot be computed are omitted.
    """

    def run_granger_test(cause: np.ndarray, effect: np.ndarray) -> dict[str, list]:
        try:
            p_values = [
                granger_p_value(cause, effect, lags) for lags in range(1, max_lag + 1)
            ]
        except DegenerateFitError:
            return {}
        return {
            "best_lag": [p_values.index(min(p_values)) + 1],
            "min_p_value": [min(p_values)],
        }

    directed_pairs = [*pairs, *[(y, x) for x, y in pairs]]
    days = complete_days(daily).filter(col("day_count") > 3 * max_lag + 1)
    stacked = days.select("symbol", "bar_date", _explode_pairs(directed_pairs))
    return (
        summarize_groups(
            stacked,
            _PAIR_KEY,
            "bar_date",
            ["x", "y"],
            run_granger_test,
            best_lag=INT,
            min_p_value=DOUBLE,
        )
        .withColumnsRenamed({"x_name": "cause", "y_name": "effect"})
        .withColumn("significant", col("min_p_value") < alpha)
    )


def mutual_information(daily: DataFrame, neighbours: int = 3) -> DataFrame:
    """Estimate mutual information of ``VARIABLES`` over complete days, one row per matrix cell.

    The result is 0 on the diagonal and for constant variables.
    """

    def estimate_matrix(*z_scores: np.ndarray) -> dict[str, np.ndarray]:
        matrix = np.zeros((len(z_scores), len(z_scores)))
        non_constant = [
            index for index, values in enumerate(z_scores) if not np.isnan(values).any()
        ]
        for x, y in combinations(non_constant, 2):
            matrix[x, y] = matrix[y, x] = knn_mutual_information(
                z_scores[x], z_scores[y], neighbours
            )
        return {
            "x_name": np.repeat(VARIABLES, len(VARIABLES)),
            "y_name": np.tile(VARIABLES, len(VARIABLES)),
            "mutual_information": matrix.ravel(),
        }

    return summarize_groups(
        _standardize_variables(daily, min_days=neighbours + 1),
        ["symbol"],
        "bar_date",
        VARIABLES,
        estimate_matrix,
        x_name=STRING,
        y_name=STRING,
        mutual_information=DOUBLE,
    )


def conditional_regression(
    daily: DataFrame, pairs: Sequence[Pair] = REGRESSION_PAIRS
) -> DataFrame:
    """Fit a least-squares line of y on x for each market condition with more than two days."""
    x_varies = is_non_constant("x", tolerance=_CONSTANT_REGRESSOR_TOLERANCE)
    return (
        with_market_condition(daily)
        .select("symbol", "market_condition", _explode_pairs(pairs))
        .dropna(subset=["x", "y"])
        .groupBy(*_PAIR_KEY, "market_condition")
        .agg(
            count("*").alias("day_count"),
            when(x_varies, regr_slope("y", "x")).alias("slope"),
            when(x_varies, regr_intercept("y", "x")).alias("intercept"),
        )
        .filter(col("day_count") > 2)
        .transform(nan_to_null)
    )


def rolling_correlation(
    daily: DataFrame, pair: Pair = LEAD_PAIRS[0], lengths: Sequence[int] = (30, 90, 180)
) -> DataFrame:
    """Compute the rolling correlation ``corr_<days>d`` of a pair, by default volume and volatility."""
    windows = {f"corr_{days}d": days for days in lengths}

    def correlate(x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        return {
            name: trailing_correlation(x, y, windows[name], ROUNDING_TOLERANCE)
            for name in windows
        }

    values = daily.select("symbol", "bar_date", *pair)
    return extend_groups(
        values, ["symbol"], "bar_date", pair, correlate, list(windows)
    ).drop(*pair)


def spread_profile(daily: DataFrame, bins: int = 10) -> DataFrame:
    """Compute mean volume per quantile bin of the relative spread. Equal spreads share a bin."""
    spread = col("spread_pct")
    edges = percentile(spread, [k / bins for k in range(1, bins)]).over(
        whole(daily_window_spec())
    )
    bin_no = size(
        F.filter("edges", lambda edge: exceeds(spread, edge, QUANTILE_TOLERANCE))
    )
    return (
        with_spread(daily)
        .dropna(subset="spread_pct")
        .withColumn("edges", edges)
        .groupBy("symbol", bin_no.alias("spread_bin"))
        .agg(
            count("*").alias("day_count"),
            avg(spread).alias("mean_spread_pct"),
            avg("total_volume").alias("mean_volume"),
        )
        .transform(nan_to_null)
    )


def _standardize_variables(daily: DataFrame, min_days: int) -> DataFrame:
    """Convert each variable to a z-score over complete days; constant variables become null."""
    window = whole(daily_window_spec())

    def standardize(name: str) -> Column:
        centred = col(name) - avg(name).over(window)
        return when(
            is_non_constant(name, window),
            safe_divide(centred, stddev_pop(name).over(window)),
        )

    days = complete_days(daily).filter(col("day_count") >= min_days)
    return days.withColumns({name: standardize(name) for name in VARIABLES})


def _explode_pairs(pairs: Sequence[Pair]) -> Column:
    """Generate one row (x_name, y_name, x, y) for each pair of columns."""
    structs = [
        struct(
            lit(x).alias("x_name"),
            lit(y).alias("y_name"),
            col(x).cast("double").alias("x"),
            col(y).cast("double").alias("y"),
        )
        for x, y in pairs
    ]
    return inline(array(*structs))
