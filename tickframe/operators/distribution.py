"""Distribution of each symbol's daily returns. Operators take ``resample.daily_bars`` output."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    first,
    floor,
    kurtosis,
    least,
    lit,
    map_from_entries,
    percentile,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    skewness,
    stddev_samp,
    struct,
    when,
)

from tickframe.functions.frames import whole
from tickframe.functions.normal import normal_quantile
from tickframe.functions.numeric import finite, nan_to_null, is_non_constant
from tickframe.operators.resample import unpivot_series

RETURN_SERIES = ["daily_return", "log_return"]
_SERIES_KEY = ["symbol", "series"]
# A value at most this fraction of the bin width below an edge is treated as on the edge.
_BIN_EDGE_TOLERANCE = 1e-9


def return_summary(daily: DataFrame) -> DataFrame:
    """Compute counts, mean, stddev, quartiles, population skewness and excess kurtosis per symbol."""
    value = col("daily_return")
    quartiles = percentile(value, [0.25, 0.5, 0.75])
    summary = daily.groupBy("symbol").agg(
        count(value).alias("return_count"),
        count_if(value.isNull()).alias("missing_count"),
        avg(value).alias("mean_return"),
        stddev_samp(value).alias("std_return"),
        F.min(value).alias("min_return"),
        *[
            quartiles[index].alias(name)
            for index, name in enumerate(("q25", "median", "q75"))
        ],
        F.max(value).alias("max_return"),
        when(is_non_constant(value), skewness(value)).alias("skewness"),
        when(is_non_constant(value), kurtosis(value)).alias("kurtosis"),
    )
    return nan_to_null(summary)


def return_histogram(daily: DataFrame, bins: int = 50) -> DataFrame:
    """Count days in equal-width bins over the range of each return series, including empty bins."""
    low, bin_no = col("low"), col("bin_no")
    bin_width = (col("high") - low) / bins
    raw_bin_no = floor((col("value") - low) / bin_width + _BIN_EDGE_TOLERANCE) + 1
    # Collect each series' counts into a map of at most ``bins`` entries.
    counts = (
        _non_constant_returns(daily)
        .withColumn("bin_no", least(raw_bin_no, lit(bins)).cast("int"))
        .groupBy(*_SERIES_KEY, "low", "high", bin_no)
        .count()
        .groupBy(*_SERIES_KEY, "low", "high")
        .agg(map_from_entries(collect_list(struct(bin_no, "count"))).alias("counts"))
    )
    return counts.withColumn("bin_no", explode(sequence(lit(1), lit(bins)))).select(
        *_SERIES_KEY,
        bin_no,
        finite(low + (bin_no - 1) * bin_width).alias("bin_low"),
        finite(low + bin_no * bin_width).alias("bin_high"),
        coalesce(col("counts")[bin_no], lit(0)).alias("day_count"),
    )


def return_density(daily: DataFrame, num_points: int = 200) -> DataFrame:
    """Evaluate a Gaussian KDE of each return series on a uniform grid, using Scott's bandwidth."""
    window = Window.partitionBy(*_SERIES_KEY)
    bandwidth = stddev_samp("value").over(window) * count("*").over(window) ** -0.2
    step = (col("high") - col("low")) / (num_points - 1)
    grid_value = col("low") + (col("point_no") - 1) * step
    distance = (grid_value - col("value")) / col("bandwidth")
    kernel_value = exp(-distance * distance / 2) / (
        col("bandwidth") * math.sqrt(math.tau)
    )
    return (
        _non_constant_returns(daily)
        .withColumn("bandwidth", bandwidth)
        .withColumn("point_no", explode(sequence(lit(1), lit(num_points))))
        .groupBy(*_SERIES_KEY, "point_no")
        .agg(first(grid_value).alias("grid_value"), avg(kernel_value).alias("density"))
        .transform(nan_to_null)
    )


def qq_points(daily: DataFrame) -> DataFrame:
    """Compute normal Q-Q plot points of returns (Filliben 1975) and their least-squares line."""
    by_value = Window.partitionBy(*_SERIES_KEY).orderBy("value")
    rank = col("value_rank")
    size = col("size")
    value = col("value")
    max_position = F.pow(0.5, 1 / size)
    position = when(rank == size, max_position).when(rank == 1, 1 - max_position)
    ranked = (
        unpivot_series(daily, *RETURN_SERIES)
        .withColumn("value_rank", row_number().over(by_value).cast("long"))
        .withColumn("size", count("*").over(whole(by_value)))
        .filter(size >= 2)
        .withColumn("position", position.otherwise((rank - 0.3175) / (size + 0.365)))
        .withColumn("normal_quantile", normal_quantile(col("position")))
    )
    quantile = col("normal_quantile")
    slope = regr_slope(value, quantile).over(whole(by_value))
    intercept = regr_intercept(value, quantile).over(whole(by_value))
    return ranked.select(
        *_SERIES_KEY,
        rank,
        value.alias("sample_value"),
        quantile,
        finite(intercept + slope * quantile).alias("fitted_value"),
    )


def _non_constant_returns(daily: DataFrame) -> DataFrame:
    """Unpivot returns, add each series' ``low`` and ``high``, and drop constant series."""
    window = Window.partitionBy(*_SERIES_KEY)
    series_stats = {
        "low": F.min("value").over(window),
        "high": F.max("value").over(window),
        "varies": is_non_constant("value", window),
    }
    return (
        unpivot_series(daily, *RETURN_SERIES).withColumns(series_stats).filter("varies")
    )
