"""Statistics over trailing and expanding window frames of an ordered series.

Frames are row-based rather than time-based and end at the current row. A trailing statistic is
null until its frame is full of non-null values.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import avg, count, lag, product, stddev_samp, when

from tickframe.functions.numeric import finite


def trailing_window(window: WindowSpec, length: int) -> WindowSpec:
    """Return a frame covering the last ``length`` rows, including the current row."""
    return window.rowsBetween(1 - length, Window.currentRow)


def expanding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame from the start of the partition through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(window: WindowSpec) -> WindowSpec:
    """Return an unbounded frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def change(value: Column, window: WindowSpec) -> Column:
    """Return the difference from the previous row."""
    return value - lag(value).over(window)


def trailing_mean(value: Column, window: WindowSpec, length: int) -> Column:
    """Compute the simple moving average."""
    frame = trailing_window(window, length)
    return _when_window_full(value, frame, length, avg(value).over(frame))


def trailing_stddev(value: Column, window: WindowSpec, length: int) -> Column:
    """Compute the moving sample standard deviation."""
    frame = trailing_window(window, length)
    return _when_window_full(value, frame, length, stddev_samp(value).over(frame))


def cumulative_return(percent_return: Column, window: WindowSpec) -> Column:
    """Compute the cumulative return as a fraction. Null returns yield null and are then skipped."""
    growth = product(1 + percent_return / 100).over(expanding_window(window))
    return when(percent_return.isNotNull(), finite(growth - 1))


def _when_window_full(
    value: Column, frame: WindowSpec, length: int, statistic: Column
) -> Column:
    return when(count(value).over(frame) == length, finite(statistic))
