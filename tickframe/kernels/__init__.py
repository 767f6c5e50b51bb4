"""NumPy kernels for operations Spark SQL cannot express: recurrences, transforms and small fits.

Each runs inside a task on one bounded group, after Spark has reduced and partitioned the data.
"""
