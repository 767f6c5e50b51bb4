"""Predefined queries over a market dataset (see ``sources.dataset``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job write its
output tables to a new directory under ``spark.checkpoint.dir`` and never modify the dataset.
"""
