"""Convert the collector's JSON dumps to CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_replace

from tickframe.operators.json_dumps import (
    CONVERTED,
    dumps_to_cells,
    dumps_to_csv,
    parse_dumps,
)
from tickframe.operators.skew import repartition_by_keys
from tickframe.session import materialize
from tickframe.sources.folders import Folder
from tickframe.sources.named_files import path_to_key, write_files
from tickframe.sources.tables import export_table


def convert_json_dumps(files_df: DataFrame, output_folder: str) -> DataFrame:
    """Write one CSV file per convertible dump in ``files_df`` and return all their cells.

    Each dump is written to ``csv/<dump path>.csv``, overwriting any previous conversion. The
    ``skipped`` table lists the remaining dumps and why they were skipped.
    """
    dumps_df = materialize(parse_dumps(repartition_by_keys(files_df, "file_path")))
    export_table(
        dumps_df.filter(col("status") != CONVERTED).select("file_path", "status"),
        f"{output_folder}/skipped",
    )
    lines_df = dumps_to_csv(dumps_df).withColumn(
        "file_path", concat("file_path", lit(".csv"))
    )
    write_files(lines_df, Folder(files_df.sparkSession, f"{output_folder}/csv"))
    return dumps_to_cells(dumps_df)


def dump_path(csv_path: Column) -> Column:
    """Return the source dump path for a file in the ``csv`` folder."""
    return path_to_key(regexp_replace(csv_path, r"\.csv\z", ""))
