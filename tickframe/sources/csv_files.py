"""Read CSV files with differing schemas, resolving columns from each file's header.

Spark's CSV reader requires the same column count and line ending for all files in a scan. It drops
extra cells and can infer the wrong line ending from a quoted line break. A first pass therefore
inspects every header, and a second pass reads files with matching layouts together.

Both passes require per-file planning on the driver. Small, strictly well-formed files, which all
parsers read identically, skip both passes: tasks read them directly from the file listing.
"""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    concat,
    expr,
    get,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    row_number,
    when,
)
from pyspark.sql.types import ArrayType

from tickframe.schemas import INT, STRING, struct_of
from tickframe.session import materialize
from tickframe.sources.folders import Folder
from tickframe.sources.listing import BatchLimit, split_into_batches
from tickframe.sources.small_files import read_small_files
from tickframe.sources.tables import CSV_READ_OPTIONS

# A quote is an opening quote only at the start of a cell; elsewhere it is a literal character.
_QUOTED_CELL = r'(?<![^,])"(?:[^"]++|"")*+"'
_PLAIN_CELLS = r'(?s)\A((?:[^"\r]++|(?<=[^,])")*+)(.{0,2})'
_STRICT_CELL = r'(?:"(?:[^"\0]++|"")*+"|[^",\r\n\0]*+)'
_STRICT_RECORD = f"{_STRICT_CELL}(?:,{_STRICT_CELL})*+"
_STRICT_FILE = re.compile(rf"(?:{_STRICT_RECORD}\n)*+|(?:{_STRICT_RECORD}\r\n)*+")
# Spark's reader decides whether files that match this pattern are skipped as hidden.
_HIDDEN_FILE_PATTERN = r"(?<![^/])[_.][^/]*\z"
_MIN_SCAN_COLUMNS = 8
# The parser fails if a record exceeds its header's column count by more than this.
_SPARE_CELLS = 1 << 16


class Header(NamedTuple):
    """A CSV file's column count and line ending."""

    width: int
    line_end: str


def read_by_name(
    folder: Folder,
    files: DataFrame,
    names: Sequence[str],
    limit: BatchLimit = BatchLimit(),
) -> DataFrame:
    """Read the columns ``names`` from ``files`` as strings, with ``file_path`` and ``record_no``.

    Names are matched exactly, using the first occurrence of a duplicate. Missing columns and empty
    cells are null. The header is returned as record 0 and shows which columns a file contains.
    Files without a header produce no rows.
    """
    listing = files.select("file_path", "size_bytes")
    content_type = ArrayType(ArrayType(STRING))
    small_files, other_files = read_small_files(
        folder, listing, partial(_parse_strict_records, names), content_type
    )
    small_files = materialize(small_files)
    is_parsed = isnotnull("content") & ~col("file_path").rlike(_HIDDEN_FILE_PATTERN)
    columns = [col("cells")[i].alias(name) for i, name in enumerate(names)]
    records = (
        small_files.filter(is_parsed)
        .select("file_path", posexplode("content").alias("record_no", "cells"))
        .select("file_path", "record_no", *columns)
    )
    remaining_files = materialize(
        other_files.union(small_files.filter(~is_parsed).drop("content"))
    )
    batch_dfs = [
        _select_named_cells(_read_records(folder, headers), names)
        for paths in split_into_batches(remaining_files, [], limit)
        if (headers := inspect_headers(folder, paths))
    ]
    return reduce(DataFrame.union, batch_dfs, records)


def inspect_headers(folder: Folder, paths: Iterable[str]) -> dict[str, Header]:
    """Return the ``Header`` of each file that has one. Headers may contain quoted line breaks."""
    first_blocks = _read_lines(folder, paths, col("block") == 0)
    first_lines = first_blocks.groupBy("file_path").agg(
        min_by("line", "serial").alias("line")
    )
    delimiters = {
        path: info
        for path, *info in _with_delimiter_info(first_lines).drop("line").collect()
    }
    if multiline_paths := [
        path for path, (_, line_end) in delimiters.items() if line_end is None
    ]:
        continuations = _inspect_multiline_headers(
            _read_lines(folder, multiline_paths, lit(True))
        )
        for path, comma_count, line_end in continuations.collect():
            delimiters[path] = delimiters[path][0] + comma_count, line_end
    return {
        path: Header(comma_count + 1, end or "\n")
        for path, (comma_count, end) in delimiters.items()
    }


def _parse_strict_records(
    names: Sequence[str], data: bytes
) -> list[list[str | None]] | None:
    """Parse the columns ``names`` from each record, or return None if the CSV is ambiguous."""
    try:
        text = data.decode("utf-8-sig")
        if not _STRICT_FILE.fullmatch(text):
            return None
        records = [
            record for record in csv.reader(io.StringIO(text, newline="")) if record
        ]
    except (UnicodeDecodeError, csv.Error):
        return None
    header = records[0] if records else []
    indices = [header.index(name) if name in header else -1 for name in names]
    return [
        [row[i] or None if 0 <= i < len(row) else None for i in indices]
        for row in records
    ]


def _read_lines(
    folder: Folder, paths: Iterable[str], block_filter: Column
) -> DataFrame:
    lines = folder.spark.read.text(folder.scan_paths(paths), lineSep="\n").select(
        folder.relative_path(col("_metadata.file_path")).alias("file_path"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line"),
    )
    non_empty_lines = lines.filter(block_filter & ~col("line").isin("", "\r"))
    return non_empty_lines.withColumn("serial", monotonically_increasing_id())


def _with_delimiter_info(lines: DataFrame) -> DataFrame:
    """Add ``commas`` (delimiter count) and ``line_end`` (null if the line ends inside quotes)."""
    unquoted = regexp_replace("line", _QUOTED_CELL, "")
    cells, suffix = (regexp_extract(unquoted, _PLAIN_CELLS, group) for group in (1, 2))
    line_end = when(suffix == "", "\n").when(suffix == "\r", "\r\n")
    return lines.withColumns(
        {
            "commas": regexp_count(cells, lit(",")),
            "line_end": line_end.when(suffix.startswith("\r"), "\r"),
        }
    )


def _inspect_multiline_headers(lines: DataFrame) -> DataFrame:
    """Return the delimiter count and line ending of each multiline header's continuation lines."""
    file_window = Window.partitionBy("file_path")
    numbered_lines = lines.withColumn(
        "line_no", row_number().over(file_window.orderBy("block", "serial"))
    )
    continuations = numbered_lines.filter("line_no > 1").withColumn(
        "line", concat(lit('"'), "line")
    )
    last_header_line = F.min(when(isnotnull("line_end"), col("line_no"))).over(
        file_window
    )
    return (
        _with_delimiter_info(continuations)
        .withColumn("last", last_header_line)
        .filter("last IS NULL OR line_no <= last")
        .groupBy("file_path")
        .agg(F.sum("commas"), F.max("line_end"))
    )


def _read_records(folder: Folder, headers: dict[str, Header]) -> DataFrame:
    """Read records as cell arrays, rounding column counts up to powers of two for fewer scans."""
    paths_by_layout = defaultdict(list)
    for path, (width, line_end) in headers.items():
        paths_by_layout[
            max(1 << (width - 1).bit_length(), _MIN_SCAN_COLUMNS), line_end
        ].append(path)

    def scan_layout(width: int, line_end: str) -> DataFrame:
        options = {
            "header": False,
            "lineSep": line_end,
            "maxColumns": width + _SPARE_CELLS,
        }
        reader = folder.spark.read.options(**CSV_READ_OPTIONS | options)
        schema = struct_of(**{f"cell_{i}": STRING for i in range(width)})
        return reader.csv(
            folder.scan_paths(paths_by_layout[width, line_end]), schema
        ).select(
            folder.relative_path(col("_metadata.file_path")).alias("file_path"),
            expr("array(*)").alias("cells"),
        )

    # Multiline CSV files are not splittable, so serial values are consecutive within each file.
    records = reduce(
        DataFrame.union, [scan_layout(*layout) for layout in paths_by_layout]
    )
    return materialize(records.withColumn("serial", monotonically_increasing_id()))


def _select_named_cells(records: DataFrame, names: Sequence[str]) -> DataFrame:
    def get_cell(name: str) -> Column:
        return nullif(get("cells", col("places")[names.index(name)] - 1), lit(""))

    header = min_by("cells", "serial")
    positions = array(*[array_position(header, name).cast(INT) for name in names])
    # Small enough to broadcast: one row per file in a bounded batch.
    headers = records.groupBy("file_path").agg(
        F.min("serial").alias("first"), positions.alias("places")
    )
    return records.join(broadcast(headers), "file_path").select(
        "file_path",
        (col("serial") - col("first")).cast(INT).alias("record_no"),
        *[get_cell(name).alias(name) for name in names],
    )
