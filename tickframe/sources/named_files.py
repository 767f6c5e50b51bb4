"""Write text files with data-derived names directly from the executors.

Spark's writers choose their own file names and commit one folder per name on the driver. Here each
task writes a hidden staging file and then renames it; a retried task repeats both steps.
Tasks access the folder through Arrow's file systems: a shared mount, S3, GCS, Azure or HDFS.
"""

import posixpath
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import itemgetter, or_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    is_valid_utf8,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from tickframe.operators.skew import repartition_by_keys
from tickframe.sources.folders import Folder

# Percent-encode the parts of a key that are invalid in a path, allow path traversal or hide the
# file: colons, empty or relative segments, and a leading "." or "_" in the last segment.
_ESCAPES = (
    ("%", "%25"),
    (r"\+", "%2B"),
    (":", "%3A"),
    (r"(?<![^/])\.(?=\.?/|[^/]*\z)", "%2E"),
    (r"(?<![^/])_(?=[^/]*\z)", "%5F"),
    (r"(?<![^/])(?![^/])", "%00"),
)
# Any key that needs escaping contains one of these once it is wrapped in slashes.
_ESCAPED_SEQUENCES = ("%", "+", ":", "/.", "/_", "//")
# Marker in the staging folder. A task that cannot see it does not share the folder with the driver.
_SHARED = ".shared"


def key_to_path(key: Column) -> Column:
    """Encode a key as a file path relative to the folder."""
    wrapped = concat(lit("/"), key, lit("/"))
    escaped = key
    for pattern, replacement in _ESCAPES:
        escaped = regexp_replace(escaped, pattern, replacement)
    # The regexes cost far more than writing a line, so skip them for keys that need no escaping.
    needs_escape = reduce(
        or_, map(wrapped.contains, _ESCAPED_SEQUENCES), ~is_valid_utf8(key)
    )
    return when(needs_escape, escaped).otherwise(key)


def path_to_key(path: Column) -> Column:
    """Decode a relative path to its key; the inverse of ``key_to_path``."""
    return url_decode(replace(path, lit("%00"), lit("")))


def write_files(lines: DataFrame, folder: Folder) -> None:
    """Write ``line_text`` to each ``file_path`` in ``line_no`` order, skipping null lines.

    A file is published, replacing any existing one, only once it is fully written, so a lost
    executor leaves no partial output. Fails if the folder is not shared between the driver and the
    executors.
    """
    fs, root = folder.arrow_location()

    def write(
        staging_dir: str, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        if not fs.get_file_info(f"{root}/{staging_dir}/{_SHARED}").is_file:
            raise FileNotFoundError(f"{root} is not shared by all executors")
        # Creating a file locks its folder, so each task uses its own to avoid lock contention.
        task_dir = f"{root}/{staging_dir}/{uuid.uuid4().hex}"
        ensure_dir = lru_cache(fs.create_dir)
        for file_index, (path, runs) in enumerate(
            groupby(_runs(batches), itemgetter(0))
        ):
            ensure_dir(task_dir)
            staging_path = f"{task_dir}/.{file_index}"
            with fs.open_output_stream(staging_path, compression=None) as file:
                for _, texts in runs:
                    file.write("".join(f"{text}\n" for text in texts).encode())
            ensure_dir(posixpath.dirname(f"{root}/{path}"))
            fs.move(staging_path, f"{root}/{path}")
        return iter(())

    output_df = lines.select(
        key_to_path(col("file_path")).alias("path"), "line_no", "line_text"
    )
    sorted_df = repartition_by_keys(output_df, "path").sortWithinPartitions(
        "path", "line_no"
    )
    with folder.temporary_folder() as staging_dir:
        folder.touch(f"{staging_dir}/{_SHARED}")
        write_df = sorted_df.mapInArrow(partial(write, staging_dir), "path string")
        write_df.write.format("noop").mode("append").save()


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["path"])
        ends, texts = runs.run_ends.to_pylist(), batch["line_text"].to_numpy(
            zero_copy_only=False
        )
        for path, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield path, [text for text in texts[start:end] if text is not None]
