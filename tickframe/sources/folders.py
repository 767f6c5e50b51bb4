"""Folder operations on any file system that the session's Hadoop configuration can reach."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from functools import partial
from operator import itemgetter
from urllib.parse import quote

from py4j.java_collections import JavaArray
from pyarrow.fs import FileSystem, S3FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    instr,
    lit,
    regexp_extract,
    replace,
    substr,
    url_decode,
    when,
)

from tickframe.session import set_default_conf, java_array

# Maps Arrow S3 options to the corresponding Hadoop fs.s3a config keys.
_S3_SETTINGS = {
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
}
# Maps each folder created by this process to its write ID. Only these folders may be deleted.
_MADE_HERE: dict[str, str] = {}


def escape_glob(path: str) -> str:
    """Escape ``path`` so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder, addressed by a path or URI. Credentials come from the Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Spark would otherwise launch one task per folder during partition discovery.
        cores = str(spark.sparkContext.defaultParallelism)
        set_default_conf(
            spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", cores
        )
        self.spark = spark
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(path)
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._system.makeQualified(hadoop_path)
        self.path: str = self._root.toString().rstrip("/")

    def has(self, name: str = "") -> bool:
        """Return whether the entry ``name`` (by default, the folder itself) exists."""
        return self._system.exists(self._path_class(f"{self.path}/{name}"))

    def count(self, pattern: str) -> int:
        """Count the entries that match the glob ``pattern``."""
        return len(self._glob(pattern))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match the glob ``pattern``."""
        return sorted(status.getPath().getName() for status in self._glob(pattern))

    def holds_only(self, prefix: str | None) -> bool:
        """Return whether this is not a file and all non-hidden entries start with ``prefix``."""
        num_allowed = 0 if prefix is None else self.count(f"{prefix}*")
        return (
            not self._system.isFile(self._root) and self.count("[!_.]*") == num_allowed
        )

    def extent(self, name: str = "") -> tuple[int, int]:
        """Return the recursive file count and total bytes of ``name``, or of the whole folder."""
        summary = self._system.getContentSummary(
            self._path_class(f"{self.path}/{name}")
        )
        return summary.getFileCount(), summary.getLength()

    def folders_with(self, pattern: str, marker: str) -> list[str]:
        """Return the names of folders that match the glob ``pattern`` and contain ``marker``."""
        statuses = self._glob(f"{pattern}/{marker}")
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def touch(self, name: str) -> None:
        """Create the empty file ``name``."""
        self._system.create(self._path_class(f"{self.path}/{name}")).close()

    def write_note(self, name: str, line: str) -> None:
        """Overwrite the file ``name`` with a single short line."""
        with closing(
            self._system.create(self._path_class(f"{self.path}/{name}"))
        ) as stream:
            stream.write(f"{line}\n".encode())

    def read_note(self, name: str) -> str | None:
        """Return the line in the file ``name``, or None if it is missing or partially written."""
        if not self.has(name):
            return None
        with closing(
            self._system.open(self._path_class(f"{self.path}/{name}"))
        ) as stream:
            line, newline, _ = bytes(stream.readAllBytes()).decode().partition("\n")
        return line if newline else None

    def write_record(self, name: str, content: dict) -> None:
        """Replace a JSON record, alternating two files so the last version survives a crash."""
        version = self._newest_record(name)["version"] + 1
        line = json.dumps({"version": version, "content": content})
        self.write_note(f"{name}-{version % 2}.json", line)

    def read_record(self, name: str) -> dict | None:
        """Return the content of the last successful ``write_record``, if any."""
        return self._newest_record(name)["content"]

    def note_own(self, name: str, write_id: str) -> None:
        """Register the newly created folder ``name`` and its contents as owned by this process."""
        _MADE_HERE[f"{self.path}/{name}"] = write_id

    def remove_own(self, name: str, write_id: str) -> bool:
        """Delete ``name`` only if this process made it in ``write_id``; return True if deleted."""
        folder_path = f"{self.path}/{name}"
        if _MADE_HERE.get(folder_path) != write_id:
            return False
        self._system.delete(self._path_class(folder_path), True)
        del _MADE_HERE[folder_path]
        return True

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a hidden subfolder, yield its name and delete it on exit."""
        name = f"_drafts-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path_class(f"{self.path}/{name}"))
        self.note_own(name, write_id=name)
        try:
            yield name
        finally:
            self.remove_own(name, write_id=name)

    def arrow_location(self) -> tuple[FileSystem, str]:
        """Return the Arrow file system and path that Python tasks use to access this folder.

        Supports shared mounts, S3, GCS, Azure and HDFS. S3 takes its endpoint, region and
        credentials from the ``fs.s3a`` settings when they are set.
        """
        scheme, _, bucket_path = self.path.partition("://")
        if scheme != "s3a":
            return FileSystem.from_uri(quote(self.path, safe=":/@"))
        conf = self.spark._jsc.hadoopConfiguration()
        options = {
            name: conf.get(f"fs.s3a.{key}") or None
            for name, key in _S3_SETTINGS.items()
        }
        ssl_disabled = conf.get("fs.s3a.connection.ssl.enabled") == "false"
        return (
            S3FileSystem(scheme="http" if ssl_disabled else None, **options),
            bucket_path,
        )

    def file_paths(self, prefix: str = "") -> DataFrame:
        """Recursively list every relative ``file_path`` that starts with ``prefix``.

        Unlike Spark's readers, this does not skip empty files or folders whose names start with
        ``_`` or ``.``. The listing is passed to Spark inside the JVM, with a few Py4J calls per
        directory level.
        """
        jvm = self.spark._jvm
        java_session = self.spark._jsparkSession
        all_paths = jvm.java.util.ArrayList()
        pattern = f"{escape_glob(prefix)}*"
        to_object_array = partial(java_array, self.spark, jvm.java.lang.Object)
        while count := len(statuses := self._glob(pattern)):
            paths = to_object_array(
                jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses), count
            )
            path_strings = jvm.org.apache.commons.lang3.ArrayUtils.toStringArray(paths)
            jvm.java.util.Collections.addAll(
                all_paths, to_object_array(path_strings, count)
            )
            pattern += "/*"
        paths_rdd = self.spark._jsc.parallelize(all_paths).rdd()
        paths_ds = java_session.createDataset(
            paths_rdd, jvm.org.apache.spark.sql.Encoders.STRING()
        )
        relative_path = substr("value", lit(len(self.path) + 2)).alias("file_path")
        entries = DataFrame(paths_ds.toDF(), self.spark).select(relative_path)
        parents = entries.select(
            regexp_extract("file_path", r"(?s)(.*)/", 1).alias("file_path")
        )
        return entries.join(parents.distinct(), "file_path", "left_anti")

    def scan_paths(self, file_paths: Iterable[str]) -> list[str]:
        """Convert relative paths to absolute, glob-escaped paths for Spark's readers."""
        return [escape_glob(f"{self.path}/{path}") for path in file_paths]

    def roots(self) -> list[str]:
        """Return root paths for a recursive read of all files, including hidden folders."""
        root_paths = [escape_glob(self.path)]
        parent_glob = ""
        while self.count(f"{parent_glob}*/*"):
            if self.count(f"{parent_glob}[_.]*/*"):
                root_paths.append(f"{root_paths[0]}/{parent_glob}[_.]*")
            parent_glob += "*/"
        return root_paths

    def relative_path(self, uri: Column) -> Column:
        """Convert a percent-encoded file URI to a decoded path relative to this folder."""
        root_uri = self._root.toUri()
        prefix = (
            f"{root_uri.getRawAuthority() or ''}{root_uri.getRawPath().rstrip('/')}/"
        )
        encoded = substr(uri, instr(uri, prefix) + len(prefix))
        decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
        return when(encoded.contains("%"), decoded).otherwise(encoded)

    def _newest_record(self, name: str) -> dict:
        lines = filter(None, (self.read_note(f"{name}-{slot}.json") for slot in (0, 1)))
        empty_record = {"version": -1, "content": None}
        return max(
            map(json.loads, lines), key=itemgetter("version"), default=empty_record
        )

    def _glob(self, pattern: str) -> JavaArray | list:
        statuses = self._system.globStatus(
            self._path_class(f"{escape_glob(self.path)}/{pattern}")
        )
        return [] if statuses is None else statuses
