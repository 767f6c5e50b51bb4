"""SparkSession setup and shared scratch storage for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaClass
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These do not affect results. They suit applications that run many queries, possibly for weeks.
RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
}


@contextmanager
def own_session(app_name: str) -> Iterator[SparkSession]:
    """Yield a session for one command, with master and resources set by ``spark-submit``.

    If the application's scratch directory is missing, create it and delete it again on success.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )
    scratch_path = spark._jvm.org.apache.hadoop.fs.Path(get_application_folder(spark))
    fs = scratch_path.getFileSystem(spark._jsc.hadoopConfiguration())
    created = not fs.exists(scratch_path) and fs.mkdirs(scratch_path)
    yield spark
    if created:
        fs.delete(scratch_path, True)


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's directory under the shared checkpoint root."""
    return f"{get_checkpoint_root(spark)}/tickframe-{spark.sparkContext.applicationId}"


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path that is accessible to all executors."""
    return f"{get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a reliable checkpoint, which survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions in a ``with`` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def set_default_conf(spark: SparkSession, key: str, value: str) -> None:
    """Set a config option for the rest of the session, unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a DataFrame from local rows via Arrow, so reading it needs no Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    columns = [list(values) for values in zip(*rows)]
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 16,
) -> list[Result]:
    """Run independent Spark actions concurrently, so short jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def java_array(
    spark: SparkSession, kind: JavaClass, items: JavaArray, count: int
) -> JavaArray:
    """Copy the first ``count`` items to a new array of type ``kind``, entirely within the JVM."""
    result = spark.sparkContext._gateway.new_array(kind, count)
    spark._jvm.java.lang.System.arraycopy(items, 0, result, 0, count)
    return result


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tickframe-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")
