"""Spark session setup and the shared directory for intermediate job results."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dealvault.schemas import to_ddl

Result = TypeVar("Result")

# These settings reduce run time and disk usage; they do not affect results.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads reuse the same plans in every batch and need more than the default 100 cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation enabled, each stream gets its own class loaders and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Tables track their own committed loads, so _SUCCESS markers are unnecessary.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
# In local mode, tables are small enough that per-file and per-task overhead dominates.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for warehouse jobs. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("dealvault").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=settings or {}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="dealvault-"))
    return sc.getCheckpointDir()


def resolve_job_dir(spark: SparkSession, location: str | None) -> str:
    """Return the directory for a job's tables: ``location``, or a unique path under the shared directory."""
    return location or f"{get_shared_dir(spark)}/job-{uuid.uuid4().hex}"


class ObservedMetrics:
    """Aggregate metrics collected during a write, avoiding a second scan of the data."""

    def __init__(self, **aggregates: Column):
        self._aggregates = [
            F.expr("count(*) AS rows"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        ]
        self._observation = Observation()

    def watch(self, df: DataFrame) -> DataFrame:
        return df.observe(self._observation, *self._aggregates)

    def __getitem__(self, name: str) -> Any:
        # Spark reports no metrics for a subplan that turns out to be empty.
        return self._observation.get.get(name)

    @property
    def rows(self) -> int:
        return self["rows"] or 0


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and return it with its row count."""
    metrics = ObservedMetrics()
    return materialize(metrics.watch(df)), metrics.rows


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], column_types: dict[str, str]
) -> DataFrame:
    """Create a small DataFrame, such as a report, via Arrow so that no Python worker is needed."""
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(column_types)
    }
    return spark.createDataFrame(pyarrow.table(columns), to_ddl(column_types))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently. An exception is raised only after all have finished."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
