"""Working tables in the shared folder named by `spark.checkpoint.dir`.

A written table cuts lineage and outlives lost executors. Unlike a checkpointed RDD, it can also be read
column by column and has a known size, by which Spark decides whether to broadcast it.
"""

import atexit
import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from salesmart.sources.files import Location, WorkFolder

_process_folders: dict[str, WorkFolder] = {}
_lock = threading.Lock()
_scope: ContextVar[WorkFolder | None] = ContextVar("scratch_scope", default=None)


def create_work_folder(spark: SparkSession, label: str) -> WorkFolder:
    """Create an empty scratch directory that is deleted by `discard`, or when its `scratch_scope` or process exits."""
    scope_dir = _scope.get()
    return (
        WorkFolder(Location(spark, scope_dir.uri), label)
        if scope_dir
        else create_unscoped_folder(spark, label)
    )


def create_unscoped_folder(spark: SparkSession, label: str) -> WorkFolder:
    """Create a scratch directory like `create_work_folder`, but outside any `scratch_scope`."""
    root = get_scratch_root(spark)
    with _lock:
        if root not in _process_folders:
            _process_folders[root] = WorkFolder(Location(spark, root), "salesmart")
    return WorkFolder(Location(spark, _process_folders[root].uri), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables that the current thread created inside the block."""
    with create_work_folder(spark, "scope") as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, within: Location | None = None) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back, so later steps can reuse it without recomputation."""
    table_dir = (
        WorkFolder(within, "table")
        if within
        else create_work_folder(rows.sparkSession, "table")
    )
    rows.write.mode("append").parquet(table_dir.uri)
    return table_dir.spark.read.schema(rows.schema).parquet(table_dir.uri)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the block exits."""
    with create_work_folder(rows.sparkSession, "step") as temp_dir:
        yield materialize(rows, temp_dir)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the root directory for scratch tables. It must be configured unless Spark runs in local mode."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


@atexit.register
def _discard_process_folders() -> None:
    for process_dir in _process_folders.values():
        # The JVM may have already shut down, in which case cleanup is left to the cluster's retention policy.
        with suppress(Py4JError, ConnectionError):
            process_dir.discard()
