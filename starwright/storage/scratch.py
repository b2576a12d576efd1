"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there instead of to local disks, so they survive executor loss.
"""

import atexit
import tempfile
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from starwright.session import default_setting
from starwright.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_root_lock = threading.Lock()
_scratch_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    A cluster must name that folder. Only a session on one machine falls back to a temporary one.
    """
    sc = spark.sparkContext
    with _scratch_root_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or _local_folder(
                sc.master
            )
            sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _local_folder(master: str) -> str:
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="starwright-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in scratch space."""
    return f"{scratch_root(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to truncate its lineage."""
    scratch_root(rows.sparkSession)
    # `toDF` assigns new expression IDs to the columns, which avoids ambiguous references
    # when the result is joined back to its source.
    return rows.toDF(*rows.columns).checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, *metrics: Column
) -> tuple[DataFrame, list]:
    """Checkpoint the DataFrame and compute `metrics` (counts or sums) in the same pass.

    Metrics are collected in the final stage, where retried tasks are counted only once.
    """
    scratch_root(rows.sparkSession)
    name = f"measures-{uuid4().hex}"
    observed_df = rows.toDF(*rows.columns).observe(name, *metrics)
    checkpointed_df = observed_df.checkpoint()
    # Avoid `Observation`: it blocks on a listener event, which Spark may drop under load.
    values = observed_df._jdf.queryExecution().observedMetrics().apply(name)
    return checkpointed_df, [values.get(i) for i in range(len(metrics))]


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet. Use for large results that are only partly read."""
    return _round_trip_parquet(rows, _new_table_path(rows.sparkSession), ())


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the `with` block on exit."""
    with TemporaryFolder(spark, scratch_root(spark)) as folder:
        token = _scratch_scope.set(folder.path)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def releasing_scratch(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate tables.

    Each step is materialized, so its shuffle files are cleaned up as soon as it completes.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        spark = rows.sparkSession
        result_path = _new_table_path(spark)
        with scratch_scope(spark), default_setting(spark, _SHUFFLE_CLEANUP, "true"):
            return _round_trip_parquet(operator(rows, *args, **kwargs), result_path, ())

    return wrapper


@contextmanager
def temporary_table(
    rows: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[DataFrame]:
    """Materialize the DataFrame as a scratch table that is deleted when the `with` block exits."""
    spark = rows.sparkSession
    with TemporaryFolder(spark, scratch_root(spark)) as folder:
        yield _round_trip_parquet(rows, f"{folder.path}/rows", partition_by)


def _new_table_path(spark: SparkSession) -> str:
    return f"{_scratch_scope.get() or scratch_root(spark)}/table-{uuid4().hex}"


def _round_trip_parquet(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
