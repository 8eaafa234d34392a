"""SparkSession setup and helpers for storing intermediate results in a shared directory."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_BYTES = 32 * 2**20

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streaming jobs build a query plan and may checkpoint on every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let Spark coalesce a small cached micro-batch into fewer tasks, and so fewer output files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}
_temp_table_paths: ContextVar[list[str]] = ContextVar("temporary tables")


def build_session(
    app_name: str = "tagtide",
    cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession on `cores` local cores, or on the spark-submit master if unset."""
    builder = SparkSession.builder.appName(app_name).config(map=_SPARK_CONF)
    if cores is not None:
        builder = (
            builder.master(f"local[{cores}]")
            .config("spark.sql.shuffle.partitions", cores)
            .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", cores)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tagtide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/tagtide-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, preserving partitioning and ordering."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table has accurate size statistics. Iterative algorithms need these:
    Spark multiplies size estimates at every join, so they would otherwise grow without bound.
    """
    path = new_scratch_path(rows.sparkSession)
    _temp_table_paths.get([]).append(path)
    return _write_table(rows, path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Track the tables that `materialize` writes within the block and delete them on exit.

    Any results derived from them must be written elsewhere before the block exits.
    """
    paths: list[str] = []
    token = _temp_table_paths.set(paths)
    try:
        yield
    finally:
        _temp_table_paths.reset(token)
        for path in paths:
            _delete_table(spark, path)


def _write_table(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _delete_table(spark: SparkSession, path: str) -> None:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
        hadoop_path, True
    )


class IterationState:
    """State of an iterative algorithm: a table in the shared directory, replaced every iteration."""

    def __init__(self) -> None:
        self._path: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize `rows`, which may depend on the previous state, then delete that state."""
        spark = rows.sparkSession
        previous_path, self._path = self._path, new_scratch_path(spark)
        state_df = _write_table(rows, self._path)
        if previous_path is not None:
            _delete_table(spark, previous_path)
        return state_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class ObservedMetrics:
    """Aggregate metrics collected by a Spark Observation during the first action on `rows`."""

    def __init__(self, rows: DataFrame, **aggregates: Column) -> None:
        self._unobserved = rows
        self._observation = Observation()
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self.rows = rows.observe(self._observation, *self._aggregates)

    def values(self) -> dict[str, Any]:
        """Return the metrics by name, blocking until an action has completed."""
        # Adaptive query execution (AQE) can prune an empty stage along with its metrics.
        if self._observation._jo.getRow().size():
            return self._observation.get
        return self._unobserved.agg(*self._aggregates).first().asDict()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages that do heavy work on little input.

    AQE sizes partitions by input bytes and would otherwise coalesce the partitions of such stages.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if it fits within `BROADCAST_BYTES`.

    AQE would also choose a broadcast join, but only after shuffling the large side. Above the
    threshold, Spark plans a regular join and AQE handles any key skew.
    """
    checkpointed_df = checkpoint(rows)
    size_bytes = (
        checkpointed_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return (
        broadcast(checkpointed_df) if size_bytes <= BROADCAST_BYTES else checkpointed_df
    )
