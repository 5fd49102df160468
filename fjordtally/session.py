"""SparkSession setup, reliable checkpoints and concurrent Spark actions."""

import hashlib
import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CONCURRENT_ACTIONS = 8
TARGET_SPLITS_PER_CORE = 4

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site per expression makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These let a restarted stream reuse the codegen cache from its previous run.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    conf = {**DEFAULT_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("fjordtally").config(map=conf).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="fjordtally-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    result = checkpoint(
        df.observe(observation, *(agg.alias(name) for name, agg in metrics.items()))
    )
    return result, observation.get


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few Python rows, with size statistics available to Catalyst."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def fingerprint_input(df: DataFrame) -> dict[str, str]:
    """Return a hash of the input paths and the canonical plan, both stable across applications."""
    paths_hash = hashlib.sha256("\n".join(sorted(df.inputFiles())).encode())
    plan = df._jdf.queryExecution().analyzed().canonicalized()
    return {"input": paths_hash.hexdigest(), "selection": plan.toString()}


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores for a CPU-heavy step, unless the input has enough splits.

    A few splits do not guarantee parallelism, since all but one may fall inside a single row group.
    """
    n_cores = get_core_count(df.sparkSession)
    splits_per_core = math.ceil(df.rdd.getNumPartitions() / n_cores)
    if 0 < splits_per_core < TARGET_SPLITS_PER_CORE:
        return df.repartition(n_cores * splits_per_core)
    return df


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone the session if needed to apply config overrides without affecting other threads."""
    if all(spark.conf.get(key, None) == value for key, value in overrides.items()):
        return spark
    clone = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - clone.conf.getAll.items():
        if clone.conf.isModifiable(key) or key.startswith("spark.fjordtally."):
            clone.conf.set(key, value)
    return clone


def with_settings(df: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Rebind a DataFrame to a session with the config overrides; see :func:`clone_session`."""
    spark = df.sparkSession
    view = f"moved_{uuid.uuid4().hex}"
    if (clone := clone_session(spark, overrides)) is spark:
        return df
    df.createGlobalTempView(view)
    try:
        return clone.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)


@contextmanager
def started(spark: SparkSession, actions: Iterable[Callable]) -> Iterator[list[Future]]:
    """Submit independent actions to a thread pool and yield futures. Cancel queued ones on exit."""
    pool = ThreadPoolExecutor(CONCURRENT_ACTIONS)
    try:
        yield [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable) -> list:
    """Run independent actions concurrently and return their results in order."""
    with started(spark, actions) as futures:
        return [future.result() for future in futures]
