"""Spark session settings and helpers."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_CONCURRENT_JOBS = 8

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Allocation is compute-heavy per shuffled byte, so even a small shuffle benefits from several tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Jobs with many short steps generate more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With isolation, each streaming query recompiles its code and relaunches its Python workers on start.
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming state holds every record id seen so far, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. They are optional and do not affect results."""
    return (
        SparkSession.builder.appName("seatloom")
        .config(map={**SETTINGS, **(overrides or {})})
        .getOrCreate()
    )


def fork_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SQL settings as `spark` but isolated temporary views."""
    new_session = spark.newSession()
    inherited_settings = new_session.conf.getAll
    for name, value in spark.conf.getAll.items():
        if inherited_settings.get(name) != value and new_session.conf.isModifiable(
            name
        ):
            new_session.conf.set(name, value)
    return new_session


def with_settings(df: DataFrame, settings: Mapping[str, object]) -> DataFrame:
    """Return `df` in a session with the given SQL settings, cloned if needed so other threads are unaffected."""
    spark = df.sparkSession
    if all(spark.conf.get(name) == value for name, value in settings.items()):
        return df
    clone = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    view_name = f"rows_{uuid.uuid4().hex}"
    for setting in settings.items():
        clone.conf.set(*setting)
    df.createGlobalTempView(view_name)
    try:
        return clone.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override the session's SQL settings for the duration of a `with` block."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core within a `with` block. Spark's default is one task per path."""
    n_cores = spark.sparkContext.defaultParallelism
    return changed_settings(
        spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_cores)},
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job summary. Reading it requires no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one independent Spark action per item concurrently, so that short jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
