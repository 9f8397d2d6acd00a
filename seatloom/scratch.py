"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from seatloom.sources.folders import Folder

_RUN_ID = uuid.uuid4().hex
_own_folders: set[str] = set()
# Parquet otherwise writes at least a hundred rows at a time, and Spark reads thousands.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": 16,
    "parquet.page.size.row.check.min": 1,
}
# A row group is read by a single task, and by default can hold millions of rows if they compress well.
SPLITTABLE_PARQUET_OPTIONS = {"parquet.block.row.count.limit": 1 << 18}


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="seatloom-", ignore_cleanup_errors=True)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _local_temp_dir().name


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in this process's own subfolder of the folder named in `spark.checkpoint.dir`."""
    run_dir = f"{_scratch_root(spark)}/seatloom-{_RUN_ID}"
    _own_folders.add(run_dir)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def scratch_database() -> str:
    """Return a unique name for a catalog database whose tables are stored in scratch space."""
    return f"seatloom_{_RUN_ID}_{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, spark: SparkSession | None = None, large_rows: bool = False
) -> DataFrame:
    """Write `df` to scratch space and read it back in `spark`, which defaults to the DataFrame's session.

    Unlike caching, this truncates the lineage, allows column pruning and gives the optimizer accurate size statistics.
    Set `large_rows` for rows of around a megabyte, so that only a few are held in memory at a time.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "step")
    df.write.options(
        **_SMALL_ROW_GROUP_OPTIONS if large_rows else SPLITTABLE_PARQUET_OPTIONS
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Return `df` and an observation that collects the aggregate `metrics` on write, without an extra scan.

    Call this after the last shuffle: only there does Spark avoid double-counting retried tasks.
    """
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with the aggregate `metrics` of the rows written."""
    df, observation = observe_metrics(df, **metrics)
    return materialize(df), observation.get


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch files and databases, invalidating any DataFrames that read them."""
    for (database,) in spark.sql(
        f"SHOW DATABASES LIKE 'seatloom_{_RUN_ID}_*'"
    ).collect():
        spark.sql(f"DROP DATABASE {database} CASCADE")
    while _own_folders:
        Folder(spark, _own_folders.pop()).remove()
