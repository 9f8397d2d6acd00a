"""Backfill by replaying a static table through a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.operators.relational import estimated_bytes
from seatloom.scratch import scratch_path
from seatloom.session import fork_session, limit_listing_parallelism, shuffle_partitions
from seatloom.sources.archives import restore_workbooks
from seatloom.sources.datasets import stream
from seatloom.sources.tables import infer_table_spec
from seatloom.sources.workbooks import stream_workbooks
from seatloom.streaming.base import StreamJob

N_DELIVERIES = 3
BYTES_PER_STATE_STORE = 16 << 20


def replay_rows(
    job: StreamJob, df: DataFrame, n_deliveries: int = N_DELIVERIES
) -> DataFrame:
    """Replay `df` through `job` as out-of-order batches of Parquet files and return the job's result."""
    return _replay(
        job,
        df,
        n_deliveries,
        deliver=lambda batch, input_dir: batch.write.parquet(input_dir, mode="append"),
        watch=lambda spark, input_dir: stream(
            spark, input_dir, infer_table_spec("deliveries", df)
        ),
    )


def replay_workbooks(
    job: StreamJob, archive: DataFrame, n_deliveries: int = N_DELIVERIES
) -> DataFrame:
    """Replay a workbook archive through `job` as XML files; see `replay_rows`."""
    return _replay(job, archive, n_deliveries, restore_workbooks, stream_workbooks)


def _replay(
    job: StreamJob,
    df: DataFrame,
    n_deliveries: int,
    deliver: Callable[[DataFrame, str], object],
    watch: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    """Run `job` once per delivery, resuming from its checkpoint each time as it would under a scheduler."""
    spark = fork_session(df.sparkSession)
    input_dir = scratch_path(spark, "inbox")
    delivery_no = F.pmod(F.xxhash64(df.columns[0]), F.lit(n_deliveries))
    # A stream keeps a state store per shuffle partition and never coalesces small ones, so size them here.
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimated_bytes(df) // BYTES_PER_STATE_STORE,
    )
    spark.conf.set(
        "spark.sql.shuffle.partitions", min(shuffle_partitions(spark), n_partitions)
    )
    with limit_listing_parallelism(spark):
        for i in range(n_deliveries):
            deliver(df.filter(delivery_no == i), input_dir)
            job.catch_up(watch(spark, input_dir))
    return job.result()
