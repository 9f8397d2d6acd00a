"""Task size limits for transformations with high row fan-out.

Spark sizes tasks by compressed bytes and shuffles into a fixed number of partitions. On a large table, a step that
decompresses and explodes its rows would otherwise hold gigabytes in each task.
"""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from seatloom.session import shuffle_partitions

# Target bytes per task for file scans and shuffle reads.
SCAN_BYTES = 4 << 20
SHUFFLE_BYTES = 8 << 20
# Input file bytes per shuffle partition. Adaptive query execution coalesces partitions that turn out small.
INPUT_BYTES_PER_PARTITION = 2 << 20
ROWS_PER_PARTITION = 1 << 18
# Number of copies of each row that the sizes above allow for.
COPIES_PER_TASK = 4
BATCH_BYTES = 2 << 20

_SCAN = "spark.sql.files.maxPartitionBytes"
_SHUFFLE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"

_lock = threading.Lock()
_active_context_counts: Counter[SparkSession] = Counter()
_saved_settings: dict[SparkSession, dict[str, str | None]] = {}


def limit_task_size(
    *tables: DataFrame, n_rows: int = 0, copies: int = 1
) -> AbstractContextManager[None]:
    """Limit task size for actions in a `with` block, scaling the task count with the size of `tables`.

    Pass the expected row count as `n_rows` if a step produces far more rows than its input size suggests.
    Pass `copies` if it holds several copies of each row; more copies result in smaller tasks.
    Contexts may nest and overlap across threads. The session's settings are restored when the last one exits.
    """
    scale = min(COPIES_PER_TASK / copies, 1)
    n_partitions = required_partitions(*tables, copies=copies)
    sizes = {_SCAN: ceil(SCAN_BYTES * scale), _SHUFFLE: ceil(SHUFFLE_BYTES * scale)}
    return _limited(
        tables[0].sparkSession, sizes, max(n_partitions, n_rows // ROWS_PER_PARTITION)
    )


def required_partitions(*tables: DataFrame, copies: int = 1) -> int:
    """Return the number of partitions that `limit_task_size` requests for `tables`."""
    n_bytes = (
        sum(map(_input_bytes, tables)) * max(copies, COPIES_PER_TASK) // COPIES_PER_TASK
    )
    return n_bytes // INPUT_BYTES_PER_PARTITION


def limit_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to BATCH_BYTES in a `with` block, regardless of row size; see `limit_task_size`."""
    return _limited(spark, {_BATCH: BATCH_BYTES})


def current_partitions(spark: SparkSession) -> int:
    """Return `shuffle_partitions`, or the larger count requested by an active `limit_task_size` context."""
    return int(spark.conf.get(_PARTITIONS, None) or shuffle_partitions(spark))


@contextmanager
def _limited(
    spark: SparkSession, sizes: Mapping[str, int], n_partitions: int = 0
) -> Iterator[None]:
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    with _lock:
        if not _active_context_counts[spark]:
            _saved_settings[spark] = {
                name: spark.conf.get(name, None)
                for name in (_SCAN, _SHUFFLE, _PARTITIONS, _BATCH)
            }
        for name, n_bytes in sizes.items():
            spark.conf.set(name, min(n_bytes, parse_bytes(spark.conf.get(name))))
        if n_partitions > current_partitions(spark):
            spark.conf.set(_PARTITIONS, n_partitions)
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                for name, value in _saved_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def _input_bytes(rows: DataFrame) -> int:
    """Sum the known sizes of the plan's leaf nodes, since the whole-plan estimate multiplies join input sizes."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))
    return sum(
        size for size in sizes if size < rows.sparkSession._jconf.defaultSizeInBytes()
    )
