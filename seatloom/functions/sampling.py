"""Reproducible random sampling."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_randint(key: Column, upper_bound: int, seed: int) -> Column:
    """Return a uniformly distributed integer in [0, `upper_bound`), determined only by the seed and the key.

    `rand` depends on partitioning and row order, so a rerun or a task retry could produce different values.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (
        F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % upper_bound
    ).cast("int")
