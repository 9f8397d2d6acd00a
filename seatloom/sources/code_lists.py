"""Readers for text files with one code per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatloom.functions.text import strip_white_space


def airport_codes(lines_df: DataFrame) -> DataFrame:
    """Return the distinct trimmed, non-blank `line` values as `iata_code`, without changing case or validating."""
    return (
        lines_df.select(strip_white_space("line").alias("iata_code"))
        .filter(F.col("iata_code") != "")
        .distinct()
    )


def read_airport_codes(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct airport codes from a text file or a directory of them, with LF or CRLF line endings."""
    return airport_codes(spark.read.text(path, lineSep="\n").toDF("line"))
