"""Read external CSV files of any size into DataFrames. See `csv_records` for the dialect."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatloom.functions.parsing import parse_field
from seatloom.functions.text import empty_to_null
from seatloom.operators.relational import lookup
from seatloom.schema import TableSpec
from seatloom.scratch import materialize
from seatloom.sources.csv_records import read_records

# Candidate types for schema inference, narrowest first, with the pattern that every value must match.
_TYPE_PATTERNS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "decimal(38, 0)": r"[+-]?\d+",
    "double": r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?",
    "boolean": "(?i:true|false)",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d(?:[ T][\d:.]+)?",
}
_TYPE_NAMES = ["empty", "integer", "decimal", "text"]


def read_by_position(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read CSV files into the columns of `spec` by position, skipping each file's header.

    Extra fields are ignored, and missing or unparsable ones are null. The columns of `read_records` are appended.
    """

    def parse_column(index: int) -> Column:
        field = spec.fields[index]
        raw_value = F.get("fields", index)
        if field.name == "booking_secs":
            # Some exporters write a time of day as a duration.
            raw_value = F.regexp_replace(raw_value, r"\A0 days ", "")
        return parse_field(raw_value, field).alias(field.name)

    return (
        read_records(spark, path)
        .filter("record_no > 0")
        .select(*map(parse_column, range(len(spec.fields))), "*")
    )


def read_by_header(
    spark: SparkSession, path: str, aliases: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Read CSV files with differing headers into string columns, with `file_id` and a 1-based `record_no`.

    `aliases` maps each output column to its exact header names; the first match in each file is used. Missing columns
    and missing or empty fields are null. Values are unquoted but otherwise unchanged.
    """

    def find_position(names: Sequence[str]) -> Column:
        return (
            F.array_position(
                F.transform("fields", lambda name: name.isin(*names)), True
            ).cast("int")
            - 1
        )

    records_df = read_records(spark, path)
    positions = F.array(*map(find_position, aliases.values())).alias("positions")
    headers_df = materialize(
        records_df.filter("record_no = 0").select("file_id", positions)
    )
    values = (
        empty_to_null(F.get("fields", F.col("positions")[i])).alias(name)
        for i, name in enumerate(aliases)
    )
    return lookup(records_df.filter("record_no > 0"), headers_df, ["file_id"]).select(
        "file_id", "record_no", *values
    )


def read_with_header(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files that share a layout, taking names from the first header and inferring types from all records.

    Empty fields are null. Empty or duplicate column names are suffixed with their position.
    """
    records_df = read_records(spark, path)
    header = (
        records_df.filter("record_no = 0").agg(F.min_by("fields", "file_id")).first()[0]
        or []
    )
    names = [
        name if name and header.count(name) == 1 else f"{name}_{i}"
        for i, name in enumerate(header)
    ]
    data_df = records_df.filter("record_no > 0")
    cols = [empty_to_null(F.get("fields", i)) for i in range(len(names))]

    def infer_type(col: Column) -> Column:
        def all_match_type(sql_type: str) -> Column:
            matches_pattern = col.rlike(rf"\A{_TYPE_PATTERNS[sql_type]}\z")
            return F.bool_and(
                F.when(
                    col.isNotNull(),
                    matches_pattern & col.try_cast(sql_type).isNotNull(),
                )
            )

        return F.coalesce(
            *(
                F.when(all_match_type(sql_type), sql_type)
                for sql_type in _TYPE_PATTERNS
            ),
            F.lit("string"),
        )

    _, *types = data_df.agg(F.count("*"), *map(infer_type, cols)).first()
    return data_df.select(
        *(
            col.try_cast(sql_type).alias(name)
            for col, sql_type, name in zip(cols, types, names)
        )
    )


def infer_column_types(spark: SparkSession, path: str) -> DataFrame:
    """Profile each header column of each file: its name, missing value count and narrowest matching type.

    The types are empty, integer, decimal and text. Column names are preserved verbatim.
    """
    cells_df = read_records(spark, path).select(
        "file_id", "record_no", F.posexplode("fields").alias("index", "text")
    )
    cells_df = cells_df.withColumn("column_no", F.col("index") + 1)
    text = F.col("text")
    is_data = F.col("record_no") > 0
    type_rank = (
        F.when(~is_data | (text == ""), 0)
        .when(text.rlike(r"\A-?[0-9]+\z"), 1)
        .when(text.rlike(r"\A-?[0-9]+\.[0-9]+\z"), 2)
        .otherwise(3)
    )
    counts_df = cells_df.groupBy(
        "file_id",
        "column_no",
        F.when(~is_data, text).alias("name"),
        type_rank.alias("type_no"),
    ).agg(F.count("*").alias("n"), F.max("record_no").alias("last_record"))
    stats_df = counts_df.groupBy("file_id", "column_no").agg(
        F.max("name").alias("column_name"),
        F.max(F.max("last_record"))
        .over(Window.partitionBy("file_id"))
        .alias("n_records"),
        F.sum(F.when(F.col("type_no") > 0, F.col("n")).otherwise(0)).alias("n_present"),
        F.get(F.lit(_TYPE_NAMES), F.max("type_no")).alias("inferred_type"),
    )
    n_missing = (F.col("n_records") - F.col("n_present")).alias("n_missing")
    named_columns_df = stats_df.filter(F.isnotnull("column_name"))
    return named_columns_df.select(
        "file_id", "column_no", "column_name", "n_records", n_missing, "inferred_type"
    )
