"""Data profiling for any table: sizes, column types, previews and multivalued columns."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatloom.functions.columns import sum_columns, quoted
from seatloom.functions.text import list_items
from seatloom.operators.relational import union_all
from seatloom.schema import Field, TableSpec
from seatloom.session import create_small_dataframe


def row_counts(
    tables: Mapping[str, DataFrame], filters: Mapping[str, Column] | None = None
) -> DataFrame:
    """Count each table's total rows (`n_rows`) and the rows that pass its optional filter (`n_matching`)."""
    return union_all(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("n_rows"),
            F.count_if((filters or {}).get(name, F.lit(True))).alias("n_matching"),
        )
        for name, df in tables.items()
    )


def preview(df: DataFrame, n: int) -> DataFrame:
    """Return the first `n` rows sorted by all columns from left to right, with a 1-based `row_no`."""
    first_rows = df.orderBy(*map(quoted, df.columns)).limit(n)
    sorted_rows = first_rows.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("rows")
    )
    return sorted_rows.select(F.posexplode("rows")).select(
        (F.col("pos") + 1).alias("row_no"), "col.*"
    )


def describe_columns(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Return one row per column with its position, type and the table's shape. Pass `n_rows` to skip the count."""
    shape = (df.count() if n_rows is None else n_rows, len(df.columns))
    return create_small_dataframe(
        df.sparkSession,
        [
            (name, position, sql_type, *shape)
            for position, (name, sql_type) in enumerate(df.dtypes, 1)
        ],
        "column_name string, column_no int, data_type string, n_rows bigint, n_columns int",
    )


def profile(df: DataFrame) -> DataFrame:
    """Extend `describe_columns` with exact counts of nulls and distinct non-null values."""
    unpivoted = df.select(
        F.posexplode(
            F.array(*(F.col(quoted(name)).cast("string") for name in df.columns))
        )
    )
    counts = (
        unpivoted.groupBy("pos", "col")
        .count()
        .groupBy((F.col("pos") + 1).alias("column_no"))
        .agg(
            F.sum(F.when(F.isnull("col"), F.col("count"))).alias("n_nulls"),
            F.count("col").alias("n_distinct"),
        )
    )
    metadata = describe_columns(df)
    return (
        metadata.join(counts, "column_no", "left")
        .fillna(0)
        .select(*metadata.columns, "n_nulls", "n_distinct")
    )


def count_default_usage(df: DataFrame, spec: TableSpec) -> DataFrame:
    """For each column in `spec`, count rows, nulls and values equal to the column's default, if it has one."""

    def summarize_column(position: int, field: Field) -> Column:
        n_at_default = (
            F.lit(None)
            if field.default is None
            else F.count_if(F.col(field.name) == field.default)
        )
        return F.struct(
            F.lit(spec.name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(field.name)).alias("n_nulls"),
            n_at_default.cast("bigint").alias("n_at_default"),
        )

    summaries = F.array(
        *(
            summarize_column(position, field)
            for position, field in enumerate(spec.fields, 1)
        )
    )
    return df.agg(summaries.alias("columns")).select(F.inline("columns"))


def profile_multivalued_columns(df: DataFrame, separator: str = ",") -> DataFrame:
    """Check first normal form by counting the values with two or more delimited items in each string column."""
    string_columns = [name for name, sql_type in df.dtypes if sql_type == "string"]
    sizes = df.select(
        *(
            F.array_size(list_items(quoted(name), separator)).alias(name)
            for name in string_columns
        )
    )

    def summarize_column(name: str) -> Column:
        n_items = F.col(quoted(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(n_items).alias("n_values"),
            F.count_if(n_items > 1).alias("n_multivalued"),
            F.coalesce(F.max(n_items), F.lit(0)).alias("max_items"),
        )

    report_type = "array<struct<column_name: string, n_values: bigint, n_multivalued: bigint, max_items: int>>"
    report = sizes.agg(
        F.array(*map(summarize_column, string_columns))
        .cast(report_type)
        .alias("columns")
    ).select(F.inline("columns"))
    return report.withColumn("is_atomic", F.col("n_multivalued") == 0)


def explode_multivalued_column(
    df: DataFrame, key: str, column: str, separator: str = ","
) -> DataFrame:
    """Explode a multivalued column into a child table of `key`, a 1-based `item_no` and `item`."""
    items = df.select(
        quoted(key),
        F.posexplode(list_items(quoted(column), separator)).alias("item_no", "item"),
    )
    return items.withColumn("item_no", F.col("item_no") + 1)


def content_sizes(df: DataFrame) -> DataFrame:
    """Return a single row with the row count, null count and total string length in code points."""
    n_nulls = sum_columns(F.isnull(quoted(name)).cast("bigint") for name in df.columns)
    string_columns = (
        quoted(name) for name, sql_type in df.dtypes if sql_type == "string"
    )
    sizes = df.agg(
        F.count("*"), F.sum(n_nulls), F.sum(F.length(F.concat_ws("", *string_columns)))
    )
    return sizes.toDF("table_rows", "n_nulls", "text_length").fillna(0)
