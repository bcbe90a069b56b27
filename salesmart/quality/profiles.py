"""Data profiling for raw sources, before cleaning or deduplication."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.dates import (
    month_label,
    month_number,
    parse_timestamp,
    utc_date,
    utc_midnight,
)
from salesmart.functions.money import finite
from salesmart.functions.text import (
    first_matching_name,
    is_blank,
    concat_matching_names,
    title_case,
    upper_case,
)
from salesmart.operators.cleaning import filter_not_null
from salesmart.operators.joins import lookup, semi_join, union_all
from salesmart.operators.ranking import cumulative_value_counts
from salesmart.operators.sizing import is_large
from salesmart.plans.silver import standard_value
from salesmart.sources.schemas import ColumnKind, Source
from salesmart.sources.scratch import materialize


def profile_columns(raw: DataFrame, source: Source) -> DataFrame:
    """Compute null, blank and exact distinct counts and min/max statistics, scanning each column once.

    Values are first aggregated into a count per distinct value, which partitions the work by value. For large
    tables, each column is profiled in separate tasks so that no task holds the values of all columns at once.
    """
    if is_large(raw):
        return union_all(
            _compute_column_stats(raw, Source(source.name, {name: kind}))
            for name, kind in source.fields.items()
        )
    return _compute_column_stats(raw, source)


def _compute_column_stats(raw: DataFrame, source: Source) -> DataFrame:
    numeric_columns = source.columns_of(ColumnKind.INTEGER, ColumnKind.NUMBER)
    null_text = F.lit(None).cast("string")
    null_number = F.lit(None).cast("double")
    column_fields = {
        column: (
            {"text": null_text, "number": F.col(column).cast("double")}
            if column in numeric_columns
            else {"text": F.col(column), "number": null_number}
        )
        for column in source.columns
    }
    value_counts = (
        _unpivot_columns(raw, column_fields)
        .groupBy("column_name", "text", "number")
        .count()
    )
    # Add a zero-count row per column so that every column appears in the result even if the table is empty.
    zero_counts = raw.sparkSession.range(1).select(
        F.explode(F.lit(source.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    is_null = F.isnull("text") & F.isnull("number")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy(F.lit(source.raw_table).alias("table_name"), "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            _count_cells_where(is_null).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.when(
                ~F.col("column_name").isin(numeric_columns),
                _count_cells_where(is_blank(F.col("text"))),
            ).alias("blank_count"),
            F.max(F.length("text")).alias("max_length"),
            F.min(finite(F.col("number"))).alias("min_value"),
            F.max(finite(F.col("number"))).alias("max_value"),
        )
    )


def profile_spellings(raw: DataFrame, source: Source) -> DataFrame:
    """Return each distinct raw value in the text and code columns, with its standardized value and frequency."""
    column_fields = {
        column: {"raw_value": F.col(column)}
        for column in source.columns_of(ColumnKind.TEXT, ColumnKind.CODE)
    }
    value_counts = (
        filter_not_null(_unpivot_columns(raw, column_fields), ["raw_value"])
        .groupBy("column_name", "raw_value")
        .count()
    )
    is_code = F.col("column_name").isin(source.columns_of(ColumnKind.CODE))
    return value_counts.select(
        F.lit(source.raw_table).alias("table_name"),
        "column_name",
        "raw_value",
        F.when(is_code, upper_case("raw_value"))
        .otherwise(title_case("raw_value"))
        .alias("standard_value"),
        F.col("count").alias("row_count"),
    )


def profile_date_parsing(raw: DataFrame, source: Source, column: str) -> DataFrame:
    """Count a date string column's parseable values by month, along with its null and unparseable values."""
    parsed = standard_value(source, column)
    timestamp = (
        utc_midnight(parsed) if source.fields[column] is ColumnKind.DATE else parsed
    )
    statuses = {
        "ok": F.isnotnull("moment"),
        "missing": F.isnull(column),
        "unreadable": F.lit(True),
    }
    by_status_and_month = raw.withColumn("moment", timestamp).groupBy(
        F.lit(column).alias("column_name"),
        first_matching_name(statuses).alias("status"),
        month_label(utc_date("moment")).alias("year_month"),
    )
    return by_status_and_month.agg(
        F.count("*").alias("row_count"),
        F.min("moment").alias("earliest"),
        F.max("moment").alias("latest"),
    )


def profile_duplicate_keys(raw: DataFrame, source: Source) -> DataFrame:
    """Return each duplicate key with its row count, distinct version count and the columns that differ.

    Duplicates are detected from the key column alone; only their rows are then compared across all columns.
    """
    key_counts = filter_not_null(raw, [source.key]).groupBy(source.key).count()
    duplicate_keys = materialize(
        key_counts.filter(F.col("count") > 1).select(source.key)
    )
    versions = semi_join(raw, duplicate_keys).groupBy(*source.columns).count()
    # Wrap values in a struct so that min and max don't skip nulls, and a null counts as a difference.
    diff_conditions = {
        column: F.min(F.struct(column)) != F.max(F.struct(column))
        for column in source.columns[1:]
    }
    by_key = versions.groupBy(
        F.lit(source.raw_table).alias("table_name"),
        F.col(source.key).alias("record_id"),
    )
    return by_key.agg(
        F.sum("count").alias("copies"),
        F.count("*").alias("versions"),
        concat_matching_names(diff_conditions).alias("differing_columns"),
    )


def profile_arrival_delays(updates: DataFrame) -> DataFrame:
    """Compute late-arriving transaction counts and exact delay percentiles for each received date."""
    timestamps = updates.select(
        "received_at", parse_timestamp(F.col("transaction_ts")).alias("sold_at")
    )
    delays = materialize(
        filter_not_null(timestamps, ["sold_at"]).select(
            utc_date("received_at").alias("received_date"),
            utc_date("sold_at").alias("sold_date"),
            (F.unix_seconds("received_at") - F.unix_seconds("sold_at")).alias("delay"),
        )
    )
    daily_counts = delays.groupBy("received_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("sold_date") < F.col("received_date")).alias(
            "earlier_day_rows"
        ),
        F.count_if(month_number("sold_date") < month_number("received_date")).alias(
            "earlier_month_rows"
        ),
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(100 * F.col("up_to") >= percent * F.col("row_count"), F.col("delay"))
        )

    cumulative_df = lookup(
        cumulative_value_counts(delays, ["received_date"], "delay"),
        daily_counts,
        ["received_date"],
    )
    return cumulative_df.groupBy(*daily_counts.columns).agg(
        percentile(50).alias("median_delay_seconds"),
        percentile(95).alias("p95_delay_seconds"),
        percentile(100).alias("max_delay_seconds"),
    )


def _unpivot_columns(
    raw: DataFrame, column_fields: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Unpivot the columns in `column_fields` to one row per value, with the column name and its mapped fields."""
    structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[value.alias(name) for name, value in fields.items()]
        )
        for column, fields in column_fields.items()
    ]
    return raw.select(F.inline(F.array(*structs)))


def _count_cells_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("count")).otherwise(0))
