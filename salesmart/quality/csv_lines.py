"""Detection of malformed CSV lines that ingestion silently pads, truncates or parses as null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions.text import first_matching_name, is_blank
from salesmart.operators.joins import lookup
from salesmart.sources.csv_files import CSV_OPTIONS
from salesmart.sources.schemas import SOURCES, Source
from salesmart.sources.scratch import materialize

# Matches a quoted field with backslash escapes. Possessive quantifiers avoid a stack overflow on long fields.
_QUOTED_FIELD = r'"(?<![^,]")(?:[^"\\]++|\\.)*+"'


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Find the malformed rows in a line archive, each with its field count and first detected problem."""
    text = F.col("line_text")
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", text, F.lit("repeated_header").alias("repeat")
    )
    # Many files share a few distinct headers. Materialize them so Spark sees their size and broadcasts them.
    distinct_headers = materialize(
        headers.select(text, F.lit(True).alias("like_header")).distinct()
    )

    records = lookup(
        lines.filter((F.col("line_no") > 1) & ~is_blank(text)),
        distinct_headers,
        ["line_text"],
    )
    reason = F.coalesce(
        *[
            F.when(F.col("source_name") == source.name, _malformed_reason(source))
            for source in SOURCES
        ]
    )
    # The explode blocks predicate pushdown, which would duplicate all the parsing expressions in the filter.
    checked_df = records.withColumn("field_count", field_count(text)).withColumn(
        "fault", F.explode(F.array(reason))
    )
    candidates = checked_df.filter(F.isnotnull("fault") | F.isnotnull("like_header"))

    labeled_df = lookup(candidates, headers, ["file_name", "line_text"]).withColumn(
        "problem", F.coalesce("repeat", "fault")
    )
    return labeled_df.filter(F.isnotnull("problem")).select(
        *lines.columns, "field_count", "problem"
    )


def field_count(line: Column) -> Column:
    """Count the fields in a CSV line as the number of unquoted commas plus one."""
    unquoted = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def _malformed_reason(source: Source) -> Column:
    # Validate numbers with the same parser that ingestion uses.
    options = {**CSV_OPTIONS, "columnNameOfCorruptRecord": "unparsed"}
    record = F.from_csv("line_text", f"{source.schema}, unparsed string", options)
    return first_matching_name(
        {
            "too_few_fields": F.col("field_count") < len(source.columns),
            "too_many_fields": F.col("field_count") > len(source.columns),
            "bad_number": record["unparsed"].isNotNull(),
        }
    )
