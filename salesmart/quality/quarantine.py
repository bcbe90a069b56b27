"""Quarantine the rows rejected during cleaning, with a rejection reason. Uses the same rules as the cleaning step."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salesmart.functions.text import first_matching_name
from salesmart.operators.dedup import flag_first_per_key
from salesmart.plans.silver import get_rejection_rules
from salesmart.sources.schemas import Source
from salesmart.sources.tables import Table


class QuarantineReconciliationError(Exception):
    """Raised when the valid and quarantined row counts do not add up to the input row count."""


def with_rejection_reason(raw_df: DataFrame, source: Source) -> DataFrame:
    """Add a `reason` column with each raw row's first matching rejection reason, or null for valid rows."""
    flagged_df = flag_first_per_key(raw_df, [source.key], source.columns[1:], "_chosen")
    reason = first_matching_name(
        {"duplicate": ~F.col("_chosen"), **get_rejection_rules(source)}
    )
    null_key_df = raw_df.filter(F.isnull(source.key)).withColumn(
        "reason", F.lit("missing_id")
    )
    return null_key_df.unionByName(
        flagged_df.withColumn("reason", reason).drop("_chosen")
    )


def quarantine(raw_df: DataFrame, source: Source, table: Table) -> DataFrame:
    """Write the rejected rows of a materialized raw table to `table`, reconcile row counts, and return those rows."""
    metrics = Observation()
    labeled_df = with_rejection_reason(raw_df, source).observe(
        metrics, F.count_if(F.isnull("reason")).alias("kept")
    )
    table.write(labeled_df.filter(F.isnotnull("reason")))

    rejected_df = table.read()
    n_valid = metrics.get.get("kept", 0)
    n_rejected = rejected_df.count()
    n_input = raw_df.count()
    if n_valid + n_rejected != n_input:
        raise QuarantineReconciliationError(
            f"{source.name}: {n_valid} kept + {n_rejected} rejected != {n_input}"
        )
    return rejected_df


def count_rejections(rejected_df: DataFrame, source: Source) -> DataFrame:
    """Count rejected rows by business key and rejection reason."""
    grouped = rejected_df.groupBy(
        F.lit(source.raw_table).alias("table_name"),
        F.col(source.key).alias("record_id"),
        "reason",
    )
    return grouped.agg(F.count("*").alias("row_count"))
